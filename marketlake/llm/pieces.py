"""SentencePiece ids and back, in time that grows with the text however long its words are.

For merge-based vocabularies, the last token of every prefix of a word is unique: among the vocabulary
entries that end there, it is the one that may follow the last token of the prefix before it.  An
automaton lists the entries, a test of two neighbours decides, and the ids are read off backwards.
"""

from __future__ import annotations

import codecs
import gc
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPACE = "▁"
EDGE = re.compile(r"\b")
#: Words whose ids each task remembers at once.
REMEMBERED = 300_000
#: Longer words seldom come again; remembering them would only push out others.
OFTEN_SEEN = 11

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceCodec:
    """Encoder and decoder of one merge-type model with byte fallback, a leading space and no other changes to the text."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.piece = [model.id_to_piece(i) for i in ids]
        self.score = [model.get_score(i) for i in ids]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
        self.ids = {self.piece[i]: i for i in ids if not special[i]}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [b"" if special[i] else self.piece[i].replace(SPACE, " ").encode() for i in ids]
        self.surface[model.unk_id()] = " ⁇ ".encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.automaton = ahocorasick.Automaton()
        # Each entry's merges in order: their scores, and the first and last part after each.
        self.merges: dict[int, list[tuple[float, str, str]]] = {}
        # The automaton looks through a state's characters in the order of their arrival: common ones first.
        for piece, i in sorted(self.ids.items(), key=lambda entry: (entry[0][0] != SPACE, entry[0])):
            parts, merges = self.merged(piece)
            if parts == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
                self.merges[i] = merges
        self.automaton.make_automaton()
        self.neighbours = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Merge neighbours, best score first, then leftmost, as the encoding is defined; and the merges it took."""
        parts = list(text)
        merges = [(np.inf, parts[0], parts[-1])]
        while found := [(-self.score[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]:
            score, k = min(found)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            merges.append((-score, parts[0], parts[-1]))
        return parts, merges

    def may_follow(self, first: int, second: int) -> bool:
        """Whether the two tokens stay apart when their texts stand side by side.

        Both sides merge as they would alone, always the better merge first, unless the parts that meet
        in the middle can merge at a better score than what is next on either side.
        """
        left, right, i, j, known = self.merges[first], self.merges[second], 0, 0, True
        while known:
            middle = self.ids.get(left[i][2] + right[j][1])
            next_left = left[i + 1][0] if i + 1 < len(left) else -np.inf
            next_right = right[j + 1][0] if j + 1 < len(right) else -np.inf
            if middle is not None and self.score[middle] > next_left and self.score[middle] >= next_right:
                known = False
            elif next_left == next_right == -np.inf:
                break
            elif next_left >= next_right:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[first * len(self.piece) + second] = known
        return known

    def word_ids(self, word: str) -> array:
        """Ids of a stretch of text, by the table of last tokens."""
        # Last token of the prefix that ends at each character, and its length; the extra entry at the end
        # is also the one before the first character.
        last, sizes = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        pairs, count = self.pairs.get, len(self.piece)
        for end, (token, size) in self.automaton.iter(word):
            if not sizes[end]:
                before = last[end - size]
                fits = True if before < 0 else pairs(before * count + token)
                if fits or fits is None and self.may_follow(before, token):
                    last[end], sizes[end] = token, size
        ids, at = array("i"), len(word) - 1
        while at >= 0:
            if sizes[at]:
                ids.append(last[at])
                at -= sizes[at]
            else:  # a character outside the vocabulary
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
                at -= 1
        ids.reverse()
        return ids

    def packed(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers, remembered for when it comes again.

        Where two characters stand side by side in no entry, nothing merges, and both parts are words.
        """
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        begin, parts = 0, []
        for edge in EDGE.finditer(word, 1):
            at = edge.start()
            if at < len(word) and word[at - 1 : at + 1] not in self.neighbours:
                parts.append(word[begin:at])
                begin = at
        if parts:
            ids = b"".join([self.words.get(part) or self.packed(part) for part in [*parts, word[begin:]]])
        else:
            ids = self.word_ids(word).tobytes()
        if len(word) <= OFTEN_SEEN:
            self.words[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers.  No entry has a space after another character, so words are apart."""
        if not text:
            return b""
        known, out, spaces = self.words.get, [], ""
        for word in text.replace(SPACE, " ").split(" "):
            spaces += SPACE
            if word:
                word = spaces + word
                out.append(known(word) or self.packed(word))
                spaces = ""
        if spaces:
            out.append(self.packed(spaces))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that form no character become U+FFFD."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids]).decode("utf-8", "each_byte")
        return text[1:] if ids and surface[ids[0]][:1] == b" " and self.piece[ids[0]][0] == SPACE else text


def default_model() -> str:
    """The merge-type model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(text: Column, model_file: str | None = None) -> Column:
    """Ids of each text, without begin or end ids; none for null and empty texts."""
    model = model_file or default_model()

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            yield _lists([codec.encode(t.as_py()) for t in texts])

    return arrow_udf(encoded, "array<int>")(text)


def decode_pieces(ids: Column, model_file: str | None = None) -> Column:
    """The text of each list of ids; empty for null and empty lists."""
    model = model_file or default_model()

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for lists in batches:
            yield pa.array([codec.decode(x.as_py() or []) for x in lists], pa.string())

    return arrow_udf(decoded, "string")(ids)


def round_trip(text: Column, model_file: str | None = None) -> Column:
    """A struct with the ``ids`` of each text and the text ``decoded`` from them, in one pass."""
    model = model_file or default_model()

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            packed = [codec.encode(t.as_py()) for t in texts]
            back = pa.array([codec.decode(np.frombuffer(ids, np.int32).tolist()) for ids in packed], pa.string())
            yield pa.StructArray.from_arrays([_lists(packed), back], ["ids", "decoded"])

    return arrow_udf(both, "struct<ids: array<int>, decoded: string>")(text)


def _codec(model_file: str) -> PieceCodec:
    # Nothing here forms cycles, and each collection would walk all remembered words again.
    gc.disable()
    return PieceCodec(model_file)


def _lists(packed: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", round_trip(F.col("text")).alias("r"))
    return docs.select(
        "doc_id",
        F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("r.ids", ","), 256).alias("ids_sha256"),
        F.sha2("r.decoded", 256).alias("decoded_sha256"),
    )
