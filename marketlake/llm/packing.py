"""Packing documents into training sequences of one length, by harmonic classes.

A piece belongs to the class of how many such pieces a sequence holds: pieces of up to a half, a third, a
fourth ... of it.  A sequence of class k takes k pieces, whatever they are, so each worker fills its
sequences as documents come by and needs to know nothing of the others.  Documents may be cut, and are cut
where that makes a piece fit its class.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Where a byte-level vocabulary splits a text before merging, for texts in which no white space but the last precedes a word.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
SPACE = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
#: The last of several white spaces goes with the word after it, so a text can be cut before it.
BEFORE_LAST_SPACE = re.compile(f"(?<={SPACE})(?={SPACE}(?!{SPACE}).)", re.DOTALL)


class TokenIds:
    """Ids of texts in a byte-level vocabulary given as a file of ranks; strings of special tokens are ordinary text."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str | None) -> array:
        ids = array("I")
        for part in BEFORE_LAST_SPACE.split(text or ""):
            ids.extend(self.words.encode_ordinary(part))
        return ids


def harmonic_cuts(tokens: int, capacity: int, slack: int, least: int) -> Iterator[tuple[int, int]]:
    """Lengths into which a document is cut, each with its class k: k pieces of that class fit one sequence.

    Full sequences come first.  The rest stays whole if it is at most ``least`` long, or if k pieces of its
    length leave at most ``slack`` of a sequence empty; otherwise a piece that fits the next class is cut off.
    """
    for _ in range(tokens // capacity):
        yield capacity, 1
    rest = tokens % capacity
    while rest:
        fit = capacity // rest
        whole = rest <= least or capacity - fit * rest <= slack
        size, fit = (rest, fit) if whole else (capacity // (fit + 1), fit + 1)
        yield size, fit
        rest -= size


class Packer:
    """The sequences that one task fills."""

    def __init__(self, first_sequence: int, capacity: int, slack: int, least: int) -> None:
        self.sequence, self.capacity, self.slack, self.least = first_sequence, capacity, slack, least
        self.waiting: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id, ids: array) -> None:
        start = 0
        for size, fit in harmonic_cuts(len(ids), self.capacity, self.slack, self.least):
            pieces = self.waiting.setdefault(fit, [])
            pieces.append((doc_id, start, ids[start : start + size], len(ids)))
            start += size
            if len(pieces) == fit:
                self.close(self.waiting.pop(fit))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Lay the pieces of all unfinished sequences end to end and cut them where a sequence is full."""
        room, row = self.capacity, []
        for _, pieces in sorted(self.waiting.items()):
            for doc_id, start, ids, doc_tokens in pieces:
                while len(ids) >= room:
                    self.close([*row, (doc_id, start, ids[:room], doc_tokens)])
                    start, ids, room, row = start + room, ids[room:], self.capacity, []
                if ids:
                    row.append((doc_id, start, ids, doc_tokens))
                    room -= len(ids)
        if row:
            self.close(row)
        self.waiting = {}


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    slack: int = 16,
    least: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All tokens of ``docs`` in sequences of ``capacity``: one row per piece of a document.

    A document is the ids of its text followed by ``end_id``; null and empty texts are that id alone.  Rows have
    the document's id, ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece begins in its sequence).  Each row of ``docs`` is a document of
    its own, whatever its id, and other columns are not read.  What a sequence lacks is to be padded: at most
    ``slack`` tokens, some more where it holds tails of at most ``least`` tokens, and one unfinished sequence for
    each partition of ``docs``.  An empty table gives an empty table.  Sequences depend on how ``docs`` is
    partitioned and ordered, so read it from a table if tasks may have to run again.
    """
    key = StructField(id_col, docs.schema[id_col].dataType)
    longs = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = StructType([key, *longs[:2], StructField("ids", BinaryType()), *longs[2:]])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = TokenIds(ranks_file)
        packer = Packer(TaskContext.get().partitionId() << 33, capacity, slack, least)
        types = None

        def rows() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            columns = list(zip(*done)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        for batch in batches:
            types = [batch.schema.types[0], pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, text in zip(*batch.columns):
                ids = token_ids(text.as_py())
                ids.append(end_id)
                packer.add(doc_id.as_py(), ids)
            yield rows()
        if types:
            packer.finish()
            yield rows()

    return docs.select(id_col, text_col).mapInArrow(packed, schema)


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{base}/documents.parquet"), ranks_file or default_ranks())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
