"""Packed sequences against the tokenizer itself and the rules that a packing has to keep."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from marketlake.llm import packing
from tests.llm.texts import documents, rows


def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_ids_equal_the_library():
    pick, ids, tokenizer = random.Random(4), packing.TokenIds(packing.default_ranks()), library()
    odd = ["<|endoftext|> a<|endoftext|>", "it's 'sfoo  's\t\tx  ", *(row[1] or "" for row in rows())]
    mixed = ["".join(pick.choice("ab's \n\t  \x85\x1c1,é漢\x0b\xa0 ") for _ in range(pick.randint(0, 14))) for _ in range(3000)]
    for text in odd + mixed:
        assert ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:40])


def test_every_token_lies_in_one_place(spark):
    tokenizer = library()
    expected = Counter(
        (row[0], np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for row in rows() + rows()[:9]
    )
    docs = documents(spark, rows() + rows()[:9]).repartition(3, "doc_id")
    pieces = packing.pack_documents(docs, packing.default_ranks(), capacity=128).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append((p["start"], bytes(p["ids"])))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    tokens = sum(p["length"] for p in pieces)
    assert tokens == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    assert len(sequences) * 128 < 1.05 * tokens + 3 * 128
    once = {doc_id: ids for (doc_id, ids), n in expected.items() if n == 1}
    assert all(b"".join(ids for _, ids in sorted(texts[doc_id])) == whole for doc_id, whole in once.items())


def test_sequences_of_a_class_hold_equally_many_pieces():
    for tokens in range(1, 3000):
        cuts = list(packing.harmonic_cuts(tokens, 1024, 16, 64))
        assert sum(size for size, _ in cuts) == tokens and all(size * fit <= 1024 for size, fit in cuts)
        assert all(1024 - size * fit <= 16 for size, fit in cuts[:-1])


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "text string, sequence_id string, doc_id string")
    assert packing.pack_documents(docs, packing.default_ranks()).count() == 0
    blank = spark.createDataFrame([(None, "x", None), ("", "y", "b")], docs.schema)  # made up: a null id, and no words
    pieces = packing.pack_documents(blank, packing.default_ranks()).collect()
    assert sorted((p["doc_id"] or "", p["length"], bytes(p["ids"])) for p in pieces) == [("", 1, bytes(4)), ("b", 1, bytes(4))]
