"""Operators that look at one text at a time, and the models they use."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import boosting, language, pieces, pii, quality, toxicity
from tests.conftest import data_root
from tests.llm.texts import documents, rows

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    return kind == "email" or (16 <= len(digits) <= 19 and pii.luhn(digits) if kind == "card" else 8 <= len(digits) <= 15)


def test_personal_data_includes_all_plain_matches():
    # Made up for the test: fragments that join into addresses, numbers and near misses.
    parts = ["1", "23", "456", ".", ".", " ", "-", "+", "(", "@", "a", "b.c", "x@y.z", "4111111111111111", "é", "_"]
    pick, anchors = random.Random(1), pii._anchors()
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 22)))
        expected = [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert [s for s in pii.personal_spans(text, anchors) if s[0] in BASE] == expected


def test_personal_data_by_cue_and_masking(spark):
    # Made up for the test: no real account, key or login.
    text = 'Account no: 1234-5678 and token = "ab12cd34ef56" but the account is closed, see http://me:pw@host.example/x'
    spans = pii.personal_spans(text, pii._anchors())
    assert [text[b:e] for k, b, e in spans if k == "account"] == ["1234-5678", "ab12cd34ef56"]
    assert [text[b:e] for k, b, e in spans if k == "login"] == ["me:pw@host.example"]
    assert pii.masked("mail a@b.example now", [("email", 5, 16)]) == "mail <email> now"
    found = documents(spark).select("doc_id", pii.mask_personal_data(F.col("text")).alias("t")).where("doc_id in (100, 107)")
    assert {r["doc_id"]: r["t"] for r in found.collect()} == {100: None, 107: "<email>\n" * 40}


def test_pieces_equal_the_library():
    import sentencepiece

    model = pieces.default_model()
    codec, library = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_file=model)
    pick = random.Random(3)
    alphabets = ["abcdefgh ", "  ▁ a\n", "aeiou th ner ing .", "éèß漢字🙂 ab\t\x00", "AAAaaa   =====-----", "0123456789 ", "<0x0A><s></s>▁"]
    texts = ["".join(pick.choice(pick.choice(alphabets)) for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, *(row[1] for row in rows()), " " * 70, "=" * 90, "ab" * 3000]:
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode(text or "")
        assert codec.decode(ids) == library.decode(ids)
    assert codec.decode([codec.bytes[0xE2], codec.bytes[0x96]]) == "��"


def test_pieces_in_columns(spark):
    both = documents(spark).select("text", pieces.encode_pieces(F.col("text")).alias("ids")).withColumn("back", pieces.decode_pieces(F.col("ids")))
    assert all(r["back"] == (r["text"] or "") for r in both.collect())


def slow_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts():
    pick = random.Random(4)
    made = ["".join(pick.choice(["a", "b", " ", " ", "\n", "#", " ", "\x1c"]) for _ in range(60)) for _ in range(500)]
    for text in [*made, *(row[1] for row in rows())]:
        assert quality.text_counts(text)[:5] == slow_counts(text)


def test_trees_learn_and_keep_their_direction():
    pick = np.random.default_rng(5)
    x = pick.uniform(size=(3000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + (x[:, 1] > 0.5)) > 1).astype(float)
    trees = boosting.fit_trees(x, y, (1, 0, -1))
    assert ((trees.probability(x) > 0.5) == (y == 1)).mean() > 0.95
    for column, sign in ((0, 1), (2, -1)):
        line = np.repeat(pick.uniform(size=(50, 1, 3)), 40, axis=1)
        line[:, :, column] = np.linspace(0, 1, 40)
        assert (sign * np.diff(trees.margin(line.reshape(-1, 3)).reshape(50, 40), axis=1) >= -1e-12).all()
    assert boosting.fit_trees(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_order_of_tied_rows_does_not_matter():
    for labels in ([0.0, 0, 0, 1], [1.0, 0, 0, 0], [0.0, 1, 0, 0]):
        assert boosting.fit_isotonic(np.full(4, 2.0), np.array(labels))(np.array([1.0, 2.0, 3.0])).tolist() == [0.25] * 3


def test_isotonic_is_the_nearest_non_decreasing_fit():
    fit = boosting.fit_isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert np.allclose(fit(np.array([1, 2.5, 4])), [0, 0.5, 1])


@pytest.fixture(scope="module")
def labelled(spark):
    base = os.path.join(data_root(), "sf0.01")
    return spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")


def test_classifiers_on_held_out_documents(spark, labelled):
    docs, labels = labelled
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels, ~held_out)
    known = docs.where(held_out).join(labels, "doc_id").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).toPandas()
    assert ((known["score"] >= 0.7) == (known["toxic"] == 1)).mean() > 0.93
    good = quality.fit_quality(docs, labels.where(~held_out))
    known = docs.where(held_out).join(labels, "doc_id").select("quality", quality.quality(F.col("text"), good).alias("q")).select("quality", "q.*").toPandas()
    known = known[~known["base_failed"]]
    assert (known["kept"] == (known["quality"] == 1)).mean() > 0.95
    dictionaries = language.fit_dictionaries(docs.where(~held_out))
    known = docs.where(held_out).select("lang", language.language(F.col("text"), dictionaries)["lang"].alias("found")).toPandas()
    assert (known["lang"] == known["found"]).mean() > 0.95


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model, good = toxicity.fit_toxicity(docs, labels), quality.fit_quality(docs, labels)
    dictionaries = language.fit_dictionaries(docs)
    found = docs.select(
        "doc_id", toxicity.toxicity(F.col("text"), model).alias("t"), quality.quality(F.col("text"), good)["kept"].alias("kept"),
        language.language(F.col("text"), dictionaries)["lang"].alias("lang"),
    ).toPandas().set_index("doc_id")
    assert found["t"].between(0, 1).all() and not found["kept"][[100, 101, 102, 103]].any()
    assert found["lang"][[100, 101, 102, 103]].tolist() == ["und", "und", "und", "en"]
