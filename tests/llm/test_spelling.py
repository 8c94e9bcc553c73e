"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from marketlake.llm import spelling

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def slow_groups(words: list[str | None], least_length: int, least_count: int, ratio: float) -> dict:
    n = {w: k for w, k in Counter(w for w in words if w is not None and len(w) >= least_length).items() if k >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_groups_equal_a_full_comparison(spark):
    pick, words = random.Random(6), []
    for _ in range(400):  # short words of few letters have many neighbours
        words += ["".join(pick.choice("abéz") for _ in range(pick.randint(2, 5)))] * pick.choice([1, 2, 3, 40, 900])
    words += [None, "", "a" * 5000, "a" * 5000, "a" * 5001, "a" * 4999 + "b"] * 2
    table = spark.createDataFrame([(w, "x") for w in words], "word string, form string")
    for symbols in (2, 4):
        found = spelling.spelling_groups(table, least_length=3, least_count=2, ratio=3, symbols=symbols).select(COLUMNS).collect()
        expected = slow_groups(words, 3, 2, 3)
        assert len(found) == len(expected) and {row[0]: tuple(row[1:]) for row in found} == expected
    assert any(v[0] and v[0] != v[1] for v in expected.values())  # some forms have a form themselves


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([("Été ABC-def, x9YZ ÀÉ",), (None,), ("",)], "text string")
    runs = texts.select(spelling.letter_runs(F.col("text"), 2)).collect()
    assert [row[0] for row in runs] == [["Été", "abc", "def", "yz", "ÀÉ"], [], []]
