"""Small made-up documents with the odd cases every operator has to take."""

from __future__ import annotations

import random

#: Made up for the tests: null, empty and blank texts, copies, a very long text, and repeated ids and rows.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate double, copies string"


def rows(seed: int = 1) -> list[tuple]:
    pick = random.Random(seed)
    words = "the of river stone ring Café naïve 漢字 alpha beta gamma 12 x-y #tag".split()
    out = []
    for i in range(60):
        text = " ".join(pick.choice(words) for _ in range(pick.randint(1, 90)))
        out.append((i, text, "en", f"s{i % 4}", len(text), 1.0, "c"))
    long = " ".join(pick.choice(words) for _ in range(20_000))
    odd = [None, "", " \n\t", "word", long, out[3][1], out[3][1] + " more", "a@b.example.com\n" * 40]
    out += [(100 + i, text, None, None, None, None, None) for i, text in enumerate(odd)]
    return out


def documents(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
