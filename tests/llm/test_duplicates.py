"""Near-duplicate documents, repeated passages and similar vectors against comparison of everything with everything."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import simhash, substrings, vectors
from marketlake.llm.components import connected
from tests.llm.texts import documents, rows


def smallest_reachable(nodes, linked) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark):
    prints = {row[0]: slow_fingerprint(row[1]) for row in rows()}
    linked = [(a, b) for a in prints for b in prints if a < b and bin(prints[a] ^ prints[b]).count("1") <= 3]
    expected = smallest_reachable(prints, linked)
    found = simhash.near_duplicates(documents(spark)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {
        i: (prints[i], expected[i]) for i in prints
    }
    kept = simhash.keep_first(documents(spark))
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())
    assert kept.columns == documents(spark).columns


def test_one_row_of_each_group_stays(spark):
    # Made up for the test: repeated rows, one id with two texts, and null ids.
    one, two, three, four = ("alpha beta gamma delta", "river stone ring café", "one two three four", "north south east west")
    data = [(1, one), (1, one), (2, one), (None, one), (3, two), (3, three), (4, three), (None, four), (None, four)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    kept = simhash.keep_first(docs)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, one), (3, two), (3, three), (None, four)]))


def test_every_pair_of_close_fingerprints_is_found(spark):
    pick = random.Random(2)
    values = [pick.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << k for k in pick.sample(range(64), pick.randint(1, 5))) for v in values]
    values = sorted(set(values))
    table = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "id long, print long")
    found = {(r["a"], r["b"]) for r in simhash.similar_fingerprints(table).collect()}
    assert found == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if i < j and bin(a ^ b).count("1") <= 3}


def test_probes_are_never_gathered_on_the_driver(spark, capsys):
    prints = spark.range(100).select("id", F.xxhash64("id").alias("print"))
    simhash.similar_fingerprints(prints).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_fingerprints_are_never_gathered_on_the_driver(spark, capsys):
    simhash.near_duplicates(documents(spark)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (139, 90)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 90 for i in range(100, 140)}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages(spark):
    pick = random.Random(3)
    parts = ["ab" * 30, "a" * 50, "b", "é" * 20, "".join(pick.choice("xyz") for _ in range(130)), "Q"]
    data = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))) for i in range(60)] + [(99, None), (98, "")]
    seen, expected = set(), {}
    for i, text in sorted(data):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        expected[i] = (int(gone.sum()), bytes(np.frombuffer(raw, np.uint8)[~gone]))
    found = substrings.without_repeats(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (sum(s["end"] - s["start"] for s in r["removed"]), bytes(r["kept"])) for r in found} == expected


def test_similar_vectors(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(300, 16))
    near = base[:40].repeat(4, axis=0) + 0.05 * pick.normal(size=(160, 16))
    x = np.concatenate([base, near, base[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    links = np.bincount(np.concatenate([a, b]), minlength=len(x))
    expected = smallest_reachable(range(len(x)), list(zip(a.tolist(), b.tolist())))
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(data)
    assert sum(found[i]["n_links"] for i in range(len(x))) >= 0.98 * links.sum()
    assert all(found[i]["n_links"] <= links[i] for i in range(len(x)))
    assert sum(found[i]["component_id"] == expected[i] for i in range(len(x))) >= 0.98 * len(x)
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["component_id"] == 1000 + i for i in range(len(odd)))


def test_similar_vectors_lose_no_link_of_any_group(spark):
    pick = np.random.default_rng(5)
    groups = np.repeat(np.arange(55), [3000] + [112] * 54)
    x = pick.normal(size=(55, 32))[groups] + 0.05 * pick.normal(size=(len(groups), 32))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    data = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": x.tolist()}))
    found = vectors.similar_vectors(data).toPandas().sort_values("vec_id")
    assert found["n_links"].tolist() == (close.sum(axis=1) - 1).tolist()
    assert found["component_id"].tolist() == np.searchsorted(groups, groups).tolist()
