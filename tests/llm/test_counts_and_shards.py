"""Source mixing and sharding against their definitions."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from marketlake.llm import mixing, sharding
from tests.llm.texts import documents, rows


def targets_by_rounds(sizes: dict) -> dict:
    """Share everything by weight; give what exceeds three times a source to the others, until none does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= {s: 3.0 * sizes[s] for s in over}


def test_targets_and_copies(spark):
    found = mixing.copy_counts(documents(spark)).collect()
    sizes = defaultdict(int)
    for row in rows():
        sizes[row[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))
    expected = targets_by_rounds(sizes)
    taken = defaultdict(int)
    for row in found:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        assert abs(row["target"] - expected[row["source"]]) < 1e-6 * sum(sizes.values())
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] += row["size"] * row["copies"]
    assert len(found) == len(rows())
    for source in ("s0", "s1", "s2", "s3"):
        assert abs(taken[source] - expected[source]) <= 0.05 * expected[source]


def test_mixing_keeps_columns_and_repeats_runs(spark):
    docs = documents(spark)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_mixing_of_nothing(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_shards_are_gapless_stable_and_grow_into_the_new_one(spark):
    docs = documents(spark).select("doc_id", "text", "source")
    size = F.coalesce(F.length("text"), F.lit(0)) + 1

    def shuffle():
        return sharding.shuffled_shards(docs.repartition(5), 4, "doc_id", size, bucket_bytes=20_000)

    found = shuffle().withColumn("grown", sharding.shard_of(F.col("doc_id"), 5)).toPandas()
    assert len(found) == len(rows())
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert list(shard.sort_values("slot")["doc_id"]) != sorted(shard["doc_id"])
    assert ((found["grown"] == found["shard"]) | (found["grown"] == 4)).all()
    key = ["doc_id", "shard", "slot"]
    assert sorted(map(tuple, found[key].values)) == sorted(map(tuple, shuffle().toPandas()[key].values))
    assert sharding.shuffled_shards(docs.limit(0), 4, "doc_id", size).count() == 0


def test_shards_are_written_with_whole_documents(spark, scratch_dir):
    docs = documents(spark)
    docs.write.parquet(f"{scratch_dir}/sharded/documents.parquet")
    found = sharding.document_shards(spark, f"{scratch_dir}/sharded")
    files = found.inputFiles()
    assert files and all("/shard=" in name for name in files)
    written = spark.read.schema(docs.schema).parquet(*files)
    assert sorted(map(str, written.collect())) == sorted(map(str, docs.collect()))
    texts = {row[0]: (row[1] or "").encode() for row in rows()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found.collect()} == {
        i: (len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    }
    documents(spark, []).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert sharding.document_shards(spark, f"{scratch_dir}/none").count() == 0
