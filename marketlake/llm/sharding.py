"""Sharding: a two-pass external shuffle of any number of records into shards.

The first pass scatters records by seeded hashes into buckets that fit in memory.  The second
shuffles each bucket (Fisher-Yates, Spark's ``shuffle``) and puts the buckets of a shard one after
another.  No shard is ever sorted as a whole.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import saved
from marketlake.session import shared_folder


def shard_of(record_id: Column, shards: int, seed: int = 0) -> Column:
    """Shard of a record: the one whose hash with the record's id is highest.

    It depends on nothing but the id and the number of shards.  One shard more draws rows into
    itself only, since all other hashes stay as they are.
    """
    bids = [F.struct(F.xxhash64(F.lit(seed + k), record_id).alias("bid"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.array_max(F.array(*bids))["shard"] if shards > 1 else F.lit(0)


def shuffled_shards(
    records: DataFrame,
    shards: int,
    id_col: str,
    size: Column,
    bucket_bytes: int = 64 << 20,
    seed: int = 0,
) -> DataFrame:
    """All rows of ``records`` with ``shard`` and ``slot``, their place in the shard, gapless from 0.

    ``size`` estimates a row's bytes; buckets hold about ``bucket_bytes`` each.  Rows of one id (null
    ids too) share a shard, but not a bucket unless they are equal in all columns that can be hashed.
    The order is random but the same in every run over the same rows.  Existing columns named
    ``shard`` or ``slot`` are replaced.  An empty table gives an empty table.
    """
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    hashed = [F.col(f.name) for f in records.schema if not {"map", "variant"} & set(re.split(r"\W", f.dataType.simpleString()))]
    content = F.xxhash64(F.lit(seed - 1), *hashed)
    bucket = (shard_of(F.col(id_col), shards, seed) * F.lit(per_shard) + F.pmod(content, F.lit(per_shard))).cast("int")
    # The rows in a shard's earlier buckets say where a bucket's slots begin.
    earlier = Window.partitionBy(F.floor(F.col("of") / per_shard)).orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    begins = saved(
        records.groupBy(bucket.alias("of"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("of", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begin"))
    )
    # Every bucket is a partition of its own, so its shuffle depends on the seed and the bucket alone.
    # Sorting gives it the same order to start from, however its rows arrive.
    buckets = (
        records.select(bucket.alias("bucket"), content.alias("content"), F.struct("*").alias("row"))
        .repartitionById(shards * per_shard, F.col("bucket"))
        .sortWithinPartitions("content")
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
    )
    return (
        buckets.join(begins, F.col("bucket") == F.col("of"))
        .select(F.floor(F.col("bucket") / per_shard).cast("int").alias("shard"), "begin", F.posexplode("rows").alias("at", "row"))
        .select("row.*", "shard", (F.col("begin") + F.col("at")).alias("slot"))
    )


def write_shards(records: DataFrame, path: str, shards: int, id_col: str, size: Column, **options) -> DataFrame:
    """Write :func:`shuffled_shards` to a new folder ``path``, one subfolder per shard, rows with their slots.

    Returns a scan of what was written.
    """
    shuffled = shuffled_shards(records, shards, id_col, size, **options)
    shuffled.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(shuffled.schema).parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to 8 shards in the shared folder; of each written one its shard, slot, size and checksum, and its shard if there were 9."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    path = f"{shared_folder(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    return write_shards(spark.read.parquet(f"{base}/documents.parquet"), path, 8, "doc_id", size).select(
        "doc_id",
        size.alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), 9).alias("grown_shard"),
    )
