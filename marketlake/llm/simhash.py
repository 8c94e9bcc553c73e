"""Near-duplicate documents by SimHash: fingerprints a few bits apart belong to similar texts.

Fingerprints are compared by multi-index hashing.  Two that differ in at most three bits differ in at most
one within one of their halves, so each half is looked up in a table of halves together with the 32 values
one bit away from it; matches are verified over all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from marketlake.llm.components import connected
from marketlake.llm.storage import saved

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """A 64-bit fingerprint; a bit is 1 if it is set in over half of the hashes of all word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Shorter texts are one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else (words,)
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of each text, as the long with the same 64 bits."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.array(found.view(np.int64))

    return arrow_udf(hashed, "bigint")(text)


def similar_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of the ids of distinct fingerprints (``id``, ``print``) at most ``max_bits`` apart, 3 or fewer."""
    if not 0 <= max_bits <= 3:
        raise ValueError("halves with one differing bit find fingerprints up to 3 bits apart")
    low = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("print", 32)
    halves = prints.select("id", "print", F.posexplode(F.array(low, high)).alias("half", "value"))
    ball = F.array(F.lit(0).cast("long"), *[F.lit(1 << k).cast("long") for k in range(32 if max_bits > 1 else 0)])
    probes = halves.select(F.col("id").alias("a"), F.col("print").alias("other"), "half", "value", F.explode(ball).alias("flip"))
    probes = probes.select("a", "other", "half", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    table = halves.withColumnRenamed("id", "b")
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    # Spark takes the probes for as small as the table they come from and would gather them all on the driver to broadcast them.
    return probes.join(table.hint("merge"), ["half", "value"]).where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, *more: Column) -> DataFrame:
    """``doc_id``, ``more``, ``fingerprint``, ``component_id`` and ``group``, the smallest fingerprint that links reach.

    Tables of fingerprints grow with the documents, so both sides of each join are sorted and merged, and none is
    gathered on the driver to be broadcast.
    """
    marked = saved(docs.select("doc_id", *more, simhash(F.col("text"), shingle_words).alias("fingerprint")))
    prints = saved(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("least")))
    roots = connected(similar_fingerprints(prints.select(F.col("print").alias("id"), "print"), max_bits))
    classes = saved(prints.join(roots.hint("merge"), F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("group")))
    components = classes.groupBy("group").agg(F.min("least").alias("component_id"))
    found = classes.drop("least").join(components.hint("merge"), "group")
    return marked.join(found.hint("merge"), F.col("fingerprint") == F.col("print")).drop("print")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links of fingerprints reach.

    Texts with one fingerprint are one node however many they are, so copies never meet in pairs.  Texts
    without words share fingerprint 0 and link like any other.  Rows with a null ``doc_id`` take part like
    all others; a component of nothing else has a null ``component_id``.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: the one with the smallest ``doc_id``.

    Null ids come last.  Among rows of one id a hash of their columns decides, and of equal rows one stays.
    """
    hashed = [F.col(f.name) for f in docs.schema if not {"map", "variant"} & set(re.split(r"\W", f.dataType.simpleString()))]
    record = F.xxhash64(*hashed).alias("__record")
    found = _grouped(docs, shingle_words, max_bits, record).groupBy("group", "doc_id", "__record").agg(F.count(F.lit(1)).alias("rows"))
    found = saved(found.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "__record")))
    first = found.groupBy("group").agg(F.min("rank").alias("first"))
    # Most rows are the only first one of their component, so just the others are looked up.
    others = saved(
        found.join(first.hint("merge"), "group")
        .select(F.col("doc_id").alias("__id"), F.col("__record").alias("__of"), (F.col("rank") == F.col("first")).alias("stays"), "rows")
        .where("NOT stays OR rows > 1")
    )
    marked = docs.select("*", record)
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__record") == F.col("__of"))
    repeated = marked.join(others.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "__record"])
    return marked.join(others, same, "left_anti").union(repeated).select(docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
