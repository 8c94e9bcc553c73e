"""Near-duplicate embeddings: every vector is compared with every other, block by block.

The vectors are dealt into blocks, and each pair of blocks is one matrix product in double precision, taken
in slices that fit in memory.  The result is exact: no link is missed, whatever groups the vectors form.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected
from marketlake.llm.storage import saved

SLICE = 256


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ... the smallest one that it reaches by the pairs."""
    root = np.arange(nodes)
    while not np.array_equal(root[a], root[b]):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    return root


def compare_blocks(first: pd.DataFrame, second: pd.DataFrame | None, least: float) -> pd.DataFrame:
    """``vec_id``, ``near`` and ``links`` of the vectors that link between two blocks, or within one if ``second`` is None.

    Blocks have ``vec_id``, ``x`` and ``copies``, the number of equal vectors each row stands for.  ``links``
    counts copies; the pairs ``vec_id``, ``near`` connect the same vectors as all links do.
    """
    blocks = [first] if second is None else [first, second]
    if not all(map(len, blocks)):
        return pd.DataFrame({"vec_id": [], "near": [], "links": []}).astype("int64")
    ids, copies = (np.concatenate([b[name].to_numpy() for b in blocks]) for name in ("vec_id", "copies"))
    units = [_unit(np.stack(b["x"].to_numpy())) for b in blocks]
    begin, nodes = len(ids) - len(units[-1]), np.arange(len(ids))
    links, root = np.zeros(len(ids)), nodes
    for at in range(0, len(units[0]), SLICE):
        close = units[0][at : at + SLICE] @ units[-1].T >= least
        if second is None:
            close[np.arange(len(close)), np.arange(at, at + len(close))] = False
        a, b = np.nonzero(close)
        a, b = a + at, b + begin
        links += np.bincount(a, copies[b], len(ids))
        if second is not None:
            links += np.bincount(b, copies[a], len(ids))
        if len(a):
            root = _forest(np.concatenate([a, nodes]), np.concatenate([b, root]), len(ids))
    linked = links > 0
    return pd.DataFrame({"vec_id": ids[linked], "near": ids[root[linked]], "links": links[linked].astype(np.int64)})


def similar_vectors(vectors: DataFrame, least: float = 0.95, block_rows: int = 8192, min_blocks: int = 8) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors link at a cosine of ``least`` or more.  Vectors that are null, zero, or hold null or
    non-finite components link with nothing, and only vectors of one length are compared.  ``vec_id`` has to
    be unique.  A block holds about ``block_rows`` vectors, and a task compares two blocks at a time.
    Equal vectors (by 128 bits of hashes) are compared once, so a vector that is repeated often costs no more.
    """
    usable = F.coalesce(F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False)) & F.exists("x", lambda v: v != 0)
    x = F.when(usable, F.col("x"))
    same = [F.xxhash64(F.coalesce(x, F.array(F.col("vec_id").cast("double")))).alias("one"), F.when(usable, F.xxhash64(F.lit(1), "x")).alias("two")]
    marked = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).select("vec_id", x.alias("x"), *same)
    classes = marked.where(F.col("two").isNotNull()).groupBy("one", "two")
    good = saved(classes.agg(F.min("vec_id").alias("vec_id"), F.min_by("x", "vec_id").alias("x"), F.count(F.lit(1)).alias("copies")).withColumn("width", F.size("x")))
    blocks = max(min_blocks, -(-good.count() // block_rows))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        return compare_blocks(rows[rows["block"] == low], rows[rows["block"] == high] if low != high else None, least)

    dealt = good.select("width", "vec_id", "x", "copies", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = saved(
        pairs.groupBy("width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInPandas(compare, "vec_id long, near long, links long")
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    roots = connected(found.where("vec_id != near").select("vec_id", "near")).select(F.col("node").alias("vec_id"), "root")
    found_classes = (
        good.select("one", "two", "copies", "vec_id")
        .join(counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select("one", "two", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    )
    return (
        marked.select("vec_id", "one", "two")
        .join(found_classes, ["one", "two"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every embedding; of each component the one with the smallest id is kept."""
    found = similar_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
