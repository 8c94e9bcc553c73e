"""Connected components of a graph held in a DataFrame, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import forget, saved


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node with an edge except the roots.

    ``edges`` has two columns of the same orderable type, in either direction and with repeats.  Each round
    points every node's larger neighbours, then its smaller ones, to the smallest of them; when nothing
    changes, each component is a star.  Rounds grow with the logarithm of the longest path.  Edges with a
    null end or between a node and itself connect nothing.  Joins sort and merge both sides, so the driver
    gathers no nodes, however many there are.
    """
    a, b = edges.columns
    stars = saved(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    )
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("near", "node"))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = both.join(least.hint("merge"), "node").where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = saved(large.distinct())
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least.hint("merge"), "node").where(F.col("near") != F.col("least")).select(F.col("near").alias("node"), F.col("least").alias("near"))
        after = saved(small.union(least.select("node", F.col("least").alias("near"))).distinct())
        forget(large)
        forget(stars)
        before, stars, state = state, after, _state(after)
        if state == before:
            break
    return stars.select("node", F.col("near").alias("root"))


def _state(stars: DataFrame) -> tuple:
    """Number of edges and a sum over them that changes whenever an edge does."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())
