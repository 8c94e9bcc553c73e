"""Mixing sources to target weights: repeat small sources, thin out large ones.

Every source gets a share of the corpus by its weight.  The share divided by what the source
holds is its repetition rate; a document is emitted ``floor(rate)`` times, plus one more time
with a probability equal to the fraction, decided by a seeded hash of the document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Hash seeds tried for each source; the one whose draw comes nearest the target is kept.
DRAWS = 64


def word_count(text: Column) -> Column:
    """Words of ``text`` (runs of anything but ASCII white space); 0 for null."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.regexp_count(text, F.lit(WORD))).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    cycle: Sequence[float] = (1, 2, 3),
    max_repeats: float = 3.0,
) -> DataFrame:
    """Target size of each source, given one row (``source``, ``source_size``) per source.

    Weights come from ``weights`` (a source it lacks weighs 0), or else from ``cycle``, dealt to the
    sources in code point order with null last.  Targets add up to the size of the corpus.  No target
    exceeds ``max_repeats`` times its source; the excess goes to the others by weight.
    """
    if weights is None:
        rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), ((rank - 1) % len(cycle) + 1).cast("int"))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    # With sources ordered by the level at which they fill up, the level that all others share follows
    # from what the sources before have taken and from the weights that remain.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("level", F.when(F.col("weight") > 0, level))
        .withColumn("common", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("most", F.col("common") * F.col("weight")), F.when(F.col("weight") > 0, F.col("most")), F.lit(0.0)))
        .select("source", "source_size", "target")
    )


def _copies(rate: Column, draw: Column, record: Column, seed: int) -> Column:
    chance = F.pmod(F.xxhash64(F.lit(seed), draw, record), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def copy_counts(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    max_repeats: float = 3.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times each is emitted.

    Sizes are words.  A null source is a source of its own; null and empty texts have size 0 and follow
    their source's rate.  A source without words has target 0 and no copies.  Rows that are equal in id
    and text get the same number of copies.  A column that already has one of the four names is replaced.
    An empty table gives an empty table.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    record = F.xxhash64(F.col(id_col), F.col(text_col))
    light = saved(
        docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), record.alias("record"))
    )
    targets = source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats=max_repeats)
    rates = saved(
        targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    )
    # One pass adds up what every draw would take; each source keeps the draw nearest to its target.
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(k), F.col("record"), seed)) for k in range(DRAWS)]
    nearest = F.array_min(F.array(*[F.struct(F.abs(t - F.first("target")), F.lit(k).alias("k")) for k, t in enumerate(taken)]))
    draws = (
        light.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source")
        .agg(nearest["k"].alias("draw"))
    )
    plan = saved(
        rates.join(draws.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
            F.struct("source", "source_size", "target", "rate", "draw").alias("__mix")
        )
    )
    return docs.join(plan, F.col(source_col).eqNullSafe(F.col("__mix.source"))).select(
        *docs.columns,
        word_count(F.col(text_col)).alias("size"),
        F.col("__mix.source_size").alias("source_size"),
        F.col("__mix.target").alias("target"),
        _copies(F.col("__mix.rate"), F.col("__mix.draw"), record, seed).alias("copies"),
    )


def _emitted(counted: DataFrame, columns: list[str]) -> DataFrame:
    again = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))).alias("__again")
    return counted.select("*", again).select(columns)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document of ``docs`` as often as :func:`copy_counts` says, same columns."""
    return _emitted(copy_counts(docs, **options), docs.columns)


def source_mixing(spark: SparkSession, base: str) -> DataFrame:
    """Write the mix of all sources to the shared folder, and say how many of its words come from each document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    counted = copy_counts(docs)
    mix = saved(_emitted(counted, docs.columns))
    taken = mix.groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("taken"), F.count(F.lit(1)).alias("found"))
    return counted.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source", F.coalesce("found", F.lit(0)).alias("copies")
    )
