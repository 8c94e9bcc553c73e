"""Volatility-direction targets and features per series row.

The target is whether the 21-row deviation of returns is higher 21 rows ahead.
Features combine the deviation and the volume over short trailing frames.  All
columns come from window functions over ``partitionBy(ticker).orderBy(date)``;
windows over window results are stacked one ``select`` per level, sharing the
one exchange and sort.  Targets and features are built on the same frame, so
they never need to be joined back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import safe_div
from marketlake.functions.stats import rolling
from marketlake.operators.bars import series_window
from marketlake.operators.calendar import next_business_days

FEATURES = ("sd", "f1", "f2", "f3", "f4", "f5", "f6")


def _pos(x, lo, hi):
    return safe_div(x - lo, hi - lo)


def with_targets(series: DataFrame, window: int = 21, horizon: int = 21, ret: str = "ret") -> DataFrame:
    """``sd`` (not annualized), ``sd_future`` ``horizon`` rows ahead, ``sd_change`` and the rise ``label``."""
    w = series_window()
    with_sd = series.withColumn("sd", rolling(F.stddev_samp, ret, window, w))
    fut = with_sd.withColumn("sd_future", F.lead("sd", horizon).over(w))
    fut = fut.withColumn("sd_change", F.col("sd_future") - F.col("sd"))
    return fut.withColumn(
        "label",
        F.when(F.col("sd_change").isNull(), F.lit(None).cast("int"))
        .when(F.col("sd_change") > 0, F.lit(1))
        .otherwise(F.lit(0)),
    )


def with_features(frame: DataFrame, volume: str = "volume") -> DataFrame:
    """The six engineered features on a frame that already has ``sd``.

    ``pos8(x)`` is x's position between its trailing 8-row min and max; minN,
    maxN and sumN are trailing N-row statistics that are NULL until N inputs are
    non-null; division by zero gives NULL.
    """
    w = series_window()
    v = F.col(volume)
    sd = F.col("sd")
    l1 = frame.select(
        "*",
        rolling(F.min, volume, 8, w).alias("_vmin8"),
        rolling(F.max, volume, 8, w).alias("_vmax8"),
        rolling(F.min, volume, 9, w).alias("_vmin9"),
        rolling(F.max, volume, 5, w).alias("_vmax5"),
        rolling(F.min, "sd", 8, w).alias("_sdmin8"),
        rolling(F.max, "sd", 8, w).alias("_sdmax8"),
        rolling(F.sum, "sd", 21, w).alias("_sdsum21"),
        rolling(F.sum, "sd", 5, w).alias("_sdsum5"),
        (sd - F.lag("sd").over(w)).alias("_dsd"),
    )
    l2 = l1.select(
        "*",
        safe_div(F.lit(1.0), F.lit(1.0) - _pos(v.cast("double"), F.col("_vmin8"), F.col("_vmax8")) * sd).alias("_g"),
        (F.col("_sdsum21") - sd).alias("_s"),
        (F.col("_sdsum5") - F.lag("_sdsum5").over(w)).alias("_dsum5"),
        (F.col("_dsd") - F.lag("_dsd").over(w)).alias("_ddsd"),
        rolling(F.min, "_dsd", 8, w).alias("_dsdmin8"),
        rolling(F.max, "_dsd", 8, w).alias("_dsdmax8"),
    )
    l3 = l2.select(
        "*",
        rolling(F.max, "_g", 5, w).alias("_gmax5"),
        rolling(F.sum, "_s", 21, w).alias("_ssum21"),
        (F.col("_dsum5") - F.lag("_dsum5").over(w)).alias("_ddsum5"),
    )
    l4 = l3.select("*", F.lag("_ddsum5").over(w).alias("_ddsum5_prev"))
    pos_sd = _pos(sd, F.col("_sdmin8"), F.col("_sdmax8"))
    y = safe_div(v - F.col("_vmin8"), F.col("_vmax8") - F.col("_vmin9"))
    out = l4.select(
        *[c for c in frame.columns],
        (F.col("_dsd") * F.col("_gmax5")).alias("f1"),
        F.when(pos_sd <= 0.10, F.lit(1)).otherwise(F.lit(0)).alias("f2"),
        F.when(y <= 0.10, F.lit(1)).when(y >= 0.80, F.lit(2)).otherwise(F.lit(0)).alias("f3"),
        ((F.col("_dsd") - F.col("_dsdmin8")) + (F.col("_dsd") - F.col("_dsdmax8"))).alias("f4"),
        safe_div(sd, F.abs(F.col("_ssum21"))).alias("f5"),
        safe_div(F.col("_ddsum5_prev"), F.lit(1.0) - F.col("_ddsd") * F.col("_vmax5")).alias("f6"),
    )
    return out


def with_rule_score(frame: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rule score: position of ``sd`` in its trailing 8-row range (NULL if incomplete or flat);
    prediction 1 when the score is above ``threshold``."""
    w = series_window()
    score = _pos(F.col("sd"), rolling(F.min, "sd", 8, w), rolling(F.max, "sd", 8, w))
    scored = frame.withColumn("score", score)
    return scored.withColumn(
        "prediction",
        F.when(F.col("score").isNull(), F.lit(None).cast("int")).when(F.col("score") > threshold, F.lit(1)).otherwise(F.lit(0)),
    )


def with_target_date(
    frame: DataFrame, holidays: DataFrame, horizon: int = 21, calendar: str = "br_exchange"
) -> DataFrame:
    """Date ``horizon`` rows ahead; rows without one get the k-th business day after the series' last date.

    Only the rows without a date ``horizon`` rows ahead (at most ``horizon`` per
    series) go through the calendar join; the rest take ``lead`` directly.
    """
    w = series_window()
    whole = Window.partitionBy("ticker")
    tagged = frame.select(
        "*",
        F.lead("trade_date", horizon).over(w).alias("_ahead"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.max("trade_date").over(whole).alias("_last"),
    )
    head = tagged.filter(F.col("_ahead").isNotNull()).withColumn("target_date", F.col("_ahead"))
    tail = tagged.filter(F.col("_ahead").isNull()).withColumn(
        "k", (F.col("_rn") - F.greatest(F.col("_n") - horizon, F.lit(0))).cast("int")
    )
    anchors = tail.select("ticker", F.col("_last").alias("last_date")).distinct()
    days = next_business_days(anchors, holidays, horizon, calendar)
    tail = tail.join(days, ["ticker", "k"], "left").withColumnRenamed("business_date", "target_date").drop("k")
    cols = frame.columns + ["target_date"]
    return head.select(*cols).unionByName(tail.select(*cols))


def with_time_split(labelled: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Positions 1..n in date order; the first ``floor(n * fraction)`` rows are train, the rest test."""
    w = series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    pos = labelled.select("*", F.row_number().over(w).cast("bigint").alias("position"), n.alias("_n"))
    return pos.withColumn(
        "split", F.when(F.col("position") <= F.floor(F.col("_n") * fraction), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_n")
