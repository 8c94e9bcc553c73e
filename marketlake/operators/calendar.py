"""Business-day arithmetic over an exchange holiday table.

A business day is a Monday-to-Friday date that is not a holiday of the chosen
calendar.  Instead of stepping day by day per series, the operator builds one
date dimension that covers every anchor date plus enough room for ``n``
business days after the last one, numbers its business days with a running
count, and answers "the k-th business day after d" with two equi-joins.  The
dimension has one row per calendar day in the covered range, so its size is
bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def holiday_dates(holidays: DataFrame, calendar: str) -> DataFrame:
    """Distinct holiday dates of one calendar (a date listed twice counts once)."""
    return (
        holidays.filter(F.col("calendar") == calendar)
        .select(F.col("holiday_date").alias("d"))
        .distinct()
    )


def weekdays_through(day: Column) -> Column:
    """How many Mondays to Fridays lie between a fixed early Monday and ``day``, both included."""
    past = F.date_diff(day, F.lit("1900-01-01").cast("date"))
    return F.floor(past / 7) * 5 + F.least(F.pmod(past, F.lit(7)) + 1, F.lit(5))


def with_open_day(df: DataFrame, holidays: DataFrame, calendar: str, day: str = "trade_date", out: str = "is_open") -> DataFrame:
    """Whether each row's ``day`` is a business day of ``calendar``."""
    closed = holiday_dates(holidays, calendar).select(F.col("d").alias(day), F.lit(True).alias("_closed"))
    marked = df.join(F.broadcast(closed), day, "left")
    return marked.withColumn(out, ~F.dayofweek(day).isin(1, 7) & F.col("_closed").isNull()).drop("_closed")


def business_day_dimension(anchors: DataFrame, anchor: str, holidays: DataFrame, calendar: str, n: int) -> DataFrame:
    """Days from the earliest anchor to far enough past the latest one, with business-day ordinals.

    The range past the latest anchor holds at least ``n + H`` weekdays, H being the
    number of holidays of the calendar, so at least ``n`` business days follow
    every anchor whatever the holidays are.
    """
    hol = holiday_dates(holidays, calendar)
    n_hol = hol.select(F.count(F.lit(1))).scalar()
    span = ((F.lit(n) + n_hol) / 5 + 2).cast("int") * 7
    days = anchors.agg(F.min(anchor).alias("_lo"), F.max(anchor).alias("_hi")).select(
        F.explode(F.sequence(F.col("_lo"), F.date_add(F.col("_hi"), span))).alias("d")
    )
    marked = days.join(F.broadcast(hol.withColumn("_hol", F.lit(True))), "d", "left").select(
        "d",
        (~F.dayofweek("d").isin(1, 7) & F.col("_hol").isNull()).alias("is_business"),
    )
    ordinal = F.sum(F.col("is_business").cast("int")).over(
        Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    )
    return marked.withColumn("ordinal", ordinal.cast("bigint"))


def next_business_days(
    anchors: DataFrame,
    holidays: DataFrame,
    n: int,
    calendar: str = "br_exchange",
    key: str = "ticker",
    anchor: str = "last_date",
) -> DataFrame:
    """For each anchor row, the ``k``-th business day after ``anchor`` for k = 1..n.

    Returns (key, k, business_date).
    """
    dim = business_day_dimension(anchors, anchor, holidays, calendar, n)
    at_anchor = anchors.join(dim.select(F.col("d").alias(anchor), F.col("ordinal").alias("_base")), anchor)
    wanted = at_anchor.select(
        key, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"), "_base"
    ).withColumn("ordinal", F.col("_base") + F.col("k"))
    bdays = dim.filter("is_business").select("ordinal", F.col("d").alias("business_date"))
    return wanted.join(bdays, "ordinal").select(key, F.col("k").cast("int").alias("k"), "business_date")
