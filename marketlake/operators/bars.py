"""Vendor bar deliveries -> current bars -> price series.

Vendors deliver the same bar several times: repeats of a delivery, later
corrections and late arrivals.  The *current* bar of a (ticker, trade_date) is
the delivery with the greatest ``received_at``.  A *series* is a ticker's current
bars with a usable price, ordered by date; window statistics count its rows.

A series has at most one row per trading date, so one series is bounded by the
calendar (about 252 rows a year) whatever the data volume; windows partitioned
by ticker therefore never put an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import safe_div, usable

KEY = ("ticker", "trade_date")
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume", "received_at")


def series_window(key: str = "ticker", order: str = "trade_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def current_bars(
    price_bars: DataFrame,
    key: tuple[str, ...] = KEY,
    version: str = "received_at",
    with_counts: bool = True,
) -> DataFrame:
    """One row per key: the delivery with the greatest ``version``.

    ``deliveries`` counts all rows of the key (repeats included) and ``corrected``
    is true when the key was delivered at more than one ``version``.  ``max_by``,
    ``count``, ``min`` and ``max`` all combine map-side, so only one partial row
    per key and input partition is shuffled, even for a key holding many copies.
    """
    values = [c for c in price_bars.columns if c not in key]
    aggs = [F.max_by(F.struct(*values), F.col(version)).alias("_bar")]
    extra: list[str] = []
    if with_counts:
        aggs += [
            F.count(F.lit(1)).alias("deliveries"),
            (F.min(version) < F.max(version)).alias("corrected"),
        ]
        extra = ["deliveries", "corrected"]
    return price_bars.groupBy(*key).agg(*aggs).select(*key, "_bar.*", *extra)


def price_series(current: DataFrame, price: str = "close") -> DataFrame:
    """Current bars whose ``price`` is neither null nor NaN."""
    return current.filter(usable(price))


def with_simple_return(
    series: DataFrame,
    price: str = "close",
    out: str = "ret",
    zero_to_zero: bool = False,
    key: str = "ticker",
    order: str = "trade_date",
) -> DataFrame:
    """``p[t] / p[t-1] - 1``; NULL on the first row and where the previous price is 0.

    ``zero_to_zero`` turns a move away from a zero price into a 0 return instead
    of NULL (a 0 -> 0 move stays NULL), as the clustering profile expects.
    """
    w = series_window(key, order)
    prev = F.lag(price).over(w)
    ret = safe_div(F.col(price), prev) - 1
    if zero_to_zero:
        ret = F.when((prev == 0) & (F.col(price) != 0), F.lit(0.0)).otherwise(ret)
    return series.withColumn(out, ret)


SERIES_COLUMNS = ("ticker", "trade_date", "close", "volume", "received_at")


def returns_series(price_bars: DataFrame, price: str = "close", **kw) -> DataFrame:
    """price_bars -> current bars -> usable series -> simple return ``ret``.

    Only the columns a series needs are kept before the dedup: the latest
    delivery is the same row whichever columns are carried, and the scan then
    reads only those columns.
    """
    cols = list(dict.fromkeys([*SERIES_COLUMNS[:2], price, *SERIES_COLUMNS[2:]]))
    narrow = price_bars.select(*cols)
    return with_simple_return(price_series(current_bars(narrow, with_counts=False), price), price, **kw)


def trailing_period(current: DataFrame, period: str = "5y", order: str = "trade_date") -> DataFrame:
    """Rows after ``last date - period`` (calendar years, 29 Feb -> 28 Feb); ``max`` keeps all.

    The last date is a scalar subquery: Spark computes it once, before the scan
    that filters on it.
    """
    if period == "max":
        return current
    if not period.endswith("y"):
        raise ValueError(f"unsupported period {period!r}; use '<n>y' or 'max'")
    years = int(period[:-1])
    start = current.select(F.add_months(F.max(order), -12 * years)).scalar()
    return current.filter(F.col(order) > start)


def monthly_bars(
    current: DataFrame,
    price: str = "close",
    key: str = "ticker",
    order: str = "trade_date",
) -> DataFrame:
    """Month's last usable close and adjusted close, summed volume and bar count.

    A plain grouped aggregate on (ticker, month): ``max_by`` keeps the last bar
    with a usable close, so no window is needed.
    """
    usable_rows = current.filter(usable(price)).withColumn("month", F.trunc(order, "month"))
    return usable_rows.groupBy(key, "month").agg(
        F.max_by(F.struct(F.col(price).alias("close"), F.col("adj_close")), F.col(order)).alias("_last"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ).select(key, "month", "_last.close", "_last.adj_close", "volume", "bars")


def check_adjusted_closes(bars: DataFrame, actions: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Each bar's adjusted close beside one ``rebuilt`` from its close and the payouts after it, with a ``status``.

    ``bars`` are current bars; ``actions`` are announced payouts, of which the last announcement counts.  Bars and
    payouts of a series are put in one order of dates: a payout takes its factor from the close before it, and a
    bar multiplies the factors after it.  Closes and amounts are both restated for splits, which change nothing.
    """
    paid = actions.where(F.col("kind").isin("dividend", "interest_on_equity")).groupBy("ticker", "ex_date", "kind")
    paid = paid.agg(F.max_by("amount", "received_at").alias("amount")).groupBy("ticker", F.col("ex_date").alias("trade_date"))
    payouts = paid.agg(F.sum(F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0))).alias("amount"))
    series = bars.where(usable("close") & (F.col("close") > 0)).select("ticker", "trade_date", "close", "adj_close")
    # A payout on a bar's day comes before that bar.
    events = series.withColumn("is_bar", F.lit(True)).unionByName(payouts.withColumn("is_bar", F.lit(False)), allowMissingColumns=True)
    onward = Window.partitionBy("ticker").orderBy("trade_date", "is_bar")
    backward = Window.partitionBy("ticker").orderBy(F.desc("trade_date"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_bar = F.max(F.when(F.col("is_bar"), F.col("trade_date"))).over(Window.partitionBy("ticker"))
    before = F.last("close", ignorenulls=True).over(onward.rowsBetween(Window.unboundedPreceding, -1))
    counts = ~F.col("is_bar") & before.isNotNull() & (F.col("trade_date") <= last_bar)
    factor = F.when(counts, 1 - F.col("amount") / before).otherwise(1.0)
    rebuilt = events.withColumn("factor", factor).withColumn("rebuilt", F.col("close") * F.product("factor").over(backward)).where("is_bar")
    ratio = F.when(usable("adj_close") & (F.col("rebuilt") != 0), F.col("adj_close") / F.col("rebuilt"))
    fits = ratio.between(1 - tolerance, 1 + tolerance)
    status = F.when(~usable("adj_close"), "missing").when(fits, "ok").otherwise("off")
    return rebuilt.select("ticker", "trade_date", "close", "adj_close", "rebuilt", ratio.alias("ratio"), status.alias("status"))
