"""Per-series window operators.

Every operator takes a series table (one row per ticker and date, see
:mod:`marketlake.operators.bars`) and adds columns computed over
``Window.partitionBy(ticker).orderBy(trade_date)``.  Operators that stack
windows (a window over a window result) use one ``select`` per level; all
levels share the single exchange on ``ticker`` and the sort on date.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import nan_to_null, safe_div
from marketlake.functions.stats import TRADING_DAYS, rolling
from marketlake.operators.bars import series_window


def with_log_return(series: DataFrame, price: str = "close", out: str = "log_ret") -> DataFrame:
    """``ln(p[t] / p[t-1])``; NULL on the first row and where either price is 0."""
    prev = F.lag(price).over(series_window())
    cur = F.col(price)
    return series.withColumn(
        out, F.when((prev != 0) & (cur != 0), nan_to_null(F.log(safe_div(cur, prev))))
    )


def with_cumulative_return(series: DataFrame, ret: str = "ret", out: str = "cum_ret") -> DataFrame:
    """``prod(1 + r) - 1`` over the non-null returns up to each row; NULL where ``r`` is NULL.

    ``product`` is used rather than ``exp(sum(log(1 + r)))``, which breaks at r = -1.
    """
    cum = series_window().rowsBetween(Window.unboundedPreceding, 0)
    r = F.col(ret)
    return series.withColumn(out, F.when(r.isNotNull(), F.product(F.lit(1.0) + r).over(cum) - 1))


def with_rolling_volatility(
    series: DataFrame, ret: str = "ret", window: int = 21, annualize: bool = True, out: str = "vol21"
) -> DataFrame:
    """Sample deviation of the return over ``window`` rows, times sqrt(252) when annualized."""
    sd = rolling(F.stddev_samp, ret, window, series_window())
    if annualize:
        sd = sd * math.sqrt(TRADING_DAYS)
    return series.withColumn(out, sd)


def with_rolling_stats(
    series: DataFrame, col: str = "close", window: int = 21, suffix: str | None = None
) -> DataFrame:
    """Trailing min, mean, max, sum and sample deviation over ``window`` rows."""
    w = series_window()
    sfx = suffix if suffix is not None else str(window)
    return series.select(
        "*",
        rolling(F.min, col, window, w).alias(f"min{sfx}"),
        rolling(F.avg, col, window, w).alias(f"mean{sfx}"),
        rolling(F.max, col, window, w).alias(f"max{sfx}"),
        rolling(F.sum, col, window, w).alias(f"sum{sfx}"),
        rolling(F.stddev_samp, col, window, w).alias(f"sd{sfx}"),
    )


def with_rolling_sharpe(series: DataFrame, ret: str = "ret", window: int = 63, out: str = "sharpe63") -> DataFrame:
    """``mean(r) * 252 / (sd(r) * sqrt(252))`` over ``window`` rows; NULL when the deviation is 0."""
    w = series_window()
    mean = rolling(F.avg, ret, window, w)
    sd = rolling(F.stddev_samp, ret, window, w)
    return series.withColumn(out, safe_div(mean * TRADING_DAYS, sd * math.sqrt(TRADING_DAYS)))


def with_drawdown(series: DataFrame, price: str = "close") -> DataFrame:
    """Running peak and ``(p - peak) / peak``; NULL when the peak is 0."""
    cum = series_window().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(price).over(cum)
    return series.withColumn("peak", peak).withColumn(
        "drawdown", safe_div(F.col(price) - F.col("peak"), F.col("peak"))
    )


def with_turning_points(series: DataFrame, price: str = "close", out: str = "kind") -> DataFrame:
    """``peak`` if strictly above both neighbours, ``trough`` if strictly below; plateaus are neither.

    The first and last rows have one neighbour and are never turning points.
    """
    w = series_window()
    prev, nxt, cur = F.lag(price).over(w), F.lead(price).over(w), F.col(price)
    return series.withColumn(
        out,
        F.when((cur > prev) & (cur > nxt), F.lit("peak")).when((cur < prev) & (cur < nxt), F.lit("trough")),
    )


def with_rebased(series: DataFrame, price: str = "close", base: float = 100.0, out: str = "rebased") -> DataFrame:
    """``p / first p * base``; NULL when the first price is 0."""
    first = F.first(price).over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    return series.withColumn(out, safe_div(F.col(price), first) * base)


def with_moving_average_distance(
    series: DataFrame, price: str = "close", window: int = 200
) -> DataFrame:
    """Trailing ``window``-row mean and the percentage distance of the price from it."""
    ma = f"ma{window}"
    out = series.withColumn(ma, rolling(F.avg, price, window, series_window()))
    return out.withColumn("ma_dist_pct", safe_div(F.col(price) - F.col(ma), F.col(ma)) * 100)


def with_position(series: DataFrame, out: str = "x") -> DataFrame:
    """0-based row position in date order."""
    return series.withColumn(out, (F.row_number().over(series_window()) - 1).cast("bigint"))


def with_trend_fit(series: DataFrame, price: str = "close") -> DataFrame:
    """Least-squares line of price on position over the whole series, and each row's deviation.

    ``fit`` and ``dev_pct`` are NULL for a series of one row.  The fit uses
    ``regr_*`` aggregates over the unbounded per-series window.
    """
    pos = with_position(series)
    whole = Window.partitionBy("ticker")
    n = F.count(price).over(whole)
    slope = F.regr_slope(price, "x").over(whole)
    intercept = F.regr_intercept(price, "x").over(whole)
    fitted = pos.withColumn("fit", F.when(n >= 2, intercept + slope * F.col("x")))
    return fitted.withColumn("dev_pct", safe_div(F.col(price) - F.col("fit"), F.col("fit")) * 100)


def last_rows(series: DataFrame, n: int = 5, out: str = "rank") -> DataFrame:
    """The ``n`` latest rows of each series, ``rank`` 1 being the latest."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    return series.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)
