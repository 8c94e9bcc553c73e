"""Per-series risk aggregates: growth, volatility, Sharpe, drawdown, VaR, CVaR, moments.

Each operator is a ``groupBy(ticker)`` over a series table.  Where a statistic
needs another per-series value first (the 5% quantile for CVaR, the latest
return for its percentile), that value is an unbounded window aggregate over
the same ``ticker`` partitioning, so the whole report runs on one exchange.
Quantiles are exact (``percentile`` interpolates linearly at (n-1)p); a series
is bounded by the calendar, so a group's values always fit one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import nan_to_null, safe_div, usable
from marketlake.functions.stats import (
    TRADING_DAYS,
    corrected_kurtosis,
    corrected_skewness,
    quantile_bin,
)
from marketlake.operators.series import (
    with_drawdown,
    with_rolling_sharpe,
    with_rolling_volatility,
)
from marketlake.operators.ranking import numbered, ranked

# Standard normal quantiles at 5% and 1%, used by the parametric VaR.
Z_95 = -1.6448536
Z_99 = -2.3263479

SQRT_YEAR = math.sqrt(TRADING_DAYS)


def risk_report(series: DataFrame, vol_window: int = 21, sharpe_window: int = 63) -> DataFrame:
    """One row per ticker: growth, volatility, Sharpe, drawdown, VaR, CVaR, moments, latest percentile.

    Windows run over the whole series first; rows are then kept only where the
    return, the rolling volatility and the rolling Sharpe are all defined (the
    warm-up trim), and the figures are aggregated over the kept rows.  The
    drawdown's running peak therefore still sees the warm-up rows.
    """
    stacked = with_drawdown(
        with_rolling_sharpe(with_rolling_volatility(series, window=vol_window), window=sharpe_window)
    )
    kept = stacked.filter(
        F.col("ret").isNotNull() & F.col("vol21").isNotNull() & F.col("sharpe63").isNotNull()
    )
    whole = Window.partitionBy("ticker")
    tagged = kept.select(
        "ticker",
        "trade_date",
        "close",
        "ret",
        "drawdown",
        F.percentile("ret", 0.05).over(whole).alias("_q05"),
        F.max_by("ret", "trade_date").over(whole).alias("_last_ret"),
    )
    g = tagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("close", "trade_date").alias("_first"),
        F.max_by("close", "trade_date").alias("_last"),
        F.avg("ret").alias("_mean"),
        F.stddev_samp("ret").alias("_sd"),
        F.min("drawdown").alias("_min_dd"),
        F.percentile("ret", 0.05).alias("_p05"),
        F.percentile("ret", 0.01).alias("_p01"),
        F.avg(F.when(F.col("ret") <= F.col("_q05"), F.col("ret"))).alias("_cvar"),
        F.skewness("ret").alias("_g1"),
        F.kurtosis("ret").alias("_g2"),
        F.count_if(F.col("ret") < F.col("_last_ret")).alias("_below"),
    )
    ratio = safe_div(F.col("_last"), F.col("_first"))
    sd = F.col("_sd")
    n = F.col("n")
    return g.select(
        "ticker",
        "n",
        ((ratio - 1) * 100).alias("total_return"),
        nan_to_null((F.pow(ratio, F.lit(float(TRADING_DAYS)) / n) - 1) * 100).alias("cagr"),
        (sd * SQRT_YEAR * 100).alias("ann_vol"),
        safe_div(F.col("_mean") * TRADING_DAYS, sd * SQRT_YEAR).alias("sharpe"),
        (F.col("_min_dd") * 100).alias("max_dd"),
        (F.lit(Z_95) * sd * 100).alias("var95_param"),
        (F.lit(Z_99) * sd * 100).alias("var99_param"),
        (F.col("_p05") * 100).alias("var95_hist"),
        (F.col("_p01") * 100).alias("var99_hist"),
        (F.col("_cvar") * 100).alias("cvar95"),
        F.when(sd == 0, F.lit(0.0)).otherwise(nan_to_null(corrected_skewness(F.col("_g1"), n))).alias("skew"),
        F.when(sd == 0, F.lit(0.0)).otherwise(nan_to_null(corrected_kurtosis(F.col("_g2"), n))).alias("kurt"),
        (safe_div(F.col("_below"), n) * 100).alias("latest_pct"),
    )


def risk_status(series: DataFrame) -> DataFrame:
    """Latest return, volatility, Sharpe ratio and drawdown per series, with the share of its rows that were
    less volatile and the mean of its worst returns (CVaR at 99%).

    Only rows with all three rolling statistics count.  A series has one row per trading date at most, so
    its statistics are exact.
    """
    full = with_drawdown(with_rolling_sharpe(with_rolling_volatility(series)))
    rows = full.filter(F.col("ret").isNotNull() & F.col("vol21").isNotNull() & F.col("sharpe63").isNotNull())
    g = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("trade_date", "ret", "vol21", "sharpe63", "drawdown"), "trade_date").alias("_last"),
        F.percentile("ret", F.lit(0.01)).alias("_q01"),
        F.collect_list(F.struct("ret", "vol21")).alias("_rows"),
    )
    calmer = F.size(F.filter("_rows", lambda r: r["vol21"] < F.col("_last.vol21") - 1e-12))
    worst = F.filter("_rows", lambda r: r["ret"] <= F.col("_q01"))
    total = F.aggregate(worst, F.lit(0.0), lambda s, r: s + r["ret"])
    return g.select(
        "ticker", "n", F.col("_last.trade_date").alias("last_date"),
        (F.col("_last.ret") * 100).alias("last_ret"), (F.col("_last.vol21") * 100).alias("last_vol"),
        F.col("_last.sharpe63").alias("last_sharpe"), (F.col("_last.drawdown") * 100).alias("last_drawdown"),
        (100 * calmer / F.col("n")).alias("vol_pct"), (100 * total / F.size(worst)).alias("cvar99"),
    )


def drawdown_screen(series: DataFrame, price: str = "close") -> DataFrame:
    """Current drawdown of each series from its highest price, ranked deepest first.

    A plain aggregate (no window over rows); the ranking runs over the per-ticker
    summary, one row per series.
    """
    g = series.groupBy("ticker").agg(
        F.max("trade_date").alias("last_date"),
        F.max_by(price, "trade_date").alias("last_close"),
        F.max(price).alias("max_close"),
    )
    g = g.withColumn(
        "current_dd", safe_div(F.col("last_close") - F.col("max_close"), F.col("max_close")) * 100
    )
    return ranked(g, F.col("current_dd").asc_nulls_last(), F.col("ticker"))


def volatility_levels(with_vol: DataFrame, vol: str = "vol21") -> DataFrame:
    """Quartiles, 90th percentile, mean and the latest value of each series' rolling volatility."""
    g = with_vol.groupBy("ticker").agg(
        F.count(vol).alias("n"),
        F.percentile(vol, [0.25, 0.5, 0.75, 0.9]).alias("_q"),
        F.avg(vol).alias("mean_vol"),
        F.max_by(vol, "trade_date").alias("latest_vol"),
    )
    return g.filter(F.col("n") >= 1).select(
        "ticker",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p90"),
        "mean_vol",
        "latest_vol",
    )


def return_histogram(series: DataFrame, ret: str = "ret", bins: int = 50) -> DataFrame:
    """Equal-width histogram of each series' returns, with the bins of the mean and latest return.

    Bin edges run from the series minimum to its maximum; the maximum is counted
    in the last bin and a constant series puts everything in bin 1.  Counting is
    a grouped aggregate on (ticker, bin); the empty bins come from the per-series
    summary exploded to ``bins`` rows.
    """
    rets = series.filter(F.col(ret).isNotNull())
    stats = rets.groupBy("ticker").agg(
        F.min(ret).alias("_lo"),
        F.max(ret).alias("_hi"),
        F.avg(ret).alias("mean_ret"),
        F.max_by(ret, "trade_date").alias("latest_ret"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = rets.join(stats.select("ticker", "_lo", "_w"), "ticker").withColumn(
        "bin", quantile_bin(F.col(ret), F.col("_lo"), F.col("_w"), bins)
    )
    counts = binned.groupBy("ticker", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(
        "ticker",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        "_lo",
        "_w",
        "mean_ret",
        "latest_ret",
    )
    out = grid.join(counts, ["ticker", "bin"], "left")
    return out.select(
        "ticker",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean_ret",
        "latest_ret",
        quantile_bin(F.col("mean_ret"), F.col("_lo"), F.col("_w"), bins).alias("mean_bin"),
        quantile_bin(F.col("latest_ret"), F.col("_lo"), F.col("_w"), bins).alias("latest_bin"),
    )


def sigma_bands(series: DataFrame, price: str = "close") -> DataFrame:
    """Mean, median, deviation, one- and two-sigma bands and the latest price's z-score."""
    g = series.groupBy("ticker").agg(
        F.count(price).alias("n"),
        F.avg(price).alias("mean"),
        F.percentile(price, 0.5).alias("median"),
        F.stddev_samp(price).alias("sd"),
        F.max_by(price, "trade_date").alias("latest"),
    )
    m, sd = F.col("mean"), F.col("sd")
    return g.select(
        "ticker",
        "n",
        "mean",
        "median",
        "sd",
        "latest",
        (m - sd).alias("lower1"),
        (m + sd).alias("upper1"),
        (m - 2 * sd).alias("lower2"),
        (m + 2 * sd).alias("upper2"),
        safe_div(F.col("latest") - m, sd).alias("z_latest"),
    )


def risk_return_profile(series: DataFrame, ret: str = "ret") -> DataFrame:
    """Mean and sample deviation of returns per asset (n >= 2), with the cross-asset means.

    The cross-asset means are a second aggregate over the per-asset rows (one row
    per ticker), attached as a scalar subquery.
    """
    per = series.groupBy("ticker").agg(
        F.count(ret).alias("n"), F.avg(ret).alias("mean_ret"), F.stddev_samp(ret).alias("sd_ret")
    ).filter(F.col("n") >= 2)
    return per.select(
        "*",
        per.select(F.avg("mean_ret")).scalar().alias("avg_mean"),
        per.select(F.avg("sd_ret")).scalar().alias("avg_sd"),
    )


def approx_var_screen(series: DataFrame, ret: str = "ret", accuracy: int = 10_000) -> DataFrame:
    """Approximate 95% and 99% historical VaR per series with ``percentile_approx``.

    ``percentile_approx`` keeps a bounded quantile sketch per group (relative rank
    error 1/accuracy), combines map-side and never holds a group's values, which
    makes it the screening choice for very long or very many series.
    """
    g = series.filter(F.col(ret).isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(ret, [0.05, 0.01], accuracy).alias("_q"),
    )
    return g.select("ticker", "n", (F.col("_q")[0] * 100).alias("var95"), (F.col("_q")[1] * 100).alias("var99"))


NUMERIC_BAR_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")


def exact_quantiles(long: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact linear-interpolation quantiles at (n-1)p of ``value`` per ``group``, for groups of any size.

    All rows are numbered in the order of group and value, so a large group spreads over many tasks.  A
    group's first number and size tell which two numbers each quantile lies between; only those rows are
    gathered.  Returns (group, _q) with ``_q`` the quantiles in ``probs`` order.
    """
    rows = numbered(long.select(group, value), F.col(group), F.col(value))
    groups = rows.groupBy(group).agg(F.min("position").alias("_first"), (F.count(F.lit(1)) - 1).alias("_last"))
    wanted = F.transform(F.array(*[F.lit(float(p)) for p in probs]), lambda p: F.col("_last") * p)
    groups = groups.select(group, "_first", wanted.alias("_at"))
    needed = F.flatten(F.transform("_at", lambda at: F.array(F.floor(at), F.ceil(at))))
    place = F.col("position") - F.col("_first")
    near = rows.join(F.broadcast(groups), group).where(F.array_contains(needed, place))
    found = near.groupBy(group, "_at").agg(F.map_from_entries(F.collect_set(F.struct(place.alias("k"), F.col(value)))).alias("_v"))

    def between(at: Column) -> Column:
        low, high = F.element_at("_v", F.floor(at)), F.element_at("_v", F.ceil(at))
        return low + (at - F.floor(at)) * (high - low)

    return found.select(group, F.transform("_at", between).alias("_q"))


def describe_columns(df: DataFrame, columns=NUMERIC_BAR_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column.

    Columns are unpivoted to (column_name, value); NaN and NULL values are left
    out.  Moments and extremes are partial aggregates; the quartiles come from
    :func:`exact_quantiles`, which never holds a whole column in one task.  A column
    without usable values has count 0 and no statistics.
    """
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    long = long.filter(usable("value"))
    g = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(g.join(q, "column_name")), "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).alias("count"),
        "mean",
        "sd",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, NaNs (double columns) and blank texts (string columns) per column, in one pass."""
    from marketlake.functions.columns import is_blank

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType.typeName()
        aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        aggs.append((F.count_if(F.isnan(c)) if t in ("double", "float") else F.lit(0).cast("bigint")).alias(f"a__{field.name}"))
        aggs.append((F.count_if(is_blank(c)) if t == "string" else F.lit(0).cast("bigint")).alias(f"b__{field.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n__{field.name}").alias("nulls"),
                F.col(f"a__{field.name}").alias("nans"),
                F.col(f"b__{field.name}").alias("blanks"),
            )
            for field in df.schema.fields
        ]
    )
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(rows).alias("_c")
    ).select("table_name", "_c.column_name", "rows", "_c.nulls", "_c.nans", "_c.blanks")
