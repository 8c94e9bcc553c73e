"""Jobs over universes of series: member bars, aligned panels, dollar conversion, calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import safe_div, usable
from marketlake.operators import bars as B
from marketlake.operators import calendar as C
from marketlake.operators import panels as P
from marketlake.operators import regression as G
from marketlake.operators.clustering import AssetClusters, cluster_profiles
from marketlake.plans.prices import (
    CURRENT_BARS_CTE,
    SERIES_CTES,
    load_current,
    load_series,
    sql_usable,
)
from marketlake.session import cut_lineage
from marketlake.sources.tables import FX_RATES, HOLIDAYS, UNIVERSE_MEMBERS, read_table

BENCHMARK = "^UMKT"


def _members(spark: SparkSession, base: str, universe: str) -> DataFrame:
    return P.universe_members(read_table(spark, base, UNIVERSE_MEMBERS), universe)


def universe_bars(spark: SparkSession, base: str, universe: str = "global") -> DataFrame:
    """Current bars of a universe's members with their display attributes."""
    cur = load_current(spark, base, columns=["close"]).select("ticker", "trade_date", "close")
    return P.with_member_attributes(cur, _members(spark, base, universe)).select(
        "ticker", "trade_date", "close", "name", "country", "currency", "label"
    )


MEMBERS_CTE = """mem AS (SELECT DISTINCT ON (ticker) ticker, name, country, attrs FROM universe_members
  WHERE universe = '{u}')"""

UNIVERSE_BARS_SQL = f"""WITH {CURRENT_BARS_CTE},
{MEMBERS_CTE.format(u='global')}
SELECT cur.ticker, trade_date, close, name, country, attrs['currency'] AS currency,
  name || ' (' || country || ')' AS label
FROM cur JOIN mem ON cur.ticker = mem.ticker"""


def common_date_panel(spark: SparkSession, base: str, universe: str = "global") -> DataFrame:
    """Usable closes of a universe's members on the dates where all of them have one."""
    cur = load_current(spark, base, columns=["close"])
    member_bars = P.restrict_to(B.price_series(cur), _members(spark, base, universe))
    return P.common_dates(member_bars.select("ticker", "trade_date", "close"))


COMMON_DATE_PANEL_SQL = f"""WITH {CURRENT_BARS_CTE},
{MEMBERS_CTE.format(u='global')},
mb AS (SELECT cur.ticker, trade_date, close FROM cur JOIN mem ON cur.ticker = mem.ticker WHERE {sql_usable('close')}),
full_dates AS (SELECT trade_date FROM mb GROUP BY trade_date
  HAVING count(DISTINCT ticker) = (SELECT count(DISTINCT ticker) FROM mb))
SELECT ticker, trade_date, close FROM mb WHERE trade_date IN (SELECT trade_date FROM full_dates)"""


def all_dates_panel(spark: SparkSession, base: str, universe: str = "global") -> DataFrame:
    """Daily panel of a universe on the union of its dates, forward-filled, with returns."""
    cur = load_current(spark, base, columns=["close"])
    member_bars = P.restrict_to(B.price_series(cur), _members(spark, base, universe)).select(
        F.lit(universe).alias("universe"), "ticker", "trade_date", "close"
    )
    panel = P.forward_filled_panel(member_bars, "close", "trade_date", "close_ffill")
    return P.with_return_on(panel, "close_ffill", "trade_date").select("ticker", "trade_date", "close_ffill", "ret")


ALL_DATES_PANEL_SQL = f"""WITH {CURRENT_BARS_CTE},
{MEMBERS_CTE.format(u='global')},
mb AS (SELECT cur.ticker, trade_date, close FROM cur JOIN mem ON cur.ticker = mem.ticker WHERE {sql_usable('close')}),
grid AS (SELECT t.ticker, d.trade_date FROM (SELECT DISTINCT ticker FROM mb) t, (SELECT DISTINCT trade_date FROM mb) d),
f AS (SELECT g.ticker, g.trade_date,
        last_value(mb.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.trade_date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_ffill
      FROM grid g LEFT JOIN mb ON g.ticker = mb.ticker AND g.trade_date = mb.trade_date)
SELECT ticker, trade_date, close_ffill,
  CASE WHEN lag(close_ffill) OVER w = 0 THEN NULL ELSE close_ffill / lag(close_ffill) OVER w - 1 END AS ret
FROM f WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""

RATES_CTE = """rates AS (SELECT rate_date AS trade_date, max(rate) AS rate FROM fx_rates
  WHERE pair = 'USDBRL' AND rate IS NOT NULL GROUP BY rate_date)"""


def bars_in_dollars(spark: SparkSession, base: str) -> DataFrame:
    """Local-currency series converted to dollars with the same day's USDBRL rate."""
    series = load_series(spark, base).filter(F.col("ticker").endswith(".SA") | (F.col("ticker") == BENCHMARK))
    rates = P.usd_rates(read_table(spark, base, FX_RATES))
    return P.convert_currency(series, rates).select("ticker", "trade_date", "close", "rate", "usd_close")


BARS_IN_DOLLARS_SQL = f"""WITH {SERIES_CTES},
{RATES_CTE}
SELECT ticker, ser.trade_date, close, rate, CASE WHEN rate = 0 THEN NULL ELSE close / rate END AS usd_close
FROM ser JOIN rates ON ser.trade_date = rates.trade_date
WHERE ends_with(ticker, '.SA') OR ticker = '^UMKT'"""


def benchmark_return_pairs(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Each series' daily return paired with the benchmark's on the same date."""
    return P.benchmark_pairs(load_series(spark, base), benchmark).select("ticker", "trade_date", "ret", "bench_ret")


BENCHMARK_RETURN_PAIRS_SQL = f"""WITH {SERIES_CTES},
b AS (SELECT trade_date, ret AS bench_ret FROM ser WHERE ticker = '^UMKT' AND ret IS NOT NULL)
SELECT ticker, ser.trade_date, ret, bench_ret FROM ser JOIN b ON ser.trade_date = b.trade_date
WHERE ticker <> '^UMKT' AND ret IS NOT NULL"""


def local_index_in_dollars(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """The benchmark in local currency and in dollars, both rebased to 100 at the first common date."""
    series = load_series(spark, base).filter(F.col("ticker") == benchmark)
    rates = P.usd_rates(read_table(spark, base, FX_RATES))
    conv = P.convert_currency(series, rates)
    first = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return conv.select(
        "trade_date",
        "close",
        "rate",
        "usd_close",
        (safe_div(F.col("close"), F.first("close").over(first)) * 100).alias("rebased_local"),
        (safe_div(F.col("usd_close"), F.first("usd_close").over(first)) * 100).alias("rebased_usd"),
    )


LOCAL_INDEX_IN_DOLLARS_SQL = f"""WITH {SERIES_CTES},
{RATES_CTE},
j AS (SELECT ser.trade_date, close, rate, CASE WHEN rate = 0 THEN NULL ELSE close / rate END AS usd_close
      FROM ser JOIN rates ON ser.trade_date = rates.trade_date WHERE ticker = '^UMKT'),
f AS (SELECT *, first_value(close) OVER (ORDER BY trade_date) AS c0, first_value(usd_close) OVER (ORDER BY trade_date) AS u0 FROM j)
SELECT trade_date, close, rate, usd_close,
  CASE WHEN c0 = 0 THEN NULL ELSE close / c0 * 100 END AS rebased_local,
  CASE WHEN u0 = 0 THEN NULL ELSE usd_close / u0 * 100 END AS rebased_usd
FROM f"""


def _monthly_members(spark: SparkSession, base: str, universe: str) -> DataFrame:
    monthly = B.monthly_bars(load_current(spark, base, columns=["close", "adj_close", "volume"]))
    return P.restrict_to(monthly, _members(spark, base, universe))


def global_index_panel(spark: SparkSession, base: str, universe: str = "global") -> DataFrame:
    """Monthly panel of a universe's indices on all months, forward-filled and rebased to 100."""
    monthly = _monthly_members(spark, base, universe).select(
        F.lit(universe).alias("universe"), "ticker", "month", "close"
    )
    panel = P.forward_filled_panel(monthly, "close", "month", "close_ffill")
    first = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    panel = panel.withColumn("rebased", safe_div(F.col("close_ffill"), F.first("close_ffill").over(first)) * 100)
    labels = _members(spark, base, universe).select("ticker", P.display_label().alias("label"))
    return panel.join(F.broadcast(labels), "ticker").select("ticker", "month", "close_ffill", "rebased", "label")


MONTHLY_CTES = f"""{CURRENT_BARS_CTE},
u AS (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month FROM cur WHERE {sql_usable('close')}),
mc AS (SELECT ticker, month, close FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, month ORDER BY trade_date DESC) AS rn FROM u) t
      WHERE rn = 1)"""

GLOBAL_INDEX_PANEL_SQL = f"""WITH {MONTHLY_CTES},
{MEMBERS_CTE.format(u='global')},
mm AS (SELECT mc.ticker, month, close FROM mc JOIN mem ON mc.ticker = mem.ticker),
grid AS (SELECT t.ticker, m.month FROM (SELECT DISTINCT ticker FROM mm) t, (SELECT DISTINCT month FROM mm) m),
f AS (SELECT g.ticker, g.month,
        last_value(mm.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.month
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_ffill
      FROM grid g LEFT JOIN mm ON g.ticker = mm.ticker AND g.month = mm.month),
r AS (SELECT *, first_value(close_ffill) OVER (PARTITION BY ticker ORDER BY month) AS b FROM f)
SELECT r.ticker, month, close_ffill, CASE WHEN b = 0 THEN NULL ELSE close_ffill / b * 100 END AS rebased,
  name || ' (' || country || ')' AS label
FROM r JOIN mem ON r.ticker = mem.ticker"""


def _stored_monthly_members(spark: SparkSession, base: str, universe: str) -> DataFrame:
    """Monthly closes of a universe's members, written once because every trim reads them again."""
    return cut_lineage(_monthly_members(spark, base, universe).select(F.lit(universe).alias("universe"), "ticker", "month", "close"))


def emerging_trend_panel(spark: SparkSession, base: str, universe: str = "emerging", coverage: float = 0.8) -> DataFrame:
    """Monthly trend deviation of a universe's well covered indices at the last complete month, normalized."""
    monthly = _stored_monthly_members(spark, base, universe)
    kept, months = P.complete_months(monthly, coverage)
    found = G.member_trend_deviation(monthly.join(kept, "ticker", "left_semi"), months)
    return found.select("ticker", "last_month", "dev", "norm", "rank")


def business_day_calendar(spark: SparkSession, base: str, n: int = 21, calendar: str = "br_exchange") -> DataFrame:
    """The next ``n`` business days after each ticker's last current bar."""
    last = load_current(spark, base, columns=[]).groupBy("ticker").agg(F.max("trade_date").alias("last_date"))
    return C.next_business_days(last, read_table(spark, base, HOLIDAYS), n, calendar)


BUSINESS_DAY_CALENDAR_SQL = f"""WITH {CURRENT_BARS_CTE},
l AS (SELECT ticker, max(trade_date) AS last_date FROM cur GROUP BY ticker),
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE calendar = 'br_exchange'),
c AS (SELECT l.ticker, CAST(l.last_date + CAST(s.i AS INTEGER) AS DATE) AS d
      FROM l, range(1, 21 * 3 + 400) s(i)),
b AS (SELECT ticker, d, row_number() OVER (PARTITION BY ticker ORDER BY d) AS k FROM c
      WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM h))
SELECT ticker, CAST(k AS INT) AS k, d AS business_date FROM b WHERE k <= 21"""


def bar_quality_report(spark: SparkSession, base: str, calendar: str = "br_exchange") -> DataFrame:
    """Per ticker, missing trading days, bars on closed days, unusable or implausible closes, and corrections."""
    holidays = read_table(spark, base, HOLIDAYS)
    bars = C.with_open_day(load_current(spark, base, with_counts=True, columns=["high", "low", "close"]), holidays, calendar)
    below = usable("low") & (F.col("close") < F.col("low"))
    above = usable("high") & (F.col("close") > F.col("high"))
    report = bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if("is_open").alias("open_day_bars"),
        F.count_if(~F.col("is_open")).alias("closed_day_bars"),
        F.count_if(~usable("close")).alias("no_close"),
        F.count_if(usable("close") & (F.col("close") <= 0)).alias("non_positive"),
        F.count_if(usable("close") & (below | above)).alias("out_of_range"),
        F.count_if("corrected").alias("corrected"),
    )
    weekdays = C.weekdays_through(F.col("last_date")) - C.weekdays_through(F.date_sub("first_date", 1))
    on_weekdays = C.holiday_dates(holidays, calendar).where(~F.dayofweek("d").isin(1, 7))
    closed = F.coalesce(on_weekdays.select(F.collect_set("d")).scalar(), F.array().cast("array<date>"))
    between = F.size(F.array_intersect(F.sequence("first_date", "last_date"), closed))
    return report.select(
        "ticker", "first_date", "last_date", "bars", (weekdays - between - F.col("open_day_bars")).cast("long").alias("missing_days"),
        "closed_day_bars", "no_close", "non_positive", "out_of_range", "corrected",
    )


BAR_QUALITY_REPORT_SQL = f"""WITH {CURRENT_BARS_CTE},
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE calendar = 'br_exchange' AND holiday_date IS NOT NULL),
k AS (SELECT ticker, trade_date, count(DISTINCT received_at) > 1 AS corrected FROM price_bars GROUP BY ALL),
b AS (SELECT cur.*, k.corrected, isodow(trade_date) <= 5 AND trade_date NOT IN (SELECT holiday_date FROM h) AS is_open,
        {sql_usable('close')} AS has_close, {sql_usable('low')} AS has_low, {sql_usable('high')} AS has_high
      FROM cur JOIN k USING (ticker, trade_date)),
r AS (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars,
        count(*) FILTER (WHERE is_open) AS open_bars, count(*) FILTER (WHERE NOT is_open) AS closed_day_bars,
        count(*) FILTER (WHERE NOT has_close) AS no_close, count(*) FILTER (WHERE has_close AND close <= 0) AS non_positive,
        count(*) FILTER (WHERE has_close AND ((has_low AND close < low) OR (has_high AND close > high))) AS out_of_range,
        count(*) FILTER (WHERE corrected) AS corrected
      FROM b GROUP BY ticker),
days AS (SELECT ticker, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS d FROM r),
o AS (SELECT ticker, count(*) AS n FROM days WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM h) GROUP BY ticker)
SELECT r.ticker, first_date, last_date, bars, coalesce(o.n, 0) - open_bars AS missing_days, closed_day_bars, no_close,
  non_positive, out_of_range, corrected
FROM r LEFT JOIN o ON r.ticker = o.ticker"""


def emerging_monthly_returns(spark: SparkSession, base: str, universe: str = "emerging", coverage: float = 0.8) -> DataFrame:
    """Monthly returns of a universe's members on common months, without members that lack too many months."""
    monthly = _stored_monthly_members(spark, base, universe)
    return P.common_monthly_returns(monthly, coverage).select("ticker", "month", "ret")


COMPLETE_MONTHS_CTES = f"""{MONTHLY_CTES},
{MEMBERS_CTE.format(u='emerging')},
mm AS (SELECT mc.ticker, month, close FROM mc JOIN mem ON mc.ticker = mem.ticker),
kept AS (SELECT ticker, min(month) AS began FROM mm GROUP BY ticker
  HAVING count(*) >= (SELECT floor(0.8 * count(DISTINCT month)) FROM mm)),
pm AS (SELECT month, count(kept.ticker) AS closes, count(kept.ticker) FILTER (WHERE close = 0) AS zeros
  FROM mm LEFT JOIN kept ON mm.ticker = kept.ticker GROUP BY month),
s1 AS (SELECT * FROM pm WHERE NOT (month = (SELECT max(month) FROM pm) AND zeros = (SELECT count(*) FROM kept))),
s2 AS (SELECT * FROM s1 WHERE NOT (month = (SELECT max(month) FROM s1) AND closes < (SELECT count(*) FROM kept)))"""

EMERGING_MONTHLY_RETURNS_SQL = f"""WITH {COMPLETE_MONTHS_CTES},
f AS (SELECT kept.ticker, pm.month, last_value(mm.close IGNORE NULLS) OVER (PARTITION BY kept.ticker ORDER BY pm.month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
      FROM kept CROSS JOIN pm LEFT JOIN mm ON mm.ticker = kept.ticker AND mm.month = pm.month),
p AS (SELECT *, lag(v) OVER w AS pv, lag(month) OVER w AS prior FROM f WINDOW w AS (PARTITION BY ticker ORDER BY month))
SELECT ticker, month, CASE WHEN pv <> 0 THEN v / pv - 1 END AS ret FROM p
WHERE month IN (SELECT month FROM s2) AND prior >= (SELECT max(began) FROM kept)"""


EMERGING_TREND_PANEL_SQL = f"""WITH {COMPLETE_MONTHS_CTES},
x AS (SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS DOUBLE) AS x FROM s2),
p AS (SELECT mm.ticker, x.month, x.x, mm.close FROM mm JOIN x ON x.month = mm.month WHERE mm.ticker IN (SELECT ticker FROM kept)),
g AS (SELECT ticker, max(month) AS last_month, CASE WHEN count(*) = 2 OR min(close) = max(close) THEN 0
    ELSE arg_max(close, x) - (regr_intercept(close, x) + regr_slope(close, x) * max(x)) END AS dev
  FROM p GROUP BY ticker HAVING count(*) >= 2 AND max(month) = (SELECT max(month) FROM s2)),
n AS (SELECT *, CASE WHEN (SELECT max(abs(dev)) FROM g) <> 0 THEN dev / (SELECT max(abs(dev)) FROM g) END AS norm FROM g)
SELECT ticker, last_month, dev, norm, row_number() OVER (ORDER BY norm NULLS LAST, ticker) AS rank FROM n"""


def _vol_rows(spark: SparkSession, base: str) -> DataFrame:
    from marketlake.operators.series import with_rolling_volatility

    rows = with_rolling_volatility(load_series(spark, base))
    return rows.filter(F.col("ret").isNotNull() & F.col("vol21").isNotNull())


def trend_screen(spark: SparkSession, base: str) -> DataFrame:
    """Series ranked by linear-trend slope, with fit quality, significance and distances."""
    return G.trend_screen(load_series(spark, base))


def capm_screen(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """CAPM regression of every series' daily returns on the benchmark's."""
    return G.capm(P.benchmark_pairs(load_series(spark, base), benchmark))


def return_vol_fit_line(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of daily return on annualized rolling volatility, on a 200-point grid."""
    return G.fit_line_grid(_vol_rows(spark, base))


def confidence_ellipse(spark: SparkSession, base: str) -> DataFrame:
    """95% confidence ellipse of (volatility, return) per series, with a 300-point outline."""
    return G.confidence_ellipse(_vol_rows(spark, base))


def p_value_sql(r2: str, nu: str) -> str:
    """Two-sided Student-t p-value of a regression slope from R² and the degrees of freedom.

    Same finite series as the Spark expression, with each term's coefficient
    product written through log-gamma.
    """
    c2 = f"(1 - {r2})"
    even = "lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)"
    odd = "lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)"
    term = (
        f"CASE WHEN k = 0 THEN 1.0 WHEN {c2} <= 0 THEN 0.0 "
        f"ELSE exp(k * ln({c2}) + CASE WHEN {nu} % 2 = 0 THEN {even} ELSE {odd} END) END"
    )
    s = f"coalesce(list_sum(list_transform(range(CAST(floor({nu} / 2) AS BIGINT)), lambda k: {term})), 0.0)"
    p_even = f"1 - sqrt({r2}) * {s}"
    p_odd = f"1 - 2 / pi() * (asin(sqrt({r2})) + sqrt({r2}) * sqrt({c2}) * {s})"
    return (
        f"CASE WHEN {r2} IS NULL OR {nu} < 1 THEN NULL WHEN {r2} >= 1 THEN 0.0 "
        f"ELSE greatest(least(CASE WHEN {nu} % 2 = 0 THEN {p_even} ELSE {p_odd} END, 1.0), 0.0) END"
    )


TREND_SCREEN_SQL = f"""WITH {SERIES_CTES},
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS DOUBLE) AS x,
        {('CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200 '
          'THEN avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END')} AS ma
      FROM ser),
g AS (SELECT ticker, count(*) AS n, regr_slope(close, x) AS slope, regr_intercept(close, x) AS intercept,
        regr_r2(close, x) AS r2raw, regr_sxx(close, x) AS sxx, regr_syy(close, x) AS syy,
        arg_max(close, x) AS last_close, arg_max_null(ma, x) AS ma_last
      FROM p GROUP BY ticker HAVING count(*) >= 3),
h AS (SELECT *, CASE WHEN syy > 0 THEN greatest(least(r2raw, 1.0), 0.0) END AS r2,
        intercept + slope * (n - 1) AS fit_last FROM g),
s AS (SELECT *, CASE WHEN syy > 0 THEN sqrt((1 - r2) * syy / sxx / (n - 2)) END AS se, n - 2 AS nu FROM h)
SELECT ticker, n, slope, intercept, r2, se, CASE WHEN se > 0 THEN {p_value_sql('r2', 'nu')} END AS p_value,
  CASE WHEN fit_last = 0 THEN NULL ELSE (last_close - fit_last) / fit_last * 100 END AS dev_last_pct,
  CASE WHEN ma_last = 0 THEN NULL ELSE (last_close - ma_last) / ma_last * 100 END AS ma_dist_pct,
  CAST(row_number() OVER (ORDER BY slope DESC NULLS LAST, ticker) AS INT) AS rank
FROM s"""

CAPM_SCREEN_SQL = f"""WITH {SERIES_CTES},
b AS (SELECT trade_date, ret AS bench_ret FROM ser WHERE ticker = '^UMKT' AND ret IS NOT NULL),
pr AS (SELECT ticker, ret, bench_ret FROM ser JOIN b ON ser.trade_date = b.trade_date
       WHERE ticker <> '^UMKT' AND ret IS NOT NULL),
g AS (SELECT ticker, count(*) AS n, regr_slope(ret, bench_ret) AS beta, regr_intercept(ret, bench_ret) AS icpt,
        regr_r2(ret, bench_ret) AS r2raw, regr_sxx(ret, bench_ret) AS sxx, regr_syy(ret, bench_ret) AS syy,
        regr_sxy(ret, bench_ret) AS sxy
      FROM pr GROUP BY ticker HAVING count(*) >= 3),
h AS (SELECT *, CASE WHEN syy > 0 THEN greatest(least(r2raw, 1.0), 0.0) END AS r2,
        CASE WHEN sxx = 0 THEN NULL ELSE sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS se,
        n - 2 AS nu FROM g)
SELECT ticker, n, beta, icpt * 252 AS alpha, r2, se,
  CASE WHEN r2 IS NULL OR se = 0 THEN NULL ELSE beta / se END AS t_stat,
  CASE WHEN r2 IS NULL OR se = 0 THEN NULL ELSE {p_value_sql('r2', 'nu')} END AS p_value,
  CAST(row_number() OVER (ORDER BY beta DESC NULLS LAST, ticker) AS INT) AS rank
FROM h"""

VOL_ROWS_CTE = f"""{SERIES_CTES},
vr AS (SELECT ticker, trade_date, ret, CASE WHEN count(ret) OVER w = 21 THEN stddev_samp(ret) OVER w * sqrt(252) END AS vol21
       FROM ser WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
rows_ AS (SELECT * FROM vr WHERE ret IS NOT NULL AND vol21 IS NOT NULL)"""

RETURN_VOL_FIT_LINE_SQL = f"""WITH {VOL_ROWS_CTE},
g AS (SELECT ticker, regr_slope(ret, vol21) AS slope, regr_intercept(ret, vol21) AS intercept,
        min(vol21) AS lo, max(vol21) AS hi FROM rows_ GROUP BY ticker HAVING count(*) >= 2 AND max(vol21) > min(vol21))
SELECT ticker, CAST(i AS INT) AS i, lo + i * (hi - lo) / 199 AS x, intercept + slope * (lo + i * (hi - lo) / 199) AS y,
  slope, intercept
FROM g, range(0, 200) t(i)"""

CONFIDENCE_ELLIPSE_SQL = f"""WITH {VOL_ROWS_CTE},
g AS (SELECT ticker, var_samp(vol21) AS a, var_samp(ret) AS c, covar_samp(vol21, ret) AS b,
        avg(vol21) AS mx, avg(ret) AS my FROM rows_ GROUP BY ticker HAVING count(*) >= 2),
e AS (SELECT *, greatest((a + c) / 2 + sqrt(pow((a - c) / 2, 2) + b * b), 0) AS l1,
        greatest((a + c) / 2 - sqrt(pow((a - c) / 2, 2) + b * b), 0) AS l2,
        atan2(2 * b, a - c) / 2 AS angle, sqrt(-2 * ln(0.05)) AS k FROM g),
f AS (SELECT *, k * sqrt(l1) AS semi_major, k * sqrt(l2) AS semi_minor FROM e)
SELECT ticker, CAST(j AS INT) AS j,
  mx + semi_major * cos(2 * pi() * j / 299) * cos(angle) - semi_minor * sin(2 * pi() * j / 299) * sin(angle) AS x,
  my + semi_major * cos(2 * pi() * j / 299) * sin(angle) + semi_minor * sin(2 * pi() * j / 299) * cos(angle) AS y,
  semi_major, semi_minor, angle
FROM f, range(0, 300) t(j)"""


def _profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample deviation of daily returns per asset; a move away from a zero price counts as 0."""
    series = load_series(spark, base, zero_to_zero=True)
    return (
        series.groupBy("ticker")
        .agg(F.count("ret").alias("_n"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("sd_ret"))
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )


def fit_asset_clusters(spark: SparkSession, base: str) -> AssetClusters:
    """Fit and store the asset clusters once, for the jobs below to read."""
    return cluster_profiles(_profile(spark, base))


def asset_clustering(spark: SparkSession, base: str, fit: AssetClusters | None = None) -> DataFrame:
    """Assets in four k-means clusters of standardized mean and deviation of daily returns."""
    fit = fit or fit_asset_clusters(spark, base)
    return fit.assets.select("ticker", "mean_ret", "sd_ret", "z_mean", "z_sd", "cluster")


def asset_cluster_centroids(spark: SparkSession, base: str, fit: AssetClusters | None = None) -> DataFrame:
    """Fitted cluster centroids with the standardization parameters used."""
    return (fit or fit_asset_clusters(spark, base)).centroids


def asset_cluster_sizes(spark: SparkSession, base: str, fit: AssetClusters | None = None) -> DataFrame:
    """Number and names of the assets in each cluster."""
    return asset_clustering(spark, base, fit).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("assets"), F.sort_array(F.collect_list("ticker")).alias("tickers")
    )


def return_correlations(spark: SparkSession, base: str, universe: str = "global") -> DataFrame:
    """Pearson correlation of daily returns between every two members of a universe on the dates they share."""
    ret = P.restrict_to(load_series(spark, base), _members(spark, base, universe)).filter(F.col("ret").isNotNull())
    a = ret.select("trade_date", F.col("ticker").alias("ticker_a"), F.col("ret").alias("_a"))
    b = ret.select("trade_date", F.col("ticker").alias("ticker_b"), F.col("ret").alias("_b"))
    moves = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    return (
        a.join(b, "trade_date")
        .filter(F.col("ticker_a") < F.col("ticker_b"))
        .groupBy("ticker_a", "ticker_b")
        .agg(F.count(F.lit(1)).alias("n"), F.when(moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("_a", "_b")))).alias("corr"))
        .filter(F.col("n") >= 2)
    )


RETURN_CORRELATIONS_SQL = f"""WITH {SERIES_CTES},
r AS (SELECT ticker, trade_date, ret FROM ser WHERE ret IS NOT NULL
      AND ticker IN (SELECT ticker FROM universe_members WHERE universe = 'global'))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
  CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS corr
FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.ticker < b.ticker GROUP BY ALL HAVING count(*) >= 2"""
