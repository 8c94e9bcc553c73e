"""Jobs over vendor price bars: current bars, series statistics and per-series risk.

Every job takes ``(spark, base)``, ``base`` being the folder that holds the
landing tables, and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over views named after the landing tables; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    date_text,
    exchange_code,
    fixed_text,
    money_text,
    percent_text,
    safe_name,
    usable,
    vendor_symbol,
)
from marketlake.operators import bars as B
from marketlake.operators import risk as R
from marketlake.operators import series as S
from marketlake.sources.delimited import wide_export_bars
from marketlake.sources.tables import COMPANY_REGISTRY, CORPORATE_ACTIONS, LOOSE_FILES, PRICE_BARS, STATEMENT_LINES, read_table

# ---------------------------------------------------------------------------
# Shared SQL building blocks (DuckDB dialect).


def sql_usable(c: str) -> str:
    """SQL test for a double that is neither NULL nor NaN.

    Written as a text comparison because DuckDB's Parquet scan can skip row
    groups for an ``isnan`` filter using statistics that leave NaN out.
    """
    return f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan'"


CURRENT_BARS_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) AS rn
    FROM price_bars) t
  WHERE rn = 1)"""

SERIES_CTE = f"""ser AS (
  SELECT ticker, trade_date, close, adj_close, volume,
         CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) = 0 THEN NULL
              ELSE close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 END AS ret
  FROM cur WHERE {sql_usable('close')})"""

SERIES_CTES = f"{CURRENT_BARS_CTE},\n{SERIES_CTE}"


def _roll_sql(fn: str, col: str, k: int) -> str:
    frame = f"(PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) OVER {frame} = {k} THEN {fn}({col}) OVER {frame} END"


VOL21_SQL_EXPR = f"{_roll_sql('stddev_samp', 'ret', 21)} * sqrt(252)"

# ---------------------------------------------------------------------------
# Loading helpers.


def _bars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PRICE_BARS)


def load_current(spark: SparkSession, base: str, with_counts: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Current bars; ``columns`` narrows the scan to the bar fields a job needs."""
    bars = _bars(spark, base)
    if columns is not None:
        bars = bars.select(*dict.fromkeys(["ticker", "trade_date", *columns, "received_at"]))
    return B.current_bars(bars, with_counts=with_counts)


def load_series(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Usable-close series of every ticker with its daily simple return ``ret``."""
    return B.returns_series(_bars(spark, base), **kw)


# ---------------------------------------------------------------------------
# Current bars and bar tables.


def wide_price_load(spark: SparkSession, base: str) -> DataFrame:
    """Bars from wide vendor exports, one column per field and ticker, later exports correcting earlier ones."""
    return wide_export_bars(read_table(spark, base, LOOSE_FILES))


def adjusted_close_check(spark: SparkSession, base: str) -> DataFrame:
    """Every bar's adjusted close beside one rebuilt from the announced payouts, with those that don't fit flagged."""
    bars = load_current(spark, base, columns=["close", "adj_close"])
    return B.check_adjusted_closes(bars, read_table(spark, base, CORPORATE_ACTIONS))


def current_bars(spark: SparkSession, base: str) -> DataFrame:
    """One current bar per ticker and date, with delivery and correction counts."""
    return load_current(spark, base, with_counts=True)


CURRENT_BARS_SQL = f"""WITH {CURRENT_BARS_CTE},
c AS (SELECT ticker, trade_date, count(*) AS deliveries, count(DISTINCT received_at) > 1 AS corrected
      FROM price_bars GROUP BY ticker, trade_date)
SELECT cur.ticker, cur.trade_date, open, high, low, close, adj_close, volume, received_at, deliveries, corrected
FROM cur JOIN c ON cur.ticker = c.ticker AND cur.trade_date = c.trade_date"""


def trailing_bars(spark: SparkSession, base: str, period: str = "5y") -> DataFrame:
    """Current bars over a trailing period ending at the last trading date."""
    cur = load_current(spark, base, columns=["close", "adj_close", "volume"])
    return B.trailing_period(cur, period).select("ticker", "trade_date", "close", "adj_close", "volume")


TRAILING_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT ticker, trade_date, close, adj_close, volume FROM cur
WHERE trade_date > (SELECT CAST(max(trade_date) - INTERVAL 5 YEAR AS DATE) FROM price_bars)"""


def monthly_bars(spark: SparkSession, base: str) -> DataFrame:
    """Monthly bars: last usable close and adjusted close, summed volume, bar count."""
    return B.monthly_bars(load_current(spark, base, columns=["close", "adj_close", "volume"]))


MONTHLY_BARS_SQL = f"""WITH {CURRENT_BARS_CTE},
u AS (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month FROM cur
      WHERE {sql_usable('close')}),
l AS (SELECT ticker, month, close, adj_close FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, month ORDER BY trade_date DESC) AS rn FROM u) t
      WHERE rn = 1),
g AS (SELECT ticker, month, sum(volume) AS volume, count(*) AS bars FROM u GROUP BY ticker, month)
SELECT l.ticker, l.month, l.close, l.adj_close, CAST(g.volume AS BIGINT) AS volume, g.bars
FROM l JOIN g ON l.ticker = g.ticker AND l.month = g.month"""


def sparse_series_filter(spark: SparkSession, base: str, max_missing: int = 200) -> DataFrame:
    """Series whose usable closes miss at most ``max_missing`` of the panel's dates."""
    cur = load_current(spark, base, columns=["close"])
    n_dates = cur.select(F.count_distinct("trade_date")).scalar()
    per = cur.groupBy("ticker").agg(F.count_if(usable("close")).alias("present"))
    return (
        per.select("ticker", "present", (n_dates - F.col("present")).alias("missing"), n_dates.alias("n_dates"))
        .filter(F.col("missing") <= max_missing)
    )


SPARSE_SERIES_FILTER_SQL = f"""WITH {CURRENT_BARS_CTE},
nd AS (SELECT count(DISTINCT trade_date) AS n FROM cur),
p AS (SELECT ticker, count(*) FILTER (WHERE {sql_usable('close')}) AS present FROM cur GROUP BY ticker)
SELECT ticker, present, n - present AS missing, n AS n_dates FROM p, nd WHERE n - present <= 200"""


def last_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` latest series rows of each ticker (rank 1 = latest)."""
    return S.last_rows(load_series(spark, base), n).select("ticker", "trade_date", "close", "rank")


LAST_ROWS_SQL = f"""WITH {SERIES_CTES}
SELECT ticker, trade_date, close, CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rank FROM ser) t
WHERE rank <= 5"""


def symbol_forms(spark: SparkSession, base: str) -> DataFrame:
    """Exchange code, vendor symbol and file-safe name of every known ticker."""
    tickers = (
        _bars(spark, base).select("ticker")
        .union(read_table(spark, base, COMPANY_REGISTRY).select("ticker"))
        .distinct()
    )
    return tickers.select(
        "ticker",
        exchange_code("ticker").alias("exchange_code"),
        vendor_symbol("ticker").alias("vendor_symbol"),
        safe_name("ticker").alias("safe_name"),
    )


SYMBOL_FORMS_SQL = r"""SELECT ticker,
  regexp_replace(ticker, '\.SA$', '') AS exchange_code,
  CASE WHEN starts_with(ticker, '^') THEN ticker ELSE regexp_replace(ticker, '\.SA$', '') || '.SA' END AS vendor_symbol,
  upper(replace(ticker, '.', '_')) AS safe_name
FROM (SELECT ticker FROM price_bars UNION SELECT ticker FROM company_registry) t"""

# ---------------------------------------------------------------------------
# Per-row series statistics.


def simple_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily simple return of every series."""
    return load_series(spark, base).select("ticker", "trade_date", "close", "ret")


SIMPLE_RETURNS_SQL = f"""WITH {SERIES_CTES}
SELECT ticker, trade_date, close, ret FROM ser"""


def log_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily log return of every series."""
    return S.with_log_return(load_series(spark, base)).select("ticker", "trade_date", "close", "log_ret")


LOG_RETURNS_SQL = f"""WITH {SERIES_CTES},
p AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM ser)
SELECT ticker, trade_date, close,
  CASE WHEN prev <> 0 AND close <> 0 AND close / prev > 0 THEN ln(close / prev) END AS log_ret
FROM p"""


def cumulative_returns(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative compounded return of every series up to each row."""
    return S.with_cumulative_return(load_series(spark, base)).select("ticker", "trade_date", "ret", "cum_ret")


CUMULATIVE_RETURNS_SQL = f"""WITH {SERIES_CTES}
SELECT ticker, trade_date, ret,
  CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER (PARTITION BY ticker ORDER BY trade_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END AS cum_ret
FROM ser"""


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Annualized 21-row rolling volatility of daily returns."""
    return S.with_rolling_volatility(load_series(spark, base)).select("ticker", "trade_date", "ret", "vol21")


ROLLING_VOLATILITY_SQL = f"""WITH {SERIES_CTES}
SELECT ticker, trade_date, ret, {VOL21_SQL_EXPR} AS vol21 FROM ser"""


def rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 21-row min, mean, max, sum and deviation of the close."""
    return S.with_rolling_stats(load_series(spark, base), "close", 21).select(
        "ticker", "trade_date", "close", "min21", "mean21", "max21", "sum21", "sd21"
    )


ROLLING_STATS_SQL = f"""WITH {SERIES_CTES}
SELECT ticker, trade_date, close,
  {_roll_sql('min', 'close', 21)} AS min21,
  {_roll_sql('avg', 'close', 21)} AS mean21,
  {_roll_sql('max', 'close', 21)} AS max21,
  {_roll_sql('sum', 'close', 21)} AS sum21,
  {_roll_sql('stddev_samp', 'close', 21)} AS sd21
FROM ser"""


def rolling_sharpe(spark: SparkSession, base: str) -> DataFrame:
    """Rolling 63-row Sharpe ratio, risk-free rate zero."""
    return S.with_rolling_sharpe(load_series(spark, base)).select("ticker", "trade_date", "ret", "sharpe63")


SHARPE63_SQL_EXPR = (
    f"({_roll_sql('avg', 'ret', 63)}) * 252 / nullif(({_roll_sql('stddev_samp', 'ret', 63)}) * sqrt(252), 0)"
)

ROLLING_SHARPE_SQL = f"""WITH {SERIES_CTES}
SELECT ticker, trade_date, ret, {SHARPE63_SQL_EXPR} AS sharpe63 FROM ser"""


def drawdown_series(spark: SparkSession, base: str) -> DataFrame:
    """Running peak and drawdown from it."""
    return S.with_drawdown(load_series(spark, base)).select("ticker", "trade_date", "close", "peak", "drawdown")


DRAWDOWN_SQL_EXPR = """CASE WHEN max(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 0 THEN NULL
   ELSE (close - max(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
        / max(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END"""

DRAWDOWN_SERIES_SQL = f"""WITH {SERIES_CTES}
SELECT ticker, trade_date, close,
  max(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
  {DRAWDOWN_SQL_EXPR} AS drawdown
FROM ser"""


def turning_points(spark: SparkSession, base: str) -> DataFrame:
    """Local peaks and troughs of every series, plateaus excluded."""
    tp = S.with_turning_points(load_series(spark, base))
    return tp.filter(F.col("kind").isNotNull()).select("ticker", "trade_date", "close", "kind")


TURNING_POINTS_SQL = f"""WITH {SERIES_CTES},
n AS (SELECT *, lag(close) OVER w AS prev, lead(close) OVER w AS nxt FROM ser
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, close,
  CASE WHEN close > prev AND close > nxt THEN 'peak' ELSE 'trough' END AS kind
FROM n WHERE (close > prev AND close > nxt) OR (close < prev AND close < nxt)"""


def rebased_prices(spark: SparkSession, base: str) -> DataFrame:
    """Every series rebased to 100 at its first row."""
    return S.with_rebased(load_series(spark, base)).select("ticker", "trade_date", "close", "rebased")


REBASED_PRICES_SQL = f"""WITH {SERIES_CTES},
f AS (SELECT *, first_value(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS first_close FROM ser)
SELECT ticker, trade_date, close, CASE WHEN first_close = 0 THEN NULL ELSE close / first_close * 100 END AS rebased
FROM f"""


def trend_deviation_series(spark: SparkSession, base: str) -> DataFrame:
    """Linear trend of each series on row position and each row's percentage deviation."""
    return S.with_trend_fit(load_series(spark, base)).select("ticker", "trade_date", "x", "close", "fit", "dev_pct")


TREND_DEVIATION_SERIES_SQL = f"""WITH {SERIES_CTES},
p AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS x FROM ser),
r AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS n,
        regr_slope(close, x) OVER (PARTITION BY ticker) AS slope,
        regr_intercept(close, x) OVER (PARTITION BY ticker) AS intercept FROM p),
f AS (SELECT *, CASE WHEN n >= 2 THEN intercept + slope * x END AS fit FROM r)
SELECT ticker, trade_date, CAST(x AS BIGINT) AS x, close, fit,
  CASE WHEN fit = 0 THEN NULL ELSE (close - fit) / fit * 100 END AS dev_pct
FROM f"""


def ma_distance_series(spark: SparkSession, base: str) -> DataFrame:
    """Percentage distance of every close from its trailing 200-row mean."""
    return S.with_moving_average_distance(load_series(spark, base)).select(
        "ticker", "trade_date", "close", "ma200", "ma_dist_pct"
    )


MA_DISTANCE_SERIES_SQL = f"""WITH {SERIES_CTES},
m AS (SELECT *, {_roll_sql('avg', 'close', 200)} AS ma200 FROM ser)
SELECT ticker, trade_date, close, ma200,
  CASE WHEN ma200 IS NULL OR ma200 = 0 THEN NULL ELSE (close - ma200) / ma200 * 100 END AS ma_dist_pct
FROM m"""

# ---------------------------------------------------------------------------
# Per-series summaries.


def risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-series risk report: growth, volatility, Sharpe, drawdown, VaR, CVaR, moments."""
    return R.risk_report(load_series(spark, base))


def risk_status(spark: SparkSession, base: str) -> DataFrame:
    """Where each series stands: its latest return, volatility, Sharpe ratio and drawdown against its own history."""
    return R.risk_status(load_series(spark, base))


RISK_REPORT_CTES = f"""{SERIES_CTES},
st AS (SELECT *, {VOL21_SQL_EXPR} AS vol21, {SHARPE63_SQL_EXPR} AS sharpe63, {DRAWDOWN_SQL_EXPR} AS drawdown FROM ser),
k AS (SELECT * FROM st WHERE ret IS NOT NULL AND vol21 IS NOT NULL AND sharpe63 IS NOT NULL),
q AS (SELECT ticker, count(*) AS n, arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close,
        avg(ret) AS m, stddev_samp(ret) AS sd, min(drawdown) AS mdd,
        quantile_cont(ret, 0.05) AS q05, quantile_cont(ret, 0.01) AS q01,
        skewness(ret) AS sk, kurtosis(ret) AS ku, arg_max(ret, trade_date) AS last_ret
      FROM k GROUP BY ticker),
e AS (SELECT k.ticker, avg(k.ret) FILTER (WHERE k.ret <= q.q05) AS cvar,
        count(*) FILTER (WHERE k.ret < q.last_ret) AS below
      FROM k JOIN q ON k.ticker = q.ticker GROUP BY k.ticker),
report AS (
SELECT q.ticker, n,
  CASE WHEN first_close = 0 THEN NULL ELSE (last_close / first_close - 1) * 100 END AS total_return,
  CASE WHEN first_close = 0 OR last_close / first_close < 0 THEN NULL
       ELSE (pow(last_close / first_close, 252.0 / n) - 1) * 100 END AS cagr,
  sd * sqrt(252) * 100 AS ann_vol,
  CASE WHEN sd = 0 THEN NULL ELSE m * 252 / (sd * sqrt(252)) END AS sharpe,
  mdd * 100 AS max_dd,
  -1.6448536 * sd * 100 AS var95_param,
  -2.3263479 * sd * 100 AS var99_param,
  q05 * 100 AS var95_hist,
  q01 * 100 AS var99_hist,
  cvar * 100 AS cvar95,
  CASE WHEN sd = 0 THEN 0 WHEN n < 3 THEN NULL ELSE sk END AS skew,
  CASE WHEN sd = 0 THEN 0 WHEN n < 4 THEN NULL ELSE ku END AS kurt,
  below * 100.0 / n AS latest_pct
FROM q JOIN e ON q.ticker = e.ticker)"""

RISK_REPORT_SQL = f"""WITH {RISK_REPORT_CTES}
SELECT * FROM report"""


def risk_report_text(spark: SparkSession, base: str) -> DataFrame:
    """Risk report figures formatted for display."""
    series = load_series(spark, base)
    report = R.risk_report(series)
    last = series.groupBy("ticker").agg(
        F.max("trade_date").alias("_last_date"), F.max_by("close", "trade_date").alias("_last_close")
    )
    return report.join(last, "ticker").select(
        "ticker",
        percent_text("total_return").alias("total_return_txt"),
        percent_text("cagr").alias("cagr_txt"),
        percent_text("ann_vol").alias("ann_vol_txt"),
        percent_text("max_dd").alias("max_dd_txt"),
        percent_text("var95_hist").alias("var95_txt"),
        fixed_text("sharpe").alias("sharpe_txt"),
        money_text("_last_close").alias("last_close_txt"),
        date_text("_last_date").alias("last_date_txt"),
    )


def _pct_txt_sql(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE printf('%.2f', round({v}, 2)) || '%' END"


RISK_REPORT_TEXT_SQL = f"""WITH {RISK_REPORT_CTES},
l AS (SELECT ticker, max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close FROM ser GROUP BY ticker)
SELECT r.ticker,
  {_pct_txt_sql('total_return')} AS total_return_txt,
  {_pct_txt_sql('cagr')} AS cagr_txt,
  {_pct_txt_sql('ann_vol')} AS ann_vol_txt,
  {_pct_txt_sql('max_dd')} AS max_dd_txt,
  {_pct_txt_sql('var95_hist')} AS var95_txt,
  CASE WHEN sharpe IS NULL THEN NULL ELSE printf('%.2f', round(sharpe, 2)) END AS sharpe_txt,
  'R$ ' || format('{{:,.2f}}', round(last_close, 2)) AS last_close_txt,
  strftime(last_date, '%d/%m/%Y') AS last_date_txt
FROM report r JOIN l ON r.ticker = l.ticker"""


def drawdown_screen(spark: SparkSession, base: str) -> DataFrame:
    """Series ranked by current drawdown from their highest close, deepest first."""
    return R.drawdown_screen(load_series(spark, base))


DRAWDOWN_SCREEN_SQL = f"""WITH {SERIES_CTES},
g AS (SELECT ticker, max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close, max(close) AS max_close
      FROM ser GROUP BY ticker),
d AS (SELECT *, CASE WHEN max_close = 0 THEN NULL ELSE (last_close - max_close) / max_close * 100 END AS current_dd FROM g)
SELECT ticker, last_date, last_close, max_close, current_dd,
  CAST(row_number() OVER (ORDER BY current_dd ASC NULLS LAST, ticker) AS INT) AS rank
FROM d"""


def volatility_levels(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, 90th percentile, mean and latest value of each series' rolling volatility."""
    return R.volatility_levels(S.with_rolling_volatility(load_series(spark, base)))


VOLATILITY_LEVELS_SQL = f"""WITH {SERIES_CTES},
v AS (SELECT ticker, trade_date, {VOL21_SQL_EXPR} AS vol21 FROM ser),
l AS (SELECT ticker, vol21 AS latest_vol FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM v) t WHERE rn = 1),
g AS (SELECT ticker, count(vol21) AS n, quantile_cont(vol21, 0.25) AS p25, quantile_cont(vol21, 0.5) AS p50,
        quantile_cont(vol21, 0.75) AS p75, quantile_cont(vol21, 0.9) AS p90, avg(vol21) AS mean_vol
      FROM v GROUP BY ticker HAVING count(vol21) >= 1)
SELECT g.*, l.latest_vol FROM g JOIN l ON g.ticker = l.ticker"""


def return_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each series' daily returns with the mean and latest bins."""
    return R.return_histogram(load_series(spark, base), bins=bins)


RETURN_HISTOGRAM_SQL = f"""WITH {SERIES_CTES},
r AS (SELECT ticker, trade_date, ret FROM ser WHERE ret IS NOT NULL),
s AS (SELECT ticker, min(ret) AS lo, (max(ret) - min(ret)) / 50 AS w, avg(ret) AS mean_ret FROM r GROUP BY ticker),
l AS (SELECT ticker, ret AS latest_ret FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM r) t WHERE rn = 1),
b AS (SELECT r.ticker, CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((r.ret - s.lo) / s.w) AS INT) + 1, 50) END AS bin
      FROM r JOIN s ON r.ticker = s.ticker),
c AS (SELECT ticker, bin, count(*) AS cnt FROM b GROUP BY ticker, bin),
g AS (SELECT s.*, l.latest_ret, CAST(t.bin AS INT) AS bin FROM s JOIN l ON s.ticker = l.ticker, range(1, 51) t(bin))
SELECT g.ticker, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(cnt, 0) AS count,
  mean_ret, latest_ret,
  CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((mean_ret - lo) / w) AS INT) + 1, 50) END AS mean_bin,
  CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((latest_ret - lo) / w) AS INT) + 1, 50) END AS latest_bin
FROM g LEFT JOIN c ON g.ticker = c.ticker AND g.bin = c.bin"""


def sigma_bands(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median, deviation and sigma bands of each series' close, with the latest z-score."""
    return R.sigma_bands(load_series(spark, base))


SIGMA_BANDS_SQL = f"""WITH {SERIES_CTES},
g AS (SELECT ticker, count(*) AS n, avg(close) AS mean, quantile_cont(close, 0.5) AS median,
        stddev_samp(close) AS sd, arg_max(close, trade_date) AS latest FROM ser GROUP BY ticker)
SELECT ticker, n, mean, median, sd, latest, mean - sd AS lower1, mean + sd AS upper1,
  mean - 2 * sd AS lower2, mean + 2 * sd AS upper2,
  CASE WHEN sd = 0 OR sd IS NULL THEN NULL ELSE (latest - mean) / sd END AS z_latest
FROM g"""


def bar_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric column of the current bars."""
    return R.describe_columns(load_current(spark, base))


def _describe_sql_part(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM cur) t WHERE {sql_usable('v')}"""


BAR_DESCRIBE_SQL = f"WITH {CURRENT_BARS_CTE}\n" + "\nUNION ALL\n".join(
    _describe_sql_part(c) for c in R.NUMERIC_BAR_COLUMNS
)


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing, NaN and blank values per column of the raw bar and statement tables."""
    bars = R.null_counts(_bars(spark, base), PRICE_BARS)
    lines = R.null_counts(read_table(spark, base, STATEMENT_LINES), STATEMENT_LINES)
    return bars.unionByName(lines)


# Column names and kinds of the two raw tables profiled by null_counts.
PRICE_BARS_COLUMNS = (
    ("ticker", "string"), ("trade_date", "date"), ("open", "double"), ("high", "double"),
    ("low", "double"), ("close", "double"), ("adj_close", "double"), ("volume", "bigint"),
    ("received_at", "timestamp"),
)
STATEMENT_LINES_COLUMNS = (
    ("source_file", "string"), ("archive", "string"), ("line_no", "bigint"), ("statement", "string"),
    ("year", "int"), ("delivered_at", "timestamp"), ("cnpj_cia", "string"), ("dt_refer", "string"),
    ("versao", "string"), ("denom_cia", "string"), ("cd_cvm", "string"), ("grupo_dfp", "string"),
    ("moeda", "string"), ("escala_moeda", "string"), ("ordem_exerc", "string"), ("dt_ini_exerc", "string"),
    ("dt_fim_exerc", "string"), ("cd_conta", "string"), ("ds_conta", "string"), ("vl_conta", "string"),
    ("st_conta_fixa", "string"),
)


def _null_counts_sql(table: str, cols) -> str:
    parts = []
    for name, kind in cols:
        nans = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
        blanks = (
            f"count(*) FILTER (WHERE regexp_matches({name}, '^[\\s\\p{{Z}}\\x{{FEFF}}]*$'))" if kind == "string" else "0"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, CAST({nans} AS BIGINT) AS nans, "
            f"CAST({blanks} AS BIGINT) AS blanks FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = (
    _null_counts_sql("price_bars", PRICE_BARS_COLUMNS)
    + "\nUNION ALL\n"
    + _null_counts_sql("statement_lines", STATEMENT_LINES_COLUMNS)
)


def approx_var_screen(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 95% and 99% historical VaR of every series, for screening at scale."""
    return R.approx_var_screen(load_series(spark, base))


def risk_return_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean and deviation of daily returns per asset, with the cross-asset averages."""
    return R.risk_return_profile(load_series(spark, base))


RISK_RETURN_PROFILE_SQL = f"""WITH {SERIES_CTES},
p AS (SELECT ticker, count(ret) AS n, avg(ret) AS mean_ret, stddev_samp(ret) AS sd_ret FROM ser
      GROUP BY ticker HAVING count(ret) >= 2)
SELECT *, avg(mean_ret) OVER () AS avg_mean, avg(sd_ret) OVER () AS avg_sd FROM p"""

ADJUSTED_CLOSE_CHECK_SQL = f"""WITH {CURRENT_BARS_CTE},
s AS (SELECT ticker, trade_date, close, adj_close FROM cur WHERE {sql_usable('close')} AND close > 0),
a AS (SELECT ticker, ex_date, sum(CASE WHEN {sql_usable('amount')} THEN amount ELSE 0 END) AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY received_at DESC) AS rn FROM corporate_actions
    WHERE kind IN ('dividend', 'interest_on_equity')) t WHERE rn = 1 GROUP BY ALL),
b AS (SELECT a.ticker, a.ex_date, max(s.trade_date) AS before FROM a JOIN s ON s.ticker = a.ticker AND s.trade_date < a.ex_date
  WHERE a.ex_date <= (SELECT max(trade_date) FROM s l WHERE l.ticker = a.ticker) GROUP BY ALL),
f AS (SELECT b.ticker, b.before, product(1 - a.amount / s.close) AS factor FROM b JOIN a ON a.ticker = b.ticker AND a.ex_date = b.ex_date
  JOIN s ON s.ticker = b.ticker AND s.trade_date = b.before GROUP BY ALL),
r AS (SELECT s.*, s.close * product(coalesce(f.factor, 1)) OVER (PARTITION BY s.ticker ORDER BY trade_date DESC) AS rebuilt
  FROM s LEFT JOIN f ON f.ticker = s.ticker AND f.before = s.trade_date),
q AS (SELECT *, CASE WHEN {sql_usable('adj_close')} AND rebuilt <> 0 THEN adj_close / rebuilt END AS ratio FROM r)
SELECT *, CASE WHEN NOT ({sql_usable('adj_close')}) THEN 'missing' WHEN ratio BETWEEN 0.995 AND 1.005 THEN 'ok' ELSE 'off' END AS status FROM q"""
