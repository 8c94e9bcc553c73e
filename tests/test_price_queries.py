"""Price jobs against their SQL statements of the same result, run in DuckDB."""

from __future__ import annotations

import pytest

from marketlake.plans import prices as P
from tests.frames import assert_same_rows

CASES = [
    ("adjusted_close_check", P.adjusted_close_check, P.ADJUSTED_CLOSE_CHECK_SQL, ["ticker", "trade_date"]),
    ("current_bars", P.current_bars, P.CURRENT_BARS_SQL, ["ticker", "trade_date"]),
    ("trailing_bars", P.trailing_bars, P.TRAILING_BARS_SQL, ["ticker", "trade_date"]),
    ("monthly_bars", P.monthly_bars, P.MONTHLY_BARS_SQL, ["ticker", "month"]),
    ("sparse_series_filter", P.sparse_series_filter, P.SPARSE_SERIES_FILTER_SQL, ["ticker"]),
    ("last_rows", P.last_rows, P.LAST_ROWS_SQL, ["ticker", "trade_date"]),
    ("symbol_forms", P.symbol_forms, P.SYMBOL_FORMS_SQL, ["ticker"]),
    ("simple_returns", P.simple_returns, P.SIMPLE_RETURNS_SQL, ["ticker", "trade_date"]),
    ("log_returns", P.log_returns, P.LOG_RETURNS_SQL, ["ticker", "trade_date"]),
    ("cumulative_returns", P.cumulative_returns, P.CUMULATIVE_RETURNS_SQL, ["ticker", "trade_date"]),
    ("rolling_volatility", P.rolling_volatility, P.ROLLING_VOLATILITY_SQL, ["ticker", "trade_date"]),
    ("rolling_stats", P.rolling_stats, P.ROLLING_STATS_SQL, ["ticker", "trade_date"]),
    ("rolling_sharpe", P.rolling_sharpe, P.ROLLING_SHARPE_SQL, ["ticker", "trade_date"]),
    ("drawdown_series", P.drawdown_series, P.DRAWDOWN_SERIES_SQL, ["ticker", "trade_date"]),
    ("turning_points", P.turning_points, P.TURNING_POINTS_SQL, ["ticker", "trade_date"]),
    ("rebased_prices", P.rebased_prices, P.REBASED_PRICES_SQL, ["ticker", "trade_date"]),
    ("trend_deviation_series", P.trend_deviation_series, P.TREND_DEVIATION_SERIES_SQL, ["ticker", "trade_date"]),
    ("ma_distance_series", P.ma_distance_series, P.MA_DISTANCE_SERIES_SQL, ["ticker", "trade_date"]),
    ("risk_report", P.risk_report, P.RISK_REPORT_SQL, ["ticker"]),
    ("risk_report_text", P.risk_report_text, P.RISK_REPORT_TEXT_SQL, ["ticker"]),
    ("drawdown_screen", P.drawdown_screen, P.DRAWDOWN_SCREEN_SQL, ["ticker"]),
    ("volatility_levels", P.volatility_levels, P.VOLATILITY_LEVELS_SQL, ["ticker"]),
    ("return_histogram", P.return_histogram, P.RETURN_HISTOGRAM_SQL, ["ticker", "bin"]),
    ("sigma_bands", P.sigma_bands, P.SIGMA_BANDS_SQL, ["ticker"]),
    ("bar_describe", P.bar_describe, P.BAR_DESCRIBE_SQL, ["column_name"]),
    ("null_counts", P.null_counts, P.NULL_COUNTS_SQL, ["table_name", "column_name"]),
    ("risk_return_profile", P.risk_return_profile, P.RISK_RETURN_PROFILE_SQL, ["ticker"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_price_job_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key=key)


def test_approx_var_within_rank_tolerance(spark, sf_dir):
    from pyspark.sql import functions as F

    approx = {r.ticker: r for r in P.approx_var_screen(spark, sf_dir).collect()}
    rets = P.load_series(spark, sf_dir).filter(F.col("ret").isNotNull())
    per = rets.groupBy("ticker").agg(F.sort_array(F.collect_list("ret")).alias("r")).collect()
    assert set(approx) == {p.ticker for p in per}
    for p in per:
        n = len(p.r)
        a = approx[p.ticker]
        assert a.n == n
        for value, prob in ((a.var95 / 100, 0.05), (a.var99 / 100, 0.01)):
            ranks = [i for i, v in enumerate(p.r, 1) if abs(v - value) <= 1e-12 * max(1.0, abs(v))]
            assert ranks, "the approximate quantile is one of the returns"
            assert min(abs(k - prob * n) for k in ranks) <= 0.01 * n + 1
