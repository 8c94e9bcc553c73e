"""Universe, panel, currency, calendar and regression jobs against their SQL statements."""

from __future__ import annotations

import pytest

from marketlake.plans import panels as P
from marketlake.plans.portfolios import INDEX_MEMBER_WEIGHTS_SQL, index_member_weights
from tests.frames import assert_same_rows

CASES = [
    ("universe_bars", P.universe_bars, P.UNIVERSE_BARS_SQL, ["ticker", "trade_date"]),
    ("common_date_panel", P.common_date_panel, P.COMMON_DATE_PANEL_SQL, ["ticker", "trade_date"]),
    ("all_dates_panel", P.all_dates_panel, P.ALL_DATES_PANEL_SQL, ["ticker", "trade_date"]),
    ("bars_in_dollars", P.bars_in_dollars, P.BARS_IN_DOLLARS_SQL, ["ticker", "trade_date"]),
    ("benchmark_return_pairs", P.benchmark_return_pairs, P.BENCHMARK_RETURN_PAIRS_SQL, ["ticker", "trade_date"]),
    ("local_index_in_dollars", P.local_index_in_dollars, P.LOCAL_INDEX_IN_DOLLARS_SQL, ["trade_date"]),
    ("global_index_panel", P.global_index_panel, P.GLOBAL_INDEX_PANEL_SQL, ["ticker", "month"]),
    ("emerging_trend_panel", P.emerging_trend_panel, P.EMERGING_TREND_PANEL_SQL, ["ticker"]),
    ("business_day_calendar", P.business_day_calendar, P.BUSINESS_DAY_CALENDAR_SQL, ["ticker", "k"]),
    ("trend_screen", P.trend_screen, P.TREND_SCREEN_SQL, ["ticker"]),
    ("capm_screen", P.capm_screen, P.CAPM_SCREEN_SQL, ["ticker"]),
    ("return_vol_fit_line", P.return_vol_fit_line, P.RETURN_VOL_FIT_LINE_SQL, ["ticker", "i"]),
    ("return_correlations", P.return_correlations, P.RETURN_CORRELATIONS_SQL, ["ticker_a", "ticker_b"]),
    ("index_member_weights", index_member_weights, INDEX_MEMBER_WEIGHTS_SQL, ["index_code", "trade_date", "code"]),
    ("bar_quality_report", P.bar_quality_report, P.BAR_QUALITY_REPORT_SQL, ["ticker"]),
    ("emerging_monthly_returns", P.emerging_monthly_returns, P.EMERGING_MONTHLY_RETURNS_SQL, ["ticker", "month"]),
    ("confidence_ellipse", P.confidence_ellipse, P.CONFIDENCE_ELLIPSE_SQL, ["ticker", "j"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_panel_job_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key=key)
