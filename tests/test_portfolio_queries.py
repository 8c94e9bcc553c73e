"""Index portfolio and load-audit jobs against their SQL statements."""

from __future__ import annotations

import pytest

from marketlake.plans import portfolios as P
from tests.frames import assert_same_rows

CASES = [
    ("tag_index_files", P.tag_index_files, P.TAG_INDEX_FILES_SQL, ["path"]),
    ("validate_landed_files", P.validate_landed_files, P.VALIDATE_LANDED_FILES_SQL, ["path"]),
    ("latest_landed_file", P.latest_landed_file, P.LATEST_LANDED_FILE_SQL, ["index_code"]),
    ("index_portfolio_load", P.index_portfolio_load, P.INDEX_PORTFOLIO_LOAD_SQL, ["index_code", "code"]),
    ("index_portfolio_rejects", P.index_portfolio_rejects, P.INDEX_PORTFOLIO_REJECTS_SQL, ["path", "line_no"]),
    ("index_coverage_report", P.index_coverage_report, P.INDEX_COVERAGE_REPORT_SQL, ["index_code"]),
    ("index_member_bars", P.index_member_bars, P.INDEX_MEMBER_BARS_SQL, ["index_code", "code", "trade_date"]),
    ("load_restart_plan", P.load_restart_plan, P.LOAD_RESTART_PLAN_SQL, ["index_code"]),
    ("audit_current_state", P.audit_current_state, P.AUDIT_CURRENT_STATE_SQL, ["pipeline", "stage", "step", "key"]),
    ("index_constituent_returns", P.index_constituent_returns, P.INDEX_CONSTITUENT_RETURNS_SQL, ["index_code", "trade_date"]),
    ("index_rebalance_history", P.index_rebalance_history, P.INDEX_REBALANCE_HISTORY_SQL, ["index_code", "path", "code"]),
    ("changed_file_reload", P.changed_file_reload, P.CHANGED_FILE_RELOAD_SQL, ["path"]),
    ("audit_contract_violations", P.audit_contract_violations, P.AUDIT_CONTRACT_VIOLATIONS_SQL, None),
    ("load_run_report", P.load_run_report, P.LOAD_RUN_REPORT_SQL, ["pipeline", "run_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_portfolio_job_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key=key)
