"""Statement consolidation, quality, refresh and ticker-matching jobs against their SQL statements."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from marketlake.plans.prices import monthly_bars
from marketlake.plans import statements as S
from tests.conftest import duck_for
from tests.frames import assert_same_rows


def test_restart_plan_reaches_the_year_of_the_latest_records(spark, tiny_dir, tmp_path):
    for name in os.listdir(tiny_dir):
        if name != "load_audit.parquet":
            os.symlink(os.path.join(tiny_dir, name), tmp_path / name)
    audit = pq.read_table(os.path.join(tiny_dir, "load_audit.parquet"))
    later = pc.add(audit["ts"], pa.scalar(dt.timedelta(days=365)))
    pq.write_table(audit.set_column(audit.column_names.index("ts"), "ts", later), tmp_path / "load_audit.parquet")
    plan = S.statement_restart_plan(spark, str(tmp_path))
    newest = {r["key"] for r in plan.where("reason = 'newest'").collect()}
    assert newest == {"itr_cia_aberta_2025.zip", "itr_cia_aberta_2026.zip"}
    assert_same_rows(plan, duck_for(str(tmp_path)), S.STATEMENT_RESTART_PLAN_SQL)


def test_fundamentals_hold_only_what_was_known(spark, sf_dir, tmp_path):
    found = S.fundamentals_as_known(spark, sf_dir).cache()
    lines = spark.read.parquet(os.path.join(sf_dir, "statement_lines.parquet"))
    for name in os.listdir(sf_dir):
        if name != "statement_lines.parquet":
            os.symlink(os.path.join(sf_dir, name), tmp_path / name)
    closes = monthly_bars(spark, sf_dir).select("ticker", "month", "close")
    for month, end in ((dt.date(2024, 1, 1), "2024-02-01"), (dt.date(2024, 12, 1), "2025-01-01"), (dt.date(2025, 2, 1), "2025-03-01"), (dt.date(2025, 12, 1), "2026-01-01")):
        lines.where(F.col("delivered_at") < F.lit(end).cast("timestamp")).write.mode("overwrite").parquet(str(tmp_path / "statement_lines.parquet"))
        known = S.statement_amount_pivot(spark, str(tmp_path))
        newest = known.groupBy("ticker", "statement").agg(F.max("dt_refer").alias("dt_refer"))
        want = closes.where(F.col("month") == F.lit(month)).join(known.join(newest, ["ticker", "statement", "dt_refer"]), "ticker").select(found.columns)
        got = found.where(F.col("month") == F.lit(month))
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
        assert want.count() or end == "2024-02-01"
    found.unpersist()


def test_figures_as_known_do_not_deal_out_single_lines(spark, tiny_dir, capsys):
    S.fundamentals_as_known(spark, tiny_dir).explain()
    assert not re.search(r"hashpartitioning\([^)]*line_no", capsys.readouterr().out)
