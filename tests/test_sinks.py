"""Load jobs: idempotent reruns, partition replacement, quarantine and audit records."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from marketlake.plans import portfolios as PP
from marketlake.plans import statements as PS
from marketlake.sources import sinks as K
from marketlake.sources.loads import covered_parts, read_parts, replace_parts
from tests.frames import spark_rows

TS = dt.datetime(2026, 1, 2, 3, 4, 5)


def test_current_bars_rerun_changes_nothing(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cur-"), "bars")
    first = sorted(spark_rows(K.write_current_bars(spark, sf_dir, out))[1], key=repr)
    second = sorted(spark_rows(K.write_current_bars(spark, sf_dir, out))[1], key=repr)
    assert first == second
    assert len(first) == spark.read.parquet(os.path.join(sf_dir, "price_bars.parquet")).select("ticker", "trade_date").distinct().count()


def test_portfolio_load_writes_partitions_rejects_and_audit(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="pf-")
    out = K.load_index_portfolios(spark, sf_dir, root, "run-1", TS)
    got = sorted(spark_rows(out["constituents"].select("index_code", "code", "source_path"))[1])
    want = sorted(spark_rows(PP.index_portfolio_load(spark, sf_dir).select("index_code", "code", "source_path"))[1])
    assert got == want
    audit = spark.read.parquet(os.path.join(root, "load_audit"))
    loaded, failed = audit.filter("status = 'successful'"), audit.filter("status = 'failed'")
    assert loaded.count() == out["constituents"].select("source_path").distinct().count()
    bad = [r.path for r in out["checks"].filter("status != 'valid'").collect()]
    assert bad and sorted(r.extra["input_file"] for r in failed.collect()) == sorted(bad)
    (load,) = os.listdir(os.path.join(root, "constituents", "rows"))
    assert set(os.listdir(os.path.join(root, "constituents", "rows", load))) >= {f"index_code={r[0]}" for r in got}


def test_statement_consolidation_writes_refreshed_years(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="st-")
    written = K.write_consolidated_statements(spark, sf_dir, root, "run-1", TS)
    actions = {(r.statement, r.year): r.action for r in PS.statement_year_refresh(spark, sf_dir).collect()}
    assert {(r.statement, r.year) for r in written.select("statement", "year").distinct().collect()} == set(actions)
    assert spark.read.parquet(os.path.join(root, "load_audit")).count() > 0

    def loads():
        return {(r.statement, r.year): r.load for r in covered_parts(spark, os.path.join(root, "statements")).collect()}

    before, rows = loads(), written.count()
    assert K.write_consolidated_statements(spark, sf_dir, root, "run-2", TS + dt.timedelta(hours=1)).count() == rows
    after = loads()
    assert {key for key in actions if before[key] != after[key]} == {key for key, a in actions.items() if a != "skip"}


def test_replaced_parts_leave_nothing_behind(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "part string, x int"

    def load(hour, covered, *rows):
        parts = spark.createDataFrame([(p,) for p in covered], "part string")
        replace_parts(spark.createDataFrame(rows, schema), parts, table, ["part"], TS + dt.timedelta(hours=hour))
        return sorted(map(tuple, read_parts(spark, table, spark.createDataFrame([], schema).schema).collect()))

    assert load(0, "a") == []
    assert load(1, "abc", ("a", 1), ("b", 2), ("b", 2), ("c", 3)) == [("a", 1), ("b", 2), ("b", 2), ("c", 3)]
    assert load(2, "bc", ("b", 4)) == [("a", 1), ("b", 4)]
    # A load that stopped before it was recorded is not seen.
    spark.createDataFrame([("a", 9)], schema).write.partitionBy("part").parquet(f"{table}/rows/load=99990101T000000000000-x")
    assert load(3, "c", ("c", 5)) == [("a", 1), ("b", 4), ("c", 5)]


def landing(spark, folder: str, files: list[tuple], loaded: list[tuple]) -> str:
    spark.createDataFrame(files, "path string, modification_time timestamp, length bigint, content binary").write.mode("overwrite").parquet(f"{folder}/landed_files.parquet")
    spark.createDataFrame(loaded, K.LOADED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/loaded_files.parquet")
    return folder


def test_changed_files_are_loaded_again(spark, tmp_path):
    # Made up for the test: a portfolio file with a bad line that is corrected later, an archive, and a broken one.
    bad = "IBOV\nheader\nAAAA3;A;ON;1.000;50,0;\nbroken\nfoot\nfoot\n".encode()
    good = "IBOV\nheader\nfoot\nfoot\n".encode()
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("itr_cia_aberta_DRE_con_2020.csv", "CD_CVM;VL_CONTA\n1;2,5\n1;2;3\n")
    archive, out = packed.getvalue(), str(tmp_path / "out")
    day = [dt.datetime(2025, 1, 1 + i) for i in range(4)]
    csv, zipped, broken, old = "landing/b3/x/IBOVDia.csv", "landing/cvm/a.zip", "landing/cvm/b.zip", "landing/b3/x/OLD.csv"
    rest = [(zipped, day[0], len(archive), archive), (broken, day[0], 9, archive[:9]), (old, day[0], 4, good)]
    records = [(old, "r0", day[1], day[0], 4, "successful"), (zipped, "r0", day[0], day[0], 1, "successful"), (zipped, "r0", day[1], day[0], 1, None)]
    base = landing(spark, str(tmp_path / "in"), [(csv, day[0], len(bad), bad), *rest], records)

    first = K.load_changed_files(spark, base, out, "r1", day[2])
    assert {(r.path, r.reason) for r in first["loaded"].collect()} == {(csv, "new"), (zipped, "not_successful"), (broken, "new")}
    assert [r.code for r in first["portfolio_rows"].collect()] == ["AAAA3"]
    assert [(r.path, r.line) for r in first["portfolio_rejects"].collect()] == [(csv, "broken")]
    assert [r.vl_conta for r in first["archive_rows"].collect()] == ["2,5"]
    assert {(r.path, r.line) for r in first["archive_rejects"].collect()} == {(zipped, "1;2;3"), (broken, None)}
    assert K.load_changed_files(spark, base, out, "r2", day[3])["loaded"].count() == 0

    landing(spark, base, [(csv, day[1], len(good), good), *rest], records)
    later = K.load_changed_files(spark, base, out, "r3", day[3] + dt.timedelta(hours=1))
    assert [(r.path, r.reason) for r in later["loaded"].collect()] == [(csv, "changed")]
    assert later["portfolio_rows"].count() == later["portfolio_rejects"].count() == 0
    assert later["archive_rejects"].count() == 2 and later["archive_rows"].count() == 1


def test_split_by_ticker_replaces_whole_statement(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="split-")
    lines, registry = K.split_inputs(spark, sf_dir)
    K.write_split_by_ticker(spark, lines, registry, root, "run-1", TS)
    # a second run with a registry lacking one ticker leaves no output for it
    dropped = registry.orderBy("ticker").first().ticker
    out = K.write_split_by_ticker(spark, lines, registry.filter(F.col("ticker") != dropped), root, "run-2", TS)
    code = dropped.replace(".SA", "")
    assert out.filter(F.col("ticker_code") == code).count() == 0
    assert out.count() == PS.statement_split_by_ticker(spark, sf_dir).filter(F.col("ticker") != dropped).count()
