"""Edge cases with hand-made rows: white space, line ends, damaged archives, ranks, empty columns, company keys."""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.functions.columns import WHITE_SPACE, is_blank, utrim
from marketlake.operators import portfolios, risk
from marketlake.operators.evaluation import class_measures
from marketlake.plans import panels, prices, volatility
from marketlake.sources.archives import unpack_archives


def test_every_white_space_character_is_trimmed_and_nothing_else(spark):
    rows = [(f"{c}a{c}", c) for c in WHITE_SPACE]
    assert "\u0085" in WHITE_SPACE and "\ufeff" not in WHITE_SPACE
    out = spark.createDataFrame(rows, "t string, c string").select(utrim("t").alias("t"), is_blank("c").alias("b")).collect()
    assert {(r.t, r.b) for r in out} == {("a", True)}
    mark = spark.createDataFrame([("\ufeffa",)], "t string").select(utrim("t").alias("t"), is_blank(F.lit("\ufeff")).alias("b")).first()
    assert (mark.t, mark.b) == ("\ufeffa", False)


def test_only_one_final_line_break_is_dropped(spark):
    files = spark.createDataFrame([("a", bytearray(b"x\r\ny\n\n"))], "path string, content binary")
    assert [r.line for r in portfolios.file_lines(files).orderBy("line_no").collect()] == ["x", "y", ""]


def test_damaged_member_fails_its_archive_only(spark):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "h;k\n1;2\n" * 500)
    good = out.getvalue()
    # Made up for the test: bytes inside the compressed data are overwritten.
    bad = good[:40] + b"\xff" * 12 + good[52:]
    rows = spark.createDataFrame([("good.zip", bytearray(good)), ("bad.zip", bytearray(bad))], "path string, content binary")
    found = {(r.path, r.status): r["count"] for r in unpack_archives(rows).groupBy("path", "status").count().collect()}
    assert found == {("good.zip", "ok"): 1000, ("bad.zip", "failed"): 1}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_describe_with_an_empty_column(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = np.random.default_rng(2).normal(size=2001).tolist()
        df = spark.createDataFrame([(v, None) for v in rows], "a double, b double").repartition(7)
        out = {r.column_name: r for r in risk.describe_columns(df, ["a", "b"]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert np.allclose([out["a"].p25, out["a"].p50, out["a"].p75], np.quantile(rows, [0.25, 0.5, 0.75]))
    assert out["b"]["count"] == 0 and out["b"].p50 is None


def test_class_averages(spark):
    data = [("t", 1, 1)] * 3 + [("t", 1, 0)] + [("t", 0, 0)] * 2 + [("u", 1, 0)]
    out = {(r.k, r["class"]): r for r in class_measures(spark.createDataFrame(data, "k string, label int, prediction int"), ["k"]).collect()}
    assert abs(out["t", "weighted avg"].recall - 5 / 6) < 1e-12 and out["t", "macro avg"].support == 6
    assert (out["t", "1"].precision, out["t", "1"].recall, out["t", "1"].support) == (1.0, 0.75, 4)
    assert out["u", "1"].f1 == 0 and out["u", "0"].support == 0


def test_risk_status_agrees_with_the_report(spark, tiny_dir):
    report = {r.ticker: r for r in prices.risk_report(spark, tiny_dir).collect()}
    status = {r.ticker: r for r in prices.risk_status(spark, tiny_dir).collect()}
    assert status.keys() == report.keys() and all(0 <= r.vol_pct < 100 for r in status.values())
    assert all(r.cvar99 <= 0 for r in status.values() if r.n > 500)


def test_embargo_and_clusters_partition_their_rows(spark, tiny_dir):
    whole = volatility.time_split(spark, tiny_dir).count()
    split = volatility.embargoed_time_split(spark, tiny_dir)
    first = split.filter("split = 'test'").groupBy("ticker").agg(F.min("trade_date").alias("begins"))
    assert split.count() == whole and split.filter("split = 'embargo'").count() > 0
    assert split.filter("split = 'train'").join(first, "ticker").filter("target_date >= begins").count() == 0
    sizes = panels.asset_cluster_sizes(spark, tiny_dir).collect()
    names = [t for r in sizes for t in r.tickers]
    assert len(names) == len(set(names)) == sum(r.assets for r in sizes)
