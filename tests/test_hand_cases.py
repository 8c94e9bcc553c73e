"""Small hand-computed cases for the core operators, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.functions.stats import t_two_sided_p_from_r2
from marketlake.operators import bars as B
from marketlake.operators import calendar as C
from marketlake.operators import evaluation as EV
from marketlake.operators import portfolios as PF
from marketlake.operators import risk as R
from marketlake.operators import series as S
from marketlake.operators import trees as T

CLOSES = [100.0, 110.0, 99.0, 99.0, 118.8, 108.9]


def _series(spark, closes, ticker="AAAA3.SA", start=dt.date(2024, 1, 1)):
    rows = [(ticker, start + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def _col(df, name):
    return [r[name] for r in df.orderBy("trade_date").collect()]


def test_returns_drawdown_turning_points(spark):
    s = B.with_simple_return(_series(spark, CLOSES))
    assert _col(s, "ret")[0] is None
    assert _col(s, "ret")[1:] == pytest.approx([0.1, -0.1, 0.0, 0.2, -0.0833333333], abs=1e-9)
    cum = S.with_cumulative_return(s)
    assert _col(cum, "cum_ret")[1:] == pytest.approx([0.1, -0.01, -0.01, 0.188, 0.089], abs=1e-9)
    dd = S.with_drawdown(s)
    assert _col(dd, "drawdown") == pytest.approx([0, 0, -0.1, -0.1, 0, -0.0833333333], abs=1e-9)
    tp = S.with_turning_points(s)
    assert _col(tp, "kind") == [None, "peak", None, None, "peak", None]


def test_var_cvar_percentile(spark):
    s = B.with_simple_return(_series(spark, CLOSES)).filter(F.col("ret").isNotNull())
    q = s.agg(F.percentile("ret", 0.05).alias("q")).first().q
    assert q * 100 == pytest.approx(-9.6667, abs=1e-4)
    cvar = s.filter(F.col("ret") <= q).agg(F.avg("ret")).first()[0]
    assert cvar * 100 == pytest.approx(-10.0, abs=1e-9)
    last = s.orderBy(F.col("trade_date").desc()).first().ret
    below = s.filter(F.col("ret") < last).count() / s.count() * 100
    assert below == pytest.approx(20.0)


def test_forward_fill_then_return(spark):
    rows = [("X", dt.date(2024, 1, i + 1), v) for i, v in enumerate([1.0, None, 2.0, None])]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, close double")
    from pyspark.sql import Window

    upto = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumn("close", F.last("close", ignorenulls=True).over(upto))
    out = B.with_simple_return(filled)
    assert _col(out, "ret") == [None, 0.0, 1.0, 0.0]


def test_trend_p_value_matches_hand_case(spark):
    df = _series(spark, [1.0, 3.0, 2.0, 5.0])
    x = S.with_position(df)
    g = x.agg(
        F.regr_slope("close", "x").alias("slope"),
        F.regr_intercept("close", "x").alias("icpt"),
        F.regr_r2("close", "x").alias("r2"),
        F.regr_syy("close", "x").alias("syy"),
        F.regr_sxx("close", "x").alias("sxx"),
    ).first()
    assert (g.slope, g.icpt, g.r2) == pytest.approx((1.1, 1.1, 0.691429), abs=1e-6)
    se = np.sqrt((1 - g.r2) * g.syy / g.sxx / 2)
    assert se == pytest.approx(0.519615, abs=1e-6)
    p = spark.range(1).select(t_two_sided_p_from_r2(F.lit(g.r2), F.lit(2)).alias("p")).first().p
    assert p == pytest.approx(0.168478, abs=1e-6)


@pytest.mark.parametrize("nu", [1, 2, 3, 7, 30, 251, 2500])
def test_t_tail_against_numeric_integration(spark, nu):
    r2 = 0.3 if nu < 100 else 0.002
    t = np.sqrt(nu * r2 / (1 - r2))
    xs = np.linspace(t, t + 400, 2_000_001)
    from math import exp, lgamma, log, pi

    c = exp(lgamma((nu + 1) / 2) - lgamma(nu / 2) - 0.5 * log(nu * pi))
    dens = c * (1 + xs**2 / nu) ** (-(nu + 1) / 2)
    if nu == 1:
        want = 1 - 2 / pi * np.arctan(t)
    elif nu == 2:
        want = 1 - t / np.sqrt(2 + t * t)
    else:
        want = 2 * np.trapezoid(dens, xs)
    got = spark.range(1).select(t_two_sided_p_from_r2(F.lit(r2), F.lit(nu)).alias("p")).first().p
    assert got == pytest.approx(want, abs=2e-6)


def test_constant_and_short_series(spark):
    flat = B.with_simple_return(_series(spark, [5.0] * 30, "FLAT"))
    short = B.with_simple_return(_series(spark, [1.0, 2.0], "SHRT"))
    zero = B.with_simple_return(_series(spark, [0.0, 1.0, 1.0], "ZERO"))
    both = flat.unionByName(short).unionByName(zero)
    vol = S.with_rolling_volatility(both)
    assert all(v is None for v in _col(vol.filter("ticker = 'SHRT'"), "vol21"))
    assert _col(vol.filter("ticker = 'FLAT'"), "vol21")[-1] == 0.0
    assert _col(zero, "ret") == [None, None, 0.0]
    sb = R.sigma_bands(both).filter("ticker = 'FLAT'").first()
    assert sb.sd == 0.0 and sb.z_latest is None


def test_duplicate_deliveries_keep_latest(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        ("A", dt.date(2024, 1, 1), 1.0, t0),
        ("A", dt.date(2024, 1, 1), 1.0, t0),
        ("A", dt.date(2024, 1, 1), 2.0, t1),
        ("B", dt.date(2024, 1, 1), float("nan"), t0),
    ]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, close double, received_at timestamp")
    cur = {r.ticker: r for r in B.current_bars(df).collect()}
    assert cur["A"].close == 2.0 and cur["A"].deliveries == 3 and cur["A"].corrected
    assert np.isnan(cur["B"].close) and not cur["B"].corrected
    assert B.price_series(B.current_bars(df)).count() == 1


def test_business_days_skip_weekends_and_holidays(spark):
    anchors = spark.createDataFrame([("X", dt.date(2024, 1, 5))], "ticker string, last_date date")
    hol = spark.createDataFrame(
        [("br_exchange", dt.date(2024, 1, 9)), ("br_exchange", dt.date(2024, 1, 9)), ("us_exchange", dt.date(2024, 1, 8))],
        "calendar string, holiday_date date",
    )
    out = C.next_business_days(anchors, hol, 3).orderBy("k").collect()
    assert [r.business_date for r in out] == [dt.date(2024, 1, 8), dt.date(2024, 1, 10), dt.date(2024, 1, 11)]


def test_classification_metrics_hand_case(spark):
    df = spark.createDataFrame(
        [("g", 0, 0.2), ("g", 0, 0.6), ("g", 1, 0.6), ("g", 1, 0.9)], "grp string, label int, score double"
    ).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    r = EV.classification_report(df, ["grp"]).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (1, 1, 0, 2)
    assert r.accuracy == 0.75 and r.f1_1 == pytest.approx(0.8)
    assert r.auc == pytest.approx(0.875)
    one_class = df.filter("label = 1")
    assert EV.roc_auc(one_class, ["grp"]).first().auc is None


def test_tree_is_exact_on_separable_data_and_ignores_test_labels(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    y = (x[:, 0] > 0.3).astype(float)
    nodes = T.fit_tree(x, y, 5)
    assert (T.apply_tree(nodes, x) > 0.5).astype(float).tolist() == y.tolist()
    day = dt.date(2024, 1, 1)
    rows = [("A", day + dt.timedelta(i), float(x[i, 0]), float(x[i, 1]), int(y[i])) for i in range(200)]
    cutoff = rows[99][1]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, a double, b double, label int").withColumn("cutoff", F.lit(cutoff))
    flipped = df.withColumn("label", F.when(F.col("trade_date") <= cutoff, F.col("label")).otherwise(1 - F.col("label")))

    def scores(fitted):
        models = T.fit_models(fitted, ["a", "b"], "trade_date", [cutoff])
        return {r.trade_date: r.p_up for r in T.score_rows(models, df, ["a", "b"], keep=["ticker", "trade_date"]).collect()}

    assert scores(df) == scores(flipped)


def test_codes_are_found_anywhere_in_a_long_text(spark):
    # Made up for the test: a code across the border of two stretches, at the very end, and none.
    texts = {"a": "x" * (PF.STRETCH - 2) + "iBoV" + "y" * 5000, "b": "z" * 5000 + "IFIX", "c": "IBO" * 3000, "d": "abc"}
    files = spark.createDataFrame([(p, p, len(t), t.encode()) for p, t in texts.items()], "path string, name string, length bigint, content binary")
    catalog = spark.createDataFrame([("IBOV", 1), ("IFIX", 2)], "index_code string, list_position bigint")
    assert {r.path: r.index_code for r in PF.validate_files(files, catalog).collect()} == {"a": "IBOV", "b": "IFIX", "c": None, "d": None}
