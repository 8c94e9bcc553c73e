"""Volatility targets, features, splits and rule evaluation against SQL; tree laws on the model jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import trees as T
from marketlake.plans import volatility as V
from tests.frames import assert_same_rows

CASES = [
    ("volatility_targets", V.volatility_targets, V.VOLATILITY_TARGETS_SQL, ["ticker", "trade_date"]),
    ("volatility_features", V.volatility_features, V.VOLATILITY_FEATURES_SQL, ["ticker", "trade_date"]),
    ("time_split", V.time_split, V.TIME_SPLIT_SQL, ["ticker", "trade_date"]),
    ("feature_correlation", V.feature_correlation, V.FEATURE_CORRELATION_SQL, ["ticker", "feature"]),
    ("volatility_rule_evaluation", V.volatility_rule_evaluation, V.VOLATILITY_RULE_EVALUATION_SQL, ["ticker", "split"]),
    ("rule_prediction_status", V.rule_prediction_status, V.RULE_PREDICTION_STATUS_SQL, ["ticker", "trade_date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_volatility_job_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key=key)


def test_direction_model_laws(spark, sf_dir):
    first = V.volatility_direction_model(spark, sf_dir)
    rows = first.collect()
    assert rows, "the model scores rows"
    again = {(r.ticker, r.trade_date): (r.prediction, r.p_up) for r in V.volatility_direction_model(spark, sf_dir).collect()}
    for r in rows:
        assert again[(r.ticker, r.trade_date)] == (r.prediction, r.p_up)
        assert r.prediction == (1 if r.p_up > 0.5 else 0)
        assert 0.0 <= r.p_up <= 1.0
    splits = first.groupBy("ticker").agg(
        F.count_if(F.col("split") == "train").alias("tr"), F.count(F.lit(1)).alias("n")
    ).collect()
    for s in splits:
        assert s.tr == s.n // 2


def test_forecast_scoring_only_after_cutoff(spark, sf_dir):
    out = V.volatility_forecast_scoring(spark, sf_dir)
    assert out.filter(F.col("trade_date") <= F.lit(V.SCORING_CUTOFF)).count() == 0
    bad = out.filter(
        (F.col("status") == "pending") != F.col("label").isNull()
    ).count()
    assert bad == 0


def test_saved_models_score_later_rows_without_fitting(spark, sf_dir, tmp_path, monkeypatch):
    fitted = V.volatility_forecast_scoring(spark, sf_dir).collect()
    V.save_direction_models(spark, sf_dir, str(tmp_path / "models"))
    monkeypatch.setattr(V.T, "fit_models", None)  # a later job has no need to fit
    models = spark.read.parquet(str(tmp_path / "models"))
    assert sorted(V.volatility_forecast_scoring(spark, sf_dir, models).collect()) == sorted(fitted)
    assert models.count() == models.select("ticker").distinct().count() > 0


def test_walk_forward_against_a_tree_for_each_year(spark, sf_dir, tmp_path):
    models = V.save_yearly_models(spark, sf_dir, str(tmp_path / "models"), years=(2018, 2022))
    found = {(r.ticker, r.cutoff): r for r in V.volatility_walk_forward(spark, sf_dir, models).collect()}
    rows = V._known_rows(spark, sf_dir).toPandas().sort_values(["ticker", "trade_date"])
    expected = {}
    for (ticker, year), later in rows.groupby(["ticker", rows["trade_date"].map(lambda d: d.year)]):
        cutoff = dt.date(year - 1, 12, 31)
        known = rows[(rows["ticker"] == ticker) & (rows["target_date"] <= cutoff)]
        if cutoff.year in (2018, 2022) and len(known):
            tree = T.fit_tree(known[V.MODEL_FEATURES].to_numpy(float), known["label"].to_numpy(float))
            calls = T.apply_tree(tree, later[V.MODEL_FEATURES].to_numpy(float)) > 0.5
            usual = int(2 * known["label"].sum() > len(known))
            expected[ticker, cutoff] = (len(known), len(later), (calls == later["label"]).mean(), (later["label"] == usual).mean())
    assert found.keys() == expected.keys()
    for key, (train, scored, accuracy, base) in expected.items():
        r = found[key]
        assert (r.train_rows, r.scored_rows) == (train, scored)
        assert r.accuracy == pytest.approx(accuracy) and r.base_accuracy == pytest.approx(base)
