"""Volatility-direction jobs: targets, features, splits, rule evaluation, per-series trees, scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import date_text
from marketlake.functions.stats import pearson
from marketlake.operators import evaluation as EV
from marketlake.operators import trees as T
from marketlake.operators import volatility as V
from marketlake.plans.prices import SERIES_CTES, _roll_sql, load_series
from marketlake.session import cut_lineage
from marketlake.sources.tables import HOLIDAYS, read_table

CORRELATED_FEATURES = ("sd", "f1", "f4", "f5", "f6")
MODEL_FEATURES = ["sd", "f1", "f2", "f3", "f4", "f5", "f6"]
SCORING_CUTOFF = dt.date(2025, 6, 30)


def _frame(spark: SparkSession, base: str) -> DataFrame:
    """Series rows with return, deviation, targets and features, all from one windowed pass."""
    return V.with_features(V.with_targets(load_series(spark, base)))


def _holidays(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, HOLIDAYS)


def volatility_targets(spark: SparkSession, base: str) -> DataFrame:
    """Per series row: 21-row deviation, its value 21 rows ahead, the change, the rise label, the target date."""
    frame = V.with_targets(load_series(spark, base))
    dated = V.with_target_date(frame, _holidays(spark, base))
    return dated.select("ticker", "trade_date", "ret", "sd", "sd_future", "sd_change", "label", "target_date")


def volatility_features(spark: SparkSession, base: str) -> DataFrame:
    """Per series row: the six engineered volatility and volume features."""
    return _frame(spark, base).select("ticker", "trade_date", "sd", "f1", "f2", "f3", "f4", "f5", "f6")


def time_split(spark: SparkSession, base: str) -> DataFrame:
    """Chronological half split of each series' labelled rows into train and test."""
    labelled = V.with_targets(load_series(spark, base)).filter(F.col("label").isNotNull())
    return V.with_time_split(labelled).select("ticker", "trade_date", "position", "split")


def embargoed_time_split(spark: SparkSession, base: str) -> DataFrame:
    """The chronological split without look-ahead: training rows whose labels use prices of the test period are set aside."""
    labelled = V.with_targets(load_series(spark, base)).filter(F.col("label").isNotNull())
    split = V.with_time_split(labelled).select("ticker", "trade_date", "split")
    dated = split.join(volatility_targets(spark, base).select("ticker", "trade_date", "target_date"), ["ticker", "trade_date"])
    test_begins = F.min(F.when(F.col("split") == "test", F.col("trade_date"))).over(Window.partitionBy("ticker"))
    looks_ahead = (F.col("split") == "train") & (F.col("target_date") >= test_begins)
    return dated.select(
        "ticker", "trade_date", "target_date", F.when(looks_ahead, F.lit("embargo")).otherwise(F.col("split")).alias("split")
    )


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of each feature with future volatility per series, labelled and ranked."""
    frame = _frame(spark, base)
    long = frame.select(
        "ticker",
        "sd_future",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in CORRELATED_FEATURES])
        ).alias("_kv"),
    ).select("ticker", "sd_future", "_kv.feature", "_kv.value")
    both = F.col("value").isNotNull() & F.col("sd_future").isNotNull()
    g = long.groupBy("ticker", "feature").agg(
        F.count_if(both).alias("n"),
        F.regr_sxy("sd_future", "value").alias("_sxy"),
        F.regr_sxx("sd_future", "value").alias("_sxx"),
        F.regr_syy("sd_future", "value").alias("_syy"),
    )
    corr = F.when(F.col("n") >= 2, pearson(F.col("_sxy"), F.col("_sxx"), F.col("_syy")))
    g = g.select("ticker", "feature", "n", corr.alias("corr"))
    strength = (
        F.when(F.col("corr").isNull(), F.lit(None).cast("string"))
        .when(F.abs("corr") > 0.5, F.lit("strong"))
        .when(F.abs("corr") > 0.3, F.lit("moderate"))
        .otherwise(F.lit("weak"))
    )
    order = Window.partitionBy("ticker").orderBy(F.round(F.abs("corr"), 4).desc_nulls_last(), F.col("feature"))
    return g.select("ticker", "feature", "n", "corr", strength.alias("strength"), F.row_number().over(order).alias("rank"))


def _split_rows_with_score(spark: SparkSession, base: str) -> DataFrame:
    scored = V.with_rule_score(V.with_targets(load_series(spark, base)))
    labelled = scored.filter(F.col("label").isNotNull())
    return V.with_time_split(labelled)


def volatility_rule_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall, F1 and AUC per series and split for the range rule."""
    rows = _split_rows_with_score(spark, base).filter(F.col("score").isNotNull())
    return EV.classification_report(rows, ["ticker", "split"])


def rule_prediction_status(spark: SparkSession, base: str, last_n: int = 42) -> DataFrame:
    """Hit, miss or pending for each recent row's rule call, with a sentence naming the target date."""
    frame = V.with_rule_score(V.with_targets(load_series(spark, base)))
    recent_rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("trade_date").desc()))
    dated = V.with_target_date(frame, _holidays(spark, base))
    recent = dated.withColumn("_recent", recent_rank).filter(F.col("_recent") <= last_n)
    pred, label = F.col("prediction"), F.col("label")
    status = (
        F.when(pred.isNull(), F.lit(None).cast("string"))
        .when(label.isNull(), F.lit("pending"))
        .when(pred == label, F.lit("hit"))
        .otherwise(F.lit("miss"))
    )
    direction = F.when(pred == 1, F.lit("alta")).when(pred == 0, F.lit("queda"))
    message = F.concat(F.lit("Volatilidade em "), direction, F.lit(" até "), date_text("target_date"))
    return recent.select(
        "ticker",
        "trade_date",
        "target_date",
        "prediction",
        "label",
        status.alias("status"),
        direction.alias("direction"),
        message.alias("message"),
    )


def _with_features(frame: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for f in MODEL_FEATURES:
        complete = complete & F.col(f).isNotNull()
    return frame.filter(complete)


def _model_rows(spark: SparkSession, base: str) -> DataFrame:
    return _with_features(_frame(spark, base)).filter(F.col("label").isNotNull())


def _saved_models(models: DataFrame, models_path: str | None) -> DataFrame:
    """``models`` as written to the new folder ``models_path``, or else to the shared folder."""
    if not models_path:
        return cut_lineage(models)
    models.write.parquet(models_path)
    return models.sparkSession.read.schema(models.schema).parquet(models_path)


def volatility_direction_model(spark: SparkSession, base: str, models_path: str | None = None) -> DataFrame:
    """One depth-5 Gini tree per series fitted on the first half of its rows and saved; every row scored with it."""
    rows = V.with_time_split(_model_rows(spark, base)).withColumn("known", F.when(F.col("split") == "train", F.col("trade_date")))
    models = _saved_models(T.fit_models(rows, MODEL_FEATURES, "known"), models_path)
    rows = rows.withColumn("cutoff", F.max("known").over(Window.partitionBy("ticker")))
    scored = T.score_rows(models, rows, MODEL_FEATURES, keep=["ticker", "trade_date", "split", "label"])
    return scored.select("ticker", "trade_date", "split", "label", "prediction", "p_up")


def volatility_direction_report(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, per-class precision, recall, F1 and AUC of the per-series trees, per ticker and split."""
    scored = volatility_direction_model(spark, base)
    return EV.classification_report(scored, ["ticker", "split"], score="p_up")


def volatility_classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support of the per-series trees per class, with plain and weighted averages."""
    return EV.class_measures(volatility_direction_model(spark, base), ["ticker", "split"])


def save_direction_models(spark: SparkSession, base: str, models_path: str | None = None, cutoff: dt.date = SCORING_CUTOFF) -> DataFrame:
    """Fit one tree per series on its labelled rows up to ``cutoff``, for later rows to be scored with."""
    known = F.when(F.col("trade_date") <= F.lit(cutoff), F.col("trade_date"))
    return _saved_models(T.fit_models(_model_rows(spark, base).withColumn("known", known), MODEL_FEATURES, "known", [cutoff]), models_path)


def volatility_forecast_scoring(spark: SparkSession, base: str, models: DataFrame | None = None, cutoff: dt.date = SCORING_CUTOFF) -> DataFrame:
    """Rows after ``cutoff`` scored with the saved ``models`` of that date; without them, they are fitted and saved first."""
    models = save_direction_models(spark, base, cutoff=cutoff) if models is None else models
    rows = _with_features(V.with_target_date(_frame(spark, base), _holidays(spark, base)).filter(F.col("trade_date") > F.lit(cutoff)))
    keep = ["ticker", "trade_date", "target_date", "label"]
    scored = T.score_rows(models, rows.withColumn("cutoff", F.lit(cutoff)), MODEL_FEATURES, keep)
    status = (
        F.when(F.col("label").isNull(), F.lit("pending"))
        .when(F.col("prediction") == F.col("label"), F.lit("hit"))
        .otherwise(F.lit("miss"))
    )
    scored = scored.withColumn("status", status)
    whole = Window.partitionBy("ticker")
    hits = F.count_if(F.col("status") == "hit").over(whole)
    decided = F.count_if(F.col("status").isin("hit", "miss")).over(whole)
    return scored.select(
        "ticker",
        "trade_date",
        "target_date",
        "label",
        "prediction",
        "p_up",
        "status",
        F.try_divide(hits.cast("double"), decided.cast("double")).alias("realized_accuracy"),
    )


WALK_FORWARD_YEARS = tuple(range(2014, 2025))


def _known_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows for models, each with the ``target_date`` on which its label is known."""
    dated = V.with_target_date(_frame(spark, base), _holidays(spark, base))
    return _with_features(dated).filter(F.col("label").isNotNull())


def save_yearly_models(
    spark: SparkSession, base: str, models_path: str | None = None, years: tuple[int, ...] = WALK_FORWARD_YEARS
) -> DataFrame:
    """Fit one tree per series at the end of each year, on the labels known by then."""
    ends = [dt.date(year, 12, 31) for year in years]
    return _saved_models(T.fit_models(_known_rows(spark, base), MODEL_FEATURES, "target_date", ends), models_path)


def volatility_walk_forward(spark: SparkSession, base: str, models: DataFrame | None = None) -> DataFrame:
    """Accuracy of each year-end's saved model in the year after it, beside always calling the label that was more frequent before.

    ``models`` are those of :func:`save_yearly_models`, fitted and saved first if not given.  Where both labels were
    equally frequent, the comparison calls 0.
    """
    models = save_yearly_models(spark, base) if models is None else models
    rows = _known_rows(spark, base).withColumn("cutoff", F.make_date(F.year("trade_date") - 1, F.lit(12), F.lit(31)))
    scored = T.score_rows(models, rows, MODEL_FEATURES, keep=["ticker", "cutoff", "label"]).where(F.col("prediction").isNotNull())
    years = scored.groupBy("ticker", "cutoff").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("_right"), F.count_if(F.col("label") == 1).alias("_rises")
    )
    same = F.when(2 * F.col("train_rises") > F.col("train_rows"), F.col("_rises")).otherwise(F.col("scored_rows") - F.col("_rises"))
    return models.drop("tree_json").join(years, ["ticker", "cutoff"]).select(
        "ticker",
        "cutoff",
        "train_rows",
        "scored_rows",
        (F.col("_right") / F.col("scored_rows")).alias("accuracy"),
        (same / F.col("scored_rows")).alias("base_accuracy"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the deterministic results.


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(({a}) AS DOUBLE) / ({b}) END"


TARGET_CTES = f"""{SERIES_CTES},
t AS (SELECT ticker, trade_date, ret, volume, {_roll_sql('stddev_samp', 'ret', 21)} AS sd FROM ser),
u AS (SELECT *, lead(sd, 21) OVER w AS sd_future, lead(trade_date, 21) OVER w AS ahead,
        row_number() OVER w AS rn, count(*) OVER (PARTITION BY ticker) AS n,
        max(trade_date) OVER (PARTITION BY ticker) AS last_date
      FROM t WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
hol AS (SELECT DISTINCT holiday_date FROM holidays WHERE calendar = 'br_exchange'),
lastd AS (SELECT DISTINCT ticker, last_date FROM u),
cand AS (SELECT lastd.ticker, CAST(lastd.last_date + CAST(s.i AS INTEGER) AS DATE) AS d FROM lastd, range(1, 500) s(i)),
bd AS (SELECT ticker, d, row_number() OVER (PARTITION BY ticker ORDER BY d) AS k FROM cand
       WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM hol)),
vt AS (SELECT u.ticker, u.trade_date, ret, volume, sd, sd_future, sd_future - sd AS sd_change,
        CASE WHEN sd_future IS NULL OR sd IS NULL THEN NULL WHEN sd_future - sd > 0 THEN 1 ELSE 0 END AS label,
        coalesce(ahead, bd.d) AS target_date
      FROM u LEFT JOIN bd ON u.ticker = bd.ticker AND u.ahead IS NULL AND bd.k = u.rn - greatest(u.n - 21, 0))"""

VOLATILITY_TARGETS_SQL = f"""WITH {TARGET_CTES}
SELECT ticker, trade_date, ret, sd, sd_future, sd_change, CAST(label AS INT) AS label, target_date FROM vt"""

FEATURE_BODY_CTES = f"""fa AS (SELECT ticker, trade_date, volume AS v, {_roll_sql('stddev_samp', 'ret', 21)} AS sd FROM ser),
fb AS (SELECT *, {_roll_sql('min', 'v', 8)} AS vmin8, {_roll_sql('max', 'v', 8)} AS vmax8,
         {_roll_sql('min', 'v', 9)} AS vmin9, {_roll_sql('max', 'v', 5)} AS vmax5,
         {_roll_sql('min', 'sd', 8)} AS sdmin8, {_roll_sql('max', 'sd', 8)} AS sdmax8,
         {_roll_sql('sum', 'sd', 21)} AS sdsum21, {_roll_sql('sum', 'sd', 5)} AS sdsum5,
         sd - lag(sd) OVER (PARTITION BY ticker ORDER BY trade_date) AS dsd FROM fa),
fc AS (SELECT *, {_div('1.0', '1 - (' + _div('v - vmin8', 'vmax8 - vmin8') + ') * sd')} AS g,
         sdsum21 - sd AS s, sdsum5 - lag(sdsum5) OVER (PARTITION BY ticker ORDER BY trade_date) AS dsum5,
         dsd - lag(dsd) OVER (PARTITION BY ticker ORDER BY trade_date) AS ddsd,
         {_roll_sql('min', 'dsd', 8)} AS dsdmin8, {_roll_sql('max', 'dsd', 8)} AS dsdmax8 FROM fb),
fd AS (SELECT *, {_roll_sql('max', 'g', 5)} AS gmax5, {_roll_sql('sum', 's', 21)} AS ssum21,
         dsum5 - lag(dsum5) OVER (PARTITION BY ticker ORDER BY trade_date) AS ddsum5 FROM fc),
fe AS (SELECT *, lag(ddsum5) OVER (PARTITION BY ticker ORDER BY trade_date) AS ddsum5_prev FROM fd),
vf AS (SELECT ticker, trade_date, sd,
         dsd * gmax5 AS f1,
         CASE WHEN {_div('sd - sdmin8', 'sdmax8 - sdmin8')} <= 0.10 THEN 1 ELSE 0 END AS f2,
         CASE WHEN {_div('v - vmin8', 'vmax8 - vmin9')} <= 0.10 THEN 1
              WHEN {_div('v - vmin8', 'vmax8 - vmin9')} >= 0.80 THEN 2 ELSE 0 END AS f3,
         (dsd - dsdmin8) + (dsd - dsdmax8) AS f4,
         {_div('sd', 'abs(ssum21)')} AS f5,
         {_div('ddsum5_prev', '1 - ddsd * vmax5')} AS f6
       FROM fe)"""

FEATURE_CTES = f"{SERIES_CTES},\n{FEATURE_BODY_CTES}"

VOLATILITY_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT ticker, trade_date, sd, f1, CAST(f2 AS INT) AS f2, CAST(f3 AS INT) AS f3, f4, f5, f6 FROM vf"""

TIME_SPLIT_SQL = f"""WITH {TARGET_CTES},
lab AS (SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS position,
          count(*) OVER (PARTITION BY ticker) AS n FROM vt WHERE label IS NOT NULL)
SELECT ticker, trade_date, CAST(position AS BIGINT) AS position,
  CASE WHEN position <= floor(n * 0.5) THEN 'train' ELSE 'test' END AS split FROM lab"""

FEATURE_CORRELATION_SQL = f"""WITH {TARGET_CTES},
{FEATURE_BODY_CTES},
j AS (SELECT vf.*, vt.sd_future FROM vf JOIN vt ON vf.ticker = vt.ticker AND vf.trade_date = vt.trade_date),
lng AS (SELECT ticker, 'sd' AS feature, sd AS value, sd_future FROM j
        UNION ALL SELECT ticker, 'f1', f1, sd_future FROM j
        UNION ALL SELECT ticker, 'f4', f4, sd_future FROM j
        UNION ALL SELECT ticker, 'f5', f5, sd_future FROM j
        UNION ALL SELECT ticker, 'f6', f6, sd_future FROM j),
g AS (SELECT ticker, feature, count(*) FILTER (WHERE value IS NOT NULL AND sd_future IS NOT NULL) AS n,
        regr_sxy(sd_future, value) AS sxy, regr_sxx(sd_future, value) AS sxx, regr_syy(sd_future, value) AS syy
      FROM lng GROUP BY ticker, feature),
c AS (SELECT ticker, feature, n, CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr FROM g)
SELECT ticker, feature, n, corr,
  CASE WHEN corr IS NULL THEN NULL WHEN abs(corr) > 0.5 THEN 'strong' WHEN abs(corr) > 0.3 THEN 'moderate' ELSE 'weak' END AS strength,
  CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(abs(corr), 4) DESC NULLS LAST, feature) AS INT) AS rank
FROM c"""

RULE_CTES = f"""{TARGET_CTES},
sc AS (SELECT *, {_div('sd - ' + _roll_sql('min', 'sd', 8), _roll_sql('max', 'sd', 8) + ' - ' + _roll_sql('min', 'sd', 8))} AS score
       FROM vt),
pr AS (SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM sc)"""

VOLATILITY_RULE_EVALUATION_SQL = f"""WITH {RULE_CTES},
lab AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS position,
          count(*) OVER (PARTITION BY ticker) AS cnt FROM pr WHERE label IS NOT NULL),
sp AS (SELECT *, CASE WHEN position <= floor(cnt * 0.5) THEN 'train' ELSE 'test' END AS split FROM lab),
r AS (SELECT * FROM sp WHERE score IS NOT NULL),
m AS (SELECT ticker, split, count(*) AS n,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
      FROM r GROUP BY ticker, split),
rk AS (SELECT ticker, split, label, avg(rn) OVER (PARTITION BY ticker, split, score) AS midrank FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, split ORDER BY score) AS rn FROM r) t),
au AS (SELECT ticker, split, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q,
         sum(midrank) FILTER (WHERE label = 1) AS rs FROM rk GROUP BY ticker, split),
x AS (SELECT m.*, {_div('tp', 'tp + fp')} AS precision1, {_div('tp', 'tp + fn')} AS recall1,
        {_div('tn', 'tn + fn')} AS precision0, {_div('tn', 'tn + fp')} AS recall0,
        CASE WHEN p = 0 OR q = 0 THEN NULL ELSE (rs - p * (p + 1) / 2.0) / (p * q) END AS auc
      FROM m JOIN au ON m.ticker = au.ticker AND m.split = au.split)
SELECT ticker, split, n, tn, fp, fn, tp, {_div('tp + tn', 'n')} AS accuracy,
  precision1, recall1, {_div('2 * precision1 * recall1', 'precision1 + recall1')} AS f1_1,
  precision0, recall0, {_div('2 * precision0 * recall0', 'precision0 + recall0')} AS f1_0, auc
FROM x"""

RULE_PREDICTION_STATUS_SQL = f"""WITH {RULE_CTES},
rec AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rr FROM pr)
SELECT ticker, trade_date, target_date, CAST(prediction AS INT) AS prediction, CAST(label AS INT) AS label,
  CASE WHEN prediction IS NULL THEN NULL WHEN label IS NULL THEN 'pending' WHEN prediction = label THEN 'hit' ELSE 'miss' END AS status,
  CASE WHEN prediction = 1 THEN 'alta' WHEN prediction = 0 THEN 'queda' END AS direction,
  CASE WHEN prediction IS NULL THEN NULL
       ELSE 'Volatilidade em ' || CASE WHEN prediction = 1 THEN 'alta' ELSE 'queda' END || ' até ' || strftime(target_date, '%d/%m/%Y') END AS message
FROM rec WHERE rr <= 42"""
