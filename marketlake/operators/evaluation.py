"""Classification metrics per group: confusion matrix, accuracy, precision, recall, F1, ROC AUC.

Everything is a grouped aggregate.  The AUC is the Mann-Whitney statistic: for
each distinct score, positives at that score beat the negatives below it and
tie with the negatives at it (counting one half).  Rows are first reduced to
counts per (group, score), so the running sum only walks distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import safe_div


def confusion_metrics(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, tn, fp, fn, tp, accuracy and per-class precision, recall and F1 per group."""
    y, p = F.col(label), F.col(prediction)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def f1(prec, rec):
        return safe_div(2 * prec * rec, prec + rec)

    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    return g.select(
        *by,
        "n",
        "tn",
        "fp",
        "fn",
        "tp",
        safe_div(tp + tn, F.col("n")).alias("accuracy"),
        p1.alias("precision1"),
        r1.alias("recall1"),
        f1(p1, r1).alias("f1_1"),
        p0.alias("precision0"),
        r0.alias("recall0"),
        f1(p0, r0).alias("f1_0"),
    )


def roc_auc(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Probability that a random positive outscores a random negative (ties count one half).

    NULL when a group lacks either class.
    """
    counts = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    below = F.sum("_neg").over(
        Window.partitionBy(*by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = counts.withColumn("_neg_below", F.coalesce(below, F.lit(0)))
    g = ranked.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return g.select(*by, safe_div(F.col("_wins"), F.col("_p") * F.col("_n")).alias("auc"))


def classification_report(
    df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction", score: str = "score"
) -> DataFrame:
    """Confusion metrics and AUC per group."""
    return confusion_metrics(df, by, label, prediction).join(roc_auc(df, by, label, score), by, "left")


def class_measures(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per group of ``keys`` and class of ``label`` and ``prediction``.

    Each measure is 0 where its denominator is 0.  Classes named ``macro avg`` and ``weighted avg`` hold
    the plain mean of the group's classes and the mean weighted by support.
    """
    seen = F.array(*[F.struct(F.col(c).cast("string").alias("class"), F.lit(c).alias("as")) for c in ("label", "prediction")])
    hit = (F.col("label") == F.col("prediction")) & (F.col("seen.as") == "label")
    counts = scored.select(*keys, "label", "prediction", F.explode(seen).alias("seen")).groupBy(*keys, F.col("seen.class").alias("class")).agg(
        F.count_if(F.col("seen.as") == "label").alias("support"), F.count_if(F.col("seen.as") == "prediction").alias("_called"), F.count_if(hit).alias("_hits")
    )

    def share(part, whole):
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    measures = counts.select(*keys, "class", share(F.col("_hits"), F.col("_called")).alias("precision"), share(F.col("_hits"), F.col("support")).alias("recall"), "support")
    both = F.col("precision") + F.col("recall")
    measures = measures.select(*keys, "class", "precision", "recall", share(2 * F.col("precision") * F.col("recall"), both).alias("f1"), "support")
    names, total = ("precision", "recall", "f1"), F.sum("support")
    plain = measures.groupBy(*keys).agg(F.lit("macro avg").alias("class"), *[F.avg(m).alias(m) for m in names], total.alias("support"))
    weighted = measures.groupBy(*keys).agg(
        F.lit("weighted avg").alias("class"), *[(F.sum(F.col(m) * F.col("support")) / total).alias(m) for m in names], total.alias("support")
    )
    return measures.unionByName(plain).unionByName(weighted)
