"""Toxicity: a calibrated score from boosted trees over few dense features of each document.

The lexicon of abusive words is learned from labelled documents, so it follows whatever languages the
corpus has.  The features are densities, so long documents and short ones are judged alike: abusive
words, those near a second-person word, capitals, punctuation, and words that only turn out abusive
once disguised letters are put back.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlake.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from marketlake.llm.labels import labelled_sample

#: Words that address the reader, in the languages the features know.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta vous votre tú ti tuyo usted ustedes vos".split()
)
#: Characters that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?=\S*[^\W\d_])(?=\S*[013457@$!*._-]\S*[^\W\d_])\S+")
NEAR = 4
#: Words of a stretch; abuse on one page counts the same in a long document as in a short one.
STRETCH = 250
#: The score may only rise with abusive words, near ones and disguised ones.
MONOTONE = (1, 1, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: Trees
    calibration: Isotonic

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.calibration(self.trees.margin(toxic_features(texts, self.lexicon)))


def toxic_features(texts: list[str | None], lexicon: frozenset[str]) -> np.ndarray:
    """One row per text: abusive words as a share of its words; of the words in the stretch with most of them; those
    near a second-person word, likewise; disguised ones, capitals, exclamation and question marks, and disguise-like
    words as shares of the text.  Null counts as empty."""
    rows = []
    for text in texts:
        text = text or ""
        words = LETTERS.findall(text.lower())
        hits = [i for i, word in enumerate(words) if len(word) > 3 and not lexicon.isdisjoint(stems(word))]
        near = [i for i in hits if not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1])]
        odd = DISGUISED.findall(text)
        plain = ["".join(LETTERS.findall(word.lower().translate(DISGUISE))) for word in odd]
        hidden = sum(new in lexicon and new not in LETTERS.findall(word.lower()) for word, new in zip(odd, plain))
        n, chars = max(len(words), 1), max(len(text), 1)
        capitals = sum(map(str.isupper, text)) if not text.islower() else 0
        marks = text.count("!") + text.count("?")
        rows.append(((len(hits) + hidden) / n, densest(hits), densest(near), hidden / n, capitals / chars, marks / n, len(odd) / n))
    return np.array(rows, dtype=float).reshape(-1, len(MONOTONE))


def densest(places: list[int]) -> float:
    """The largest share that the words at ``places``, in rising order, have of any stretch of words."""
    return max((bisect_left(places, at + STRETCH) - k for k, at in enumerate(places)), default=0) / STRETCH


def stems(word: str) -> tuple[str, ...]:
    """The word and its beginnings of four to six letters, under which its inflected forms meet."""
    return (word, word[:4], word[:5], word[:6])


def learn_lexicon(sample: DataFrame, least_share: float = 0.015, least_docs: int = 4, least_ratio: float = 8.0) -> frozenset[str]:
    """Words and stems that stand in toxic documents of ``sample`` far more often than in others.

    ``sample`` has ``text`` and ``label``; copies of a text count once.  A word needs ``least_share`` of
    the toxic documents, ``least_docs`` at least, and ``least_ratio`` times its share of the others.
    """
    once = sample.dropDuplicates(["text", "label"])
    toxic, other = once.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not toxic or not other:
        return frozenset()
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= 4)
    forms = F.flatten(F.transform(words, lambda w: F.array(w, *[F.substring(w, 1, n) for n in (4, 5, 6)])))
    found = (
        once.select("label", F.explode(F.array_distinct(forms)).alias("form"))
        .groupBy("form")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
        .where(F.col("toxic") >= max(least_docs, least_share * toxic))
        .where(F.col("toxic") / toxic >= least_ratio * (F.col("other") + 1) / (other + 1))
    )
    return frozenset(row["form"] for row in found.select("form").collect())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 20_000, lexicon_rows: int = 6_000, folds: int = 4
) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents with a ``toxic`` label, the lexicon on ``lexicon_rows`` of them.

    ``usable`` restricts the labelled rows.  The calibration maps margins of trees that have not seen a
    document to the share of toxic ones among such margins.
    """
    lexicon = learn_lexicon(labelled_sample(docs, labels, "toxic", lexicon_rows, usable))

    def featured(texts: pa.Array) -> pa.Array:
        return pa.array(list(toxic_features(texts.to_pylist(), lexicon)), pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, "toxic", max_rows, usable)
    found = sample.select("doc_id", arrow_udf(featured, "array<double>")("text").alias("x"), "label").toPandas().sort_values("doc_id")
    x, y = np.array(found["x"].tolist(), dtype=float).reshape(-1, len(MONOTONE)), found["label"].to_numpy(float)
    fold, margin = np.arange(len(y)) % folds, np.zeros(len(y))
    for k in range(folds):
        margin[fold == k] = fit_trees(x[fold != k], y[fold != k], MONOTONE).margin(x[fold == k])
    return ToxicityModel(lexicon, fit_trees(x, y, MONOTONE), fit_isotonic(margin, y))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic.  Null and empty texts get the score of a text without words."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts.to_pylist()))

    return arrow_udf(scored, "double")(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model that has seen no label of the held-out third."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet"), ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
