"""Quality rules: boosted trees over statistics of each document.

The statistics are exact counts over the whole text.  Trees with few nodes weigh them against each
other; for symbols, repeated lines and repeated phrases the score may only fall as they rise, so a
document never passes because it repeats itself more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlake.llm.boosting import Trees, fit_trees
from marketlake.llm.labels import labelled_sample

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b"!?.,;:"
DIGITS = b"0123456789"
#: Direction in which each feature of :func:`features` may move the quality score.
MONOTONE = (0, 0, -1, -1, -1, 0, 0, 0, 0, 0)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of :data:`COUNTS`, then lines, capitals, punctuation marks, digits and distinct words.

    Words are runs of anything but ASCII white space.  A null text has none.
    """
    raw = (text or "").encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def held(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    white = len(raw) - sum(map(len, words))
    return (
        len(words), len(text or "") - white, held(SYMBOLS), len(lines) - len(set(lines)), repeated,
        len(lines), held(UPPER), held(MARKS), held(DIGITS), len(set(words)),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """One row per document of what the trees see: sizes, then rates that do not depend on length."""
    words, chars, symbols, dup_lines, repeats, lines, upper, marks, digits, distinct = counts.T.astype(float)
    w, c = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack(
        [np.log1p(words), chars / w, symbols / w, dup_lines / np.maximum(lines, 1), repeats / w,
         words / np.maximum(lines, 1), upper / c, marks / w, digits / c, distinct / w], axis=1,
    )


def _counted(texts: pa.Array) -> np.ndarray:
    return np.array([text_counts(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, 10)


def _featured(texts: pa.Array) -> pa.Array:
    return pa.array(list(features(_counted(texts))), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Trees fitted to ``labels.quality`` on at most ``max_rows`` labelled documents."""
    rows = labelled_sample(docs, labels, "quality", max_rows).select("doc_id", arrow_udf(_featured, "array<double>")("text").alias("x"), "label")
    found = rows.toPandas().sort_values("doc_id")
    x = np.array(found["x"].tolist(), dtype=float).reshape(-1, len(MONOTONE))
    return fit_trees(x, found["label"].to_numpy(float), MONOTONE)


def quality(text: Column, model: Trees, least: float = 0.35) -> Column:
    """A struct: the five counts, ``base_failed``, ``score`` (probability of good quality) and ``kept``.

    A document fails outright if it has fewer than 50 words, or if more than half of them stand in
    three-word phrases that it repeats.  Others are kept with a score of ``least`` or more.  Null and
    empty texts have no words and fail.
    """

    @arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}, base_failed: boolean, score: double, kept: boolean>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = _counted(texts)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            score = model.probability(features(counts))
            columns = [*(counts[:, k] for k in range(5)), failed, score, ~failed & (score >= least)]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "base_failed", "score", "kept"])

    return judged(text)


def keep_good(docs: DataFrame, model: Trees) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    return docs.withColumn("__quality", quality(F.col("text"), model)).where("__quality.kept").drop("__quality")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document, by trees fitted to the quality labels."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return docs.select("doc_id", quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")
