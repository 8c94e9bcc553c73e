"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, usable: Column | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``max_rows`` documents with a label, drawn by a hash of their id.

    ``usable`` restricts the labelled rows.  The drawn ids are few by construction and go to every task,
    so the documents are neither shuffled nor read twice.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (F.lit(True) if usable is None else usable))
        .select(F.col("doc_id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
