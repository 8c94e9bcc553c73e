"""A corpus for model training in five stages, each reading what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import mixing, pieces, pii, quality, simhash
from marketlake.llm.storage import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; the trees learn from the labelled documents of ``sf_dir``."""
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality.keep_good(docs, quality.fit_quality(labelled, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    hidden = docs.withColumn("text", pii.mask_personal_data(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until their words are near the target weights."""
    return mixing.mix_sources(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text and their number."""
    ids = docs.withColumn("token_ids", pieces.encode_pieces(F.col("text")))
    return ids.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", good_documents),
    ("SimHash near-dedup", one_of_each),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
    ("SentencePiece encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
