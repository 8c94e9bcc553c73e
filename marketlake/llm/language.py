"""Language of a text by compression: the dictionary that makes it smallest names the language.

Each language has a Zstandard raw-content dictionary cut from documents known to be in it.  A text is
compressed with every dictionary, block by block so that the dictionary counts throughout long texts,
and the smallest total wins.  A narrow win is reported as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
BLOCK = 2048
LEVEL = 6
NOT_LETTERS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


def plain(text: str) -> bytes:
    """Lower case without ASCII digits, punctuation and symbols."""
    return text.lower().encode().translate(None, NOT_LETTERS)


class Compressors:
    """One compressor per language, in the order of their names."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self.compress = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            options = {"level": LEVEL, "write_content_size": False, "write_checksum": False}
            self.compress.append(zstandard.ZstdCompressor(dict_data=content, **options).compress)

    def sizes(self, text: str) -> np.ndarray:
        """Bytes that the whole text takes with each dictionary."""
        data = plain(text)
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        return np.array([sum(len(compress(block)) for block in blocks) for compress in self.compress])

    def judge(self, text: str | None, least_margin: float) -> tuple[str, float, bool]:
        """Language, score and certainty of one text."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(text)
        best = int(np.argmin(sizes))
        second = min(np.delete(sizes, best), default=2 * sizes[best])
        margin = float(second - sizes[best]) / float(second)
        # Equal sizes say nothing (one half); every tenth saved makes the language ten times as likely.
        return self.languages[best], 1 / (1 + 10 ** (-10 * margin)), margin >= least_margin


def fit_dictionaries(docs: DataFrame, docs_each: int = 400, chars_each: int = 600, dictionary_bytes: int = 128 << 10) -> dict[str, bytes]:
    """A dictionary for each non-null ``lang`` of ``docs``.

    It is cut from at most ``docs_each`` documents with text, drawn by a hash of their id, and takes up to
    ``chars_each`` characters from anywhere in each.  Cuts are joined in the order of the draw until the dictionary
    has ``dictionary_bytes``; with the defaults that takes a little over half of the drawn documents, and more of
    them where texts are short.  What reaches Spark's driver is bounded by that and the number of languages.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    chosen = known.select("doc_id", "lang", F.row_number().over(drawn).alias("nth")).where(F.col("nth") <= docs_each)
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - chars_each, F.lit(1))) + 1
    cuts = (
        known.select("doc_id", F.substring("text", begin, F.lit(chars_each)).alias("cut"))
        .join(F.broadcast(chosen), "doc_id")
        .select("lang", "nth", "cut")
        .toPandas()
        .sort_values(["lang", "nth", "cut"])
    )
    return {lang: b" ".join(map(plain, rows["cut"]))[:dictionary_bytes] for lang, rows in cuts.groupby("lang")}


def language(text: Column, dictionaries: Mapping[str, bytes], least_margin: float = 0.02) -> Column:
    """A struct: ``lang``, the most likely language, ``score`` (0 to 1) and ``certain``.

    ``certain`` is false where the second best dictionary comes within ``least_margin`` of the best.  Texts
    that are null or have no letter are ``und`` with score 0.  Between equals the first name wins.
    """

    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = Compressors(dictionaries)
        for texts in batches:
            rows = [compressors.judge(t, least_margin) for t in texts.to_pylist()]
            columns = zip(*rows) if rows else ([], [], [])
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "score", "certain"])

    return arrow_udf(judged, "struct<lang: string, score: double, certain: boolean>")(text)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by dictionaries that hold nothing from the held-out quarter."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language(F.col("text"), fit_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.certain"
    )
