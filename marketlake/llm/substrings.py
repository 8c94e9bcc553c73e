"""Passages that repeat an earlier passage byte for byte, wherever they start and end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from marketlake.llm.storage import saved

#: Bytes of the samples by which strings are sorted into groups.
SAMPLE = 32
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _sample_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SAMPLE`` bytes from each position on, from running sums that wrap at 64 bits."""
    n = len(data)
    powers = np.full(n + 1, _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_WEIGHTS[data] * powers[:n])])
    undo = np.full(n, _BACK)
    undo[0] = 1
    found = (sums[SAMPLE:] - sums[:-SAMPLE]) * np.multiply.accumulate(undo)[: n - SAMPLE + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


def _least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest value of each window of ``width`` stands, the leftmost of equals."""
    least, at, size = values, np.arange(len(values), dtype=np.int32), 1
    while size < width:  # a window is two overlapping ones, at most half as long each
        step = min(size, width - size)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        at = np.where(later, at[step:], at[:-step])
        size += step
    return at


def runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes grouped by the sample they agree on: its hash and position, first and last start.

    Each string picks the sample with the smallest hash inside it, the leftmost of equals.  The choice
    depends on its bytes alone, so equal strings pick the same sample at the same place.
    """
    if len(data) < length:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
    hashes = _sample_hashes(np.frombuffer(data, np.uint8))
    picked = _least_positions(hashes, length - SAMPLE + 1)
    first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
    at = picked[first].astype(np.int64)
    return hashes[at], at, first, np.append(first[1:], len(picked)) - 1


_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("sample", "context", "first", "last")] + [("again", pa.bool_())]))
_RUNS_DDL = "array<struct<sample: bigint, context: bigint, first: bigint, last: bigint, again: boolean>>"
_STRINGS = pa.list_(pa.struct([("one", pa.int64()), ("two", pa.int32()), ("at", pa.int32())]))
_STRINGS_DDL = "array<struct<one: bigint, two: int, at: int>>"
_CUT = pa.struct([("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
_CUT_DDL = "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>"


def _document_runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The runs of a text with hashes of their sample and of all their bytes; ``again`` if the text had the same before.

    A run that came before needs no partner, so its sample is replaced by a mix with its place: however
    often a text repeats a line, the copies do not meet in one group.
    """
    sample, at, first, last = runs(data, length)
    spans = zip(first.tolist(), (last + length).tolist(), (at - first).tolist())
    context = np.fromiter((xxh3_64_intdigest(data[b:e], place) for b, e, place in spans), np.uint64, len(at))
    again = np.ones(len(at), bool)
    again[np.unique(context, return_index=True)[1]] = False
    sample = np.where(again, sample ^ (first.astype(np.uint64) + np.uint64(1)) * _STEP, sample)
    return sample.view(np.int64), context.view(np.int64), first, last, again


def _spans(found: pa.Scalar, is_open: bool) -> tuple[np.ndarray, np.ndarray]:
    """First and last starts of the open or the closed spans in a list, which may be null."""
    if not found.is_valid:
        return (np.empty(0, np.int64),) * 2
    first, last, opened = (found.values.field(name).to_numpy(zero_copy_only=False) for name in ("first", "last", "open"))
    return first[opened == is_open], last[opened == is_open]


def _string_hashes(data: bytes, spans: pa.Scalar, length: int) -> tuple[np.ndarray, ...]:
    """96 bits of a hash and the start of every string that begins in an open span."""
    starts = [at for b, e in zip(*(ends.tolist() for ends in _spans(spans, True))) for at in range(b, e + 1)]
    digests = b"".join([xxh3_128_digest(data[at : at + length]) for at in starts])
    parts = np.frombuffer(digests, [("one", "<i8"), ("two", "<i4"), ("rest", "<i4")])
    return parts["one"], parts["two"], np.array(starts, np.int32)


def _cut(data: bytes, spans: pa.Scalar, singles: pa.Scalar, length: int) -> dict:
    """What is left of a text without the strings that begin in closed ``spans`` or at ``singles``, and the removed runs."""
    first, last = _spans(spans, False)
    single = singles.values.to_numpy() if singles.is_valid else np.empty(0, np.int64)
    change = np.zeros(len(data) + length + 1, np.int32)
    np.add.at(change, np.concatenate([first, single]), 1)
    np.add.at(change, np.concatenate([last, single]) + length, -1)
    gone = np.cumsum(change)[: len(data)] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    removed = [{"start": int(b), "end": int(e)} for b, e in zip(edges[::2], edges[1::2])]
    return {"removed": removed, "kept": np.frombuffer(data, np.uint8)[~gone].tobytes()}


def _lists(texts: list[tuple[np.ndarray, ...]], kind: pa.ListType) -> pa.Array:
    """One list of structs for each text, from the columns of its structs."""
    if not texts:
        return pa.array([], kind)
    fields = list(kind.value_type)
    columns = [pa.array(np.concatenate(parts), field.type) for parts, field in zip(zip(*texts), fields)]
    offsets = np.cumsum([0] + [len(text[0]) for text in texts]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=fields), type=kind)


def _text_runs(data: Column, length: int) -> Column:
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _lists([_document_runs(text.as_py(), length) for text in batch], _RUNS)

    return arrow_udf(found, _RUNS_DDL)(data)


def _text_strings(data: Column, spans: Column, length: int) -> Column:
    def found(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _lists([_string_hashes(text.as_py(), spans, length) for text, spans in zip(*batch)], _STRINGS)

    return arrow_udf(found, _STRINGS_DDL)(data, spans)


def _text_cut(data: Column, spans: Column, singles: Column, length: int) -> Column:
    def found(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_cut(text.as_py(), spans, singles, length) for text, spans, singles in zip(*batch)], _CUT)

    return arrow_udf(found, _CUT_DDL)(data, spans, singles)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of a text that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one; matches never cross
    documents and are judged on the texts as given.  Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal
    runs of bytes, end exclusive) and ``kept``, the bytes that are left.  Null texts are empty.  ``doc_id``
    has to be unique.

    Strings that hold the same sample of 32 bytes form a group, and neighbouring ones travel as one run.
    In a group, runs equal in all bytes are copies of the first.  Only where first runs differ are their
    strings compared one by one.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    found = texts.select("doc_id", F.explode(_text_runs(F.col("data"), length)).alias("run"))
    group = Window.partitionBy("sample")
    copy = F.lag("context").over(group.orderBy("context", "doc_id", "first")).eqNullSafe(F.col("context"))
    spans = (
        found.select("doc_id", "run.*")
        .select("doc_id", "first", "last", (F.col("again") | copy).alias("copy"), (F.min("context").over(group) != F.max("context").over(group)).alias("open"))
        .where(F.col("copy") | F.col("open"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "last", (~F.col("copy")).alias("open"))).alias("spans"))
    )
    spans = saved(spans)
    strings = (
        texts.join(spans.where(F.exists("spans", lambda s: s["open"])), "doc_id")
        .select("doc_id", F.explode(_text_strings(F.col("data"), F.col("spans"), length)).alias("string"))
        .select("doc_id", "string.*")
    )
    nth = F.row_number().over(Window.partitionBy("one", "two").orderBy("doc_id", "at"))
    singles = saved(strings.select("doc_id", "at", nth.alias("nth")).where("nth > 1").groupBy("doc_id").agg(F.collect_list("at").alias("singles")))
    marked = texts.join(spans, "doc_id", "left").join(singles, "doc_id", "left")
    result = _text_cut(F.col("data"), F.col("spans"), F.col("singles"), length)
    return marked.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), result.alias("r")).select("doc_id", "n_bytes", "r.*")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of each document repeat an earlier passage of 100 bytes, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return without_repeats(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
