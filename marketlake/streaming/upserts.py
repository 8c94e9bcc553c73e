"""Streaming upserts into Parquet tables with ``foreachBatch``.

Each micro-batch is written to a partition of its own, named by the batch's number; what counts is worked
out when the table is read.  Nothing written earlier is ever changed or deleted, so a stop at any moment
loses no rows, and a batch that runs again after a restart replaces just its own partition.  The stream's
checkpoint records which input files were consumed.

Many small batches make a table slow to read.  The ``compact_`` functions write what they amount to as one load
beside the table, and readers then open only that and the batches after it; a stream may run meanwhile.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.operators.bars import current_bars, price_series, with_simple_return
from marketlake.operators.series import with_rolling_volatility
from marketlake.operators.statements import CONSOLIDATED_COLUMNS, consolidate, delivery_history, latest_deliveries
from marketlake.sources.loads import covered_parts, read_parts, replace_parts, table_exists


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Write ``rows`` as the table's partition for one micro-batch, in place of an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def stored_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a table that batches write, with their ``batch``: the last compaction and the batches after it."""
    batches, compacted = spark.read.parquet(table_path), f"{table_path}_compacted"
    if not table_exists(spark, f"{compacted}/covered"):
        return batches
    through = covered_parts(spark, compacted).agg(F.max("through")).first()[0]
    schema = StructType([*batches.schema.fields, StructField("through", LongType())])
    older = read_parts(spark, compacted, schema).where(F.col("through") == through).drop("through")
    return older.unionByName(batches.where(F.col("batch") > through))


def _compact(spark: SparkSession, table_path: str, at: dt.datetime, reduced: Callable[[DataFrame], DataFrame]) -> None:
    rows = stored_rows(spark, table_path)
    through = rows.agg(F.max("batch").cast("long")).first()[0]
    last = F.lit(through)
    amount = reduced(rows.where(F.col("batch") <= last)).withColumn("batch", last.cast(rows.schema["batch"].dataType))
    replace_parts(amount.withColumn("through", last), spark.range(1).select(last.alias("through")), f"{table_path}_compacted", ["through"], at)


def stream_source(spark: SparkSession, source_dir: str, file_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table in ``source_dir`` read as a stream, be it a file, several, or a folder of part files; they give the schema."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir, file_glob)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(folder):
        source_dir, file_glob = folder.toString(), "*.parquet"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(source: DataFrame, write, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------
# Current bars.

BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume", "received_at"]


def upsert_bars(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Add a batch of deliveries to the bars table, one row per ticker and date."""
    write_batch(current_bars(batch.select(*BAR_COLUMNS), with_counts=False), table_path, batch_id)


def read_current_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """The bar received last for each ticker and date, whichever batch brought it."""
    return _latest_bars(stored_rows(spark, table_path))


def _latest_bars(rows: DataFrame) -> DataFrame:
    return current_bars(rows.select(*BAR_COLUMNS), with_counts=False)


def compact_bars(spark: SparkSession, table_path: str, at: dt.datetime) -> None:
    """Write the current bars of all batches so far as one load, at time ``at``."""
    _compact(spark, table_path, at, _latest_bars)


def run_bar_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "price_bars.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the bars table up to date from bar delivery files."""
    source = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    return _start(source, lambda df, batch_id: upsert_bars(df, table_path, batch_id), checkpoint_path, available_now)


# ---------------------------------------------------------------------------
# Latest series metrics.

METRIC_COLUMNS = ["ticker", "last_date", "last_close", "last_ret", "vol21"]


def series_metrics(current: DataFrame) -> DataFrame:
    """Latest date, close, return and 21-row volatility of each series of ``current`` bars."""
    series = with_rolling_volatility(with_simple_return(price_series(current)))
    return series.groupBy("ticker").agg(
        F.max_by(F.struct("trade_date", "close", "ret", "vol21"), "trade_date").alias("_m")
    ).select(
        "ticker",
        F.col("_m.trade_date").alias("last_date"),
        F.col("_m.close").alias("last_close"),
        F.col("_m.ret").alias("last_ret"),
        F.col("_m.vol21"),
    )


def upsert_metrics(batch: DataFrame, bars_path: str, metrics_path: str, batch_id: int) -> None:
    """Add a batch to the bars table, then write the metrics of the tickers it touched.

    A ticker whose last usable close was withdrawn gets a row without metrics, which hides its earlier ones.
    """
    upsert_bars(batch, bars_path, batch_id)
    touched = batch.select("ticker").distinct()
    bars = read_current_bars(batch.sparkSession, bars_path).join(touched, "ticker", "left_semi")
    write_batch(touched.join(series_metrics(bars), "ticker", "left").select(*METRIC_COLUMNS), metrics_path, batch_id)


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Each ticker's metrics as of the last batch that touched it."""
    return _latest_metrics(stored_rows(spark, metrics_path))


def _latest_metrics(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("ticker").agg(F.max_by(F.struct(*METRIC_COLUMNS[1:]), "batch").alias("_m"))
    return latest.select("ticker", "_m.*").where(F.col("last_date").isNotNull())


def compact_metrics(spark: SparkSession, metrics_path: str, at: dt.datetime) -> None:
    """Write the latest metrics of all batches so far as one load, at time ``at``."""
    _compact(spark, metrics_path, at, _latest_metrics)


def run_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    bars_path: str,
    metrics_path: str,
    checkpoint_path: str,
    file_glob: str = "price_bars.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the metrics of each series up to date from bar delivery files."""
    source = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    return _start(source, lambda df, batch_id: upsert_metrics(df, bars_path, metrics_path, batch_id), checkpoint_path, available_now)


# ---------------------------------------------------------------------------
# Consolidated statements.


def upsert_statements(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Add a batch of statement deliveries, typed, to the statements table."""
    write_batch(consolidate(batch), table_path, batch_id)


def read_statements(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines of each file's latest delivery, in whatever order deliveries arrived."""
    return latest_deliveries(stored_rows(spark, table_path)).select(*CONSOLIDATED_COLUMNS)


def compact_statements(spark: SparkSession, table_path: str, at: dt.datetime) -> None:
    """Write all lines of all batches so far as one load, at time ``at``; every version stays."""
    _compact(spark, table_path, at, lambda rows: rows)


def read_statement_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Every version of each line that any delivery brought, with the time from which it no longer counted."""
    return delivery_history(stored_rows(spark, table_path).select(*CONSOLIDATED_COLUMNS))


def run_statement_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "statement_lines.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the statements table up to date from statement delivery files."""
    source = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    return _start(source, lambda df, batch_id: upsert_statements(df, table_path, batch_id), checkpoint_path, available_now)
