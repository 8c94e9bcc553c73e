"""Writers: the load jobs that persist results, quarantine bad input and append audit records.

Results and their quarantine tables are replaced part by part (see ``loads``): a run replaces all that it
covers, also where it now has no rows, and nothing else.  Audit records are appended last, after the data they
describe is committed.  ``delimited.write_csv`` turns any of the tables into CSV files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import exchange_code
from marketlake.operators import audit as A
from marketlake.operators import portfolios as PF
from marketlake.operators import statements as ST
from marketlake.operators.bars import current_bars
from marketlake.session import cut_lineage
from marketlake.sources import archives as AR
from marketlake.sources.loads import covered_parts, read_parts, replace_parts, table_exists
from marketlake.sources.tables import (
    COMPANY_REGISTRY,
    INDEX_CATALOG,
    LANDED_FILES,
    LOAD_AUDIT,
    LOADED_FILES,
    PRICE_BARS,
    PROCESSED_FILES,
    STATEMENT_LINES,
    read_table,
)


#: Lines of one statement file that go to one file of a ticker.
LINES_PER_FILE = 1_000_000


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``path`` present in ``df``; other partitions stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def append_audit(records: DataFrame, audit_path: str) -> None:
    records.write.mode("append").parquet(audit_path)


def write_current_bars(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Upsert of the bar deliveries into a table keyed by (ticker, trade_date), partitioned by year.

    The content is a function of the input only, so rerunning on the same input
    rewrites identical partitions.
    """
    cur = current_bars(read_table(spark, base, PRICE_BARS)).withColumn("trade_year", F.year("trade_date"))
    write_partitions(cur.repartition(F.col("trade_year"), F.pmod(F.hash("ticker"), F.lit(16))), out_path, ["trade_year"])
    return spark.read.parquet(out_path).drop("trade_year")


def load_index_portfolios(
    spark: SparkSession, base: str, out_root: str, run_id: str, ts: dt.datetime
) -> dict[str, DataFrame]:
    """Validate, parse and write the latest portfolio file of each index.

    Replaces the loaded indices in the tables ``constituents`` and ``rejects``, writes ``coverage``, then appends one
    audit record per loaded file and per file that failed validation to ``load_audit``.
    """
    files = PF.portfolio_files(read_table(spark, base, LANDED_FILES))
    catalog = read_table(spark, base, INDEX_CATALOG)
    checks = cut_lineage(PF.validate_files(files, catalog))
    valid = files.join(checks.filter(F.col("status") == "valid").select("path"), "path", "left_semi")
    tags = PF.tag_files(valid, catalog)
    tagged = valid.join(tags, "path")
    usable = tagged.filter((F.col("length") > 0) & F.col("name").endswith(".csv"))
    latest = usable.groupBy("index_code").agg(F.max_by("path", F.struct("modification_time", "path")).alias("path"))
    chosen = cut_lineage(usable.join(latest, ["index_code", "path"]).select("index_code", "path", "name", "content"))
    lines = PF.file_lines(chosen)
    rows = PF.constituents(lines).join(chosen.select("path", "index_code"), "path").select(
        "index_code", "code", "name", "share_type", "theoretical_qty", "weight_pct", F.col("path").alias("source_path")
    )
    replace_parts(rows, chosen, f"{out_root}/constituents", ["index_code"], ts)
    rejected = PF.rejects(lines).join(chosen.select("path", "index_code"), "path")
    replace_parts(rejected, chosen, f"{out_root}/rejects", ["index_code"], ts)
    constituents = read_parts(spark, f"{out_root}/constituents", rows.schema)
    processed = constituents.select(F.concat(F.lit(PF.PROCESSED_PREFIX), "index_code", F.lit(".csv")).alias("path")).distinct()
    all_processed = read_table(spark, base, PROCESSED_FILES).select("path").unionByName(processed)
    PF.coverage(catalog, tagged, all_processed).write.mode("overwrite").parquet(f"{out_root}/coverage")
    counts = constituents.groupBy(F.col("source_path").alias("path")).agg(F.count(F.lit(1)).alias("_rows"))
    results = chosen.join(counts, "path", "left").select(
        F.col("index_code").alias("key"),
        F.lit("successful").alias("status"),
        F.lit(None).cast("string").alias("failure_point"),
        F.create_map(
            F.lit("input_file"), F.col("name"),
            F.lit("output_file"), F.concat("index_code", F.lit(".csv")),
            F.lit("rows"), F.coalesce(F.col("_rows"), F.lit(0)).cast("string"),
        ).alias("extra"),
    )
    failed = checks.filter(F.col("status") != "valid").select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("key"),
        F.lit("failed").alias("status"),
        F.col("reason").alias("failure_point"),
        F.create_map(F.lit("input_file"), F.col("path")).alias("extra"),
    )
    results = results.unionByName(failed)
    append_audit(A.audit_records(spark, results, "index_portfolios", "processed", "transform_1", run_id, ts, "B3"), f"{out_root}/load_audit")
    return {
        "checks": checks,
        "constituents": constituents,
        "rejects": read_parts(spark, f"{out_root}/rejects", rejected.schema),
    }


def write_consolidated_statements(
    spark: SparkSession, base: str, out_root: str, run_id: str, ts: dt.datetime
) -> DataFrame:
    """Consolidate statement lines into the table ``statements``, replaced by statement and year.

    The two newest years are replaced; older ones are written if they failed before or the table lacks
    them.  Lines that fail parsing go to ``quarantine``, replaced alike, so a corrected file leaves none behind;
    one audit record per statement is appended.
    """
    raw = read_table(spark, base, STATEMENT_LINES)
    audit_state = A.latest_by_key(read_table(spark, base, LOAD_AUDIT), "quarterly_statements", "extract_zip").select(
        F.regexp_extract("key", r"^itr_cia_aberta_(\d{4})\.zip$", 1).try_cast("int").alias("year"), "last_status"
    ).filter(F.col("year").isNotNull())
    actions = ST.year_actions(raw, audit_state)
    if table_exists(spark, f"{out_root}/statements/covered"):
        there = covered_parts(spark, f"{out_root}/statements").select("statement", "year", F.lit(True).alias("_there"))
        actions = actions.join(there, ["statement", "year"], "left")
    else:
        actions = actions.withColumn("_there", F.lit(None).cast("boolean"))
    actions = cut_lineage(actions.filter(F.col("action").isin("replace", "load") | F.col("_there").isNull()))
    latest = ST.latest_deliveries(raw)
    todo = latest.join(F.broadcast(actions.select("statement", "year")), ["statement", "year"], "left_semi")
    written = ST.consolidate(todo)
    replace_parts(written, actions, f"{out_root}/statements", ["statement", "year"], ts)
    replace_parts(ST.line_problems(todo), actions, f"{out_root}/quarantine", ["statement", "year"], ts)
    per_statement = todo.groupBy("statement").agg(F.count(F.lit(1)).alias("_rows"))
    results = per_statement.select(
        F.concat(F.lit("itr_cia_aberta_"), "statement").alias("key"),
        F.lit("successful").alias("status"),
        F.lit(None).cast("string").alias("failure_point"),
        F.create_map(F.lit("rows"), F.col("_rows").cast("string")).alias("extra"),
    )
    append_audit(
        A.audit_records(spark, results, "quarterly_statements", "processed", "transform_1", run_id, ts, "CVM"),
        f"{out_root}/load_audit",
    )
    return read_parts(spark, f"{out_root}/statements", written.schema)


LOADED_SCHEMA = "path string, run_id string, loaded_at timestamp, modification_time timestamp, length bigint, status string"


def files_to_load(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Landed files that are new, failed before or changed since their last load, by the records of ``base`` and ``out_root``."""
    records = read_table(spark, base, LOADED_FILES).select([name.split()[0] for name in LOADED_SCHEMA.split(", ")])
    if out_root and table_exists(spark, f"{out_root}/loaded_files"):
        records = records.unionByName(spark.read.schema(LOADED_SCHEMA).parquet(f"{out_root}/loaded_files"))
    return A.files_to_load(read_table(spark, base, LANDED_FILES), records)


def load_changed_files(spark: SparkSession, base: str, out_root: str, run_id: str, ts: dt.datetime) -> dict[str, DataFrame]:
    """Load the landed files that need it, each replacing all rows and rejects of its earlier load.

    Portfolio files go to ``portfolio_rows`` and ``portfolio_rejects``, statement archives to ``archive_rows`` and
    ``archive_rejects``.  An archive that cannot be read has one reject without a line.  Each file's time and length
    as read are then recorded in ``loaded_files``, so that a later run loads it only if it changes.
    """
    todo = cut_lineage(files_to_load(spark, base, out_root).select("path", "modification_time", "length", "reason"))
    files = read_table(spark, base, LANDED_FILES).join(todo.select("path", "modification_time", "length"), ["path", "modification_time", "length"], "left_semi")
    portfolio = F.col("path").startswith(PF.PORTFOLIO_PREFIX) & F.col("path").endswith(".csv")
    lines = PF.file_lines(files.where(portfolio))
    unpacked = cut_lineage(AR.unpack_archives(files))
    members, rejects = AR.bind_statement_members(unpacked)
    unread = unpacked.where(F.col("status") == "failed").select("path")
    tables = {
        "portfolio_rows": (PF.constituents(lines), portfolio),
        "portfolio_rejects": (PF.rejects(lines), portfolio),
        "archive_rows": (members, F.col("path").endswith(".zip")),
        "archive_rejects": (rejects.unionByName(unread, allowMissingColumns=True), F.col("path").endswith(".zip")),
    }
    for name, (rows, kind) in tables.items():
        replace_parts(rows, todo.where(kind), f"{out_root}/{name}", ["path"], ts, folders=[])
    record = todo.select("path", F.lit(run_id).alias("run_id"), F.lit(ts).cast("timestamp").alias("loaded_at"), "modification_time", "length", F.lit("successful").alias("status"))
    record.write.mode("append").parquet(f"{out_root}/loaded_files")
    return {"loaded": todo} | {name: read_parts(spark, f"{out_root}/{name}", rows.schema) for name, (rows, _) in tables.items()}


def write_split_by_ticker(
    spark: SparkSession, consolidated: DataFrame, registry: DataFrame, out_root: str, run_id: str, ts: dt.datetime
) -> DataFrame:
    """Write one output per statement and ticker code, replacing each statement whole.

    A ticker that stopped matching has no output left.  The companies are matched once, for the split, the list of
    unmatched tickers and one audit record per (ticker, statement).
    """
    companies = cut_lineage(ST.companies_of(consolidated))
    split = ST.split_by_ticker(consolidated, registry, companies=companies).withColumn("ticker_code", exchange_code("ticker"))
    # A large output is written by several tasks, each with a stretch of lines.
    dealt = split.repartition("statement", "ticker_code", F.floor(F.col("line_no") / LINES_PER_FILE))
    replace_parts(dealt, companies, f"{out_root}/by_ticker", ["statement"], ts, folders=["statement", "ticker_code"])
    matches = cut_lineage(ST.filing_match(companies, registry))
    ST.unmatched_tickers(matches).write.mode("overwrite").parquet(f"{out_root}/unmatched")
    results = matches.select(
        F.concat_ws("_", F.regexp_replace("ticker", r"\.SA$", ""), F.lit("itr_cia_aberta"), "statement").alias("key"),
        F.when(F.col("matched_by").isNotNull(), F.lit("successful")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("matched_by").isNull(), F.lit("no_match")).alias("failure_point"),
        F.create_map(
            F.lit("matched_by"), F.coalesce("matched_by", F.lit("")), F.lit("rows"), F.col("lines").cast("string")
        ).alias("extra"),
    )
    append_audit(
        A.audit_records(spark, results, "quarterly_statements", "processed", "transform_2", run_id, ts, "CVM"),
        f"{out_root}/load_audit",
    )
    return read_parts(spark, f"{out_root}/by_ticker", split.schema)


def record_unreadable_archives(spark: SparkSession, base: str, audit_path: str, run_id: str, ts: dt.datetime) -> DataFrame:
    """Append a failed extraction record for every landed archive that cannot be read."""
    unpacked = AR.unpack_archives(read_table(spark, base, LANDED_FILES))
    failed = unpacked.filter(F.col("status") == "failed").select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("key"),
        F.lit("failed").alias("status"),
        F.lit("corrupt_zip").alias("failure_point"),
        F.create_map(F.lit("file"), F.col("path")).alias("extra"),
    )
    records = A.audit_records(spark, failed, "quarterly_statements", "extract_zip", "extract", run_id, ts, "CVM")
    append_audit(records, audit_path)
    return records


def split_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Consolidated lines (latest deliveries) and the registry, as inputs of :func:`write_split_by_ticker`."""
    lines = ST.consolidate(ST.latest_deliveries(read_table(spark, base, STATEMENT_LINES)))
    return lines, read_table(spark, base, COMPANY_REGISTRY)
