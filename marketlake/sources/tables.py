"""Reading the landing tables.

Each landing table is a Parquet dataset named ``<name>.parquet`` inside a data
folder.  Readers only declare the scan; Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_BARS = "price_bars"
STATEMENT_LINES = "statement_lines"
COMPANY_REGISTRY = "company_registry"
UNIVERSE_MEMBERS = "universe_members"
INDEX_CATALOG = "index_catalog"
LANDED_FILES = "landed_files"
PROCESSED_FILES = "processed_files"
LOAD_AUDIT = "load_audit"
FX_RATES = "fx_rates"
HOLIDAYS = "holidays"
LOADED_FILES = "loaded_files"
LOOSE_FILES = "loose_files"
CORPORATE_ACTIONS = "corporate_actions"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one landing table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))

