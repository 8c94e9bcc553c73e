"""Tables whose parts are replaced by later loads.

A load writes its rows to a folder of its own and then records which parts it covers.  Readers take each part
from the last load that covers it.  A part for which that load had no rows is empty from then on, readers see a
load whole or not at all, and a load that stopped half way leaves nothing visible.  Nothing that an earlier load
wrote is changed or deleted.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def replace_parts(
    rows: DataFrame, covered: DataFrame, table: str, parts: list[str], at: dt.datetime, folders: list[str] | None = None
) -> None:
    """Replace the parts of ``table`` that ``covered`` lists by ``rows``, which may hold none for some of them.

    ``parts`` are the columns that name a part, never null; ``at`` orders loads, and of two loads at one time
    the one that began later wins, for all its parts.  Within the load each part gets a folder of its own, or else each value of
    the columns ``folders``, which may be none.
    """
    load = f"{at:%Y%m%dT%H%M%S%f}-{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows.write.partitionBy(parts if folders is None else folders).parquet(f"{table}/rows/load={load}")
    # One file appears at once, so the load becomes visible in a single step.
    covered.select(*parts).distinct().coalesce(1).write.parquet(f"{table}/covered/load={load}")


def covered_parts(spark: SparkSession, table: str) -> DataFrame:
    """Every part that some load has covered, with the last such ``load``."""
    loads = spark.read.parquet(f"{table}/covered")
    return loads.groupBy(*[c for c in loads.columns if c != "load"]).agg(F.max("load").alias("load"))


def read_parts(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current rows of ``table``, in the columns of ``schema``."""
    latest = covered_parts(spark, table)
    parts = [c for c in latest.columns if c != "load"]
    loaded = StructType([*schema.fields, StructField("load", StringType())])
    return spark.read.schema(loaded).parquet(f"{table}/rows").join(latest, [*parts, "load"], "left_semi").select(*schema.names)
