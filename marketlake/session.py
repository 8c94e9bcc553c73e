"""Session helpers: where durable intermediate data goes."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the session has one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """A folder that all machines share: ``spark.checkpoint.dir``, or the warehouse where that is unset.

    On a cluster, a warehouse on a local disk is refused: each machine would write to its own.
    """
    if folder := checkpoint_dir(spark):
        return folder
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return f"{warehouse}/_intermediate"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return a scan of what was written.

    Used where a result is read more than once and has to be the same each time.  A lost executor then
    costs a second read, not the upstream plan, and Spark knows the size of what it joins.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/written-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
