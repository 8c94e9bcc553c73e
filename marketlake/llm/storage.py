"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import cut_lineage

#: Folders that this process has written and may delete again.
_made: set[str] = set()


def _folders(df: DataFrame) -> set[str]:
    return {name.rsplit("/", 1)[0] for name in df.inputFiles()}


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return a scan of what was written.

    The scan has a short lineage that survives lost executors, reads only the columns a later
    step needs, and knows its size, so Spark itself broadcasts it in a join where it is small.
    """
    written = cut_lineage(df)
    _made.update(_folders(written))
    return written


def forget(df: DataFrame) -> None:
    """Delete the files behind a table that :func:`saved` returned, once nothing reads it any more."""
    for path in _folders(df) & _made:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
        _made.discard(path)
