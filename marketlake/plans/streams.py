"""Streaming jobs run to completion over the landing folder, returning the tables they maintain.

Tables and stream checkpoints go to ``run_dir``; a later run with the same folder reads only the files that
are new since.  Without ``run_dir``, a run starts afresh in a new folder of the place that all machines share
(``spark.checkpoint.dir``, or the warehouse where that is unset).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.prices import CURRENT_BARS_CTE
from marketlake.plans.statements import ALL_CONSOLIDATED_CTES, CONSOLIDATED_CTES
from marketlake.session import shared_folder
from marketlake.streaming import upserts as U


def run_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def bar_stream_latest(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Current bars maintained from the price deliveries read as a stream."""
    run = run_dir or run_folder(spark, "bar_stream_latest")
    U.run_bar_stream(spark, base, f"{run}/bars", f"{run}/progress").awaitTermination()
    return U.read_current_bars(spark, f"{run}/bars")


def latest_metrics_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Each series' latest close, return and 21-row volatility, maintained while bars stream in."""
    run = run_dir or run_folder(spark, "latest_metrics_stream")
    U.run_metrics_stream(spark, base, f"{run}/bars", f"{run}/metrics", f"{run}/progress").awaitTermination()
    return U.read_metrics(spark, f"{run}/metrics")


def statement_stream_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """The consolidated statement table maintained while statement deliveries stream in."""
    run = run_dir or run_folder(spark, "statement_stream_refresh")
    U.run_statement_stream(spark, base, f"{run}/statements", f"{run}/progress").awaitTermination()
    return U.read_statements(spark, f"{run}/statements")


def statement_stream_history(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Every delivered version of each statement line, kept while deliveries stream in."""
    run = run_dir or run_folder(spark, "statement_stream_history")
    U.run_statement_stream(spark, base, f"{run}/statements", f"{run}/progress").awaitTermination()
    return U.read_statement_history(spark, f"{run}/statements").select(
        "statement", "year", "source_file", "line_no", "delivered_at", "replaced_at", "cnpj_cia", "denom_cia", "cd_cvm", "dt_refer", "versao",
        "ordem_exerc", "dt_ini_exerc", "dt_fim_exerc", "cd_conta", "ds_conta", "escala_moeda", "amount",
    )


# The streams converge to the batch results: the current bars, and the consolidated statements.
BAR_STREAM_LATEST_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, received_at FROM cur"""

STATEMENT_STREAM_REFRESH_SQL = f"""WITH {CONSOLIDATED_CTES}
SELECT * FROM c"""

STATEMENT_STREAM_HISTORY_SQL = f"""WITH {ALL_CONSOLIDATED_CTES},
d AS (SELECT source_file, delivered_at, lead(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS replaced_at
  FROM (SELECT DISTINCT source_file, delivered_at FROM c) t)
SELECT statement, year, source_file, line_no, delivered_at, replaced_at, cnpj_cia, denom_cia, cd_cvm, dt_refer, versao,
  ordem_exerc, dt_ini_exerc, dt_fim_exerc, cd_conta, ds_conta, escala_moeda, amount FROM c JOIN d USING (source_file, delivered_at)"""
