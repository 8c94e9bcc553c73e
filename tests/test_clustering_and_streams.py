"""Clustering laws, and streaming jobs against the batch result they must converge to."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlake.operators.clustering import cluster_profiles
from marketlake.plans import panels as P
from marketlake.plans import prices as PR
from marketlake.plans import statements as ST
from marketlake.streaming import upserts as U
from tests.frames import spark_rows


def test_clusters_are_nearest_centroid_and_ordered(spark, sf_dir):
    rows = P.asset_clustering(spark, sf_dir).collect()
    assert rows
    cents = {}
    for r in rows:
        cents.setdefault(r.cluster, []).append((r.z_sd, r.z_mean))
    means = {c: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for c, v in cents.items()}
    assert sorted(means) == list(range(len(means))) and len(means) <= 4
    assert [means[c] for c in sorted(means)] == sorted(means.values())
    for r in rows:
        own = (r.z_sd - means[r.cluster][0]) ** 2 + (r.z_mean - means[r.cluster][1]) ** 2
        for c, m in means.items():
            assert own <= (r.z_sd - m[0]) ** 2 + (r.z_mean - m[1]) ** 2 + 1e-12


def test_clusters_equal_an_exhaustive_search(spark):
    # Made up for the test: few enough assets to try every way to split them.
    points = [(0.0, 0.0), (0.1, 0.0), (1.0, 1.0), (1.1, 0.9), (3.0, 0.2), (3.1, 0.1), (3.0, 0.2), (0.4, 2.0)]
    profile = spark.createDataFrame([(f"T{i}", x, y) for i, (x, y) in enumerate(points)], "ticker string, mean_ret double, sd_ret double")
    for k in (1, 2, 3):
        rows = sorted(cluster_profiles(profile, k).assets.collect())
        z = np.array([(r.z_sd, r.z_mean) for r in rows])

        def cost(labels):
            return sum(((z[labels == c] - z[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels))

        best = min(cost(np.array(labels)) for labels in itertools.product(range(k), repeat=len(z)))
        assert abs(cost(np.array([r.cluster for r in rows])) - best) < 1e-9
    same = profile.withColumn("mean_ret", F.lit(1.0)).withColumn("sd_ret", F.lit(2.0))
    assert {r.cluster for r in cluster_profiles(same).assets.collect()} == {0}
    assert cluster_profiles(profile.limit(0)).assets.count() == 0


def test_cluster_jobs_read_one_fit(spark, sf_dir):
    fit = P.fit_asset_clusters(spark, sf_dir)
    sizes = {r.cluster: r.assets for r in P.asset_cluster_sizes(spark, sf_dir, fit).collect()}
    assert sum(sizes.values()) == P.asset_clustering(spark, sf_dir, fit).count()
    assert sizes.keys() == {r.cluster for r in P.asset_cluster_centroids(spark, sf_dir, fit).collect()}


def _split_into_files(src: str, out_dir: str, parts: int, seed: int) -> None:
    """Write the rows of one table as several files in shuffled order, as separate deliveries."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    for i in range(parts):
        chunk = table.take(idx[i::parts])
        pq.write_table(chunk, os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_bar_stream_converges_to_current_bars(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="bars-src-")
    _split_into_files(os.path.join(sf_dir, "price_bars.parquet"), folder, 4, seed=7)
    out = tempfile.mkdtemp(prefix="bars-out-")
    table, ck = os.path.join(out, "t"), os.path.join(out, "ck")
    # first run consumes two files, then a restart from the checkpoint consumes the rest
    U.run_bar_stream(spark, folder, table, ck, file_glob="part-00[01].parquet", max_files_per_trigger=1).awaitTermination()
    U.run_bar_stream(spark, folder, table, ck, file_glob="part-*.parquet", max_files_per_trigger=1).awaitTermination()
    U.run_bar_stream(spark, folder, table, ck, file_glob="part-*.parquet", max_files_per_trigger=1).awaitTermination()
    got = spark_rows(U.read_current_bars(spark, table))[1]
    want = spark_rows(PR.load_current(spark, sf_dir))[1]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_metrics_stream_matches_batch(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="metrics-src-")
    _split_into_files(os.path.join(sf_dir, "price_bars.parquet"), folder, 3, seed=11)
    out = tempfile.mkdtemp(prefix="metrics-out-")
    U.run_metrics_stream(
        spark, folder, os.path.join(out, "bars"), os.path.join(out, "m"), os.path.join(out, "ck"),
        file_glob="part-*.parquet", max_files_per_trigger=1,
    ).awaitTermination()
    got = spark_rows(U.read_metrics(spark, os.path.join(out, "m")))[1]
    want = spark_rows(U.series_metrics(PR.load_current(spark, sf_dir)))[1]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_statement_stream_matches_consolidation(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="stmt-src-")
    _split_into_files(os.path.join(sf_dir, "statement_lines.parquet"), folder, 3, seed=3)
    out = tempfile.mkdtemp(prefix="stmt-out-")
    table = os.path.join(out, "t")
    U.run_statement_stream(
        spark, folder, table, os.path.join(out, "ck"), file_glob="part-*.parquet", max_files_per_trigger=1
    ).awaitTermination()
    cols = ST.consolidated_lines(spark, sf_dir).columns
    got = spark_rows(U.read_statements(spark, table).select(*cols))[1]
    want = spark_rows(ST.consolidated_lines(spark, sf_dir))[1]
    assert len(got) == len(want)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stream_jobs_return_their_columns(spark, tiny_dir):
    from marketlake.plans import streams as S

    assert S.bar_stream_latest(spark, tiny_dir).columns == U.BAR_COLUMNS
    m = S.latest_metrics_stream(spark, tiny_dir)
    assert m.columns == U.METRIC_COLUMNS and m.count() == PR.load_series(spark, tiny_dir).select("ticker").distinct().count()
    assert S.statement_stream_refresh(spark, tiny_dir).filter(F.col("line_no").isNull()).count() == 0


def test_repeated_batch_and_withdrawn_close(spark):
    out = tempfile.mkdtemp(prefix="again-")
    bars, metrics = os.path.join(out, "bars"), os.path.join(out, "metrics")
    day, first, later = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)
    schema = "ticker string, trade_date date, open double, high double, low double, close double, adj_close double, volume bigint, received_at timestamp"

    def deliver(batch_id, *rows):
        batch = spark.createDataFrame([(t, day, None, None, None, close, None, 1, at) for t, close, at in rows], schema)
        U.upsert_metrics(batch, bars, metrics, batch_id)

    deliver(0, ("A", 1.0, first), ("B", 2.0, first))
    deliver(1, ("B", 3.0, later))  # stopped before the rest of the batch was written
    deliver(1, ("B", 3.0, later), ("A", None, later))
    assert {(r.ticker, r.close) for r in U.read_current_bars(spark, bars).collect()} == {("A", None), ("B", 3.0)}
    assert [(r.ticker, r.last_close) for r in U.read_metrics(spark, metrics).collect()] == [("B", 3.0)]


def test_compacted_tables_read_the_same(spark, tmp_path):
    bars, metrics, at = str(tmp_path / "bars"), str(tmp_path / "metrics"), dt.datetime(2024, 2, 1)
    schema = "ticker string, trade_date date, open double, high double, low double, close double, adj_close double, volume bigint, received_at timestamp"

    def deliver(batch_id, *rows):
        filled = [(t, dt.date(2024, 1, day), None, None, None, close, None, 1, dt.datetime(2024, 1, 20 + batch_id)) for t, day, close in rows]
        U.upsert_metrics(spark.createDataFrame(filled, schema), bars, metrics, batch_id)

    def tables():
        closes = {(r.ticker, r.trade_date.day): r.close for r in U.read_current_bars(spark, bars).collect()}
        return closes, {r.ticker: r.last_close for r in U.read_metrics(spark, metrics).collect()}

    deliver(0, ("A", 2, 1.0), ("B", 2, 2.0))
    deliver(1, ("A", 2, 1.5), ("A", 3, 1.6))
    before = tables()
    for hour in (0, 1):
        U.compact_bars(spark, bars, at + dt.timedelta(hours=hour))
        U.compact_metrics(spark, metrics, at + dt.timedelta(hours=hour))
        assert tables() == before == ({("A", 2): 1.5, ("A", 3): 1.6, ("B", 2): 2.0}, {"A": 1.6, "B": 2.0})
    deliver(2, ("A", 3, None), ("B", 3, 2.5))
    assert tables() == ({("A", 2): 1.5, ("A", 3): None, ("B", 2): 2.0, ("B", 3): 2.5}, {"A": 1.5, "B": 2.5})
    U.compact_bars(spark, bars, at + dt.timedelta(hours=2))
    assert len(tables()[0]) == 4
