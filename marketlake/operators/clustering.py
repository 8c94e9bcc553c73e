"""Asset clustering on the standardized risk-return profile.

The profile has one row per asset.  Standardization uses the population deviation across assets.  k-means runs
from several seeded starts at once: every round is one pass over the assets that moves the centres of all starts,
and a start is finished when no asset changes its cluster any more.  The fit with the lowest within-cluster sum
of squares is kept and stored.  Clusters are renumbered by ascending centroid (z_sd, then z_mean) so numbering
does not depend on the seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import cut_lineage

POINT = ["z_sd", "z_mean"]


def standardization(profile: DataFrame, cols=("mean_ret", "sd_ret")) -> dict:
    """Mean and population deviation of each column across rows, as scalar-subquery columns."""
    return {c: (profile.select(F.avg(c)).scalar(), profile.select(F.stddev_pop(c)).scalar()) for c in cols}


def standardize(profile: DataFrame, cols=("mean_ret", "sd_ret"), out=("z_mean", "z_sd")) -> DataFrame:
    """Z-scores across rows with the population deviation; 0 where the deviation is 0."""
    params = standardization(profile, cols)
    z = profile
    for c, o in zip(cols, out):
        m, s = params[c]
        z = z.withColumn(o, F.when(s == 0, F.lit(0.0)).otherwise((F.col(c) - m) / s))
    return z


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of the ``centres`` for each point, and its squared distance."""
    distances = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def _first_centres(points: DataFrame, k: int, seed: int, starts: int) -> np.ndarray:
    """``k`` different assets for each start, each drawn with a chance that grows with its squared distance from those before."""
    centres = np.empty((starts, 0, 2))
    for at in range(k):

        def draw(batches: Iterator[pd.DataFrame], centres=centres, at=at) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                xy, chance = pdf[POINT].to_numpy(), (pdf["chance"].to_numpy() + 0.5) / (1 << 32)
                for s in range(starts):
                    # One number per asset, turned by another amount for each draw, decides without a second pass.
                    turned = np.log((chance + (seed + s * k + at) * 0.6180339887498949) % 1 + 1e-300)
                    far = _nearest(xy, centres[s])[1] if at else np.ones(len(xy))
                    won = np.where(far > 0, turned / np.where(far > 0, far, 1), -np.inf)
                    best = np.lexsort((xy[:, 1], xy[:, 0], won))[-1:]
                    yield pd.DataFrame({"start": s, "won": won[best], "x": xy[best, 0], "y": xy[best, 1]})

        drawn = points.mapInPandas(draw, "start int, won double, x double, y double")
        best = drawn.groupBy("start").agg(F.max(F.struct("won", "x", "y")).alias("b")).orderBy("start").collect()
        centres = np.concatenate([centres, np.array([[[r.b.x, r.b.y]] for r in best])], axis=1)
    return centres


def _converged(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres of the best start, after as many rounds as it takes until none of its assets moves."""
    starts, k, _ = centres.shape
    before, cost, active = centres, np.full(starts, np.inf), np.ones(starts, bool)
    while active.any():

        def assign(batches: Iterator[pd.DataFrame], before=before, centres=centres, running=np.flatnonzero(active)) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                xy = pdf[POINT].to_numpy()
                for s in running:
                    (old, _), (new, far) = _nearest(xy, before[s]), _nearest(xy, centres[s])
                    sums = [np.bincount(new, weights, k) for weights in (np.ones(len(xy)), xy[:, 0], xy[:, 1], far, old != new)]
                    yield pd.DataFrame(dict(zip(("n", "x", "y", "cost", "moved"), sums))).assign(start=s, cluster=range(k))

        parts = points.mapInPandas(assign, "start int, cluster int, n double, x double, y double, cost double, moved double")
        total = parts.groupBy("start", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "cost", "moved")]).toPandas()
        first, before, centres = bool(np.isinf(cost).all()), centres, centres.copy()
        for s, rows in total.groupby("start"):
            held = rows[rows["n"] > 0]
            centres[s, held["cluster"]] = held[["x", "y"]].to_numpy() / held[["n"]].to_numpy()
            # Each move lowers the cost, so rounds end; where rounding alone moves an asset, it no longer falls.
            active[s] = first or (rows["moved"].sum() > 0 and rows["cost"].sum() < cost[s])
            cost[s] = rows["cost"].sum()
    return before[cost.argmin()]


class AssetClusters(NamedTuple):
    """A stored fit: the assets with their ``cluster``, and the centroids with the standardization they refer to."""

    assets: DataFrame
    centroids: DataFrame


def cluster_profiles(profile: DataFrame, k: int = 4, seed: int = 42, starts: int = 10) -> AssetClusters:
    """k-means on (z_sd, z_mean), best of ``starts`` seeded fits; fewer clusters where there are fewer different assets."""
    profile = cut_lineage(profile)
    z = cut_lineage(standardize(profile))
    different = z.select(*POINT).distinct().limit(k).count()
    centres = np.empty((0, 2))
    if different:
        points = z.select(*POINT, F.pmod(F.xxhash64(*POINT), F.lit(1 << 32)).alias("chance"))
        centres = _converged(points, _first_centres(points, different, seed, starts))
        centres = centres[np.lexsort((centres[:, 1], centres[:, 0]))]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(cluster=_nearest(pdf[POINT].to_numpy(), centres)[0])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in z.schema)
    assets = cut_lineage(z.mapInPandas(label, f"{types}, cluster int"))
    params = standardization(profile)
    centroids = assets.groupBy("cluster").agg(F.avg("z_sd").alias("centroid_z_sd"), F.avg("z_mean").alias("centroid_z_mean"))
    return AssetClusters(
        assets,
        cut_lineage(
            centroids.select(
                "*",
                params["mean_ret"][0].alias("mean_ret_avg"),
                params["mean_ret"][1].alias("mean_ret_sd"),
                params["sd_ret"][0].alias("sd_ret_avg"),
                params["sd_ret"][1].alias("sd_ret_sd"),
            )
        ),
    )
