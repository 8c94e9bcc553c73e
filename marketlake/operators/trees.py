"""Gini decision trees per series, fitted inside grouped pandas tasks, saved as a table, and applied from it.

Spark's MLlib fits one model over a whole DataFrame; fitting a separate small
tree for every ticker would need a driver-side loop.  Instead the rows are
shuffled by ticker and each group is fitted with an exact CART search in NumPy
(``applyInPandas``).  A group is one series, bounded by the calendar, so it
always fits a task.  The search is deterministic: features are scanned in their
given order and thresholds in increasing order, the first best split wins, so a
rerun gives the same tree, and test rows never influence a fit.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def _gini(pos: np.ndarray, tot: np.ndarray) -> np.ndarray:
    p = np.divide(pos, tot, out=np.zeros_like(pos, dtype=float), where=tot > 0)
    return 2.0 * p * (1.0 - p)


def _best_split(x: np.ndarray, y: np.ndarray):
    """Best (feature, threshold, impurity) over all features, or None when no split separates rows."""
    n = len(y)
    best = None
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="mergesort")
        xs, ys = x[order, j], y[order]
        cum_pos = np.cumsum(ys)[:-1].astype(float)
        left_n = np.arange(1, n, dtype=float)
        valid = xs[1:] > xs[:-1]
        if not valid.any():
            continue
        right_n = n - left_n
        right_pos = ys.sum() - cum_pos
        score = (left_n * _gini(cum_pos, left_n) + right_n * _gini(right_pos, right_n)) / n
        score = np.where(valid, score, np.inf)
        i = int(np.argmin(score))
        if best is None or score[i] < best[2] - 1e-15:
            best = (j, float((xs[i] + xs[i + 1]) / 2.0), float(score[i]))
    return best


def fit_tree(x: np.ndarray, y: np.ndarray, max_depth: int = 5) -> list[dict]:
    """Nodes of a binary Gini tree as a flat list; leaves carry ``p_up``, the share of label 1."""
    nodes: list[dict] = []

    def grow(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        ys = y[idx]
        node = {"id": node_id, "p_up": float(ys.mean()) if len(ys) else 0.0, "n": int(len(ys))}
        nodes.append(node)
        if depth >= max_depth or len(ys) < 2 or ys.min() == ys.max():
            return node_id
        split = _best_split(x[idx], ys)
        if split is None:
            return node_id
        j, thr, _ = split
        go_left = x[idx, j] <= thr
        node["feature"], node["threshold"] = j, thr
        node["left"] = grow(idx[go_left], depth + 1)
        node["right"] = grow(idx[~go_left], depth + 1)
        return node_id

    if len(y):
        grow(np.arange(len(y)), 0)
    return nodes


def apply_tree(nodes: list[dict], x: np.ndarray) -> np.ndarray:
    """``p_up`` of the leaf that each row of ``x`` reaches; all rows of a node move on together."""
    out = np.empty(len(x), dtype=float)
    waiting = [(nodes[0], np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        if "feature" in node:
            left = x[rows, node["feature"]] <= node["threshold"]
            waiting += [(nodes[node["left"]], rows[left]), (nodes[node["right"]], rows[~left])]
        else:
            out[rows] = node["p_up"]
    return out


#: One model per series and cut-off date: rows and rises it was fitted on, and its nodes as JSON with features by name.
MODEL_SCHEMA = "{key} string, cutoff date, train_rows long, train_rises long, tree_json string"


def fit_models(
    rows: DataFrame,
    features: list[str],
    known: str,
    cutoffs: list[dt.date] | None = None,
    label: str = "label",
    key: str = "ticker",
    max_depth: int = 5,
) -> DataFrame:
    """Trees of each ``key``, ready to save: for each of the ``cutoffs`` one fitted on the rows whose date ``known`` is not after it.

    Without ``cutoffs`` a series has one model, fitted on all rows where ``known`` is not null, and the last of those
    dates is its cut-off.  A series without rows to fit on has no model.
    """
    schema = MODEL_SCHEMA.format(key=key)
    columns = [name.split()[0] for name in schema.split(", ")]

    def per_group(names: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows in the order of their dates, so that equal input gives equal trees however it arrives.
        pdf = pdf[pdf[known].notna()].sort_values(known, kind="stable")
        x, y, dates = pdf[features].to_numpy(dtype=float), pdf[label].to_numpy(dtype=float), pdf[known].to_numpy()
        found = []
        for cutoff in cutoffs or list(dates[-1:]):
            fitting = dates <= cutoff
            if fitting.any():
                nodes = fit_tree(x[fitting], y[fitting], max_depth)
                named = [node | {"feature": features[node["feature"]]} if "feature" in node else node for node in nodes]
                found.append((names[0], cutoff, int(fitting.sum()), int(y[fitting].sum()), json.dumps(named)))
        return pd.DataFrame(found, columns=columns)

    return rows.select(key, known, label, *features).groupBy(key).applyInPandas(per_group, schema)


def score_rows(models: DataFrame, rows: DataFrame, features: list[str], keep: list[str], key: str = "ticker") -> DataFrame:
    """``keep`` columns of ``rows`` with ``p_up`` and ``prediction`` of the saved model for their ``key`` and ``cutoff``.

    ``p_up`` is the share of label 1 among the fitted rows in the row's leaf, and ``prediction`` is 1 above a half.
    Both are null for rows without a model.  Nothing is fitted.
    """
    schema = StructType([*rows.select(*keep).schema.fields, StructField("p_up", DoubleType()), StructField("prediction", IntegerType())])

    def per_group(trees: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        p_up = np.full(len(pdf), np.nan)
        for cutoff, tree in zip(trees["cutoff"], trees["tree_json"]):
            mine = (pdf["cutoff"] == cutoff).to_numpy()
            nodes = [node | {"feature": features.index(node["feature"])} if "feature" in node else node for node in json.loads(tree)]
            p_up[mine] = apply_tree(nodes, pdf.loc[mine, features].to_numpy(dtype=float))
        scored, unknown = pdf[keep].copy(), np.isnan(p_up)
        scored["p_up"] = pd.array(np.where(unknown, 0.0, p_up), dtype="Float64")
        scored["prediction"] = pd.array(np.where(p_up > 0.5, 1, 0), dtype="Int32")
        scored.loc[unknown, ["p_up", "prediction"]] = pd.NA
        return scored

    needed = list(dict.fromkeys([*keep, key, "cutoff", *features]))
    return models.select(key, "cutoff", "tree_json").groupBy(key).cogroup(rows.select(*needed).groupBy(key)).applyInPandas(per_group, schema)
