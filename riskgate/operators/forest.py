"""Isolation-forest inference as Spark expressions.

Validated models, the only data that passes through the driver, travel with an
Arrow-batched pandas UDF as flat numpy arrays, and each batch walks every tree
for all its rows at once -- no per-row Python, no join, no shuffle.  (Compiling
thousands of nodes into nested CASE expressions was tried first: planning and
code generation took tens of seconds per query.)

Semantics: start at the tree's root; at a split go left when
``feature[feature_index] < threshold`` (ties go right); a leaf contributes its
``path_length`` (depth is not added).  The mean path over trees is taken in
double and ``ml_score = float32(2 ** (-mean / c))`` with c the isolation-forest
normaliser for a sample size of 256 (Liu, Ting and Zhou, ICDM 2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Average unsuccessful-search path length for 256 samples: 2 H(255) - 2*255/256,
# with H(i) approximated by ln(i) + Euler's constant.
NORMALISER = 2.0 * (math.log(255.0) + 0.5772156649) - (2.0 * 255.0 / 256.0)

NODE_FIELDS = ["tree_id", "pos", "left_child", "right_child", "feature_index", "threshold", "path_length"]


@dataclass(frozen=True)
class Forest:
    """A forest as flat node arrays; child indices count from the first node of
    all, a leaf's are -1."""

    path: str
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    roots: np.ndarray


def pack_forest(path: str, nodes: pd.DataFrame) -> Forest:
    """Arrays from a node table with the columns ``NODE_FIELDS``."""
    nodes = nodes.sort_values(["tree_id", "pos"])
    tree, pos, left, right, feature, threshold, length = (nodes[c].to_numpy() for c in NODE_FIELDS)
    roots = np.flatnonzero(pos == 0)
    base = roots[np.searchsorted(tree[roots], tree)]
    leaf, known = left < 0, (feature >= 0) & (feature < 6)
    return Forest(
        path,
        np.where(leaf, -1, base + left),
        np.where(leaf, -1, base + right),
        np.where(known, feature, 0),
        np.where(known, threshold, -np.inf).astype(np.float32),
        length.astype(np.float32),
        roots,
    )


def load_forests(nodes: DataFrame, paths: list[str] | None = None) -> dict[str, Forest]:
    """The validated models (``forest_nodes`` output) by path, fetched as Arrow columns."""
    if paths is not None:
        nodes = nodes.filter(F.col("path").isin(paths))
    table = nodes.select("path", *NODE_FIELDS).toArrow().to_pandas()
    return {path: pack_forest(path, own) for path, own in table.groupby("path")}


def _walk(a: Forest, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaf index and edge count per (row, tree) for float32 features ``x``."""
    node = np.broadcast_to(a.roots, (x.shape[0], a.roots.size)).copy()
    depth = np.zeros(node.shape, dtype=np.int32)
    rows = np.arange(x.shape[0])[:, None]
    while True:
        split = a.left[node] >= 0
        if not split.any():
            return node, depth
        goes_left = x[rows, a.feature[node]] < a.threshold[node]
        nxt = np.where(goes_left, a.left[node], a.right[node])
        node = np.where(split, nxt, node)
        depth += split


def _features_matrix(cols) -> np.ndarray:
    return np.column_stack([np.asarray(c, dtype=np.float32) for c in cols])


def mean_path_column(forests: dict[str, Forest], model_path: Column, features: list[Column]) -> Column:
    """Mean leaf path length over trees (double) under the model named per row.

    An Arrow-batched pandas UDF walks every tree for a whole batch at once with
    numpy; the models travel with the function as small arrays.  Rows naming
    no model get null.
    """
    names = sorted(forests)
    arrays = [forests[n] for n in names]

    @F.pandas_udf("double")
    def mean_path_udf(model: pd.Series, f0: pd.Series, f1: pd.Series, f2: pd.Series, f3: pd.Series,
                      f4: pd.Series, f5: pd.Series) -> pd.Series:
        x = _features_matrix([f0, f1, f2, f3, f4, f5])
        out = np.full(x.shape[0], np.nan)
        idx = model.to_numpy()
        for m, a in enumerate(arrays):
            rows = np.nonzero(idx == m)[0]
            if rows.size == 0:
                continue
            leaves, _ = _walk(a, x[rows])
            paths = a.path_length[leaves].astype(np.float64)
            total = np.zeros(rows.size)
            for t in range(paths.shape[1]):
                total += paths[:, t]
            out[rows] = total / a.roots.size
        res = pd.Series(out)
        return res.where(~np.isnan(out), None)

    index = F.lit(None).cast("int")
    for i, n in enumerate(names):
        index = F.when(model_path == n, F.lit(i)).otherwise(index)
    return mean_path_udf(index, *features)


def anomaly_score(mean: Column) -> Column:
    return F.pow(F.lit(2.0), -mean / F.lit(NORMALISER)).cast("float")


def score_with_model(forests: dict[str, Forest], model_path: Column, features: list[Column]) -> tuple[Column, Column]:
    """(mean_path, ml_score) under the model named per row; null when it names none."""
    if not forests:
        mean = F.lit(None).cast("double")
    else:
        mean = mean_path_column(forests, model_path, features)
    return mean, anomaly_score(mean)


LEAF_SCHEMA = "seq BIGINT, tree_id INT, leaf_pos INT, depth INT, path_length FLOAT"


def leaf_rows(forest: Forest, df: DataFrame, feature_names: list[str]) -> DataFrame:
    """One row per (seq, tree): the leaf reached, its depth and path length."""
    a, roots = forest, forest.roots

    def expand(batches):
        for b in batches:
            if b.empty:
                continue
            x = _features_matrix([b[c] for c in feature_names])
            leaves, depth = _walk(a, x)
            n, t = leaves.shape
            yield pd.DataFrame(
                {
                    "seq": np.repeat(b["seq"].to_numpy(), t),
                    "tree_id": np.tile(np.arange(t, dtype=np.int32), n),
                    "leaf_pos": (leaves - roots[None, :]).astype(np.int32).ravel(),
                    "depth": depth.ravel(),
                    "path_length": a.path_length[leaves].ravel(),
                }
            )

    return df.select("seq", *feature_names).mapInPandas(expand, LEAF_SCHEMA)
