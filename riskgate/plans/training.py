"""Isolation-forest training on login feature vectors.

Each tree is grown on its own random subsample of at most 256 logins (Liu,
Ting and Zhou, ICDM 2008): Spark draws a sample of the logins for each tree
and grows every tree in a grouped pandas function -- a group never holds
more than the subsample size.  Splits pick a random feature and a random
threshold between that feature's minimum and maximum; growth stops at depth
ceil(log2 256) = 8 or at one row.  A leaf's path length is its depth plus the
expected path length of the rows it still holds, so the scorer (which reads
only the leaf's path length) gets the standard isolation depth.

The model file is written in the scorer's format (header, CRC-32, 24-byte
nodes) through the Hadoop file system, audited by the model catalog and used
to score the logins it was trained on.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.operators import forest as forest_ops
from riskgate.plans.io import job_dir
from riskgate.plans.ledger import Ledger
from riskgate.plans.logins import _with_features
from riskgate.operators.logins import features_of
from riskgate.sources import forest_files as ff

SAMPLE = 256
MAX_DEPTH = math.ceil(math.log2(SAMPLE))
LEAF = 0xFFFFFFFF
NODE_SCHEMA = (
    "tree_id INT, pos INT, left_child BIGINT, right_child BIGINT, feature_index INT, "
    "threshold FLOAT, path_length FLOAT"
)


def _c(n: int) -> float:
    """Expected path length of an unsuccessful search among ``n`` rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def grow_tree(tree_id: int, x: np.ndarray, seed: int) -> list[tuple]:
    """Node rows (breadth-first positions, root at 0) of one isolation tree."""
    rng = np.random.default_rng(seed * 1_000_003 + tree_id)
    nodes: list[list] = []
    queue = [(np.arange(x.shape[0]), 0, 0)]
    nodes.append(None)
    while queue:
        idx, depth, pos = queue.pop(0)
        rows = x[idx]
        splittable = depth < MAX_DEPTH and idx.size > 1
        feat, thr = 0, 0.0
        if splittable:
            spread = rows.max(axis=0) - rows.min(axis=0)
            candidates = np.nonzero(spread > 0)[0]
            splittable = candidates.size > 0
            if splittable:
                feat = int(rng.choice(candidates))
                lo, hi = float(rows[:, feat].min()), float(rows[:, feat].max())
                thr = float(np.float32(rng.uniform(lo, hi)))
                if not (lo < thr <= hi):
                    thr = float(np.float32(hi))
        if not splittable:
            nodes[pos] = [tree_id, pos, LEAF, LEAF, 0, 0.0, float(depth + _c(idx.size))]
            continue
        left = rows[:, feat] < np.float32(thr)
        lpos, rpos = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[pos] = [tree_id, pos, lpos, rpos, feat, thr, 0.0]
        queue.append((idx[left], depth + 1, lpos))
        queue.append((idx[~left], depth + 1, rpos))
    return [tuple(n) for n in nodes]


def fit_nodes(features: DataFrame, trees: int, seed: int) -> DataFrame:
    """Grow ``trees`` isolation trees on random subsamples of ``features``
    (columns f0..f5); returns their node table."""
    # Every tree draws its own logins: about twice as many as it keeps, by a hash
    # of login and tree.
    share = min(1.0, 2.0 * SAMPLE / max(features.count(), 1))
    drawn = lambda t: F.pmod(F.xxhash64("seq", t, F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))
    sampled = features.withColumn("tree_id", F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), drawn)))
    keep = Window.partitionBy("tree_id").orderBy(F.xxhash64("seq", "tree_id", F.lit(seed + 2)), "seq")
    dealt = sampled.withColumn("_r", F.row_number().over(keep)).filter(F.col("_r") <= SAMPLE).drop("_r")

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[[f"f{i}" for i in range(6)]].to_numpy(dtype=np.float32)
        rows = grow_tree(int(pdf["tree_id"].iloc[0]), x, seed)
        # The scorer divides by the expected path of a full subsample.
        scale = _c(SAMPLE) / max(_c(len(x)), 1.0)
        rows = [(*r[:-1], r[-1] * scale) for r in rows]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in NODE_SCHEMA.split(", ")])

    return dealt.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


def model_bytes(nodes: list, trees: int, version: int = 1) -> bytes:
    """Serialise node rows (sorted by tree, pos) in the model file format."""
    body = b"".join(
        struct.pack("<IIIIff", r.pos, r.left_child, r.right_child, r.feature_index, r.threshold, r.path_length)
        for r in nodes
    )
    header = struct.pack("<IIIIII", ff.MAGIC, version, trees, ff.FEATURES, ff.HEADER_BYTES, zlib.crc32(body))
    return header + b"\x00" * 8 + body


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small binary file through the Hadoop file system of ``path``."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def fit_forest(spark: SparkSession, features: DataFrame, folder: str, trees: int,
               seed: int) -> tuple[str, DataFrame, dict[str, forest_ops.Forest]]:
    """Train a forest on ``features`` (seq, f0..f5) and write it as a model file in ``folder``;
    its name, its audit and the model as read back from the file."""
    nodes = fit_nodes(features, trees, seed).orderBy("tree_id", "pos").collect()
    name = f"iforest_fit_seed{seed}.bin"
    write_bytes(spark, f"{folder}/{name}", model_bytes(nodes, trees))
    files = ff.read_model_folder(spark, folder, prefix=folder).where(F.col("path") == name)
    catalog = ff.model_catalog(files)
    return name, catalog, forest_ops.load_forests(ff.forest_nodes(files, catalog))


def isolation_forest_fit(spark: SparkSession, root: str, trees: int = 50, seed: int = 7) -> DataFrame:
    """Train a forest on this table's login features, write it as a model file,
    audit it and score the logins; one summary row."""
    p = _with_features(spark, root)
    out = job_dir(spark, "isolation_forest_fit", root)
    # Written once: sampling, training and scoring all read the features.
    written = Ledger(spark, out).change()
    feats = written.set("features", p.select("seq", *[c.alias(f"f{i}") for i, c in enumerate(features_of(p))]))
    written.commit()
    name, catalog, forests = fit_forest(spark, feats, f"{out}/models", trees, seed)
    _, ml = forest_ops.score_with_model(forests, F.lit(name), [F.col(f"f{i}") for i in range(6)])
    s = feats.select(ml.alias("ml_score")).agg(
        F.count(F.lit(1)).alias("logins"), F.avg("ml_score").alias("mean_ml_score"),
        F.max("ml_score").alias("max_ml_score"),
    ).first()
    return catalog.select(
        "*",
        F.lit(s["logins"]).cast("long").alias("scored_logins"),
        F.lit(s["mean_ml_score"]).cast("double").alias("mean_ml_score"),
        F.lit(s["max_ml_score"]).cast("float").alias("max_ml_score"),
    )
