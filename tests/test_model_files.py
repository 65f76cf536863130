"""Model files: header audit, structural checks, node expansion and inference."""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from handcases import FILES_DDL, HAND_TREES, LEAF, model_file, node_bytes
from riskgate.operators import forest as forest_ops
from riskgate.sources import forest_files as ff


def files_df(spark, named: dict[str, bytes]):
    when = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, when, len(b), b) for p, b in named.items()], FILES_DDL)


def bad_tree(change):
    trees = [list(t) for t in HAND_TREES]
    change(trees)
    return trees


def test_hand_file_layout():
    b = model_file()
    assert len(b) == 392
    assert struct.unpack("<I", b[20:24])[0] == 0xB15903D3


def test_catalog_statuses(spark):
    # Made-up model files, most of them deliberately corrupted for the test.
    good = model_file()
    flipped = bytearray(good)
    flipped[100] ^= 0x01
    cycle = bad_tree(lambda t: t[1].__setitem__(1, (0, 4, 0, 0.25, 0.0)))
    bad_child = bad_tree(lambda t: t[2].__setitem__(0, (1, 7, 3, 0.9, 0.0)))
    body_partial = node_bytes(HAND_TREES) + b"\x01\x02\x03"
    files = {
        "good": good,
        "any_version_and_offset": model_file(version=99, offset=4096),
        "partial_node": model_file(body=body_partial),
        "bad_magic": model_file(magic=0x4953464F),
        "five_features": model_file(features=5),
        "flipped": bytes(flipped),
        "short": good[:20],
        "empty": b"",
        "no_trees": model_file(tree_count=0),
        "missing_roots": model_file(tree_count=4),
        "bad_child": model_file(bad_child),
        "cycle": model_file(cycle),
    }
    cat = {r.path: r for r in ff.model_catalog(files_df(spark, files)).collect()}
    want = {
        "good": "valid", "any_version_and_offset": "valid", "partial_node": "valid", "bad_magic": "bad_magic",
        "five_features": "bad_feature_count", "flipped": "bad_checksum", "short": "too_short",
        "empty": "too_short", "no_trees": "no_trees", "missing_roots": "missing_roots",
        "bad_child": "bad_child", "cycle": "cycle",
    }
    assert {p: r.status for p, r in cat.items()} == want
    assert (cat["good"].tree_count, cat["good"].feature_count, cat["good"].total_nodes) == (3, 6, 15)
    assert cat["partial_node"].total_nodes == 15
    assert cat["short"].version is None and cat["short"].total_nodes is None


def test_node_table_and_shapes(spark):
    files = files_df(spark, {"m": model_file(), "x": model_file(magic=1)})
    nodes = ff.forest_nodes(files).orderBy("tree_id", "pos").collect()
    assert len(nodes) == 15 and {n.path for n in nodes} == {"m"}
    first = nodes[0]
    assert (first.tree_id, first.pos, first.left_child, first.right_child, first.feature_index) == (0, 0, 1, 2, 1)
    assert np.float32(first.threshold) == np.float32(0.25)
    leaf = nodes[2]
    assert (leaf.left_child, leaf.right_child, leaf.path_length) == (-1, -1, 2.0)
    shape = ff.forest_shapes(files).first()
    assert (shape.trees, shape.nodes, shape.leaves, shape.max_depth) == (3, 15, 9, 2)
    assert shape.mean_leaf_path == pytest.approx((2 + 5 + 12 + 4 + 11 + 9 + 3 + 10 + 6) / 9)


def test_float_decoding_is_exact(spark):
    values = [0.0, -0.0, 1.0, 0.1, -2.5e-38, 1e-45, 3.4028235e38, 0.41811594]
    bits = [struct.unpack("<I", struct.pack("<f", v))[0] for v in values]
    df = spark.createDataFrame([(b,) for b in bits], "b BIGINT")
    got = [r[0] for r in df.select(ff.float32_from_bits(F.col("b"))).collect()]
    assert [np.float32(g) for g in got] == [np.float32(v) for v in values]


def test_inference_matches_a_plain_walk(spark):
    files = files_df(spark, {"m": model_file()})
    forest = forest_ops.load_forests(ff.forest_nodes(files))["m"]
    rng = np.random.default_rng(3)
    x = rng.random((200, 6)).astype(np.float32)
    x[:10, 5] = np.float32(0.02)  # ties go right
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in x], ", ".join(f"f{i} FLOAT" for i in range(6)))
    mean, ml = forest_ops.score_with_model({"m": forest}, F.lit("m"), [F.col(f"f{i}") for i in range(6)])
    got = [(r[0], r[1]) for r in df.select(mean, ml).collect()]

    def walk(tree, row):
        pos = 0
        while tree[pos][0] != LEAF:
            l, r, f, t, _ = tree[pos]
            pos = l if row[f] < np.float32(t) else r
        return tree[pos][4]

    for row, (m, s) in zip(x, got):
        want = sum(float(walk(t, row)) for t in HAND_TREES) / 3
        assert m == want
        assert np.float32(s) == np.float32(2.0 ** (-want / forest_ops.NORMALISER))


def test_header_without_nodes_misses_its_roots(spark):
    # Made-up files that end after the header or within the first node.
    import zlib

    def file(body: bytes) -> bytes:
        return struct.pack("<IIIIII", ff.MAGIC, 1, 3, 6, 32, zlib.crc32(body)) + bytes(8) + body

    got = {r.path: r.status for r in ff.model_catalog(files_df(spark, {"header": file(b""), "partial": file(bytes(10))})).collect()}
    assert got == {"header": "missing_roots", "partial": "missing_roots"}


def test_leaf_feature_may_hold_anything(spark):
    # A made-up tree whose leaf has an unsigned feature beyond the signed range.
    trees = bad_tree(lambda t: t[0].__setitem__(-1, (*t[0][-1][:2], 0xFFFFFFFF, *t[0][-1][3:])))
    nodes = ff.forest_nodes(files_df(spark, {"m": model_file(trees)})).collect()
    assert [n.feature_index for n in nodes if n.tree_id == 0][-1] == -1


def test_more_nodes_than_once_allowed(spark):
    leaf = (-1, -1, 0, 0.0)
    rows = spark.range(250_000).select(
        F.lit("big").alias("path"), F.col("id").cast("int").alias("tree_id"), F.lit(0).alias("pos"), F.lit(leaf[0]).alias("left_child"),
        F.lit(leaf[1]).alias("right_child"), F.lit(0).alias("feature_index"), F.lit(0.0).alias("threshold"), F.lit(2.0).alias("path_length"))
    forest = forest_ops.load_forests(rows)["big"]
    assert len(forest.roots) == 250_000 and forest.path_length.min() == 2.0
