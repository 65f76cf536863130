"""Isolation-forest model files: audit (catalog) and expansion into a node table.

The file format is little-endian: magic ``0x464F5349`` (ASCII ``ISOF``),
version, tree count, feature count (must be 6), data offset (ignored), CRC-32
of bytes 32 onward, 8 bytes of padding, then 24-byte nodes (node_id, left,
right, feature as uint32; threshold and path length as float32).  A tree starts
at each ``node_id == 0``; children are positions relative to the tree's root
and ``left == 0xFFFFFFFF`` marks a leaf.

Everything is decoded with Spark expressions on the ``binaryFile`` content:
``hex`` + ``conv`` for integers, IEEE-754 arithmetic for floats, the built-in
``crc32`` for the checksum.  A model file is a bounded artefact, so the
per-file and per-tree groups below are bounded by model size, not data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = 0x464F5349
FEATURES = 6
HEADER_BYTES = 32
NODE_BYTES = 24
LEAF = 0xFFFFFFFF

CATALOG_COLUMNS = ["path", "version", "tree_count", "feature_count", "total_nodes", "status"]
NODE_COLUMNS = [
    "path", "tree_id", "pos", "node_id", "left_child", "right_child", "feature_index", "threshold", "path_length",
]


def read_model_folder(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Model files of a folder (recursively) in the layout of a binary file listing.

    ``path`` is made relative to ``prefix`` when given, so catalogs of the same
    files agree wherever the folder is mounted.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    path = F.col("path")
    if prefix is not None:
        bare = prefix.rstrip("/")
        if bare.startswith("file:"):
            bare = bare[len("file:"):]
        path = F.regexp_replace(path, "^.*?" + _regex_quote(bare.lstrip("/") + "/"), "")
    return df.select(path.alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def _u32_from_hex(hx: Column, byte: int) -> Column:
    """Little-endian uint32 at ``byte`` of a hex string, as BIGINT."""
    start = 2 * byte + 1
    le = F.concat(*[F.substring(hx, start + 2 * k, 2) for k in (3, 2, 1, 0)])
    return F.conv(le, 16, 10).cast("long")


def float32_from_bits(bits: Column) -> Column:
    """IEEE-754 single precision value of a uint32 bit pattern (exact)."""
    sign = F.shiftright(bits, 31)
    exp = F.shiftright(bits, 23).bitwiseAND(F.lit(255))
    man = bits.bitwiseAND(F.lit(0x7FFFFF))
    magnitude = (
        F.when(exp == 255, F.when(man == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, man.cast("double") * F.pow(F.lit(2.0), F.lit(-149.0)))
        .otherwise((man + F.lit(1 << 23)).cast("double") * F.pow(F.lit(2.0), (exp - 150).cast("double")))
    )
    return (F.when(sign == 1, -magnitude).otherwise(magnitude)).cast("float")


# Model files are spread over this many tasks for parsing (a file listing is
# often a single Parquet row group, which would parse every file in one task).
PARSE_TASKS = 16


def _headers(files: DataFrame) -> DataFrame:
    files = files.repartition(PARSE_TASKS, "path")
    hx = F.hex(F.substring(F.col("content"), 1, HEADER_BYTES))
    long_enough = F.col("length") >= HEADER_BYTES
    body_crc = F.crc32(F.col("content").substr(F.lit(HEADER_BYTES + 1), F.greatest(F.col("length"), F.lit(1))))

    def field(byte: int) -> Column:
        return F.when(long_enough, _u32_from_hex(hx, byte))

    return files.select(
        "path",
        "content",
        "length",
        field(0).alias("magic"),
        field(4).alias("version"),
        field(8).alias("tree_count"),
        field(12).alias("feature_count"),
        field(20).alias("checksum"),
        F.when(long_enough, F.floor((F.col("length") - HEADER_BYTES) / NODE_BYTES).cast("long")).alias("total_nodes"),
        F.when(long_enough, body_crc).alias("body_crc"),
    ).withColumn(
        "header_status",
        F.when(~long_enough, F.lit("too_short"))
        .when(F.col("magic") != MAGIC, F.lit("bad_magic"))
        .when(F.col("feature_count") != FEATURES, F.lit("bad_feature_count"))
        .when(F.col("body_crc") != F.col("checksum"), F.lit("bad_checksum"))
        .when(F.col("tree_count") == 0, F.lit("no_trees")),
    )


# Per-file structure, computed with array functions on one row per file: a
# model file is a bounded artefact, so the whole audit is a projection -- no
# shuffle, no window, no join.  The analysis is a single expression in which
# every intermediate (parsed nodes, roots, trees) is bound once as a lambda
# variable (``transform(array(x), v -> ...)[0]``): the optimizer may inline the
# expression wherever a column is used or a filter is pushed, and each copy
# still parses the file once instead of once per node access.


def _u32_at(hx: str, byte: int) -> str:
    start = 2 * byte + 1
    parts = ", ".join(f"substring({hx}, {start + 2 * k}, 2)" for k in (3, 2, 1, 0))
    return f"cast(conv(concat({parts}), 16, 10) as bigint)"


_NODE = (
    "named_struct('node_id', {0}, 'left', {1}, 'right', {2}, 'feature', {3}, 'thr_bits', {4}, 'pl_bits', {5})"
).format(*[_u32_at("hx", b) for b in (0, 4, 8, 12, 16, 20)])

_ANALYSIS = f"""
transform(array(transform(sequence(0, cast(total_nodes as int) - 1), i ->
    transform(array(hex(substring(content, {HEADER_BYTES + 1} + {NODE_BYTES} * i, {NODE_BYTES}))), hx -> {_NODE})[0])),
  nodes -> transform(array(filter(sequence(0, size(nodes) - 1), i -> nodes[i].node_id = 0)),
  roots -> transform(array(if(size(roots) >= tree_count,
      transform(sequence(0, cast(least(tree_count, size(roots)) as int) - 1), k -> named_struct(
        'start', roots[k], 'size', coalesce(try_element_at(roots, k + 2), size(nodes)) - roots[k])),
      null)),
  trees -> transform(array(exists(trees, t -> exists(sequence(t.start, t.start + t.size - 1), j ->
        nodes[j].left != {LEAF}L and (nodes[j].left >= t.size or nodes[j].right >= t.size)))),
  bad -> named_struct(
    'nodes', nodes, 'roots', roots, 'trees', trees, 'bad_child', bad,
    'walks', if(bad, null, transform(trees, t -> aggregate(sequence(1, t.size),
        named_struct('fr', array(0), 'depth', 0),
        (acc, step) -> named_struct(
          'fr', array_distinct(flatten(transform(
                  filter(acc.fr, p -> nodes[t.start + p].left != {LEAF}L),
                  p -> array(cast(nodes[t.start + p].left as int), cast(nodes[t.start + p].right as int))))),
          'depth', acc.depth + if(exists(acc.fr, p -> nodes[t.start + p].left != {LEAF}L), 1, 0))))))
  )[0])[0])[0])[0]
"""
# Walk each tree keeping the set of positions at each depth: after `size`
# steps a non-empty set means some walk of `size` edges exists, which must
# repeat a node; an acyclic tree empties the set after depth + 1 steps.


def _structure(headers: DataFrame) -> DataFrame:
    """Headers plus the per-file analysis: nodes, roots, trees, bad_child, walks."""
    ok = F.col("header_status").isNull() & (F.col("total_nodes") > 0)
    a = headers.withColumn("_a", F.when(ok, F.expr(_ANALYSIS))).drop("content")
    return a.select("*", *[F.col(f"_a.{c}").alias(c) for c in ("nodes", "roots", "trees", "bad_child", "walks")]).drop(
        "_a"
    )


def _catalog(struct_: DataFrame) -> DataFrame:
    status = F.coalesce(
        F.col("header_status"),
        F.when(F.coalesce(F.size("roots"), F.lit(0)) < F.col("tree_count"), F.lit("missing_roots")),
        F.when(F.col("bad_child"), F.lit("bad_child")),
        F.when(F.expr("exists(walks, w -> size(w.fr) > 0)"), F.lit("cycle")),
        F.lit("valid"),
    )
    return struct_.select("path", "version", "tree_count", "feature_count", "total_nodes", status.alias("status"))


def model_catalog(files: DataFrame) -> DataFrame:
    """One audit row per model file: header fields, node count and status.

    ``status`` is the first failing check of too_short, bad_magic,
    bad_feature_count, bad_checksum, no_trees, missing_roots, bad_child and
    cycle, else ``valid``.
    """
    return _catalog(_structure(_headers(files)))


def valid_model_paths(files: DataFrame | None, catalog: DataFrame | None = None) -> list[str]:
    """Paths whose audit status is ``valid`` (a short list of file names)."""
    cat = model_catalog(files) if catalog is None else catalog
    # Filter on the driver: a status filter in the plan would be pushed into
    # the single scan task ahead of the parallel parse.
    return sorted(r.path for r in cat.select("path", "status").collect() if r.status == "valid")


def _valid_structures(files: DataFrame, catalog: DataFrame | None) -> DataFrame:
    # The valid paths are fetched first and applied as a literal filter: a
    # filter on the computed status would be pushed below the projections and
    # re-evaluate the whole file parse inside every per-node lambda.
    paths = valid_model_paths(files, catalog)
    return _structure(_headers(files.filter(F.col("path").isin(paths))))


def forest_nodes(files: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """One row per node of every tree of every valid model file."""
    st = _valid_structures(files, catalog)
    # Explode the parsed array itself (evaluated once per file); each node finds
    # its tree among the roots.  Nodes before the first root or in trees past
    # tree_count are dropped.
    # The outer form keeps Spark from inferring a non-empty filter on the parsed
    # array, which would run the parse again inside the scan task.
    ex = st.select("path", "roots", "trees", F.posexplode_outer("nodes").alias("idx", "n"))
    ex = ex.withColumn("tree_id", F.expr("size(filter(roots, r -> r <= idx)) - 1"))
    ex = ex.filter((F.col("tree_id") >= 0) & (F.col("tree_id") < F.size("trees")))
    ex = ex.withColumn("pos", F.col("idx") - F.expr("trees[tree_id].start"))
    n = F.col("n")
    # A leaf's right child and feature are never read and may hold anything.
    unread = lambda c: (n.left == LEAF) & (c > 2**31 - 1)
    return ex.select(
        "path",
        F.col("tree_id").cast("int"),
        F.col("pos").cast("int"),
        n.node_id.alias("node_id"),
        F.when(n.left == LEAF, F.lit(-1)).otherwise(n.left).cast("int").alias("left_child"),
        F.when((n.right == LEAF) | unread(n.right), F.lit(-1)).otherwise(n.right).cast("int").alias("right_child"),
        F.when(unread(n.feature), F.lit(-1)).otherwise(n.feature).cast("int").alias("feature_index"),
        float32_from_bits(n.thr_bits).alias("threshold"),
        float32_from_bits(n.pl_bits).alias("path_length"),
    )


def forest_shapes(files: DataFrame) -> DataFrame:
    """Per valid model: trees, nodes, leaves, greatest depth and mean leaf path."""
    st = _valid_structures(files, None)
    nodes = forest_nodes(files)
    node_stats = nodes.groupBy("path").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("left_child") == -1).alias("leaves"),
        F.avg(F.when(F.col("left_child") == -1, F.col("path_length").cast("double"))).alias("mean_leaf_path"),
    )
    tree_stats = st.select(
        "path",
        F.size("trees").cast("long").alias("trees"),
        F.expr("array_max(transform(walks, w -> w.depth))").cast("int").alias("max_depth"),
    )
    return node_stats.join(tree_stats, "path").select("path", "trees", "nodes", "leaves", "max_depth", "mean_leaf_path")
