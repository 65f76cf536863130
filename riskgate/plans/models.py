"""Model-file jobs: audit, node table, structure, reload replay and the
model active for each login."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.operators import forest as forest_ops
from riskgate.plans.io import publish
from riskgate.sources import conform
from riskgate.sources import forest_files as ff
from riskgate.sources.tables import read_table



def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Audit every model file: header fields, node count, and usable or why not."""
    catalog = ff.model_catalog(read_table(spark, root, "forest_files"))
    return publish(spark, "model_catalog", root, model_catalog=catalog)["model_catalog"]


def forest_node_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per node of every tree of every valid model file."""
    return ff.forest_nodes(read_table(spark, root, "forest_files"))


def forest_structure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shape of each valid model: trees, nodes, leaves, depth, mean leaf path."""
    return ff.forest_shapes(read_table(spark, root, "forest_files"))


def reloads_with_outcome(reloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each reload with ``succeeded``: its path is non-null and exactly names a
    valid file (case and trailing white space count)."""
    valid = ff.valid_model_paths(None, catalog)
    ok = F.col("model_path").isin(valid) if valid else F.lit(False)
    return reloads.withColumn("succeeded", F.coalesce(ok, F.lit(False)))


def successful_reloads(reloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """``seq, model_path`` of the successful reloads."""
    return reloads_with_outcome(reloads, catalog).filter("succeeded").select("seq", "model_path").distinct()


def used_models(successes: DataFrame) -> list[str]:
    """The model files that any reload made active, a short list of names."""
    return sorted(r.model_path for r in successes.select("model_path").distinct().collect())


def with_active_model(df: DataFrame, successes: DataFrame, inclusive: bool = False) -> DataFrame:
    """``df`` with ``active_path`` and ``reload_seq`` of the last successful reload
    before each row's ``seq`` (``inclusive`` also accepts one at ``seq`` itself);
    null before any.

    A reload holds until the next one.  Its stretch is listed once per block of
    arrival numbers it touches, so rows find it by an equi-join on the block;
    the last reload, which holds on forever, is a single row.
    """
    last, first_seq, n = successes.agg(F.max(F.struct("seq", "model_path")), F.min("seq"), F.count(F.lit(1))).first()
    if last is None:
        return df.withColumns({"active_path": F.lit(None).cast("string"), "reload_seq": F.lit(None).cast("long")})
    # Blocks are as wide as keeps the list in proportion to the reloads.
    width = (last["seq"] - first_seq) // (16 * n + 1024) + 1
    block = lambda seq: ((seq - F.pmod(seq, F.lit(width))) / width).cast("long")
    # One row per reload request, not per event.
    stretches = successes.withColumn("until", F.lead("seq").over(Window.orderBy("seq"))).where("until is not null")
    listed = stretches.select(
        F.col("seq").alias("_since"), "until", F.col("model_path").alias("_path"),
        F.explode(F.sequence(block(F.col("seq")), block(F.col("until")))).alias("_block"))
    seq = df["seq"]
    after = (lambda s: seq >= s) if inclusive else (lambda s: seq > s)
    before = (lambda s: seq < s) if inclusive else (lambda s: seq <= s)
    found = df.join(listed, (block(seq) == F.col("_block")) & after(F.col("_since")) & before(F.col("until")), "left")
    latest = after(F.lit(last["seq"]))
    return found.withColumns({
        "active_path": F.when(latest, F.lit(last["model_path"])).otherwise(F.col("_path")),
        "reload_seq": F.when(latest, F.lit(last["seq"])).otherwise(F.col("_since")),
    }).drop("_since", "until", "_path", "_block")


def follow_reloads(successes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Adds ``model_path``, the model active when each row arrived."""
    return lambda df: with_active_model(df, successes).withColumnRenamed("active_path", "model_path").drop("reload_seq")


def model_reload_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Replay reload requests: which succeeded and which model is active after each."""
    reloads = read_table(spark, root, "model_reloads")
    catalog = ff.model_catalog(read_table(spark, root, "forest_files"))
    successes = successful_reloads(reloads, catalog)
    return with_active_model(reloads_with_outcome(reloads, catalog), successes, inclusive=True).select(
        "seq", "reload_unix", "model_path", "succeeded", "active_path"
    )


def model_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The model file active when each valid login arrived, per the reload log."""
    logins = conform.valid_logins(read_table(spark, root, "login_attempts"))
    successes = successful_reloads(read_table(spark, root, "model_reloads"), ff.model_catalog(read_table(spark, root, "forest_files")))
    return with_active_model(logins.select("seq"), successes).select(
        "seq", F.col("active_path").alias("model_path"), "reload_seq")


def load_valid_forests(spark: SparkSession, root: str, paths: list[str] | None = None) -> dict[str, forest_ops.Forest]:
    """Compile the valid models (all, or the named ones) of the model table."""
    files = read_table(spark, root, "forest_files")
    forests = forest_ops.load_forests(ff.forest_nodes(files), paths)
    if paths is not None:
        missing = [p for p in paths if p not in forests]
        if missing:
            raise ValueError(f"model files not valid or absent: {missing}")
    return forests
