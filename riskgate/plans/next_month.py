"""Carrying profiles over a month's end: save, restore, score the next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.config import STANDARD_POLICY
from riskgate.operators import logins as ops
from riskgate.operators import profiles as prof
from riskgate.plans import models
from riskgate.plans.cleaned import cleaned
from riskgate.plans.io import publish
from riskgate.plans.logins import MODEL_V1, restored_profiles, valid_login_table
from riskgate.plans.profiles import profile_snapshot_export
from riskgate.sources.tables import read_table


def _next_logins(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "next_logins")[0]


def _scored(spark: SparkSession, root: str, logins: DataFrame, prior: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    forests = models.load_valid_forests(spark, root, [MODEL_V1])
    return ops.score_logins(logins, STANDARD_POLICY, forests=forests, model_path=F.lit(MODEL_V1), prior=prior, keep=keep)


def continuous_decisions(spark: SparkSession, root: str, later: DataFrame) -> DataFrame:
    """``seq, continuous_score, continuous_decision`` of the logins ``later``, scored in
    one history with the month before."""
    whole = valid_login_table(spark, root).withColumn("later", F.lit(False)).unionByName(later.withColumn("later", F.lit(True)))
    scored = _scored(spark, root, whole, restored_profiles(spark, root), keep=("later",)).where("later")
    return scored.select("seq", F.col("score").alias("continuous_score"), F.col("decision").alias("continuous_decision"))


def profile_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Next month's logins scored from the saved month-end profiles, beside one
    continuous run over both months; the two must agree."""
    later = _next_logins(spark, root)
    saved = profile_snapshot_export(spark, root)
    decisions = _scored(spark, root, later, saved).select(*ops.DECISION_COLUMNS).join(
        continuous_decisions(spark, root, later), "seq")
    return publish(
        spark, "profile_roundtrip", root,
        snapshot_quarantine=prof.quarantined_snapshots(read_table(spark, root, "profile_snapshots")),
        login_decisions=decisions)["login_decisions"]


def login_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device, address and location of next month's logins: accounts tried and
    logins blocked, to find credential stuffing across accounts."""
    later = _next_logins(spark, root)
    decided = later.join(continuous_decisions(spark, root, later), "seq")
    sources = {"device": "device_hash", "ip": "ip_hash", "location": "geo_hash"}
    each = F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.col(c).alias("source_hash")) for s, c in sources.items()]))
    rows = decided.select("seq", "user_id", "failed_attempts", "continuous_decision", each)
    # Accounts first: a source's distinct users are then plain rows to count.
    per_user = rows.groupBy("source", "source_hash", "user_id").agg(
        F.count(F.lit(1)).alias("logins"), F.sum("failed_attempts").alias("failed_attempts"),
        F.count_if(F.col("continuous_decision") == "BLOCK").alias("blocked"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return per_user.groupBy("source", "source_hash").agg(
        F.count(F.lit(1)).alias("users"), F.sum("logins").alias("logins"), F.sum("failed_attempts").alias("failed_attempts"),
        F.sum("blocked").alias("blocked"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
