"""Session-action jobs: conform, score, and per-session / per-user state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.config import STANDARD_POLICY, ScoringPolicy
from riskgate.operators import sessions as ops
from riskgate.operators.ordered import block_shift
from riskgate.plans.cleaned import cleaned
from riskgate.plans.io import publish
from riskgate.sources import conform

DECISION_COLUMNS = [
    "seq", "session_id", "user_id", "velocity", "rule_score", "ml_score", "score", "decision", "risk_level",
]


def valid_session_table(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Valid session actions from the cleaned table that all jobs share, and the
    seq-block shift for the ordered operators."""
    valid, _ = cleaned(spark, root, "session_activity")
    return valid, block_shift(valid)


def scored_sessions(spark: SparkSession, root: str, policy: ScoringPolicy = STANDARD_POLICY) -> DataFrame:
    """Valid session actions with every scoring column."""
    events, shift = valid_session_table(spark, root)
    return ops.score_sessions(events, policy, shift)


def session_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct session-action delivery with its quarantine reason (null when
    valid), written as a table of valid actions and a quarantine table."""
    return conform.with_reasons(*cleaned(spark, root, "session_activity"))


def session_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Allow / MFA / block decision for every valid session action, written as a table."""
    decisions = scored_sessions(spark, root).select(*DECISION_COLUMNS)
    return publish(spark, "session_decisions", root, session_decisions=decisions)["session_decisions"]


def session_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Clamped rise of type risk per second since the session's previous action."""
    events, shift = valid_session_table(spark, root)
    return ops.with_velocity(events, shift).select("seq", "session_id", "base", "elapsed", "velocity")


def session_recent_events(spark: SparkSession, root: str) -> DataFrame:
    """Per session: the state kept after all actions (last 16 seqs, counts, last base and time)."""
    events, _ = valid_session_table(spark, root)
    return ops.recent_events(events)


def current_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per user: final score of the latest valid session action."""
    return ops.current_risk(scored_sessions(spark, root))


def shared_session_ids(spark: SparkSession, root: str) -> DataFrame:
    """Session ids used by two or more users (they share one velocity history)."""
    events, _ = valid_session_table(spark, root)
    return (
        events.groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter(F.col("users") >= 2)
    )


def late_session_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid actions earlier than the session's previous action; they reset the session clock."""
    events, shift = valid_session_table(spark, root)
    v = ops.with_velocity(events, shift)
    return v.filter(F.col("timestamp_unix") < F.col("prev_time")).select(
        "seq",
        "session_id",
        "timestamp_unix",
        "prev_time",
        (F.col("prev_time") - F.col("timestamp_unix")).alias("behind_seconds"),
    )


def session_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: size, users, top score, MFA and block counts."""
    s = scored_sessions(spark, root)
    blocked = F.col("decision") == "BLOCK"
    return s.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.max("score").alias("max_score"),
        F.count_if(F.col("decision") == "MFA_REQUIRED").alias("mfa"),
        F.count_if(blocked).alias("blocks"),
        F.min(F.when(blocked, F.col("seq"))).alias("first_block_seq"),
        (F.count(F.lit(1)) > ops.RECENT_EVENTS).alias("over_history"),
    )
