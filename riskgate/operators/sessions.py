"""Session-action scoring: event-type risk, velocity against the session's
previous action, and the per-session and per-user state that scoring leaves.

Sessions are keyed by ``session_id`` alone -- users sharing an id share one
velocity history -- and ordered by arrival (``seq``), so a late action moves
the session clock backwards and scores velocity 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgate.config import ScoringPolicy
from riskgate.functions import rules
from riskgate.operators.ordered import previous_row

RECENT_EVENTS = 16


def with_velocity(events: DataFrame, shift: int, prior: DataFrame | None = None) -> DataFrame:
    """Add ``base``, ``prev_time``, ``elapsed`` and ``velocity`` to valid session actions.

    ``prior`` (``session_id``, ``last_seq``, ``last_base``, ``last_event_time``) holds the last
    action before these of sessions that go on."""
    e = events.withColumn("base", rules.event_type_risk(F.col("event_type"))).withColumn("_earlier", F.lit(False))
    if prior is not None:
        e = e.unionByName(prior.select(
            "session_id", F.col("last_seq").alias("seq"), F.col("last_base").alias("base"),
            F.col("last_event_time").alias("timestamp_unix"), F.lit(True).alias("_earlier")), allowMissingColumns=True)
    p = previous_row(e, "session_id", "seq", ["base", "timestamp_unix"], shift).where("not _earlier")
    elapsed = F.col("timestamp_unix") - F.col("prev_timestamp_unix")
    return p.select(
        *events.columns,
        "base",
        F.col("prev_timestamp_unix").alias("prev_time"),
        elapsed.alias("elapsed"),
        rules.session_velocity(
            F.col("base"), F.col("prev_base"), F.col("prev_timestamp_unix"), F.col("timestamp_unix")
        ).alias("velocity"),
    )


def score_sessions(events: DataFrame, policy: ScoringPolicy, shift: int, prior: DataFrame | None = None) -> DataFrame:
    """Score valid session actions; one decision row per action.

    Adds ``velocity``, ``rule_score`` (the base), ``ml_score`` (0), ``score``,
    ``decision`` and ``risk_level``, keeping the input columns.
    """
    return score_velocity(with_velocity(events, shift, prior), policy)


def score_velocity(v: DataFrame, policy: ScoringPolicy) -> DataFrame:
    """Score actions that carry ``base`` and ``velocity``."""
    scored = v.withColumns({
        "rule_score": F.col("base"), "ml_score": rules.f32(0.0), "score": rules.session_score(F.col("base"), F.col("velocity"))})
    return scored.withColumns(
        {
            "decision": rules.access_decision(F.col("score"), policy.mfa_threshold, policy.block_threshold),
            "risk_level": rules.risk_level(F.col("score")),
        }
    )


def recent_events(events: DataFrame, n: int = RECENT_EVENTS) -> DataFrame:
    """Per session: the last ``n`` seqs, capped count, uncapped total, last base and time.

    ``row_number() <= n`` plans as a window group limit, so each map task keeps
    at most ``n`` rows per session before the shuffle, however long the session.
    """
    e = events.withColumn("base", rules.event_type_risk(F.col("event_type")))
    latest = Window.partitionBy("session_id").orderBy(F.col("seq").desc())
    top = e.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= n)
    kept = top.groupBy("session_id").agg(
        F.sort_array(F.collect_list("seq")).alias("recent_seqs"),
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.max_by("base", "seq").alias("last_base"),
        F.max_by("timestamp_unix", "seq").alias("last_event_time"),
    )
    totals = e.groupBy("session_id").agg(F.count(F.lit(1)).alias("total_events"))
    return kept.join(totals, "session_id").select(
        "session_id",
        "event_count",
        "total_events",
        "recent_seqs",
        "last_base",
        "last_event_time",
    )


def continue_recent_events(new: DataFrame, prior: DataFrame, n: int = RECENT_EVENTS) -> DataFrame:
    """``new`` (from ``recent_events``) as it is after the earlier state ``prior`` of the sessions."""
    before = prior.select("session_id", F.col("recent_seqs").alias("_seqs"), F.col("total_events").alias("_total"))
    seqs = F.concat(F.coalesce("_seqs", F.array().cast("array<bigint>")), "recent_seqs")
    kept = F.slice(seqs, F.greatest(F.size(seqs) - n, F.lit(0)) + 1, n)
    return new.join(before, "session_id", "left").select(
        "session_id", F.size(kept).alias("event_count"), (F.col("total_events") + F.coalesce("_total", F.lit(0))).alias("total_events"),
        kept.alias("recent_seqs"), "last_base", "last_event_time")


def current_risk(scored: DataFrame) -> DataFrame:
    """Per user: the score of their latest session action across sessions.

    It overwrites rather than accumulates; ``max_by`` aggregates partially
    before the shuffle, so a hot user costs one row per map task.
    """
    return scored.groupBy("user_id").agg(
        F.max_by("score", "seq").alias("current_risk_score"),
        F.max("seq").alias("last_seq"),
        F.max_by("timestamp_unix", "seq").alias("last_event_time"),
    )
