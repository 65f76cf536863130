"""Profile jobs: current risk with decay, the month-end profile table and
snapshot, and the riskiest users."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.config import DEFAULT_BLOCK_ROWS, MONTH_END_UNIX, STANDARD_POLICY
from riskgate.functions.clock import utc_day, utc_hour
from riskgate.functions.hashing import empty_filter
from riskgate.operators import profiles as prof
from riskgate.operators.history import profiles_before
from riskgate.operators.ordered import previous_row
from riskgate.operators.sessions import current_risk as current_risk_of
from riskgate.operators.sessions import score_sessions
from riskgate.plans import sessions
from riskgate.plans.logins import valid_login_table
from riskgate.plans.io import job_dir, publish
from riskgate.plans.ledger import Ledger
from riskgate.sources.conform import EVENT_TYPE_CODES
from riskgate.sources.tables import read_table

PROFILE_COLUMNS = [
    "user_id", "login_hour_mean", "login_hour_m2", "login_count", "bytes_per_session_mean",
    "bytes_per_session_variance", "current_risk_score", "last_seen_unix", "bloom_filter",
]


def risk_decay_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each user's current risk decayed once per recorded tick after their last action."""
    return _decayed_by_ticks(spark, root).drop("last_event_time")


def _decayed_by_ticks(spark: SparkSession, root: str) -> DataFrame:
    cur = sessions.current_risk(spark, root)
    lookup = prof.ticks_by_hour(read_table(spark, root, "decay_ticks"))
    t = prof.ticks_after(cur, "last_event_time", lookup)
    return t.select(
        "user_id",
        "current_risk_score",
        "ticks",
        prof.decayed(F.col("current_risk_score"), F.col("ticks"), STANDARD_POLICY.decay_rate).alias("decayed_risk"),
        "last_event_time",
    )


def user_daily_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: the highest session score, and what is left of the
    day's last one at midnight after decay by the recorded ticks."""
    scored = sessions.scored_sessions(spark, root)
    last = F.max_by(F.struct("score", "timestamp_unix"), "seq").alias("last")
    days = scored.groupBy("user_id", utc_day(F.col("timestamp_unix")).alias("day")).agg(F.max("score").alias("max_score"), last)
    days = days.select(
        "user_id", "day", "max_score", F.col("last.score").alias("last_score"), F.col("last.timestamp_unix").alias("at"),
        (F.unix_date(F.date_add("day", 1)).cast("long") * 86400 - 1).alias("day_end"))
    ticks = prof.ticks_by_hour(read_table(spark, root, "decay_ticks"))
    later = prof.ticks_after(days, "at", ticks).withColumnRenamed("ticks", "ticks_from_event")
    counted = prof.ticks_after(later, "day_end", ticks).withColumn("ticks", F.col("ticks_from_event") - F.col("ticks"))
    left = prof.decayed(F.col("last_score"), F.col("ticks"), STANDARD_POLICY.decay_rate)
    return counted.select("user_id", "day", "max_score", "last_score", "ticks", left.alias("end_of_day_risk"))


def risk_decay_interval(spark: SparkSession, root: str, as_of: int = MONTH_END_UNIX) -> DataFrame:
    """Each user's current risk decayed as of ``as_of``, one tick per hour boundary."""
    cur = sessions.current_risk(spark, root)
    ticks = prof.interval_ticks(F.col("last_event_time"), as_of, STANDARD_POLICY.tick_interval_sec)
    return cur.select(
        "user_id",
        "current_risk_score",
        ticks.alias("ticks"),
        prof.decayed(F.col("current_risk_score"), ticks, STANDARD_POLICY.decay_rate).alias("decayed_risk"),
    )


def user_risk_leaderboard(spark: SparkSession, root: str, top: int = 50) -> DataFrame:
    """The ``top`` users by decayed current risk (ties by user id).

    ``row_number <= top`` over a global order plans as a top-k (each task keeps
    ``top`` rows before the final merge), not a full sort of all users.
    """
    d = _decayed_by_ticks(spark, root)
    ranked = d.orderBy(F.col("decayed_risk").desc(), F.col("user_id")).limit(top)
    w = Window.orderBy(F.col("decayed_risk").desc(), F.col("user_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "decayed_risk", "last_event_time"
    )


def _login_side(logins: DataFrame, prior: DataFrame | None) -> DataFrame:
    moments = prof.hour_moments(logins, utc_hour(F.col("timestamp_unix")))
    filters = prof.login_filters(logins).select("user_id", "bloom_filter")
    if prior is None:
        return moments.join(filters, "user_id")
    merged = prof.merge_moments(prior, moments)
    return merged.join(prof.merge_filters(prior, filters), "user_id")


def user_profile_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Per-user profile table after the month's logins and session actions, decayed."""
    logins = valid_login_table(spark, root)
    login_side = _login_side(logins, None)
    risk = risk_decay_ticks(spark, root).select("user_id", F.col("decayed_risk").alias("current_risk_score"))
    j = login_side.join(risk, "user_id", "full")
    zero = F.lit(0.0)
    profiles = j.select(
        "user_id",
        F.coalesce("login_hour_mean", zero).alias("login_hour_mean"),
        F.coalesce("login_hour_m2", zero).alias("login_hour_m2"),
        F.coalesce("login_count", F.lit(0).cast("long")).alias("login_count"),
        zero.alias("bytes_per_session_mean"),
        zero.alias("bytes_per_session_variance"),
        F.coalesce("current_risk_score", F.lit(0.0).cast("float")).alias("current_risk_score"),
        F.lit(0).cast("long").alias("last_seen_unix"),
        F.coalesce("bloom_filter", empty_filter()).alias("bloom_filter"),
    )
    return publish(spark, "user_profile_rebuild", root, user_profiles=profiles)["user_profiles"]


def snapshot_export(
    prior: DataFrame,
    logins: DataFrame,
    scored_sessions: DataFrame,
    tick_lookup: DataFrame,
    as_of: int,
    decay_rate: float,
    users: DataFrame | None = None,
    hold: Callable[[DataFrame], DataFrame] = lambda risk: risk,
) -> DataFrame:
    """The profile snapshot after this period: restored profiles merged with
    the period's logins, current risk from the latest session action (or the
    restored risk) decayed by the ticks since, and ``as_of_unix`` stamped.

    With ``users`` (a ``user_id`` column) only those users are exported, and a
    requested user with no history gets an all-zero profile.

    The current risk, a row for each user, is read twice.  ``hold`` may write it and read
    it back, so that ``scored_sessions`` is worked out once.
    """
    login_side = _login_side(logins, prior)
    cur = hold(current_risk_of(scored_sessions))
    fresh = prof.ticks_after(cur, "last_event_time", tick_lookup).select(
        "user_id", prof.decayed(F.col("current_risk_score"), F.col("ticks"), decay_rate).alias("_fresh")
    )
    restored = prof.ticks_after(prior, "as_of_unix", tick_lookup).select(
        "user_id",
        prof.decayed(F.col("current_risk_score"), F.col("ticks"), decay_rate).alias("_restored"),
        "bytes_per_session_mean",
        "bytes_per_session_variance",
        "last_seen_unix",
    )
    j = login_side.join(fresh, "user_id", "full").join(restored, "user_id", "full")
    if users is not None:
        j = users.select("user_id").distinct().join(j, "user_id", "left")
    zero = F.lit(0.0)
    return j.select(
        "user_id",
        F.coalesce("login_hour_mean", zero).alias("login_hour_mean"),
        F.coalesce("login_hour_m2", zero).alias("login_hour_m2"),
        F.coalesce("login_count", F.lit(0).cast("long")).alias("login_count"),
        F.coalesce("bytes_per_session_mean", zero).alias("bytes_per_session_mean"),
        F.coalesce("bytes_per_session_variance", zero).alias("bytes_per_session_variance"),
        F.coalesce("_fresh", "_restored", F.lit(0.0).cast("float")).alias("current_risk_score"),
        F.coalesce("last_seen_unix", F.lit(0).cast("long")).alias("last_seen_unix"),
        F.lit(as_of).cast("long").alias("as_of_unix"),
        F.coalesce("bloom_filter", empty_filter()).alias("bloom_filter"),
    )


def profile_snapshot_export(spark: SparkSession, root: str, as_of: int = MONTH_END_UNIX) -> DataFrame:
    """End-of-month snapshot: restored profiles updated with the month's history."""
    change = Ledger(spark, job_dir(spark, "profile_snapshot_export", root)).change()
    snapshot = change.set("profile_snapshot", snapshot_export(
        prof.restore_profiles(read_table(spark, root, "profile_snapshots")),
        valid_login_table(spark, root),
        sessions.scored_sessions(spark, root),
        prof.ticks_by_hour(read_table(spark, root, "decay_ticks")),
        as_of,
        STANDARD_POLICY.decay_rate,
        hold=lambda risk: change.hold("current_risk", risk),
    ))
    change.commit()
    return snapshot


def profiles_at(events: DataFrame, logins: DataFrame, prior: DataFrame, tick_lookup: DataFrame, decay_rate: float,
                chunk_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The whole profile of each event's user just before it.

    ``events`` are session actions with ``prev_score`` and ``prev_timestamp_unix`` of the
    user's action before.  Restored profiles (``prior``) hold from the start.  Risk is that
    of the action before, or else the restored one, decayed by the ticks up to the event.
    """
    before = profiles_before(events, logins, utc_hour(F.col("timestamp_unix")), chunk_rows, prior)
    restored = prior.select(
        "user_id", F.col("login_count").alias("_n"), F.col("login_hour_mean").alias("_mean"), F.col("login_hour_m2").alias("_m2"),
        F.col("current_risk_score").alias("_risk"), "as_of_unix")
    since = F.coalesce("prev_timestamp_unix", "as_of_unix")
    known = events.join(restored, "user_id", "left").withColumn("_since", since)
    known = prof.ticks_after(known, "_since", tick_lookup).withColumnRenamed("ticks", "_from")
    known = prof.ticks_after(known, "timestamp_unix", tick_lookup)
    ticks = F.greatest(F.col("_from") - F.col("ticks"), F.lit(0))
    risk = known.select("seq", "_n", "_mean", "_m2", prof.decayed(F.coalesce("prev_score", "_risk"), ticks, decay_rate).alias("_left"))
    count, mean, m2 = prof.merged_moments(*map(F.col, ("_n", "_mean", "_m2", "login_count", "login_hour_mean", "login_hour_m2")))
    return before.join(risk, "seq").select(
        "seq", "user_id", count.alias("login_count"), mean.alias("login_hour_mean"), m2.alias("login_hour_m2"), "bloom_filter",
        F.coalesce("_left", F.lit(0.0).cast("float")).alias("current_risk_score"))


def profile_at_password_change(spark: SparkSession, root: str) -> DataFrame:
    """For every password change, the account's profile just before it: a long history and
    known devices speak for the owner, an empty or risky profile for a takeover."""
    events, shift = sessions.valid_session_table(spark, root)
    scored = score_sessions(events, STANDARD_POLICY, shift).select("seq", "user_id", "event_type", "timestamp_unix", "score")
    acted = previous_row(scored, "user_id", "seq", ["score", "timestamp_unix"], shift)
    change = Ledger(spark, job_dir(spark, "profile_at_password_change", root)).change()
    changes = change.hold("changes", acted.where(F.col("event_type") == EVENT_TYPE_CODES["PASSWORD_CHANGE"]))
    prior = change.hold("restored", prof.restore_profiles(read_table(spark, root, "profile_snapshots")))
    ticks = prof.ticks_by_hour(read_table(spark, root, "decay_ticks"))
    found = change.set("profiles", profiles_at(changes, valid_login_table(spark, root), prior, ticks, STANDARD_POLICY.decay_rate))
    change.commit()
    return found
