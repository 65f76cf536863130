"""Monitoring reports over login and session decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.config import DEFAULT_BLOCK_ROWS
from riskgate.functions.clock import utc_day
from riskgate.functions.rules import f32
from riskgate.operators.ordered import earlier_max, with_chunks
from riskgate.plans import logins, sessions
from riskgate.sources.tables import read_table

WHAT_IF_MFA = [0.2, 0.25, 0.3, 0.35]
WHAT_IF_BLOCK = [0.4, 0.45, 0.5, 0.55]


def _both(spark: SparkSession, root: str, with_reloads: bool) -> DataFrame:
    """Login and session decision rows with ``source`` and event time."""
    if with_reloads:
        lg = logins.score(spark, root, with_reloads=True)
    else:
        lg = logins.score(spark, root)
    ss = sessions.scored_sessions(spark, root)
    cols = ["seq", "user_id", "timestamp_unix", "score", "decision", "risk_level"]
    return lg.select(F.lit("login").alias("source"), *cols).unionByName(
        ss.select(F.lit("session").alias("source"), *cols)
    )


def daily_decision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Decisions per UTC day and source (logins under the reload log)."""
    d = _both(spark, root, with_reloads=True)
    return d.groupBy(utc_day(F.col("timestamp_unix")).alias("day"), "source", "decision").agg(
        F.count(F.lit(1)).alias("events")
    )


def risk_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and top score per source and fixed risk level."""
    d = _both(spark, root, with_reloads=True)
    return d.groupBy("source", "risk_level").agg(F.count(F.lit(1)).alias("events"), F.max("score").alias("max_score"))


def threshold_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Allow / MFA / block counts under a grid of thresholds, per source.

    One pass: each grid cell is a conditional count in the same aggregation.
    """
    d = _both(spark, root, with_reloads=False)
    aggs = []
    cells = []
    for mfa in WHAT_IF_MFA:
        for block in WHAT_IF_BLOCK:
            tag = f"{int(mfa * 100)}_{int(block * 100)}"
            s = F.col("score")
            aggs += [
                F.count_if(s < f32(mfa)).alias(f"a_{tag}"),
                F.count_if((s >= f32(mfa)) & (s < f32(block))).alias(f"m_{tag}"),
                F.count_if((s >= f32(mfa)) & (s >= f32(block))).alias(f"b_{tag}"),
            ]
            cells.append(
                F.struct(
                    f32(mfa).alias("mfa"),
                    f32(block).alias("block"),
                    F.col(f"a_{tag}").alias("allow"),
                    F.col(f"m_{tag}").alias("mfa_required"),
                    F.col(f"b_{tag}").alias("blocked"),
                )
            )
    counted = d.groupBy("source").agg(*aggs)
    return counted.select("source", F.inline(F.array(*cells)))


def user_block_leaderboard(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` users by blocked logins (under the reload log), ties by user id."""
    lg = logins.score(spark, root, with_reloads=True)
    per_user = lg.groupBy("user_id").agg(
        F.count_if(F.col("decision") == "BLOCK").alias("blocked"), F.count(F.lit(1)).alias("logins")
    ).filter(F.col("blocked") > 0)
    ranked = per_user.orderBy(F.col("blocked").desc(), F.col("user_id")).limit(top)
    w = Window.orderBy(F.col("blocked").desc(), F.col("user_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "blocked", "logins")


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw event table: rows, distinct seqs and repeated deliveries."""
    parts = []
    for name in ("login_attempts", "session_activity", "api_requests", "signed_messages"):
        t = read_table(spark, root, name).select("seq")
        parts.append(
            t.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq")).select(
                F.lit(name).alias("table_name"), "rows", "distinct_seq"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_seq"))


def user_daily_session_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day of session actions: actions, highest score, MFA and
    block counts and distinct sessions -- a daily triage list for takeovers."""
    s = sessions.scored_sessions(spark, root)
    return s.groupBy("user_id", utc_day(F.col("timestamp_unix")).alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.max("score").alias("max_score"),
        F.count_if(F.col("decision") == "MFA_REQUIRED").alias("mfa"),
        F.count_if(F.col("decision") == "BLOCK").alias("blocks"),
        F.count_distinct("session_id").alias("sessions"),
    )


def rate_limit_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per API key and UTC hour of the client clock: admitted and refused
    requests, to watch scrapers hit their limit."""
    from riskgate.functions.clock import utc_hour_start
    from riskgate.operators import ratelimit
    from riskgate.plans.security import valid_request_table

    requests = valid_request_table(spark, root)
    adm = ratelimit.admit(requests).join(requests.select("seq", "timestamp_unix"), "seq")
    return adm.groupBy("bucket_key", utc_hour_start(F.col("timestamp_unix")).alias("hour_start")).agg(
        F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("refused")
    )


def actions_after_logins(logins: DataFrame, actions: DataFrame, chunk_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per login that was challenged or blocked: what its user did until the next login.

    ``logins`` has seq, user_id and decision; ``actions`` also score and
    bytes_transferred.  Both count arrivals on one clock.
    """
    marks = logins.select("user_id", "seq", F.col("seq").alias("_login"))
    rows = marks.unionByName(actions.select("user_id", "seq", "decision", "score", "bytes_transferred"), allowMissingColumns=True)
    placed = earlier_max(with_chunks(rows, "user_id", chunk_rows), "user_id", F.col("_login"), "_after", ["seq", F.col("_login").isNull()])
    done = placed.where("_login is null and seq > _after").groupBy(F.col("_after").alias("seq")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("decision") != "ALLOW").alias("flagged_actions"),
        F.max("score").alias("max_score"), F.sum("bytes_transferred").alias("bytes"), F.min("seq").alias("first_action_seq"))
    suspicious = logins.where("decision != 'ALLOW'").select("seq", "user_id", "decision")
    return suspicious.join(done, "seq", "left").fillna(0, ["actions", "flagged_actions", "bytes"])


def suspicious_login_followup(spark: SparkSession, root: str) -> DataFrame:
    """For every challenged or blocked login, what the account did until its next
    login, to investigate takeovers."""
    return actions_after_logins(logins.score(spark, root, with_reloads=True), sessions.scored_sessions(spark, root))
