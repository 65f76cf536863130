"""Attacks on accounts: campaigns, throttled replays and transfers out of the ordinary."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.config import STANDARD_POLICY
from riskgate.operators import logins as ops
from riskgate.operators import ratelimit
from riskgate.operators.components import linked_groups
from riskgate.operators.ordered import arrival_in_time_order, block_shift, running_sums
from riskgate.plans import models
from riskgate.plans.cleaned import cleaned
from riskgate.plans.io import job_dir, publish
from riskgate.plans.ledger import Ledger
from riskgate.plans.logins import MODEL_V2, valid_login_table
from riskgate.plans.next_month import continuous_decisions
from riskgate.plans.sessions import valid_session_table

# A login attempt every 4096 seconds in the long run, three at once.
LOGIN_CAPACITY = 3.0
LOGIN_REFILL_PER_SECOND = 1 / 4096


def campaigns(attacks: DataFrame, keep) -> DataFrame:
    """Per attacked user the campaign it belongs to, from ``seq, user_id, device_hash, ip_hash``.

    Users are in one campaign when attacks on them share a device or an address, directly or
    through other users.  ``keep(df)`` writes a table and reads it back.  A device or an address
    that attacks many users links each of them to the smallest, not to each other."""
    sources = F.inline(F.array(
        F.struct(F.lit("device").alias("source"), F.col("device_hash").alias("source_hash")),
        F.struct(F.lit("ip").alias("source"), F.col("ip_hash").alias("source_hash"))))
    tried = keep(attacks.select("user_id", sources).distinct())
    lowest = tried.groupBy("source", "source_hash").agg(F.min("user_id").alias("lowest"))
    links = tried.join(lowest, ["source", "source_hash"]).select(F.col("user_id").alias("a"), F.col("lowest").alias("b"))
    groups = linked_groups(links, keep).select(F.col("node").alias("user_id"), F.col("group").alias("campaign_id"))
    # A source attacks in one campaign only, that of its smallest user.
    used = lowest.join(groups, F.col("lowest") == F.col("user_id")).groupBy("campaign_id").agg(
        F.count_if(F.col("source") == "device").alias("campaign_devices"), F.count_if(F.col("source") == "ip").alias("campaign_addresses"))
    users = attacks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attacks"), F.min("seq").alias("first"), F.max("seq").alias("last")).join(groups, "user_id")
    whole = users.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("campaign_users"), F.sum("attacks").alias("campaign_attacks"),
        F.min("first").alias("first_seq"), F.max("last").alias("last_seq"))
    return users.join(whole.join(used, "campaign_id"), "campaign_id").select(
        "user_id", "attacks", "campaign_id", "campaign_users", "campaign_devices", "campaign_addresses", "campaign_attacks",
        "first_seq", "last_seq")


def attack_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Accounts hit by next month's blocked logins, grouped into campaigns that share devices
    and addresses."""
    change = Ledger(spark, job_dir(spark, "attack_campaigns", root)).change()
    number = count()
    keep = lambda df: change.hold(f"step-{next(number)}", df)
    later = cleaned(spark, root, "next_logins")[0]
    blocked = continuous_decisions(spark, root, later).where(F.col("continuous_decision") == "BLOCK")
    attacks = keep(later.join(blocked, "seq").select("seq", "user_id", "device_hash", "ip_hash"))
    found = change.set("campaigns", campaigns(attacks, keep))
    change.commit()
    return found


def throttled_login_run(spark: SparkSession, root: str) -> DataFrame:
    """The month's logins replayed by their clocks behind a throttle for each account.

    A refused login is not scored and leaves no trace in the account's history; the others are
    scored with the March 10 model from the admitted logins before them."""
    logins = valid_login_table(spark, root)
    change = Ledger(spark, job_dir(spark, "throttled_login_run", root)).change()
    replay = change.hold("replay", arrival_in_time_order(logins, "timestamp_unix", block_shift(logins)))
    requests = replay.select(F.col("replay_seq").alias("seq"), F.col("user_id").alias("bucket_key"), "timestamp_unix")
    verdicts = ratelimit.admit(requests, LOGIN_CAPACITY, LOGIN_REFILL_PER_SECOND).select(
        F.col("seq").alias("replay_seq"), F.col("allowed").alias("admitted"), "tokens")
    judged = change.hold("judged", replay.join(verdicts, "replay_seq"))
    admitted = judged.where("admitted").drop("seq").withColumnRenamed("replay_seq", "seq").select(*logins.columns)
    scored = ops.score_logins(
        admitted, STANDARD_POLICY, forests=models.load_valid_forests(spark, root, [MODEL_V2]), model_path=F.lit(MODEL_V2))
    scores = scored.select(F.col("seq").alias("replay_seq"), *[c for c in ops.DECISION_COLUMNS if c not in ("seq", "user_id")])
    rows = judged.select("replay_seq", "seq", "user_id", "admitted", "tokens").join(scores, "replay_seq", "left").drop("replay_seq")
    found = change.set("login_decisions", rows)
    change.commit()
    return found


def session_transfer_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per session, how far its transferred bytes lie above the user's earlier sessions, in
    standard deviations.  Sessions are in order of their first action."""
    events, shift = valid_session_table(spark, root)
    sessions = events.groupBy("session_id", "user_id").agg(F.min("seq").alias("first_seq"), F.sum("bytes_transferred").alias("bytes"))
    size = F.col("bytes").cast("decimal(38,0)")
    upto = running_sums(sessions, ["user_id"], ["first_seq"], F.shiftright("first_seq", shift),
                        {"_n": F.lit(1).cast("long"), "_s1": size, "_s2": size * size})
    # Whole numbers, so that equal sessions have a variance of exactly 0.
    n, s1, s2 = F.col("_n") - 1, F.col("_s1") - size, F.col("_s2") - size * size
    spread = (n.cast("decimal(38,0)") * s2 - s1 * s1).cast("double")
    some = n > 0
    found = upto.select(
        "session_id", "user_id", "first_seq", "bytes", n.alias("earlier_sessions"),
        F.when(some, s1.cast("double") / n).alias("bytes_per_session_mean"),
        F.when(some, spread / n / n).alias("bytes_per_session_variance"))
    above = F.col("bytes") - F.col("bytes_per_session_mean")
    deviations = F.when(F.col("bytes_per_session_variance") > 0, above / F.sqrt("bytes_per_session_variance"))
    return publish(spark, "session_transfer_baseline", root, sessions=found.withColumn("deviations", deviations))["sessions"]
