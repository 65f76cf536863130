"""Per-user profiles: snapshot restore, login-hour moments, known-device
filters, merging a restored profile with new history, and risk decay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgate.functions import rules
from riskgate.functions.clock import floor_div_seconds
from riskgate.functions.hashing import FILTER_BYTES, bits_set, filter_from_positions, filter_positions, filter_union

SNAPSHOT_COLUMNS = [
    "user_id", "restore_seq", "login_hour_mean", "login_hour_m2", "login_count", "bytes_per_session_mean",
    "bytes_per_session_variance", "current_risk_score", "last_seen_unix", "as_of_unix", "bloom_filter",
]

def snapshot_reason(df: DataFrame) -> Column:
    """'null_field' when any column is null (NaN is a value), 'bad_filter_length'
    when the filter is not 256 bytes, else null."""
    filled = F.lit(True)
    for c in SNAPSHOT_COLUMNS:
        filled = filled & F.col(c).isNotNull()
    return (
        F.when(~filled, F.lit("null_field"))
        .when(F.octet_length("bloom_filter") != FILTER_BYTES, F.lit("bad_filter_length"))
        .otherwise(F.lit(None).cast("string"))
    )


def restore_profiles(snapshots: DataFrame) -> DataFrame:
    """Per user, the whole valid snapshot with the largest ``restore_seq``
    (it replaces the profile even when its ``as_of_unix`` is older)."""
    valid = snapshots.filter(snapshot_reason(snapshots).isNull())
    latest = F.max_by(F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS if c != "user_id"]), F.col("restore_seq"))
    return valid.groupBy("user_id").agg(latest.alias("_p")).select("user_id", "_p.*").select(*SNAPSHOT_COLUMNS)


def upsert_profiles(profiles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply restored snapshots to an existing profile table: a user with a
    valid snapshot gets the snapshot's whole profile, everyone else keeps
    theirs (no field is merged)."""
    restored = restore_profiles(snapshots)
    cols = [c for c in profiles.columns]
    kept = profiles.join(restored.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(restored.select(*[c for c in cols if c in restored.columns]), allowMissingColumns=True)


def quarantined_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("reason", snapshot_reason(snapshots)).filter(F.col("reason").isNotNull())


def hour_moments(df: DataFrame, hour: Column, key: str = "user_id") -> DataFrame:
    """Per key: login_count, login_hour_mean (linear) and undivided login_hour_m2."""
    h = hour.cast("long")
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("login_count"), F.sum(h).alias("_s1"), F.sum(h * h).alias("_s2")
    )
    n = F.col("login_count")
    numer = n.cast("decimal(38,0)") * F.col("_s2") - F.col("_s1").cast("decimal(38,0)") * F.col("_s1")
    return agg.select(
        key,
        "login_count",
        (F.col("_s1") / n.cast("double")).alias("login_hour_mean"),
        (numer.cast("double") / n.cast("double")).alias("login_hour_m2"),
    )


def login_filters(logins: DataFrame) -> DataFrame:
    """Per user: the 256-byte filter of all device and geo hashes, and its bit count.

    Filters are built partially before the shuffle, so a hot user costs one
    per map task.
    """
    pos = F.explode(F.array(*(filter_positions(F.col("device_hash")) + filter_positions(F.col("geo_hash")))))
    ex = logins.select("user_id", pos.alias("pos"))
    return ex.groupBy("user_id").agg(filter_from_positions(F.col("pos")).alias("bloom_filter")).withColumn(
        "bits_set", bits_set(F.col("bloom_filter"))
    )


def merged_moments(na: Column, ma: Column, qa: Column, nb: Column, mb: Column, qb: Column) -> tuple[Column, Column, Column]:
    """Count, mean and m2 of two histories together; a null count is 0."""
    na, nb, zero = F.coalesce(na, F.lit(0)), F.coalesce(nb, F.lit(0)), F.lit(0.0)
    n = na + nb
    d = mb - ma
    mean = ma + d * nb.cast("double") / n.cast("double")
    m2 = qa + qb + d * d * na.cast("double") * nb.cast("double") / n.cast("double")
    return (
        n,
        F.when(nb == 0, F.coalesce(ma, zero)).when(na == 0, mb).otherwise(mean),
        F.when(nb == 0, F.coalesce(qa, zero)).when(na == 0, qb).otherwise(m2),
    )


def merge_moments(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Chan's merge of (login_count, login_hour_mean, login_hour_m2) per user.

    A side with count 0 (or absent) contributes nothing; splitting history in
    two and merging gives the one-pass result.
    """
    a = prior.select(
        "user_id",
        F.col("login_count").alias("na"),
        F.col("login_hour_mean").alias("ma"),
        F.col("login_hour_m2").alias("qa"),
    )
    b = new.select(
        "user_id",
        F.col("login_count").alias("nb"),
        F.col("login_hour_mean").alias("mb"),
        F.col("login_hour_m2").alias("qb"),
    )
    j = a.join(b, "user_id", "full")
    sides = [F.col(c) for c in ("na", "ma", "qa", "nb", "mb", "qb")]
    count, mean, m2 = merged_moments(*sides)
    return j.select("user_id", count.alias("login_count"), mean.alias("login_hour_mean"), m2.alias("login_hour_m2"))


def merge_filters(*filters: DataFrame) -> DataFrame:
    """Per user: bitwise OR of every (user_id, bloom_filter) input."""
    u = None
    for f in filters:
        part = f.select("user_id", "bloom_filter")
        u = part if u is None else u.unionByName(part)
    return u.groupBy("user_id").agg(filter_union(F.col("bloom_filter")).alias("bloom_filter"))


def decay_factor(rate: float) -> Column:
    """The float32 factor ``1 - rate`` applied per tick."""
    return rules.f32(1.0) - rules.f32(rate)


def decayed(score: Column, ticks: Column, rate: float) -> Column:
    """``score`` multiplied ``ticks`` times by float32(1 - rate), in closed form."""
    return (score.cast("double") * F.pow(decay_factor(rate).cast("double"), ticks.cast("double"))).cast("float")


def interval_ticks(last_time: Column, as_of: int, interval: int) -> Column:
    """One tick per whole interval boundary crossed between ``last_time`` and ``as_of``."""
    return F.greatest(F.lit(0), F.lit(as_of // interval) - floor_div_seconds(last_time, interval)).cast("long")


def ticks_by_hour(ticks: DataFrame, bucket_sec: int = 3600) -> DataFrame:
    """The tick times of each hour that has any: (bucket, times)."""
    hour = floor_div_seconds(F.col("tick_unix"), bucket_sec)
    return ticks.where("tick_unix is not null").groupBy(hour.alias("bucket")).agg(F.collect_list("tick_unix").alias("times"))


def ticks_after(df: DataFrame, time_col: str, by_hour: DataFrame, bucket_sec: int = 3600) -> DataFrame:
    """Add ``ticks``: how many ticks of the log are strictly after ``time_col``.

    Ticks of later hours are a running total over the hours that occur in either
    table, so rows and ticks meet by an equi-join on the hour.
    """
    t = F.col(time_col)
    placed = df.withColumn("_bucket", floor_div_seconds(t, bucket_sec))
    hours = by_hour.select("bucket", "times").unionByName(
        placed.select(F.col("_bucket").alias("bucket")).where("bucket is not null").distinct(), allowMissingColumns=True)
    # One row per distinct hour, however many rows and ticks there are.
    later = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        hours.groupBy(F.col("bucket").alias("_bucket")).agg(F.first("times", ignorenulls=True).alias("times"))
        .withColumn("after", F.coalesce(F.sum(F.coalesce(F.size("times"), F.lit(0))).over(later), F.lit(0)))
    )
    in_hour = F.coalesce(F.size(F.filter("times", lambda x: x > t)), F.lit(0))
    return placed.join(totals, "_bucket", "left").withColumn("ticks", (F.col("after") + in_hour).cast("long")).drop(
        "_bucket", "after", "times")
