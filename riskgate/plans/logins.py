"""Login jobs: conform, score (rules, model, reloads, snapshot, other zones),
and the per-login and per-user views built on the same history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.config import STANDARD_POLICY, ScoringPolicy
from riskgate.functions import rules
from riskgate.functions.clock import utc_day, utc_hour
from riskgate.functions.hashing import filter_bit, filter_positions
from riskgate.operators import forest as forest_ops
from riskgate.operators import logins as ops
from riskgate.operators import profiles as prof
from riskgate.operators.history import with_history
from riskgate.operators.ordered import block_shift, earlier_occurrence
from riskgate.plans import models
from riskgate.plans.cleaned import cleaned
from riskgate.plans.io import publish
from riskgate.sources import conform
from riskgate.sources import forest_files as ff
from riskgate.sources.tables import read_table

# Models named by the monthly reports.
MODEL_V1 = "models/iforest_v1_2024-02-20.bin"
MODEL_V2 = "models/iforest_v2_2024-03-10.bin"
MODEL_V3 = "models/iforest_v3_2024-03-19.bin"


def valid_login_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid logins from the cleaned table that all jobs share."""
    return cleaned(spark, root, "login_attempts")[0]


def restored_profiles(spark: SparkSession, root: str) -> DataFrame:
    return prof.restore_profiles(read_table(spark, root, "profile_snapshots"))


# ---------------------------------------------------------------- conform


def login_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct login delivery with its quarantine reason (null when valid),
    written as a table of valid logins and a quarantine table."""
    return conform.with_reasons(*cleaned(spark, root, "login_attempts"))


# ---------------------------------------------------------------- decisions


def score(
    spark: SparkSession,
    root: str,
    policy: ScoringPolicy = STANDARD_POLICY,
    model: str | None = None,
    with_reloads: bool = False,
    from_snapshot: bool = False,
) -> DataFrame:
    """Scored valid logins under one model, the reload log, or rules only."""
    logins = valid_login_table(spark, root)
    prior = restored_profiles(spark, root) if from_snapshot else None
    forests, path = None, None
    if with_reloads:
        successes = models.successful_reloads(
            read_table(spark, root, "model_reloads"), ff.model_catalog(read_table(spark, root, "forest_files"))
        )
        used = models.used_models(successes)
        forests = models.load_valid_forests(spark, root, used) if used else {}
        path = models.follow_reloads(successes)
    elif model is not None:
        forests = models.load_valid_forests(spark, root, [model])
        path = F.lit(model)
    return ops.score_logins(logins, policy, forests=forests, model_path=path, prior=prior)


def login_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Rules-and-history decision for every valid login (no model)."""
    decisions = score(spark, root).select(*ops.DECISION_COLUMNS)
    return publish(spark, "login_decisions", root, login_decisions=decisions)["login_decisions"]


def login_decisions_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Decisions with the isolation forest of March 10 blended in."""
    scored = score(spark, root, model=MODEL_V2)
    return publish(spark, "login_decisions_with_model", root, login_decisions=scored.select(*ops.DECISION_COLUMNS))["login_decisions"]


def login_decisions_with_reloads(spark: SparkSession, root: str) -> DataFrame:
    """Decisions with the model active at each login's arrival per the reload log."""
    scored = score(spark, root, with_reloads=True).select(
        "seq", "user_id", "model_path", "rule_score", "ml_score", "score", "decision", "risk_level")
    return publish(spark, "login_decisions_with_reloads", root, login_decisions=scored)["login_decisions"]


def login_decisions_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Decisions starting from restored profiles, with the February model; snapshots that
    cannot be restored are written to a quarantine table."""
    scored = score(spark, root, model=MODEL_V1, from_snapshot=True)
    return publish(
        spark, "login_decisions_from_snapshot", root, login_decisions=scored.select(*ops.DECISION_COLUMNS),
        snapshot_quarantine=prof.quarantined_snapshots(read_table(spark, root, "profile_snapshots")))["login_decisions"]


def login_decisions_in_zone(spark: SparkSession, root: str, zone: str = "Europe/Berlin") -> DataFrame:
    """Rules-and-history decisions with the login hour on another zone's wall clock."""
    return score(spark, root, replace(STANDARD_POLICY, timezone=zone)).select(
        "seq", "user_id", "hour", "rule_score", "score", "decision", "risk_level")


# ---------------------------------------------------------------- history views


def known_device_location(spark: SparkSession, root: str) -> DataFrame:
    """Per valid login: device and location already known to the user's filter."""
    logins = valid_login_table(spark, root)
    return with_history(logins, utc_hour(F.col("timestamp_unix"))).select(
        "seq", "user_id", "known_device", "known_location", (F.col("login_count") == 1).alias("first_login"))


def running_login_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per valid login: count, mean hour and m2 of the user's logins up to it."""
    logins = valid_login_table(spark, root)
    p = with_history(logins, utc_hour(F.col("timestamp_unix")))
    return p.select("seq", "user_id", "login_count", "login_hour_mean", "login_hour_m2")


def login_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per valid login: the six float32 model inputs."""
    logins = valid_login_table(spark, root)
    p = with_history(logins, utc_hour(F.col("timestamp_unix")))
    return p.select("seq", "user_id", F.array(*ops.features_of(p)).alias("features"))


def _with_features(spark: SparkSession, root: str) -> DataFrame:
    logins = valid_login_table(spark, root)
    return with_history(logins, utc_hour(F.col("timestamp_unix")))


def login_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score of every valid login under every valid model."""
    forests = models.load_valid_forests(spark, root)
    p = _with_features(spark, root)
    feats = ops.features_of(p)
    paths = sorted(forests)
    # One output row per (login, model): unpivot the model names, then score
    # each row with the model it names -- no cross join.
    rows = p.select("seq", *[c.alias(f"f{i}") for i, c in enumerate(feats)], F.explode(
        F.array(*[F.lit(x) for x in paths])).alias("path"))
    mean, ml = forest_ops.score_with_model(forests, F.col("path"), [F.col(f"f{i}") for i in range(6)])
    return rows.select("path", "seq", mean.alias("mean_path"), ml.alias("ml_score"))


def login_leaf_paths(spark: SparkSession, root: str, model: str = MODEL_V1) -> DataFrame:
    """Per valid login and tree of one model: the leaf reached, its depth and path length."""
    forest = models.load_valid_forests(spark, root, [model])[model]
    p = _with_features(spark, root)
    names = [f"f{i}" for i in range(6)]
    feats = p.select("seq", *[c.alias(n) for c, n in zip(ops.features_of(p), names)])
    return forest_ops.leaf_rows(forest, feats, names)


def model_decision_diff(spark: SparkSession, root: str, model_a: str = MODEL_V1, model_b: str = MODEL_V3) -> DataFrame:
    """How many logins get each (decision under model a, decision under model b) pair."""
    logins = valid_login_table(spark, root)
    forests = models.load_valid_forests(spark, root, [model_a, model_b])
    hist = ops.with_rule_score(with_history(logins, utc_hour(F.col("timestamp_unix"))), STANDARD_POLICY)
    feats = ops.features_of(hist)
    out = hist
    for tag, path in (("a", model_a), ("b", model_b)):
        _, ml = forest_ops.score_with_model({path: forests[path]}, F.lit(path), feats)
        s = rules.login_score_blend(F.col("rule_score"), ml)
        out = out.withColumn(
            f"decision_{tag}",
            rules.access_decision(s, STANDARD_POLICY.mfa_threshold, STANDARD_POLICY.block_threshold),
        )
    return out.groupBy("decision_a", "decision_b").agg(F.count(F.lit(1)).alias("logins"))


def ml_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly scores per valid model in twenty equal bins."""
    s = login_anomaly_scores(spark, root)
    b = F.least(F.floor(F.col("ml_score") * rules.f32(20.0)), F.lit(19)).cast("int")
    return s.groupBy("path", b.alias("bin")).agg(F.count(F.lit(1)).alias("logins"))


def _quantile_rows(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    pct = F.percentile_approx(F.col(value), qs, 10_000)
    agg = df.groupBy(*keys).agg(pct.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return agg.select(*keys, F.inline(pairs)).select(*keys, F.col("q").cast("double").alias("q"), F.col("v").alias(value))


def anomaly_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile anomaly score per valid model."""
    return _quantile_rows(login_anomaly_scores(spark, root), ["path"], "ml_score", [0.5, 0.9, 0.99])


def login_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of login scores under the March 10 model."""
    s = score(spark, root, model=MODEL_V2).withColumn("_all", F.lit(0))
    return _quantile_rows(s, ["_all"], "score", [0.5, 0.9, 0.99, 0.999]).drop("_all")


def device_novelty_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per user: new devices, new locations, and devices the filter wrongly called known."""
    logins = valid_login_table(spark, root)
    flagged = with_history(logins, utc_hour(F.col("timestamp_unix")))
    values = F.array(
        F.struct(F.lit(0).alias("slot"), F.col("device_hash").alias("hv")),
        F.struct(F.lit(1).alias("slot"), F.col("geo_hash").alias("hv")),
    )
    ex = logins.select("seq", "user_id", F.inline(values))
    exact = earlier_occurrence(ex, "user_id", "hv", "seq", block_shift(logins)).filter(F.col("slot") == 0)
    j = flagged.join(exact.select("seq", F.col("seen_before").alias("device_seen")), "seq")
    return j.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(~F.col("known_device")).alias("new_devices"),
        F.count_if(~F.col("known_location")).alias("new_locations"),
        F.count_if(F.col("known_device") & ~F.col("device_seen")).alias("false_known"),
    )


def new_device_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: logins, new devices, new locations and failed attempts."""
    logins = valid_login_table(spark, root)
    flagged = with_history(logins, utc_hour(F.col("timestamp_unix")))
    return flagged.groupBy("user_id", utc_day(F.col("timestamp_unix")).alias("day")).agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(~F.col("known_device")).alias("new_devices"),
        F.count_if(~F.col("known_location")).alias("new_locations"),
        F.sum(F.col("failed_attempts").cast("long")).alias("failed_attempts"),
    )


# ---------------------------------------------------------------- profiles


def login_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: login count, mean UTC hour and undivided m2 over all valid logins."""
    logins = valid_login_table(spark, root)
    return prof.hour_moments(logins, utc_hour(F.col("timestamp_unix")))


def bloom_build(spark: SparkSession, root: str) -> DataFrame:
    """Per user: the 2,048-bit filter of all device and geo hashes, and its bit count."""
    logins = valid_login_table(spark, root)
    return prof.login_filters(logins)


def bloom_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per user: filter fill and the chance a random new hash looks known."""
    logins = valid_login_table(spark, root)
    filters = prof.login_filters(logins)
    hashes = logins.select("user_id", F.explode(F.array("device_hash", "geo_hash")).alias("hv"))
    distinct = hashes.groupBy("user_id").agg(F.count_distinct("hv").alias("distinct_hashes"))
    fill = F.col("bits_set").cast("double") / F.lit(2048.0)
    return filters.join(distinct, "user_id").select(
        "user_id", "bits_set", "distinct_hashes", fill.alias("fill"), F.pow(fill, F.lit(3.0)).alias("collision_chance")
    )


def profile_snapshot_restore(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the last valid snapshot in restore order; unusable snapshots are
    written to a quarantine table."""
    snapshots = read_table(spark, root, "profile_snapshots")
    return publish(spark, "profile_snapshot_restore", root, snapshot_quarantine=prof.quarantined_snapshots(snapshots),
                   profiles=prof.restore_profiles(snapshots))["profiles"]


def profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each valid login with its user's restored profile, or zeros."""
    logins = valid_login_table(spark, root)
    dim = restored_profiles(spark, root).select(
        "user_id", "login_count", "login_hour_mean", "login_hour_m2", "current_risk_score", F.lit(True).alias("_has")
    )
    j = logins.select("seq", "user_id").join(dim, "user_id", "left")
    return j.select(
        "seq",
        "user_id",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_profile"),
        F.coalesce(F.col("login_count"), F.lit(0).cast("long")).alias("login_count"),
        F.coalesce(F.col("login_hour_mean"), F.lit(0.0)).alias("login_hour_mean"),
        F.coalesce(F.col("login_hour_m2"), F.lit(0.0)).alias("login_hour_m2"),
        F.coalesce(F.col("current_risk_score"), F.lit(0.0).cast("float")).alias("current_risk_score"),
    )


def bloom_probe(spark: SparkSession, root: str) -> DataFrame:
    """Each valid login's device and geo tested against the restored filter only."""
    logins = valid_login_table(spark, root)
    dim = restored_profiles(spark, root).select("user_id", "bloom_filter")
    j = logins.select("seq", "user_id", "device_hash", "geo_hash").join(dim, "user_id", "left")

    def in_filter(h):
        bits = [filter_bit(F.col("bloom_filter"), p) for p in filter_positions(h)]
        return F.coalesce(bits[0] & bits[1] & bits[2], F.lit(False))

    return j.select(
        "seq",
        "user_id",
        in_filter(F.col("device_hash")).alias("device_in_snapshot"),
        in_filter(F.col("geo_hash")).alias("geo_in_snapshot"),
    )


def incremental_profile_merge(spark: SparkSession, root: str) -> DataFrame:
    """Restored profiles merged with this month's logins: counts, moments, filters."""
    logins = valid_login_table(spark, root)
    prior = restored_profiles(spark, root)
    new_moments = prof.hour_moments(logins, utc_hour(F.col("timestamp_unix")))
    moments = prof.merge_moments(prior, new_moments)
    filters = prof.merge_filters(prior, prof.login_filters(logins))
    return moments.join(filters, "user_id").select(
        "user_id", "login_count", "login_hour_mean", "login_hour_m2", "bloom_filter"
    )
