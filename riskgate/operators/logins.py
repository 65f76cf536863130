"""Login scoring: novelty against the per-user known-device filter, the running
login-hour profile, the six-number feature vector, anomaly score and decision.

Point-in-time semantics: novelty reads the user's history strictly *before*
the login, while the feature count includes the login itself.  Every login
trains the profile, blocked or not, so no score feeds a later score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.config import DEFAULT_BLOCK_ROWS, ScoringPolicy
from riskgate.functions import rules
from riskgate.functions.clock import local_hour
from riskgate.functions.hashing import unsigned_mod
from riskgate.operators import forest as forest_ops
from riskgate.operators.history import with_history

DECISION_COLUMNS = [
    "seq", "user_id", "known_device", "known_location", "rule_score", "ml_score", "score", "decision", "risk_level",
]


def feature_columns(hour: Column, failed: Column, device: Column, geo: Column, ip: Column, count: Column) -> list[Column]:
    """[h/23, failed/10, (device mod 1000)/1000, (geo mod 1000)/1000,
    (ip mod 1000)/1000, count/100] in float32, unclamped; hashes read unsigned."""

    def ratio(x: Column, d: float) -> Column:
        return (x.cast("float") / rules.f32(d)).cast("float")

    return [
        ratio(hour, 23.0),
        ratio(failed, 10.0),
        ratio(unsigned_mod(device, 1000), 1000.0),
        ratio(unsigned_mod(geo, 1000), 1000.0),
        ratio(unsigned_mod(ip, 1000), 1000.0),
        ratio(count, 100.0),
    ]


def features_of(df: DataFrame) -> list[Column]:
    return feature_columns(
        F.col("hour"), F.col("failed_attempts"), F.col("device_hash"), F.col("geo_hash"), F.col("ip_hash"),
        F.col("login_count"),
    )


def with_rule_score(df: DataFrame, policy: ScoringPolicy) -> DataFrame:
    """Add ``hour`` and ``rule_score`` to rows that carry novelty flags."""
    h = df.withColumn("hour", local_hour(F.col("timestamp_unix"), policy.timezone))
    rule = rules.login_rule_score(
        rules.time_of_day_risk(F.col("hour")),
        rules.failed_attempts_risk(F.col("failed_attempts")),
        F.col("known_device"),
        F.col("known_location"),
    )
    return h.withColumn("rule_score", rule)


ModelChoice = Column | Callable[[DataFrame], DataFrame]


def _name_models(df: DataFrame, choice: ModelChoice) -> DataFrame:
    return df.withColumn("model_path", choice) if isinstance(choice, Column) else choice(df)


def score_history(
    hist: DataFrame,
    policy: ScoringPolicy,
    forests: dict[str, forest_ops.Forest] | None = None,
    model_path: ModelChoice | None = None,
) -> DataFrame:
    """Score logins that carry flags and ``login_count`` (batch or stream).

    ``forests`` maps model paths to compiled models and ``model_path`` names
    the model per row: a column, or a function that adds ``model_path`` to the rows.
    Without a model, ``ml_score`` is 0 and the weights are not rescaled.
    """
    h = with_rule_score(hist, policy)
    if forests and model_path is not None:
        h = _name_models(h, model_path)
        _, ml = forest_ops.score_with_model(forests, F.col("model_path"), features_of(h))
    else:
        h = h.withColumn("model_path", F.lit(None).cast("string"))
        ml = rules.f32(0.0)
    return decide(h, ml, policy)


def decide(df: DataFrame, ml_score: Column, policy: ScoringPolicy) -> DataFrame:
    """Blend rule and anomaly scores and classify."""
    out = df.withColumn("ml_score", F.coalesce(ml_score, rules.f32(0.0)))
    out = out.withColumn("score", rules.login_score_blend(F.col("rule_score"), F.col("ml_score")))
    return out.withColumns(
        {
            "decision": rules.access_decision(F.col("score"), policy.mfa_threshold, policy.block_threshold),
            "risk_level": rules.risk_level(F.col("score")),
        }
    )


def score_logins(
    logins: DataFrame,
    policy: ScoringPolicy,
    chunk_rows: int = DEFAULT_BLOCK_ROWS,
    forests: dict[str, forest_ops.Forest] | None = None,
    model_path: ModelChoice | None = None,
    prior: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Score valid logins from their users' history, which starts from the profiles
    ``prior`` if given; one decision row per login, with the columns ``keep`` of ``logins``."""
    hist = with_history(logins, local_hour(F.col("timestamp_unix"), policy.timezone), chunk_rows, prior, keep)
    return score_history(hist, policy, forests, model_path)
