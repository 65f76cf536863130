"""Scoring rules as float32 Column expressions.

All score arithmetic stays in float32, in the order written, because real rows
land exactly on decision boundaries (a rule score of 0.5 blends to exactly
0.3F).  Every literal is cast to float; ``/`` returns double in Spark, so each
quotient is cast back (double-then-float division of float operands is the
correctly rounded float32 quotient).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def f32(x: float) -> Column:
    return F.lit(x).cast("float")


def clamp01(c: Column) -> Column:
    return F.least(F.greatest(c, f32(0.0)), f32(1.0))


def time_of_day_risk(hour: Column) -> Column:
    """Hour-of-day risk: 9-18 -> 0, 19-22 -> 0.3, 23 and 0-5 -> 1, 6-8 -> 0.5."""
    return (
        F.when(hour.between(9, 18), f32(0.0))
        .when(hour.between(19, 22), f32(0.3))
        .when((hour >= 22) | (hour < 6), f32(1.0))
        .otherwise(f32(0.5))
    )


def failed_attempts_risk(failed: Column) -> Column:
    """0 -> 0, 1-2 -> 0.3, 3-4 -> 0.7, 5 or more -> 1."""
    return (
        F.when(failed >= 5, f32(1.0))
        .when(failed >= 3, f32(0.7))
        .when(failed >= 1, f32(0.3))
        .otherwise(f32(0.0))
    )


# Base risk of a session action by event-type code; any other code scores 0.1.
EVENT_TYPE_RISK = {
    0: 0.1,  # LOGIN
    1: 0.0,  # API_CALL
    2: 0.2,  # FILE_DOWNLOAD
    3: 0.3,  # PASSWORD_CHANGE
    4: 0.4,  # ADMIN_ACTION
    5: 0.5,  # DATA_EXPORT
    6: 0.6,  # FAILED_AUTH
}
UNKNOWN_EVENT_RISK = 0.1


def event_type_risk(code: Column) -> Column:
    expr = None
    for k, v in EVENT_TYPE_RISK.items():
        expr = F.when(code == k, f32(v)) if expr is None else expr.when(code == k, f32(v))
    return expr.otherwise(f32(UNKNOWN_EVENT_RISK))


def login_rule_score(tod: Column, fail: Column, known_device: Column, known_location: Column) -> Column:
    """clamp01(tod*0.25 + fail*0.30 + new_device*0.25 + new_location(0.5)*0.20), left to right."""
    dev = F.when(known_device, f32(0.0)).otherwise(f32(1.0))
    loc = F.when(known_location, f32(0.0)).otherwise(f32(0.5))
    total = tod * f32(0.25) + fail * f32(0.30) + dev * f32(0.25) + loc * f32(0.20)
    return clamp01(total)


def login_score_blend(rule_score: Column, ml_score: Column) -> Column:
    """clamp01(rule*0.6 + ml*0.4); with no model ml is 0 and weights are not rescaled."""
    return clamp01(rule_score * f32(0.6) + F.coalesce(ml_score, f32(0.0)) * f32(0.4))


def session_velocity(base: Column, prev_base: Column, prev_time: Column, time: Column) -> Column:
    """clamp01((base - prev_base) / elapsed); 0 without a previous event, after a
    previous time of 0, or when elapsed <= 0."""
    elapsed = time - prev_time
    rate = ((base - prev_base) / elapsed.cast("float")).cast("float")
    return (
        F.when(prev_time.isNull() | (prev_time == 0) | (elapsed <= 0), f32(0.0))
        .otherwise(clamp01(rate))
    )


def session_score(base: Column, velocity: Column) -> Column:
    return clamp01(base + velocity * f32(0.3))


def access_decision(score: Column, mfa: float, block: float) -> Column:
    return (
        F.when(score < f32(mfa), F.lit("ALLOW"))
        .when(score < f32(block), F.lit("MFA_REQUIRED"))
        .otherwise(F.lit("BLOCK"))
    )


def risk_level(score: Column) -> Column:
    """Fixed bands, independent of the decision thresholds."""
    return (
        F.when(score < f32(0.3), F.lit("LOW"))
        .when(score < f32(0.6), F.lit("MEDIUM"))
        .when(score < f32(0.8), F.lit("HIGH"))
        .otherwise(F.lit("CRITICAL"))
    )
