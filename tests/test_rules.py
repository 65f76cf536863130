"""Scoring rules: float32 arithmetic, boundaries and unsigned hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riskgate.functions import rules
from riskgate.functions.clock import local_hour, utc_day, utc_hour
from riskgate.functions.hashing import filter_positions, unsigned_mod


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_time_of_day_bands(spark):
    got = one_col(spark, list(range(24)), "h INT", rules.time_of_day_risk)
    want = [1, 1, 1, 1, 1, 1, 0.5, 0.5, 0.5] + [0] * 10 + [0.3] * 4 + [1]
    assert [round(x, 6) for x in got] == [round(np.float32(w), 6) for w in want]


def test_failed_attempts_bands(spark):
    got = one_col(spark, [0, 1, 2, 3, 4, 5, 255], "f INT", rules.failed_attempts_risk)
    assert [round(x, 6) for x in got] == [0.0, 0.3, 0.3, 0.7, 0.7, 1.0, 1.0]


def test_event_type_risk_unknown_codes(spark):
    got = one_col(spark, [0, 1, 2, 3, 4, 5, 6, 7, 12, -1], "t INT", rules.event_type_risk)
    assert [round(x, 6) for x in got] == [0.1, 0.0, 0.2, 0.3, 0.4, 0.5, 0.6, 0.1, 0.1, 0.1]


def test_blend_lands_exactly_on_threshold(spark):
    # rule 0.5 without a model gives exactly 0.3F: MFA (ties escalate) and MEDIUM.
    df = spark.createDataFrame([(0.5,)], "r FLOAT")
    s = df.select(rules.login_score_blend(F.col("r"), F.lit(None).cast("float")).alias("s"))
    out = s.select(
        "s", rules.access_decision(F.col("s"), 0.3, 0.45).alias("d"), rules.risk_level(F.col("s")).alias("l")
    ).first()
    assert np.float32(out["s"]) == np.float32(0.3)
    assert (out["d"], out["l"]) == ("MFA_REQUIRED", "MEDIUM")


def test_score_types_stay_float(spark):
    df = spark.createDataFrame([(1, 2, True, False)], "h INT, f INT, kd BOOLEAN, kl BOOLEAN")
    e = rules.login_rule_score(
        rules.time_of_day_risk(F.col("h")), rules.failed_attempts_risk(F.col("f")), F.col("kd"), F.col("kl")
    )
    assert dict(df.select(e.alias("x")).dtypes)["x"] == "float"


def test_unsigned_hashes(spark):
    # Values from the hand table of unsigned hashes; 2^63 and 2^64-1 arrive negative.
    cases = {
        0: ((0, 0, 0), 0),
        1: ((1, 0, 433), 1),
        123456789: ((1301, 889, 133), 789),
        127651093: ((1301, 889, 133), 93),
        -(1 << 63): ((0, 0, 0), 808),
        -1: ((2047, 2047, 1615), 615),
    }
    df = spark.createDataFrame([(k,) for k in cases], "h BIGINT")
    p = filter_positions(F.col("h"))
    got = df.select("h", *[c.alias(f"p{i}") for i, c in enumerate(p)], unsigned_mod(F.col("h"), 1000).alias("m"))
    for r in got.collect():
        assert ((r.p0, r.p1, r.p2), r.m) == cases[r.h]


def test_clock_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1711846799,), (1711846800,), (0,)], "t BIGINT")
        got = df.select(
            utc_hour(F.col("t")).alias("u"), local_hour(F.col("t"), "Europe/Berlin").alias("b"),
            utc_day(F.col("t")).cast("string").alias("d"),
        ).collect()
        # 2024-03-31 00:59:59 UTC is 01:59 in Berlin; one second later it is 03:00 (summer time).
        assert [(r.u, r.b) for r in got] == [(0, 1), (1, 3), (0, 1)]
        assert got[2].d == "1970-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_event_type_names_map_to_codes(spark):
    from riskgate.sources.conform import with_event_codes

    df = spark.createDataFrame([("LOGIN",), ("failed_auth",), ("7",), ("nonsense",), (None,)], "event_type STRING")
    assert [r[0] for r in with_event_codes(df).collect()] == [0, 6, 7, None, None]
