"""End-to-end hand cases for login and session scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from handcases import (
    HAND_FINAL_BITS, HAND_LOGIN_RESULTS, HAND_LOGINS, HAND_SESSION, HAND_SESSION_RESULTS, HAND_TREES,
    LOGIN_DDL, SESSION_DDL, T0,
)
from riskgate.config import STANDARD_POLICY
from riskgate.operators import forest as forest_ops
from riskgate.operators import logins as login_ops
from riskgate.operators import profiles as prof
from riskgate.operators import sessions as session_ops


def hand_forest():
    child = lambda c: c if c != 0xFFFFFFFF else -1
    return forest_ops.pack_forest("hand", pd.DataFrame([
        (tree, pos, child(l), child(r), f, x, p)
        for tree, nodes in enumerate(HAND_TREES) for pos, (l, r, f, x, p) in enumerate(nodes)], columns=forest_ops.NODE_FIELDS))


def hand_logins(spark, user=7):
    rows = [(s, user, T0 + 86400 * s + 3600 * h, d, ip, g, f) for s, h, f, d, g, ip in HAND_LOGINS]
    return spark.createDataFrame(rows, LOGIN_DDL)


def f32(x):
    return np.float32(x)


@pytest.mark.parametrize("shift", [62, 0, 1])
def test_login_hand_case_without_model(spark, shift):
    out = login_ops.score_logins(hand_logins(spark), STANDARD_POLICY, shift)
    got = {r.seq: r for r in out.collect()}
    for seq, (kd, kl, rule, score, *_rest) in HAND_LOGIN_RESULTS.items():
        r = got[seq]
        assert (r.known_device, r.known_location) == (kd, kl)
        assert f32(r.rule_score) == f32(rule)
        assert f32(r.score) == f32(score)
        assert r.ml_score == 0.0


@pytest.mark.parametrize("shift", [62, 0])
def test_login_hand_case_with_model(spark, shift):
    forest = hand_forest()
    out = login_ops.score_logins(hand_logins(spark), STANDARD_POLICY, shift, {"hand": forest}, F.lit("hand"))
    got = {r.seq: r for r in out.collect()}
    for seq, (_, _, _, _, ml, score, decision, level, mean, m2) in HAND_LOGIN_RESULTS.items():
        r = got[seq]
        assert f32(r.ml_score) == f32(ml)
        assert f32(r.score) == f32(score)
        assert (r.decision, r.risk_level) == (decision, level)
        assert r.login_hour_mean == pytest.approx(mean, rel=1e-7)
        assert r.login_hour_m2 == pytest.approx(m2, rel=1e-7)


def test_final_filter_bits(spark):
    f = prof.login_filters(hand_logins(spark)).first()
    bits = [i for i in range(2048) if f.bloom_filter[i // 8] >> (i % 8) & 1]
    assert bits == HAND_FINAL_BITS
    assert f.bits_set == len(HAND_FINAL_BITS)


def test_hand_users_are_independent(spark):
    # Two users with identical histories, interleaved, score as one user does.
    a, b = hand_logins(spark, 1), hand_logins(spark, 2)
    both = a.unionByName(b.withColumn("seq", F.col("seq") + 100))
    out = login_ops.score_logins(both, STANDARD_POLICY, 0)
    scores = {(r.user_id, r.seq % 100): f32(r.score) for r in out.collect()}
    for seq, res in HAND_LOGIN_RESULTS.items():
        assert scores[(1, seq)] == scores[(2, seq)] == f32(res[3])


def hand_session(spark, extra=()):
    rows = [(s, 42, u, t, T0 + dt, 0, 0) for s, u, dt, t in HAND_SESSION] + list(extra)
    return spark.createDataFrame(rows, SESSION_DDL)


@pytest.mark.parametrize("shift", [62, 0, 2])
def test_session_hand_case(spark, shift):
    out = session_ops.score_sessions(hand_session(spark), STANDARD_POLICY, shift)
    got = {r.seq: r for r in out.collect()}
    for seq, (vel, score, decision, level) in HAND_SESSION_RESULTS.items():
        r = got[seq]
        assert f32(r.velocity) == f32(vel)
        assert f32(r.score) == f32(score)
        assert (r.decision, r.risk_level) == (decision, level)
    cur = {r.user_id: f32(r.current_risk_score) for r in session_ops.current_risk(out).collect()}
    assert cur == {1: f32(0.1), 2: f32(0.409)}


def test_previous_time_zero_gives_no_velocity(spark):
    rows = [(1, 9, 1, 1, 0, 0, 0), (2, 9, 1, 6, 5, 0, 0), (3, 9, 1, 6, 6, 0, 0)]
    df = spark.createDataFrame(rows, SESSION_DDL)
    got = {r.seq: f32(r.velocity) for r in session_ops.score_sessions(df, STANDARD_POLICY, 62).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 0.0}


def test_seventeen_events_keep_the_last_sixteen(spark):
    rows = [(s, 5, 1, 1, T0 + s, 0, 0) for s in range(1, 18)]
    df = spark.createDataFrame(rows, SESSION_DDL)
    st = session_ops.recent_events(df).first()
    assert st.recent_seqs == list(range(2, 18))
    assert (st.event_count, st.total_events, st.last_event_time) == (16, 17, T0 + 17)


def test_late_event_sets_the_session_clock(spark):
    st = session_ops.recent_events(hand_session(spark)).first()
    assert st.last_event_time == T0 + 12
    assert f32(st.last_base) == f32(0.4)
