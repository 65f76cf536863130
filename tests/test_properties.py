"""Batch operators against plain sequential models, on random histories with
unsigned hashes above 2^63, clocks that run backwards and times of zero."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from handcases import LOGIN_DDL, SESSION_DDL
from riskgate.config import STANDARD_POLICY
from riskgate.functions.rules import EVENT_TYPE_RISK, UNKNOWN_EVENT_RISK
from riskgate.operators.history import with_history
from riskgate.operators import sessions as session_ops

F32 = np.float32


def clamp(x):
    return min(max(F32(x), F32(0.0)), F32(1.0))


def sequential_sessions(rows):
    """Per session in seq order: (velocity, score) with float32 arithmetic."""
    state, out = {}, {}
    for seq, sid, t, code in sorted(rows):
        base = F32(EVENT_TYPE_RISK.get(code, UNKNOWN_EVENT_RISK))
        prev = state.get(sid)
        vel = F32(0.0)
        if prev is not None and prev[1] != 0 and t - prev[1] > 0:
            vel = clamp(F32(F32(base - prev[0]) / F32(t - prev[1])))
        out[seq] = (vel, clamp(F32(base + F32(vel * F32(0.3)))))
        state[sid] = (base, t)
    return out


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 30), st.integers(0, 12)), min_size=1, max_size=40))
def test_session_scores_match_sequential_model(spark, steps):
    rows, clock = [], {}
    for i, (sid, dt, code) in enumerate(steps):
        clock[sid] = max(0, clock.get(sid, 0) + dt)  # some times are 0, some go backwards
        rows.append((i + 1, sid, clock[sid], code))
    df = spark.createDataFrame([(s, sid, 1, c, t, 0, 0) for s, sid, t, c in rows], SESSION_DDL)
    got = {r.seq: (F32(r.velocity), F32(r.score)) for r in session_ops.score_sessions(df, STANDARD_POLICY, 1).collect()}
    assert got == sequential_sessions(rows)


def positions(h):
    u = h & ((1 << 64) - 1)
    return [u % 2048, (u >> 11) % 2048, (u * 2654435761 % (1 << 64)) % 2048]


def sequential_novelty(rows):
    filters, out = {}, {}
    for seq, user, dev, geo in sorted(rows):
        bits = filters.setdefault(user, set())
        out[seq] = (all(p in bits for p in positions(dev)), all(p in bits for p in positions(geo)))
        bits.update(positions(dev) + positions(geo))
    return out


hashes = st.one_of(st.integers(-(1 << 63), (1 << 63) - 1), st.sampled_from([0, 1, -1, 4194304, -(1 << 63)]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), hashes, st.integers(0, 4294967295)), min_size=1, max_size=40))
def test_novelty_matches_sequential_filter(spark, steps):
    rows = []
    for i, (user, dev, geo) in enumerate(steps):
        # Reuse earlier hashes now and then so some devices are known exactly.
        if i > 2 and i % 3 == 0:
            dev = steps[i // 2][1]
        rows.append((i + 1, user, dev, geo))
    df = spark.createDataFrame([(s, u, 1_700_000_000 + s, d, 7, g, 0) for s, u, d, g in rows], LOGIN_DDL)
    got = {r.seq: (r.known_device, r.known_location) for r in with_history(df, F.lit(3), 2).collect()}
    assert got == sequential_novelty(rows)
