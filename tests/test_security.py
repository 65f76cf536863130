"""Token buckets and HMAC-SHA256 verification."""

from __future__ import annotations

import hashlib
import hmac

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgate.operators import ratelimit
from riskgate.plans.security import check_messages


def admissions(spark, rows):
    df = spark.createDataFrame(rows, "seq BIGINT, bucket_key BIGINT, timestamp_unix BIGINT")
    return {r.seq: (r.allowed, float(r.tokens)) for r in ratelimit.admit(df).collect()}


def test_bucket_worked_example(spark):
    times = [100, 100, 100, 101, 102, 99, 110]
    got = admissions(spark, [(i + 1, 3, t) for i, t in enumerate(times)])
    assert [got[i + 1] for i in range(7)] == [
        (True, 1.0), (True, 0.0), (False, 0.0), (False, 0.5), (True, 0.0), (False, -1.5), (True, 1.0)
    ]


def sequential(times, capacity=2.0, rate=0.5):
    b = ratelimit.Bucket(capacity, rate)
    return [(b.consume(t), float(b.tokens)) for t in times]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-400, 400)), min_size=1, max_size=60))
def test_keys_fold_independently_in_seq_order(spark, steps):
    # Clocks wander up to minutes backwards; keys interleave arbitrarily.
    rows, per_key, clock = [], {}, {}
    for i, (k, dt) in enumerate(steps):
        clock[k] = max(0, clock.get(k, 1000) + dt)
        rows.append((i + 1, k, clock[k]))
        per_key.setdefault(k, []).append((i + 1, clock[k]))
    got = admissions(spark, rows)
    for k, reqs in per_key.items():
        want = sequential([t for _, t in reqs])
        assert [got[s] for s, _ in reqs] == want


def test_busy_keys_are_cut_where_the_bucket_is_full(spark):
    # Made-up bursts with short pauses and clocks up to 20 seconds behind.
    rng = np.random.default_rng(3)
    clock = 1_700_000_000 + np.cumsum(rng.choice([0, 0, 0, 1, 9], 900)) - rng.choice([0, 0, 0, 2, 20], 900)
    rows = [(i + 1, int(i % 7 == 0), int(t)) for i, t in enumerate(clock)]
    df = spark.createDataFrame(rows, "seq BIGINT, bucket_key BIGINT, timestamp_unix BIGINT")
    parts = ratelimit.with_parts(df, [(2.0, 0.5)], 40).where("bucket_key = 0").select("_part").distinct().count()
    assert parts > 5
    assert ratelimit.with_parts(df, [(2.0, 0.3)], 40).select("_part").distinct().count() == 1  # 0.3 is rounded
    got = {r.seq: (r.allowed, float(r.tokens)) for r in ratelimit.admit(df, chunk_rows=40).collect()}
    for key in (0, 1):
        own = [(s, t) for s, k, t in rows if k == key]
        assert [got[s] for s, _ in own] == sequential([t for _, t in own])
    settings_tried = [(1.0, 0.25), (10.0, 2.0)]
    for r in ratelimit.what_if(df, settings_tried, 40).collect():
        own = sequential([t for _, k, t in rows if k == r.bucket_key], r.capacity, r.refill_rate)
        assert (r.requests, r.allowed) == (len(own), sum(ok for ok, _ in own))


@pytest.mark.parametrize("capacity, rate", [(2.0, 0.5), (3.0, 1 / 4096)])
def test_keys_that_never_idle_are_cut_as_well(spark, capacity, rate):
    # Made-up requests too dense for the bucket ever to fill, with clocks up to 9 seconds behind.
    rng = np.random.default_rng(5)
    clock = 1_700_000_000 + np.cumsum(rng.choice([0, 1, 2], 600)) - rng.choice([0, 0, 0, 9], 600)
    rows = [(i + 1, 0, int(t)) for i, t in enumerate(clock)]
    schema = "seq BIGINT, bucket_key BIGINT, timestamp_unix BIGINT"
    df = spark.createDataFrame(rows, schema)
    assert ratelimit.with_parts(df, [(capacity, rate)], 50).select("_part").distinct().count() == 12
    want = sequential(clock.tolist(), capacity, rate)
    got = {r.seq: (r.allowed, r.tokens) for r in ratelimit.admit(df, capacity, rate, 50).collect()}
    assert [got[s] for s, _, _ in rows] == want
    # The same from the bucket that the first 100 requests leave.
    early, late = df.where("seq <= 100"), df.where("seq > 100")
    left = ratelimit.bucket_states(early, ratelimit.admit(early, capacity, rate, 30))
    got = {r.seq: (r.allowed, r.tokens) for r in ratelimit.admit(late, capacity, rate, 50, left).collect()}
    assert [got[s] for s, _, _ in rows[100:]] == want[100:]


def test_bucket_float32_arithmetic():
    b = ratelimit.Bucket(2.0, 0.5)
    b.consume(16777217)  # elapsed rounds to float32 before the multiply
    assert isinstance(b.tokens, np.float32)


def test_hmac_vectors(spark):
    # RFC 4231 test cases 2 and 6, the empty message, and made-up corruptions.
    case2 = (b"Jefe", b"what do ya want for nothing?",
             bytes.fromhex("5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"))
    case6 = (b"\xaa" * 131, b"Test Using Larger Than Block-Size Key - Hash Key First",
             bytes.fromhex("60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54"))
    empty = (b"", b"", bytes.fromhex("b613679a0814d9ec772f95d778c35fc5ff1697c493715653c6c712144292c5ad"))
    flipped = (case2[0], case2[1], bytes([case2[2][0] ^ 1]) + case2[2][1:])
    rows = [
        (1, *case2), (2, *case6), (3, *empty), (4, *flipped),
        (5, case2[0], case2[1], case2[2][:31]), (6, None, b"x", case2[2]),
        (7, case2[0], case2[1], case2[2].hex().encode()), (1, *case2),
    ]
    df = spark.createDataFrame(rows, "seq BIGINT, hmac_key BINARY, payload BINARY, tag BINARY")
    got = {r.seq: (r.valid, r.reason) for r in check_messages(df).collect()}
    assert got == {
        1: (True, "valid"), 2: (True, "valid"), 3: (True, "valid"), 4: (False, "mismatch"),
        5: (False, "bad_tag_length"), 6: (False, "null_field"), 7: (False, "bad_tag_length"),
    }


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=150), st.binary(max_size=300)), min_size=1, max_size=20))
def test_hmac_matches_python(spark, pairs):
    rows = [(i, k, m, hmac.new(k, m, hashlib.sha256).digest()) for i, (k, m) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "seq BIGINT, hmac_key BINARY, payload BINARY, tag BINARY")
    assert all(r.valid for r in check_messages(df).collect())


def test_hourly_rate_limit_matches_brute_force(spark):
    import os

    import pyarrow.parquet as pq

    from risk_tables import table_root
    from riskgate.plans.reports import rate_limit_hourly

    root = table_root("odd")
    rows = pq.read_table(os.path.join(root, "api_requests.parquet")).to_pylist()
    seen, per_key = set(), {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] in seen or r["bucket_key"] is None or r["timestamp_unix"] is None:
            continue
        seen.add(r["seq"])
        per_key.setdefault(r["bucket_key"], []).append(r["timestamp_unix"])
    want = {}
    for k, times in per_key.items():
        for t, (ok, _) in zip(times, sequential(times)):
            cell = want.setdefault((k, t - t % 3600), [0, 0])
            cell[0 if ok else 1] += 1
    got = {
        (r.bucket_key, int(r.hour_start.timestamp())): [r.allowed, r.refused]
        for r in rate_limit_hourly(spark, root).collect()
    }
    assert got == want
