"""Risk decay, snapshot restore and profile merging."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from handcases import HAND_LOGINS, LOGIN_DDL, T0
from riskgate.functions.clock import utc_hour
from riskgate.operators import profiles as prof


def test_decay_values(spark):
    df = spark.createDataFrame([(0.78, 1), (0.78, 2), (0.78, 10), (0.78, 0)], "s FLOAT, n BIGINT")
    got = [np.float32(r[0]) for r in df.select(prof.decayed(F.col("s"), F.col("n"), 0.1)).collect()]
    assert got == [np.float32(0.70199996), np.float32(0.63179994), np.float32(0.2719691), np.float32(0.78)]


def test_interval_ticks(spark):
    df = spark.createDataFrame([(1711929599,), (1711926000,), (0,), (1711929600 + 5,)], "t BIGINT")
    got = [r[0] for r in df.select(prof.interval_ticks(F.col("t"), 1711929600, 3600)).collect()]
    assert got == [1, 1, 475536, 0]


def test_ticks_after_matches_brute_force(spark):
    ticks = [100, 3600, 3601, 7300, 7300 + 3600 * 5, 20000]
    tdf = spark.createDataFrame([(i, t) for i, t in enumerate(ticks)], "tick_seq BIGINT, tick_unix BIGINT")
    lookup = prof.ticks_by_hour(tdf)
    times = [-5, 0, 100, 101, 3600, 3601, 5000, 25300, 25301, 99999]
    df = spark.createDataFrame([(t,) for t in times], "t BIGINT")
    got = {r.t: r.ticks for r in prof.ticks_after(df, "t", lookup).collect()}
    assert got == {t: sum(1 for x in ticks if x > t) for t in times}


SNAP = (
    "restore_seq BIGINT, user_id BIGINT, login_hour_mean DOUBLE, login_hour_m2 DOUBLE, login_count BIGINT, "
    "bytes_per_session_mean DOUBLE, bytes_per_session_variance DOUBLE, current_risk_score FLOAT, "
    "last_seen_unix BIGINT, as_of_unix BIGINT, bloom_filter BINARY"
)


def test_restore_takes_last_valid_row(spark):
    f = bytes(256)
    rows = [
        (1, 9, 1.0, 0.0, 1, 0.0, 0.0, 0.1, 0, 500, f),
        (2, 9, 2.0, 0.0, 2, 0.0, 0.0, 0.2, 0, 100, f),  # older as_of but later restore: wins
        (3, 9, 3.0, 0.0, 3, 0.0, 0.0, 0.3, 0, 900, f[:128]),  # bad filter: quarantined
        (4, 8, float("nan"), 0.0, 1, 0.0, 0.0, None, 0, 900, f),  # null score: quarantined
        (5, 8, float("nan"), 0.0, 1, 0.0, 0.0, 0.5, 0, 900, f),  # NaN is a value
    ]
    snaps = spark.createDataFrame(rows, SNAP)
    got = {r.user_id: r for r in prof.restore_profiles(snaps).collect()}
    assert got[9].restore_seq == 2 and got[9].login_count == 2
    assert got[8].restore_seq == 5
    q = {r.restore_seq: r.reason for r in prof.quarantined_snapshots(snaps).collect()}
    assert q == {3: "bad_filter_length", 4: "null_field"}


def test_merge_of_two_halves_equals_one_pass(spark):
    rows = [(s, 7, T0 + 86400 * s + 3600 * h, d, ip, g, f) for s, h, f, d, g, ip in HAND_LOGINS]
    df = spark.createDataFrame(rows, LOGIN_DDL)
    hour = utc_hour(F.col("timestamp_unix"))
    whole = prof.hour_moments(df, hour).first()
    a = prof.hour_moments(df.filter("seq <= 2"), hour).withColumn("bloom_filter", F.lit(None))
    b = prof.hour_moments(df.filter("seq > 2"), hour)
    merged = prof.merge_moments(a, b).first()
    assert merged.login_count == whole.login_count
    assert merged.login_hour_mean == pytest.approx(whole.login_hour_mean, rel=1e-12)
    assert merged.login_hour_m2 == pytest.approx(whole.login_hour_m2, rel=1e-12)
    fa = prof.login_filters(df.filter("seq <= 2"))
    fb = prof.login_filters(df.filter("seq > 2"))
    assert prof.merge_filters(fa, fb).first().bloom_filter == prof.login_filters(df).first().bloom_filter


def test_filters_are_built_and_merged_without_sorting_wide_buffers(spark):
    rng = np.random.default_rng(3)
    hashes = rng.integers(-(1 << 63), (1 << 63) - 1, (300, 2)).tolist()
    logins = spark.createDataFrame([(i % 7, d, g) for i, (d, g) in enumerate(hashes)], "user_id BIGINT, device_hash BIGINT, geo_hash BIGINT")
    expected = {}
    for i, pair in enumerate(hashes):
        for h in pair:
            for pos in (h & 2047, (h >> 11) & 2047, (h & 2047) * 2654435761 & 2047):
                expected[i % 7] = expected.get(i % 7, 0) | 1 << pos
    built = prof.login_filters(logins)
    # One filter is shorter than 256 bytes, one is missing.
    more = spark.createDataFrame([(0, bytearray(b"\x81\x00\xff")), (1, None), (9, bytearray(b"\xff" * 256))], "user_id BIGINT, bloom_filter BINARY")
    merged = prof.merge_filters(built, more)
    as_bytes = {user: bits.to_bytes(256, "little") for user, bits in expected.items()}
    assert {r.user_id: bytes(r.bloom_filter) for r in built.collect()} == as_bytes
    as_bytes |= {0: (expected[0] | 0xFF0081).to_bytes(256, "little"), 9: b"\xff" * 256}
    assert {r.user_id: bytes(r.bloom_filter) for r in merged.collect()} == as_bytes
    assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()


def test_upsert_replaces_whole_profiles(spark):
    f = bytes(256)
    current = spark.createDataFrame(
        [(0, 1, 5.0, 1.0, 3, 0.0, 0.0, 0.2, 0, 100, f), (0, 2, 6.0, 1.0, 4, 0.0, 0.0, 0.3, 0, 100, f)], SNAP
    ).drop("restore_seq")
    snaps = spark.createDataFrame([(7, 2, 9.0, 0.0, 1, 1.0, 1.0, 0.9, 5, 50, f)], SNAP)
    got = {r.user_id: r for r in prof.upsert_profiles(current, snaps).collect()}
    assert got[1].login_count == 3 and got[2].login_count == 1 and got[2].as_of_unix == 50


def test_export_of_chosen_users_zero_fills_unknown_ones(spark):
    from riskgate.plans.profiles import snapshot_export

    rows = [(s, 7, T0 + 86400 * s + 3600 * h, d, ip, g, f) for s, h, f, d, g, ip in HAND_LOGINS]
    logins = spark.createDataFrame(rows, LOGIN_DDL)
    empty_snaps = spark.createDataFrame([], SNAP)
    scored = spark.createDataFrame([], "user_id BIGINT, seq BIGINT, score FLOAT, timestamp_unix BIGINT")
    ticks = prof.ticks_by_hour(spark.createDataFrame([(1, 10)], "tick_seq BIGINT, tick_unix BIGINT"))
    users = spark.createDataFrame([(7,), (99,)], "user_id BIGINT")
    out = {r.user_id: r for r in snapshot_export(empty_snaps.drop("restore_seq"), logins, scored, ticks, 1000, 0.1, users).collect()}
    assert set(out) == {7, 99}
    assert out[7].login_count == 5 and out[99].login_count == 0 and out[99].bloom_filter == bytes(256)
