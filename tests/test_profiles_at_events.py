"""Profiles just before an event against a plain replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from handcases import LOGIN_DDL, T0
from risk_tables import rows_by
from riskgate.functions.clock import utc_hour
from riskgate.operators.history import profiles_before
from riskgate.plans import logins, profiles, sessions


def bits_of(hashes):
    """The filter, as a number, in which all these hashes are known."""
    found = 0
    for h in hashes:
        u = h % 2**64
        for position in (u, u >> 11, u * 2654435761 % 2**64):
            found |= 1 << position % 2048
    return found


def moments(hours):
    mean = sum(hours) / len(hours)
    return mean, sum((h - mean) ** 2 for h in hours)


def test_profiles_at_password_changes_match_a_replay(spark, odd_root):
    scored = sorted(sessions.scored_sessions(spark, odd_root).select("seq", "user_id", "event_type", "timestamp_unix", "score").collect())
    valid = sorted(logins.valid_login_table(spark, odd_root).select("seq", "user_id", "timestamp_unix", "device_hash", "geo_hash").collect())
    restored = rows_by(logins.restored_profiles(spark, odd_root), "user_id")
    ticks = [r.tick_unix for r in spark.read.parquet(f"{odd_root}/decay_ticks.parquet").collect() if r.tick_unix is not None]
    own = {}
    for r in valid:
        own.setdefault(r.user_id, []).append(r)
    got = rows_by(profiles.profile_at_password_change(spark, odd_root), "seq")
    latest, kinds = {}, set()
    for e in scored:
        if e.event_type == 3:
            r, start = got.pop(e.seq), restored.get(e.user_id)
            mine = [x for x in own.get(e.user_id, []) if x.seq < e.seq]
            bits = bits_of(h for x in mine for h in (x.device_hash, x.geo_hash))
            bits |= int.from_bytes(start["bloom_filter"], "little") if start else 0
            assert r["user_id"] == e.user_id and bytes(r["bloom_filter"]) == bits.to_bytes(256, "little")
            assert r["login_count"] == len(mine) + (start["login_count"] if start else 0)
            score, since = latest.get(e.user_id) or ((start["current_risk_score"], start["as_of_unix"]) if start else (0.0, 0))
            n = sum(since < t <= e.timestamp_unix for t in ticks)
            assert r["current_risk_score"] == pytest.approx(score * 0.9**n, rel=1e-4, abs=1e-12)
            if not start:
                mean, m2 = moments([x.timestamp_unix // 3600 % 24 for x in mine]) if mine else (0.0, 0.0)
                assert (r["login_hour_mean"], r["login_hour_m2"]) == (pytest.approx(mean), pytest.approx(m2, abs=1e-9))
            kinds.add((bool(start), bool(mine), e.user_id in latest))
        latest[e.user_id] = (e.score, e.timestamp_unix)
    assert not got and len(kinds) > 3


def test_busy_users_are_replayed_in_chunks(spark):
    # Made-up logins and events of one busy user, an idle one and one without logins.
    rows = [(s, s % 9 // 8, T0 + 3601 * s, s * 7919, 42, s % 4 * 77, 0) for s in range(0, 400, 2) if not 100 < s < 180]
    events = [(s, s % 3) for s in range(0, 420, 7)]
    table, asked = spark.createDataFrame(rows, LOGIN_DDL), spark.createDataFrame(events, "seq BIGINT, user_id BIGINT")
    prior = spark.createDataFrame([(0, bytearray(b"\1" + bytes(255)), 5)], "user_id BIGINT, bloom_filter BINARY, login_count BIGINT")
    for chunk_rows in (6, 1 << 20):
        got = rows_by(profiles_before(asked, table, utc_hour(F.col("timestamp_unix")), chunk_rows, prior), "seq")
        assert got.keys() == {s for s, _ in events}
        for seq, user in events:
            mine = [r for r in rows if r[1] == user and r[0] < seq]
            bits = bits_of(h for r in mine for h in (r[3], r[5])) | (user == 0)
            assert bytes(got[seq]["bloom_filter"]) == bits.to_bytes(256, "little")
            assert got[seq]["login_count"] == len(mine)
            mean, m2 = moments([r[2] // 3600 % 24 for r in mine]) if mine else (None, None)
            assert got[seq]["login_hour_mean"] == (mean and pytest.approx(mean))
            assert got[seq]["login_hour_m2"] == (m2 and pytest.approx(m2, abs=1e-9))
