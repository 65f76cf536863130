"""Daily risk trend and rate-limit settings against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from riskgate.plans import profiles, security, sessions


def test_rate_limit_settings_agree_with_the_limit_in_force(spark, odd_root):
    rows = security.rate_limit_what_if(spark, odd_root).collect()
    summary = security.rate_limit_key_summary(spark, odd_root).collect()
    assert len(rows) == 16 * len(summary) and len({(r.bucket_key, r.capacity, r.refill_rate) for r in rows}) == len(rows)
    got = {r.bucket_key: (r.requests, r.allowed, r.refused) for r in rows if (r.capacity, r.refill_rate) == (2.0, 0.5)}
    assert got == {r.bucket_key: (r.requests, r.allowed, r.refused) for r in summary}


def test_daily_trend_matches_a_plain_pass(spark, odd_root):
    ticks = [r.tick_unix for r in spark.read.parquet(f"{odd_root}/decay_ticks.parquet").collect() if r.tick_unix is not None]
    days: dict[tuple, list] = {}
    for r in sessions.scored_sessions(spark, odd_root).select("seq", "user_id", "timestamp_unix", "score").collect():
        days.setdefault((r.user_id, r.timestamp_unix // 86400), []).append((r.seq, r.timestamp_unix, r.score))
    got = profiles.user_daily_risk_trend(spark, odd_root).collect()
    assert len(got) == len(days)
    for r in got:
        day = (r.day - dt.date(1970, 1, 1)).days
        events = days[r.user_id, day]
        _, at, score = max(events)
        n = sum(at < t < (day + 1) * 86400 for t in ticks)
        assert (r.max_score, r.last_score, r.ticks) == (max(e[2] for e in events), score, n)
        assert r.end_of_day_risk == pytest.approx(score * 0.9**n, rel=1e-4)
