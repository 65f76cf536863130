"""Campaigns, throttled replay, transfer baselines, drift and model trials against
plain sequential versions."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest

from risk_tables import rows_by
from riskgate.config import STANDARD_POLICY
from riskgate.operators import logins as ops
from riskgate.operators.ordered import arrival_in_time_order, running_sums
from riskgate.operators.ratelimit import Bucket
from riskgate.plans import attacks, drift, logins, models, next_month
from riskgate.plans.io import materialize
from riskgate.sources.tables import LOGIN_ATTEMPTS
from test_next_month import valid_next_logins


@pytest.fixture
def keep(tmp_path):
    number = count()
    return lambda df: materialize(df, str(tmp_path / str(next(number))))


def brute_campaigns(rows):
    """rows: (seq, user, device, ip); one result tuple for each user."""
    group = {r[1]: r[1] for r in rows}
    changed = True
    while changed:
        changed = False
        for column in (2, 3):
            lowest = defaultdict(lambda: float("inf"))
            for r in rows:
                lowest[r[column]] = min(lowest[r[column]], group[r[1]])
            for r in rows:
                if lowest[r[column]] < group[r[1]]:
                    group[r[1]], changed = lowest[r[column]], True
    want = {}
    for user, campaign in group.items():
        own = [r for r in rows if group[r[1]] == campaign]
        want[user] = (sum(r[1] == user for r in rows), campaign, *[len({r[c] for r in own}) for c in (1, 2, 3)], len(own),
                      min(r[0] for r in own), max(r[0] for r in own))
    return want


def test_campaigns_follow_chains_of_any_length(spark, keep):
    # Made-up attacks: a chain of 40 users linked in turn by device and address, a device that
    # tries 30 users, equal numbers used as device and as address, and scattered ones.
    rng = np.random.default_rng(2)
    order = rng.permutation(40) + 100
    rows = [(int(u), 1000 + i // 2, 2000 + (i + 1) // 2) for i, u in enumerate(order)]
    rows += [(200 + i, 7, 3000 + i) for i in range(30)] + [(300, 5000, 5001), (301, 5001, 5002), (-4, 9, 3003)]
    rows += [(int(u), int(d), int(i)) for u, d, i in zip(rng.integers(400, 440, 30), rng.integers(6000, 6040, 30), rng.integers(6000, 6040, 30))]
    rows = [(s, *r) for s, r in enumerate([*rows, *rows[:5]])]
    df = spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, device_hash BIGINT, ip_hash BIGINT")
    assert {r[0]: tuple(r[1:]) for r in attacks.campaigns(df, keep).collect()} == brute_campaigns(rows)
    assert attacks.campaigns(df.where("false"), keep).count() == 0


def test_campaigns_come_from_blocked_logins(spark, odd_root):
    valid = valid_next_logins(odd_root)
    decided = next_month.profile_roundtrip(spark, odd_root).where("continuous_decision = 'BLOCK'").collect()
    rows = [(r.seq, r.user_id, valid[r.seq]["device_hash"], valid[r.seq]["ip_hash"]) for r in decided]
    got = {r[0]: tuple(r[1:]) for r in attacks.attack_campaigns(spark, odd_root).collect()}
    assert got == brute_campaigns(rows)


def test_running_sums_and_replay_numbers(spark):
    rng = np.random.default_rng(4)
    rows = [(int(s), int(k), int(t)) for s, k, t in zip(rng.permutation(300), rng.integers(0, 3, 300), rng.integers(-9000, 9000, 300) // 50 * 50)]
    df = spark.createDataFrame(rows, "seq BIGINT, k BIGINT, t BIGINT")
    from pyspark.sql import functions as F
    got = {r.seq: r.total for r in running_sums(df, ["k"], ["seq"], F.shiftright("seq", 4), {"total": F.col("t")}).collect()}
    assert got == {s: sum(t2 for s2, k2, t2 in rows if k2 == k and s2 <= s) for s, k, _ in rows}
    numbered = {r.seq: r.replay_seq for r in arrival_in_time_order(df, "t", 3).collect()}
    assert numbered == {s: i + 1 for i, (t, s) in enumerate(sorted((t, s) for s, _, t in rows))}


def test_throttled_replay_scores_admitted_logins_only(spark, odd_root):
    columns = [c.split()[0] for c in LOGIN_ATTEMPTS.split(", ")]
    rows = sorted((tuple(r[c] for c in columns) for r in logins.valid_login_table(spark, odd_root).collect()), key=lambda r: (r[2], r[0]))
    buckets, verdicts, admitted = {}, {}, []
    for r in rows:
        b = buckets.setdefault(r[1], Bucket(3.0, 1 / 4096))
        verdicts[r[0]] = (b.consume(r[2]), float(b.tokens))
        if verdicts[r[0]][0]:
            admitted.append(r)
    # Renumbered in replay order, the admitted logins alone must give the same scores.
    alone = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(admitted)], LOGIN_ATTEMPTS)
    forests = models.load_valid_forests(spark, odd_root, [logins.MODEL_V2])
    from pyspark.sql import functions as F
    scored = ops.score_logins(alone, STANDARD_POLICY, forests=forests, model_path=F.lit(logins.MODEL_V2))
    shown = ops.DECISION_COLUMNS[2:]
    want = {admitted[r["seq"]][0]: [r[c] for c in shown] for r in scored.collect()}
    got = rows_by(attacks.throttled_login_run(spark, odd_root), "seq")
    assert {s: (r["admitted"], r["tokens"]) for s, r in got.items()} == verdicts
    assert 0 < len(admitted) < len(rows)
    assert all([r[c] for c in shown] == want.get(s, [None] * len(shown)) for s, r in got.items())


def test_transfers_against_earlier_sessions(spark, odd_root):
    from riskgate.plans.sessions import valid_session_table
    sessions = {}
    for r in valid_session_table(spark, odd_root)[0].collect():
        first, size = sessions.get((r.session_id, r.user_id), (r.seq, 0))
        sessions[r.session_id, r.user_id] = (min(first, r.seq), size + r.bytes_transferred)
    got = rows_by(attacks.session_transfer_baseline(spark, odd_root), ["session_id", "user_id"])
    assert got.keys() == sessions.keys()
    for key, (first, size) in sessions.items():
        r = got[key]
        earlier = [s for (_, user), (f, s) in sessions.items() if user == key[1] and f < first]
        assert (r["first_seq"], r["bytes"], r["earlier_sessions"]) == (first, size, len(earlier))
        if not earlier:
            assert r["bytes_per_session_mean"] is r["bytes_per_session_variance"] is r["deviations"] is None
            continue
        assert np.isclose(r["bytes_per_session_mean"], np.mean(earlier)) and np.isclose(r["bytes_per_session_variance"], np.var(earlier))
        if len(set(earlier)) == 1:
            assert r["bytes_per_session_variance"] == 0 and r["deviations"] is None
        else:
            assert np.isclose(r["deviations"], (size - np.mean(earlier)) / np.std(earlier))


def brute_distance(a, b):
    at = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_distance_is_exact_and_symmetric(spark):
    rng = np.random.default_rng(8)
    a, b = rng.normal(0, 1, 700).round(2), np.append(rng.normal(0.4, 2, 450).round(2), 1e9)
    rows = [("x", float(v), False) for v in a] + [("x", float(v), True) for v in b] + [("one month", 1.0, True), ("flat", 2.0, True), ("flat", 2.0, False)]
    schema = "measure STRING, value DOUBLE, later BOOLEAN"
    got = rows_by(drift.distances(spark.createDataFrame(rows, schema)), "measure")
    swapped = rows_by(drift.distances(spark.createDataFrame([(m, v, not late) for m, v, late in rows], schema)), "measure")
    assert np.isclose(got["x"]["distance"], brute_distance(a, b)) and swapped["x"]["distance"] == got["x"]["distance"]
    assert np.isclose(got["x"]["before_mean"], a.mean()) and np.isclose(got["x"]["after_mean"], b.mean())
    assert got["flat"]["distance"] == 0 and got["one month"]["distance"] is None and got["one month"]["before_mean"] is None


def test_drift_report_counts_all_logins_of_both_months(spark, odd_root):
    before = [(r.seq, r.user_id, r.failed_attempts) for r in logins.valid_login_table(spark, odd_root).collect()]
    after = [(s, r["user_id"], r["failed_attempts"]) for s, r in valid_next_logins(odd_root).items()]
    seen, counts = defaultdict(int), {}
    for s, user, _ in sorted(before + after):
        seen[user] += 1
        counts[s] = seen[user]
    got = rows_by(drift.login_drift_report(spark, odd_root), "measure")
    assert got.keys() == {*drift.INPUTS, *models.load_valid_forests(spark, odd_root)}
    for measure, of, scale in (("failed_attempts", lambda r: r[2], 10), ("login_count", lambda r: counts[r[0]], 100)):
        a, b = (np.array([of(r) for r in rows]) / scale for rows in (before, after))
        r = got[measure]
        assert np.allclose([r["before_mean"], r["after_mean"], r["distance"]], [a.mean(), b.mean(), brute_distance(a, b)])


def test_new_model_is_tried_on_next_months_logins(spark, odd_root):
    valid = valid_next_logins(odd_root)
    got = rows_by(drift.model_refresh(spark, odd_root), "seq")
    now = rows_by(next_month.profile_roundtrip(spark, odd_root), "seq")
    assert got.keys() == valid.keys()
    assert all((r["current_score"], r["current_decision"]) == (now[s]["continuous_score"], now[s]["continuous_decision"]) for s, r in got.items())
    score = lambda keep: np.mean([r["new_ml_score"] for s, r in got.items() if keep(valid[s]["failed_attempts"])])
    assert 0.3 <= score(lambda n: True) <= 0.65
    assert score(lambda n: n >= 5) > score(lambda n: n == 0)
    assert rows_by(drift.model_refresh(spark, odd_root), "seq") == got
