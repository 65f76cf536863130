"""Profiles carried over a month's end, and what follows suspicious logins."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from risk_tables import rows_by
from riskgate.plans import logins, next_month, sessions
from riskgate.plans.io import job_dir
from riskgate.plans.reports import actions_after_logins
from riskgate.streaming import jobs


def valid_next_logins(root):
    found = {}
    for r in pq.read_table(os.path.join(root, "next_logins.parquet")).to_pylist():
        in_range = None not in r.values() and 0 <= r["failed_attempts"] <= 255
        if in_range and all(0 <= r[c] < 1 << 32 for c in ("ip_hash", "geo_hash")):
            found[r["seq"]] = r
    return found


def test_saved_profiles_continue_the_history(spark, odd_root):
    scored = rows_by(next_month.profile_roundtrip(spark, odd_root), "seq")
    valid = valid_next_logins(odd_root)
    assert scored.keys() == valid.keys()
    for r in scored.values():
        assert (r["score"], r["decision"]) == (r["continuous_score"], r["continuous_decision"])
    want = {}
    for seq, r in valid.items():
        for source, column in (("device", "device_hash"), ("ip", "ip_hash"), ("location", "geo_hash")):
            row = want.setdefault((source, r[column]), [set(), 0, 0, 0, seq, seq])
            row[0].add(r["user_id"])
            row[1:] = [row[1] + 1, row[2] + r["failed_attempts"], row[3] + (scored[seq]["decision"] == "BLOCK"),
                       min(row[4], seq), max(row[5], seq)]
    got = {(r[0], r[1]): list(r[2:]) for r in next_month.login_source_report(spark, odd_root).collect()}
    assert got == {k: [len(v[0]), *v[1:]] for k, v in want.items()}


def test_actions_belong_to_the_login_before_them(spark, odd_root):
    decided = logins.login_decisions(spark, odd_root)
    acted = sessions.scored_sessions(spark, odd_root)
    events = [(r.user_id, r.seq, 0, r) for r in decided.collect()] + [(r.user_id, r.seq, 1, r) for r in acted.collect()]
    want, login = {}, None
    for user, seq, is_action, r in sorted(events, key=lambda e: e[:3]):
        if not is_action:
            login = r
            if r.decision != "ALLOW":
                want[seq] = [user, r.decision, 0, 0, None, 0, None]
        elif login is not None and login.user_id == user and login.seq in want and seq > login.seq:
            w = want[login.seq]
            w[2:] = [w[2] + 1, w[3] + (r.decision != "ALLOW"), max(w[4] or 0.0, r.score), w[5] + r.bytes_transferred, w[6] or seq]
    assert any(w[2] for w in want.values())
    for chunk_rows in (5, 1 << 20):
        got = {r.seq: list(r[1:]) for r in actions_after_logins(decided, acted, chunk_rows).collect()}
        assert got == want


def test_jobs_write_their_tables_and_streams_resume(spark, odd_root):
    login_rows = logins.login_conform(spark, odd_root)
    folder = f"{job_dir(spark, 'login_conform', odd_root)}/*"
    assert spark.read.parquet(f"{folder}/logins").count() == login_rows.where("reason is null").count() > 0
    assert spark.read.parquet(f"{folder}/login_quarantine").count() == login_rows.where("reason is not null").count() > 0
    first = rows_by(jobs.login_decisions_stream(spark, odd_root), "seq")
    assert rows_by(jobs.login_decisions_stream(spark, odd_root), "seq") == first
