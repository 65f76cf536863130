"""Streams equal their batch twins across micro-batch cuts, parts that land in another
order than their rows arrived, busy keys, repeated deliveries and restarts."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from risk_tables import table_root
from riskgate.operators import history, ratelimit
from riskgate.plans import logins, models, profiles, security, sessions
from riskgate.plans.ledger import Ledger
from riskgate.sources.tables import read_table
from riskgate.streaming import jobs
from riskgate.streaming.common import read_table_stream


def split_table(src_root, name, dest_root, parts, start, stop, order="seq"):
    """Write parts ``start``..``stop-1`` of table ``name`` (seq order) as files, the last
    part first; every part after the first also repeats one row of the previous part."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by(order)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in reversed(range(start, stop)):
        part = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i > 0:
            part = pa.concat_tables([t.slice(bounds[i] - 1, 1), part])
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))


def frame(df, cols, key):
    return df.select(*cols).toPandas().sort_values(key).reset_index(drop=True)


@pytest.fixture(scope="module")
def source():
    return table_root("sf0.001")


def run_in_two_goes(spark, tmp_path, source, name, run):
    inp = str(tmp_path / "in")
    out = str(tmp_path / "out")
    split_table(source, name, inp, 5, 0, 2)
    run(read_table_stream(spark, inp, name), out)
    split_table(source, name, inp, 5, 2, 5)
    run(read_table_stream(spark, inp, name), out)
    return out


@pytest.fixture
def small_chunks(monkeypatch):
    """Busy keys are cut into many chunks, as they are in large tables."""
    for module in (history, ratelimit):
        monkeypatch.setattr(module, "with_chunks", lambda rows, key, n, cut=module.with_chunks: cut(rows, key, 7))


def test_login_stream_equals_batch(spark, tmp_path, source, small_chunks):
    out = run_in_two_goes(spark, tmp_path, source, "login_attempts", jobs.run_login_stream)
    cols = jobs.names(jobs.LOGIN_DECISIONS)
    got = frame(Ledger(spark, out).read("scored"), cols, "seq")
    want = frame(logins.login_decisions(spark, source), cols, "seq")
    pd.testing.assert_frame_equal(got, want)
    rejected = frame(Ledger(spark, out).read("logins_quarantine"), ["seq", "reason"], "seq")
    pd.testing.assert_frame_equal(rejected, frame(logins.login_conform(spark, source).where("reason is not null"), ["seq", "reason"], "seq"))
    assert Ledger(spark, out).read("logins_late").count() == 0


def test_session_stream_equals_batch(spark, tmp_path, source):
    out = run_in_two_goes(spark, tmp_path, source, "session_activity", jobs.run_session_stream)
    cols = jobs.names(jobs.SESSION_DECISIONS)
    got = frame(Ledger(spark, out).read("scored"), cols, "seq")
    want = frame(sessions.session_decisions(spark, source), cols, "seq")
    pd.testing.assert_frame_equal(got, want)
    cols = jobs.names(jobs.SESSIONS)
    got = frame(jobs.read_recent_events(spark, out), cols, "session_id")
    want = frame(sessions.session_recent_events(spark, source), cols, "session_id")
    got["recent_seqs"] = got["recent_seqs"].map(list)
    want["recent_seqs"] = want["recent_seqs"].map(list)
    pd.testing.assert_frame_equal(got, want)


def test_counts_and_current_risk_follow_the_decisions(spark, tmp_path, source):
    def run(raw, out):
        jobs.run_session_stream(raw, out)
        jobs.run_hourly_counts(spark, out, f"{out}/counts")
        jobs.run_current_risk(spark, out, f"{out}/risk")

    out = run_in_two_goes(spark, tmp_path, source, "session_activity", run)
    key, cols = ["window_start", "decision"], ["window_start", "decision", "events"]
    got = frame(jobs.read_hourly_counts(spark, f"{out}/counts"), cols, key)
    pd.testing.assert_frame_equal(got, frame(jobs.hourly_counts(sessions.scored_sessions(spark, source)), cols, key))
    cols = jobs.names(jobs.CURRENT_RISK)
    got = frame(jobs.read_current_risk(spark, f"{out}/risk"), cols, "user_id")
    pd.testing.assert_frame_equal(got, frame(sessions.current_risk(spark, source), cols, "user_id"))


def test_rate_limit_stream_equals_batch(spark, tmp_path, source, small_chunks):
    out = run_in_two_goes(spark, tmp_path, source, "api_requests", jobs.run_request_stream)
    cols = ["seq", "bucket_key", "allowed", "tokens"]
    got = frame(Ledger(spark, out).read("admissions"), cols, "seq")
    want = frame(security.request_rate_limit(spark, source), cols, "seq")
    pd.testing.assert_frame_equal(got, want)


def test_message_stream_equals_batch(spark, tmp_path, source):
    out = run_in_two_goes(spark, tmp_path, source, "signed_messages", jobs.run_message_stream)
    cols = ["seq", "valid", "reason"]
    got = frame(Ledger(spark, out).read("verdicts"), cols, "seq")
    want = frame(security.signed_message_check(spark, source), cols, "seq")
    pd.testing.assert_frame_equal(got, want)


def test_rows_that_come_too_late_are_reported_unless_held_back(spark, tmp_path, source):
    inp = str(tmp_path / "in")
    split_table(source, "login_attempts", inp, 3, 0, 1)
    split_table(source, "login_attempts", inp, 3, 2, 3)
    for name, hold_back in (("now", 0), ("patient", 1 << 60)):
        jobs.run_login_stream(read_table_stream(spark, inp, "login_attempts"), str(tmp_path / name), every=None if name == "now" else "1 second", hold_back=hold_back)
    for q in spark.streams.active:
        q.processAllAvailable()
        q.stop()
    assert Ledger(spark, str(tmp_path / "patient")).read("scored").count() == 0
    split_table(source, "login_attempts", inp, 3, 1, 2)
    for name, hold_back in (("now", 0), ("patient", 1 << 60)):
        jobs.run_login_stream(read_table_stream(spark, inp, "login_attempts"), str(tmp_path / name), hold_back=hold_back)
    want = {r.seq for r in logins.login_decisions(spark, source).collect()}
    now, patient = Ledger(spark, str(tmp_path / "now")), Ledger(spark, str(tmp_path / "patient"))
    late = {r.seq for r in now.read("logins_late").where("reason is null").collect()}
    scored = {r.seq for r in now.read("scored").collect()}
    assert late and not late & scored and late | scored == want
    assert {r.seq for r in patient.read("scored").collect()} == want


def relative(folder):
    from pyspark.sql import functions as F

    return F.regexp_replace(F.col("path"), "^.*?" + folder.lstrip("/") + "/", "")


def test_model_files_landing_in_a_folder(spark, tmp_path):
    files = pq.read_table(os.path.join(table_root("sf0.001"), "forest_files.parquet")).to_pylist()
    landing, out = tmp_path / "models", str(tmp_path / "out")
    for rows in (files[:5], files[5:]):
        for r in rows:
            p = landing / r["path"]
            p.parent.mkdir(parents=True, exist_ok=True)
            p.write_bytes(r["content"])
        jobs.run_catalog_stream(jobs.read_model_stream(spark, str(landing)).withColumn("path", relative(str(landing))), out)
    got = frame(Ledger(spark, out).read("catalog"), ["path", "version", "tree_count", "status"], "path")
    # Spark's file scans skip zero-length files, so the empty model file cannot
    # arrive through a folder stream.
    want = frame(models.model_catalog(spark, table_root("sf0.001")), ["path", "version", "tree_count", "status"], "path")
    want = want[want["path"].isin({r["path"] for r in files if r["length"] > 0})].reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want)


def live_streams(spark, inp):
    return [read_table_stream(spark, inp, name) for name in ("login_attempts", "session_activity", "model_reloads", "decay_ticks")]


def test_live_risk_equals_batch(spark, tmp_path, source):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    files = read_table(spark, source, "forest_files")
    split_table(source, "model_reloads", inp, 1, 0, 1)
    for start, stop in ((0, 2), (2, 3)):
        for name in ("login_attempts", "session_activity"):
            split_table(source, name, inp, 3, start, stop)
        split_table(source, "decay_ticks", inp, 3, start, stop, "tick_seq")
        if start == 0:
            jobs.run_live_risk(*live_streams(spark, inp), files, out)
    # The second time it runs on, and takes up what lands meanwhile.
    queries = jobs.run_live_risk(*live_streams(spark, inp), files, out, every="1 second")
    queries[0].processAllAvailable()
    queries[0].stop()

    got = jobs.read_live_risk(spark, out).toPandas().set_index("user_id").sort_index()
    decided = logins.login_decisions_with_reloads(spark, source).toPandas()
    last = decided.sort_values("seq").groupby("user_id").last()
    risk = profiles.risk_decay_ticks(spark, source).toPandas().set_index("user_id")
    times = sessions.current_risk(spark, source).toPandas().set_index("user_id")["last_event_time"]
    assert set(got.index) == set(last.index) | set(risk.index)
    for user, r in got.iterrows():
        assert r["live_risk"] == pytest.approx(risk["decayed_risk"].get(user, 0.0), rel=1e-4)
        assert r["last_event_time"] == times[user] if user in times.index else pd.isna(r["last_event_time"])
        if user in last.index:
            want = last.loc[user]
            assert (r["last_login_seq"], r["last_login_score"], r["last_login_decision"]) == (want["seq"], want["score"], want["decision"])
        else:
            assert pd.isna(r["last_login_seq"]) and pd.isna(r["last_login_score"]) and r["last_login_decision"] is None
    cols = jobs.names(jobs.MODEL_DECISIONS)
    pd.testing.assert_frame_equal(frame(Ledger(spark, out).read("login_decisions"), cols, "seq"), frame(spark.createDataFrame(decided), cols, "seq").astype(
        frame(Ledger(spark, out).read("login_decisions"), cols, "seq").dtypes))


def test_login_stream_with_reloads_equals_batch(spark, tmp_path, source):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    files = read_table(spark, source, "forest_files")
    split_table(source, "model_reloads", inp, 2, 0, 2)
    for start, stop in ((0, 2), (2, 4)):
        split_table(source, "login_attempts", inp, 4, start, stop)
        jobs.run_login_stream_with_reloads(
            read_table_stream(spark, inp, "login_attempts"), read_table_stream(spark, inp, "model_reloads"), files, out)
    assert Ledger(spark, out).read("reloads").select("seq").distinct().count() == 16
    cols = jobs.names(jobs.MODEL_DECISIONS)
    got = frame(Ledger(spark, out).read("scored"), cols, "seq")
    pd.testing.assert_frame_equal(got, frame(logins.login_decisions_with_reloads(spark, source), cols, "seq"))


def test_idle_sessions_start_anew(spark, tmp_path, source):
    out = run_in_two_goes(spark, tmp_path, source, "session_activity", jobs.run_expiring_sessions)
    got = {r.seq: r for r in Ledger(spark, out).read("scored").collect()}
    usual = {r.seq: r for r in sessions.session_decisions(spark, source).collect()}
    assert got.keys() == usual.keys()
    clock, last, restarts = -(1 << 62), {}, 0
    for r in sorted(sessions.valid_session_table(spark, source)[0].collect(), key=lambda r: r.seq):
        clock = max(clock, r.timestamp_unix)
        restarted = r.session_id in last and clock - last[r.session_id] > 1800
        last[r.session_id] = r.timestamp_unix
        restarts += restarted
        g, u = got[r.seq], usual[r.seq]
        assert g.restarted == restarted
        if restarted:
            assert (g.velocity, g.score) == (0.0, g.rule_score)
        else:
            assert (g.velocity, g.score, g.decision, g.risk_level) == (u.velocity, u.score, u.decision, u.risk_level)
    live = Ledger(spark, out).read("live_sessions")
    assert restarts > 0 and {r.session_id for r in live.collect()} == {s for s, t in last.items() if clock - t <= 1800}


def test_running_stream_scores_files_that_land_meanwhile(spark, tmp_path, source):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(source, "login_attempts", inp, 3, 0, 1)
    queries = jobs.run_login_stream(read_table_stream(spark, inp, "login_attempts"), out, every="1 second")
    try:
        queries[0].processAllAvailable()
        first = Ledger(spark, out).read("scored").count()
        split_table(source, "login_attempts", inp, 3, 1, 3)
        queries[0].processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert 0 < first < Ledger(spark, out).read("scored").count() == logins.login_decisions(spark, source).count()


def test_stuffing_guard_flags_sources_once(spark, tmp_path):
    source = table_root("odd")
    accounts = 4
    run = lambda raw, out: jobs.run_stuffing_guard(raw, out, accounts)
    out = run_in_two_goes(spark, tmp_path, source, "next_logins", run)
    rows = Ledger(spark, out).read("taken").join(read_table(spark, source, "next_logins").dropDuplicates(["seq"]), "seq").collect()
    want = {}
    for r in sorted(rows, key=lambda r: r.seq):
        for key in (("device", r.device_hash), ("ip", r.ip_hash)):
            state = want.setdefault(key, [r.seq, set(), None, None, 0])
            if state[2] is not None:
                state[4] += 1
                continue
            state[1].add(r.user_id)
            if len(state[1]) == accounts:
                state[2:4] = [r.seq, r.timestamp_unix]
    want = {k: (v[0], *v[2:]) for k, v in want.items() if v[2] is not None}
    sources = Ledger(spark, out).read_keyed("sources", ["source", "source_hash"], jobs.SOURCES).where("flagged_seq is not null")
    assert {(r.source, r.source_hash): (r.first_seq, r.flagged_seq, r.flagged_at, r.later_logins) for r in sources.collect()} == want
    flags = Ledger(spark, out).read("flags").collect()
    assert sorted((r.source, r.source_hash, r.flagged_seq) for r in flags) == sorted((*k, v[1]) for k, v in want.items())
    assert any(v[3] for v in want.values())
