"""The daily run equals its parts, and a second run gives the same tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from risk_tables import table_root
from riskgate.plans import daily, logins, profiles, sessions
from riskgate.plans.ledger import Ledger


def frame(df, cols, key):
    return df.select(*cols).toPandas().sort_values(key).reset_index(drop=True)


def test_daily_run_equals_its_parts_and_reruns_cleanly(spark, tmp_path):
    root = table_root("odd")
    out = str(tmp_path / "day")
    first = daily.run_daily(spark, root, out)
    n = first.count()
    # A run that stopped before its end leaves tables behind that nobody reads.
    Ledger(spark, out).change().set("login_decisions", first.limit(3))
    again = daily.run_daily(spark, root, out)
    assert again.count() == n
    day = Ledger(spark, out)
    assert len(day.unused()) == 9 and day.read("login_decisions").count() + day.read("session_decisions").count() == n
    cols = ["seq", "user_id", "score", "decision", "risk_level"]

    got = frame(again.filter(F.col("source") == "login"), cols, "seq")
    want = frame(logins.score(spark, root, with_reloads=True, from_snapshot=True), cols, "seq")
    pd.testing.assert_frame_equal(got, want)

    got = frame(again.filter(F.col("source") == "session"), cols, "seq")
    want = frame(sessions.session_decisions(spark, root), cols, "seq")
    pd.testing.assert_frame_equal(got, want)

    quarantine = day.read("login_quarantine")
    want_q = logins.login_conform(spark, root).where("reason is not null")
    assert frame(quarantine, ["seq", "reason"], "seq").equals(frame(want_q, ["seq", "reason"], "seq"))

    snap_cols = ["user_id", "login_count", "login_hour_mean", "current_risk_score", "bloom_filter"]
    got = frame(day.read("profile_snapshot"), snap_cols, "user_id")
    want = frame(profiles.profile_snapshot_export(spark, root), snap_cols, "user_id")
    pd.testing.assert_frame_equal(got, want)
