"""Repaired logins against a full run over valid and repaired logins together."""

from __future__ import annotations

from handcases import LOGIN_DDL, T0
from risk_tables import rows_by
from riskgate.config import STANDARD_POLICY
from riskgate.operators import logins as ops
from riskgate.plans import backfill, logins

COMPARED = ["known_device", "known_location", "ml_score", "score"]


def repaired_by_hand(rows):
    """Of quarantined rows, those without nulls and with attempts of 0 or more, put in range."""
    found = {}
    for r in rows:
        r = {k: v for k, v in r.items() if k != "reason"}
        if None not in r.values() and r["failed_attempts"] >= 0:
            found[r["seq"]] = r | {
                "ip_hash": r["ip_hash"] % 2**32, "geo_hash": r["geo_hash"] % 2**32, "failed_attempts": min(r["failed_attempts"], 255)}
    return found


def expected(old, new):
    """What must be reported, given the decisions of both full runs by seq."""
    return {s: r for s, r in new.items() if s not in old or any(r[c] != old[s][c] for c in COMPARED)}


def test_busy_users_and_empty_repairs(spark):
    # Made-up logins: user 1 has most rows, and every tenth row of users 1 and 2 is repaired.
    rows = [(s, 1 if s % 5 else s % 3, T0 + 3601 * s, s % 7 * 1001, 42, s % 4 * 77, s % 6) for s in range(300)]
    late = [r for r in rows if r[0] % 10 == 3 and r[1]]
    table = lambda part: spark.createDataFrame(part, LOGIN_DDL)
    valid = table([r for r in rows if r not in late])
    scored = lambda part: ops.score_logins(part, STANDARD_POLICY).select(*ops.DECISION_COLUMNS)
    old, new = scored(valid), rows_by(scored(table(rows)), "seq")
    for chunk_rows in (8, 1 << 20):
        got = rows_by(backfill.corrections(table(late), valid, old, STANDARD_POLICY, chunk_rows=chunk_rows), "seq")
        assert {s: {c: r[c] for c in ops.DECISION_COLUMNS} for s, r in got.items()} == expected(rows_by(old, "seq"), new)
    assert backfill.corrections(table([]), valid, old, STANDARD_POLICY).count() == 0
