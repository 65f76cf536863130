"""The daily end-to-end run: restore profiles, audit models, conform and score
all logins and session actions, write decisions and a new profile snapshot.

Each stage's output is a written table, read back by the next stage: lineage is cut at
every table, and a lost executor recomputes at most one stage.  The tables of a run
become current together at its end, so a repeated run replaces them and a run that
stopped changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.config import MONTH_END_UNIX, STANDARD_POLICY, ScoringPolicy
from riskgate.operators import forest as forest_ops
from riskgate.operators import logins as login_ops
from riskgate.operators import profiles as prof
from riskgate.operators import sessions as session_ops
from riskgate.operators.ordered import block_shift
from riskgate.plans import models
from riskgate.plans.cleaned import cleaned
from riskgate.plans.io import job_dir
from riskgate.plans.ledger import Ledger
from riskgate.plans.profiles import snapshot_export
from riskgate.sources import forest_files as ff
from riskgate.sources.tables import read_table

DECISION_COLUMNS = ["source", "seq", "user_id", "score", "decision", "risk_level"]


def run_daily(
    spark: SparkSession, root: str, out: str, policy: ScoringPolicy = STANDARD_POLICY, as_of: int = MONTH_END_UNIX
) -> DataFrame:
    """Run the whole day into the tables of ``Ledger(spark, out)``; returns the login and
    session decisions."""
    day = Ledger(spark, out).change()
    snapshots = read_table(spark, root, "profile_snapshots")

    # The valid rows of the event tables are shared with other jobs.
    logins, rejected_logins = cleaned(spark, root, "login_attempts")
    events, rejected_events = cleaned(spark, root, "session_activity")
    day.set("login_quarantine", rejected_logins)
    day.set("session_quarantine", rejected_events)
    day.set("snapshot_quarantine", prof.quarantined_snapshots(snapshots))
    restored = day.set("restored_profiles", prof.restore_profiles(snapshots))

    # Audit the models and follow the reload log.
    files = read_table(spark, root, "forest_files")
    catalog = day.set("model_catalog", ff.model_catalog(files))
    successes = models.successful_reloads(read_table(spark, root, "model_reloads"), catalog)
    used = models.used_models(successes)
    forests = forest_ops.load_forests(ff.forest_nodes(files, catalog), used) if used else {}
    model_path = models.follow_reloads(successes)

    scored_logins = login_ops.score_logins(logins, policy, forests=forests, model_path=model_path, prior=restored)
    scored_logins = day.set("login_decisions", scored_logins.select(*login_ops.DECISION_COLUMNS, "model_path"))
    # The session decisions table also keeps each action's time, which the
    # snapshot's current risk needs.
    scored_sessions = day.set(
        "session_decisions",
        session_ops.score_sessions(events, policy, block_shift(events)).select(
            "seq", "session_id", "user_id", "velocity", "rule_score", "ml_score", "score", "decision", "risk_level",
            "timestamp_unix",
        ),
    )

    ticks = prof.ticks_by_hour(read_table(spark, root, "decay_ticks"))
    day.set("profile_snapshot", snapshot_export(restored, logins, scored_sessions, ticks, as_of, policy.decay_rate))
    day.commit()

    named = lambda source, rows: rows.select(F.lit(source).alias("source"), *DECISION_COLUMNS[1:])
    return named("login", scored_logins).unionByName(named("session", scored_sessions))


def daily_risk_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job and return all decisions."""
    return run_daily(spark, root, job_dir(spark, "daily_risk_run", root))
