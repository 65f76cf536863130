"""Repaired logins take their place in history, and later decisions follow.

Only the users of repaired logins are scored again, and of those only the logins from
the first repaired one on: what came before is carried over as a profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.config import DEFAULT_BLOCK_ROWS, STANDARD_POLICY, ScoringPolicy
from riskgate.operators import forest as forest_ops
from riskgate.operators import logins as ops
from riskgate.operators import profiles as prof
from riskgate.plans import models
from riskgate.plans.cleaned import RULES, cleaned, files_state
from riskgate.plans.incremental import DECISIONS
from riskgate.plans.io import job_dir
from riskgate.plans.ledger import VERSION, Ledger
from riskgate.plans.logins import MODEL_V2, score
from riskgate.sources import conform

COMPARED = ["known_device", "known_location", "ml_score", "score"]


def split_repairable(quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantined logins as repaired, and those that cannot be, with their ``reason``.

    Address and location hashes are cut to their low 32 bits, and more than 255 failed
    attempts read as 255.  Nothing stands in for a null or a negative number of attempts."""
    low = {c: F.pmod(F.col(c), F.lit(conform.U32_MAX + 1)) for c in ("ip_hash", "geo_hash")}
    fixed = quarantined.withColumns(low | {"failed_attempts": F.when(F.col("failed_attempts") > 255, 255).otherwise(F.col("failed_attempts"))})
    usable = fixed.where(conform.login_reason(fixed).isNull()).drop("reason")
    return usable, quarantined.join(usable.select("seq"), "seq", "left_anti").select(*quarantined.columns)


def corrections(repaired: DataFrame, valid: DataFrame, old: DataFrame, policy: ScoringPolicy,
                forests: dict[str, forest_ops.Forest] | None = None, model: str | None = None,
                chunk_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Decisions on the repaired logins, and those of ``old`` that change because the
    repaired ones now belong to their users' history; each with what it was before."""
    first = repaired.groupBy("user_id").agg(F.min("seq").alias("_first"))
    own = valid.join(first, "user_id")
    before = own.where("seq < _first")
    counts = before.groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"))
    prior = counts.join(prof.login_filters(before).select("user_id", "bloom_filter"), "user_id")
    again = own.where("seq > _first").drop("_first").unionByName(repaired)
    path = F.lit(model) if model else None
    new = ops.score_logins(again, policy, chunk_rows, forests, path, prior).select(*ops.DECISION_COLUMNS)
    earlier = old.select(
        "seq", F.struct(*COMPARED).alias("_old"), F.col("score").alias("old_score"), F.col("decision").alias("old_decision"))
    both = new.join(earlier, "seq", "left").withColumn("repaired", F.col("_old").isNull())
    changed = both.where(~F.struct(*COMPARED).eqNullSafe(F.col("_old")))
    return changed.select("seq", "user_id", "repaired", "old_score", "old_decision", *ops.DECISION_COLUMNS[2:])


def quarantine_repair_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Put repairable logins back into history and correct the decisions they change.

    The job keeps three tables that change together: ``login_decisions`` (one row for each
    ``seq``, with corrected rows in the place of old ones), ``login_quarantine`` and
    ``repaired_logins``.  Returned are the corrections.  A repeated run on the same files
    finds its work done and changes nothing; one that stopped goes on from the old decisions.
    """
    valid, quarantined = cleaned(spark, root, "login_attempts")
    ledger = Ledger(spark, job_dir(spark, "quarantine_repair_backfill", root))
    state = " ".join([str(RULES), *[files_state(spark, root, t) for t in ("login_attempts", "forest_files")]])
    if ledger.notes.get("scored") != state:
        change = ledger.change()
        decisions = score(spark, root, model=MODEL_V2).select(*ops.DECISION_COLUMNS)
        change.set("login_decisions", decisions.withColumn(VERSION, F.lit(ledger.version + 1).cast("long")))
        change.set("login_quarantine", quarantined)
        change.note("scored", state)
        change.commit()
    if ledger.notes.get("repaired") != state:
        change = ledger.change()
        usable, rest = split_repairable(quarantined)
        repaired = change.set("repaired_logins", usable)
        change.set("login_quarantine", rest)
        old = ledger.read_keyed("login_decisions", ["seq"], DECISIONS)
        forests = models.load_valid_forests(spark, root, [MODEL_V2])
        found = change.set("corrections", corrections(repaired, valid, old, STANDARD_POLICY, forests, MODEL_V2))
        change.upsert("login_decisions", found.select(*ops.DECISION_COLUMNS), ["seq"])
        change.note("repaired", state)
        change.commit()
    return ledger.read("corrections")
