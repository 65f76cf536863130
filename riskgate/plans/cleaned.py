"""Cleaned event tables, shared by all jobs.

A raw table is split into valid and quarantined rows once; jobs that follow read the
result for as long as the raw table's files stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.plans.io import job_dir
from riskgate.plans.ledger import Ledger
from riskgate.sources import conform
from riskgate.sources.tables import SCHEMAS, read_table, table_path

# Raw table: job, tables of valid and of quarantined rows, and the reason for quarantine.
TABLES = {
    "login_attempts": ("login_conform", "logins", "login_quarantine", conform.login_reason),
    "next_logins": ("next_login_conform", "logins", "login_quarantine", conform.login_reason),
    "session_activity": ("session_conform", "session_events", "session_quarantine", conform.session_reason),
    "api_requests": ("request_conform", "requests", "request_quarantine", conform.request_reason),
}
# To be raised whenever the rules above change, so that tables are cleaned anew.
RULES = 1


def files_state(spark: SparkSession, root: str, name: str) -> str:
    """A fingerprint of the paths, sizes and times of a raw table's files."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(map(str, listed.agg(F.count(F.lit(1)), F.sum("length"), F.sum(each)).first()))


def cleaned(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The valid rows of raw table ``name``, one for each ``seq``, and the quarantined ones
    with their ``reason``."""
    job, valid, rejected, reason = TABLES[name]
    ledger = Ledger(spark, job_dir(spark, job, root))
    state = f"{RULES} {files_state(spark, root, name)}"
    if ledger.notes.get("files") != state:
        raw = read_table(spark, root, name)
        change = ledger.change()
        change.set(valid, conform.valid_rows(raw, reason))
        change.set(rejected, conform.quarantined_rows(raw, reason))
        change.note("files", state)
        change.commit()
    return ledger.read(valid, SCHEMAS[name]), ledger.read(rejected, f"{SCHEMAS[name]}, reason STRING")
