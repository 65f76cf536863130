"""Taking in event streams in arrival order, whatever order their files land in.

A micro-batch takes all files that have landed.  Its rows are put in order by ``seq``
and scored by the batch operators, which spread busy keys over tasks; what they need from
earlier micro-batches is in keyed tables.  Results, state and the number of the
micro-batch are committed together (``plans.ledger``), so a repeated micro-batch changes
nothing.

A row that lands after later ones were already scored cannot be placed any more: it goes
to the feed's table of late rows.  Where parts of a table land over some time, ``hold_back``
keeps the newest rows waiting, so that earlier ones can still come.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgate.plans.ledger import LOG, Change, Ledger
from riskgate.sources import conform
from riskgate.streaming.common import run

Step = Callable[[DataFrame, Change, int], None]


def take_rows(change: Change, feed: str, rows: DataFrame, reason: Callable[[DataFrame], Column], scored: str,
              hold_back: int = 0) -> DataFrame | None:
    """The valid rows of a feed that come after all taken so far, each ``seq`` once; None
    if there are none at all.

    Invalid rows go to the table ``<feed>_quarantine``, late ones to ``<feed>_late``, and those
    within ``hold_back`` arrival numbers of the newest wait in ``<feed>_waiting``.  ``scored`` is the
    table that holds the seqs of the valid rows taken before."""
    ledger = change.ledger
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    with_reason = f"{ddl}, reason STRING"
    if ledger.parts(f"{feed}_waiting"):
        rows = ledger.read(f"{feed}_waiting", ddl).unionByName(rows)
    found = change.hold(f"{feed}_taken", conform.distinct_seq(rows.withColumn("reason", reason(rows))))
    low, high = found.agg(F.min("seq"), F.max("seq")).first()
    if high is None:
        return None
    last = int(ledger.notes.get(f"{feed}_seq", low - 1))
    if low <= last:
        # Repeated deliveries of rows taken before, or late rows.
        tables = [(scored, "seq BIGINT"), (f"{feed}_quarantine", with_reason), (f"{feed}_late", with_reason)]
        known = reduce(DataFrame.union, [ledger.read(t, s).where(F.col("seq").between(low, last)).select("seq") for t, s in tables])
        change.add(f"{feed}_late", found.where(F.col("seq") <= last).join(known, "seq", "left_anti").select(*found.columns))
    until = max(last, high - hold_back)
    if hold_back or ledger.parts(f"{feed}_waiting"):
        change.set(f"{feed}_waiting", found.where(F.col("seq") > until).drop("reason"))
    change.note(f"{feed}_seq", until)
    new = found.where(F.col("seq") > last).where(F.col("seq") <= until)
    change.add(f"{feed}_quarantine", new.where("reason is not null"))
    return new.where("reason is null").drop("reason")


def run_batches(raw: DataFrame, out: str, step: Step, every: str | None = None, hold_back: int = 0) -> list[StreamingQuery]:
    """Apply ``step(rows, change, hold_back)`` to every micro-batch of ``raw`` and commit its changes
    to the tables in ``out``: once over what has landed, or continuously with ``every``
    (see ``common.run``).  A run that ends takes in the rows held back, too."""
    ledger = Ledger(raw.sparkSession, out)

    def take(batch: DataFrame, batch_id: int | None, hold: int) -> None:
        change = ledger.change()
        step(batch, change, hold)
        if batch_id is not None:
            change.note("batch", batch_id)
        if change.entries:
            change.commit()

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > int(ledger.notes.get("batch", -1)):
            take(batch, batch_id, hold_back)

    running = run(raw.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint"), every)
    if hold_back and not running:
        take(raw.sparkSession.createDataFrame([], raw.schema), None, 0)
    return running


def follow_table(spark: SparkSession, source: str, name: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame | None]]:
    """The rows added to table ``name`` of another stream's folder, as a stream of its log and
    the function that reads the rows a micro-batch of the log speaks of."""
    log = spark.readStream.schema(LOG).parquet(f"{source}/log").where((F.col("kind") == "add") & (F.col("name") == name))

    def added(batch: DataFrame) -> DataFrame | None:
        parts = [f"{source}/{r.value}" for r in batch.select("value").collect()]  # folder names
        return spark.read.parquet(*parts) if parts else None

    return log, added
