"""Tables of a folder that change together or not at all.

A writer puts its tables into a new folder and then adds the rows of one small file to
the log: which folders each table now consists of.  Readers follow the log, so they see
all of a change or none of it.  What a stopped writer leaves behind is never read, and a
repeated run replaces the tables that readers see.  ``Ledger.unused`` names the folders
that no table needs any more; they are the user's to remove.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# kind: "add" appends the folder ``value`` to a table, all "set" rows of a version are a
# table from then on, and "note" keeps a small fact.
LOG = "version BIGINT, kind STRING, name STRING, value STRING"
MERGE_AFTER = 8  # changes of a keyed table before its rows are merged
VERSION = "_version"


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


class Ledger:
    """The committed tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.version, self.notes = 0, {}
        self.added: dict[str, list[str]] = {}
        self.current: dict[str, list[str]] = {}
        self.made: set[str] = set()
        self.replaced: list[list[str]] = []
        if path_exists(spark, self.log):
            rows = spark.read.schema(LOG).parquet(self.log).collect()
            for version in sorted({r.version for r in rows}):
                self._apply(version, [tuple(r)[1:] for r in rows if r.version == version])

    @property
    def log(self) -> str:
        return f"{self.folder}/log"

    def _apply(self, version: int, entries: list[tuple[str, str, str]]) -> None:
        self.version = version
        sets: dict[str, list[str]] = {}
        for kind, name, value in entries:
            if kind == "note":
                self.notes[name] = value
            else:
                (self.added if kind == "add" else sets).setdefault(name, []).append(value)
        self.current |= sets

    def parts(self, name: str) -> list[str]:
        return self.added.get(name, []) + self.current.get(name, [])

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Table ``name`` as last committed; with ``schema``, one never written is empty."""
        parts = [f"{self.folder}/{p}" for p in self.parts(name)]
        if not parts and schema:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*parts)

    def read_keyed(self, name: str, keys: list[str], schema: str) -> DataFrame:
        """The last row of every key of a table kept by ``Change.upsert``."""
        rows = self.read(name, f"{schema}, {VERSION} BIGINT")
        return latest_rows(rows, keys).drop(VERSION) if len(self.parts(name)) > 1 else rows.drop(VERSION)

    def change(self) -> Change:
        return Change(self)

    def unused(self) -> list[str]:
        """Folders that belong to no table: of earlier versions and of runs that stopped."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        used = {p for parts in [*self.added.values(), *self.current.values()] for p in parts}
        runs = [s.getPath() for s in files.listStatus(root) if s.getPath().getName().startswith("run-")]
        found = [f"{r.getName()}/{s.getPath().getName()}" for r in runs for s in files.listStatus(r)]
        return [f"{self.folder}/{p}" for p in found if p not in used]

    def _commit(self, entries: list[tuple[str, str, str]]) -> None:
        version = self.version + 1
        rows = self.spark.createDataFrame([(version, *e) for e in entries], LOG)
        rows.coalesce(1).write.mode("append").parquet(self.log)
        before = {p for parts in self.current.values() for p in parts}
        self._apply(version, entries)
        # Of its own folders, a running writer removes those replaced two changes ago.
        self.replaced.append(sorted(before - {p for parts in self.current.values() for p in parts}))
        if len(self.replaced) > 2:
            self._remove(self.replaced.pop(0))

    def _remove(self, parts: list[str]) -> None:
        for part in filter(self.made.__contains__, parts):
            at = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{part}")
            at.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(at, True)
            self.made.discard(part)


class Change:
    """Tables written to a folder of their own, which ``commit`` makes current."""

    def __init__(self, ledger: Ledger):
        self.ledger, self.run = ledger, f"run-{uuid4().hex}"
        self.entries: list[tuple[str, str, str]] = []
        self.scratch: list[str] = []

    def _write(self, name: str, df: DataFrame) -> str:
        part = f"{self.run}/{name}"
        self.ledger.made.add(part)
        df.write.parquet(f"{self.ledger.folder}/{part}")
        return part

    def _read(self, part: str, df: DataFrame) -> DataFrame:
        return self.ledger.spark.read.schema(df.schema).parquet(f"{self.ledger.folder}/{part}")

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written for this change alone and read back."""
        self.scratch.append(self._write(name, df))
        return self._read(self.scratch[-1], df)

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to table ``name``; returns the added rows as written."""
        self.entries.append(("add", name, self._write(name, df)))
        return self._read(self.entries[-1][2], df)

    def set(self, name: str, df: DataFrame) -> DataFrame:
        """Put ``df`` in the place of table ``name``; returns it as written."""
        self.entries.append(("set", name, self._write(name, df)))
        return self._read(self.entries[-1][2], df)

    def upsert(self, name: str, changed: DataFrame, keys: list[str]) -> DataFrame:
        """Put the rows of ``changed``, one for each key, in the place of those with the same
        ``keys``; returns them as written.  Now and then all rows are merged, so the table
        grows with its keys and not with its changes."""
        version = self.ledger.version + 1
        marked = changed.withColumn(VERSION, F.lit(version).cast("long"))
        parts = self.ledger.parts(name)
        new = self._write(f"{name}-changed" if len(parts) >= MERGE_AFTER else name, marked)
        if len(parts) >= MERGE_AFTER:
            self.scratch.append(new)
            tables = [self._read(p, marked) for p in [*parts, new]]
            self.entries.append(("set", name, self._write(name, latest_rows(reduce(DataFrame.unionByName, tables), keys))))
        else:
            self.entries += [("set", name, p) for p in [*parts, new]]
        return self._read(new, marked).drop(VERSION)

    def note(self, name: str, value: object) -> None:
        self.entries.append(("note", name, str(value)))

    def commit(self) -> None:
        self.ledger._commit(self.entries)
        # Later readers may still use what was only held; it goes with the next changes.
        self.ledger.replaced[-1] += self.scratch


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest version for each key."""
    others = [c for c in rows.columns if c not in keys]
    last = F.max_by(F.struct(*others), VERSION).alias("last")
    return rows.groupBy(*keys).agg(last).select(*keys, "last.*").select(*rows.columns)
