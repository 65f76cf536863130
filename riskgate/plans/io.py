"""Output locations and table writes shared by the jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

from riskgate.plans.ledger import Ledger


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  Only a ``local[...]`` session without one gets a fresh local
    folder; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="riskgate-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """A stable folder per job and input under the shared folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/riskgate/{job}/{tag}"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the new Parquet table ``path``; an existing one is an error."""
    df.write.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage so a lost
    executor recomputes from the written table instead of the whole plan."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, job: str, root: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables of one run of a job and make them current all at once; returns
    them as written.  Readers find them with ``Ledger(spark, job_dir(...))``."""
    change = Ledger(spark, job_dir(spark, job, root)).change()
    written = {name: change.set(name, df) for name, df in tables.items()}
    change.commit()
    return written


def reference_sql(name: str) -> str:
    """Text of the DuckDB reference query ``name`` kept beside the job code.

    The references state independently what a job returns; tests run them
    over the same raw tables registered as views and compare.
    """
    import os

    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), f"{name}.sql")) as f:
        return f.read()
