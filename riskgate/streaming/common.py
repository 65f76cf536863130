"""Stream sources and how streams are started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskgate.sources.tables import SCHEMAS


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` (``name.parquet`` itself, or the
    parts inside a ``name.parquet`` folder).  A micro-batch takes all files that have
    landed, so that their rows can be put in order, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_table_location(spark, root, name))


def _table_location(spark: SparkSession, root: str, name: str) -> str:
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A single-file table: stream its folder, restricted to this file.
        return path.rsplit("/", 1)[0] + "/" + "{" + name + ".parquet}"
    return path


def run_to_end(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop (resumes from the checkpoint)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run(writer: DataStreamWriter, every: str | None = None) -> list[StreamingQuery]:
    """Process what is available now and stop; or, with ``every`` (such as
    ``"10 seconds"``), start a query that keeps looking for new rows and return it."""
    if every:
        return [writer.trigger(processingTime=every).start()]
    run_to_end(writer)
    return []
