"""What the text operators share: bounded Arrow slices, document keys and
lineage cuts in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.plans.io import shared_dir

# Text that a Python worker works on at a time; a longer text is a slice alone.
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds at most ``limit`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    keep: list[str],
    make: Callable[[], Callable[[list[str]], list[pa.Array]]],
    fields: list[T.StructField],
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and new ``fields`` worked out from each text.

    ``make()`` runs once per task and returns the function that turns a list of
    texts (null reads as empty) into one Arrow array per field.  A kept column
    named like a new field gives way to it.
    """
    names = [f.name for f in fields]
    kept = [c for c in dict.fromkeys(keep) if c not in names]
    schema = T.StructType([docs.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch):
                new = work([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + new, names=kept + names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def text_key(text: str = "text") -> Column:
    """With ``doc_id``, the key of a document: rows equal in both are one document."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with ``text_key`` in a column of its own, and that column's name."""
    name = free_name(docs, "text_key")
    return docs.withColumn(name, text_key()), name


def same_document(docs: DataFrame, other: DataFrame, key: str = "text_key") -> Column:
    """Whether rows of ``docs``, with their text key in column ``key``, are those that
    ``other`` names by ``doc_id`` and ``text_key``."""
    return docs["doc_id"].eqNullSafe(other["doc_id"]) & (docs[key] == other["text_key"])


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost
    executor costs no recomputation of what came before."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
