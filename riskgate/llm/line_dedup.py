"""Removing repeated passages by overlapping windows of three lines.

Three consecutive lines of a document form a window.  A window whose lines
stand earlier in the corpus (by document id, then position) is a later
occurrence, and the lines that later occurrences cover go.  Overlapping windows
let one passage of any length be removed as a whole, while lines that are common
alone stay.  A text of one or two lines is one window, so its later copies go too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import documents, free_name, same_document, slices, text_key, with_text_key

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """Each document's windows: ``at`` (document and first line) and the 128-bit
    hash ``h1, h2`` of the lines.  All lines of a shorter text are one window; an
    empty text has none."""
    lines = docs.where("text != ''").select("doc_id", text_key().alias("text_key"), F.split("text", "\n", -1).alias("lines"))
    at_line = F.posexplode(F.arrays_zip(
        F.col("lines").alias("l0"), F.slice("lines", 2, 2**31 - 1).alias("l1"), F.slice("lines", 3, 2**31 - 1).alias("l2")))
    window = ["line.l0", "line.l1", "line.l2"]
    return (
        lines
        .select("doc_id", "text_key", F.size("lines").alias("n"), at_line.alias("pos", "line"))
        .where(F.col("pos") <= F.greatest(F.col("n") - WINDOW, F.lit(0)))
        .select(
            F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "pos").alias("at"),
            F.xxhash64(*window).alias("h1"), F.xxhash64(F.lit(1), *window).alias("h2"))
    )


def later_windows(docs: DataFrame) -> DataFrame:
    """Per document with repeated passages, the first lines of the windows that
    stand earlier in the corpus: ``doc_id``, ``text_key``, ``repeats``."""
    windows = line_windows(docs)
    firsts = (
        windows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
        .where("n > 1").select("h1", "h2", "first")
    )
    later = windows.join(firsts, ["h1", "h2"]).where("at != first")
    return later.groupBy("at.doc_id", "at.text_key").agg(F.collect_set("at.pos").alias("repeats"))


def without_lines(text: str, repeats: np.ndarray) -> tuple[str, int]:
    """The text without the lines of the windows that start at ``repeats``, and their number."""
    lines = text.split("\n")
    covered = np.zeros(len(lines), bool)
    for k in range(min(WINDOW, len(lines))):
        covered[repeats + k] = True
    return "\n".join(line for line, gone in zip(lines, covered) if not gone), int(covered.sum())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``.

    Every row stays; a document that only repeats others is left with an empty
    text, and null texts stay null.  ``n_chars``, where present, is counted
    anew.  Rows equal in id and text are one document and keep the same lines.
    An added column ``n_removed_lines`` says how many went; one of that name in
    the input is replaced.
    """
    docs = docs.drop("n_removed_lines")
    keyed, key = with_text_key(docs)
    later, firsts = later_windows(docs), free_name(docs, "repeats")
    found = keyed.join(later, same_document(keyed, later, key), "left").select(*[keyed[c] for c in docs.columns], later["repeats"].alias(firsts))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_removed_lines", T.LongType())])
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, removed = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
                for i, repeats in enumerate(part.column(firsts)):
                    if repeats.is_valid:
                        texts[i], removed[i] = without_lines(texts[i], np.asarray(repeats.values))
                columns = dict(zip(names, part.columns)) | {"text": pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(removed)], names=[*names, "n_removed_lines"])

    cleaned = found.mapInArrow(run, schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else cleaned


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that stand earlier in the corpus."""
    return remove_repeated_lines(documents(spark, sf_dir))
