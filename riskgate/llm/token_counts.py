"""Token counts of documents in flat, unindexed token files.

A token file holds the little-endian ids, of 16 or 32 bits, of one document after
another, each ended by a separator id.  Files are cut into blocks, which different
tasks read and search for separators at once, and a prefix scan over a file's blocks carries the last
separator and the number of documents so far into the next block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
TASK_BYTES = 128 << 20


def separator_blocks(files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS, id_bytes: int = 2) -> DataFrame:
    """``file``, ``block``, ``n`` tokens and ``ends``, the places of separators in the file.

    ``files`` comes from ``token_files``.  Blocks are dealt over all tasks, each of which
    reads only the bytes of its own; what is left at a file's end is no token."""
    from pyarrow import fs

    size = id_bytes * block_tokens
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(total // TASK_BYTES + 1, files.sparkSession.sparkContext.defaultParallelism)
    firsts = F.explode(F.expr(f"sequence(0L, (length - 1) div {size})")).alias("block")
    blocks = files.where(F.col("length") > 0).select("file", "path", "length", firsts).repartition(tasks, "path", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = source = None
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            if row["path"] != opened:
                store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "/", row["path"]))
                opened, source = row["path"], store.open_input_file(path)
            start = row["block"] * size
            raw = source.read_at(min(size, row["length"] - start), start)
            tokens = np.frombuffer(raw, f"<u{id_bytes}", len(raw) // id_bytes)
            ends = np.flatnonzero(tokens == separator) + row["block"] * block_tokens
            yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": [row["block"]], "n": [len(tokens)], "ends": [ends]})

    return blocks.sortWithinPartitions("path", "block").mapInArrow(run, "file string, block long, n long, ends array<long>")


def document_token_counts(files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS, id_bytes: int = 2) -> DataFrame:
    """One row per document: ``file``, ``document`` (from 0 in each file),
    ``first_token`` and ``n_tokens`` without the separator.

    Two separators in a row hold an empty document; tokens after the last
    separator are a document that was not ended; empty files have none."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy(F.desc("block"))
    stitched = separator_blocks(files, separator, block_tokens, id_bytes).select(
        "file", "ends",
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents_before"),
        F.when(F.row_number().over(later) == 1, F.col("n") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("file_tokens"),
    )
    # The end of the file ends a document too, unless a separator stands there.
    last = F.coalesce(F.array_max("ends"), F.col("last_end"))
    unended = F.col("file_tokens").isNotNull() & (last < F.col("file_tokens") - 1)
    closed = stitched.withColumn("ends", F.when(unended, F.concat("ends", F.array("file_tokens"))).otherwise(F.col("ends")))
    starts = F.concat(F.array("last_end"), "ends")
    found = closed.select("file", "documents_before", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("before"), "ends")).alias("k", "document"))
    return found.select(
        "file", (F.col("documents_before") + F.col("k")).alias("document"),
        (F.col("document.before") + 1).alias("first_token"),
        (F.col("document.ends") - F.col("document.before") - 1).alias("n_tokens"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``path`` and ``length`` of the token files in a folder; none is read here."""
    return spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), "path", "length")
