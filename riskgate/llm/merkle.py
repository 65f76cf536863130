"""Document fingerprints as Merkle trees.

A text is a tree of sections, their paragraphs (lines) and those paragraphs'
sentences.  The root digest tells whether two texts are equal; where roots
differ, only branches that differ are followed, which measures how alike the
texts are and locates the edits.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.llm.common import documents, slices, text_key

LINE = re.compile(r"[^\n]*\n|[^\n]+")
SENTENCE = re.compile(r".+?(?:[.!?]\s+|$)", re.S)
# Paragraph digests divisible by this end a section, as blank lines do, so that
# an edit moves no boundaries beyond its own section.
SECTION = 8


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def merkle_fingerprint(text: str) -> str:
    """The tree as a string: root digest, then sections parted by ``/``,
    paragraphs by ``|`` and sentences by ``,``, each sentence as the first 8 hex
    digits of its digest and its length.  Equal texts have equal fingerprints."""
    sections, paragraphs = [], []
    written, section = [], []
    for line in LINE.findall(text):
        parts = SENTENCE.findall(line)
        leaves = [_digest(p.encode("utf-8", "surrogatepass")) for p in parts]
        node = _digest(b"".join(leaves))
        paragraphs.append(node)
        section.append(",".join(f"{leaf.hex()[:8]}{len(p)}" for leaf, p in zip(leaves, parts)))
        if node[0] % SECTION == 0 or not line.strip():
            sections.append(_digest(b"".join(paragraphs)))
            written.append("|".join(section))
            paragraphs, section = [], []
    if section:
        sections.append(_digest(b"".join(paragraphs)))
        written.append("|".join(section))
    return f"{_digest(b''.join(sections)).hex()}:{'/'.join(written)}"


def _length(branch: str) -> int:
    return sum(int(leaf[8:]) for leaf in re.split("[/|,]", branch) if leaf)


def _shared(a: list[str], b: list[str], parts: str) -> int:
    """Characters in branches that both lists have; branches that only one has
    are followed down."""
    same = Counter(a) & Counter(b)
    found = sum(_length(branch) * n for branch, n in same.items())
    rest = [list((Counter(x) - same).elements()) for x in (a, b)]
    if parts and all(rest):
        found += _shared(*[[p for branch in r for p in branch.split(parts[0])] for r in rest], parts[1:])
    return found


def likeness(a: str, b: str) -> float:
    """Share of the texts' characters in branches common to both trees: 1 for
    equal texts, 0 for texts that share no sentence."""
    (root_a, tree_a), (root_b, tree_b) = a.split(":"), b.split(":")
    if root_a == root_b:
        return 1.0
    return 2 * _shared(tree_a.split("/"), tree_b.split("/"), "|,") / max(_length(tree_a) + _length(tree_b), 1)


def edited_ranges(a: str, b: str) -> list[tuple[int, int]]:
    """Character ranges of text ``a`` whose sentences text ``b`` does not have."""
    left, at, found = Counter(re.split("[/|,]", b.split(":")[1])), 0, []
    for leaf in re.split("[/|,]", a.split(":")[1]):
        end = at + _length(leaf)
        if left[leaf]:
            left[leaf] -= 1
        elif found and found[-1][1] == at:
            found[-1] = (found[-1][0], end)
        elif end > at:
            found.append((at, end))
        at = end
    return found


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def in_runs(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id, text, run, borrowed`` in descending ``doc_id``, cut into runs.

    Each run lies in one partition, sorted, and ends with a borrowed copy of the
    document that follows it (the very first after the very last).  Ties are
    ordered by a hash of the text; null ids come last.  Only the first key of
    each run passes through the driver."""
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"), F.col("doc_id").cast("double").alias("at"))
    cuts = keyed.approxQuantile("at", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="at", outputCol="bucket", handleInvalid="keep")
    # The extra bucket of null ids comes after the lowest.
    last = F.col("at").isNull()
    placed = bucket.transform(keyed).select(
        "doc_id", "text", "text_key", F.when(last, -1).otherwise(F.col("bucket")).cast("int").alias("run"))
    firsts = placed.groupBy("run").agg(F.max(F.struct("doc_id", "text_key")).alias("first")).collect()
    runs = sorted(r.run for r in firsts)
    before = {run: runs[(i + 1) % len(runs)] for i, run in enumerate(runs)}  # the run that this one follows
    rows = [(r.first["doc_id"], r.first["text_key"], before[r.run]) for r in firsts]
    heads = docs.sparkSession.createDataFrame(rows, "head_id long, head_key long, head_run int")
    head = F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("text_key") == F.col("head_key"))
    borrowed = placed.join(F.broadcast(heads), head).select(
        "doc_id", "text", "text_key", F.col("head_run").alias("run"), F.lit(True).alias("borrowed")).dropDuplicates(["run"])
    own = placed.withColumn("borrowed", F.lit(False))
    return own.unionByName(borrowed).repartition(parts, "run").sortWithinPartitions(
        "run", "borrowed", F.desc_nulls_last("doc_id"), F.desc("text_key")).drop("text_key")


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint every document of sorted runs, its edited text and the next document."""
    previous = None
    for batch in batches:
        for part in slices(batch):
            rows = []
            for row in part.to_pylist():
                text = row["text"] or ""
                tree = merkle_fingerprint(text)
                if previous and previous[0] == row["run"]:
                    _, doc_id, before, own = previous
                    edited = spliced(before, text)
                    other = merkle_fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((doc_id, len(before), digest, own, other, likeness(own, other), likeness(own, tree)))
                previous = (row["run"], row["doc_id"], text, tree)
            if rows:
                names = [c.split()[0] for c in RESULT.split(", ")]
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), schema=_schema(names))


def _schema(names: list[str]) -> pa.Schema:
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
    return pa.schema(list(zip(names, kinds)))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs``: its fingerprint and those of its text
    with the last third replaced by the start of the next document, in
    descending ``doc_id``, and how alike they are.

    A null text counts as empty, has no sentences and equals any other empty
    text; a lone document is followed by itself; an empty table gives no rows."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_runs(docs, parts).mapInArrow(compare_with_edits, RESULT)


def merkle_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and its likeness to an edited text and the next one."""
    return fingerprint_edits(documents(spark, sf_dir))
