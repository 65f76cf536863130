"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints at most 2r bits apart share a variant that is at most r bits
from either.  Every distinct fingerprint emits all its variants within r bits;
those that meet at a variant are compared.  At most as many distinct
fingerprints can meet as there are variants, so no group grows with the data,
and copies of a text count once before anything is emitted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import cut, documents, map_texts, same_document, text_key, with_text_key
from riskgate.llm.components import connected_components

SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a
    signed integer: a bit is 1 if it is set in over half of the shingles' XXH64."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1 :].tolist())], np.uint64)
    total = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * total > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, keep: list[str], shingle_words: int = 3) -> DataFrame:
    """The columns ``keep`` and each text's ``fingerprint``; a null text or one
    without words has fingerprint zero."""

    def make():
        return lambda texts: [pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())]

    return map_texts(docs, keep, make, [T.StructField("fingerprint", T.LongType())])


def close_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect every pair of fingerprints (a distinct column
    ``fingerprint``) within an even ``max_distance``, though not one for each pair.

    All that meet at a variant are within ``max_distance`` of each other, so a
    link to the smallest of them stands for all their pairs.
    """
    if max_distance % 2:
        raise ValueError("ball hashing takes an even distance")
    flips = [sum(1 << i for i in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    balls = fingerprints.select("fingerprint", F.explode(masks).alias("flip")).select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    met = balls.withColumn("b", F.min("a").over(Window.partitionBy("variant")))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return met.where(near).select("a", "b").distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``fingerprint`` and
    ``component``, the smallest fingerprint linked to its own through any chain."""
    marked = cut(fingerprint_documents(docs.withColumn("text_key", text_key()), ["doc_id", "text_key"], shingle_words))
    linked = connected_components(close_links(marked.select("fingerprint").distinct(), max_distance))
    return marked.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "text_key", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each group of
    near-duplicates, columns unchanged.  Rows equal in id and text are one
    document; null ids come last."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = groups.groupBy("component").agg(F.min(key).alias("first")).select("first.doc_id", "first.text_key")
    keyed, text = with_text_key(docs)
    return (
        keyed.join(first, same_document(keyed, first, text), "left_semi")
        .dropDuplicates(["doc_id", text])
        .select(*docs.columns)
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document it is linked to."""
    groups = cut(group_near_duplicates(documents(spark, sf_dir)))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(names, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
