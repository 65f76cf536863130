"""Grouping spelling variants: words one edit apart, found by asymmetric q-chunks.

A word is cut into two disjoint chunks, its halves.  One edit leaves one of them whole,
and it then stands in the other word at a place shifted by at most one.  So the shorter
word of a pair contributes its chunks, and the longer word the grams that a chunk of a
word as long, or one character shorter, can meet within that shift.

A half alone is common to many words.  The same argument holds for the half that was
edited, so its own halves are chunks too: a key is a whole half and a quarter of the
other.  Words that meet share three quarters of their characters, and are then compared.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import cut, map_texts

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_USES = 7, 2
# A word is a variant of one at least this many times as frequent.
FORM_RATIO = 10


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word`` and ``n`` of the runs of Latin letters in all texts, A to Z in lower case,
    that are long and frequent enough.  Null and empty texts have none."""
    import re

    def make():
        run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

        def work(texts: list[str]) -> list[pa.Array]:
            # Counts of the whole slice stand in its first row.
            counts = Counter()
            for t in texts:
                counts.update(run.findall(t.encode().lower().decode()))
            rows = [[{"word": w, "n": n} for w, n in counts.items()]] + [None] * (len(texts) - 1)
            return [pa.array(rows, pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))]

        return work

    pair = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    counted = map_texts(docs, [], make, [T.StructField("counts", T.ArrayType(pair))])
    return counted.select(F.inline("counts")).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def keys(word: Column, length: Column, extra: int) -> Column:
    """The chunks of a word of ``length`` characters (``extra`` 0), or the grams of a
    word with ``extra`` more that those chunks can meet: (length, part, kept characters).

    With the word in quarters, an edit in one of them keeps the other three.  Those
    after the edit are shifted by ``extra``."""
    half = F.floor(length / 2)
    bounds = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    found = []
    for part in range(4):
        before = F.substring(word, F.lit(1), bounds[part].cast("int"))
        after = F.substring(word, (bounds[part + 1] + extra + 1).cast("int"), (length - bounds[part + 1]).cast("int"))
        found.append(F.struct(length.alias("length"), F.lit(part).alias("part"), F.concat(before, F.lit(" "), after).alias("kept")))
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: both directions of every pair of distinct words (``word``,
    ``n``) that differ by exactly one inserted, deleted or replaced character."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(keys(F.col("word"), size, 0)))
    grams = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"),
        F.inline(F.concat(keys(F.col("word"), size, 0), keys(F.col("word"), size - 1, 1))))
    met = chunks.join(grams, ["length", "part", "kept"])
    one_order = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = met.where(one_order & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, where following ``form`` from word to word ends.

    Every pass doubles the steps taken, and forms grow more frequent by a factor each
    step, so a few passes reach the end of any chain."""
    links = cut(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = cut(links.join(onward, "root", "left"))
        if further.where("beyond is not null").isEmpty():
            break
        links = further.select("word", F.coalesce("beyond", "root").alias("root"))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word of ``words`` (distinct ``word``, ``n``): ``form``, the most frequent
    word one edit away if it is ``form_ratio`` times as frequent, else null, the first by
    code points among equals; ``form_n``; ``root``, the last of the forms; ``n_near``.

    A null word is no word.  An empty table gives an empty one."""
    words = cut(words.where("word is not null").select("word", "n"))
    best = F.struct((-F.col("near_n")).alias("minus_n"), "near")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(best).alias("best"))
    found = words.join(near, "word", "left").withColumn("near_n", -F.col("best.minus_n"))
    frequent = F.col("near_n") >= form_ratio * F.col("n")
    return with_roots(cut(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n"))))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of a documents table."""
    return group_variants(word_counts(docs)).select("word", "form", "root", "n", "n_near", "form_n")
