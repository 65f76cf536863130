"""Quality rules from tokeniser fertility.

A public vocabulary with byte fallback measures each text: characters per
token, the share of tokens that are raw bytes, and the entropy of its tokens.
Each language has a band of usual values per measure and length class, taken
from all of its different texts; a text outside a band is rejected.  Symbol-laden
text costs more tokens per character, text in a foreign script falls back to
bytes, and repetitive text has few distinct tokens.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import cut, documents, map_texts, same_document, text_key, with_text_key
from riskgate.llm.pieces import WordTable, model_bytes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# The measures, and how finely each is counted for its quartiles.
STEPS = {"chars_per_token": 0.01, "byte_share": 0.001, "token_entropy": 0.01}
MEASURES = list(STEPS)
BAND = ["pool", "length_class"]


@dataclass(frozen=True)
class Fences:
    """How far outside the middle half of its class a text may lie.

    A class holds the texts of one language whose token counts share a power of
    two, as short texts vary more.  A band reaches ``reach`` interquartile
    ranges beyond the quartiles, and at least ``slack`` times the median (for
    byte shares, ``byte_slack``).  The upper bands for characters per token and
    entropy are ``looser`` times as wide: text that mixes languages is richer,
    not broken.  Quartiles of few texts are uncertain, so a
    class of n texts has bands wider by the factor ``1 + few / n``.

    Copies of a text count once.  Sources weigh equally, so none sets the norm by
    its size; one with fewer than ``full_source`` texts weighs less in proportion.

    A class of fewer than ``enough`` different texts takes in the nearest lengths
    of its language until it has them, so that no few texts are their own norm.
    If the whole language has too few, its texts are held against all languages
    of its script.
    """

    reach: float = 3.0
    slack: float = 0.05
    byte_slack: float = 0.02
    looser: float = 2.0
    few: float = 10.0
    full_source: int = 20
    enough: int = 100
    min_words: int = 20
    max_repeat_percent: int = 30


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of eight words that occurs twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : n + k]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    edges[repeated] += 1
    edges[repeated + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The figures named in ``COUNTS`` for one text."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def script(text: str) -> str | None:
    """The script of most letters of a text, such as ``LATIN``."""
    names = Counter()
    for c, n in Counter(text).items():
        if c.isalpha():
            names[unicodedata.name(c, "").split(" ")[0]] += n
    return max(names, key=names.get, default=None)


def fertility(table: WordTable, texts: list[str]) -> np.ndarray:
    """One row per text: tokens, byte-fallback tokens and token entropy in bits.
    White space is bytes to any vocabulary and does not count as fallback."""
    coded = table.encode(texts)
    ids, starts = coded.flatten().to_numpy(), coded.offsets.to_numpy()
    n = np.diff(starts)
    text = np.repeat(np.arange(len(texts)), n)
    is_byte = np.fromiter(map(table.model.is_byte, range(table.model.vocab_size())), bool)
    is_byte[[table.model.piece_to_id(f"<0x{ord(c):02X}>") for c in SPACES[1:]]] = False
    n_bytes = np.bincount(text[is_byte[ids]], minlength=len(texts))
    pairs, uses = np.unique(text * len(is_byte) + ids, return_counts=True)
    owner = pairs // len(is_byte)
    share = uses / n[owner]
    entropy = np.bincount(owner, -share * np.log2(share), minlength=len(texts))
    return np.column_stack([n, n_bytes, entropy]).astype(float)


def measure_documents(docs: DataFrame, keep: list[str], model: bytes | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` with the counts, fertility and script of each text;
    ``chars_per_token`` and ``byte_share`` are null for a text without tokens."""
    model = model or model_bytes()

    def make():
        table = WordTable(model)

        def work(texts: list[str]) -> list[pa.Array]:
            counts = np.array([text_counts(t) for t in texts], np.int64)
            n, n_bytes, entropy = fertility(table, texts).T
            none = n == 0
            tokens = np.maximum(n, 1)
            chars = np.array([len(t) for t in texts])
            return [pa.array(c) for c in counts.T] + [
                pa.array(n.astype(np.int64)),
                pa.array(chars / tokens, mask=none), pa.array(n_bytes / tokens, mask=none), pa.array(entropy),
                pa.array(map(script, texts), pa.string())]

        return work

    fields = [T.StructField(c, T.LongType()) for c in [*COUNTS, "n_tokens"]] + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    return map_texts(docs, keep, make, [*fields, T.StructField("script", T.StringType())])


def counted_values(measured: DataFrame) -> DataFrame:
    """How many different texts of each class and source have each value of a
    measure: ``pool`` (the language), ``script_pool``, ``length_class``,
    ``source``, ``measure``, ``step``, ``n``."""
    texts = measured.groupBy(*BAND, "text_key").agg(*[F.max(c).alias(c) for c in ["script", *MEASURES]], F.min("source").alias("source"))
    steps = [F.struct(F.lit(m).alias("measure"), F.round(F.col(m) / step).cast("long").alias("step")) for m, step in STEPS.items()]
    counted = cut(
        texts.select(*BAND, "script", "source", F.inline(F.array(*steps)))
        .groupBy(*BAND, "script", "source", "measure", "step").agg(F.count(F.lit(1)).alias("n"))
    )
    of_script = counted.groupBy("pool", "script").agg(F.sum("n").alias("n"))
    usual_script = of_script.groupBy("pool").agg(F.max(F.struct("n", "script"))["script"].alias("usual"))
    script_pool = F.concat(F.lit("script "), F.coalesce("usual", F.lit("")))
    return counted.drop("script").join(usual_script, "pool").withColumn("script_pool", script_pool).drop("usual")


def with_near_lengths(counted: DataFrame, enough: int) -> DataFrame:
    """``counted`` with the values of the nearest lengths of the same pool added
    to each class that has fewer than ``enough`` texts, until it has them."""
    sizes = counted.where(F.col("measure") == MEASURES[0]).groupBy(*BAND).agg(F.sum("n").alias("n_class"))
    other = sizes.withColumnRenamed("length_class", "from_length")
    distance = F.abs(F.col("length_class") - F.col("from_length"))
    nearer = Window.partitionBy(*BAND).orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
    taken = (
        sizes.drop("n_class").join(other, "pool").withColumn("distance", distance)
        .withColumn("n_nearer", F.coalesce(F.sum("n_class").over(nearer), F.lit(0)))
        .where(F.col("n_nearer") < enough).select(*BAND, "from_length")
    )
    return counted.withColumnRenamed("length_class", "from_length").join(taken, ["pool", "from_length"]).drop("from_length")


def quartiles(counted: DataFrame, full_source: int) -> DataFrame:
    """Per class the number of different texts, ``n_texts``, and the quartiles of
    each measure over them, such as ``byte_share_quartiles``."""
    by_source = counted.groupBy(*BAND, "source", "measure", "step").agg(F.sum("n").alias("n"))
    of_source = F.sum("n").over(Window.partitionBy(*BAND, "measure", "source"))
    # Whole numbers, so that sums do not depend on the order of the rows.
    weight = F.round(1e9 * F.col("n") / F.greatest(of_source, F.lit(full_source))).cast("long")
    weighed = (
        by_source.withColumn("weight", weight)
        .groupBy(*BAND, "measure", "step").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"))
    )
    whole = Window.partitionBy(*BAND, "measure")
    reached = F.sum("weight").over(whole.orderBy("step")) / F.sum("weight").over(whole)
    values = [
        F.array(*[F.min(F.when((F.col("measure") == m) & (F.col("reached") >= q), F.col("step") * step)) for q in (0.25, 0.5, 0.75)])
        .alias(f"{m}_quartiles")
        for m, step in STEPS.items()
    ]
    n_texts = F.sum(F.when(F.col("measure") == MEASURES[0], F.col("n"))).alias("n_texts")
    return weighed.withColumn("reached", reached).groupBy(*BAND).agg(n_texts, *values)


def usual_values(measured: DataFrame, fences: Fences) -> DataFrame:
    """``quartiles`` for each class of a language, from enough texts where the
    language or at least its script has them."""
    counted = counted_values(measured)
    level = F.explode(F.array("pool", "script_pool"))
    both = counted.select(level.alias("pool"), *[c for c in counted.columns if c not in ("pool", "script_pool")])
    found = quartiles(with_near_lengths(both, fences.enough), fences.full_source)
    packed = found.select(*BAND, F.struct(*[c for c in found.columns if c not in BAND]).alias("own"))
    of_script = packed.select(F.col("pool").alias("script_pool"), "length_class", F.col("own").alias("wide"))
    classes = counted.select(*BAND, "script_pool").distinct()
    chosen = F.when(F.col("own.n_texts") < fences.enough, F.col("wide")).otherwise(F.col("own"))
    return (
        classes.join(packed, BAND).join(of_script, ["script_pool", "length_class"])
        .select(*BAND, chosen.alias("chosen")).select(*BAND, "chosen.*")
    )


def judge_documents(docs: DataFrame, fences: Fences = Fences(), model: bytes | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``lang``, counts,
    measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of their words in repeated runs; a null text
    counts as empty and so fails.  The bands of a language are taken from its
    texts that pass; a null language or source is one of its own.
    """
    keyed = docs.withColumn("text_key", text_key())
    for c in ("lang", "source"):
        if c not in docs.columns:
            keyed = keyed.withColumn(c, F.lit(None).cast("string"))
    measured = cut(
        measure_documents(keyed, ["doc_id", "text_key", "lang", "source"], model)
        .withColumn("pool", F.coalesce(F.concat(F.lit("language "), "lang"), F.lit("no language")))
        .withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
        .withColumn(
            "base_failed",
            (F.col("n_words") < fences.min_words)
            | (100 * F.col("n_repeat_words") > fences.max_repeat_percent * F.col("n_words")),
        )
    )
    bands = usual_values(measured.where(~F.col("base_failed")), fences)
    wider = 1 + fences.few / F.col("n_texts")
    inside = F.lit(True)
    for m in MEASURES:
        low, mid, high = (F.col(f"{m}_quartiles")[i] for i in range(3))
        least = F.lit(fences.byte_slack) if m == "byte_share" else fences.slack * mid
        margin = wider * F.greatest(fences.reach * (high - low), least)
        above = margin if m == "byte_share" else fences.looser * margin
        inside &= F.col(m).between(low - margin, high + above)
    judged = measured.join(F.broadcast(bands), BAND, "left")
    return judged.select(
        "doc_id", "text_key", "lang", *COUNTS, "n_tokens", *MEASURES, "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, fences: Fences = Fences(), model: bytes | None = None) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    rejected = judge_documents(docs, fences, model).where(~F.col("kept")).select("doc_id", "text_key").distinct()
    keyed, key = with_text_key(docs)
    return keyed.join(rejected, same_document(keyed, rejected, key), "left_anti").select(*docs.columns)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts, fertility and the keep-or-reject verdict of every document."""
    return judge_documents(documents(spark, sf_dir)).select(
        "doc_id", *COUNTS, "base_failed", "kept", "n_tokens", *MEASURES)
