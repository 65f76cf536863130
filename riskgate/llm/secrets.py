"""Secret scans with character Markov models, in DataFrame functions alone.

Three patterns find secrets by their form.  Any other long run of credential
characters is judged by two first-order character models, one trained on random
strings and one on ordinary words: a run is a secret if the log-likelihood ratio
of the two speaks clearly for random.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.llm.common import documents, hex_digest

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run of enough characters is the same match as any run filtered by length.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
ASSIGN_VALUE_CHARS = 6
CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"

# Documents, chosen by a hash of their id, whose words and digests train the models.
SAMPLE_DOCUMENTS = 2_000
# Nats by which a run must look more random than ordinary, in all and per character.
MIN_RATIO, MIN_RATIO_PER_CHAR = 12.0, 2.8


def running_sums(sizes: Column, block: int = 512) -> Column:
    """The sums of the values before each position of an integer array; arrays
    are built in blocks, so the cost stays near linear in their length."""

    def before(values: Column, start: Column) -> Column:
        grow = lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v))
        return F.slice(F.aggregate(values, F.array(start), grow), 1, F.size(values))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(block))
    blocks = F.transform(firsts, lambda i: F.slice(sizes, i, block))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, v: a + v))
    return F.flatten(F.zip_with(blocks, before(totals, F.lit(0)), before))


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches as an array of (start, rank, end, kind, value), in
    code points, end exclusive; ``rank`` orders kinds that start together."""
    rank = [*PATTERNS, "random"].index(kind)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)  # what lies before, between and after the matches
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, m: F.length(gap) + F.length(m))
    starts = F.zip_with(running_sums(steps), F.slice(gaps, 1, F.size(found)), lambda before, gap: before + F.length(gap))
    as_span = lambda start, m: F.struct(
        start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(m)).alias("end"), F.lit(kind).alias("kind"), m.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    return F.when(F.size(found) > 0, F.zip_with(starts, found, as_span)).otherwise(none)


def base_spans(text: Column) -> Column:
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGN_VALUE_CHARS
    return F.concat(
        F.filter(spans(text, ASSIGN, "assign"), long_enough),
        spans(text, PATTERNS["access"], "access"),
        spans(text, PATTERNS["hex"], "hex"),
    )


def labelled_strings(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training strings ``value, is_secret`` from at most ``most`` documents: the
    values their assignments hold and digests of their texts in hexadecimal and
    base64 are random.  Ordinary are their other words, and the parts of names that
    programmers make of words: in snake, kebab and camel case, in paths, and numbered."""
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.where("text is not null").join(F.broadcast(ids), "doc_id").select("text")
    digest = F.sha2("text", 256)
    random = F.concat(
        F.array(digest, F.base64(F.unhex(digest)), F.base64(F.unhex(F.sha2(digest, 256)))),
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)))
    ordinary = F.split(F.regexp_replace("text", "|".join(PATTERNS.values()), " "), "[^A-Za-z_-]+")
    words = texts.select(F.explode(ordinary).alias("word")).where("word != ''")
    word, lower = F.col("word"), F.lower("word")
    mark = lambda sign: F.concat(F.lit(sign), lower, F.lit(sign))
    camel = F.concat(lower, F.initcap(lower), F.upper(F.substring(lower, 1, 1)))
    numbered = F.concat(lower, F.pmod(F.xxhash64("word"), F.lit(30)).cast("string"), F.lit("/"))
    names = words.select(F.explode(F.array(word, mark("_"), mark("-"), mark("/"), camel, numbered)), F.lit(False))
    return texts.select(F.explode(random).alias("value"), F.lit(True).alias("is_secret")).union(names)


def likelihood_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of random to ordinary for each pair of characters of
    ``ALPHABET``, row by row, from strings labelled ``value, is_secret``."""
    strings = labelled.groupBy("value", "is_secret").agg(F.count(F.lit(1)).alias("n")).where("length(value) > 1")
    places = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = strings.select("is_secret", "n", "value", places.alias("at")).select(
        "is_secret", "n", F.substring("value", F.col("at"), F.lit(2)).alias("pair"))
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$")).groupBy("is_secret", "pair").agg(F.sum("n").alias("n"))
    counts = {(r.is_secret, r.pair): r.n for r in known.collect()}  # at most one per pair of characters

    def transitions(secret: bool) -> list[list[float]]:
        """Log-probability of each character after each other one; rare pairs
        lean on how common the second character is."""
        table = [[counts.get((secret, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        seen = [sum(column) + 0.5 for column in zip(*table)]
        common = [n / sum(seen) for n in seen]
        return [[math.log((n + 20 * p) / (sum(row) + 20)) for n, p in zip(row, common)] for row in table]

    return [r - o for random, ordinary in zip(transitions(True), transitions(False)) for r, o in zip(random, ordinary)]


def looks_random(value: Column, ratios: list[float]) -> Column:
    """Whether the string's character pairs speak clearly for the random model;
    digits alone are a number."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1
    add = lambda total, i: total + F.element_at(table, place(i) * len(ALPHABET) + place(i + 1) + 1)
    ratio = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), add)
    return value.rlike("[A-Za-z]") & (ratio > MIN_RATIO) & (ratio > MIN_RATIO_PER_CHAR * F.length(value))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``base`` and ``secrets``, arrays of (start, rank, end, kind,
    value) ordered by start: the matches of the patterns, and those together with
    the random runs that touch none of them.

    A null or empty text has none.  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({"base": F.array_sort(base_spans(text)), "secrets": spans(text, CANDIDATE, "random")})
    touches = lambda c: F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    random = F.filter("secrets", lambda c: looks_random(c["value"], ratios) & ~touches(c))
    return found.withColumn("secrets", F.array_sort(F.concat("base", random)))


def joined(found: str) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in every document, with counts by pattern."""
    docs = documents(spark, sf_dir)
    found = find_secrets(docs.select("doc_id", "text"), likelihood_ratios(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), hex_digest(joined("base")).alias("base_sha256"), joined("secrets").alias("spans"))
