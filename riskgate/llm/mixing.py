"""Mixing documents to target weights of soft domains.

Documents belong to domains only by degree.  A classifier trained on a table of
labelled documents predicts each one's domain posteriors; projected-gradient
least squares then finds nonnegative rates at which to take the documents, so
that the expected tokens of every domain match its target.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import cut, documents, free_name, map_texts, same_document, text_key, with_text_key

# Labelled rows that the classifier is fitted on.
LABELLED_ROWS = 10_000

# Shares of the training mix: mostly clean text, a little rough or toxic text.
TARGETS = {"clean": 0.989, "rough": 0.01, "toxic": 0.001}
# Clean documents are taken slightly more than once on average, so none is lost
# and some stand in the mix twice.
CLEAN_RATE = 1.1


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity labels, one row per document;
    conflicting or missing labels count as none."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "rough")
    found = labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")
    return found.groupBy("doc_id").agg(F.min("domain").alias("domain"), F.max("domain").alias("other")).where(
        "domain = other").select("doc_id", "domain")


def telling_words(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> dict[bytes, int]:
    """Words at least twice as frequent in one domain as in each other one, and
    significantly so, with the domain's number.

    A word counts once per domain for each pair of words it follows, so copies
    of one document add nothing.  ``labelled`` (``doc_id, domain``) is a bounded
    sample and is broadcast."""
    words = F.concat(F.array(F.lit(""), F.lit("")), F.split("text", r"[ \t\n\x0B\f\r]+"))
    texts = docs.join(F.broadcast(labelled), "doc_id").where("text is not null").select("domain", words.alias("w0"))
    shifted = F.arrays_zip("w0", *[F.slice("w0", k + 1, 2**31 - 1).alias(f"w{k}") for k in (1, 2)])
    runs = texts.select("domain", F.explode(shifted).alias("run"))
    seen = runs.select("domain", F.col("run.w2").alias("word"), F.xxhash64("run.w0", "run.w1").alias("after")).where("word != ''").distinct()
    words = seen.groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)])
    words = cut(words.where(" + ".join(f"n{k}" for k in range(len(domains))) + " > 4"))
    totals = words.agg(*[F.sum(f"n{k}") for k in range(len(domains))]).first()
    sizes = {d: n for d, n in zip(domains, totals) if n}
    share = {k: (F.col(f"n{k}") + 0.5) / (sizes[d] + 1) for k, d in enumerate(domains) if d in sizes}
    found = {}
    for k in share if len(share) > 1 else ():
        lead = [
            (share[k] - share[j]) / F.sqrt(share[k] / sizes[domains[k]] + share[j] / sizes[domains[j]])
            for j in share if j != k
        ]
        score = F.least(*lead, F.lit(float("inf")))
        often = F.greatest(*[share[j] for j in share if j != k], F.lit(0.0))
        # The words of a bounded number of documents.
        top = words.where(share[k] > 2 * often).select("word", score.alias("score")).where("score > 4")
        found |= {r.word.encode(): k for r in top.collect()}
    return found


def domain_features(docs: DataFrame, words: dict[bytes, int], n_domains: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_tokens`` (words) and ``features``: for every
    domain its telling words in the text, then length and the share of repeats."""

    def features(text: str) -> tuple[int, list[float]]:
        tokens = text.encode().split()
        counts = np.zeros(n_domains)
        for k in filter(lambda k: k is not None, map(words.get, tokens)):
            counts[k] += 1
        n = max(len(tokens), 1)
        return len(tokens), [*np.log1p(counts), *(counts / n), np.log1p(n), 1 - len(set(tokens)) / n]

    def make():
        def work(texts: list[str]) -> list[pa.Array]:
            rows = [features(t) for t in texts]
            return [pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.list_(pa.float64()))]

        return work

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))]
    return map_texts(docs.withColumn("text_key", text_key()), ["doc_id", "text_key"], make, fields)


class SoftmaxClassifier:
    """Multinomial logistic regression, fitted on a bounded sample."""

    def __init__(self, x: np.ndarray, y: np.ndarray, n_classes: int, passes: int = 1000):
        self.centre, self.scale = x.mean(0), x.std(0) + 1e-9
        z = self._inputs(x)
        wanted = np.eye(n_classes)[y]
        self.weights, speed = np.zeros((z.shape[1], n_classes)), 0.0
        for _ in range(passes):
            slope = z.T @ (self._posteriors(z) - wanted) / len(z) + 1e-4 * self.weights
            speed = 0.9 * speed - 0.3 * slope
            self.weights = self.weights + speed

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.centre) / self.scale, -10, 10), np.ones(len(x))])

    def _posteriors(self, z: np.ndarray) -> np.ndarray:
        score = z @ self.weights
        odds = np.exp(score - score.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._posteriors(self._inputs(x))


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_tokens`` and
    ``posteriors``, one probability per domain in the given order.

    At most ``LABELLED_ROWS`` labelled rows are used, chosen by a hash of their
    id.  Without labels of two domains every document belongs to the only
    labelled one, or to the first."""
    sample = cut(labelled.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    words = telling_words(docs, sample, domains)
    measured = cut(domain_features(docs, words, len(domains)))
    rows = measured.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).select("features", "domain").toArrow()
    y = np.array([domains.index(d) for d in rows["domain"].to_pylist()], int)
    if len(set(y)) > 1:
        predict = SoftmaxClassifier(_rows(rows["features"].combine_chunks(), 2 * len(domains) + 2), y, len(domains))
    else:
        only = np.eye(len(domains))[y[0] if len(y) else 0]
        predict = lambda x: np.tile(only, (len(x), 1))
    schema = T.StructType([*measured.schema.fields[:3], T.StructField("posteriors", T.ArrayType(T.DoubleType()))])
    width = 2 * len(domains) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = predict(_rows(b.column("features"), width))
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(list(p), pa.list_(pa.float64()))], names=schema.names)

    return cut(measured.mapInArrow(run, schema).hint("rebalance"))  # few, even parts for the passes to come


def _rates(p: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after all gradient steps so far: a document starts at one and never
    falls below zero."""
    rate = np.ones(len(p))
    for step in steps:
        rate = np.maximum(0.0, rate - p @ step)
    return rate


def fit_rates(members: DataFrame, targets: list[float], whole: int, whole_rate: float, passes: int = 60) -> tuple[DataFrame, list[float]]:
    """``members`` (``n_tokens``, ``posteriors``) with ``rate``, how often to take
    each document so that domain tokens come in the proportions ``targets``; and by how
    much each domain still misses its target, as a share of all tokens wanted.

    The total is set so that domain ``whole`` is taken ``whole_rate`` times.
    Each pass adds up the expected tokens per domain over all documents and
    steps down the least-squares gradient, scaled by the domains' overlap; as a
    document's rate follows from its posteriors and the few numbers of each
    step, no rates need to be stored between passes.  It ends within 0.01 % of
    the totals, or when a pass brings them no closer, as happens with targets that
    no nonnegative rates reach.
    """
    k = len(targets)
    table = members.select("n_tokens", "posteriors")

    def totals(steps: list[np.ndarray], overlap: bool) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                p, n = _rows(b.column("posteriors"), k), b.column("n_tokens").to_numpy()
                sums = (p.T * n) @ p if overlap else (p.T * n) @ _rates(p, steps)
                yield pa.RecordBatch.from_arrays([pa.array([i]) for i in np.ravel(sums)], names=names)

        names = [f"s{i}" for i in range(k * k if overlap else k)]
        found = table.mapInArrow(run, ", ".join(f"{n} double" for n in names)).agg(*[F.sum(n) for n in names]).first()
        return np.array([x or 0.0 for x in found])

    now = totals([], False)
    wanted = np.array(targets) / targets[whole] * now[whole] * whole_rate
    overlap = totals([], True).reshape(k, k)
    inverse = np.linalg.pinv(overlap + 1e-9 * np.trace(overlap) * np.eye(k))
    steps: list[np.ndarray] = []
    gap, last = np.abs(now - wanted).sum(), np.inf
    while len(steps) < passes and gap > 1e-4 * wanted.sum() and gap < 0.99 * last:
        steps.append(inverse @ (now - wanted))
        now = totals(steps, False)
        gap, last = np.abs(now - wanted).sum(), gap

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("rate", pa.array(_rates(_rows(b.column("posteriors"), k), steps)))

    rated = members.mapInArrow(run, T.StructType([*members.schema.fields, T.StructField("rate", T.DoubleType())]))
    return rated, ((now - wanted) / max(wanted.sum(), 1.0)).tolist()


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_tokens``, ``posteriors``
    in the order of ``targets``, ``rate``, ``times`` and ``taken``.

    ``times`` says how many times the mix takes the document: the whole part of
    its rate, and once more if a uniform hash of its text lies below the rest.
    ``taken`` is whether it does at all.  Null and empty texts have no tokens and
    follow their posteriors like the others.

    ``labels`` holds quality and toxicity labels, or ``doc_id, domain`` for domains of any
    other kind.  The first domain, or ``clean`` if there is one, is taken ``CLEAN_RATE`` times.
    A warning names the domains that miss their targets by over 1 % of all tokens.
    """
    domains = list(targets)
    labelled = labels.select("doc_id", "domain") if "domain" in labels.columns else labelled_domains(labels)
    members = domain_posteriors(docs, labelled, domains)
    whole = domains.index("clean") if "clean" in domains else 0
    rated, gaps = fit_rates(members, list(targets.values()), whole, CLEAN_RATE)
    missed = {d: round(g, 4) for d, g in zip(domains, gaps) if abs(g) > 0.01}
    if missed:
        warnings.warn(f"no rates reach the mixing targets; shares of tokens too many or too few: {missed}", stacklevel=2)
    uniform = F.pmod(F.xxhash64("text_key", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    whole = F.floor("rate")
    return rated.withColumn("times", whole + (uniform < F.col("rate") - whole).cast("long")).withColumn("taken", F.col("times") > 0)


def take_mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as many times as it takes
    them, with their columns unchanged."""
    other = mixing_rates(docs, labels, targets).where("times != 1").groupBy("doc_id", "text_key").agg(F.max("times").alias("mix_times"))
    keyed, key = with_text_key(docs)
    times, copy = F.coalesce(other["mix_times"], F.lit(1)).cast("int"), free_name(docs, "mix_copy")
    found = keyed.join(other, same_document(keyed, other, key), "left")
    return found.select(*[keyed[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(True), times)).alias(copy)).drop(copy)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Domain posteriors of every document and the rate at which the training mix takes it."""
    rated = mixing_rates(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    by_domain = [F.col("posteriors")[k].alias(f"p_{d}") for k, d in enumerate(TARGETS)]
    return rated.select("doc_id", "n_tokens", *by_domain, "rate", "times", "taken")
