"""Personal data found by weak supervision.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
by their form.  Looser candidates (local phone numbers, account numbers, written-out
addresses) are put to several weak labelers: patterns, gazetteers and the words
around them.  Expectation-maximisation estimates how reliable each labeler is
from how they agree over the whole corpus, and a classifier trained on the
resulting labels decides which candidates are personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import cut, documents, hex_digest, map_texts

KINDS = ["email", "ip", "card", "phone", "other"]

# Possessive runs and look-behinds find the same leftmost matches as the plain
# patterns, in time linear in the text.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_AT_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = re.compile(
    r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}"  # account number with country
    r"|[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}\x20?[\[(]dot[\])]\x20?[A-Za-z]{2,10}"
    r"|\(?[0-9]{2,4}\)?[\x20./-]?[0-9]{2,4}[\x20.-][0-9]{3,5})(?![A-Za-z0-9])"
)
MAYBE = re.compile(r"[0-9@]|[\[(]at[\])]")

# Gazetteers: top-level domains, countries of account numbers, words that go
# with personal data and words that go with other numbers.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "it", "uk", "us", "eu", "ch", "at", "nl", "pl"}
COUNTRIES = {"AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL", "PT", "SE"}
CUES = re.compile(r"\b(?:call|phone|tel|telefon|fax|mobile|whatsapp|contact|e?-?mail|iban|account|konto|ssn|passport|reach)\b", re.I)
OTHER_CUES = re.compile(r"(?:\b(?:version|isbn|issn|order|section|figure|page|license|part|item|no|total|year)\b|[$€£#=])\W*$", re.I)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while text.find("@", end) >= 0:
        m = (end and EMAIL.match(text, end)) or EMAIL_AT_START.search(text, end)
        if not m:
            return
        yield m.span()
        end = m.end()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the form patterns, non-overlapping within a kind."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (g.lstrip("0") for g in m.groups()))]
    for m in CARD.finditer(text):
        digits = only_digits(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(only_digits(m[0])) <= 15]


def votes_and_features(text: str, start: int, end: int) -> tuple[list[int], list[bool]]:
    """What each labeler says (1 personal, -1 not, 0 nothing) and what the final
    classifier sees: form and surroundings."""
    value, before = text[start:end], text[max(0, start - 40) : start]
    digits, n_groups = only_digits(value), len(re.findall("[0-9]+", value))
    letters = re.search("[A-Za-z]", value)
    country, written = value[:2] in COUNTRIES, bool(re.search(r"[\[(]at[\])]", value))
    domain = written and re.search("[a-z]+$", value.lower())[0] in DOMAINS
    cue, other = bool(CUES.search(before)), bool(OTHER_CUES.search(before))
    votes = [
        1 if written or (n_groups == 3 and 9 <= len(digits) <= 11) else -1 if len(digits) < 9 else 0,  # form
        1 if country or domain else -1 if letters else 0,  # gazetteers
        1 if cue else 0,  # words before
        -1 if other else 0,
        -1 if len(set(digits)) < 3 and digits else 0,  # made-up numbers
    ]
    return votes, [written, country, cue, other, len(digits) >= 9, n_groups >= 3, len(set(digits)) >= 3, bool(letters)]


def encode(values: list[int]) -> int:
    return sum((v + 1) * 3**i for i, v in enumerate(values))


def candidate_spans(text: str) -> list[dict]:
    """Base spans, and loose candidates that touch none of them, with votes and features."""
    if not MAYBE.search(text):
        return []
    base = base_spans(text)
    found = [{"kind": k, "start": a, "end": b, "votes": None, "features": None} for k, a, b in base]
    taken = sorted((a, b) for _, a, b in base)
    starts = [a for a, _ in taken]
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
    for m in LOOSE.finditer(text):
        i = int(np.searchsorted(starts, m.end()))  # base spans that start before this one ends
        if i and ends[i - 1] > m.start():
            continue
        votes, features = votes_and_features(text, *m.span())
        found.append({"kind": 4, "start": m.start(), "end": m.end(), "votes": encode(votes),
                      "features": sum(f << i for i, f in enumerate(features))})
    return found


def estimate_labels(votes: np.ndarray, n: np.ndarray, passes: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each distinct row of ``votes`` (occurring ``n`` times) is
    personal data, and each labeler's estimated vote distribution for either
    class, by expectation-maximisation from the majority vote."""
    said = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    truth = 1 / (1 + np.exp(-2.0 * votes.sum(1)))
    prior_votes = np.array([[4.0, 3.0, 1.0], [1.0, 3.0, 4.0]])  # labelers are better than chance
    for _ in range(passes):
        weight = np.stack([n * (1 - truth), n * truth])
        table = np.einsum("cr,rlv->clv", weight, said) + prior_votes[:, None, :]
        table /= table.sum(2, keepdims=True)
        share = (weight.sum(1) + 1) / (n.sum() + 2)
        log = np.einsum("clv,rlv->cr", np.log(table), said) + np.log(share)[:, None]
        truth = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return truth, table


def fit_classifier(features: np.ndarray, labels: np.ndarray, n: np.ndarray, passes: int = 2000) -> np.ndarray:
    """Weights (bias last) of a logistic regression on probable labels."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, share = np.zeros(x.shape[1]), n / max(n.sum(), 1)
    for _ in range(passes):
        weights -= 1.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - labels)) + 1e-3 * weights)
    return weights


N_VOTES, N_FEATURES = 5, 8
SPAN = T.ArrayType(T.StructType([T.StructField(f, T.IntegerType()) for f in ("kind", "start", "end", "votes", "features")]))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``spans``, an array of (kind, start,
    end) by kind as in ``KINDS``, then start, in code points, end exclusive.

    Every base match is in it, and every looser candidate that the classifier
    takes for personal data.  Null and empty texts have none.
    """
    arrow = pa.list_(pa.struct([(f.name, pa.int32()) for f in SPAN.elementType]))
    work = lambda texts: [pa.array([candidate_spans(t) for t in texts], arrow)]
    found = cut(map_texts(docs, keep, lambda: work, [T.StructField("candidates", SPAN)]))
    # At most one row per combination of votes and features, however many spans.
    seen = found.select(F.explode("candidates").alias("c")).where("c.kind = 4").groupBy("c.votes", "c.features").count().collect()
    wanted = lambda c: c["kind"] < 4
    if seen:
        votes = np.array([[r.votes // 3**i % 3 - 1 for i in range(N_VOTES)] for r in seen])
        features = np.array([[r.features >> i & 1 for i in range(N_FEATURES)] for r in seen])
        n = np.array([r["count"] for r in seen], float)
        labels, _ = estimate_labels(votes, n)
        weights = fit_classifier(features, labels, n)
        score = lambda c: sum(
            (F.shiftright(c["features"], i).bitwiseAND(1) * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
        wanted = lambda c: (c["kind"] < 4) | (score(c) > 0)
    plain = F.transform(F.filter("candidates", wanted), lambda c: F.struct(c["kind"], c["start"], c["end"]))
    return found.withColumn("spans", F.array_sort(plain)).drop("candidates")


def joined(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where personal data stands in every document, with counts by pattern."""
    found = find_personal_data(documents(spark, sf_dir), ["doc_id"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *map(count, range(4)), hex_digest(joined(base)).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
