"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import random

DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
WORDS = "ring order then stone ever quite river north amber lantern velvet signal copper meadow thistle harbor".split()


def prose(seed: int, words: int = 120, line: int = 12) -> str:
    """Invented prose in lines."""
    rng = random.Random(seed)
    picked = [rng.choice(WORDS) + rng.choice(["", "s", "ly", "ed", "ing"]) for _ in range(words)]
    return "\n".join(" ".join(picked[i : i + line]) + "." for i in range(0, words, line))


def documents(spark, texts):
    """A documents table; ``texts`` are texts or (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], DDL)


ODD = [None, "", " ", "\n\n", "a", "é𝒳 ▁x\0y", "word " * 3000, "no_spaces" * 500, prose(1), prose(1), (None, prose(2)), (7, None)]
