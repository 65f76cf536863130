"""Token archives, spelling variants and conversation repair against brute force, on small made-up rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskgate.llm import conversations, spelling, token_archive
from text_rows import ODD, documents, prose


# ---------------------------------------------------------------- token archive


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(token_archive.tokenizer_file())


TRICKY = [
    "a  b", " lead", "trail  ", "x \n y\n\n z", "don't  <|endoftext|> stop", "tab\t tab", "é𝒳   wide  space", "　 漢字 かな", "'s 's  's",
    "line\n  indented\r\n end ", "\x1c \x1d a", "a ᠎ b", " ", "   ", "\n \n",
]


def test_words_encode_as_the_library_does(tokenizer):
    coder = token_archive.ByteTokens(token_archive.tokenizer_file())
    rng = random.Random(4)
    texts = TRICKY + ["".join(rng.choice(" \n\tab'sé.,9< ") for _ in range(40)) for _ in range(400)] + [t if isinstance(t, str) else "" for t in ODD]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    ids = lambda coded: [np.frombuffer(c, "<u2").tolist() for c in coded]
    assert ids(coder.encode(texts)) == want
    assert ids(coder.encode(texts, 0)) == [w + [0] for w in want]


def test_tasks_of_a_worker_share_one_coder():
    text = token_archive.tokenizer_file()
    first = token_archive.byte_tokens(text)
    first.encode(["some words"])
    again = token_archive.byte_tokens(token_archive.tokenizer_file())
    assert again is first and "words" in again.words


def test_words_met_again_are_encoded_once():
    coder = token_archive.ByteTokens(token_archive.tokenizer_file())
    coder.KEPT_WORDS, model, asked = 40, coder.model, []

    class Model:
        def tokenize(self, piece):
            asked.append(piece)
            return model.tokenize(piece)

    coder.model = Model()
    for i in range(20):
        coder.encode([f"the harbour{'.,;:'[i % 4]} " + " ".join(f"{a}{b}new" for a in "abcdefghijklmnopqrst"[i] for b in "abcdefghijklmnopqrst")])
    assert asked.count("Ġharbour") == 1
    assert len(coder.words) + len(coder.older) < 200


def test_archive_gives_every_document_back(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_archive, "FILE_BYTES", 200_000)
    texts = [*ODD, *TRICKY, *[prose(i, 30 + i) for i in range(60)]]
    docs = documents(spark, texts).withColumns({"file": F.lit("old"), "start": F.lit(1), "text_key": F.lit("x")})
    token_archive.write_archive(docs, str(tmp_path))
    index = token_archive.read_index(spark, str(tmp_path))
    rows = token_archive.read_archive(index, str(tmp_path)).orderBy("start").collect()
    ids = [np.frombuffer(r.tokens, "<u4").tolist() for r in rows]
    assert [r.start for r in rows] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    want = Counter((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0) for r in docs.collect())
    assert Counter((r.doc_id, *i) for r, i in zip(rows, ids)) == want
    one = token_archive.read_archive(index.where("doc_id = 20"), str(tmp_path)).collect()
    assert [(r.doc_id, r.start, r.tokens) for r in one] == [(r.doc_id, r.start, r.tokens) for r in rows if r.doc_id == 20]


def test_archive_of_an_empty_table(spark, tmp_path):
    token_archive.write_archive(documents(spark, []), str(tmp_path))
    assert token_archive.read_archive(token_archive.read_index(spark, str(tmp_path)), str(tmp_path)).count() == 0


# ---------------------------------------------------------------- spelling variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(1)
    counts = {}
    for _ in range(60):  # made-up words and some one or two edits away
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 11)))
        counts[word] = rng.choice([3, 50, 900, 20000])
        for _ in range(3):
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + "ÿ" + word[i:], word[:i] + "a" + word[i + 1 :]])
            if len(word) > 3:
                counts[word] = rng.choice([2, 2, 30, 400])
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word STRING, n BIGINT")
    got = {r.word: r for r in spelling.group_variants(table).collect()}
    assert set(got) == set(counts)
    forms = {}
    for w, n in counts.items():
        found = [v for v in counts if near(w, v)]
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
        assert (got[w].n, got[w].n_near, got[w].form) == (n, len(found), forms[w])
        assert got[w].form_n == (counts[forms[w]] if forms[w] else None)
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Éclair× ÉCLAIRS9éclairs abcdefg ABCDEFG", "abcdefg" * 3, "seventy seventy_Seventy", "short short", "𝒳abcdefg"]
    got = {r.word: r.n for r in spelling.word_counts(documents(spark, texts)).collect()}
    assert got == {"abcdefg": 3, "seventy": 3}
    assert spelling.spelling_variants(documents(spark, [])).count() == 0


# ---------------------------------------------------------------- conversations


def cheapest_repair(turns):
    """Cost and first audit of (initial, fault) turns, by trying every edit in every state."""

    @cache
    def rest(i, state, inserted):
        options = [(0, "")] if i == len(turns) and state in ("start", "fresh") else []
        after = {"start": "answer", "open": "answer", "fresh": "answer", "answer": "fresh"}[state]
        wants = "a" if state == "answer" else "u"
        if inserted < 2:
            cost, audit = rest(i, after, inserted + 1)
            options.append((cost + 2, "I" + audit))
        if i < len(turns):
            role, fault = turns[i]
            cost, audit = rest(i + 1, state, 0)
            options.append((cost + 3, "D" + audit))
            if fault in (None, "truncated"):
                cost, audit = rest(i + 1, after, 0)
                options.append((cost + 2 * (role != wants) + (fault is not None), ("K" if role == wants else "R") + audit))
                if role == "s" and state == "start":
                    cost, audit = rest(i + 1, "open", 0)
                    options.append((cost + (fault is not None), "K" + audit))
        return min(options, default=(10**9, ""))

    return rest(0, "start", 0)


# Made-up chat turns.
def made_up_conversation(rng, n):
    texts = ["Yes.", "No!", "Why", " ", "", "Fine?\n", "and then", "ok.", "Sure. "]
    return [(rng.choice([None, *range(n + 1)]), rng.choice("system user assistant tool user assistant user assistant".split() + [None]),
             rng.choice([None, *texts, *[f"{k}." for k in range(20)]])) for _ in range(n)]


@pytest.mark.parametrize("stretch", [512, 3, 1])
def test_conversation_repairs_equal_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    talks = {i: made_up_conversation(rng, rng.randint(1, 12)) for i in range(150)}
    talks[150] = [(i, ["user", "assistant"][i % 2], f"{i}.") for i in range(300)] + [(7, "user", "7.")] * 5
    rows = [(i, *t, "x") for i, turns in talks.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, cost STRING")
    got = {r.conv_id: r for r in conversations.conversation_digests(conversations.repair_conversations(table)).collect()}
    assert set(got) == set(talks)
    for i, turns in talks.items():
        turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0], t[1], t[2].encode()))
        seen, faults = set(), []
        for _, role, text in turns:
            visible = text.strip(" \t\n\v\f\r")
            faults.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
            seen.add((role, text))
        initials = [r[:1] for _, r, _ in turns]
        cost, audit = cheapest_repair(tuple(zip(initials, faults)))
        r = got[i]
        assert (r.cost, r.audit) == (cost, audit)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, _, _ in turns if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Well?"), (1, 3, "assistant", ""), (2, 0, "user", " ")]  # made-up chat
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    got = {r.conv_id: r for r in conversations.repair_conversations(table).collect()}
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Well?")]
    assert (got[1].audit, got[1].cost, got[2].audit, got[2].repaired) == ("KKRD", 5, "D", [])
    both = conversations.with_emptied(conversations.conversation_digests(conversations.repair_conversations(table.where("conv_id = 1"))), table)
    empty = both.where("conv_id = 2").first()
    assert (empty.audit, empty.cost, empty.repaired_sha256[:8]) == ("", 0, "e3b0c442")
    assert conversations.repair_conversations(table.limit(0)).count() == 0
