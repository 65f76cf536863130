"""Repairing conversations so that user and assistant take turns.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant.  Turns are aligned to that string at the lowest
cost: kept, given another role, deleted, or preceded by an empty turn.  The alignment is
that of Wagner and Fischer: one table serves every length of the alternating string, as
the shorter ones are its ends.  Ukkonen's bands keep it narrow: a cell whose number of
remaining turns and remaining target turns differ by w costs at least 2w more than the
faults that any repair pays for, so the best cost found so far bounds the width.

A conversation can be very long, so turns are sorted over all tasks and worked on in
stretches.  Each stretch is aligned for every state of the alternation at its ends; one
small row for each stretch then suffices to choose the states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgate.llm.common import cut

STRETCH = 512  # turns aligned at a time
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

# What the turns so far leave to come: START nothing yet, OPEN after a system turn,
# ANSWER after a user turn, FRESH after an assistant turn.
START, OPEN, ANSWER, FRESH = range(4)
# Empty turns that end a conversation; an audit names them like all others.
CLOSING = {START: "", OPEN: "ua", ANSWER: "a", FRESH: ""}

VISIBLE = r"[^\x20\x09-\x0D]"
STEP = "STRUCT<entry: INT, exit: INT, cost: BIGINT, audit: STRING>"
TURN = "STRUCT<role: STRING, text: STRING>"
FAULTS = ["blank", "duplicate", "truncated"]
SUMMARY = "first_turn BIGINT, last_turn BIGINT, turn_numbers BIGINT, " + ", ".join(f"{c} BIGINT" for c in [*FAULTS, "illegal"])


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` with the first fault of each turn: ``blank``
    (nothing visible), ``duplicate`` (role and text stand earlier in the conversation) or
    ``truncated`` (the last visible character ends no sentence), else null.

    Null roles and texts read as one space.  Turns follow ``turn``, nulls first, and equal
    numbers the order of role and text; of equal turns all but one are duplicates."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    value = ["conv_id", "role", "h1", "h2"]
    rows = rows.withColumns({"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text"), "at": F.coalesce("turn", F.lit(-(1 << 63)))})
    firsts = rows.groupBy(*value).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = " AND ".join(f"t.{c} <=> f.{c}" for c in value)
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("at") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.alias("t").join(firsts.alias("f"), F.expr(same), "left").select("t.conv_id", "turn", "t.role", "text", fault.alias("fault"))


def target(remaining: int, last: str) -> str:
    """The role initial with ``remaining`` target turns to go, the last one being ``last``."""
    return last if remaining % 2 else "ua"[last == "u"]


class Alignment:
    """Lowest costs of repairing turns ``(role initial, fault)`` so that their last target
    turn is ``last``: ``cost[i][r]`` for the turns from i on and r target turns."""

    def __init__(self, turns: list[tuple[str, str | None]], last: str, width: int):
        self.turns, self.last = turns, last
        here = {0: 0}  # after its last turn, a stretch inserts nothing
        self.cost = [here]
        usable = 0
        for role, fault in reversed(turns):
            below, here = here, {}
            stays = fault is None or fault == "truncated"
            usable += stays
            for r in range(max(0, usable - width), usable + width + 1):
                best = DELETE + below[r] if r in below else None
                if r:
                    if r - 1 in here and (best is None or INSERT + here[r - 1] < best):
                        best = INSERT + here[r - 1]
                    if stays and r - 1 in below:
                        kept = below[r - 1] + UNFINISHED * (fault is not None) + REROLE * (role != target(r, last))
                        if best is None or kept < best:
                            best = kept
                if best is not None:
                    here[r] = best
            self.cost.append(here)
        self.cost.reverse()

    def audit(self, i: int, r: int) -> str:
        """The first in ASCII order of the cheapest repairs of the turns from ``i`` on."""
        edits = []
        while i < len(self.turns):
            here, below = self.cost[i], self.cost[i + 1]
            if r in below and here[r] == DELETE + below[r]:
                edits.append("D")
                i += 1
            elif r - 1 in here and here[r] == INSERT + here[r - 1]:
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if self.turns[i][0] == target(r, self.last) else "R")
                i, r = i + 1, r - 1
        return "".join(edits)


def repairs(turns: list[tuple[str, str | None]], entry: int, tables: dict[str, Alignment]) -> dict[int, tuple[int, str]]:
    """For each state after the turns the cheapest repair from state ``entry``, as its
    cost and audit; the first in ASCII order among equals, whatever its length."""
    options: dict[int, list[tuple]] = {}

    def add_lengths(i: int, state: int, cost: int, edits: str) -> None:
        wants = "a" if state == ANSWER else "u"
        for last, table in tables.items():
            for r, more in table.cost[i].items():
                if r and target(r, last) == wants:
                    options.setdefault(ANSWER if last == "u" else FRESH, []).append((cost + more, edits, table, i, r))
        if 0 in tables["a"].cost[i]:  # all turns go
            options.setdefault(state, []).append((cost + tables["a"].cost[i][0], edits, tables["a"], i, 0))

    add_lengths(0, entry, 0, "")
    if entry == START:  # a system turn can be kept once all before it are deleted
        for i, (role, fault) in enumerate(turns):
            if role == "s" and fault in (None, "truncated"):
                add_lengths(i + 1, OPEN, DELETE * i + UNFINISHED * (fault is not None), "D" * i + "K")
    least = {leave: min(o[0] for o in found) for leave, found in options.items()}
    return {
        leave: (least[leave], min(edits + table.audit(i, r) for cost, edits, table, i, r in found if cost == least[leave]))
        for leave, found in options.items()}


def align(turns: list[tuple[str, str | None]], entries: list[int]) -> list[dict]:
    """The repairs of a stretch for every state before and after it, those of one entry
    in the ASCII order of their audits."""
    paid = sum(UNFINISHED if f == "truncated" else DELETE for _, f in turns if f is not None)
    width = min(4, len(turns) + 2)
    while True:
        tables = {last: Alignment(turns, last, width) for last in "au"}
        found = {entry: repairs(turns, entry, tables) for entry in entries}
        if width > len(turns) + 1:
            break  # the bands hold the whole tables
        # Ends that the bands leave out delete every turn.  They gain at most one deletion
        # later on, when a system turn can still be kept.
        costs = [by_exit[leave][0] if leave in by_exit else None for by_exit in found.values() for leave in (ANSWER, FRESH)]
        if None not in costs and max(costs) + DELETE < paid + 2 * (width + 1):
            break
        width *= 2
    return [
        {"entry": entry, "exit": leave, "cost": cost, "audit": audit}
        for entry, by_exit in found.items() for leave, (cost, audit) in sorted(by_exit.items(), key=lambda x: x[1][1])]


def apply_audit(turns: list[dict], audit: str, state: int) -> list[dict]:
    """The turns of a stretch after the edits of ``audit``."""
    repaired, left = [], iter(turns)
    for edit in audit:
        if edit == "D":
            next(left)
            continue
        role = "a" if state == ANSWER else "u"
        if edit == "I":
            repaired.append({"role": ROLES[role], "text": ""})
        else:
            turn = next(left)
            if edit == "K" and turn["role"][:1] == "s":
                role = "s"
            repaired.append(turn if edit == "K" else {"role": ROLES[role], "text": turn["text"]})
        state = {"s": OPEN, "u": ANSWER, "a": FRESH}[role]
    return repaired


def stretches(turns: DataFrame) -> DataFrame:
    """The turns of ``with_faults`` in stretches: ``conv_id``, ``part`` and ``stretch``
    (their order), ``turns``, ``steps`` (see ``align``), the first and last role initial
    and what the summary counts."""
    schema = f"conv_id BIGINT, part INT, stretch INT, turns ARRAY<{TURN}>, steps ARRAY<{STEP}>, opening STRING, closing STRING, {SUMMARY}"
    key = ["conv_id", "turn", "role", "text"]

    def summary(conv_id, part: int, k: int, rows: list[dict], first: bool) -> dict:
        initials = [r["role"][:1] for r in rows]
        numbers = [r["turn"] for r in rows if r["turn"] is not None]
        faults = [r["fault"] for r in rows]
        return {
            "conv_id": conv_id, "part": part, "stretch": k, "turns": [{"role": r["role"], "text": r["text"]} for r in rows],
            "steps": align(list(zip(initials, faults)), [START] if first else [START, OPEN, ANSWER, FRESH]),
            "opening": initials[0], "closing": initials[-1], "first_turn": min(numbers, default=None),
            "last_turn": max(numbers, default=None), "turn_numbers": len(set(numbers)),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            **{f: faults.count(f) for f in FAULTS}}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, k, waiting, first = TaskContext.get().partitionId(), 0, [], False
        last = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if waiting and row["conv_id"] != waiting[0]["conv_id"] or len(waiting) == STRETCH:
                    out.append(summary(waiting[0]["conv_id"], part, k, waiting, first))
                    # Only what follows another conversation in the same task surely begins one.
                    first, k, waiting = row["conv_id"] != waiting[0]["conv_id"], k + 1, []
                # Equal turns stand next to each other, over the edges of stretches too.
                equal = last is not None and all(row[c] == last[c] for c in key)
                if equal and row["fault"] != "blank":
                    row["fault"] = "duplicate"
                last = row
                waiting.append(row)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
        if waiting:
            yield pa.RecordBatch.from_pylist([summary(waiting[0]["conv_id"], part, k, waiting, first)], schema=arrow_schema)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    step = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    arrow_schema = pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int32()), ("stretch", pa.int32()), ("turns", pa.list_(turn)), ("steps", pa.list_(step)),
         ("opening", pa.string()), ("closing", pa.string())] + [(c.split()[0], pa.int64()) for c in SUMMARY.split(", ")])
    return turns.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(run, schema)


def choose_states(found: DataFrame) -> DataFrame:
    """``conv_id, part, stretch, entry, audit, ends, cost``: how each stretch is repaired so
    that its whole conversation costs least.  ``ends`` marks the last one of a
    conversation; ``cost`` is that of the whole."""
    schema = "conv_id BIGINT, part INT, stretch INT, entry INT, step INT, ends BOOLEAN, cost BIGINT"
    options = F.transform("steps", lambda s: F.struct(s["entry"], s["exit"], s["cost"]))
    rows = found.select("conv_id", "part", "stretch", options.alias("steps")).repartition("conv_id").sortWithinPartitions("conv_id", "part", "stretch")

    def chain(conv_id, parts: list[dict]) -> Iterator[tuple]:
        after = {state: INSERT * len(turns) for state, turns in CLOSING.items()}
        plans = []
        for row in reversed(parts):
            best: dict[int, tuple[int, int]] = {}
            for i, s in enumerate(row["steps"]):
                entry, leave, cost = s.values()
                if entry not in best or cost + after[leave] < best[entry][0]:
                    best[entry] = cost + after[leave], i
            plans.append(best)
            after = {state: best[state][0] for state in best}
        state = START
        for row, best in zip(parts, reversed(plans)):
            i = best[state][1]
            yield conv_id, row["part"], row["stretch"], state, i, row is parts[-1], after[START]
            state = row["steps"][i]["exit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        out = []
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            out += chain(conv_id, list(parts))
            if len(out) > 10_000:
                yield as_batch(out)
                out = []
        if out:
            yield as_batch(out)

    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]
    names = [c.split()[0] for c in schema.split(", ")]
    as_batch = lambda out: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
    chosen = rows.mapInArrow(run, schema)
    step = F.col("steps")[F.col("step")]
    return found.join(chosen.drop("conv_id"), ["part", "stretch"]).select(
        *[c for c in found.columns if c != "steps"], "entry", "ends", "cost", step["audit"].alias("audit"), step["exit"].alias("exit"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations in stretches of turns: ``conv_id``, ``part`` and ``stretch``
    (their order), ``repaired`` (roles and texts), ``audit`` (the initials of the edits
    Delete, Insert, Keep and Rerole), the ``cost`` of the whole conversation, and counts of
    faults before the repair.

    ``turns`` has ``conv_id, turn, role, text``, any of them null, as ``with_faults`` says;
    other columns are ignored.  Nothing is left of a conversation without a usable turn."""
    chosen = choose_states(cut(stretches(with_faults(turns))))
    fields = [f for f in chosen.schema if f.name not in ("turns", "entry", "exit", "ends")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["turns", "entry", "exit", "ends", "audit"]).to_pylist()
            repaired, audits = [], []
            for r in rows:
                closing = CLOSING[r["exit"]] if r["ends"] else ""
                repaired.append(apply_audit(r["turns"], r["audit"], r["entry"]) + [{"role": ROLES[c], "text": ""} for c in closing])
                audits.append(r["audit"] + "I" * len(closing))
            kept = [batch.column(f.name) for f in fields if f.name != "audit"]
            turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(audits, pa.string()), pa.array(repaired, turn)],
                names=[f.name for f in fields if f.name != "audit"] + ["audit", "repaired"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields if f.name != "audit")
    return chosen.mapInArrow(run, f"{kept}, audit STRING, repaired ARRAY<{TURN}>")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: ``gaps`` in its turn numbers,
    its faults, ``illegal`` neighbours, ``cost``, ``audit``, and the SHA-256 of its repaired
    turns as lines ``role:text``.  Stretches pass one after the other, so that no
    conversation has to fit in memory."""
    import hashlib

    counts = ["gaps", *FAULTS, "illegal", "cost"]
    schema = f"conv_id BIGINT, {', '.join(f'{c} BIGINT' for c in counts)}, audit STRING, repaired_sha256 STRING"
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "stretch")

    def digest(conv_id, parts: Iterator[dict]) -> tuple:
        total, audit, text = dict.fromkeys(counts, 0), [], hashlib.sha256()
        low = high = closing = None
        numbers, any_text = 0, False
        for p in parts:
            for c in [*FAULTS, "illegal"]:
                total[c] += p[c]
            if closing is not None:
                total["illegal"] += closing + p["opening"] not in ("su", "ua", "au")
            if p["first_turn"] is not None:
                numbers += p["turn_numbers"] - (high == p["first_turn"])
                low, high = p["first_turn"] if low is None else low, p["last_turn"]
            closing, total["cost"] = p["closing"], p["cost"]
            audit.append(p["audit"])
            for turn in p["repaired"]:
                text.update((("\n" if any_text else "") + f"{turn['role']}:{turn['text']}").encode())
                any_text = True
        total["gaps"] = 0 if low is None else high - low + 1 - numbers
        return conv_id, *total.values(), "".join(audit), text.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        out = []
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            out.append(digest(conv_id, parts))
            if len(out) == 10_000:
                yield as_batch(out)
                out = []
        if out:
            yield as_batch(out)

    names, types = [c.split()[0] for c in schema.split(", ")], [pa.int64()] * 7 + [pa.string()] * 2
    as_batch = lambda out: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
    return rows.mapInArrow(run, schema)


def with_emptied(digests: DataFrame, conversations: DataFrame) -> DataFrame:
    """``digests`` with a row for every conversation, also those that have no turns left:
    no faults, an empty audit and the hash of the empty text."""
    ids = conversations.select("conv_id").distinct()
    found = ids.alias("c").join(digests.alias("d"), F.expr("c.conv_id <=> d.conv_id"), "left").select("c.conv_id", *digests.columns[1:])
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return found.select("conv_id", *[F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in digests.columns[1:]])
