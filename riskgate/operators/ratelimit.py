"""Token-bucket admission per key, in arrival order.

Each bucket starts full (``capacity`` tokens, last refill at time 0).  Per
request: ``tokens = min(capacity, tokens + float32(t - last) * rate)`` and
``last = t`` (even when refused); the request is admitted when ``tokens >= 1``
and then costs one token.  There is no lower bound, so a clock that runs
backwards can drive tokens negative.  Arithmetic is float32 throughout.

An admission depends on earlier ones of its key, so requests are folded in order.
But while float32 carries no rounding, tokens are multiples of a small step, and few
levels are possible at any one time.  The requests of busy keys are cut into parts; each
part is first followed from every level at which it may start, then the parts are chained
by one short row each, and at last all parts are folded from their true levels in
different tasks.  A key whose tokens would be rounded stays one part; its rows stream
through with only the bucket in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgate.config import DEFAULT_BLOCK_ROWS
from riskgate.operators.ordered import earlier_max, with_chunks

BEFORE_ALL = -(1 << 63)  # arrival number of the rows that carry earlier tokens
ADMISSIONS = "seq BIGINT, bucket_key BIGINT, allowed BOOLEAN, tokens FLOAT"


class Bucket:
    """One key's bucket state with float32 arithmetic."""

    __slots__ = ("tokens", "last", "capacity", "rate")

    def __init__(self, capacity: float, rate: float, tokens: float | None = None, last: int = 0):
        self.capacity = np.float32(capacity)
        self.rate = np.float32(rate)
        self.tokens = self.capacity if tokens is None else np.float32(tokens)
        self.last = int(last)

    def consume(self, t: int) -> bool:
        tokens = np.float32(self.tokens + np.float32(t - self.last) * self.rate)
        if tokens > self.capacity:
            tokens = self.capacity
        self.last = int(t)
        if tokens >= np.float32(1.0):
            self.tokens = np.float32(tokens - np.float32(1.0))
            return True
        self.tokens = tokens
        return False


def exact_lag(capacity: float, rate: float) -> float:
    """Up to this many seconds behind the latest clock, float32 tokens carry no rounding."""
    parts = max(float(np.float32(x)).as_integer_ratio()[1] for x in (capacity, rate))
    return min(2.0**23, (2.0**24 / parts - capacity) / rate / 2)


def with_parts(requests: DataFrame, settings: list[tuple[float, float]], chunk_rows: int = DEFAULT_BLOCK_ROWS,
               prior: DataFrame | None = None) -> DataFrame:
    """Add ``_part``: the requests of one key with different values can be folded apart once
    the level at which each part starts is known, under every (capacity, rate) of ``settings``.

    Requests of a key that stays whole have part -1.  Others also get ``_last`` and ``_latest``,
    the last and the latest clock before their part, and ``_given``, the key's tokens in ``prior``."""
    exact = max(0.0, min(exact_lag(*s) for s in settings))
    chunked = with_chunks(requests, "bucket_key", chunk_rows)
    t = F.col("timestamp_unix")
    busy = earlier_max(chunked.where("_chunk is not null"), "bucket_key", t, "_before", ["seq"])
    parts = busy.groupBy("bucket_key", "_chunk").agg(
        F.max_by(t, "seq").alias("_end"), F.max(t).alias("_top"), F.min(t).alias("_low"), F.max(F.col("_before") - t).alias("_lag"))
    zero = F.lit(0).cast("long")  # buckets start at time 0
    if prior is None:
        parts = parts.withColumns({"last_refill": zero, "latest": zero, "_given": F.lit(None).cast("float")})
    else:
        parts = parts.join(prior.select("bucket_key", "last_refill", "latest", F.col("tokens").alias("_given")), "bucket_key", "left")
        parts = parts.withColumns({"last_refill": F.coalesce("last_refill", zero), "latest": F.greatest("latest", zero)})
    step, rate = grid(*settings[0]), settings[0][1]
    # Tokens left by requests whose clocks were far behind may lie between the levels.
    on_grid = F.col("_given").isNull() | (
        (F.col("_given") % step == 0) & (F.col("_given") >= (F.col("last_refill") - F.col("latest")) * rate))
    lag = F.greatest("_lag", F.col("latest") - F.col("_low"), F.col("latest") - F.col("last_refill"))
    key = Window.partitionBy("bucket_key")
    before = key.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "bucket_key", "_chunk", "_given", F.coalesce(F.lag("_end").over(key.orderBy("_chunk")), "last_refill").alias("_last"),
        F.greatest(F.max("_top").over(before), "latest").alias("_latest"), F.max(lag).over(key).alias("_lag"), on_grid.alias("_fits"),
    ).where((F.col("_lag") < exact) & F.col("_fits")).drop("_lag", "_fits")
    # One row for each chunk of a busy key.
    found = chunked.join(F.broadcast(starts), ["bucket_key", "_chunk"], "left")
    part = F.when(F.col("_last").isNotNull(), F.col("_chunk")).otherwise(-1)
    return found.select(*requests.columns, part.alias("_part"), "_last", "_latest", "_given")


def grid(capacity: float, rate: float) -> float:
    """The step between the levels that tokens can have while nothing is rounded."""
    return 1.0 / max(float(np.float32(x)).as_integer_ratio()[1] for x in (capacity, rate))


class Levels:
    """Buckets of each setting for every level at which a part may start.  Levels that have
    met stay together, so soon only a few are followed."""

    def __init__(self, settings: list[tuple[float, float]], last: int, latest: int):
        # A bucket last used at its latest clock is not below zero; each second behind costs ``rate``.
        self.lows = [(last - latest) * rate for _, rate in settings]
        own = [np.arange(round((c - low) / grid(c, r)) + 1) * grid(c, r) + low for (c, r), low in zip(settings, self.lows)]
        self.sizes = [len(x) for x in own]
        self.which = np.repeat(np.arange(len(settings)), self.sizes)
        self.tokens, self.slot = np.concatenate(own), np.arange(len(self.which))
        self.capacity, self.rate = np.array(settings, np.float64)[self.which].T
        self.last, self.uses = last, 0

    def consume(self, t: int) -> None:
        tokens = np.minimum(self.tokens + (t - self.last) * self.rate, self.capacity)
        self.tokens, self.last = tokens - (tokens >= 1), t
        self.uses += 1
        if self.uses & (self.uses - 1) == 0 or self.uses % 1024 == 0:
            self.merge()

    def merge(self) -> None:
        _, first, place = np.unique(np.stack([self.which, self.tokens]), axis=1, return_index=True, return_inverse=True)
        self.slot = place.reshape(-1)[self.slot]
        self.which, self.tokens, self.capacity, self.rate = (x[first] for x in (self.which, self.tokens, self.capacity, self.rate))

    def ends(self) -> list[np.ndarray]:
        """Per setting the tokens left, for each starting level from the lowest."""
        return np.split(self.tokens[self.slot].astype(np.float32), np.cumsum(self.sizes)[:-1])


ENDS = "bucket_key BIGINT, _part BIGINT, _setting INT, _last BIGINT, _given FLOAT, _lowest DOUBLE, _ends ARRAY<FLOAT>"
STARTS = "bucket_key BIGINT, _part BIGINT, _setting INT, _last BIGINT, _tokens FLOAT"


def part_starts(parts: DataFrame, settings: list[tuple[float, float]]) -> DataFrame:
    """``seq, bucket_key, timestamp_unix, _part, _left``: a row to come before each part of
    ``with_parts``, with the last clock and each setting's tokens before it."""

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, head, levels = None, None, None

        def rows() -> pd.DataFrame:
            table = [(*current, i, *head, low, e) for i, (low, e) in enumerate(zip(levels.lows, levels.ends()))] if levels else []
            return pd.DataFrame(table, columns=[f.split()[0] for f in ENDS.split(", ")])

        for batch in batches:
            for own, part in batch.groupby(["bucket_key", "_part"], sort=False):
                if own != current:
                    yield rows()
                    first = part.iloc[0]
                    current, head = own, (int(first["_last"]), first["_given"])
                    levels = Levels(settings, int(first["_last"]), int(first["_latest"]))
                for t in part["timestamp_unix"].tolist():
                    levels.consume(t)
        yield rows()

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, tokens = None, 0.0
        for batch in batches:
            left = []
            for key, i, given, low, ends in zip(*[batch[c] for c in ("bucket_key", "_setting", "_given", "_lowest", "_ends")]):
                if (key, i) != current:
                    current, tokens = (key, i), given if given == given else np.float32(settings[i][0])
                left.append(tokens)
                tokens = ends[round((float(tokens) - low) / grid(*settings[i]))]
            yield batch[["bucket_key", "_part", "_setting", "_last"]].assign(_tokens=np.array(left, np.float32))

    cut = parts.where("_part >= 0").select("seq", "bucket_key", "_part", "timestamp_unix", "_last", "_latest", "_given")
    ends = cut.repartition("bucket_key", "_part").sortWithinPartitions("bucket_key", "_part", "seq").mapInPandas(follow, ENDS)
    ordered = ends.repartition("bucket_key", "_setting").sortWithinPartitions("bucket_key", "_setting", "_part")
    each = F.array_sort(F.collect_list(F.struct("_setting", "_tokens")))
    return ordered.mapInPandas(chain, STARTS).groupBy("bucket_key", "_part").agg(
        F.first("_last").alias("timestamp_unix"), each["_tokens"].alias("_left")).withColumn("seq", F.lit(BEFORE_ALL))


def in_order(requests: DataFrame, settings: list[tuple[float, float]], chunk_rows: int, prior: DataFrame | None = None) -> DataFrame:
    """The requests of each key and part in order, after a row with the tokens ``_left`` before
    them unless the bucket is new."""
    requests = requests.select("seq", "bucket_key", "timestamp_unix")
    whole = with_chunks(requests, "bucket_key", chunk_rows).where("_chunk is not null").isEmpty()
    parts = requests.withColumn("_part", F.lit(-1).cast("long")) if whole else with_parts(requests, settings, chunk_rows, prior)
    rows = parts.select("seq", "bucket_key", "timestamp_unix", "_part", F.lit(None).cast("array<float>").alias("_left"))
    if not whole:
        rows = rows.unionByName(part_starts(parts, settings))
    if prior is not None:
        rows = rows.unionByName(prior.select(
            F.lit(BEFORE_ALL).alias("seq"), "bucket_key", F.col("last_refill").alias("timestamp_unix"),
            F.lit(-1).cast("long").alias("_part"), F.array("tokens").alias("_left")))
    return rows.repartition("bucket_key", "_part").sortWithinPartitions("bucket_key", "_part", "seq")


def admit(requests: DataFrame, capacity: float = 2.0, rate: float = 0.5, chunk_rows: int = DEFAULT_BLOCK_ROWS,
          prior: DataFrame | None = None) -> DataFrame:
    """Admission of every valid request (one row per ``seq``).

    ``prior`` (``bucket_key``, ``tokens``, ``last_refill``, ``latest``) holds the buckets that earlier
    requests left, and the latest clock among those; other keys start with a full bucket."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, bucket = None, None
        for b in batches:
            allowed, tokens = [], []
            left = b["_left"].tolist()
            for key, part, t, given in zip(b["bucket_key"].tolist(), b["_part"].tolist(), b["timestamp_unix"].tolist(), left):
                if (key, part) != current:
                    current, bucket = (key, part), Bucket(capacity, rate)
                if given is not None:
                    bucket = Bucket(capacity, rate, given[0], t)
                    allowed.append(False)
                else:
                    allowed.append(bucket.consume(t))
                tokens.append(bucket.tokens)
            found = b[["seq", "bucket_key"]].assign(allowed=np.array(allowed, bool), tokens=np.array(tokens, np.float32))
            yield found[b["_left"].isna()]

    return in_order(requests, [(capacity, rate)], chunk_rows, prior).mapInPandas(fold, ADMISSIONS)


def bucket_states(requests: DataFrame, admissions: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """The buckets after ``requests``, as ``admit`` takes them for ``prior``."""
    clocks = requests.groupBy("bucket_key").agg(F.max_by("timestamp_unix", "seq").alias("last_refill"), F.max("timestamp_unix").alias("latest"))
    found = admissions.groupBy("bucket_key").agg(F.max_by("tokens", "seq").alias("tokens")).join(clocks, "bucket_key")
    if prior is not None:
        found = found.join(prior.select("bucket_key", F.col("latest").alias("_before")), "bucket_key", "left").withColumn(
            "latest", F.greatest("latest", "_before"))
    return found.select("bucket_key", "tokens", "last_refill", "latest")


WHAT_IF = "bucket_key BIGINT, capacity FLOAT, refill_rate FLOAT, requests BIGINT, allowed BIGINT"


def what_if(requests: DataFrame, settings: list[tuple[float, float]], chunk_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per key and (capacity, refill rate), how many valid requests would be admitted.

    One pass over a key's requests in ``seq`` order feeds a bucket per setting."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            table = [(current[0], c, r, n, a) for (c, r), a in zip(settings, allowed)] if n else []
            return pd.DataFrame(table, columns=[f.split()[0] for f in WHAT_IF.split(", ")])

        current, n, allowed, buckets = None, 0, [], []
        for batch in batches:
            for own, part in batch.groupby(["bucket_key", "_part"], sort=False):
                times, left = part["timestamp_unix"].tolist(), part["_left"].iloc[0]
                if own != current:
                    yield rows()
                    current, n, allowed = own, 0, [0] * len(settings)
                    buckets = [Bucket(c, r) for c, r in settings]
                if left is not None:
                    buckets = [Bucket(c, r, tokens, times[0]) for (c, r), tokens in zip(settings, left)]
                    times = times[1:]
                n += len(times)
                allowed = [a + sum(map(b.consume, times)) for a, b in zip(allowed, buckets)]
        yield rows()

    parts = in_order(requests, settings, chunk_rows).mapInPandas(fold, WHAT_IF)
    totals = parts.groupBy("bucket_key", "capacity", "refill_rate").agg(
        F.sum("requests").alias("requests"), F.sum("allowed").alias("allowed"))
    return totals.withColumn("refused", F.col("requests") - F.col("allowed"))


def key_summary(admissions: DataFrame) -> DataFrame:
    """Per key: requests, admitted, refused, lowest tokens and first refused seq."""
    return admissions.groupBy("bucket_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("allowed").alias("allowed"),
        F.count_if(~F.col("allowed")).alias("refused"),
        F.min("tokens").alias("min_tokens"),
        F.min(F.when(~F.col("allowed"), F.col("seq"))).alias("first_refused_seq"),
    )
