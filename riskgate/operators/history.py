"""What each login's user had done before it: one pass over the logins of a user
in arrival order, with the logins of busy users cut into chunks.

The logins are shuffled once, by user and chunk.  What a chunk needs from earlier
ones (a filter and three totals) comes first in it as a row of its own, and so does
a restored profile.  Chunks only divide the work; they do not change the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgate.config import DEFAULT_BLOCK_ROWS
from riskgate.functions.hashing import FILTER_BITS, FILTER_BYTES, empty_filter, filter_from_positions, filter_positions
from riskgate.operators.ordered import with_chunks
from riskgate.sources.tables import LOGIN_ATTEMPTS

FLAGS = "known_device BOOLEAN, known_location BOOLEAN"
TOTALS = ["_n", "_s1", "_s2", "_restored"]  # logins, sums of hours and of their squares, logins of a restored profile
BEFORE_ALL = -(1 << 63)  # arrival number of the rows that carry earlier history


def positions(hashes: np.ndarray) -> np.ndarray:
    """(n, 3) filter positions of signed 64-bit hashes read as unsigned."""
    u = hashes.astype(np.int64).view(np.uint64)
    low = (u & np.uint64(2047)).astype(np.int64)
    return np.stack([low, ((u >> np.uint64(11)) & np.uint64(2047)).astype(np.int64), (low * 433) & 2047], axis=1)


def earlier_history(chunked: DataFrame, prior: DataFrame | None) -> DataFrame:
    """``user_id, _chunk, _filter`` and the totals that hold when a chunk starts.  Rows
    without an ``hour`` are no logins and add nothing."""
    places = filter_positions(F.col("device_hash")) + filter_positions(F.col("geo_hash"))
    slots = F.posexplode(F.array(*places)).alias("slot", "pos")
    own = lambda value: F.sum(F.when(F.col("slot") == 0, value).otherwise(0))
    hour = F.col("hour").cast("long")
    chunks = chunked.where("_chunk is not null").select("user_id", "_chunk", "hour", slots).groupBy("user_id", "_chunk").agg(
        filter_from_positions(F.col("pos")).alias("_filter"),
        own(hour.isNotNull().cast("long")).alias("_n"), own(hour).alias("_s1"), own(hour * hour).alias("_s2"), own(F.lit(0)).alias("_restored"))
    if prior is not None:
        zero = F.lit(0).cast("long")
        chunks = chunks.unionByName(prior.select(
            "user_id", F.lit(-1).cast("long").alias("_chunk"), F.coalesce("bloom_filter", empty_filter()).alias("_filter"),
            zero.alias("_n"), zero.alias("_s1"), zero.alias("_s2"), F.coalesce("login_count", zero).alias("_restored")))
    # A user has one row here for each chunk, not for each login.
    upto = Window.partitionBy("user_id").orderBy("_chunk")
    following = F.when(F.col("_chunk") == -1, 0).otherwise(F.lead("_chunk").over(upto)).cast("long")
    whole = upto.rowsBetween(Window.unboundedPreceding, 0)
    return chunks.select(
        "user_id", following.alias("_next"), F.bitmap_or_agg("_filter").over(whole).alias("_filter"),
        *[F.sum(c).over(whole).alias(c) for c in TOTALS],
    ).where("_next is not null").withColumnRenamed("_next", "_chunk").withColumn("_filter", F.substring("_filter", 1, FILTER_BYTES))


def follow_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flags and running totals of rows sorted by user, chunk and arrival; only the
    filter and totals of the last chunk pass from one batch to the next."""
    last, last_bits, last_totals = None, np.zeros(FILTER_BITS, dtype=bool), np.zeros(len(TOTALS), dtype=np.int64)
    for batch in batches:
        if batch.empty:
            continue
        user, chunk = batch["user_id"].to_numpy(), batch["_chunk"].to_numpy()
        starts = np.concatenate([[True], (user[1:] != user[:-1]) | (chunk[1:] != chunk[:-1])])
        group = np.cumsum(starts) - 1
        history = batch["_filter"].notna().to_numpy()

        # Known bits by group: none, those left by the last batch, or its history row.
        given = np.flatnonzero(history)
        bits = np.zeros((len(given) + 2, FILTER_BITS), dtype=bool)
        packed = np.frombuffer(b"".join(batch["_filter"].iloc[given]), dtype=np.uint8).reshape(-1, FILTER_BYTES)
        bits[2:] = np.unpackbits(packed, axis=1, bitorder="little")
        known = np.zeros(group[-1] + 1, dtype=np.int64)
        known[group[given]] = np.arange(len(given)) + 2

        hour = np.where(history, 0, batch["hour"].to_numpy()).astype(np.int64)
        values = np.stack([~history, hour, hour * hour, 0 * hour], axis=1) + batch[TOTALS].to_numpy()
        if last == (user[0], chunk[0]):
            bits[1], known[0] = last_bits, 1
            values[0] += last_totals
        sums = np.cumsum(values, axis=0)
        first = np.flatnonzero(starts)
        sums -= (sums[first] - values[first])[group]

        rows = np.flatnonzero(~history)
        own = group[rows]
        places = np.concatenate(
            [positions(batch["device_hash"].to_numpy()[rows]), positions(batch["geo_hash"].to_numpy()[rows])], axis=1)
        # A place is set if an earlier row of the group in this batch set it, or history did.
        _, at, which = np.unique(own[:, None] * FILTER_BITS + places, return_index=True, return_inverse=True)
        setter = at[which.reshape(-1)].reshape(places.shape) // 6
        seen = (setter < np.arange(len(rows))[:, None]) | bits[known[own][:, None], places]

        last, last_totals = (user[-1], chunk[-1]), sums[-1]
        last_bits = bits[known[-1]].copy()
        last_bits[places[own == group[-1]]] = True
        out = batch.iloc[rows].drop(columns=["_chunk", "_filter", *TOTALS])
        yield out.assign(known_device=seen[:, :3].all(axis=1), known_location=seen[:, 3:].all(axis=1),
                         **{c: sums[rows, i] for i, c in enumerate(TOTALS)})


def with_history(logins: DataFrame, hour: Column, chunk_rows: int = DEFAULT_BLOCK_ROWS, prior: DataFrame | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid logins with ``hour``, ``known_device``, ``known_location`` and, that login
    included, ``login_count``, ``login_hour_mean`` and ``login_hour_m2``.

    A hash is known when strictly earlier logins of the user set all three of its
    positions; devices and locations share one filter, so collisions count as known.
    ``prior`` (user_id, bloom_filter, login_count) is where users start from: its
    filter and count are taken over, while the moments cover these logins alone.
    They come from exact integer sums, so the mean is linear (23 and 1 average to 12).
    ``keep`` names further columns of ``logins``, numbers or flags without nulls, to hand on.
    """
    columns = [*[c.split()[0] for c in LOGIN_ATTEMPTS.split(", ")], *keep]
    chunked = with_chunks(logins.select(*columns), "user_id", chunk_rows).withColumn("hour", hour.cast("int"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("binary")
    rows = chunked.withColumns({"_chunk": F.coalesce("_chunk", zero), "_filter": none, **dict.fromkeys(TOTALS, zero)})
    earlier = earlier_history(chunked, prior)
    filler = {c: F.lit(0).cast(rows.schema[c].dataType) for c in [*columns[2:], "hour"]}
    rows = rows.unionByName(earlier.withColumns({"seq": F.lit(BEFORE_ALL), **filler}))
    ordered = rows.repartition("user_id", "_chunk").sortWithinPartitions("user_id", "_chunk", "seq")
    kept = [f"{c} {logins.schema[c].dataType.simpleString()}" for c in keep]
    schema = ", ".join([LOGIN_ATTEMPTS, *kept, "hour INT", FLAGS, *[f"{c} BIGINT" for c in TOTALS]])
    found = ordered.select(*columns, "hour", "_chunk", "_filter", *TOTALS).mapInPandas(follow_users, schema)

    n, s1, s2, restored = map(F.col, TOTALS)
    spread = n.cast("decimal(38,0)") * s2 - s1.cast("decimal(38,0)") * s1
    return found.withColumns({
        "login_count": n + restored,
        "login_hour_mean": s1 / n.cast("double"),
        "login_hour_m2": spread.cast("double") / n.cast("double"),
    }).drop(*TOTALS)


def follow_profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Filter and totals at each event, from rows sorted by user, chunk and arrival.  Logins
    have an hour of 0 or more; events have neither an hour nor a filter."""
    last, bits, totals = None, np.zeros(FILTER_BITS, dtype=bool), np.zeros(len(TOTALS), dtype=np.int64)
    for batch in batches:
        if batch.empty:
            continue
        user, chunk, hour = (batch[c].to_numpy().astype(np.int64) for c in ("user_id", "_chunk", "hour"))
        given, login = batch["_filter"].to_numpy(), hour >= 0
        event = ~login & batch["_filter"].isna().to_numpy()
        starts = np.concatenate([[last != (user[0], chunk[0])], (user[1:] != user[:-1]) | (chunk[1:] != chunk[:-1])])
        places = np.concatenate([positions(batch["device_hash"].to_numpy()), positions(batch["geo_hash"].to_numpy())], axis=1)
        values = login[:, None] * np.stack([hour * 0 + 1, hour, hour * hour, hour * 0], axis=1) + batch[TOTALS].to_numpy()
        filters, sums = [], []
        # From one start or event to the next, only logins follow.
        bounds = np.unique([0, *np.flatnonzero(starts | event), len(batch)])
        for at, end in zip(bounds, bounds[1:]):
            if starts[at]:
                bits, totals = np.zeros(FILTER_BITS, dtype=bool), np.zeros(len(TOTALS), dtype=np.int64)
                if given[at] is not None:
                    bits = np.unpackbits(np.frombuffer(given[at], dtype=np.uint8), bitorder="little").astype(bool)
            if event[at]:
                filters.append(np.packbits(bits, bitorder="little").tobytes())
                sums.append(totals)
            bits[places[at:end][login[at:end]]] = True
            totals = totals + values[at:end].sum(axis=0)
        last = (user[-1], chunk[-1])
        sums = np.array(sums, dtype=np.int64).reshape(-1, len(TOTALS))
        yield batch.loc[event, ["seq", "user_id"]].assign(bloom_filter=filters, **{c: sums[:, i] for i, c in enumerate(TOTALS)})


def profiles_before(events: DataFrame, logins: DataFrame, hour: Column, chunk_rows: int = DEFAULT_BLOCK_ROWS,
                    prior: DataFrame | None = None) -> DataFrame:
    """For each event (``seq``, ``user_id``), what the user's valid logins of smaller ``seq``
    had made of the profile: ``bloom_filter``, ``login_count``, ``login_hour_mean`` and ``login_hour_m2``.

    Filters start from those of ``prior`` (user_id, bloom_filter, login_count).  The count and
    the moments cover these logins alone; without any the moments are null.  Only logins
    that come before an event of their user are shuffled.
    """
    ends = events.groupBy("user_id").agg(F.max("seq").alias("_end"))
    earlier = logins.withColumn("hour", hour.cast("int")).join(ends, "user_id").where("seq < _end")
    rows = earlier.select("seq", "user_id", "device_hash", "geo_hash", "hour").unionByName(
        events.select("seq", "user_id"), allowMissingColumns=True)
    chunked = with_chunks(rows, "user_id", chunk_rows)
    zero = F.lit(0).cast("long")
    rows = chunked.withColumns({"_chunk": F.coalesce("_chunk", zero), "_filter": F.lit(None).cast("binary"), **dict.fromkeys(TOTALS, zero)})
    begun = earlier_history(chunked, None if prior is None else prior.join(ends, "user_id", "left_semi"))
    rows = rows.unionByName(begun.withColumn("seq", F.lit(BEFORE_ALL)), allowMissingColumns=True)
    rows = rows.fillna({"device_hash": 0, "geo_hash": 0, "hour": -1})
    # An event comes before a login of the same number.
    ordered = rows.repartition("user_id", "_chunk").sortWithinPartitions("user_id", "_chunk", "seq", F.col("hour") >= 0)
    schema = ", ".join(["seq BIGINT, user_id BIGINT, bloom_filter BINARY", *[f"{c} BIGINT" for c in TOTALS]])
    n, s1, s2, _ = map(F.col, TOTALS)
    spread = n.cast("decimal(38,0)") * s2 - s1.cast("decimal(38,0)") * s1
    return ordered.mapInPandas(follow_profiles, schema).select(
        "seq", "user_id", "bloom_filter", n.alias("login_count"),
        F.when(n > 0, s1 / n.cast("double")).alias("login_hour_mean"),
        F.when(n > 0, spread.cast("double") / n.cast("double")).alias("login_hour_m2"))
