"""Skew-proof ordered operators: previous row, first occurrence and earlier
maximum per key, in arrival (``seq``) order.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into
one task, and one user or session may hold a large share of all rows.  These
operators split a key's rows into *seq blocks* -- ``seq >> shift`` -- so no
window partition holds more than about one block of one key.  What a block needs
from earlier blocks (the last row, first occurrences) is computed from a
small per-(key, block) table built by partial aggregation, and joined back on
``(key, block)``.  Results equal the single-window form for any block size;
the block size only moves work between the two levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgate.config import DEFAULT_BLOCK_ROWS

BLOCK = "_blk"
KEY_GROUPS = 1 << 16  # groups of keys that are counted to find busy keys


def block_shift(df: DataFrame, order: str = "seq", rows_per_block: int = DEFAULT_BLOCK_ROWS) -> int:
    """Choose ``shift`` so that a seq block holds about ``rows_per_block`` rows.

    Reads only the ``order`` column (one aggregate row reaches the driver).
    The width is a power of two so the block id is an exact arithmetic shift.
    """
    lo, hi, n = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if not n or lo is None:
        return 62
    width = max(1, ((hi - lo + 1) * rows_per_block) // n)
    return min(62, width.bit_length() - 1)


def with_block(df: DataFrame, order: str, shift: int) -> DataFrame:
    return df.withColumn(BLOCK, F.shiftright(F.col(order), shift))


def key_group(key: str) -> Column:
    """One of ``KEY_GROUPS`` groups of keys.  A busy key makes its group large, and a count
    by group shuffles few rows where a count by key shuffles nearly all."""
    return F.pmod(F.hash(key), F.lit(KEY_GROUPS))


def blocks_of_busy_keys(df: DataFrame, key: str, order: str, shift: int) -> DataFrame:
    """Add the seq block to rows of keys that may have more rows than a block has on
    average, and null to all others."""
    every = Window.partitionBy()  # one row for each group of keys
    groups = df.groupBy(key_group(key).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    blocks = F.shiftright(F.max("_hi").over(every), shift) - F.shiftright(F.min("_lo").over(every), shift) + 1
    large = groups.select("_group", (F.col("_rows") > F.sum("_rows").over(every) / blocks).alias("_large")).where("_large")
    marked = df.withColumn("_group", key_group(key)).join(F.broadcast(large), "_group", "left")
    return marked.withColumn(BLOCK, F.when(F.col("_large"), F.shiftright(order, shift))).drop("_group", "_large")


def previous_row(df: DataFrame, key: str, order: str, cols: list[str], shift: int) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the values of the previous row of
    the same ``key`` in ``order`` (null on the key's first row).

    The rows are shuffled once; only busy keys are cut into blocks."""
    blocked = blocks_of_busy_keys(df.dropna(subset=[key, order]), key, order, shift)
    row = F.struct(*[F.col(c) for c in cols])
    # One max_by per column keeps primitive aggregation buffers (hash
    # aggregate), and the block's last row is found by partial aggregation
    # before a small shuffle.
    last = blocked.where(F.col(BLOCK).isNotNull()).groupBy(key, BLOCK).agg(*[F.max_by(c, order).alias(c) for c in cols])
    by_block = Window.partitionBy(key).orderBy(BLOCK)
    before = last.select(key, BLOCK, F.lag(row).over(by_block).alias("_prev_block"))
    w = Window.partitionBy(key, BLOCK).orderBy(order)
    # Shuffled before the previous values are put beside each row.
    within = blocked.repartition(key, BLOCK).withColumn("_prev_row", F.lag(row).over(w))
    out = within.join(before, [key, BLOCK], "left")
    prev = F.coalesce(F.col("_prev_row"), F.col("_prev_block"))
    return out.select(*df.columns, *[prev.getField(c).alias(f"prev_{c}") for c in cols])


def earlier_occurrence(rows: DataFrame, key: str, item: str, order: str, shift: int) -> DataFrame:
    """Add ``seen_before``: some row with the same ``(key, item)`` has a smaller ``order``.

    The first occurrence of each (key, item) is found per block by partial
    aggregation, then globally over the small per-block table, and joined back
    on (key, item, block): a hot key is spread over its items and blocks.
    """
    b = with_block(rows, order, shift)
    per_block = b.groupBy(key, item, BLOCK).agg(F.min(order).alias("_block_first"))
    first = per_block.groupBy(key, item).agg(F.min("_block_first").alias("_first"))
    lookup = per_block.join(first, [key, item]).select(key, item, BLOCK, "_first")
    out = b.join(lookup, [key, item, BLOCK])
    return out.select(*rows.columns, (F.col("_first") < F.col(order)).alias("seen_before"))


def with_chunks(rows: DataFrame, key: str, chunk_rows: int) -> DataFrame:
    """Add ``_chunk``: null for keys with up to ``chunk_rows`` rows; the rows of a
    busier key are cut by arrival number, one chunk for each ``chunk_rows`` of them."""
    n, lo, hi = F.count(F.lit(1)), F.min("seq"), F.max("seq")
    size = max(chunk_rows, 1)
    width = F.floor((hi - lo) / F.ceil(n / F.lit(size))) + 1
    # A busy key is in a large group, so only the keys of those are counted one by one.
    large = rows.groupBy(key_group(key).alias("_group")).agg(n.alias("_rows")).where(F.col("_rows") > size).select("_group")
    likely = rows.withColumn("_group", key_group(key)).join(F.broadcast(large), "_group", "left_semi")
    # At most one key for each chunk_rows rows of the table, so the list is small.
    busy = likely.groupBy(key).agg(n.alias("_rows"), lo.alias("_lo"), width.alias("_width")).where(F.col("_rows") > size)
    chunk = F.expr("(seq - _lo) div _width")
    return rows.join(F.broadcast(busy.drop("_rows")), key, "left").withColumn("_chunk", chunk).drop("_lo", "_width")


def earlier_max(chunked: DataFrame, key: str, value: Column, name: str, order: list[str]) -> DataFrame:
    """Add ``name``: the largest ``value`` among the key's rows before each row, null
    if there is none.  ``chunked`` comes from ``with_chunks``."""
    rows = chunked.withColumn("_value", value)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.where("_chunk is not null").groupBy(key, "_chunk").agg(F.max("_value").alias("_top"))
    # One row for each chunk of a busy key, as few as the list of busy keys.
    tops = F.broadcast(tops.select(key, "_chunk", F.max("_top").over(before).alias("_top")))
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.join(tops, [key, "_chunk"], "left").withColumn(name, F.greatest("_top", F.max("_value").over(within)))
    return found.select(*chunked.columns, name)


def running_max(rows: DataFrame, value: str, name: str, order: str, shift: int, start: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` of all rows, of any key, up to each row in
    ``order``, and of ``start``."""
    blocked = with_block(rows, order, shift)
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of the whole table.
    tops = blocked.groupBy(BLOCK).agg(F.max(value).alias("_top")).select(BLOCK, F.max("_top").over(before).alias("_top"))
    within = Window.partitionBy(BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    top = F.greatest(F.max(value).over(within), F.col("_top"), F.lit(start).cast("long"))
    return blocked.join(F.broadcast(tops), BLOCK).withColumn(name, top).select(*rows.columns, name)


def running_sums(rows: DataFrame, key: list[str], order: list[str], stretch: Column, sums: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``sums``: the total over the rows of the same ``key`` up to
    and including each row in ``order``, which differs between the rows of a key.

    ``stretch`` cuts the order into ranges: it never falls as ``order`` rises.  Each stretch
    is summed in a task of its own, and one row for each carries the total on."""
    cut = rows.withColumn("_stretch", stretch)
    before = Window.partitionBy(*key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*key, "_stretch").agg(*[F.sum(v).alias(f"_{c}") for c, v in sums.items()])
    totals = totals.select(*key, "_stretch", *[F.sum(f"_{c}").over(before).alias(f"_{c}") for c in sums])
    within = Window.partitionBy(*key, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = cut.select("*", *[F.sum(v).over(within).alias(c) for c, v in sums.items()]).join(totals, [*key, "_stretch"])
    total = {c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in sums}
    return found.withColumns(total).select(*rows.columns, *sums)


def arrival_in_time_order(rows: DataFrame, time: str, shift: int) -> DataFrame:
    """``rows`` with ``replay_seq``: their numbers from 1 when put in order of ``time``, then
    ``seq``.  One second and one block of arrivals (see ``block_shift``) are numbered together."""
    blocked = with_block(rows, "seq", shift)
    counts = blocked.groupBy(time, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_sums(counts, [], [time, BLOCK], F.floor(F.col(time) / 3600), {"_upto": F.col("_n")})
    within = Window.partitionBy(time, BLOCK).orderBy("seq")
    numbered = blocked.withColumn("_place", F.row_number().over(within)).join(upto, [time, BLOCK])
    return numbered.select(*rows.columns, (F.col("_upto") - F.col("_n") + F.col("_place")).alias("replay_seq"))
