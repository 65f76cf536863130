"""Unsigned 64-bit hash arithmetic on signed BIGINT columns, and the 2,048-bit
known-device filter.

Hashes above 2^63 arrive as negative BIGINTs.  Spark's multiply raises on
overflow under ANSI mode, so the filter's third position uses the reduced form
``((h & 2047) * 433) & 2047``: 433 is 2654435761 mod 2048, and only the low
11 bits of the wrapped product matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILTER_BITS = 2048
FILTER_BYTES = FILTER_BITS // 8
WORD_BYTES = 8
# Multiplier of the third position (Knuth's 2654435761) reduced modulo 2048.
THIRD_POSITION_MULTIPLIER = 2654435761 % FILTER_BITS


def unsigned_mod(h: Column, m: int) -> Column:
    """``h mod m`` with ``h`` read as an unsigned 64-bit value."""
    wrap = (1 << 64) % m
    return F.pmod(F.pmod(h, F.lit(m)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(m))


def filter_positions(h: Column) -> list[Column]:
    """The three bit positions a hash sets in the filter."""
    mask = F.lit(FILTER_BITS - 1)
    low = h.bitwiseAND(mask)
    return [
        low.cast("int"),
        F.shiftrightunsigned(h, 11).bitwiseAND(mask).cast("int"),
        (low * F.lit(THIRD_POSITION_MULTIPLIER)).bitwiseAND(mask).cast("int"),
    ]


def filter_bit(bloom: Column, pos: Column) -> Column:
    """True when bit ``pos`` is set: bit ``pos % 8`` (LSB first) of byte ``pos / 8``.

    False for a position beyond the end of ``bloom`` or a null filter.
    """
    byte = F.substring(bloom, F.floor(pos / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, F.pmod(pos, F.lit(8))) == 1, F.lit(False))


def _filter_of_words(words: list[Column]) -> Column:
    """The filter whose eight-byte pieces are the given BIGINTs, null for an empty piece."""
    digits = [F.lpad(F.hex(F.coalesce(w, F.lit(0).cast("long"))), WORD_BYTES * 2, F.lit("0")) for w in words]
    return F.unhex(F.concat(*digits))


# Spark's own bitmap aggregates keep 4,096 bytes for every group, which are sorted and
# shuffled along.  These keep 256 bytes, as 32 BIGINTs that a hash aggregation updates.


def filter_from_positions(pos: Column) -> Column:
    """Aggregate: the 256-byte filter with every position in ``pos`` set."""
    # Bytes of a piece are read from the left, bits of a byte from the right.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), pos.bitwiseXOR(F.lit(56)).bitwiseAND(F.lit(63)))
    piece = F.shiftright(pos, 6)
    return _filter_of_words([F.bit_or(F.when(piece == i, bit)) for i in range(FILTER_BYTES // WORD_BYTES)])


def filter_union(bloom: Column) -> Column:
    """Aggregate: bitwise OR of filters, as 256 bytes."""
    digits, n = F.rpad(F.hex(bloom), FILTER_BYTES * 2, F.lit("0")), WORD_BYTES * 2
    words = [F.conv(F.substring(digits, i + 1, n), 16, -10).cast("long") for i in range(0, FILTER_BYTES * 2, n)]
    return _filter_of_words([F.bit_or(w) for w in words])


def bits_set(bloom: Column) -> Column:
    return F.bitmap_count(bloom).cast("int")


def empty_filter() -> Column:
    return F.unhex(F.lit("00" * FILTER_BYTES))
