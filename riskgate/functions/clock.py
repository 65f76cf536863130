"""Clock helpers on whole Unix seconds, independent of the session time zone.

Every helper is exact for any time within 2^53 seconds of the epoch: the
quotients are whole numbers before they pass through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div_seconds(t: Column, n: int) -> Column:
    """floor(t / n) as BIGINT."""
    return ((t - F.pmod(t, F.lit(n))) / F.lit(n)).cast("long")


def utc_hour(t: Column) -> Column:
    """Hour 0-23 of ``t`` on the UTC clock."""
    return floor_div_seconds(F.pmod(t, F.lit(86400)), 3600).cast("int")


def local_hour(t: Column, tz: str) -> Column:
    """Hour 0-23 of ``t`` on the wall clock of IANA zone ``tz``.

    Goes through TIMESTAMP_NTZ so the session time zone never enters.
    """
    if tz.upper() in ("UTC", "ETC/UTC", "GMT", "Z"):
        return utc_hour(t)
    ntz = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_add("SECOND", t, ntz))
    return F.hour(wall)


def utc_day(t: Column) -> Column:
    """UTC calendar date of ``t``."""
    return F.date_from_unix_date(floor_div_seconds(t, 86400).cast("int"))


def utc_hour_start(t: Column) -> Column:
    """Start of the UTC hour containing ``t``, as a TIMESTAMP instant."""
    return F.timestamp_seconds(t - F.pmod(t, F.lit(3600)))
