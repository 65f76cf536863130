"""Conform raw event tables: one row per delivered ``seq``, split into valid and
quarantined rows with the first failing check as the reason.

Repeated deliveries carry the same ``seq`` and identical values, so keeping one
row per ``seq`` is a hash aggregation on ``seq`` -- evenly spread however hot a
user, session or key is.  Nothing is reordered or corrected; late rows stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

U32_MAX = 4294967295


def _in_u32(c: Column) -> Column:
    return c.between(0, U32_MAX)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, null when every check passes."""
    expr = None
    for ok, reason in checks:
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def distinct_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per ``seq`` (copies are identical)."""
    return df.dropDuplicates([seq])


def login_reason(df: DataFrame) -> Column:
    cols = ["user_id", "timestamp_unix", "device_hash", "ip_hash", "geo_hash", "failed_attempts"]
    filled = F.lit(True)
    for c in cols:
        filled = filled & F.col(c).isNotNull()
    return _first_failure(
        [
            (filled, "null_field"),
            (_in_u32(F.col("ip_hash")), "ip_out_of_range"),
            (_in_u32(F.col("geo_hash")), "geo_out_of_range"),
            (F.col("failed_attempts").between(0, 255), "failed_out_of_range"),
        ]
    )


def session_reason(df: DataFrame) -> Column:
    cols = ["session_id", "user_id", "event_type", "timestamp_unix", "bytes_transferred", "endpoint_hash"]
    filled = F.lit(True)
    for c in cols:
        filled = filled & F.col(c).isNotNull()
    return _first_failure(
        [
            (filled, "null_field"),
            (_in_u32(F.col("bytes_transferred")), "bytes_out_of_range"),
            (_in_u32(F.col("endpoint_hash")), "endpoint_out_of_range"),
        ]
    )


def request_reason(df: DataFrame) -> Column:
    return _first_failure(
        [(F.col("bucket_key").isNotNull() & F.col("timestamp_unix").isNotNull(), "null_field")]
    )


# Event-type names and their codes; other integer codes are legal unknown types.
EVENT_TYPE_CODES = {
    "LOGIN": 0,
    "API_CALL": 1,
    "FILE_DOWNLOAD": 2,
    "PASSWORD_CHANGE": 3,
    "ADMIN_ACTION": 4,
    "DATA_EXPORT": 5,
    "FAILED_AUTH": 6,
}


def with_event_codes(df: DataFrame, column: str = "event_type") -> DataFrame:
    """Accept session actions whose type is a name or a numeric string: names
    map to their codes, digits are read as codes, anything else becomes null
    (and is quarantined as a null field).  Integer columns pass unchanged."""
    if dict(df.dtypes)[column] != "string":
        return df
    name = F.upper(F.trim(F.col(column)))
    code = None
    for n, c in EVENT_TYPE_CODES.items():
        code = F.when(name == n, F.lit(c)) if code is None else code.when(name == n, F.lit(c))
    code = code.when(name.rlike("^[0-9]{1,9}$"), name.cast("int"))
    return df.withColumn(column, code.cast("int"))


def valid_rows(raw: DataFrame, reason: Callable[[DataFrame], Column]) -> DataFrame:
    """Valid rows, one per ``seq``.

    The validity filter runs before the de-duplication so that Parquet can
    skip null and out-of-range rows early; a copy shares its row's validity.
    """
    return distinct_seq(raw.filter(reason(raw).isNull()))


def quarantined_rows(raw: DataFrame, reason: Callable[[DataFrame], Column]) -> DataFrame:
    """Invalid rows, one per ``seq``, with the ``reason``."""
    return distinct_seq(raw.withColumn("reason", reason(raw)).filter(F.col("reason").isNotNull()))


def valid_logins(raw: DataFrame) -> DataFrame:
    return valid_rows(raw, login_reason)


def valid_sessions(raw: DataFrame) -> DataFrame:
    return valid_rows(raw, session_reason)


def valid_requests(raw: DataFrame) -> DataFrame:
    return valid_rows(raw, request_reason)


def with_reasons(valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Valid and quarantined rows together; ``reason`` is null for valid ones."""
    return valid.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)
