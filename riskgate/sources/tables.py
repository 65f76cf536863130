"""Declared schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps column types stable
across files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOGIN_ATTEMPTS = (
    "seq BIGINT, user_id BIGINT, timestamp_unix BIGINT, device_hash BIGINT, "
    "ip_hash BIGINT, geo_hash BIGINT, failed_attempts INT"
)
SESSION_ACTIVITY = (
    "seq BIGINT, session_id BIGINT, user_id BIGINT, event_type INT, "
    "timestamp_unix BIGINT, bytes_transferred BIGINT, endpoint_hash BIGINT"
)
PROFILE_SNAPSHOTS = (
    "restore_seq BIGINT, user_id BIGINT, login_hour_mean DOUBLE, login_hour_m2 DOUBLE, "
    "login_count BIGINT, bytes_per_session_mean DOUBLE, bytes_per_session_variance DOUBLE, "
    "current_risk_score FLOAT, last_seen_unix BIGINT, as_of_unix BIGINT, bloom_filter BINARY"
)
API_REQUESTS = "seq BIGINT, bucket_key BIGINT, timestamp_unix BIGINT"
SIGNED_MESSAGES = "seq BIGINT, hmac_key BINARY, payload BINARY, tag BINARY"
FOREST_FILES = "path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"
MODEL_RELOADS = "seq BIGINT, reload_unix BIGINT, model_path STRING"
DECAY_TICKS = "tick_seq BIGINT, tick_unix BIGINT"

SCHEMAS = {
    "login_attempts": LOGIN_ATTEMPTS,
    "next_logins": LOGIN_ATTEMPTS,
    "session_activity": SESSION_ACTIVITY,
    "profile_snapshots": PROFILE_SNAPSHOTS,
    "api_requests": API_REQUESTS,
    "signed_messages": SIGNED_MESSAGES,
    "forest_files": FOREST_FILES,
    "model_reloads": MODEL_RELOADS,
    "decay_ticks": DECAY_TICKS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
