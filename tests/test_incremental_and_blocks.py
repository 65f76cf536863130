"""Resumed runs equal one run; results do not depend on block size."""

from __future__ import annotations

import pandas as pd

from risk_tables import table_root
from riskgate.config import STANDARD_POLICY
from riskgate.operators import logins as login_ops
from riskgate.operators import sessions as session_ops
from riskgate.sources import conform
from riskgate.sources.tables import read_table


def frame(df, cols):
    return df.select(*cols).toPandas().sort_values(cols[0]).reset_index(drop=True)


def test_login_scores_do_not_depend_on_chunk_size(spark):
    root = table_root("sf0.001")
    valid = conform.valid_logins(read_table(spark, root, "login_attempts"))
    cols = login_ops.DECISION_COLUMNS + ["login_count", "login_hour_mean", "login_hour_m2"]
    one = frame(login_ops.score_logins(valid, STANDARD_POLICY), cols)
    for chunk_rows in (1, 7, 60):
        pd.testing.assert_frame_equal(frame(login_ops.score_logins(valid, STANDARD_POLICY, chunk_rows), cols), one)


def test_session_scores_do_not_depend_on_block_size_or_partitions(spark):
    root = table_root("sf0.001")
    valid = conform.valid_sessions(read_table(spark, root, "session_activity"))
    cols = ["seq", "velocity", "score", "decision", "elapsed"]
    one = frame(session_ops.score_sessions(valid, STANDARD_POLICY, 62), cols)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for shift in (0, 45, 52):
            pd.testing.assert_frame_equal(frame(session_ops.score_sessions(valid, STANDARD_POLICY, shift), cols), one)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
