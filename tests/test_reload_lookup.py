"""The model active at each arrival, against a plain search."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from riskgate.plans.models import with_active_model


@pytest.mark.parametrize("inclusive", [False, True])
def test_last_reload_before_each_row(spark, inclusive):
    # More reloads than would fit a plan, across several blocks.
    reloads = spark.range(12_000).select((F.col("id") * 37).alias("seq"), F.concat(F.lit("m"), F.col("id") % 5).alias("model_path"))
    seqs = list(range(0, 12_000 * 37, 37))
    rows = spark.range(-5, 500_000, 101).select(F.col("id").alias("seq"))
    find = bisect_right if inclusive else bisect_left
    for r in with_active_model(rows, reloads, inclusive).collect():
        k = find(seqs, r.seq)
        assert (r.reload_seq, r.active_path) == ((seqs[k - 1], f"m{(k - 1) % 5}") if k else (None, None))


def test_no_reloads(spark):
    none = spark.createDataFrame([], "seq BIGINT, model_path STRING")
    assert with_active_model(spark.range(3).withColumnRenamed("id", "seq"), none).where("active_path is null").count() == 3
