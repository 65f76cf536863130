"""The previous row of each key: busy keys cut into blocks, and rows shuffled once."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskgate.operators import ordered


def shuffled_rows(df):
    """How many rows the exchanges of ``df`` wrote when it was collected."""
    def count(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
        return own + sum(count(plan.children().apply(i)) for i in range(plan.children().size()))

    return count(df._jdf.queryExecution().executedPlan())


def test_previous_rows_of_busy_and_quiet_keys(spark):
    rows = [(seq, 1 if seq % 3 else seq // 30, seq * 7 % 11) for seq in range(-90, 600)]
    last, want = {}, {}
    for seq, key, value in rows:
        want[seq], last[key] = last.get(key), value
    df = spark.createDataFrame(rows, "seq BIGINT, key BIGINT, value INT").repartition(5, "value")
    for shift in (0, 2, 5, 62):
        got = ordered.previous_row(df, "key", "seq", ["value"], shift).collect()
        assert len(got) == len(rows) and {r.seq: r.prev_value for r in got} == want


def test_previous_rows_take_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ordered, "KEY_GROUPS", 64, raising=False)
    # Every part of the input holds each key once, so a count by key would shuffle all rows again.
    df = spark.range(0, 4000, 1, 8).select(F.col("id").alias("seq"), (F.col("id") % 500).alias("key"), F.hash("id").alias("value"))
    found = ordered.previous_row(df, "key", "seq", ["value"], 10)
    assert len(found.collect()) == 4000
    assert 4000 <= shuffled_rows(found) < 6000
