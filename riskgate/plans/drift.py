"""Whether a model still fits: drift of its inputs and scores, and a trial of a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.config import STANDARD_POLICY
from riskgate.functions import rules
from riskgate.functions.clock import utc_hour
from riskgate.operators import forest as forest_ops
from riskgate.operators import logins as ops
from riskgate.operators import profiles as prof
from riskgate.operators.history import with_history
from riskgate.operators.ordered import running_sums
from riskgate.plans import models
from riskgate.plans.cleaned import cleaned
from riskgate.plans.io import job_dir
from riskgate.plans.ledger import Ledger
from riskgate.plans.logins import MODEL_V1, restored_profiles, valid_login_table
from riskgate.plans.training import fit_forest
from riskgate.sources.tables import read_table

INPUTS = ["hour", "failed_attempts", "device", "location", "address", "login_count"]
VALUE_SLICES = 1024


def distances(values: DataFrame) -> DataFrame:
    """Per ``measure`` of ``measure, value, later``: the means of earlier and later rows, and
    the largest difference between their shares of values up to any number (the two-sample
    Kolmogorov-Smirnov distance), exact over all rows.

    Equal values are counted before any shuffle, and the counts are summed up in slices of
    the values' range."""
    counts = values.groupBy("measure", "value").agg(
        F.count_if(~F.col("later")).alias("before"), F.count_if("later").alias("after"))
    total = counts.groupBy("measure").agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.sum("before").alias("n_before"), F.sum("after").alias("n_after"),
        F.sum(F.col("value") * F.col("before")).alias("sum_before"), F.sum(F.col("value") * F.col("after")).alias("sum_after"))
    span = F.greatest(F.col("highest") - F.col("lowest"), F.lit(1e-300))
    part = F.floor((F.col("value") - F.col("lowest")) / span * VALUE_SLICES)
    ranged = counts.join(F.broadcast(total.select("measure", "lowest", "highest")), "measure")  # a row for each measure
    upto = running_sums(ranged, ["measure"], ["value"], part, {"upto_before": F.col("before"), "upto_after": F.col("after")})
    apart = F.abs(F.try_divide("upto_before", "n_before") - F.try_divide("upto_after", "n_after"))
    most = upto.join(F.broadcast(total.select("measure", "n_before", "n_after")), "measure").groupBy("measure").agg(F.max(apart).alias("distance"))
    return total.join(most, "measure").select(
        "measure", F.try_divide("sum_before", "n_before").alias("before_mean"), F.try_divide("sum_after", "n_after").alias("after_mean"), "distance")


def login_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Next month's logins against last month's, for each model input and each valid model's scores."""
    before, after = valid_login_table(spark, root), cleaned(spark, root, "next_logins")[0]
    forests = models.load_valid_forests(spark, root)
    history = with_history(before.unionByName(after), utc_hour(F.col("timestamp_unix")))
    marked = history.join(after.select("seq", F.lit(True).alias("later")), "seq", "left")
    inputs = marked.select(F.coalesce("later", F.lit(False)).alias("later"), *[c.alias(f"f{i}") for i, c in enumerate(ops.features_of(marked))])
    change = Ledger(spark, job_dir(spark, "login_drift_report", root)).change()
    inputs = change.hold("inputs", inputs)
    features = [F.col(f"f{i}") for i in range(len(INPUTS))]
    each = F.array(*[F.struct(F.lit(m).alias("measure"), f.cast("double").alias("value")) for m, f in zip(INPUTS, features)])
    values = inputs.select("later", F.inline(each))
    if forests:
        named = inputs.withColumn("measure", F.explode(F.array(*[F.lit(p) for p in sorted(forests)])))
        _, score = forest_ops.score_with_model(forests, F.col("measure"), features)
        values = values.unionByName(named.select("later", "measure", score.cast("double").alias("value")))
    measures = spark.createDataFrame([(m,) for m in [*INPUTS, *sorted(forests)]], "measure STRING")
    report = change.set("drift", measures.join(distances(values), "measure", "left"))
    change.commit()
    return report


def model_refresh(spark: SparkSession, root: str, trees: int = 50, seed: int = 7) -> DataFrame:
    """A forest trained on last month's logins, written and audited as a model file, and tried on
    next month's logins beside the current model."""
    before, after = valid_login_table(spark, root), cleaned(spark, root, "next_logins")[0]
    current = models.load_valid_forests(spark, root, [MODEL_V1])
    out = job_dir(spark, "model_refresh", root)
    change = Ledger(spark, out).change()
    scored = ops.score_logins(before.unionByName(after), STANDARD_POLICY, forests=current, model_path=F.lit(MODEL_V1),
                              prior=restored_profiles(spark, root))
    inputs = [c.alias(f"f{i}") for i, c in enumerate(ops.features_of(scored))]
    rows = change.hold("scored", scored.select("seq", "user_id", "rule_score", "score", "decision", *inputs))
    name, _, forests = fit_forest(spark, rows.join(before.select("seq"), "seq", "left_semi"), f"{out}/models", trees, seed)
    _, ml = forest_ops.score_with_model(forests, F.lit(name), [F.col(f"f{i}") for i in range(len(INPUTS))])
    trial = rows.join(after.select("seq"), "seq", "left_semi").withColumn("new_ml_score", ml)
    trial = trial.withColumn("new_score", rules.login_score_blend(F.col("rule_score"), F.col("new_ml_score")))
    found = change.set("comparison", trial.select(
        "seq", "user_id", "rule_score", F.col("score").alias("current_score"), F.col("decision").alias("current_decision"),
        "new_ml_score", "new_score",
        rules.access_decision(F.col("new_score"), STANDARD_POLICY.mfa_threshold, STANDARD_POLICY.block_threshold).alias("new_decision")))
    change.set("snapshot_quarantine", prof.quarantined_snapshots(read_table(spark, root, "profile_snapshots")))
    change.commit()
    return found
