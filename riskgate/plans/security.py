"""Rate-limiting and signature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.signatures import verdict
from riskgate.operators import ratelimit
from riskgate.plans.cleaned import cleaned
from riskgate.plans.io import job_dir, publish
from riskgate.plans.ledger import Ledger
from riskgate.sources import conform
from riskgate.sources.tables import read_table

CAPACITY = 2.0
REFILL_PER_SECOND = 0.5


def valid_request_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests from the cleaned table that all jobs share."""
    return cleaned(spark, root, "api_requests")[0]


def request_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Admit or refuse every valid API request with a per-key token bucket; admissions
    are written as a table."""
    admissions = ratelimit.admit(valid_request_table(spark, root), CAPACITY, REFILL_PER_SECOND)
    return publish(spark, "request_rate_limit", root, admissions=admissions)["admissions"]


def rate_limit_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Requests per API key that each of sixteen bucket settings would admit."""
    return ratelimit.what_if(valid_request_table(spark, root), [(c, r) for c in (1.0, 2.0, 5.0, 10.0) for r in (0.25, 0.5, 1.0, 2.0)])


def rate_limit_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per API key: admitted, refused and how deep the bucket went."""
    return ratelimit.key_summary(ratelimit.admit(valid_request_table(spark, root), CAPACITY, REFILL_PER_SECOND))


def check_messages(messages: DataFrame) -> DataFrame:
    """Verdict per distinct message: valid flag and reason."""
    # The verdict comes first, so no key or payload is shuffled.
    v = verdict(F.col("hmac_key"), F.col("payload"), F.col("tag"))
    return conform.distinct_seq(messages.select("seq", v.alias("reason"))).select(
        "seq", (F.col("reason") == "valid").alias("valid"), "reason")


def signed_message_check(spark: SparkSession, root: str) -> DataFrame:
    """HMAC-SHA256 verdict of every signed message; verified messages and failures are
    written as separate tables."""
    verdicts = check_messages(read_table(spark, root, "signed_messages"))
    change = Ledger(spark, job_dir(spark, "signed_message_check", root)).change()
    checked = change.hold("checked", verdicts)
    written = change.set("verified", checked.where("valid")).unionByName(change.set("message_quarantine", checked.where("not valid")))
    change.commit()
    return written


def signature_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per verification outcome."""
    return check_messages(read_table(spark, root, "signed_messages")).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
