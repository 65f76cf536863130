"""riskgate: authentication-risk scoring on Spark.

Scores login attempts and in-session actions from rules, per-user history and
isolation-forest anomaly scores, keeps per-user profiles (login-hour moments,
a 2,048-bit known-device filter, decayed session risk), rate-limits API keys
with token buckets and verifies HMAC-SHA256 signatures -- as DataFrame jobs
over whole tables and as Structured Streaming queries.
"""

import sys

from pyspark import cloudpickle

from riskgate.config import ScoringPolicy, STANDARD_POLICY

# Functions that run in Python workers travel with the job by value, so the
# executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ScoringPolicy", "STANDARD_POLICY"]
