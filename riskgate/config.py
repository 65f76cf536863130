"""Scoring policy: thresholds, decay and the clock used for hour-of-day rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringPolicy:
    """Decision thresholds and profile decay.

    Thresholds are compared in float32, as the scores are: ``score < mfa`` is
    ALLOW, ``score < block`` is MFA_REQUIRED, anything else BLOCK (ties
    escalate).  ``decay_rate`` is the fraction of current risk removed per tick
    and ``tick_interval_sec`` the tick spacing used when ticks are derived from
    a clock instead of a tick table.  ``timezone`` is the IANA zone whose wall
    clock gives the login hour.
    """

    mfa_threshold: float
    block_threshold: float
    decay_rate: float
    tick_interval_sec: int
    timezone: str = "UTC"


# The policy the monthly jobs run with: MFA from 0.3, block from 0.45, 10% decay
# per hourly tick, hours on the UTC clock.
STANDARD_POLICY = ScoringPolicy(
    mfa_threshold=0.3, block_threshold=0.45, decay_rate=0.1, tick_interval_sec=3600
)

# Rows of the whole input per seq block in the skew-proof ordered operators
# (see riskgate.operators.ordered).  A key never has more rows than this in one
# window partition, however hot it is.
DEFAULT_BLOCK_ROWS = 1 << 20

# As-of instant of the end-of-month profile snapshot: 2024-04-01 00:00 UTC.
MONTH_END_UNIX = 1711929600
