"""Flags, labels and thresholds shared by reports and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName, as_column, null_to_false

# Reports count one- and two-star reviews as bad; exports and the chi-square test count only
# one-star reviews.
MAX_BAD_SCORE = 2
ONE_STAR = 1

# Late rate thresholds, in percent. A seller is risky above RISKY_LATE_PCT. Overall severity is
# minor below MINOR_LATE_PCT and severe above SEVERE_LATE_PCT.
RISKY_LATE_PCT = 13
MINOR_LATE_PCT = 5
SEVERE_LATE_PCT = 10

HIGH_RISK = "High Risk"


def is_bad_review(max_score: int = MAX_BAD_SCORE) -> Column:
    """Check whether the review score is at most ``max_score``; false for a null score."""
    return null_to_false(F.col("review_score") <= max_score)


def is_one_star() -> Column:
    """Check whether the review score is exactly one star."""
    return null_to_false(F.col("review_score") == ONE_STAR)


def delivery_status(is_late: ColumnOrName = "is_late") -> Column:
    """Label each row as ``Late`` or ``On Time``."""
    return F.when(as_column(is_late), "Late").otherwise("On Time")


def review_tier(is_bad: Column) -> Column:
    """Return the dashboard review tier: bad where ``is_bad`` is true, good for all other rows."""
    return F.when(is_bad, "1-2 Star (Bad)").otherwise("3-5 Star (Good)")


def risk_label(late_pct: ColumnOrName, threshold: float = RISKY_LATE_PCT) -> Column:
    """Return ``High Risk`` if the late rate exceeds the threshold, otherwise ``Normal``."""
    return F.when(as_column(late_pct) > threshold, HIGH_RISK).otherwise("Normal")


def severity(late_pct: ColumnOrName) -> Column:
    """Classify a late rate as ``minor``, ``moderate`` or ``severe``; null if the rate is null."""
    rate = as_column(late_pct)
    return (
        F.when(rate < MINOR_LATE_PCT, "minor")
        .when(rate <= SEVERE_LATE_PCT, "moderate")
        .when(rate > SEVERE_LATE_PCT, "severe")
    )
