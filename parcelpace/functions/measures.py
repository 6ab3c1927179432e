"""KPI aggregate expressions over the fact table.

The grain is one row per order item, so an order with three items counts three times in every
measure, including the one that reports publish as ``total_orders``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.functions.numbers import percent


def row_count() -> Column:
    """Count all rows."""
    return F.count(F.lit(1))


def late_count() -> Column:
    """Count rows flagged as late."""
    return F.count_if("is_late")


def late_pct() -> Column:
    """Return the percentage of rows flagged as late."""
    return percent(late_count(), row_count())


def mean_delay() -> Column:
    """Return the mean delay in days relative to the promised date; negative means early."""
    return F.avg("delivery_delay")


def mean_distance() -> Column:
    """Return the mean seller-to-customer distance in kilometers."""
    return F.avg("haversine_distance_km")


def mean_score(late: bool | None = None) -> Column:
    """Return the mean review score, optionally restricted to late or on-time rows."""
    score = F.col("review_score")
    return F.avg(score if late is None else F.when(F.col("is_late") == late, score))


def score_gap() -> Column:
    """Return the satisfaction gap: the mean on-time score minus the mean late score."""
    return mean_score(late=False) - mean_score(late=True)
