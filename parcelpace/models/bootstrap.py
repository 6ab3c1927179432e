"""Order-level bootstrap confidence interval for the satisfaction gap."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import all_not_null
from parcelpace.functions.distributions import Z_95
from parcelpace.functions.measures import row_count
from parcelpace.functions.numbers import ratio, sum_or_zero
from parcelpace.operators.grouping import summarize
from parcelpace.operators.sampling import SEED, uniform_draw

NUM_RESAMPLES = 200

# Poisson(1) CDF, truncated where the tail probability is below the resolution of a uniform draw.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


def satisfaction_gap_interval(
    fact: DataFrame, resamples: int = NUM_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return one row with the on-time vs. late score gap, its standard error and a 95% interval.

    Items in an order share one review, so the resampling unit is the order. Uses the Poisson
    bootstrap: each order gets an independent weight in each resample, so all resamples are
    aggregated in a single pass that shuffles only one row per resample.
    """
    orders = summarize(
        fact.filter(all_not_null("review_score")),
        ["order_id", "is_late"],
        rows=row_count(),
        stars=F.sum("review_score"),
    )
    is_original = F.col("resample") == 0
    resampled_orders = (
        orders.withColumn("order_hash", F.xxhash64("order_id"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("draw", uniform_draw(seed, "order_hash", "resample"))
        .withColumn(
            "copies",
            F.when(is_original, 1).otherwise(_poisson_inverse_cdf(F.col("draw"))),
        )
    )
    gaps = summarize(
        resampled_orders,
        ["resample"],
        orders=row_count(),
        rows=F.sum("rows"),
        gap=_resampled_score(~F.col("is_late")) - _resampled_score(F.col("is_late")),
    )
    observed_gap = F.max(F.when(is_original, F.col("gap")))
    std_error = F.stddev_samp(F.when(~is_original, F.col("gap")))
    return summarize(
        gaps,
        scored_rows=sum_or_zero(F.when(is_original, F.col("rows"))),
        scored_orders=sum_or_zero(F.when(is_original, F.col("orders"))),
        satisfaction_gap=observed_gap,
        std_error=std_error,
        ci_low=observed_gap - Z_95 * std_error,
        ci_high=observed_gap + Z_95 * std_error,
    )


def _poisson_inverse_cdf(draw: Column) -> Column:
    count = F.when(draw < _POISSON_CDF[0], 0)
    for k, probability in enumerate(_POISSON_CDF[1:], start=1):
        count = count.when(draw < probability, k)
    return count.otherwise(len(_POISSON_CDF))


def _resampled_score(in_cohort: Column) -> Column:
    weight = F.when(in_cohort, F.col("copies"))
    return ratio(F.sum(weight * F.col("stars")), F.sum(weight * F.col("rows")))
