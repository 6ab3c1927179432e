"""Single-row KPI summaries for the exploration and impact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelpace.analysis.concentration import sellers_and_states_needed
from parcelpace.analysis.customers import ltv_at_risk
from parcelpace.analysis.reviews import gap_measures, lift_measures
from parcelpace.analysis.sellers import risky_seller_count
from parcelpace.analysis.significance import STRICT_ALPHA
from parcelpace.analysis.trends import coverage_measures, lateness_measures
from parcelpace.operators.grouping import attach_scalar_columns, summarize
from parcelpace.operators.inference import (
    student_t_test_from_stats,
    two_sample_aggregates,
)


def network_overview(fact: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Summarize fact table coverage, network-wide lateness and the number of risky sellers."""
    network_stats = summarize(fact, **coverage_measures(), **lateness_measures())
    return attach_scalar_columns(network_stats, risky_seller_count(scorecard))


def delay_impact(fact: DataFrame) -> DataFrame:
    """Summarize delay concentration and the impact on review scores, complaints and lifetime value.

    Scans the fact table three times, for the global, per-seller and per-customer aggregations.
    """
    gap_aggs = gap_measures()
    lift_aggs = lift_measures()
    cohort_stats = summarize(
        fact,
        **gap_aggs,
        **lift_aggs,
        **two_sample_aggregates("review_score", "is_late"),
    )
    review_impact = student_t_test_from_stats(cohort_stats, STRICT_ALPHA).selectExpr(
        *gap_aggs,
        "statistic AS t_statistic",
        "p_value",
        "reject_h0 AS significant",
        *lift_aggs,
    )
    ltv_impact = ltv_at_risk(fact, units=("rows",)).select("total_ltv_at_risk")
    return attach_scalar_columns(
        review_impact, sellers_and_states_needed(fact), ltv_impact
    )
