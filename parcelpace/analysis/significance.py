"""Statistical significance tests for the differences shown in the reports.

The tests treat each item row as an independent observation. Items in the same order share a delay
and review, so p-values are somewhat understated; ``models.bootstrap`` accounts for this clustering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.analysis.sellers import seller_scorecard
from parcelpace.functions.labels import is_one_star
from parcelpace.operators import inference
from parcelpace.operators.grouping import union_with_label
from parcelpace.operators.inference import ALPHA

STRICT_ALPHA = 0.001
TOP_N_STATES = 5
MIN_GROUP_ROWS = 10


def pooled_score_test(fact: DataFrame, alpha: float = STRICT_ALPHA) -> DataFrame:
    """Run Student's t-test on the review scores of on-time versus late deliveries."""
    return inference.student_t_test(fact, "review_score", "is_late", alpha)


def welch_score_test(fact: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Welch's t-test on the review scores of on-time versus late deliveries."""
    return inference.welch_t_test(fact, "review_score", "is_late", alpha)


def one_star_contingency(fact: DataFrame) -> DataFrame:
    """Build a contingency table of observed and expected one-star counts by delivery status."""
    return inference.contingency_table(
        _with_one_star_flag(fact), "is_bad_review", "is_late"
    )


def one_star_dependence_test(fact: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run a chi-square test with Yates' correction on ``one_star_contingency``."""
    flagged = _with_one_star_flag(fact)
    result = inference.chi_square_tests(
        flagged, ["is_bad_review"], "is_late", alpha=alpha
    )
    return result.drop("key", "group_count")


def state_delay_test(
    fact: DataFrame, states: int = TOP_N_STATES, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-way ANOVA on delivery delay across the highest-volume seller states."""
    return inference.one_way_anova(
        fact, "delivery_delay", "seller_state", states, alpha
    )


def hypothesis_test_suite(fact: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run the three tests used by the customer and geographic dashboards, one row per test."""
    results = {
        "welch_t": welch_score_test(fact, alpha),
        "chi_square": one_star_dependence_test(fact, alpha),
        "anova": state_delay_test(fact, alpha=alpha),
    }
    return union_with_label("test_name", results)


def pairwise_states(
    fact: DataFrame, states: int = TOP_N_STATES, alpha: float = ALPHA
) -> DataFrame:
    """Run pairwise comparisons of mean delay between the highest-volume seller states."""
    comparisons = inference.pairwise_means(
        fact, "delivery_delay", "seller_state", states, alpha
    )
    return comparisons.withColumnsRenamed({"key_a": "state_a", "key_b": "state_b"})


def late_rate_homogeneity(
    fact: DataFrame,
    dimensions: Sequence[str] = ("shipping_route", "customer_state", "seller_id"),
    min_rows: int = MIN_GROUP_ROWS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square test of homogeneity on the late rates of each dimension's groups."""
    results = inference.chi_square_tests(
        fact, dimensions, "is_late", min_rows, alpha=alpha
    )
    return results.select(
        F.col("key").alias("dimension"),
        "group_count",
        "n",
        F.col("statistic").alias("chi_square"),
        F.col("df1").cast("bigint").alias("dof"),
        "p_value",
        "reject_h0",
    )


def pearson_tests(
    fact: DataFrame, scorecard: DataFrame | None = None, alpha: float = ALPHA
) -> DataFrame:
    """Test the correlations of distance vs. delay, delay vs. score and seller late rate vs. score.

    Pass a precomputed seller ``scorecard`` if that is cheaper than another scan of ``fact``.
    """
    scorecard = seller_scorecard(fact) if scorecard is None else scorecard
    item_column_pairs = {
        "distance_delay": ("haversine_distance_km", "delivery_delay"),
        "delay_score": ("delivery_delay", "review_score"),
    }
    seller_column_pairs = {"seller_rate_score": ("delay_rate_pct", "avg_review_score")}
    return inference.pearson_tests(fact, item_column_pairs, alpha).union(
        inference.pearson_tests(scorecard, seller_column_pairs, alpha)
    )


def _with_one_star_flag(fact: DataFrame) -> DataFrame:
    return fact.withColumn("is_bad_review", is_one_star())
