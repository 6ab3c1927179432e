"""Queries for hypothesis tests and fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelpace.analysis import sellers, significance
from parcelpace.jobs import scoring
from parcelpace.jobs.preparation import read_fact_columns
from parcelpace.jobs.reporting import HYPOTHESIS_INPUT_COLUMNS, check_hypotheses
from parcelpace.models import (
    bootstrap,
    clusters,
    forecasts,
    hubs,
    regressions,
    seller_effects,
)
from parcelpace.plans.lookups import Lookup
from parcelpace.queries.inputs import get_cleaned_stage, load_fact_rows, order_rows
from parcelpace.sources.raw import SourceDir, Sources
from parcelpace.sources.scratch import new_scratch_path


def hypothesis_test_suite(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Run Welch's t-test, the chi-square test and one-way ANOVA."""
    return check_hypotheses(
        get_cleaned_stage(spark, source_dir, Lookup.SELLER, HYPOTHESIS_INPUT_COLUMNS)
    )


def student_t_test(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare on-time and late review scores with a pooled-variance t-test."""
    return significance.pooled_score_test(order_rows(spark, source_dir))


def welch_t_test(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare on-time and late review scores with an unequal-variance t-test."""
    return significance.welch_score_test(order_rows(spark, source_dir))


def contingency_table(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute observed and expected one-star review counts for late and on-time deliveries."""
    return significance.one_star_contingency(order_rows(spark, source_dir))


def chi_square_test(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Test whether one-star reviews are independent of late delivery."""
    return significance.one_star_dependence_test(order_rows(spark, source_dir))


def one_way_anova(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Test whether mean delay differs across the top five seller states by volume."""
    return significance.state_delay_test(
        load_fact_rows(spark, source_dir, Lookup.SELLER)
    )


def pairwise_states(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute pairwise differences in mean delay for the top five seller states by volume."""
    return significance.pairwise_states(
        load_fact_rows(spark, source_dir, Lookup.SELLER)
    )


def late_rate_homogeneity(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Test whether late rates are homogeneous across routes, destination states and sellers."""
    return significance.late_rate_homogeneity(
        load_fact_rows(spark, source_dir, Lookup.ROUTE)
    )


def pearson_tests(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Test the Pearson correlations among distance, delay, late rate and review score."""
    scorecard = sellers.seller_scorecard(order_rows(spark, source_dir))
    return significance.pearson_tests(
        load_fact_rows(spark, source_dir, Lookup.JOURNEY), scorecard
    )


def satisfaction_gap_interval(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute a bootstrap confidence interval for the satisfaction gap."""
    return bootstrap.satisfaction_gap_interval(order_rows(spark, source_dir))


def delay_regressions(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Regress delivery delay on distance, dispatch time and weight."""
    fact = _materialize_model_input(spark, source_dir, regressions.DELAY_INPUT)
    return regressions.delay_regressions(fact)


def bad_review_model(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Estimate how late delivery and each day of delay affect the odds of a bad review."""
    return regressions.bad_review_odds(order_rows(spark, source_dir))


def seller_adjusted_delay(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Estimate each seller's delay, controlling for destination effects."""
    return seller_effects.seller_adjusted_delay(
        load_fact_rows(spark, source_dir, Lookup.CUSTOMER)
    )


def state_hub_locations(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find the hub location in each state that minimizes distance to its late deliveries."""
    return hubs.state_hub_locations(
        load_fact_rows(spark, source_dir, Lookup.DESTINATION)
    )


def late_delivery_clusters(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Cluster late deliveries into eight geographic hotspots."""
    return clusters.late_delivery_clusters(
        load_fact_rows(spark, source_dir, Lookup.DESTINATION)
    )


def late_risk_model(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Train on earlier items and predict recent items' late probability at carrier handover."""
    fact = _materialize_model_input(spark, source_dir, forecasts.LATE_RISK_INPUT)
    return forecasts.backtest_late_risk(fact, new_scratch_path(spark, "model"))


def eta_model(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Train on earlier items and predict ETAs for recent ones, targeting a 95% on-time rate."""
    fact = _materialize_model_input(spark, source_dir, forecasts.ETA_INPUT)
    return forecasts.backtest_eta(fact, new_scratch_path(spark, "model"))


def open_item_late_risk(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Train and save a model, then predict the late probability of each in-transit item."""
    model_path = new_scratch_path(spark, "model")
    fact = _materialize_model_input(spark, source_dir, forecasts.LATE_RISK_INPUT)
    forecasts.train_late_risk(fact, model_path)
    return scoring.score_late_risk(Sources.of(spark, source_dir), model_path)


def open_order_promises(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Predict a new ETA for each open order and add the actual delivery days where known."""
    sources = Sources.of(spark, source_dir)
    model_path = new_scratch_path(spark, "model")
    fact = _materialize_model_input(spark, source_dir, forecasts.PROMISE_INPUT)
    scoring.train_promises(fact, model_path)
    predictions = scoring.score_promises(sources, model_path)
    return scoring.with_outcomes(predictions, sources["order_updates"])


def route_freight_benchmark(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare each route's freight charges with those predicted from distance and weight."""
    fact = _materialize_model_input(spark, source_dir, regressions.FREIGHT_INPUT)
    return regressions.route_freight_benchmark(fact)


def _materialize_model_input(
    spark: SparkSession, source_dir: SourceDir, columns: Sequence[str]
) -> DataFrame:
    """Materialize the model input so that lookup joins are not repeated on every training pass."""
    cleaned_stage = get_cleaned_stage(
        spark, source_dir, Lookup.JOURNEY | Lookup.MEASURES, columns
    )
    return read_fact_columns(cleaned_stage, columns)
