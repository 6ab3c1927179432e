"""Queries for seller performance, dispatch times and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpace.analysis import concentration, dispatch, products, sellers
from parcelpace.plans.lookups import Lookup
from parcelpace.queries.inputs import load_fact_rows, order_rows
from parcelpace.sources.raw import SourceDir, Sources


def seller_scorecard(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute late delivery and review metrics for each seller with at least ten rows."""
    scorecard = sellers.seller_scorecard(order_rows(spark, source_dir))
    with_location = scorecard.join(
        Sources.of(spark, source_dir)["sellers"], "seller_id", "left"
    )
    return with_location.select(
        "seller_id", *sellers.SELLER_LOCATION_COLUMNS, *scorecard.columns[1:]
    )


def risky_seller_count(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count the scorecard sellers and those with a late rate above 13%."""
    return sellers.risky_seller_count(
        sellers.seller_scorecard(order_rows(spark, source_dir))
    )


def worst_sellers(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the twenty scorecard sellers with the highest late rate."""
    return sellers.worst_sellers(seller_scorecard(spark, source_dir))


def seller_scatter(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Sample 500 scorecard sellers with their late rate and mean review score."""
    return sellers.seller_scatter(
        sellers.seller_scorecard(order_rows(spark, source_dir))
    )


def seller_pareto(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute how many sellers account for 80% of late deliveries."""
    return concentration.seller_pareto(order_rows(spark, source_dir))


def seller_pareto_curve(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each scorecard seller's position on the Pareto curve of late deliveries."""
    return concentration.seller_pareto_curve(order_rows(spark, source_dir))


def seller_late_intervals(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute each seller's shipment-level late rate, confidence interval and classification."""
    return sellers.seller_late_intervals(order_rows(spark, source_dir))


def seller_risk_streaks(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find each seller's longest streak of high-risk quarters."""
    return sellers.seller_risk_streaks(order_rows(spark, source_dir))


def seller_record_at_purchase(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute point-in-time seller performance as of each item's purchase."""
    return sellers.seller_record_at_purchase(order_rows(spark, source_dir))


def late_delivery_causes(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Attribute each late item to the delivery stage that most exceeded its route baseline."""
    return dispatch.late_delivery_causes(
        load_fact_rows(spark, source_dir, Lookup.ROUTE)
    )


def dispatch_latency(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the hours from approval to carrier handover for each item."""
    return dispatch.dispatch_latency(order_rows(spark, source_dir))


def dispatch_sla(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each seller's breaches of the 48-hour dispatch SLA."""
    return dispatch.dispatch_sla(order_rows(spark, source_dir))


def lead_time_breakdown(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare approval, dispatch and transit hours for late and on-time deliveries."""
    return dispatch.lead_time_breakdown(order_rows(spark, source_dir))


def product_sensitivity(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the late rate by product category and weight band."""
    return products.product_sensitivity(
        load_fact_rows(spark, source_dir, Lookup.PRODUCT)
    )
