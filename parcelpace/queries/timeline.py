"""Queries for delivery performance trends, ETA accuracy and open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpace.analysis import open_orders, promises, trends
from parcelpace.plans.lookups import Lookup
from parcelpace.queries.inputs import load_fact_rows, order_rows, load_untrimmed_rows
from parcelpace.sources.raw import SourceDir, Sources


def fact_profile(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Profile the fact table's shape and its coverage of years, distances and routes."""
    return trends.fact_profile(load_fact_rows(spark, source_dir))


def overall_late_rate(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the network-wide late rate."""
    return trends.overall_late_rate(order_rows(spark, source_dir))


def yearly_performance(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Volume, mean delay and late rate per year."""
    return trends.yearly_performance(order_rows(spark, source_dir))


def quarterly_performance(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute volume, mean delay and late rate for each quarter with more than 100 rows."""
    return trends.quarterly_performance(order_rows(spark, source_dir))


def monthly_delay(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the mean delay per month."""
    return trends.monthly_delay(order_rows(spark, source_dir))


def rolling_delay(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the mean delay per month and its three-month rolling average."""
    return trends.rolling_delay(order_rows(spark, source_dir))


def late_rate_trend(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the late rate trend and severity for each year, along with volume growth."""
    return trends.late_rate_trend(order_rows(spark, source_dir))


def late_rate_attribution(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Decompose the year-over-year late rate change into mix and rate effects per route."""
    return trends.late_rate_attribution(load_fact_rows(spark, source_dir, Lookup.ROUTE))


def late_rate_alarms(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute weekly late rates per destination state, flagging spikes relative to prior weeks."""
    return trends.late_rate_alarms(load_fact_rows(spark, source_dir, Lookup.CUSTOMER))


def seasonal_spike(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare the late rate of holiday purchases with the rest of the same year."""
    return trends.seasonal_spike(order_rows(spark, source_dir))


def order_level_performance(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare monthly late rates at order level and item level."""
    return trends.order_level_performance(order_rows(spark, source_dir))


def eta_accuracy(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Measure the error between actual and estimated delivery dates, overall and per year."""
    return promises.eta_accuracy(order_rows(spark, source_dir))


def route_eta_buffers(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the ETA buffer, in days, that each route needs for a late rate below 5%."""
    return promises.route_eta_buffers(load_fact_rows(spark, source_dir, Lookup.ROUTE))


def eta_buffer_backtest(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Backtest three ETA buffer policies for each month, using only earlier deliveries."""
    state_regions = Sources.of(spark, source_dir)["state_regions"]
    return promises.eta_buffer_backtest(
        load_fact_rows(spark, source_dir, Lookup.ROUTE), state_regions
    )


def approx_delivery_percentiles(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Compute approximate percentiles of untrimmed delivery time, per route and overall."""
    return promises.approx_delivery_percentiles(
        load_untrimmed_rows(spark, source_dir, Lookup.ROUTE)
    )


def open_order_backlog(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count open and overdue orders by destination state and day."""
    sources = Sources.of(spark, source_dir)
    return open_orders.open_order_backlog(
        sources["shop_orders"], sources["shop_customers"]
    )


def delivery_curve(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute each monthly cohort's cumulative delivery rate by day, censoring open orders."""
    return open_orders.delivery_curve(Sources.of(spark, source_dir)["shop_orders"])


def delay_alert_candidates(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return undelivered orders that are near or past their estimated delivery date."""
    return open_orders.delay_alert_candidates(
        Sources.of(spark, source_dir)["shop_orders"]
    )
