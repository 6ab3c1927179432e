"""Queries for report jobs and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpace.jobs import exports, reporting
from parcelpace.plans import dashboard
from parcelpace.plans.lookups import Lookup
from parcelpace.queries.inputs import (
    get_cleaned_stage,
    load_fact_rows,
    create_empty_warehouse,
)
from parcelpace.sources.raw import SourceDir


def exploratory_report(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Write the thirteen exploratory analysis tables and return the headline metrics."""
    cleaned_stage = get_cleaned_stage(
        spark, source_dir, Lookup.JOURNEY, reporting.EXPLORATION_INPUT_COLUMNS
    )
    return reporting.explore(cleaned_stage, create_empty_warehouse(spark))


def delay_impact_report(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Measure the impact of late deliveries on review scores, complaints and lifetime value."""
    cleaned_stage = get_cleaned_stage(
        spark, source_dir, Lookup.SELLER, reporting.IMPACT_INPUT_COLUMNS
    )
    return reporting.measure_impact(cleaned_stage)


def orders_master(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Export and return a sample of at most 30,000 detail rows."""
    cleaned_stage = get_cleaned_stage(
        spark, source_dir, Lookup.JOURNEY, exports.MASTER_INPUT_COLUMNS
    )
    return exports.export_orders_master(cleaned_stage, create_empty_warehouse(spark))


def aggregated_summary(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Export and return the summary by seller, route and quarter."""
    cleaned_stage = get_cleaned_stage(
        spark, source_dir, Lookup.JOURNEY, exports.SUMMARY_INPUT_COLUMNS
    )
    return exports.export_summary(cleaned_stage, create_empty_warehouse(spark))


def summary_rollup(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Roll up the summary export by quarter, by seller state and by seller."""
    target = create_empty_warehouse(spark)
    cleaned_stage = get_cleaned_stage(
        spark, source_dir, Lookup.JOURNEY, exports.SUMMARY_INPUT_COLUMNS
    )
    exports.export_summary(cleaned_stage, target)
    return exports.roll_up_summary(target)


def dashboard_drilldown(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each fact row enriched with the metrics for its seller state and year."""
    cleaned_stage = get_cleaned_stage(
        spark, source_dir, Lookup.ROUTE, exports.DRILLDOWN_INPUT_COLUMNS
    )
    return exports.publish_drilldown(cleaned_stage, create_empty_warehouse(spark))


def kpi_slices(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the KPIs for every combination of the five dashboard filters."""
    return dashboard.kpi_slices(
        load_fact_rows(spark, source_dir, Lookup.ROUTE | Lookup.CATEGORY)
    )
