"""Queries that build the merged and fact tables from raw sources and check data quality."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelpace.jobs import preparation, refresh
from parcelpace.operators.profiling import null_profile
from parcelpace.plans import cleaning, merge, quality
from parcelpace.queries.inputs import (
    create_empty_warehouse,
    build_merged_stage,
    order_rows,
    run_cleaning,
)
from parcelpace.session import run_concurrently
from parcelpace.sources.formats import CSV
from parcelpace.sources.raw import SourceDir, Sources
from parcelpace.sources.schemas import ITEM_KEY, ORDER_TABLES
from parcelpace.sources.scratch import materialize


def merged_orders(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Join the eight source tables into one row per order, item and review."""
    target = create_empty_warehouse(spark)
    preparation.extract(Sources.of(spark, source_dir), target)
    return preparation.read_merged(target)


def delivery_fact(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Build the fact table: one row per delivered order item, with delay, distance and route."""
    return preparation.read_fact(run_cleaning(spark, source_dir))


def delivery_fact_imputed(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Build the fact table with review text, imputing missing coordinates with state medians."""
    target = create_empty_warehouse(spark)
    preparation.extract_and_clean(
        Sources.of(spark, source_dir), target, cleaning.IMPUTED
    )
    return preparation.read_fact(target, cleaning.IMPUTED)


def delivery_fact_lenient(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Build the fact table without product data, coercing malformed timestamps to null."""
    target = create_empty_warehouse(spark)
    preparation.clean_directly(Sources.of(spark, source_dir), target, cleaning.LENIENT)
    return preparation.read_fact(target, cleaning.LENIENT)


def full_refresh(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Run the pipeline from sources to both dashboard exports and return row counts per stage."""
    return refresh.full_refresh(
        Sources.of(spark, source_dir), create_empty_warehouse(spark)
    )


def stage_csv_roundtrip(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Write the merged stage to CSV and read it back as the downstream job would."""
    csv_warehouse = create_empty_warehouse(spark).in_format(CSV)
    merged = preparation.read_merged(build_merged_stage(spark, source_dir))
    csv_warehouse.write(preparation.MERGED_TABLE, merged, large=True)
    return preparation.read_merged(csv_warehouse)


def stage_preview(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the first five rows of the stored merged stage."""
    return merge.preview(preparation.read_merged(build_merged_stage(spark, source_dir)))


def merged_null_profile(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Profile the missing values in each column of the merged stage."""
    return null_profile(preparation.read_merged(build_merged_stage(spark, source_dir)))


def timestamp_validation(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return all malformed timestamps in the source tables."""
    return quality.find_malformed_source_timestamps(Sources.of(spark, source_dir))


def source_integrity_audit(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count rows violating each key, referential and range constraint that cleaning relies on."""
    return quality.audit_integrity(Sources.of(spark, source_dir))


def centroid_drift(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Measure how far geocoding outliers shift each zip prefix's centroid."""
    return quality.compute_centroid_drift(Sources.of(spark, source_dir)["geolocation"])


def variant_reconciliation(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the items that differ between standard and lenient cleaning."""
    tasks = (
        partial(build_fact, spark, source_dir)
        for build_fact in (order_rows, _build_lenient_fact)
    )
    return quality.diff_variants(*run_concurrently(spark, tasks))


def _build_lenient_fact(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    tables = Sources.of(spark, source_dir).require(ORDER_TABLES)
    items = cleaning.items_from_sources(*tables.values(), cleaning.LENIENT)
    projected_items = items.select(
        *ITEM_KEY, "review_id", "delivery_delay", cleaning.TRIM_COL
    )
    return cleaning.trim_slowest(
        materialize(projected_items, "lenient"), cleaning.LENIENT
    ).rows
