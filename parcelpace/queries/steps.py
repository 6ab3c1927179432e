"""Individual cleaning steps, each applied to one source for inspection or reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpace.operators.imputation import fill_with_group_median, fill_with_median
from parcelpace.operators.profiling import replace_nan_with_null
from parcelpace.operators.timestamps import accepted_rows
from parcelpace.plans import cleaning, lead_times, lookups
from parcelpace.sources import schemas
from parcelpace.sources.raw import SourceDir, Sources


def zip_centroids(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the mean coordinates of each zip prefix."""
    return lookups.zip_centroids(Sources.of(spark, source_dir)["geolocation"])


def located_customers(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Geocode customers by zip prefix, falling back to their state's median coordinates."""
    sources = Sources.of(spark, source_dir)
    customers = sources["shop_customers"]
    coordinate_cols = ["customer_lat", "customer_lng"]
    geocoded = lookups.attach_coordinates(
        customers, lookups.materialize_centroids(sources), "customer"
    )
    imputed = fill_with_group_median(geocoded, "customer_state", coordinate_cols)
    return imputed.select(*customers.columns, *coordinate_cols)


def translate_categories(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the products with category names translated to English."""
    sources = Sources.of(spark, source_dir)
    products = replace_nan_with_null(sources["products"])
    return lookups.translate_categories(products, sources["category_translation"])


def impute_median(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Impute missing product weights and dimensions with catalogue-wide medians."""
    products = replace_nan_with_null(Sources.of(spark, source_dir)["products"])
    return fill_with_median(products, schemas.PRODUCT_MEASURES)


def impute_category_median(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Translate categories and impute missing weights and dimensions with category medians."""
    sources = Sources.of(spark, source_dir)
    return lookups.build_imputed_catalogue(
        sources["products"], sources["category_translation"]
    )


def well_formed_orders(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Parse order timestamps strictly, dropping orders with any malformed timestamp."""
    return accepted_rows(
        Sources.of(spark, source_dir)["shop_orders"], schemas.ORDER_TIMESTAMP_COLS
    )


def coerce_timestamps(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Parse order timestamps, counting malformed values and coercing them to null."""
    return lead_times.coerce_order_timestamps(
        Sources.of(spark, source_dir)["shop_orders"]
    )


def order_lead_times(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute each order's lead times, delay and calendar attributes."""
    return lead_times.order_lead_times(Sources.of(spark, source_dir)["shop_orders"])


def trimmed_orders(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the lead times of delivered orders, excluding the slowest 0.5%."""
    return cleaning.trim_slowest(
        lead_times.filter_by_status(order_lead_times(spark, source_dir))
    ).rows


def latest_reviews(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the latest valid review for each order."""
    return cleaning.get_latest_reviews(Sources.of(spark, source_dir)["order_reviews"])
