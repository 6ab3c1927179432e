"""Data quality checks for the assumptions that cleaning makes about the raw sources."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import null_to_false, explode_variants, all_not_null
from parcelpace.functions.geo import haversine_km
from parcelpace.functions.measures import row_count
from parcelpace.functions.numbers import sum_or_zero
from parcelpace.functions.times import parse_time
from parcelpace.operators.grouping import union_with_label, summarize
from parcelpace.operators.imputation import medians
from parcelpace.operators.joins import join_null_safe
from parcelpace.operators.profiling import replace_nan_with_null
from parcelpace.operators.timestamps import (
    raise_on_malformed_timestamps,
    find_malformed_timestamps,
)
from parcelpace.plans.lead_times import DELIVERED_STATUS
from parcelpace.plans.lookups import zip_centroids
from parcelpace.sources import schemas
from parcelpace.sources.raw import Sources

SCORE_RANGE = (1, 5)
SUSPECT_DRIFT_KM = 25


def find_malformed_source_timestamps(
    sources: Sources, strict: bool = False
) -> DataFrame:
    """Report timestamps that fail strict parsing, deduplicated. If ``strict``, raise on any."""
    table_specs = {
        "shop_orders": ("order_id", schemas.ORDER_TIMESTAMP_COLS),
        "order_items": ("order_item_id", schemas.ITEM_TIMESTAMP_COLS),
        "order_reviews": ("review_id", schemas.REVIEW_TIMESTAMP_COLS),
    }
    findings_by_table = {
        table: find_malformed_timestamps(
            sources[table],
            timestamp_cols,
            ["order_id", F.col(id_col).cast("string").alias("row_ref")],
        )
        for table, (id_col, timestamp_cols) in table_specs.items()
    }
    findings = union_with_label("table_name", findings_by_table)
    if strict:
        raise_on_malformed_timestamps(findings)
    return findings.select(
        "table_name", "column_name", "order_id", "row_ref", "raw_value"
    ).distinct()


def audit_integrity(sources: Sources) -> DataFrame:
    """Count the rows checked and violations for each key, referential integrity and range check."""
    sources.require(schemas.EXPORT_SCHEMAS)
    orders = sources["shop_orders"]
    items = sources["order_items"]
    customers = sources["shop_customers"]
    sellers = sources["sellers"]
    zip_prefixes = (
        sources["geolocation"].select("geolocation_zip_code_prefix").distinct()
    )
    translated_categories = (
        sources["category_translation"]
        .filter(all_not_null("product_category_name_english"))
        .select("product_category_name")
    )
    foreign_key_checks = {
        "orders_unknown_customer": _count_orphan_rows(
            orders, "customer_id", customers.select("customer_id")
        ),
        "items_unknown_seller": _count_orphan_rows(
            items, "seller_id", sellers.select("seller_id")
        ),
        "items_unknown_product": _count_orphan_rows(
            items, "product_id", sources["products"].select("product_id")
        ),
        "customers_unknown_zip": _count_orphan_rows(
            customers, "customer_zip_code_prefix", zip_prefixes
        ),
        "sellers_unknown_zip": _count_orphan_rows(
            sellers, "seller_zip_code_prefix", zip_prefixes
        ),
        "products_untranslated": _count_orphan_rows(
            sources["products"],
            "product_category_name",
            translated_categories,
            null_offends=False,
        ),
    }
    order_checks = _run_order_level_checks(orders, items, sources["order_reviews"])
    return order_checks.unionByName(union_with_label("check_name", foreign_key_checks))


def compute_centroid_drift(
    geolocation: DataFrame, threshold_km: float = SUSPECT_DRIFT_KM
) -> DataFrame:
    """Compute the distance between the mean and median coordinates of each zip prefix.

    Shipping distances are measured between the means. A few swapped, sign-flipped or zero
    coordinates can move a mean by hundreds of kilometres, but barely affect the median.
    """
    prefix_col = "geolocation_zip_code_prefix"
    coord_cols = ("geolocation_lat", "geolocation_lng")
    median_coords = medians(
        replace_nan_with_null(geolocation), coord_cols, [prefix_col]
    )
    drift = haversine_km(coord_cols, ("median_lat", "median_lng"))
    return (
        zip_centroids(geolocation)
        .join(median_coords.toDF(prefix_col, "median_lat", "median_lng"), prefix_col)
        .withColumn("drift_km", drift)
        .withColumn("is_suspect", null_to_false(F.col("drift_km") > threshold_km))
    )


def diff_variants(standard: DataFrame, lenient: DataFrame) -> DataFrame:
    """Return the items that are in only one cleaned table or have a different review in each."""

    def select_for_diff(df: DataFrame, variant: str) -> DataFrame:
        return df.select(
            *schemas.ITEM_KEY, F.struct("review_id", "delivery_delay").alias(variant)
        )

    standard_col = F.col("standard")
    lenient_col = F.col("lenient")
    difference = (
        F.when(lenient_col.isNull(), "only_standard")
        .when(standard_col.isNull(), "only_lenient")
        .when(~standard_col.review_id.eqNullSafe(lenient_col.review_id), "other_review")
    )
    joined = join_null_safe(
        select_for_diff(standard, "standard"),
        select_for_diff(lenient, "lenient"),
        schemas.ITEM_KEY,
        "full",
    )
    return joined.select(
        *schemas.ITEM_KEY,
        difference.alias("difference"),
        standard_col.review_id.alias("standard_review_id"),
        lenient_col.review_id.alias("lenient_review_id"),
        standard_col.delivery_delay.alias("standard_delay"),
        lenient_col.delivery_delay.alias("lenient_delay"),
    ).filter(all_not_null("difference"))


def _count_orphan_rows(
    df: DataFrame, key: str, valid_keys: DataFrame, null_offends: bool = True
) -> DataFrame:
    """Count the rows whose key is not in ``valid_keys``, which must be distinct.

    Rows are pre-aggregated by key, so a hot key enters the join as one row.
    """
    key_lookup = valid_keys.toDF(key).withColumn("is_known", F.lit(True))
    is_orphan = F.col("is_known").isNull() & (all_not_null(key) | F.lit(null_offends))
    return summarize(
        df.groupBy(key).count().join(key_lookup, key, "left"),
        rows_checked=sum_or_zero("count"),
        violations=sum_or_zero(F.when(is_orphan, F.col("count"))),
    )


def _run_order_level_checks(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Run the checks that can be computed from a single aggregation by order id."""
    is_chronological = null_to_false(
        parse_time(schemas.DELIVERED) >= parse_time(schemas.PURCHASED)
    )
    has_invalid_time = (
        null_to_false(F.col("order_status") == DELIVERED_STATUS) & ~is_chronological
    )
    one = F.lit(1).cast("bigint")
    partial_counts = (
        orders.select(
            "order_id",
            one.alias("orders"),
            has_invalid_time.cast("bigint").alias("bad_times"),
        ),
        items.groupBy(*schemas.ITEM_KEY).agg(
            row_count().alias("items"), one.alias("lines")
        ),
        reviews.groupBy("order_id", "review_id").agg(
            row_count().alias("reviews"),
            one.alias("review_ids"),
            F.count_if(~F.col("review_score").between(*SCORE_RANGE)).alias(
                "bad_scores"
            ),
        ),
    )
    count_cols = (
        "orders",
        "bad_times",
        "items",
        "lines",
        "reviews",
        "review_ids",
        "bad_scores",
    )
    order_counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts)
        .groupBy("order_id")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
    )
    violations: dict[str, Column] = {
        "items_repeated": order_counts["items"] - order_counts["lines"],
        "reviews_repeated": order_counts["reviews"] - order_counts["review_ids"],
        "orders_without_items": F.when(
            order_counts["items"] == 0, order_counts["orders"]
        ),
        "orders_without_reviews": F.when(
            order_counts["reviews"] == 0, order_counts["orders"]
        ),
        "orders_many_reviews": F.when(
            order_counts["review_ids"] > 1, order_counts["orders"]
        ),
        "items_unknown_order": F.when(
            order_counts["orders"] == 0, order_counts["items"]
        ),
        "reviews_unknown_order": F.when(
            order_counts["orders"] == 0, order_counts["reviews"]
        ),
        "reviews_score_range": order_counts["bad_scores"],
        "orders_bad_delivery_time": order_counts["bad_times"],
    }
    totals = summarize(
        order_counts,
        **{table: sum_or_zero(table) for table in ("orders", "items", "reviews")},
        **{check: sum_or_zero(count) for check, count in violations.items()},
    )
    checks = (
        {
            "check_name": F.lit(check),
            "rows_checked": F.col(check.split("_")[0]),
            "violations": F.col(check),
        }
        for check in violations
    )
    return totals.select(explode_variants(*checks))
