"""Enrich orders and items with the customer, seller and product lookup tables.

Lookups are joined to the rows one at a time rather than to each other, because Spark knows the
size of a source table but not the size of a join result.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Flag, auto
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName
from parcelpace.functions.measures import row_count
from parcelpace.operators.grouping import summarize
from parcelpace.operators.imputation import (
    fill_by_group,
    fill_nulls,
    compute_group_medians,
    compute_global_medians,
)
from parcelpace.operators.joins import (
    duplicate_safe_salt_columns,
    fits_in_broadcast,
    join_lookup,
)
from parcelpace.operators.profiling import replace_nan_with_null
from parcelpace.session import run_concurrently
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ITEM_KEY, PRODUCT_MEASURES
from parcelpace.sources.scratch import materialize

ROLES = ("customer", "seller")


class Lookup(Flag):
    """The lookups to join to an item. Spark runs a left join even if its columns are unused."""

    NONE = 0
    SELLER = auto()
    CUSTOMER = auto()
    COORDINATES = auto()
    CATEGORY = auto()
    MEASURES = auto()
    PRODUCT = CATEGORY | MEASURES
    ROUTE = SELLER | CUSTOMER
    ORIGIN = SELLER | COORDINATES
    DESTINATION = CUSTOMER | COORDINATES
    JOURNEY = ROUTE | COORDINATES
    ALL = JOURNEY | PRODUCT

    @property
    def tables(self) -> list[str]:
        """The source tables that these lookups read."""
        return [table for table, flags in _READERS.items() if self & flags]


_READERS = {
    "sellers": Lookup.SELLER,
    "shop_customers": Lookup.CUSTOMER,
    "geolocation": Lookup.COORDINATES,
    "products": Lookup.PRODUCT,
    "category_translation": Lookup.CATEGORY,
}


def attach(
    rows: DataFrame,
    sources: Sources,
    lookups: Lookup,
    centroids: DataFrame | None = None,
    spread_by: Sequence[ColumnOrName] = ITEM_KEY,
) -> DataFrame:
    """Left-join the lookups. Coordinates come from ``centroids``, which is computed if omitted.

    ``rows`` is scanned for hot keys if a lookup is too large to broadcast, so it should be
    cheap to read. ``spread_by`` holds the salt columns; see ``join_lookup``.
    """
    if Lookup.COORDINATES in lookups and centroids is None:
        centroids = materialize_centroids(sources)
    enrich = partial(join_lookup, spread_by=spread_by, census=rows)
    if lookups & Lookup.PRODUCT:
        drop_cols = [] if Lookup.CATEGORY in lookups else ["product_category_name"]
        drop_cols += [] if Lookup.MEASURES in lookups else PRODUCT_MEASURES
        rows = enrich(
            rows,
            replace_nan_with_null(sources["products"].drop(*drop_cols)),
            "product_id",
        )
    if Lookup.CATEGORY in lookups:
        rows = translate_categories(rows, sources["category_translation"])
    for role, table in (("seller", "sellers"), ("customer", "shop_customers")):
        if _READERS[table] in lookups:
            rows = enrich(rows, sources[table], f"{role}_id")
            if Lookup.COORDINATES in lookups:
                rows = attach_coordinates(rows, centroids, role)
    return rows


def attach_before_fan_out(
    orders: DataFrame,
    items: DataFrame,
    sources: Sources,
    lookups: Lookup,
    centroids: DataFrame | None,
) -> list[DataFrame]:
    """Enrich raw orders and raw items separately, each with the lookups that apply to it.

    Joining them to each other afterwards produces the wide rows without shuffling those rows.
    Coordinates that can be broadcast skip that join's shuffle: ``attach_after_fan_out`` adds them.
    """
    if Lookup.COORDINATES in lookups and fits_in_broadcast(centroids):
        lookups &= ~Lookup.COORDINATES
    join_sides = (
        (orders, Lookup.DESTINATION, ["order_id"]),
        (
            replace_nan_with_null(items),
            Lookup.ORIGIN | Lookup.PRODUCT,
            duplicate_safe_salt_columns(ITEM_KEY),
        ),
    )
    join_tasks = (
        partial(attach, df, sources, lookups & side_lookups, centroids, salt_cols)
        for df, side_lookups, salt_cols in join_sides
    )
    return run_concurrently(sources.spark, join_tasks)


def attach_after_fan_out(rows: DataFrame, centroids: DataFrame) -> DataFrame:
    """Broadcast-join the coordinates that ``attach_before_fan_out`` deferred."""
    for role in ROLES:
        if (
            f"{role}_zip_code_prefix" in rows.columns
            and f"{role}_lat" not in rows.columns
        ):
            rows = attach_coordinates(rows, F.broadcast(centroids), role)
    return rows


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the mean coordinates per zip prefix, including duplicates and ignoring null or NaN."""
    return summarize(
        replace_nan_with_null(geolocation),
        ["geolocation_zip_code_prefix"],
        point_count=row_count(),
        geolocation_lat=F.avg("geolocation_lat"),
        geolocation_lng=F.avg("geolocation_lng"),
    )


def materialize_centroids(sources: Sources) -> DataFrame:
    """Materialize the centroids so that the seller and customer joins use identical values."""
    return materialize(zip_centroids(sources["geolocation"]), "centroids")


def attach_coordinates(rows: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` by joining on ``<role>_zip_code_prefix``."""
    join_key = f"{role}_zip_code_prefix"
    coordinates = centroids.select(
        F.col("geolocation_zip_code_prefix").alias(join_key),
        F.col("geolocation_lat").alias(f"{role}_lat"),
        F.col("geolocation_lng").alias(f"{role}_lng"),
    )
    return rows.join(coordinates, join_key, "left")


def translate_categories(rows: DataFrame, translation: DataFrame) -> DataFrame:
    """Replace each category name with its English translation, where one exists."""
    name_cols = ("product_category_name_english", "product_category_name")
    return (
        rows.join(translation.select(*name_cols), "product_category_name", "left")
        .withColumn("product_category_name", F.coalesce(*name_cols))
        .select(*rows.columns)
    )


def build_imputed_catalogue(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translate product categories and impute missing product measures.

    Imputation uses the category median, falling back to the global median. Both are computed from
    observed values only. ``filled_values`` holds the number of values imputed in each row.
    """
    catalogue = translate_categories(replace_nan_with_null(products), translation)
    null_count = sum(F.col(name).isNull().cast("int") for name in PRODUCT_MEASURES)
    median_tasks = [
        lambda: compute_group_medians(
            catalogue, "product_category_name", PRODUCT_MEASURES
        ),
        lambda: compute_global_medians(catalogue, PRODUCT_MEASURES),
    ]
    category_medians, global_medians = run_concurrently(
        products.sparkSession, median_tasks
    )
    df = catalogue.withColumn("filled_values", null_count)
    df = fill_nulls(
        fill_by_group(df, "product_category_name", category_medians), global_medians
    )
    return df.withColumn("filled_values", F.col("filled_values") - null_count)
