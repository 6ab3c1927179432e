"""Build the cleaned table: one row per delivered order item, with its latest review.

Cleaning uses an intermediate *delivered items* dataset: one row per item, before imputation and
outlier removal, where ``merged_rows`` is the number of merged rows it represents. Medians are
weighted by that count, so they equal medians over the merged rows. Delivered items can be built
from a stored merged stage or directly from the sources, which avoids the item-by-review fan-out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from parcelpace.functions.columns import explode_variants, unique_column_name
from parcelpace.functions.geo import ROUTE_SEPARATOR, haversine_km, shipping_route
from parcelpace.functions.labels import is_bad_review
from parcelpace.functions.measures import row_count
from parcelpace.functions.times import dashboard_quarter_label
from parcelpace.operators.grouping import get_latest_per_key
from parcelpace.operators.imputation import (
    fill_by_group,
    fill_nulls,
    compute_global_medians,
)
from parcelpace.operators.joins import (
    find_hot_keys,
    join_children,
    bitmap_semi_join,
    bitmap_anti_join,
)
from parcelpace.operators.profiling import replace_nan_with_null
from parcelpace.operators.quantiles import (
    TrimResult,
    with_cumulative_frequency,
    histogram,
    quantile,
    trim_above,
    trim_upper_quantile,
)
from parcelpace.operators.timestamps import (
    accepted_rows,
    coerce_times,
    has_malformed_timestamp,
)
from parcelpace.plans.lead_times import (
    DELIVERED_STATUS,
    with_calendar,
    with_lead_times,
    filter_by_status,
)
from parcelpace.plans.lookups import (
    ROLES,
    Lookup,
    attach_after_fan_out,
    attach_before_fan_out,
    materialize_centroids,
)
from parcelpace.sources import schemas
from parcelpace.sources.raw import Sources
from parcelpace.sources.scratch import materialize, materialized

WEIGHT_COL = "merged_rows"
TRIM_COL = "actual_delivery_days"
HISTOGRAM_KEY = ("measure", "state")


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for a variant of the cleaned table. Derive others with ``dataclasses.replace``.

    Attributes:
        schema: The output schema. It also determines which timestamps are parsed and whether
            products are joined.
        reject_malformed: Reject a row with a malformed timestamp instead of coercing it to null.
        fill_coordinates: Impute missing coordinates with the state median.
        route_separator: The separator between the two states of a route.
        status: The order status to keep.
        trim_quantile: Deliveries slower than this quantile are treated as errors and dropped.
    """

    schema: StructType
    reject_malformed: bool = True
    fill_coordinates: bool = False
    route_separator: str = ROUTE_SEPARATOR
    status: str = DELIVERED_STATUS
    trim_quantile: float = 0.995

    @property
    def lookups(self) -> Lookup:
        """The lookups that this variant joins to the items."""
        has_products = any(
            name in self.schema.names for name in schemas.PRODUCT_ATTRIBUTES
        )
        return Lookup.ALL if has_products else Lookup.JOURNEY

    @property
    def filled_measures(self) -> tuple[str, ...]:
        """The product measure columns that this variant imputes."""
        return schemas.PRODUCT_MEASURES if Lookup.MEASURES in self.lookups else ()

    @property
    def filled_coordinates(self) -> dict[str, str]:
        """The coordinate columns that this variant imputes, mapped to their state columns."""
        roles = ROLES if self.fill_coordinates else ()
        return {
            f"{role}_{axis}": f"{role}_state"
            for role in roles
            for axis in ("lat", "lng")
        }

    @property
    def times(self) -> list[str]:
        """The timestamp columns that this variant parses."""
        return [f.name for f in self.schema if isinstance(f.dataType, TimestampNTZType)]

    def times_in(self, rows: DataFrame) -> list[str]:
        """Return the timestamp columns to parse that are present in ``rows``."""
        return [name for name in rows.columns if name in self.times]

    def published_part(self, rows: DataFrame) -> DataFrame:
        """Drop the merged-stage columns that are not in this variant's output schema."""
        return rows.drop(
            *(name for name in schemas.MERGED.names if name not in self.schema.names)
        )


STANDARD = CleaningRules(schemas.FACT)
IMPUTED = CleaningRules(schemas.FACT_IMPUTED, fill_coordinates=True)
LENIENT = CleaningRules(
    schemas.FACT_LENIENT,
    reject_malformed=False,
    fill_coordinates=True,
    route_separator=" → ",
)
VARIANTS = {"standard": STANDARD, "imputed": IMPUTED, "lenient": LENIENT}


@dataclass(frozen=True)
class CleaningStatistics:
    """Statistics over all delivered items, required before imputation and outlier removal.

    Attributes:
        medians: The median of each product measure.
        cutoff: The delivery duration in days above which a row is dropped.
        delivered: The number of merged rows that the items represent.
        deduplicated: The number of items after deduplication.
        by_state: A DataFrame of per-state medians for each coordinate column to impute.
    """

    medians: dict[str, float | None]
    cutoff: float | None
    delivered: int
    deduplicated: int
    by_state: dict[str, DataFrame]


def review_recency() -> list[Column]:
    """Return sort keys that prefer an undated review, then the latest, then the highest id."""
    created_at = F.col("review_creation_date")
    return [created_at.isNull(), created_at, F.col("review_id")]


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review for each order, from a batch or streaming DataFrame."""
    valid_reviews = accepted_rows(
        reviews.select(*schemas.LATEST_REVIEW.names), schemas.REVIEW_TIMESTAMP_COLS
    )
    return get_latest_per_key(valid_reviews, ["order_id"], review_recency())


@contextmanager
def split_by_repeats(merged: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split the merged rows into those with a unique item key and possible duplicates.

    Only the possible duplicates need to be shuffled. Finding them shuffles one hash per row; a
    hash collision flags a unique row as a possible duplicate, which is harmless.
    """
    hash_col = unique_column_name(merged, "item")
    hashed = merged.withColumn(hash_col, F.xxhash64(*schemas.ITEM_KEY))
    duplicate_counts = (
        hashed.select(hash_col)
        .repartition(hash_col)
        .groupBy(hash_col)
        .count()
        .filter("count > 1")
    )
    with (
        materialized(duplicate_counts.select(hash_col), "repeated-items") as hashes,
        materialized(
            bitmap_semi_join(hashed, hashes, hash_col).drop(hash_col), "repeats"
        ) as possible_duplicates,
    ):
        yield bitmap_anti_join(hashed, hashes, hash_col).drop(
            hash_col
        ), possible_duplicates


def items_from_single_rows(
    merged: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Compute ``items_from_merged`` without a shuffle, for rows whose item key is unique."""
    df = _parse_timestamps(
        filter_by_status(rules.published_part(merged), rules.status), rules
    )
    return with_lead_times(
        replace_nan_with_null(df.withColumn(WEIGHT_COL, F.lit(1).cast("long")))
    )


def items_from_merged(merged: DataFrame, rules: CleaningRules = STANDARD) -> DataFrame:
    """Build delivered items, including their lookup columns, from the merged stage.

    Partial aggregation before the shuffle costs a second sort of the wide rows. Few items have
    duplicates, so it is only used when ``order_id`` has a hot key.
    """
    df = _parse_timestamps(
        filter_by_status(rules.published_part(merged), rules.status), rules
    )
    if not any(find_hot_keys([merged], "order_id")):
        df = df.repartition(*schemas.ITEM_KEY)
    items = get_latest_per_key(
        df, schemas.ITEM_KEY, review_recency(), **{WEIGHT_COL: row_count()}
    )
    return with_lead_times(replace_nan_with_null(items))


def narrow_items_from_merged(
    merged: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Build only the ``items_from_merged`` columns that ``value_counts`` needs, avoiding a sort."""
    df = with_lead_times(
        _parse_timestamps(filter_by_status(merged, rules.status), rules)
    )
    coord_to_state = rules.filled_coordinates
    stat_cols = [
        TRIM_COL,
        *rules.filled_measures,
        *coord_to_state,
        *dict.fromkeys(coord_to_state.values()),
    ]
    return replace_nan_with_null(
        df.groupBy(*schemas.ITEM_KEY, *stat_cols).agg(row_count().alias(WEIGHT_COL))
    )


def items_from_sources(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    rules: CleaningRules = STANDARD,
    lookups_from: Sources | None = None,
    centroids: DataFrame | None = None,
    lookups: Lookup = Lookup.ALL,
) -> DataFrame:
    """Build delivered items from raw orders, items and reviews.

    Reviews are reduced to one row per order, and items are deduplicated, before they are joined to
    orders. Rejected items and reviews are carried through with a count of 0, so that an order with
    only rejected rows is dropped while an order that never had any rows is kept. Lookups are
    joined only if ``lookups_from`` is given; ``lookups`` restricts those selected by ``rules``.
    """
    lookups &= Lookup.NONE if lookups_from is None else rules.lookups
    reviews = _parse_and_zero_rejected_counts(
        reviews.withColumn("_counts", F.lit(1)), rules, "_counts"
    )
    latest_reviews = get_latest_per_key(
        reviews,
        ["order_id"],
        ["_counts", *review_recency()],
        _review_rows=F.sum("_counts"),
    )
    orders = filter_by_status(orders, rules.status)
    hot_keys = find_hot_keys([items], "order_id")
    if Lookup.COORDINATES in lookups and centroids is None:
        centroids = materialize_centroids(lookups_from)
    if lookups:
        orders, items = attach_before_fan_out(
            orders, items, lookups_from, lookups, centroids
        )
    # Without hot keys, deduplication and the join can share a single shuffle of the items.
    line_items = replace_nan_with_null(
        items if any(hot_keys) else items.repartition("order_id")
    )
    line_items = line_items.groupBy(*items.columns).agg(row_count().alias("_item_rows"))
    line_items = _parse_and_zero_rejected_counts(line_items, rules, "_item_rows")

    df = _parse_timestamps(orders, rules).join(
        latest_reviews.hint("merge"), "order_id", "left"
    )
    df = join_children(df, [line_items], "order_id", hot_keys)
    if Lookup.COORDINATES in lookups:
        df = attach_after_fan_out(df, centroids)
    weight = F.coalesce("_item_rows", F.lit(1)) * F.coalesce("_review_rows", F.lit(1))
    df = df.withColumn(WEIGHT_COL, weight).filter(F.col(WEIGHT_COL) > 0)
    return with_lead_times(df.drop("_counts", "_item_rows", "_review_rows"))


def compute_product_medians(items: DataFrame) -> dict[str, float | None]:
    """Compute the median product weight and dimensions of delivered items, for imputation."""
    return compute_global_medians(items, schemas.PRODUCT_MEASURES, WEIGHT_COL)


def value_counts(items: DataFrame, rules: CleaningRules = STANDARD) -> DataFrame:
    """Compute all ``CleaningStatistics`` histograms in one pass, by ``measure`` and ``state``."""

    def build_entry(
        name: str, weight: Column, state_col: str | None = None
    ) -> dict[str, Column]:
        return {
            "measure": F.lit(name),
            "state": F.col(state_col) if state_col else F.lit(None).cast("string"),
            "value": F.col(name).cast("double"),
            "weight": weight.cast("long"),
        }

    entries = explode_variants(
        *(build_entry(name, F.lit(1)) for name in (TRIM_COL, WEIGHT_COL)),
        *(build_entry(name, F.col(WEIGHT_COL)) for name in rules.filled_measures),
        *(
            build_entry(name, F.col(WEIGHT_COL), state_col)
            for name, state_col in rules.filled_coordinates.items()
        ),
    )
    return histogram(items.select(entries), "value", HISTOGRAM_KEY, "weight")


def compute_cleaning_statistics(
    histograms: DataFrame, rules: CleaningRules = STANDARD
) -> CleaningStatistics:
    """Compute the cleaning statistics from the output of ``value_counts``."""
    stats = (
        with_cumulative_frequency(histograms, HISTOGRAM_KEY)
        .groupBy(*HISTOGRAM_KEY)
        .agg(
            quantile(0.5).alias("median"),
            quantile(rules.trim_quantile).alias("cutoff"),
            F.sum("frequency").alias("rows"),
            F.sum(F.col("value") * F.col("frequency")).alias("total"),
        )
    )
    if rules.fill_coordinates:
        stats = materialize(stats, "statistics")
    global_stats = {
        row.measure: row for row in stats.filter(F.isnull("state")).collect()
    }

    def get_stat(measure: str, name: str) -> float | None:
        return global_stats[measure][name] if measure in global_stats else None

    return CleaningStatistics(
        medians={name: get_stat(name, "median") for name in rules.filled_measures},
        cutoff=get_stat(TRIM_COL, "cutoff"),
        delivered=int(get_stat(WEIGHT_COL, "total") or 0),
        deduplicated=int(get_stat(WEIGHT_COL, "rows") or 0),
        by_state={
            name: stats.filter(F.col("measure") == name)
            .select("state", "median")
            .toDF(state_col, name)
            for name, state_col in rules.filled_coordinates.items()
        },
    )


def fill_and_trim(
    items: DataFrame,
    rules: CleaningRules = STANDARD,
    known: CleaningStatistics | None = None,
) -> TrimResult:
    """Impute missing values and drop outliers, returning the cleaned rows and the cutoff.

    This takes two passes unless precomputed statistics are passed as ``known``.
    """
    known = known or compute_cleaning_statistics(value_counts(items, rules), rules)
    imputed = fill_nulls(items, known.medians)
    for name, state_col in rules.filled_coordinates.items():
        imputed = fill_by_group(imputed, state_col, known.by_state[name])
    return trim_above(select_output_columns(imputed, rules), TRIM_COL, known.cutoff)


def trim_slowest(items: DataFrame, rules: CleaningRules = STANDARD) -> TrimResult:
    """Drop deliveries whose duration is null or above the trim quantile."""
    return trim_upper_quantile(items, TRIM_COL, rules.trim_quantile, bounded=True)


def select_output_columns(
    items: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Add derived columns and select the output schema, followed by any extra source columns."""
    columns = dict.fromkeys(rules.schema.names + items.drop(WEIGHT_COL).columns)
    df = with_calendar(
        with_route_and_distance(items, rules.route_separator), dashboard_quarter_label
    )
    return df.withColumn("is_bad_review", is_bad_review()).select(*columns)


def with_route_and_distance(
    rows: DataFrame, separator: str = ROUTE_SEPARATOR
) -> DataFrame:
    """Add the seller-to-customer route and distance, each only if its input columns exist."""
    if {"seller_state", "customer_state"} <= set(rows.columns):
        rows = rows.withColumn("shipping_route", shipping_route(separator))
    if {"seller_lat", "customer_lat"} <= set(rows.columns):
        distance = haversine_km(
            ("seller_lat", "seller_lng"), ("customer_lat", "customer_lng")
        )
        rows = rows.withColumn("haversine_distance_km", distance)
    return rows


def _parse_timestamps(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    parse = accepted_rows if rules.reject_malformed else coerce_times
    return parse(rows, rules.times_in(rows))


def _parse_and_zero_rejected_counts(
    rows: DataFrame, rules: CleaningRules, count_col: str
) -> DataFrame:
    """Parse timestamps, setting ``count_col`` to 0 for rejected rows instead of dropping them."""
    timestamp_cols = rules.times_in(rows)
    if rules.reject_malformed:
        rows = rows.withColumn(
            count_col,
            F.when(has_malformed_timestamp(timestamp_cols), 0).otherwise(
                F.col(count_col)
            ),
        )
    return coerce_times(rules.published_part(rows), timestamp_cols)
