"""Build the merged stage: every order joined to each of its items and each of its reviews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from parcelpace.operators.joins import (
    duplicate_safe_salt_columns,
    find_hot_keys,
    join_children,
    inner_join_with_prefilter,
)
from parcelpace.operators.timestamps import has_malformed_timestamp, get_rejected_rows
from parcelpace.plans.lookups import Lookup, attach_after_fan_out, attach_before_fan_out
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ITEM_KEY, MERGED, ORDER_TABLES
from parcelpace.sources.scratch import materialize

PREVIEW_ROWS = 5


def merge_orders(sources: Sources, centroids: DataFrame) -> DataFrame:
    """Join the eight sources. All orders are kept, duplicates fan out and timestamps stay strings."""
    return _join_sources(
        *(sources[table] for table in ORDER_TABLES), sources, centroids
    )


def get_rejected_merged_rows(
    sources: Sources, centroids: DataFrame, timestamp_cols: Sequence[str]
) -> DataFrame:
    """Return the merged rows with a malformed timestamp, joining only the affected orders."""
    tables = [sources[table] for table in ORDER_TABLES]
    malformed_dfs = (
        df.filter(
            has_malformed_timestamp(
                [name for name in timestamp_cols if name in df.columns]
            )
        )
        for df in tables
    )
    order_ids = reduce(
        DataFrame.union, (df.select("order_id") for df in malformed_dfs)
    ).distinct()
    order_ids = materialize(order_ids, "flawed-orders")
    merged = _join_sources(
        *(filter_by_order_ids(df, order_ids) for df in tables), sources, centroids
    )
    return get_rejected_rows(merged, timestamp_cols)


def filter_by_order_ids(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Filter orders, items or reviews to a small set of distinct order ids."""
    key_cols = [name for name in (*ITEM_KEY, "review_id") if name in df.columns]
    return inner_join_with_prefilter(
        df, order_ids, "order_id", duplicate_safe_salt_columns(key_cols), coarse=True
    )


def preview(merged: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows sorted by order, item and review id, regardless of storage order.

    The first order ids are found by reading only ``order_id``, then pushed down as a filter so
    that the scan of the other columns can skip data.
    """
    first_orders = (
        merged.select("order_id").orderBy("order_id").limit(num_rows).collect()
    )
    candidates = merged.filter(
        merged.order_id.isin([row.order_id for row in first_orders])
    )
    sort_cols = (merged[name].asc_nulls_last() for name in (*ITEM_KEY, "review_id"))
    return candidates.orderBy(*sort_cols).limit(num_rows)


def _join_sources(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    sources: Sources,
    centroids: DataFrame,
) -> DataFrame:
    hot_keys = find_hot_keys([items, reviews], "order_id")
    orders, items = attach_before_fan_out(orders, items, sources, Lookup.ALL, centroids)
    merged = attach_after_fan_out(
        join_children(orders, [items, reviews], "order_id", hot_keys), centroids
    )
    return merged.select(*dict.fromkeys(MERGED.names + merged.columns))
