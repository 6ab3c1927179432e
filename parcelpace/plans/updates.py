"""Process the order change feed, where each record holds the full order after the change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.operators.grouping import get_latest_per_key, summarize
from parcelpace.operators.ranking import BLOCK_COL, partition_by_range
from parcelpace.plans.lead_times import DELIVERED_STATUS
from parcelpace.sources.schemas import ORDER_STATUS, STATUS_UPDATES, STORED_ORDERS

# Sequence an order's updates by event time, regardless of arrival order.
SEQUENCE_COLS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest state of each updated order, with the id and timestamp of that update."""
    latest = get_latest_per_key(updates, ["order_id"], SEQUENCE_COLS)
    renamed = latest.withColumnsRenamed(
        {name: f"last_{name}" for name in SEQUENCE_COLS}
    )
    return renamed.select(*STORED_ORDERS.names)


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into ``orders`` for ad hoc use, without persisting the result."""
    updated_orders = get_latest_updates(updates).select(*orders.columns)
    return orders.join(updated_orders, "order_id", "left_anti").unionByName(
        updated_orders
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Summarize each order's updates, current status, transitions, and first shipment and delivery.

    Each update starts as a single-row history segment. Segments are merged first within range
    partitions of similar size and then across them, so a long history is spread over several tasks.
    """
    status = F.col("order_status")
    changed_at = F.col("changed_at")
    distinct_updates = updates.select(*STATUS_UPDATES.names).distinct()
    segments = partition_by_range(
        distinct_updates, ["order_id", *SEQUENCE_COLS]
    ).withColumns(
        {
            "position": F.struct(*SEQUENCE_COLS),
            "update_count": F.lit(1),
            "first_status": status,
            "current_status": status,
            "last_changed_at": changed_at,
            "status_changes": F.lit(0),
            "first_shipped_at": F.when(status == "shipped", changed_at),
            "first_delivered_at": F.when(status == DELIVERED_STATUS, changed_at),
        }
    )
    block_segments = _merge_history_segments(segments, ["order_id", BLOCK_COL])
    return _merge_history_segments(block_segments, ["order_id"]).select(
        *ORDER_STATUS.names
    )


def _merge_history_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive history segments into one segment per key."""
    window = Window.partitionBy(*keys).orderBy("position")
    is_same_status = F.col("first_status").eqNullSafe(
        F.lag("current_status").over(window)
    )
    starts_with_change = (F.row_number().over(window) > 1) & ~is_same_status
    return summarize(
        segments.withColumn("starts_with_change", starts_with_change),
        keys,
        position=F.min("position"),
        update_count=F.sum("update_count"),
        first_status=F.min_by("first_status", "position"),
        current_status=F.max_by("current_status", "position"),
        last_changed_at=F.max("last_changed_at"),
        status_changes=F.sum("status_changes") + F.count_if("starts_with_change"),
        first_shipped_at=F.min("first_shipped_at"),
        first_delivered_at=F.min("first_delivered_at"),
    )
