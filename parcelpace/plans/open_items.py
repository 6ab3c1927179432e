"""Prepare undelivered order items for scoring by the forecast models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelpace.operators.joins import (
    duplicate_safe_salt_columns,
    inner_join_with_prefilter,
)
from parcelpace.operators.profiling import replace_nan_with_null
from parcelpace.plans.cleaning import with_route_and_distance
from parcelpace.plans.lead_times import get_open_orders
from parcelpace.plans.lookups import Lookup, attach
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ITEM_KEY
from parcelpace.sources.scratch import materialize


def get_open_items(sources: Sources, itemless: bool = False) -> DataFrame:
    """Return one row per open order item, with its locations, distance and product measures.

    If ``itemless`` is true, also include one row for each open order that has no items yet.
    """
    orders = get_open_orders(sources["shop_orders"])
    line_items = inner_join_with_prefilter(
        sources["order_items"],
        orders,
        "order_id",
        duplicate_safe_salt_columns(ITEM_KEY),
    )
    items = materialize(replace_nan_with_null(line_items).distinct(), "items")
    if itemless:
        orders_without_items = orders.join(
            items.select("order_id").distinct(), "order_id", "left_anti"
        )
        items = items.unionByName(
            materialize(orders_without_items, "itemless"), allowMissingColumns=True
        )
    return with_route_and_distance(
        attach(items, sources, Lookup.JOURNEY | Lookup.MEASURES)
    )
