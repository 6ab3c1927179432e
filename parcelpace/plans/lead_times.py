"""Derive actual and estimated delivery lead times and calendar columns for the purchase date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import null_to_false
from parcelpace.functions.times import (
    is_malformed_time,
    month_label,
    parse_time,
    quarter_label,
    whole_days_between,
)
from parcelpace.operators.timestamps import coerce_times
from parcelpace.sources.schemas import (
    DELIVERED,
    ORDER_TIMESTAMP_COLS,
    PROMISED,
    PURCHASED,
)

DELIVERED_STATUS = "delivered"
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def filter_by_status(orders: DataFrame, status: str = DELIVERED_STATUS) -> DataFrame:
    """Return the rows whose ``order_status`` exactly matches ``status``."""
    return orders.filter(F.col("order_status") == status)


def get_open_orders(orders: DataFrame) -> DataFrame:
    """Return the raw orders awaiting delivery, with malformed timestamps coerced to null."""
    open_orders = orders.filter(F.col("order_status").isin(*OPEN_STATUSES))
    return coerce_times(open_orders, ORDER_TIMESTAMP_COLS).filter(F.isnull(DELIVERED))


def resolve_as_of_time(orders: DataFrame, as_of: datetime | None = None) -> Column:
    """Return ``as_of`` as a wall-clock timestamp, defaulting to the raw orders' latest purchase."""
    if as_of is None:
        return orders.agg(F.max(parse_time(PURCHASED))).scalar()
    return F.lit(as_of.isoformat()).cast("timestamp_ntz")


def with_lead_times(df: DataFrame) -> DataFrame:
    """Add the actual and estimated days from purchase, their difference and ``is_late``.

    Both durations are floored before they are subtracted. A parcel that arrives on the estimated
    date is therefore late only if it arrives at or after the time of day it was purchased.
    """
    duration_cols = {
        "actual_delivery_days": whole_days_between(PURCHASED, DELIVERED),
        "estimated_delivery_days": whole_days_between(PURCHASED, PROMISED),
    }
    delay = F.col("actual_delivery_days") - F.col("estimated_delivery_days")
    delay_cols = {"delivery_delay": delay, "is_late": null_to_false(delay > 0)}
    return df.withColumns(duration_cols).withColumns(delay_cols)


def with_calendar(
    df: DataFrame, format_quarter: Callable[[str], Column] = quarter_label
) -> DataFrame:
    """Add the year, quarter and month of the purchase."""
    return df.withColumns(
        {
            "order_year": F.year(PURCHASED),
            "order_quarter": format_quarter(PURCHASED),
            "order_month": month_label(PURCHASED),
        }
    )


def coerce_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the five order timestamps, coercing malformed values to null.

    ``malformed_values`` holds the number of malformed timestamps in each row.
    """
    malformed_count = sum(
        is_malformed_time(name).cast("int") for name in ORDER_TIMESTAMP_COLS
    )
    df = orders.select(
        "order_id", *ORDER_TIMESTAMP_COLS, malformed_count.alias("malformed_values")
    )
    return coerce_times(df, ORDER_TIMESTAMP_COLS)


def parse_orders_with_lead_times(orders: DataFrame) -> DataFrame:
    """Leniently parse the timestamps of raw batch or streaming orders and add lead times."""
    return with_lead_times(coerce_times(orders, ORDER_TIMESTAMP_COLS))


def order_lead_times(orders: DataFrame) -> DataFrame:
    """Return lead times and calendar labels for every order, without filtering or trimming."""
    return with_calendar(parse_orders_with_lead_times(orders)).drop(
        "customer_id", *ORDER_TIMESTAMP_COLS
    )
