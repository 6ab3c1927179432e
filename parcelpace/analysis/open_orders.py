"""Open order reports. These take the raw orders table instead of the cleaned fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import null_to_false, explode_variants, all_not_null
from parcelpace.functions.measures import row_count
from parcelpace.functions.times import (
    calendar_date,
    hours_between,
    month_label,
    parse_time,
    period_start,
    whole_days_between,
)
from parcelpace.operators.grouping import summarize
from parcelpace.operators.joins import join_lookup
from parcelpace.operators.timestamps import coerce_times
from parcelpace.plans.lead_times import (
    DELIVERED_STATUS,
    OPEN_STATUSES,
    resolve_as_of_time,
    get_open_orders,
)
from parcelpace.sources.schemas import DELIVERED, HANDED_OVER, PROMISED, PURCHASED

ABANDONED_STATUSES = ("canceled", "unavailable")
WARNING_HOURS = 48


def open_order_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open and overdue orders per destination state and day, up to the latest purchase date.

    To avoid exploding each order into one row per open day, an order emits +1 on the day it opens
    or becomes overdue and -1 on the day it is delivered. Running sums of the daily deltas give the
    backlog, which is forward-filled until the next change.
    """
    time_cols = (PURCHASED, DELIVERED, PROMISED)
    status, purchase_date, delivery_date, due_date = map(
        F.col, ("order_status", *time_cols)
    )
    dated_orders = orders.filter(
        ~null_to_false(status.isin(*ABANDONED_STATUSES))
    ).withColumns({name: calendar_date(parse_time(name)) for name in time_cols})
    customer_states = customers.select("customer_id", "customer_state")
    delivered_without_date = (status == DELIVERED_STATUS) & delivery_date.isNull()
    is_ever_open = all_not_null(purchase_date) & ~null_to_false(
        delivered_without_date | (delivery_date <= purchase_date)
    )
    intervals = join_lookup(
        dated_orders, customer_states, "customer_id", ["order_id"]
    ).select(
        F.when(is_ever_open, F.col("customer_state")).alias("customer_state"),
        purchase_date.alias("opens"),
        delivery_date.alias("closes"),
        F.when(
            all_not_null(due_date) & ~null_to_false(delivery_date <= due_date),
            F.greatest(purchase_date, due_date),
        ).alias("lapses"),
    )
    events = explode_variants(
        {"day": F.col("opens"), "open": F.lit(1), "overdue": F.lit(0)},
        {"day": F.col("lapses"), "open": F.lit(0), "overdue": F.lit(1)},
        {
            "day": F.col("closes"),
            "open": F.lit(-1),
            "overdue": -all_not_null("lapses").cast("int"),
        },
    )
    daily_deltas = summarize(
        intervals.select("customer_state", events),
        ["customer_state", "day"],
        open=F.sum("open"),
        overdue=F.sum("overdue"),
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    as_of_date = calendar_date(resolve_as_of_time(orders))
    backlog = daily_deltas.select(
        "customer_state",
        "day",
        F.date_sub(F.lead("day").over(state_window), 1).alias("last_day"),
        F.sum("open").over(state_window).alias("open_orders"),
        F.sum("overdue").over(state_window).alias("overdue_orders"),
    ).withColumn("further_days", F.datediff(F.least("last_day", as_of_date), "day"))
    return (
        backlog.filter((F.col("open_orders") > 0) & (F.col("further_days") >= 0))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "further_days")))
        .select(
            "customer_state",
            F.date_add("day", "offset").alias("backlog_date"),
            "open_orders",
            "overdue_orders",
        )
    )


def delay_alert_candidates(
    orders: DataFrame,
    as_of: datetime | None = None,
    warning_hours: float = WARNING_HOURS,
) -> DataFrame:
    """Return undelivered orders that are overdue or due within ``warning_hours``.

    ``as_of`` is a wall-clock time. It defaults to the latest purchase, so reruns are deterministic.
    """
    as_of_time = resolve_as_of_time(orders, as_of)
    return (
        get_open_orders(orders)
        .withColumn("hours_left", hours_between(as_of_time, PROMISED))
        .filter(F.col("hours_left") <= warning_hours)
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "hours_left",
            F.when(F.col("hours_left") < 0, "overdue")
            .otherwise("due_soon")
            .alias("alert_type"),
            all_not_null(HANDED_OVER).alias("with_carrier"),
        )
    )


def delivery_curve(orders: DataFrame) -> DataFrame:
    """Estimate the share of orders delivered within each number of whole days, per purchase month.

    Using only delivered orders makes recent months look faster, since their slow orders have not
    arrived yet. This Kaplan-Meier estimate includes open orders, right-censored at the last full
    day they had waited as of the latest purchase.
    """
    parsed_orders = coerce_times(orders, (PURCHASED, DELIVERED))
    status = F.col("order_status")
    has_delivery_time = all_not_null(DELIVERED)
    is_delivered = has_delivery_time & (status == DELIVERED_STATUS)
    is_open = ~has_delivery_time & status.isin(*OPEN_STATUSES)
    delivery_days = whole_days_between(PURCHASED, DELIVERED)
    days_open = whole_days_between(PURCHASED, resolve_as_of_time(orders))
    keys = {
        "month": period_start(PURCHASED, "month"),
        "day": F.when(is_delivered, delivery_days).when(is_open, days_open - 1),
    }
    daily_counts = summarize(
        parsed_orders,
        keys,
        leaving=row_count(),
        delivered_orders=F.count_if(has_delivery_time),
    )
    month_window = Window.partitionBy("month").orderBy("day")
    at_risk_count = F.sum("leaving").over(
        month_window.rangeBetween(0, Window.unboundedFollowing)
    )
    survival = F.product(1 - F.col("delivered_orders") / F.col("waiting_orders")).over(
        month_window
    )
    return (
        daily_counts.filter(F.col("day") >= 0)
        .withColumn("waiting_orders", at_risk_count)
        .select(
            month_label("month").alias("order_month"),
            "day",
            "waiting_orders",
            "delivered_orders",
            ((1 - survival) * 100).alias("delivered_pct"),
        )
    )
