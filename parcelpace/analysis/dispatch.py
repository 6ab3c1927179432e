"""Seller dispatch time reports, measured from order approval to carrier handover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import all_not_null
from parcelpace.functions.labels import delivery_status
from parcelpace.functions.measures import late_count, row_count
from parcelpace.functions.numbers import percent, sum_or_zero
from parcelpace.functions.times import SECONDS_PER_HOUR, hours_between, seconds_between
from parcelpace.operators.grouping import summarize
from parcelpace.operators.imputation import medians, compute_global_medians
from parcelpace.operators.joins import join_lookup
from parcelpace.operators.quantiles import (
    with_cumulative_frequency,
    frequency_where,
    histogram,
    quantile,
)
from parcelpace.session import run_concurrently
from parcelpace.sources.schemas import (
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    ITEM_KEY,
    PURCHASED,
)
from parcelpace.sources.scratch import materialize

SLA_HOURS = 48
MIN_BASELINE_ROWS = 50
# Start and end timestamp columns for each delivery stage.
STAGES = {
    "approval": (PURCHASED, APPROVED),
    "dispatch": (APPROVED, HANDED_OVER),
    "transit": (HANDED_OVER, DELIVERED),
}


def dispatch_hours() -> Column:
    """Return the hours from approval to handover; negative if the handover came first."""
    return hours_between(APPROVED, HANDED_OVER)


def dispatch_latency(fact: DataFrame, sla_hours: float = SLA_HOURS) -> DataFrame:
    """Return each item's dispatch time, flagging SLA breaches and missed shipping deadlines."""
    return fact.select(
        *ITEM_KEY,
        "seller_id",
        "is_late",
        dispatch_hours().alias("dispatch_hours"),
        (dispatch_hours() > sla_hours).alias("breached_sla"),
        (F.col(HANDED_OVER) > F.col("shipping_limit_date")).alias(
            "missed_shipping_limit"
        ),
    )


def dispatch_sla(fact: DataFrame, sla_hours: float = SLA_HOURS) -> DataFrame:
    """Compute per-seller SLA breach rates (all and late rows) and exact median dispatch hours."""
    hours_histogram = histogram(
        fact.filter(all_not_null("seller_id")),
        dispatch_hours(),
        ["seller_id"],
        rows=row_count(),
        late=late_count(),
    )
    is_breach = F.col("value") > sla_hours
    breaches = frequency_where(is_breach)
    measured_late = sum_or_zero(F.when(all_not_null("value"), F.col("late")))
    late_breaches = sum_or_zero(F.when(is_breach, F.col("late")))
    return summarize(
        with_cumulative_frequency(hours_histogram, ["seller_id"]),
        ["seller_id"],
        total_orders=F.sum("rows"),
        measured_orders=F.sum("frequency"),
        breaches=breaches,
        measured_late=measured_late,
        late_breaches=late_breaches,
        breach_rate_pct=percent(breaches, F.sum("frequency")),
        late_breach_share_pct=percent(late_breaches, measured_late),
        median_dispatch_hours=quantile(0.5),
    )


def lead_time_breakdown(fact: DataFrame, sla_hours: float = SLA_HOURS) -> DataFrame:
    """Compute SLA breaches and mean hours per delivery stage for late and on-time rows."""
    breaches = F.count_if(dispatch_hours() > sla_hours)
    return summarize(
        fact.filter(all_not_null(APPROVED, HANDED_OVER)),
        {"delivery_status": delivery_status()},
        total_orders=row_count(),
        avg_approval_hours=F.avg(hours_between(PURCHASED, APPROVED)),
        avg_dispatch_hours=F.avg(dispatch_hours()),
        avg_transit_hours=F.avg(hours_between(HANDED_OVER, DELIVERED)),
        breaches=breaches,
        breach_share_pct=percent(breaches, row_count()),
    )


def late_delivery_causes(
    fact: DataFrame, min_rows: int = MIN_BASELINE_ROWS
) -> DataFrame:
    """Return each late item's hours over baseline per stage, and the stage with the largest excess.

    The baseline is the median stage duration of the route's on-time items, falling back to the
    network-wide on-time median if there are fewer than ``min_rows``. Ties go to the earlier stage.
    """
    route_key = "shipping_route"
    durations = {
        stage: seconds_between(*time_cols) for stage, time_cols in STAGES.items()
    }
    items = fact.filter(all_not_null(APPROVED, HANDED_OVER)).withColumns(durations)
    on_time = items.filter("NOT is_late")
    eligible_routes = summarize(on_time, [route_key], items=row_count()).filter(
        F.col("items") >= min_rows
    )
    jobs = [
        lambda: materialize(
            medians(on_time, list(STAGES), [route_key]).join(
                eligible_routes, route_key
            ),
            "norms",
        ),
        lambda: compute_global_medians(on_time, list(STAGES)),
    ]
    route_medians, global_medians = run_concurrently(fact.sparkSession, jobs)
    baselines = route_medians.select(route_key, F.struct(*STAGES).alias("norm"))
    excess = {
        stage: F.col(stage) - F.coalesce(f"norm.{stage}", F.lit(global_medians[stage]))
        for stage in STAGES
    }
    max_excess = F.greatest(*excess.values())
    return join_lookup(items.filter("is_late"), baselines, route_key, ITEM_KEY).select(
        *ITEM_KEY,
        "seller_id",
        route_key,
        "delivery_delay",
        F.when(all_not_null("norm"), "route").otherwise("network").alias("norm_level"),
        *(
            (excess[stage] / SECONDS_PER_HOUR).alias(f"{stage}_excess_hours")
            for stage in STAGES
        ),
        F.coalesce(*(F.when(excess[s] == max_excess, s) for s in STAGES)).alias(
            "main_cause"
        ),
    )
