"""Impact of late deliveries on customer retention, churn and lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import all_not_null
from parcelpace.functions.labels import delivery_status
from parcelpace.functions.measures import row_count
from parcelpace.functions.numbers import percent, ratio
from parcelpace.functions.times import month_label, period_start
from parcelpace.operators.grouping import summarize, summarize_each
from parcelpace.sources.schemas import PURCHASED

ORDER_VALUE = 50.0

# Purchases are counted by item row (a two-item order counts as a repeat) or by distinct order.
PURCHASE_UNITS = {"rows": "total_orders", "orders": "distinct_orders"}

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def customer_late_experience(fact: DataFrame) -> DataFrame:
    """Return each customer's item and order counts, and whether any delivery was late."""
    return summarize(
        fact,
        ["customer_id"],
        had_late_experience=F.bool_or("is_late"),
        total_orders=row_count(),
        distinct_orders=F.count_distinct("order_id"),
    )


def retention_by_experience(fact: DataFrame) -> DataFrame:
    """Count one-time and repeat customers per purchase unit and cohort. Always returns six rows."""
    had_late = F.col("had_late_experience")
    cohorts = {"had_late": had_late, "never_late": ~had_late, "all": F.lit(True)}

    def build_measures(unit: str, cohort: str) -> dict[str, Column]:
        purchases = F.when(cohorts[cohort], F.col(PURCHASE_UNITS[unit]))
        customer_count = F.count(purchases)
        one_time_count = F.count_if(purchases == 1)
        repeat_count = F.count_if(purchases > 1)
        return {
            "unit": F.lit(unit),
            "cohort": F.lit(cohort),
            "customers": customer_count,
            "one_time_customers": one_time_count,
            "repeat_customers": repeat_count,
            "one_time_pct": percent(one_time_count, customer_count),
            "repeat_pct": percent(repeat_count, customer_count),
            "avg_orders": F.avg(purchases),
        }

    return summarize_each(
        customer_late_experience(fact),
        [build_measures(unit, cohort) for unit in PURCHASE_UNITS for cohort in cohorts],
    )


def ltv_at_risk(
    fact: DataFrame,
    order_value: float = ORDER_VALUE,
    affected: int | None = None,
    units: tuple[str, ...] = tuple(PURCHASE_UNITS),
) -> DataFrame:
    """Estimate lifetime value lost when customers with a late delivery buy less, per purchase unit.

    ``affected`` overrides the observed number of such customers for what-if analysis.
    """
    had_late = F.col("had_late_experience")
    affected_count = (
        F.count_if(had_late) if affected is None else F.lit(affected).cast("bigint")
    )

    def build_measures(unit: str) -> dict[str, Column]:
        purchases = F.col(PURCHASE_UNITS[unit])
        avg_late = F.avg(F.when(had_late, purchases))
        avg_never_late = F.avg(F.when(~had_late, purchases))
        loss = (avg_never_late - avg_late) * order_value
        return {
            "unit": F.lit(unit),
            "affected_customers": affected_count,
            "avg_orders_late": avg_late,
            "avg_orders_never_late": avg_never_late,
            "order_gap": avg_never_late - avg_late,
            "relative_drop_pct": (1 - ratio(avg_late, avg_never_late)) * 100,
            "loss_per_customer": loss,
            "total_ltv_at_risk": loss * affected_count,
        }

    return summarize_each(
        customer_late_experience(fact), [build_measures(unit) for unit in units]
    )


def churn_rate(fact: DataFrame) -> DataFrame:
    """Compute the share of customers with no second order, by first-order delivery status."""
    customers = summarize(
        fact,
        ["customer_id"],
        first_was_late=F.min_by("is_late", F.struct(PURCHASED, "order_id")),
        has_one_order=F.min("order_id") == F.max("order_id"),
    )
    churned_count = F.count_if("has_one_order")
    return summarize(
        customers,
        {"first_order_status": delivery_status("first_was_late")},
        customers=row_count(),
        churned_customers=churned_count,
        churn_rate_pct=percent(churned_count, row_count()),
    )


def approx_affected_customers(
    fact: DataFrame, sketch_bits: int = HLL_PRECISION_BITS
) -> DataFrame:
    """Estimate monthly and cumulative distinct customers, overall and with a late delivery.

    HyperLogLog sketches are built per month and merged to get the cumulative counts.
    """
    # Hash the id because HLL sketches ignore empty strings.
    customer_hash = F.xxhash64("customer_id")
    monthly_sketches = summarize(
        fact.filter(all_not_null("customer_id")),
        {"month": period_start(PURCHASED, "month")},
        total_orders=row_count(),
        served=F.hll_sketch_agg(customer_hash, sketch_bits),
        affected=F.hll_sketch_agg(F.when(F.col("is_late"), customer_hash), sketch_bits),
    )
    running_window = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_sketches.select(
        month_label("month").alias("order_month"),
        "total_orders",
        F.hll_sketch_estimate("served").alias("customers"),
        F.hll_sketch_estimate("affected").alias("affected_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("served").over(running_window)).alias(
            "customers_to_date"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("affected").over(running_window)).alias(
            "affected_to_date"
        ),
    )
