"""Build the tables that the dashboards load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import all_of, explode_variants, all_not_null
from parcelpace.functions.geo import shipping_route
from parcelpace.functions.labels import (
    HIGH_RISK,
    RISKY_LATE_PCT,
    delivery_status,
    is_one_star,
    review_tier,
    risk_label,
)
from parcelpace.functions.measures import (
    late_count,
    late_pct,
    mean_delay,
    mean_distance,
    mean_score,
    row_count,
)
from parcelpace.functions.numbers import percent, ratio, round_half_even
from parcelpace.functions.times import dashboard_quarter_label
from parcelpace.operators.grouping import summarize
from parcelpace.operators.sampling import SEED, sample_exactly
from parcelpace.plans.lead_times import with_calendar
from parcelpace.sources.schemas import ITEM_KEY, ORDERS_MASTER, PURCHASED
from parcelpace.sources.scratch import materialize

MASTER_ROWS = 30_000
SUMMARY_KEY = (
    "seller_state",
    "customer_state",
    "order_year",
    "order_quarter",
    "seller_id",
)
FILTERS = (
    "order_year",
    "quarter_number",
    "seller_state",
    "customer_state",
    "product_category_name",
)


def orders_master(
    fact: DataFrame, sample_size: int = MASTER_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of labelled rows, with item keys, for maps and scatter plots."""
    columns = [
        *ITEM_KEY,
        *(name for name in ORDERS_MASTER.names if name not in ITEM_KEY),
    ]
    return _with_dashboard_labels(
        sample_exactly(fact, ITEM_KEY, sample_size, seed)
    ).select(*columns)


def aggregated_summary(
    fact: DataFrame, risk_threshold_pct: float = RISKY_LATE_PCT
) -> DataFrame:
    """Aggregate delivery and review metrics by seller, route and quarter, and add a risk label."""
    one_star_count = F.count_if(is_one_star())
    summary = summarize(
        _with_dashboard_labels(fact),
        SUMMARY_KEY,
        total_orders=row_count(),
        late_orders=late_count(),
        avg_delay_days=round_half_even(mean_delay()),
        avg_review_score=round_half_even(mean_score(), 3),
        bad_reviews=one_star_count,
        avg_distance_km=mean_distance(),
        late_rate_pct=round_half_even(late_pct()),
        bad_review_rate=round_half_even(percent(one_star_count, row_count())),
    )
    return summary.withColumns(
        {
            "high_risk_seller": risk_label("late_rate_pct", risk_threshold_pct),
            "shipping_route": shipping_route(),
        }
    )


def summary_rollup(summary: DataFrame) -> DataFrame:
    """Roll up the summary by quarter, seller state and seller, with rates from summed counts."""
    views = {
        "quarter": "order_quarter",
        "seller_state": "seller_state",
        "seller": "seller_id",
    }
    exploded_views = explode_variants(
        *(
            {"view_name": F.lit(view), "group_label": F.col(key)}
            for view, key in views.items()
        )
    )
    total_orders = F.sum("total_orders")
    late_orders = F.sum("late_orders")
    bad_reviews = F.sum("bad_reviews")
    return summarize(
        summary.select("*", exploded_views),
        ["view_name", "group_label"],
        total_orders=total_orders,
        late_orders=late_orders,
        bad_reviews=bad_reviews,
        high_risk_cells=F.count_if(F.col("high_risk_seller") == HIGH_RISK),
        late_rate_pct=round_half_even(percent(late_orders, total_orders)),
        bad_review_rate=round_half_even(percent(bad_reviews, total_orders)),
    )


def drilldown(fact: DataFrame) -> DataFrame:
    """Join each cleaned row to the summary totals for its seller state and year.

    The totals are materialized first so that Spark knows their size and broadcasts them. This
    avoids shuffling the fact rows, which are heavily skewed towards one state.
    """
    labelled = _with_dashboard_labels(fact)
    totals = summarize(
        labelled.filter(all_not_null(*SUMMARY_KEY)),
        ["seller_state", "order_year"],
        state_year_orders=row_count(),
        state_year_late=late_count(),
        state_year_late_pct=late_pct(),
    )
    return labelled.join(
        materialize(totals, "totals"), ["seller_state", "order_year"], "left"
    ).select(
        *ITEM_KEY,
        "order_year",
        "order_quarter",
        "seller_id",
        "seller_state",
        "shipping_route",
        "delivery_delay",
        "review_score",
        "delivery_status",
        "review_tier",
        "state_year_orders",
        "state_year_late",
        "state_year_late_pct",
    )


def kpi_slices(fact: DataFrame, filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """Compute KPIs for every subset of the dashboard filters and every combination of their values.

    ``slice_id`` has a bit set for each unused filter. A row with a null filter value is excluded
    only from the slices that use that filter. Rows are pre-aggregated at the finest grain, so the
    cube expands partial sums rather than fact rows.
    """
    late_score = F.when(F.col("is_late"), F.col("review_score"))
    aggregations = {
        "rows": row_count(),
        "late": late_count(),
        "delays": F.count("delivery_delay"),
        "delay_days": F.sum("delivery_delay"),
        "scores": F.count("review_score"),
        "stars": F.sum("review_score"),
        "late_scores": F.count(late_score),
        "late_stars": F.sum(late_score),
    }
    pre_aggregated = (
        fact.withColumns(
            {"order_year": F.year(PURCHASED), "quarter_number": F.quarter(PURCHASED)}
        )
        .groupBy(*filters)
        .agg(*(measure.alias(name) for name, measure in aggregations.items()))
    )
    slices = pre_aggregated.cube(*filters).agg(
        F.grouping_id().cast("int").alias("slice_id"),
        *(F.sum(name).alias(name) for name in aggregations),
    )
    on_time_score = ratio(
        F.col("stars") - F.col("late_stars"), F.col("scores") - F.col("late_scores")
    )
    return slices.filter(_active_filters_not_null(filters)).select(
        "slice_id",
        *filters,
        F.col("rows").alias("total_orders"),
        F.col("late").alias("late_orders"),
        percent("late", "rows").alias("late_rate_pct"),
        ratio("delay_days", "delays").alias("avg_delay_days"),
        ratio("stars", "scores").alias("avg_review_score"),
        (on_time_score - ratio("late_stars", "late_scores")).alias("satisfaction_gap"),
    )


def _active_filters_not_null(filters: tuple[str, ...]) -> Column:
    return all_of(
        (F.bit_get("slice_id", F.lit(bit)) == 1) | all_not_null(name)
        for bit, name in enumerate(reversed(filters))
    )


def _with_dashboard_labels(fact: DataFrame) -> DataFrame:
    return with_calendar(fact, dashboard_quarter_label).withColumns(
        {
            "delivery_status": delivery_status(),
            "review_tier": review_tier(is_one_star()),
        }
    )
