"""Pareto analysis of late deliveries by seller, state and route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.analysis.sellers import MIN_SELLER_ROWS
from parcelpace.functions.measures import late_count, row_count
from parcelpace.functions.numbers import percent, ratio, sum_or_zero
from parcelpace.operators.grouping import attach_scalar_columns, summarize
from parcelpace.operators.quantiles import histogram
from parcelpace.operators.ranking import pareto_curve, with_running_totals
from parcelpace.sources.scratch import materialize

PARETO_SHARE_PCT = 80


def state_pareto(fact: DataFrame, share_pct: float = PARETO_SHARE_PCT) -> DataFrame:
    """Return the Pareto curve of late deliveries by seller state."""
    return _late_pareto_curve(
        _count_late_orders(fact, "seller_state"), share_pct, bounded=True
    )


def route_pareto(fact: DataFrame, share_pct: float = PARETO_SHARE_PCT) -> DataFrame:
    """Return the Pareto curve of late deliveries by state-to-state route."""
    return _late_pareto_curve(
        _count_late_orders(fact, "shipping_route"), share_pct, bounded=True
    )


def seller_pareto_curve(
    fact: DataFrame,
    share_pct: float = PARETO_SHARE_PCT,
    min_rows: int = MIN_SELLER_ROWS,
) -> DataFrame:
    """Return the Pareto curve for sellers with ``min_rows`` or more rows (an unbounded set)."""
    return _late_pareto_curve(
        _count_late_orders(fact, "seller_id", min_rows), share_pct, bounded=False
    )


def seller_pareto(
    fact: DataFrame,
    share_pct: float = PARETO_SHARE_PCT,
    min_rows: int = MIN_SELLER_ROWS,
) -> DataFrame:
    """Return one row with the minimum number of sellers covering ``share_pct`` of late rows.

    Only sellers with at least ``min_rows`` rows are considered. To avoid ranking them, they are
    bucketed by late-row count, and the number needed from the bucket that reaches the share is
    computed arithmetically. ``n`` late rows produce at most about ``sqrt(2 n)`` buckets.
    """
    return _min_sellers_for_share(
        _count_late_orders(fact, "seller_id", min_rows), share_pct
    )


def sellers_and_states_needed(
    fact: DataFrame,
    share_pct: float = PARETO_SHARE_PCT,
    min_rows: int = MIN_SELLER_ROWS,
) -> DataFrame:
    """Return one row with the ``seller_pareto`` and ``state_pareto`` counts, using one scan."""
    counts = fact.groupBy("seller_id", "seller_state").agg(
        row_count().alias("total_orders"), late_count().alias("late_orders")
    )
    counts = materialize(counts, "seller-counts")
    sums = {name: F.sum(name) for name in ("total_orders", "late_orders")}
    eligible = summarize(counts, ["seller_id"], **sums).filter(
        F.col("total_orders") >= min_rows
    )
    states = _late_pareto_curve(
        summarize(counts, ["seller_state"], **sums), share_pct, bounded=True
    )
    return attach_scalar_columns(
        _min_sellers_for_share(eligible, share_pct).select("sellers_needed"),
        summarize(states, states_needed=F.count_if("in_focus")),
    )


def _min_sellers_for_share(counts: DataFrame, share_pct: float) -> DataFrame:
    buckets = histogram(counts, "late_orders")
    late_per_seller = F.col("value")
    seller_count = F.col("frequency")
    buckets = with_running_totals(
        buckets,
        [late_per_seller.desc()],
        {"late": late_per_seller * seller_count},
        bounded=True,
    )
    shortfall = (
        F.col("late_total") * share_pct
        - (F.col("late") - late_per_seller * seller_count) * 100
    )
    selected_count = F.when(
        shortfall > 0,
        F.least(seller_count, F.ceil(ratio(shortfall, late_per_seller * 100))),
    )
    return summarize(
        buckets,
        total_sellers=sum_or_zero(seller_count),
        total_late_orders=sum_or_zero(late_per_seller * seller_count),
        sellers_needed=sum_or_zero(selected_count),
        late_orders_covered=sum_or_zero(late_per_seller * selected_count),
        sellers_needed_pct=percent(sum_or_zero(selected_count), F.sum(seller_count)),
    )


def _count_late_orders(fact: DataFrame, key: str, min_rows: int = 1) -> DataFrame:
    counts = summarize(fact, [key], total_orders=row_count(), late_orders=late_count())
    return counts.filter(F.col("total_orders") >= min_rows)


def _late_pareto_curve(counts: DataFrame, share_pct: float, bounded: bool) -> DataFrame:
    key = counts.columns[0]
    return pareto_curve(
        counts, key, "late_orders", share_pct, bounded
    ).withColumnsRenamed(
        {
            "rank": "late_rank",
            "cumulative": "cumulative_late",
            "cumulative_pct": "cumulative_late_pct",
        }
    )
