"""Regional reports. Rows are pre-aggregated by state before joining the region lookup."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.analysis.dispatch import SLA_HOURS, dispatch_hours
from parcelpace.functions.columns import explode_variants, all_not_null
from parcelpace.functions.labels import is_bad_review
from parcelpace.functions.measures import late_count, row_count
from parcelpace.functions.numbers import percent, ratio, sum_or_zero
from parcelpace.operators.grouping import summarize
from parcelpace.operators.ranking import with_row_number

# ETA buffer in days for each destination region.
REGION_BUFFERS = {"North": 3, "Northeast": 3}


class RiskFactor(NamedTuple):
    """A rate, ``amount / base * scale``, and its weight in the risk index."""

    amount: str
    base: str
    scale: float
    weight: float


RISK_FACTORS = {
    "late_rate_pct": RiskFactor("late_orders", "total_orders", 100, 0.4),
    "avg_days_late": RiskFactor("days_late", "late_orders", 1, 0.2),
    "bad_review_pct": RiskFactor("bad", "scored", 100, 0.2),
    "dispatch_breach_pct": RiskFactor("breaches", "measured", 100, 0.2),
}
PRIOR_ROWS = 20


def eta_bias(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute ETA error per destination region; positive values mean ETAs are too optimistic."""
    delay = F.col("delivery_delay")
    measures = {
        "total_orders": row_count(),
        "late_orders": late_count(),
        "error": F.sum(delay),
        "absolute_error": F.sum(F.abs(delay)),
        "days_late": _total_days_late(),
    }
    totals = _sum_by_region(
        fact.filter(all_not_null(delay)), regions, customer_state=measures
    )
    return totals.select(
        "region_name",
        "total_orders",
        "late_orders",
        ratio("error", "total_orders").alias("mean_eta_error_days"),
        ratio("absolute_error", "total_orders").alias("mean_abs_error_days"),
        ratio("days_late", "late_orders").alias("avg_days_late"),
        percent("late_orders", "total_orders").alias("late_rate_pct"),
    )


def regional_buffer(
    region: Column, buffers: Mapping[str, int] = REGION_BUFFERS
) -> Column:
    """Return the region's ETA buffer in days, or 0 if it is not in ``buffers``."""
    return F.coalesce(
        *(F.when(region == name, days) for name, days in buffers.items()), F.lit(0)
    )


def buffered_late_rate(
    fact: DataFrame, regions: DataFrame, buffers: Mapping[str, int] = REGION_BUFFERS
) -> DataFrame:
    """Recompute historical late rates per destination region with ETA buffers applied."""
    delay_counts = fact.groupBy("customer_state", "delivery_delay").agg(
        row_count().alias("rows"), late_count().alias("late")
    )
    region = F.coalesce("region_name", F.lit("Unknown"))
    total_rows = F.sum("rows")
    buffered_late_rows = sum_or_zero(
        F.when(F.col("delivery_delay") > F.col("buffer_days"), F.col("rows"))
    )
    region_stats = summarize(
        delay_counts.join(
            regions, F.col("customer_state") == F.col("state_code"), "left"
        ),
        {"region_name": region, "buffer_days": regional_buffer(region, buffers)},
        total_orders=total_rows,
        late_orders=F.sum("late"),
        buffered_late_orders=buffered_late_rows,
        late_rate_pct=percent(F.sum("late"), total_rows),
        buffered_late_rate_pct=percent(buffered_late_rows, total_rows),
    )
    return region_stats.withColumn(
        "network_buffered_pct",
        percent(_network_total("buffered_late_orders"), _network_total("total_orders")),
    )


def regional_risk_index(
    fact: DataFrame, regions: DataFrame, prior_rows: float = PRIOR_ROWS
) -> DataFrame:
    """Compute a delivery risk index per region; 100 is the network baseline and higher is worse.

    The index is the weighted mean of four rates, each relative to the network-wide rate: late
    rate, average days late and bad review rate for inbound parcels, and the dispatch SLA breach
    rate of the region's sellers. Each rate is smoothed towards the network-wide rate with
    ``prior_rows`` pseudo-observations, so low-volume regions do not rank first by chance.
    """
    inbound = {
        "total_orders": row_count(),
        "late_orders": late_count(),
        "days_late": _total_days_late(),
        "scored": F.count("review_score"),
        "bad": F.count_if(is_bad_review()),
    }
    outbound = {
        "outbound_orders": row_count(),
        "measured": F.count(dispatch_hours()),
        "breaches": F.count_if(dispatch_hours() > SLA_HOURS),
    }
    totals = _sum_by_region(
        fact, regions, customer_state=inbound, seller_state=outbound
    )

    def compute_relative_risk(factor: RiskFactor) -> Column:
        network_rate = ratio(_network_total(factor.amount), _network_total(factor.base))
        smoothed_rate = ratio(
            F.col(factor.amount) + network_rate * prior_rows,
            F.col(factor.base) + prior_rows,
        )
        return F.coalesce(ratio(smoothed_rate, network_rate), F.lit(1.0))

    risk_index = (
        sum(
            compute_relative_risk(factor) * factor.weight
            for factor in RISK_FACTORS.values()
        )
        * 100
    )
    scored = totals.select(
        "region_name",
        "total_orders",
        "late_orders",
        "outbound_orders",
        *(
            (ratio(f.amount, f.base) * f.scale).alias(name)
            for name, f in RISK_FACTORS.items()
        ),
        risk_index.alias("risk_index"),
    )
    return with_row_number(
        scored, [F.desc("risk_index"), "region_name"], "risk_rank", bounded=True
    )


def _sum_by_region(
    fact: DataFrame, regions: DataFrame, **measures_by_state: Mapping[str, Column]
) -> DataFrame:
    """Sum each additive measure by the region of its state column, excluding unmatched states."""
    state_col_by_measure = {
        name: state_col
        for state_col, measures in measures_by_state.items()
        for name in measures
    }
    state_totals = fact.groupBy(*measures_by_state).agg(
        *(
            measures_by_state[state_col][name].alias(name)
            for name, state_col in state_col_by_measure.items()
        )
    )
    exploded_endpoints = explode_variants(
        *(
            {"end": F.lit(state_col), "state_code": F.col(state_col)}
            for state_col in measures_by_state
        )
    )
    region_aggs = {
        name: sum_or_zero(F.when(F.col("end") == state_col, F.col(name)))
        for name, state_col in state_col_by_measure.items()
    }
    with_regions = state_totals.select("*", exploded_endpoints).join(
        regions, "state_code"
    )
    return summarize(with_regions, ["region_name"], **region_aggs)


def _total_days_late() -> Column:
    return sum_or_zero(F.when(F.col("is_late"), F.col("delivery_delay")))


def _network_total(column: str) -> Column:
    """Sum ``column`` over an unpartitioned window, which is safe for small per-region tables."""
    return F.sum(column).over(Window.partitionBy())
