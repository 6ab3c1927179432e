"""Delivery performance by origin, destination and route.

States and routes are ranked with an unpartitioned window because their cardinality is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import explode_variants
from parcelpace.functions.measures import (
    late_count,
    late_pct,
    mean_delay,
    mean_distance,
    row_count,
)
from parcelpace.functions.numbers import percent, ratio, round_half_even
from parcelpace.operators.grouping import summarize
from parcelpace.operators.quantiles import (
    with_cumulative_frequency,
    histogram,
    quantile,
)
from parcelpace.operators.ranking import with_row_number
from parcelpace.plans.lookups import ROLES

MIN_LOCATION_ROWS = 50
HOTSPOT_LATE_PCT = 25


def state_performance(fact: DataFrame, worst: int = 5) -> DataFrame:
    """Rank seller states by unrounded mean delay and flag the top ``worst``."""
    states = summarize(
        fact,
        ["seller_state"],
        total_orders=row_count(),
        avg_delay=mean_delay(),
        late_rate_pct=round_half_even(late_pct()),
        avg_distance_km=round_half_even(mean_distance()),
    )
    order_by = [F.desc_nulls_last("avg_delay"), "seller_state"]
    return with_row_number(states, order_by, "delay_rank", bounded=True).withColumns(
        {
            "avg_delay": round_half_even("avg_delay"),
            "is_worst": F.col("delay_rank") <= worst,
        }
    )


def route_performance(fact: DataFrame, worst: int = 10) -> DataFrame:
    """Rank state-to-state routes by late-row count and flag the top ``worst``."""
    routes = summarize(
        fact,
        ["shipping_route"],
        total_orders=row_count(),
        late_orders=late_count(),
        avg_delay=mean_delay(),
        avg_distance_km=mean_distance(),
        late_rate_pct=round_half_even(late_pct()),
    )
    routes = with_row_number(
        routes, [F.desc("late_orders"), "shipping_route"], "late_rank", bounded=True
    )
    return routes.withColumn("is_worst", F.col("late_rank") <= worst)


def city_performance(
    fact: DataFrame, min_rows: int = MIN_LOCATION_ROWS, worst: int = 10
) -> DataFrame:
    """Rank seller cities with at least ``min_rows`` rows by mean delay; flag the top ``worst``."""
    cities = summarize(
        fact,
        ["seller_city", "seller_state"],
        total_orders=row_count(),
        avg_delay=mean_delay(),
        late_rate_pct=late_pct(),
    ).filter(F.col("total_orders") >= min_rows)
    order_by = [F.desc_nulls_last("avg_delay"), "seller_city", "seller_state"]
    return with_row_number(cities, order_by, "delay_rank").withColumn(
        "is_worst", F.col("delay_rank") <= worst
    )


def destination_hotspots(
    fact: DataFrame,
    min_rows: int = MIN_LOCATION_ROWS,
    hotspot_pct: float = HOTSPOT_LATE_PCT,
) -> DataFrame:
    """Compute late rates by destination state, city and route; flag those above ``hotspot_pct``."""
    levels = {
        "state": "customer_state",
        "city": "customer_city",
        "route": "shipping_route",
    }
    base_counts = fact.groupBy(*levels.values()).agg(
        row_count().alias("rows"), late_count().alias("late")
    )
    exploded_levels = explode_variants(
        *(
            {"place_level": F.lit(level), "place": F.col(key)}
            for level, key in levels.items()
        )
    )
    total_rows = F.sum("rows")
    late_rows = F.sum("late")
    return summarize(
        base_counts.select("*", exploded_levels),
        ["place_level", "customer_state", "place"],
        total_orders=total_rows,
        late_orders=late_rows,
        late_rate_pct=percent(late_rows, total_rows),
        is_hotspot=late_rows * 100 > total_rows * hotspot_pct,
    ).filter(F.col("total_orders") >= min_rows)


def route_scope(fact: DataFrame) -> DataFrame:
    """Compare intra-state and inter-state delivery performance."""
    is_intra_state = F.col("seller_state") == F.col("customer_state")
    return summarize(
        fact,
        {
            "route_scope": F.when(is_intra_state, "intra_state").when(
                ~is_intra_state, "inter_state"
            )
        },
        total_orders=row_count(),
        late_orders=late_count(),
        late_rate_pct=late_pct(),
        avg_delay=mean_delay(),
        avg_delivery_days=F.avg("actual_delivery_days"),
        avg_distance_km=mean_distance(),
    )


def distance_band_performance(fact: DataFrame, band_km: int = 250) -> DataFrame:
    """Compute delay and delivery time per distance band from one histogram of delivery days."""
    band_start = F.floor(F.col("haversine_distance_km") / band_km) * band_km
    days_histogram = histogram(
        fact.withColumn("band_start_km", band_start),
        "actual_delivery_days",
        ["band_start_km"],
        rows=row_count(),
        late=late_count(),
        delays=F.count("delivery_delay"),
        delay_days=F.sum("delivery_delay"),
        promises=F.count("estimated_delivery_days"),
        promised_days=F.sum("estimated_delivery_days"),
    )
    return summarize(
        with_cumulative_frequency(days_histogram, ["band_start_km"], bounded=True),
        ["band_start_km"],
        total_orders=F.sum("rows"),
        late_orders=F.sum("late"),
        late_rate_pct=percent(F.sum("late"), F.sum("rows")),
        avg_delay=ratio(F.sum("delay_days"), F.sum("delays")),
        avg_promised_days=ratio(F.sum("promised_days"), F.sum("promises")),
        median_delivery_days=quantile(0.5),
        p90_delivery_days=quantile(0.9),
    )


def delivery_map_cells(fact: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Aggregate lateness per grid cell, counting each row at both its origin and destination."""
    endpoint_cells = (
        {
            "map_role": F.lit(role),
            "lat_cell": F.floor(F.col(f"{role}_lat") * cells_per_degree),
            "lng_cell": F.floor(F.col(f"{role}_lng") * cells_per_degree),
        }
        for role in ROLES
    )
    return summarize(
        fact.select("is_late", "delivery_delay", explode_variants(*endpoint_cells)),
        ["map_role", "lat_cell", "lng_cell"],
        total_orders=row_count(),
        late_orders=late_count(),
        late_rate_pct=late_pct(),
        avg_delay=mean_delay(),
    )
