"""Queries for delivery performance by state, route, city, region and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpace.analysis import concentration, geography, regions
from parcelpace.analysis.significance import TOP_N_STATES
from parcelpace.operators.ranking import keep_top_groups, top_values
from parcelpace.plans.lookups import Lookup
from parcelpace.queries.inputs import load_fact_rows
from parcelpace.sources.raw import SourceDir, Sources
from parcelpace.sources.schemas import ITEM_KEY


def state_performance(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Rank seller states by mean delay."""
    return geography.state_performance(
        load_fact_rows(spark, source_dir, Lookup.JOURNEY)
    )


def worst_states(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the five seller states with the highest mean delay."""
    return state_performance(spark, source_dir).filter("is_worst").drop("is_worst")


def busiest_seller_states(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the top five seller states by item volume."""
    return top_values(
        load_fact_rows(spark, source_dir, Lookup.SELLER), "seller_state", TOP_N_STATES
    )


def busiest_state_delays(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the delay of each item shipped from the top five seller states by volume."""
    fact = load_fact_rows(spark, source_dir, Lookup.SELLER)
    top_state_items = keep_top_groups(fact, "seller_state", TOP_N_STATES)
    return top_state_items.select(*ITEM_KEY, "seller_state", "delivery_delay")


def item_journeys(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each item's route, great-circle distance and delay."""
    fact = load_fact_rows(spark, source_dir, Lookup.JOURNEY)
    return fact.select(
        *ITEM_KEY, "shipping_route", "haversine_distance_km", "delivery_delay"
    )


def route_performance(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Rank state-to-state routes by late delivery count."""
    return geography.route_performance(
        load_fact_rows(spark, source_dir, Lookup.JOURNEY)
    )


def worst_routes(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the ten routes with the most late deliveries."""
    return route_performance(spark, source_dir).filter("is_worst").drop("is_worst")


def city_performance(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Rank seller cities with at least 50 rows by mean delay."""
    return geography.city_performance(load_fact_rows(spark, source_dir, Lookup.SELLER))


def worst_cities(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the ten seller cities with the highest mean delay."""
    return city_performance(spark, source_dir).filter("is_worst").drop("is_worst")


def destination_hotspots(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return destination states, cities and routes, flagging late rates above 25%."""
    return geography.destination_hotspots(
        load_fact_rows(spark, source_dir, Lookup.ROUTE)
    )


def route_scope(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare intrastate and interstate deliveries."""
    return geography.route_scope(load_fact_rows(spark, source_dir, Lookup.JOURNEY))


def distance_band_performance(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Aggregate delivery time and delay by 250 km distance band."""
    return geography.distance_band_performance(
        load_fact_rows(spark, source_dir, Lookup.JOURNEY)
    )


def delivery_map_cells(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Aggregate late delivery metrics for origins and destinations by half-degree grid cell."""
    return geography.delivery_map_cells(
        load_fact_rows(spark, source_dir, Lookup.JOURNEY)
    )


def state_pareto(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Run a Pareto analysis of late deliveries by seller state."""
    return concentration.state_pareto(load_fact_rows(spark, source_dir, Lookup.SELLER))


def route_pareto(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Run a Pareto analysis of late deliveries by route."""
    return concentration.route_pareto(load_fact_rows(spark, source_dir, Lookup.ROUTE))


def eta_bias(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the ETA error per destination region."""
    state_regions = Sources.of(spark, source_dir)["state_regions"]
    return regions.eta_bias(
        load_fact_rows(spark, source_dir, Lookup.CUSTOMER), state_regions
    )


def buffered_late_rate(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute late rates with a three-day ETA buffer for the North and Northeast."""
    state_regions = Sources.of(spark, source_dir)["state_regions"]
    return regions.buffered_late_rate(
        load_fact_rows(spark, source_dir, Lookup.CUSTOMER), state_regions
    )


def regional_risk_index(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute each region's delivery risk index against a network-wide baseline of 100."""
    state_regions = Sources.of(spark, source_dir)["state_regions"]
    return regions.regional_risk_index(
        load_fact_rows(spark, source_dir, Lookup.ROUTE), state_regions
    )
