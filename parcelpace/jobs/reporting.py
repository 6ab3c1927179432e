"""Jobs that read the cleaned table and publish reports."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from parcelpace.analysis import (
    concentration,
    customers,
    dispatch,
    geography,
    headlines,
    products,
    promises,
    regions,
    reviews,
    sellers,
    significance,
    trends,
)
from parcelpace.errors import TableError
from parcelpace.jobs.preparation import read_fact, read_fact_columns
from parcelpace.models import bootstrap, clusters, hubs, regressions, seller_effects
from parcelpace.plans import dashboard
from parcelpace.plans.cleaning import with_route_and_distance
from parcelpace.session import run_concurrently
from parcelpace.sources.schemas import COORDINATES, ITEM_KEY, PURCHASED
from parcelpace.sources.warehouse import Warehouse

Report = Callable[..., DataFrame]

# The columns of the cleaned table that each job reads.
HYPOTHESIS_INPUT_COLUMNS = ("is_late", "delivery_delay", "review_score", "seller_state")
IMPACT_INPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    "seller_state",
    "is_late",
    "review_score",
)
EXPLORATION_INPUT_COLUMNS = (
    *ITEM_KEY,
    *HYPOTHESIS_INPUT_COLUMNS,
    *COORDINATES,
    PURCHASED,
    "seller_id",
    "seller_city",
    "customer_state",
)


def _index_by_name(*reports: Report) -> dict[str, Report]:
    return {report.__name__: report for report in reports}


EXPLORATION_REPORTS = _index_by_name(
    trends.yearly_performance,
    trends.quarterly_performance,
    trends.rolling_delay,
    geography.state_performance,
    geography.route_performance,
    geography.city_performance,
    sellers.seller_scorecard,
    reviews.bad_reviews_by_year,
    reviews.reviews_by_lateness,
    reviews.one_star_by_state,
    reviews.delay_review_scatter,
)
SCORECARD_REPORTS = _index_by_name(sellers.worst_sellers, sellers.seller_scatter)
REPORTS = EXPLORATION_REPORTS | _index_by_name(
    trends.late_rate_trend,
    trends.late_rate_attribution,
    trends.late_rate_alarms,
    trends.seasonal_spike,
    trends.order_level_performance,
    geography.destination_hotspots,
    geography.route_scope,
    geography.distance_band_performance,
    geography.delivery_map_cells,
    sellers.seller_late_intervals,
    sellers.seller_risk_streaks,
    sellers.seller_record_at_purchase,
    concentration.state_pareto,
    concentration.route_pareto,
    concentration.seller_pareto,
    concentration.seller_pareto_curve,
    dispatch.dispatch_latency,
    dispatch.dispatch_sla,
    dispatch.lead_time_breakdown,
    dispatch.late_delivery_causes,
    products.product_sensitivity,
    reviews.score_by_delay,
    reviews.complaint_share,
    customers.customer_late_experience,
    customers.retention_by_experience,
    customers.ltv_at_risk,
    customers.churn_rate,
    customers.approx_affected_customers,
    promises.eta_accuracy,
    promises.route_eta_buffers,
    significance.one_star_contingency,
    significance.pairwise_states,
    significance.late_rate_homogeneity,
    significance.pearson_tests,
    dashboard.kpi_slices,
    bootstrap.satisfaction_gap_interval,
    regressions.delay_regressions,
    regressions.bad_review_odds,
    regressions.route_freight_benchmark,
    seller_effects.seller_adjusted_delay,
    hubs.state_hub_locations,
    clusters.late_delivery_clusters,
)
# These reports also take the state-to-region lookup table.
REGIONAL_REPORTS = _index_by_name(
    regions.eta_bias,
    regions.buffered_late_rate,
    regions.regional_risk_index,
    promises.eta_buffer_backtest,
)


def explore(cleaned: Warehouse, target: Warehouse) -> DataFrame:
    """Publish the tables behind the four dashboards and return the headline metrics."""
    # Not every variant of the cleaned table has the distance and route columns.
    fact_df = with_route_and_distance(
        read_fact_columns(cleaned, EXPLORATION_INPUT_COLUMNS)
    )
    scorecard_df = _write_reports(EXPLORATION_REPORTS, fact_df, target)[
        "seller_scorecard"
    ]
    _write_reports(SCORECARD_REPORTS, scorecard_df, target)
    return headlines.network_overview(fact_df, scorecard_df)


def publish_reports(
    cleaned: Warehouse,
    target: Warehouse,
    names: Sequence[str],
    state_regions: DataFrame | None = None,
    years: Collection[int] = (),
) -> dict[str, DataFrame]:
    """Publish the named ``REPORTS`` and ``REGIONAL_REPORTS``, optionally limited to ``years``."""
    if state_regions is None and (regional_names := REGIONAL_REPORTS.keys() & names):
        raise TableError(f"{min(regional_names)} needs the source state_regions")
    reports = {
        name: (
            partial(REGIONAL_REPORTS[name], regions=state_regions)
            if name in REGIONAL_REPORTS
            else REPORTS[name]
        )
        for name in names
    }
    return _write_reports(reports, read_fact(cleaned, years=years), target)


def measure_impact(cleaned: Warehouse) -> DataFrame:
    """Return a one-row summary of the cost and concentration of late deliveries."""
    return headlines.delay_impact(read_fact_columns(cleaned, IMPACT_INPUT_COLUMNS))


def check_hypotheses(cleaned: Warehouse) -> DataFrame:
    """Run the t-test, chi-square test and ANOVA, returning one row per test."""
    return significance.hypothesis_test_suite(
        read_fact_columns(cleaned, HYPOTHESIS_INPUT_COLUMNS)
    )


def _write_reports(
    reports: Mapping[str, Report], df: DataFrame, target: Warehouse
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return target.write(name, reports[name](df))

    report_dfs = run_concurrently(
        target.spark, (partial(write_report, name) for name in reports)
    )
    return dict(zip(reports, report_dfs))
