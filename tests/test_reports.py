"""Test report thresholds and denominators on handcrafted rows, and the accuracy of estimates."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from parcelpace.analysis import (
    concentration,
    customers,
    dispatch,
    geography,
    headlines,
    open_orders,
    promises,
    reviews,
    sellers,
    trends,
)
from parcelpace.jobs.reporting import REPORTS
from parcelpace.plans import dashboard
from parcelpace.queries.catalog import QUERIES
from parcelpace.queries.statements import build_statement
from parcelpace.sources import schemas
from parcelpace.sources.schemas import APPROVED, HANDED_OVER, PURCHASED
from tests.marketplace import order
from tests.support import assert_same_rows, connect_duckdb, make_fact_df, make_df


def rows(count, late=0, year=2018, month=1, **overrides):
    """Return ``count`` cleaned rows, of which ``late`` are one day late and the rest on time."""
    purchase_fields = {PURCHASED: datetime(year, month, 1)}
    return [
        {**purchase_fields, "delivery_delay": int(n < late), **overrides}
        for n in range(count)
    ]


def test_minimum_volume_thresholds(spark):
    fact_df = make_fact_df(
        spark,
        rows(100, month=1)
        + rows(50, month=4, seller_city="enough", seller_state="AA")
        + rows(49, month=4, seller_city="too few", seller_state="AA")
        + rows(10, month=4, seller_id="enough")
        + rows(9, month=4, seller_id="too few"),
    )
    assert_same_rows(
        trends.quarterly_performance(fact_df).select("order_quarter"), [("2018Q2",)]
    )
    assert_same_rows(
        geography.city_performance(fact_df).select("seller_city"), [("enough",)]
    )
    assert_same_rows(
        sellers.seller_scorecard(fact_df).select("seller_id"), [("enough",)]
    )


def test_rolling_mean_skips_missing_months_and_propagates_nulls(spark):
    delays = {1: 1, 2: 2, 4: 6, 5: None}
    fact_df = make_fact_df(
        spark, [rows(1, month=m, delivery_delay=d)[0] for m, d in delays.items()]
    )
    assert_same_rows(
        trends.rolling_delay(fact_df),
        [
            ("2018-01", 1, None),
            ("2018-02", 2, None),
            ("2018-04", 6, 3),
            ("2018-05", None, None),
        ],
    )


def test_season_can_span_year_boundary(spark):
    fact_df = make_fact_df(
        spark, rows(2, 2, month=1) + rows(2, 0, month=12) + rows(4, 1, month=6)
    )
    assert_same_rows(
        trends.seasonal_spike(fact_df, ((12, 1), (1, 1))),
        [(2018, 4, 2, 4, 1, 50, 25, 2)],
    )


def test_mix_and_rate_effects_sum_to_late_rate_change(spark):
    volumes = {(2017, "near"): (80, 4), (2017, "far"): (10, 2), (2017, "gone"): (10, 0)}
    volumes |= {(2018, "near"): (50, 5), (2018, "far"): (40, 8), (2018, "new"): (10, 3)}
    records = [
        record
        for (year, route), (count, late) in volumes.items()
        for record in rows(count, late, year, shipping_route=route)
    ]
    effects = trends.late_rate_attribution(make_fact_df(spark, records)).collect()
    assert sum(row.mix_points + row.rate_points for row in effects) == pytest.approx(
        16 - 6
    )
    assert {row.shipping_route for row in effects if row.rate_points} == {"near"}


def test_late_rate_alarm_requires_recent_baseline(spark):
    late_by_month = {1: 5, 2: 30, 9: 90}
    records = [
        r
        for m, n in late_by_month.items()
        for r in rows(100, n, month=m, customer_state="A")
    ]
    weekly_df = trends.late_rate_alarms(make_fact_df(spark, records))
    assert_same_rows(
        weekly_df.select("late_rate_pct", "baseline_late_pct", "is_alarm"),
        [(5, None, False), (30, 5, True), (90, None, False)],
    )


def test_seller_verdict_requires_enough_shipments(spark):
    low_volume_rows = rows(9, 9, seller_id="small", order_id="basket") + rows(
        9, seller_id="small"
    )
    records = (
        low_volume_rows
        + rows(100, 30, seller_id="late")
        + rows(100, 0, seller_id="prompt")
    )
    intervals = {
        row[0]: row
        for row in sellers.seller_late_intervals(make_fact_df(spark, records)).collect()
    }
    assert [intervals[seller].verdict for seller in sorted(intervals)] == [
        "risky",
        "reliable",
        "undecided",
    ]
    assert intervals["small"][4:6] == pytest.approx((1.79, 40.42), abs=0.01)


def test_delivery_curve_right_censors_open_orders(spark):
    latest_order = order(
        "now",
        None,
        order_status="created",
        order_purchase_timestamp="2018-01-04 18:00:00",
    )
    orders = [
        order("quick", 1),
        order("waiting", None, order_status="shipped"),
        order("slow", 5),
        latest_order,
    ]
    curve_df = open_orders.delivery_curve(make_df(spark, orders, schemas.ORDERS)).drop(
        "order_month"
    )
    assert_same_rows(curve_df, [(1, 3, 1, 100 / 3), (2, 2, 0, 100 / 3), (5, 1, 1, 100)])


def test_bad_review_definition_differs_by_report(spark):
    dimensions = {"seller_id": "s", "seller_state": "AA", "customer_state": "BB"}
    fact_df = make_fact_df(
        spark,
        [rows(1, review_score=score, **dimensions)[0] for score in (1, 2, 5, None)],
    )
    assert reviews.bad_reviews_by_year(fact_df).first().bad_review_rate_pct == 66.67
    assert reviews.bad_review_lift(fact_df).first().on_time_bad_pct == 50
    assert dashboard.aggregated_summary(fact_df).first().bad_review_rate == 25


def test_risk_threshold_is_applied_after_rounding(spark):
    borderline_df = make_fact_df(spark, rows(223, late=29, seller_id="s"))
    assert_same_rows(
        sellers.seller_scorecard(borderline_df).select("delay_rate_pct", "is_risky"),
        [(13, False)],
    )


def test_risk_streaks_span_years_and_reset_at_unrated_quarter(spark):
    volumes = {
        (2016, 10): 10,
        (2017, 1): 10,
        (2017, 4): 9,
        (2017, 7): 10,
        (2017, 10): 10,
    }
    risky_rows = [
        r for (y, m), n in volumes.items() for r in rows(n, 5, y, m, seller_id="risky")
    ]
    streaks_df = sellers.seller_risk_streaks(
        make_fact_df(spark, risky_rows + rows(10, 1, seller_id="fine"))
    )
    assert_same_rows(
        streaks_df, [("risky", 4, 4, 2, "2016Q4"), ("fine", 1, 0, 0, None)]
    )


@pytest.mark.parametrize(
    ("late_rows", "expected"),
    [
        ([10, 6, 3, 1], (4, 20, 2, 16, 50)),
        ([2, 2, 2, 2], (4, 8, 4, 8, 100)),
        ([3, 3, 3, 3, 3], (5, 15, 4, 12, 80)),
        ([0, 0], (2, 0, 0, 0, 0)),
    ],
)
def test_seller_pareto_counts_sellers_covering_most_late_rows(
    spark, late_rows, expected
):
    records = [
        r for n, late in enumerate(late_rows) for r in rows(10, late, seller_id=f"s{n}")
    ]
    assert_same_rows(
        concentration.seller_pareto(make_fact_df(spark, records)), [expected]
    )


def test_two_item_order_counts_as_repeat_only_at_row_grain(spark):
    fact_df = make_fact_df(spark, rows(2, customer_id="c", order_id="basket"))
    overall_df = customers.retention_by_experience(fact_df).filter("cohort = 'all'")
    assert_same_rows(
        overall_df.select("unit", "repeat_customers"), [("rows", 1), ("orders", 0)]
    )
    assert_same_rows(customers.churn_rate(fact_df), [("On Time", 1, 1, 100)])


def test_ltv_at_risk_with_explicit_customer_count(spark):
    fact_df = make_fact_df(
        spark, rows(1, late=1, customer_id="let down") + rows(3, customer_id="content")
    )
    at_risk_df = customers.ltv_at_risk(fact_df, affected=10, units=("orders",))
    assert_same_rows(at_risk_df, [("orders", 10, 1, 3, 2, 200 / 3, 100, 1000)])


def test_dispatch_at_exactly_48_hours_meets_sla(spark):
    start = datetime(2018, 2, 16)
    records = [
        {APPROVED: start, HANDED_OVER: start + timedelta(2, seconds)}
        for seconds in (0, 1)
    ]
    latency_df = dispatch.dispatch_latency(
        make_fact_df(spark, [*records, {APPROVED: start}])
    )
    assert [row.breached_sla for row in latency_df.collect()] == [False, True, None]


@pytest.mark.parametrize(("late", "buffer"), [(4, 0), (5, 1)])
def test_eta_buffer_brings_late_rate_strictly_below_target(spark, late, buffer):
    fact_df = make_fact_df(spark, rows(100, late, shipping_route="AA -> BB"))
    assert promises.route_eta_buffers(fact_df).first().buffer_days == buffer


def test_backlog_counts_orders_from_purchase_to_day_before_delivery(spark):
    latest_order = order(
        "last",
        None,
        order_status="canceled",
        order_purchase_timestamp="2018-01-04 09:00:00",
    )
    orders = [
        order("late", 3, 1),
        order("lost", None, order_status=None),
        order("instant", 0),
        latest_order,
    ]
    backlog_df = open_orders.open_order_backlog(
        make_df(spark, orders, schemas.ORDERS),
        make_df(
            spark,
            [{"customer_id": "customer", "customer_state": "AA"}],
            schemas.CUSTOMERS,
        ),
    )
    daily_counts = {1: (2, 0), 2: (2, 1), 3: (2, 1), 4: (1, 0)}
    assert_same_rows(
        backlog_df,
        [("AA", date(2018, 1, day), *counts) for day, counts in daily_counts.items()],
    )


def test_delay_alerts_use_as_of_timestamp(spark):
    orders = [
        order(f"in {days}", None, days, order_status="shipped") for days in (1, 4, 5)
    ]
    alerts_df = open_orders.delay_alert_candidates(
        make_df(spark, orders, schemas.ORDERS), as_of=datetime(2018, 1, 3, 12)
    )
    assert_same_rows(
        alerts_df.select("order_id", "hours_left", "alert_type"),
        [("in 1", -24, "overdue"), ("in 4", 48, "due_soon")],
    )


EMPTY_INPUT_ROW_COUNTS = {
    "seller_pareto": 1,
    "retention_by_experience": 6,
    "ltv_at_risk": 2,
    "late_rate_homogeneity": 3,
    "pearson_tests": 3,
    "satisfaction_gap_interval": 1,
    "delay_regressions": 3,
    "bad_review_odds": 3,
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_input_contains_only_labels_zeros_and_nulls(spark, name):
    result = REPORTS[name](make_fact_df(spark, [])).collect()
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(isinstance(value, str) or not value for row in result for value in row)


def test_headlines_on_empty_input(spark):
    empty_df = make_fact_df(spark, [])
    overview_df = headlines.network_overview(
        empty_df, sellers.seller_scorecard(empty_df)
    )
    assert_same_rows(overview_df, [(0, 0, None, None, 0, 0, None, None, 0, 0)])
    assert_same_rows(
        headlines.delay_impact(empty_df), [(0, 0, *[None] * 11, 0, 0, None)]
    )


@pytest.mark.parametrize(
    ("name", "population", "condition", "size"),
    [
        ("seller_scatter", "seller_scorecard", "true", 500),
        (
            "delay_review_scatter",
            "delivery_fact",
            "delivery_delay + review_score IS NOT NULL",
            5000,
        ),
    ],
)
def test_samples_contain_distinct_rows_from_population(
    spark, sample_dir, name, population, condition, size
):
    sample_df = QUERIES[name](spark, sample_dir)
    sql = f"SELECT {', '.join(sample_df.columns)} FROM ({build_statement(population)}) WHERE {condition}"
    candidates = set(connect_duckdb(sample_dir).execute(sql).fetchall())
    sampled_rows = [tuple(row) for row in sample_df.collect()]
    assert (
        len(sampled_rows)
        == len(candidates.intersection(sampled_rows))
        == min(size, len(candidates))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_approx_percentiles_are_within_rank_error_bound(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT unnest(['ALL', seller_state || ' -> ' || customer_state]),
               epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400
        FROM ({build_statement("delivered_items")})"""
    days_by_route = defaultdict(list)
    for route, value in connect_duckdb(source_dir).execute(sql).fetchall():
        if route is not None and value is not None:
            days_by_route[route].append(value)
    result = QUERIES["approx_delivery_percentiles"](spark, source_dir).collect()
    assert {row.shipping_route: row.n for row in result} == {
        r: len(v) for r, v in days_by_route.items()
    }
    for route, n, *estimates in result:
        values = np.array(days_by_route[route])
        rank_tolerance = n / 1000 + 1
        for q, estimate in zip((0.5, 0.9, 0.995), estimates):
            assert (values < estimate).sum() <= q * n + rank_tolerance
            assert (values <= estimate).sum() >= q * n - rank_tolerance


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_approx_customer_counts_are_within_five_percent(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT strftime(order_purchase_timestamp, '%Y-%m'), customer_id, is_late
        FROM ({build_statement("delivery_fact")}) WHERE customer_id IS NOT NULL"""
    purchases = connect_duckdb(source_dir).execute(sql).fetchall()
    result = QUERIES["approx_affected_customers"](spark, source_dir).collect()
    assert {row.order_month for row in result} == {month for month, _, _ in purchases}
    for month, total, *estimates in result:
        monthly_purchases = [p for p in purchases if p[0] == month]
        cumulative_purchases = [p for p in purchases if p[0] <= month]
        exact_counts = [
            len({customer for _, customer, is_late in period if is_late or include_all})
            for period in (monthly_purchases, cumulative_purchases)
            for include_all in (True, False)
        ]
        assert total == len(monthly_purchases)
        assert estimates == pytest.approx(exact_counts, rel=0.05)
