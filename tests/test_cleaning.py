"""Test the cleaning rules on handcrafted orders, with and without the merged stage."""

from __future__ import annotations

from dataclasses import replace

import pytest

from parcelpace.plans import cleaning
from parcelpace.plans.lookups import zip_centroids
from parcelpace.plans.merge import merge_orders
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ORDER_TABLES
from parcelpace.sources.scratch import materialize
from tests.marketplace import item, order, review
from tests.support import write_sources

# A synthetic value that cannot be parsed as a timestamp.
MALFORMED_TIMESTAMP = "pending"
FIFTH = "2018-01-05 00:00:00"
NINTH = "2018-01-09 00:00:00"


def order_delivered_on_estimated_date(order_id, delivery_time):
    return order(
        order_id,
        order_purchase_timestamp="2018-01-01 15:00:00",
        order_estimated_delivery_date="2018-01-10 00:00:00",
        order_delivered_customer_date=f"2018-01-10 {delivery_time}",
    )


PLAIN_ORDERS = "bare undated tied one-bad-review all-bad-reviews one-bad-item all-bad-items".split()
TABLES = {
    "shop_orders": [
        *map(order, [*PLAIN_ORDERS, "light", "heavy", "unweighed"]),
        order_delivered_on_estimated_date("before-the-hour", "14:00:00"),
        order_delivered_on_estimated_date("after-the-hour", "16:00:00"),
        order("slowest", days=100),
        order("no-arrival", days=None),
        order("no-promise", order_estimated_delivery_date=""),
        order("bad-approval", order_approved_at=MALFORMED_TIMESTAMP),
        order("shouted", order_status="DELIVERED"),
    ],
    "order_items": [
        item("one-bad-item", 1, shipping_limit_date=MALFORMED_TIMESTAMP),
        item("one-bad-item", 2),
        item("one-bad-item", 2),
        item("all-bad-items", shipping_limit_date=MALFORMED_TIMESTAMP),
        *(item(name, product_id=name) for name in ("light", "heavy", "unweighed")),
        item("unknown-order"),
    ],
    "order_reviews": [
        review("undated", "r3", FIFTH),
        review("undated", "r2", NINTH),
        review("undated", "r1", None),
        review("tied", "r10", NINTH),
        review("tied", "r9", NINTH),
        review("one-bad-review", "good", FIFTH),
        review("one-bad-review", "bad", MALFORMED_TIMESTAMP),
        review(
            "all-bad-reviews", "bad", FIFTH, review_answer_timestamp=MALFORMED_TIMESTAMP
        ),
        *(review("light", review_id) for review_id in "abc"),
    ],
    "products": [
        {"product_id": "light", "product_weight_g": 100.0},
        {"product_id": "heavy", "product_weight_g": 900.0},
        {"product_id": "unweighed", "product_weight_g": float("nan")},
    ],
}


def through_merged_stage(sources, rules):
    merged_df = merge_orders(sources, zip_centroids(sources["geolocation"]))
    return cleaning.items_from_merged(merged_df, rules)


def straight_from_sources(sources, rules):
    return cleaning.items_from_sources(
        *(sources[table] for table in ORDER_TABLES), rules, sources
    )


@pytest.fixture(scope="module", params=[through_merged_stage, straight_from_sources])
def clean(request, spark, tmp_path_factory):
    sources = Sources(
        spark, write_sources(tmp_path_factory.mktemp("sources"), **TABLES)
    )

    def get_first_item_per_order(rules):
        items_df = materialize(request.param(sources, rules), "items")
        rows = cleaning.fill_and_trim(items_df, rules).rows.collect()
        assert len(rows) == len({(row.order_id, row.order_item_id) for row in rows})
        rows_by_item_id_desc = sorted(rows, key=lambda row: -(row.order_item_id or 0))
        return {row.order_id: row for row in rows_by_item_id_desc}

    return get_first_item_per_order


@pytest.fixture(scope="module")
def standard(clean):
    return clean(cleaning.STANDARD)


def test_keeps_order_without_items_or_reviews(standard):
    assert (standard["bare"].order_item_id, standard["bare"].review_id) == (None, None)


def test_review_with_null_date_ranks_as_latest(standard):
    assert standard["undated"].review_id == "r1"


def test_breaks_review_ties_by_lexicographically_largest_id(standard):
    assert standard["tied"].review_id == "r9"


def test_malformed_timestamp_rejects_only_affected_rows(standard):
    assert standard["one-bad-review"].review_id == "good"
    assert standard["one-bad-item"].order_item_id == 2
    assert not {"all-bad-reviews", "all-bad-items", "bad-approval"} & standard.keys()


def test_drops_orphan_items_undelivered_orders_and_duration_outliers(standard):
    assert not {"unknown-order", "shouted", "no-arrival", "slowest"} & standard.keys()


def test_late_cutoff_on_estimated_date_is_purchase_time_of_day(standard):
    on_time = standard["before-the-hour"]
    late = standard["after-the-hour"]
    assert (on_time.delivery_delay, on_time.is_late) == (0, False)
    assert (late.delivery_delay, late.is_late) == (1, True)


def test_order_without_estimated_date_is_not_late(standard):
    assert (standard["no-promise"].delivery_delay, standard["no-promise"].is_late) == (
        None,
        False,
    )


def test_median_imputation_weights_items_by_review_count(standard):
    assert standard["unweighed"].product_weight_g == 100
    assert standard["heavy"].product_weight_g == 900
    assert standard["heavy"].product_length_cm is None


def test_lenient_rules_keep_malformed_rows_and_compare_review_dates_as_strings(clean):
    lenient = clean(replace(cleaning.LENIENT, trim_quantile=1.0))
    assert lenient["bad-approval"].order_approved_at is None
    assert lenient["one-bad-review"].review_creation_date == MALFORMED_TIMESTAMP
    assert {"all-bad-reviews", "all-bad-items", "slowest"} <= lenient.keys()
    assert (lenient["bare"].order_quarter, lenient["bare"].order_month) == (
        "Q1-2018",
        "2018-01",
    )
