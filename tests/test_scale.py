"""Test that physical plans scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from parcelpace.analysis import concentration
from parcelpace.jobs import preparation, reporting
from parcelpace.plans import cleaning, dashboard
from parcelpace.plans.lookups import Lookup, attach
from parcelpace.queries import inputs, timeline
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ORDER_TABLES, PURCHASED
from parcelpace.sources.scratch import materialize
from tests.marketplace import order
from tests.support import get_physical_plan, write_sources


def get_shuffle_keys(df):
    """Return the keys of every hash shuffle in the physical plan, before execution."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def get_plan_operators(df, *operator_types):
    """Return the plan's operators of the given types, in execution order."""
    return [
        op
        for op in re.findall(r"(?m)^\(\d+\) (\w+)", get_physical_plan(df))
        if op in operator_types
    ]


def get_scanned_columns(plan):
    """Return the columns read by the plan, which must contain exactly one scan."""
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for field in schema.split(",")}


def test_cleaning_shuffles_each_source_once_and_prunes_review_comments(
    spark, sample_dir, as_if_large
):
    tables = Sources(spark, sample_dir).require(ORDER_TABLES)
    items_df = cleaning.items_from_sources(*tables.values())
    assert get_shuffle_keys(items_df) == ["order_id"] * 3
    assert "EqualTo(order_status,delivered)" in get_physical_plan(items_df)
    assert "review_comment" not in get_physical_plan(items_df)


def test_report_uses_column_pruning_and_partial_aggregation(spark, tmp_path):
    source_dir = write_sources(tmp_path, shop_orders=[order("a")])
    items_plan = get_physical_plan(timeline.yearly_performance(spark, source_dir))
    inputs.run_cleaning(spark, source_dir)
    cleaned_table_plan = get_physical_plan(
        timeline.yearly_performance(spark, source_dir)
    )

    required_cols = {PURCHASED, "delivery_delay", "is_late"}
    assert get_scanned_columns(cleaned_table_plan) == required_cols
    assert get_scanned_columns(items_plan) == required_cols | {"actual_delivery_days"}
    assert "LessThanOrEqual(actual_delivery_days" in items_plan
    for plan in (items_plan, cleaned_table_plan):
        assert "partial_count" in plan
        assert "Join" not in plan


def test_cleaning_statistics_avoid_sort_and_prune_text_columns(spark, sample_dir):
    merged_df = preparation.read_merged(inputs.build_merged_stage(spark, sample_dir))
    items_df = cleaning.narrow_items_from_merged(merged_df, cleaning.IMPUTED)
    plan = get_physical_plan(cleaning.value_counts(items_df, cleaning.IMPUTED))
    assert "Sort" not in plan
    assert not get_scanned_columns(plan) & {
        "review_comment_message",
        "customer_city",
        "review_id",
    }


def test_cleaning_sorts_wide_rows_once(spark, sample_dir):
    merged_df = preparation.read_merged(inputs.build_merged_stage(spark, sample_dir))
    items_df = cleaning.items_from_merged(merged_df)
    assert get_shuffle_keys(items_df) == ["order_id, order_item_id"]
    assert get_plan_operators(items_df, "Sort", "Exchange") == ["Exchange", "Sort"]


def test_cleaning_preaggregates_skewed_order_before_shuffle(spark, sample_dir):
    merged_df = preparation.read_merged(inputs.build_merged_stage(spark, sample_dir))
    use_hot_key = F.crc32("order_id") % 3 == 0
    skewed_df = merged_df.withColumn(
        "order_id", F.when(use_hot_key, "hot").otherwise(F.col("order_id"))
    )
    operators = get_plan_operators(
        cleaning.items_from_merged(skewed_df), "SortAggregate", "Exchange"
    )
    assert operators == ["SortAggregate", "Exchange", "SortAggregate"]


def test_impact_report_scans_cleaned_table_three_times(spark, sample_dir, monkeypatch):
    cleaned = inputs.run_cleaning(spark, sample_dir)
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(concentration, "materialize", materialize_spy)
    plans.append(get_physical_plan(reporting.measure_impact(cleaned)))
    assert len(re.findall(r"ReadSchema: .*is_late", "".join(plans))) == 3


def test_drilldown_does_not_shuffle(spark, sample_dir):
    inputs.run_cleaning(spark, sample_dir)
    assert (
        get_shuffle_keys(dashboard.drilldown(inputs.load_fact_rows(spark, sample_dir)))
        == []
    )


@pytest.mark.parametrize("lookup", [Lookup.SELLER, Lookup.CUSTOMER, Lookup.MEASURES])
def test_hot_lookup_key_is_distributed_across_partitions(
    spark, sample_dir, as_if_large, configure, lookup
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    join_key = (
        "product_id" if lookup is Lookup.MEASURES else f"{lookup.name.lower()}_id"
    )
    skewed_key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(30_000).select("id", skewed_key.alias(join_key))
    joined_df = attach(df, Sources(spark, sample_dir), lookup, spread_by=["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.5 * 30_000 / 16
