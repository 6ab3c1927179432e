"""Test DataFrame operators against brute-force results on single and multiple partitions."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelpace.errors import MalformedTimeError
from parcelpace.operators import (
    grouping,
    imputation,
    joins,
    profiling,
    quantiles,
    ranking,
)
from parcelpace.operators.changes import diff_by_key
from parcelpace.operators.sampling import sample_exactly
from parcelpace.operators.timestamps import accepted_rows, validate_timestamps
from parcelpace.session import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(params=["one block", "many blocks"])
def any_size(request):
    if request.param == "many blocks":
        request.getfixturevalue("as_if_large")


def make_keyed_df(spark, counts, value_col, duplicates=False):
    """Build a DataFrame with the given row count per key, using sequential or duplicate values."""
    rows = [
        (key, 0 if duplicates else n)
        for key, count in counts.items()
        for n in range(count)
    ]
    return create_small_dataframe(spark, rows, f"key string, {value_col} int")


def test_summarize_excludes_null_keys(spark):
    totals_df = grouping.summarize(
        make_keyed_df(spark, {"a": 3, None: 2}, "x"), ["key"], total=F.sum("x")
    )
    assert_same_rows(totals_df, [("a", 3)])


def test_latest_per_key_preserves_null_values_and_null_keys(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, None, "only"),
    ]
    df = create_small_dataframe(spark, rows, "key string, day int, note string")
    latest_df = grouping.get_latest_per_key(df, ["key"], ["day"], n=F.count(F.lit(1)))
    assert_same_rows(latest_df, [("a", 2, None, 3), (None, None, "only", 1)])


def test_hot_keys_are_assigned_to_table_with_most_occurrences(spark):
    first_df = make_keyed_df(spark, {"a": 3000, "b": 2, "c": 900}, "x")
    second_df = make_keyed_df(spark, {"a": 3, "b": 2500}, "y")
    assert joins.find_hot_keys([first_df, second_df], "key") == [["a"], ["b"]]
    assert joins.find_hot_keys(
        [make_keyed_df(spark, {"a": 9, None: 5000}, "x")], "key"
    ) == [[None]]
    assert joins.find_hot_keys([spark.range(50_000)], "id") == [[]]


@pytest.mark.parametrize("copies", [False, True])
def test_skewed_join_matches_left_join_and_distributes_hot_keys(
    spark, as_if_large, configure, copies
):
    configure({"spark.sql.shuffle.partitions": "16"})
    parent_df = make_keyed_df(
        spark, {"a": 1, "b": 1, "c": 1, "childless": 1, None: 1}, "p"
    )
    first_df = make_keyed_df(
        spark, {"a": 3000, "b": 2, "c": 5, "orphan": 1, None: 4}, "x", copies
    )
    second_df = make_keyed_df(spark, {"b": 1500, "c": 2}, "y", copies)
    joined_df = joins.join_children(
        parent_df, [first_df.repartition(16), second_df.repartition(16)], "key"
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        parent_df.join(first_df, "key", "left").join(second_df, "key", "left"),
    )
    assert max(Counter((row.key, row.task) for row in rows).values()) < 3000 / 2


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    df = make_keyed_df(spark, {"a": 5}, "x")
    lookup_df = make_keyed_df(spark, dict.fromkeys("abcdef", 1), "y")
    assert "Broadcast" in get_physical_plan(
        joins.join_lookup(df, lookup_df, "key", ["x"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert "Broadcast" not in get_physical_plan(
        joins.join_lookup(df, lookup_df, "key", ["x"])
    )


def test_large_lookup_join_distributes_matched_unmatched_and_null_hot_keys(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = make_keyed_df(
        spark, {"known": 3000, "unknown": 3000, None: 3000, "rare": 2}, "x"
    )
    lookup_df = make_keyed_df(spark, {"known": 1, "rare": 1, "unused": 1, None: 1}, "y")
    joined_df = joins.join_lookup(df, lookup_df, "key", ["x"])
    result = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in result], df.join(lookup_df, "key", "left"))
    assert max(Counter(row.task for row in result).values()) < 3000 / 2


def test_bitmap_prefilter_has_few_false_positives(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 64)
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 100)
    assert 200 < joins.bitmap_semi_join(df, keys_df, "id").count() < 2000
    assert_same_rows(
        joins.inner_join_with_prefilter(df, keys_df, "id", ["id"]), keys_df
    )


def test_unmatched_salt_buckets_add_no_rows(spark):
    parent_df = make_keyed_df(spark, {"a": 1, "b": 1}, "p")
    child_df = make_keyed_df(spark, {"a": 1}, "x")
    joined_df = joins.join_children(parent_df, [child_df], "key", hot=[["a"]])
    assert_same_rows(joined_df, [("a", 0, 0), ("b", 0, None)])


def test_running_totals_per_key(spark, any_size):
    counts = {"hot": 900, "small": 3, None: 40}
    totals_df = ranking.with_running_totals(
        make_keyed_df(spark, counts, "x"), [F.desc("x")], {"s": F.col("x")}, ["key"]
    )
    expected = [
        (key, x, running_total, sum(range(count)))
        for key, count in counts.items()
        for x, running_total in zip(
            reversed(range(count)), accumulate(reversed(range(count)))
        )
    ]
    assert_same_rows(totals_df, expected)


def test_range_partitioning_splits_hot_key(spark, as_if_large):
    partitioned_df = ranking.partition_by_range(
        make_keyed_df(spark, {"hot": 4000, "small": 10}, "x"), ["key", "x"]
    )
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(ranking.BLOCK_COL).count().collect()
        )
        < 2000
    )


def test_pareto_focus_ends_at_cumulative_threshold(spark, any_size):
    amounts = [("d", 5), ("b", 30), ("a", 50), ("c", 15), ("e", 0)]
    curve_df = ranking.pareto_curve(
        create_small_dataframe(spark, amounts, "key string, n int"), "key", "n", 80
    )
    assert_same_rows(
        curve_df.select("key", "rank", "cumulative_pct", "rank_pct", "in_focus"),
        [
            ("a", 1, 50, 20, True),
            ("b", 2, 80, 40, True),
            ("c", 3, 95, 60, False),
            ("d", 4, 100, 80, False),
            ("e", 5, 100, 100, False),
        ],
    )


def test_top_values_breaks_ties_by_ascending_value(spark):
    df = make_keyed_df(spark, {"c": 2, "b": 2, "z": 3, None: 9}, "x")
    assert_same_rows(ranking.top_values(df, "key", 2), [("z", 3, 1), ("b", 2, 2)])
    assert_same_rows(
        ranking.keep_top_groups(df, "key", 2),
        make_keyed_df(spark, {"z": 3, "b": 2}, "x"),
    )


def test_weighted_quantiles_match_numpy(spark, any_size):
    rng = random.Random(1)
    sizes = {"hot": 2000, "pair": 2, "single": 1}
    rows = [
        (key, round(rng.gauss(0, 50), 1), rng.randint(1, 4))
        for key, size in sizes.items()
        for _ in range(size)
    ]
    df = create_small_dataframe(
        spark,
        [*rows, ("hot", None, 99), ("empty", None, 1)],
        "key string, x double, w int",
    )
    probabilities = {
        "least": 0,
        "low": 0.25,
        "median": 0.5,
        "cutoff": 0.995,
        "greatest": 1,
    }
    expected = [("empty", *[None] * len(probabilities))]
    for key in sizes:
        repeated = [
            x for row_key, x, weight in rows if row_key == key for _ in range(weight)
        ]
        expected.append(
            (key, *np.quantile(repeated, list(probabilities.values())).tolist())
        )
    assert_same_rows(
        quantiles.exact_quantiles(df, "x", probabilities, ["key"], "w"), expected
    )


@pytest.mark.parametrize(
    ("values", "cutoff", "kept"),
    [
        ([1, 2, 3, 100, None], 98.545, [1, 2, 3]),
        ([7] * 11, 7, [7] * 11),
        ([None], None, []),
    ],
)
def test_trim_interpolates_and_drops_nulls(spark, values, cutoff, kept):
    df = create_small_dataframe(spark, [[value] for value in values], "days bigint")
    trimmed = quantiles.trim_upper_quantile(df, "days", 0.995)
    assert trimmed.cutoff == pytest.approx(cutoff)
    assert sorted(days for (days,) in trimmed.rows.collect()) == kept


def test_imputation_fills_nulls_only_when_median_exists(spark, any_size):
    rows = [("A", 1.0), ("A", 2.0), ("A", None), ("B", None), (None, 9.0), (None, None)]
    df = create_small_dataframe(spark, rows, "state string, x double")
    assert_same_rows(
        imputation.fill_with_group_median(df, "state", ["x"]),
        [*rows[:2], ("A", 1.5), *rows[3:]],
    )
    assert_same_rows(
        imputation.fill_with_median(df, ["x"]), [(state, x or 2.0) for state, x in rows]
    )
    assert_same_rows(
        imputation.fill_with_median(df.filter("state = 'B'"), ["x"]), [("B", None)]
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample = sample_exactly(df, ["id"], 500).collect()
    assert len(set(sample)) == 500
    assert_same_rows(
        sample_exactly(df.repartition(7).orderBy(F.desc("id")), ["id"], 500), sample
    )
    assert set(sample_exactly(df, ["id"], 500, seed=1).collect()) != set(sample)
    standard_error = 20_000 / math.sqrt(12 * 500)
    assert abs(np.mean(sample) - 10_000) < 4 * standard_error


@pytest.mark.parametrize("rows", [0, 1, 10])
def test_sample_returns_all_rows_for_small_input(spark, rows):
    assert sample_exactly(spark.range(rows), ["id"], 10).count() == rows


def test_timestamp_validation_reports_column_and_value(spark):
    # The malformed timestamp is synthetic test data.
    df = create_small_dataframe(
        spark, [["2018-01-01 00:00:00"], [""], ["soon"]], "due string"
    )
    with pytest.raises(MalformedTimeError, match="due holds 'soon'"):
        validate_timestamps(df, ["due"])
    validate_timestamps(df.filter("due <> 'soon'"), ["due"])
    assert_same_rows(accepted_rows(df, ["due"]), [(datetime(2018, 1, 1),), (None,)])


def test_null_and_column_profiles(spark):
    rows = [("é🐌", math.nan), ("", None), (None, None), (None, None), (None, None)]
    df = create_small_dataframe(spark, rows, "text string, x double")
    assert_same_rows(
        profiling.null_profile(df), [("text", 5, 3, 60, False), ("x", 5, 5, 100, True)]
    )
    assert_same_rows(
        profiling.null_profile(df.select("x").limit(0)), [("x", 0, 0, None, False)]
    )
    assert_same_rows(
        profiling.column_profile(df.select("text")), [("text", 5, 3, 2, 2)]
    )


def test_diff_by_key_detects_inserts_updates_and_deletes(spark):
    schema = "key int, x string"
    before_df = create_small_dataframe(
        spark, [(None, None), (1, "a"), (2, "b"), (3, None)], schema
    )
    after_df = create_small_dataframe(
        spark, [(None, None), (1, None), (2, "b"), (4, None)], schema
    )
    assert_same_rows(
        diff_by_key(before_df, after_df, ["key"]),
        [(1, None, "update"), (3, None, "delete"), (4, None, "insert")],
    )
