"""Test that jobs avoid broadcasts, shuffles and writes that would not scale to large tables."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from parcelpace.jobs import exports, preparation, publishing, reporting
from parcelpace.jobs.incremental import StoredFact, apply_feed
from parcelpace.models import forecasts
from parcelpace.plans import cleaning
from parcelpace.plans.lookups import Lookup
from parcelpace.queries import inputs, statistics
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.location import Location
from parcelpace.sources.raw import Sources
from parcelpace.sources.warehouse import Warehouse
from tests.marketplace import generate_dirty_marketplace, order
from tests.support import assert_same_rows, get_physical_plan, write_sources


@pytest.fixture
def new_dir(tmp_path_factory):
    """Create a fresh source directory for which no query has materialized any data."""
    return write_sources(tmp_path_factory.mktemp("new"), **generate_dirty_marketplace())


@pytest.fixture
def writes(monkeypatch):
    """Record the output path and physical plan of every table write."""
    recorded_writes = []

    def spy_on(write_fn):
        def wrapper(writer, path, *args, **options):
            recorded_writes.append((path, get_physical_plan(writer._df)))
            return write_fn(writer, path, *args, **options)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    return recorded_writes


def get_operator_input_columns(operator, plan):
    """Return the set of input columns for each occurrence of the operator in the plan."""
    matches = re.findall(rf"(?m)^\(\d+\) {operator}\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in matches]


def test_large_change_set_keys_are_not_broadcast(spark, tmp_path, configure):
    key_col = F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))).alias("key")
    base_df = spark.range(6000).select(
        key_col, "id", *(F.lit("").alias(f"c{i}") for i in range(40))
    )
    table = KeyedTable(Location(spark, str(tmp_path)), base_df.schema, ["key"])
    table.replace(base_df)
    changes_df = base_df.filter("id % 2 = 0").withColumn("c0", F.lit("changed"))
    table.merge(changes_df, deleted=F.col("id") % 4 == 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "30000"})

    broadcasts = get_operator_input_columns(
        "BroadcastExchange", get_physical_plan(table.read())
    )
    assert broadcasts == [{"_word", "_bits"}] * 2
    assert_same_rows(
        table.read(),
        base_df.filter("id % 2 = 1").union(changes_df.filter("id % 4 = 0")),
    )


def test_publish_merges_changes_once(spark, messy_dir, tmp_path, writes):
    sources = Sources(spark, messy_dir)
    warehouse = Warehouse(spark, tmp_path)
    apply_feed(sources, warehouse)
    writes.clear()
    publishing.publish(warehouse, sources["state_regions"])
    (snapshot_path,) = [path for path, plan in writes if "_deleted" in plan]
    assert not Path(snapshot_path.removeprefix("file:")).exists()


def count_customer_scans(result_df, writes):
    """Count customer table scans across the result's plan and the plans of the recorded writes."""
    plans = "".join(plan for _, plan in writes) + get_physical_plan(result_df)
    return plans.count("ReadSchema: struct<customer_id:string,customer_zip_code_prefix")


def test_eta_model_joins_customers_once(spark, new_dir, as_if_large, writes):
    assert count_customer_scans(statistics.eta_model(spark, new_dir), writes) == 1


def get_compression_codecs(table_dir):
    footers = map(pq.read_metadata, Path(table_dir).rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_extract_avoids_shuffling_coordinates_and_uses_zstd(
    spark, messy_dir, tmp_path, writes
):
    preparation.extract(Sources(spark, messy_dir), Warehouse(spark, tmp_path))
    shuffled_columns = set().union(
        *get_operator_input_columns("Exchange", writes[-1][1])
    )
    assert "order_id" in shuffled_columns
    assert not shuffled_columns & {"customer_lat", "seller_lat"}
    assert get_compression_codecs(tmp_path / "merged_orders.parquet") == {"ZSTD"}


@pytest.mark.parametrize(
    "query", [statistics.late_risk_model, statistics.route_freight_benchmark]
)
def test_fitting_and_scoring_share_one_customer_join(
    spark, new_dir, as_if_large, writes, query
):
    result_df = query(spark, new_dir)
    assert count_customer_scans(result_df, []) == 0
    assert count_customer_scans(result_df, writes) == 1


@pytest.mark.parametrize(
    ("lookups", "columns"),
    [
        (Lookup.JOURNEY, reporting.EXPLORATION_INPUT_COLUMNS),
        (Lookup.SELLER, reporting.IMPACT_INPUT_COLUMNS),
        (Lookup.JOURNEY | Lookup.MEASURES, forecasts.ETA_INPUT),
    ],
)
def test_job_input_is_not_shuffled_after_order_item_join(
    spark, new_dir, as_if_large, writes, lookups, columns
):
    stage = inputs.get_cleaned_stage(spark, new_dir, lookups, columns)
    shuffles = [
        names
        for _, plan in writes
        for names in get_operator_input_columns("Exchange", plan)
    ]
    assert shuffles
    assert not any({"customer_id", "seller_id"} <= names for names in shuffles)
    expected_df = inputs.load_fact_rows(spark, new_dir, lookups).select(*columns)
    assert_same_rows(
        preparation.read_fact_columns(stage, columns).select(*columns), expected_df
    )


def test_stored_fact_load_does_not_shuffle_wide_rows(
    spark, messy_dir, tmp_path, as_if_large, writes
):
    StoredFact(spark, tmp_path).load(Sources(spark, messy_dir))
    shuffles = [
        names
        for _, plan in writes
        for names in get_operator_input_columns("Exchange", plan)
    ]
    assert shuffles
    assert not any({"customer_id", "seller_id"} <= names for names in shuffles)
    assert get_compression_codecs(tmp_path / "fact") == {"ZSTD"}


def test_staging_detail_export_input_removes_intermediate_copies(
    spark, new_dir, writes
):
    stage = inputs.get_cleaned_stage(
        spark, new_dir, Lookup.JOURNEY, exports.MASTER_INPUT_COLUMNS
    )
    written_paths = [
        Path(path.removeprefix("file:")) for path, plan in writes if "order_id" in plan
    ]
    (retained_path,) = filter(Path.exists, written_paths)
    assert retained_path.parent == Path(stage.folder.path.removeprefix("file:"))
    assert get_compression_codecs(retained_path) == {"ZSTD"}


def test_cleaning_shuffles_only_duplicated_items(spark, tmp_path, monkeypatch):
    orders = [order(order_id) for order_id in "abc"]
    reviews = [{"order_id": "a", "review_id": review_id} for review_id in ("r1", "r2")]
    sources = Sources(
        spark, write_sources(tmp_path, shop_orders=orders, order_reviews=reviews)
    )
    shuffled_order_ids = []
    deduplicate = cleaning.items_from_merged

    def deduplicate_spy(merged_df, rules):
        shuffled_order_ids.extend(row.order_id for row in merged_df.collect())
        return deduplicate(merged_df, rules)

    monkeypatch.setattr(cleaning, "items_from_merged", deduplicate_spy)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    report = preparation.extract_and_clean(sources, warehouse)
    cleaned_df = preparation.read_fact(warehouse, cleaning.IMPUTED).select(
        "order_id", "review_id"
    )
    assert shuffled_order_ids == ["a", "a"]
    assert sorted(cleaned_df.collect()) == [("a", "r2"), ("b", None), ("c", None)]
    assert (report.delivered, report.deduplicated) == (4, 3)


def test_large_csv_written_from_one_partition_is_read_in_parallel(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    input_df = spark.range(120_000, numPartitions=1).withColumn(
        "comment", F.lit("two\nlines")
    )
    stored_df = Warehouse(spark, tmp_path, "csv").write("stage", input_df, large=True)
    partition_sizes = [
        size for _, size in stored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sorted(partition_sizes) == [20_000, 50_000, 50_000]
    assert input_df.exceptAll(stored_df).isEmpty()


def test_fact_table_uses_zstd_compression(spark, messy_dir, tmp_path):
    preparation.clean(
        inputs.build_merged_stage(spark, messy_dir), Warehouse(spark, tmp_path)
    )
    assert get_compression_codecs(tmp_path / "delivery_fact.parquet") == {"ZSTD"}
