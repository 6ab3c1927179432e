"""Test batch job outputs, failure recovery and rerun behaviour."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest

from parcelpace.errors import MalformedTimeError, TableError
from parcelpace.jobs import exports, preparation, refresh, reporting
from parcelpace.plans import cleaning, dashboard, quality
from parcelpace.queries import inputs
from parcelpace.queries.statements import build_statement, list_statement_names
from parcelpace.sources import schemas
from parcelpace.sources.formats import CSV
from parcelpace.sources.raw import Sources
from parcelpace.sources.warehouse import Warehouse
from tests.marketplace import MALFORMED_TIMES, item, generate_dirty_marketplace, order
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    connect_duckdb,
    get_physical_plan,
    stop,
    write_csv_export,
    write_parquet,
    write_sources,
)

SMALL_SOURCE_TABLES = {
    "shop_orders": [order("a"), order("b")],
    "order_items": [item("a", seller_id="s"), item("b", seller_id="s")],
    "shop_customers": [{"customer_id": "customer", "customer_state": "BB"}],
    "sellers": [{"seller_id": "s", "seller_state": "AA"}],
}


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture(scope="module")
def warehouse(spark, messy_dir, tmp_path_factory):
    """Return a warehouse populated by a full refresh of the messy source data."""
    target = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    refresh.full_refresh(Sources(spark, messy_dir), target)
    return target


def test_quarantine_contains_all_rejected_rows_with_raw_values(warehouse, messy_dir):
    rejected_df = warehouse.read(
        preparation.QUARANTINE_TABLE, schemas.get_quarantine_schema(schemas.MERGED)
    )
    audit_sql = f"SELECT rows_removed FROM ({build_statement('full_refresh')}) WHERE stage = 'well_formed'"
    assert [(rejected_df.count(),)] == connect_duckdb(messy_dir).execute(
        audit_sql
    ).fetchall()
    for row in rejected_df.collect():
        malformed_cols = [
            name for name in schemas.ALL_TIMESTAMP_COLS if row[name] in MALFORMED_TIMES
        ]
        assert row.bad_columns.split(",") == malformed_cols


def test_direct_cleaning_quarantines_same_rows_as_refresh(
    spark, warehouse, messy_dir, tmp_path
):
    target = Warehouse(spark, tmp_path)
    schema = schemas.get_quarantine_schema(schemas.MERGED)
    report = preparation.clean_directly(
        Sources(spark, messy_dir), target, cleaning.STANDARD
    )
    actual_df, expected_df = (
        wh.read(preparation.QUARANTINE_TABLE, schema) for wh in (target, warehouse)
    )
    assert report.quarantined == expected_df.count()
    assert_same_rows(actual_df, expected_df)


def test_read_fact_prunes_partitions_by_year(warehouse):
    year_df = preparation.read_fact(warehouse, years=[2018])
    assert re.search(
        r"PartitionFilters: .*purchase_year#\d+ = 2018", get_physical_plan(year_df)
    )
    fact_df = preparation.read_fact(warehouse)
    assert_same_rows(year_df, fact_df.filter(f"year({schemas.PURCHASED}) = 2018"))


def test_strict_mode_fails_before_writing(spark, warehouse, messy_dir, tmp_path):
    with pytest.raises(MalformedTimeError):
        preparation.clean(warehouse, Warehouse(spark, tmp_path), strict=True)
    assert not any(tmp_path.iterdir())
    with pytest.raises(MalformedTimeError):
        quality.find_malformed_source_timestamps(Sources(spark, messy_dir), strict=True)


def test_detail_export_writes_returned_rows_with_display_headers(
    spark, warehouse, tmp_path
):
    target = Warehouse(spark, tmp_path, CSV)
    sample_df = exports.export_orders_master(warehouse, target, size=300)
    header, csv_rows = read_csv_rows(target.location(exports.MASTER_EXPORT).path)
    assert (len(header), len(csv_rows)) == (21, 300)
    assert (header[0], header[18]) == ("Order Id", "Haversine Distance Km")
    exported_df = target.read_from_display(exports.MASTER_EXPORT, schemas.ORDERS_MASTER)
    assert_same_rows(exported_df, sample_df.drop("order_item_id"))

    fact_df = preparation.read_fact(warehouse)
    for population_df in (fact_df, dashboard.drilldown(fact_df)):
        common_cols = [
            name for name in sample_df.columns if name in population_df.columns
        ]
        assert (
            sample_df.select(common_cols)
            .exceptAll(population_df.select(common_cols))
            .isEmpty()
        )


def test_summary_export_round_trips(warehouse, messy_dir):
    summary_df = exports.read_summary(warehouse)
    assert_matches_sql(
        summary_df, connect_duckdb(messy_dir), build_statement("aggregated_summary")
    )


def test_explore_overwrites_all_output_tables(spark, warehouse, messy_dir, tmp_path):
    target = Warehouse(spark, tmp_path)
    target.write("yearly_performance", spark.range(3))
    reporting.explore(warehouse, target)
    tables = {path.stem: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert len(tables) == 13
    assert tables.keys() - list_statement_names() == {
        "seller_scatter",
        "delay_review_scatter",
    }
    for name in tables.keys() & list_statement_names():
        assert_matches_sql(
            tables[name], connect_duckdb(messy_dir), build_statement(name)
        )


def test_all_stages_support_csv(spark, tmp_path):
    tables = dict.fromkeys(schemas.EXPORT_SCHEMAS, ()) | SMALL_SOURCE_TABLES
    sources = Sources(spark, write_csv_export(tmp_path / "export", tables))
    target = Warehouse(spark, tmp_path / "stages", CSV)
    report = preparation.extract_and_clean(
        sources, target, cleaning.STANDARD, strict=True
    )
    assert report == preparation.CleaningReport(2, 2, 2, 2, 2, 5.0)
    connection = connect_duckdb(write_sources(tmp_path / "parquet", **tables))
    assert_matches_sql(
        preparation.read_fact(target), connection, build_statement("delivery_fact")
    )


def test_undeclared_columns_pass_through_when_enabled(spark, tmp_path):
    export_dir = tmp_path / "export"
    write_csv_export(
        export_dir, dict.fromkeys(schemas.EXPORT_SCHEMAS, ()) | SMALL_SOURCE_TABLES
    )
    (export_dir / "order_items.csv").write_text(
        f"price,{','.join(schemas.ITEMS.names)}\n9.90,a,1,,s,,"
    )
    assert "price" not in Sources(spark, export_dir)["order_items"].columns
    for job in (preparation.extract_and_clean, preparation.clean_directly):
        target = Warehouse(spark, tmp_path / job.__name__)
        job(Sources(spark, export_dir, other_columns=True), target, cleaning.STANDARD)
        fact_df = preparation.read_fact(target)
        assert fact_df.columns == [*schemas.FACT.names, "price"]
        assert_same_rows(
            fact_df.select("order_id", "price"), [("a", "9.90"), ("b", None)]
        )


def test_lenient_cleaning_runs_without_products_and_writes_one_table(spark, tmp_path):
    required_tables = [
        *schemas.ORDER_TABLES,
        "shop_customers",
        "sellers",
        "geolocation",
    ]
    export_dir = write_csv_export(
        tmp_path / "export", dict.fromkeys(required_tables, ()) | SMALL_SOURCE_TABLES
    )
    report = preparation.clean_directly(
        Sources(spark, export_dir), Warehouse(spark, tmp_path / "out")
    )
    assert (report.rows, report.columns) == (2, len(schemas.FACT_LENIENT))
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "delivery_fact.parquet"
    ]


def test_refresh_validates_sources_before_writing(spark, tmp_path):
    sources = Sources(spark, write_csv_export(tmp_path / "export", SMALL_SOURCE_TABLES))
    with pytest.raises(TableError, match="order_reviews is missing"):
        refresh.full_refresh(sources, Warehouse(spark, tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_refresh_handles_empty_sources(spark, tmp_path):
    sources = Sources(spark, write_sources(tmp_path / "sources"))
    audit_rows = refresh.full_refresh(
        sources, Warehouse(spark, tmp_path / "out")
    ).collect()
    assert [(row.row_count, row.cutoff_days) for row in audit_rows] == [(0, None)] * 8


def test_refresh_reruns_only_incomplete_corrupt_or_stale_stages(
    spark, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path / "sources", **SMALL_SOURCE_TABLES)
    output_dir = tmp_path / "out"

    def run_refresh():
        audit_df = refresh.full_refresh(
            Sources(spark, source_dir), Warehouse(spark, output_dir)
        )
        return [row.row_count for row in audit_df.collect()]

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(cleaning, "fill_and_trim", stop)
        run_refresh()
    (output_dir / "delivery_fact.parquet" / "_temporary").mkdir(parents=True)
    merged_mtimes = get_part_file_mtimes(output_dir / "merged_orders.parquet")
    assert run_refresh() == [0, 2, 2, 2, 2, 2, 2, 1]
    assert get_part_file_mtimes(output_dir / "merged_orders.parquet") == merged_mtimes

    all_mtimes = get_part_file_mtimes(output_dir)
    assert run_refresh() == [0, 2, 2, 2, 2, 2, 2, 1]
    assert get_part_file_mtimes(output_dir) == all_mtimes

    summary_dir = output_dir / "aggregated_summary.csv"
    shutil.copy(next(summary_dir.glob("part-*")), summary_dir / "part-stray.csv")
    run_refresh()
    assert len(read_csv_rows(summary_dir)[1]) == 1
    assert {
        path.parent
        for path in get_part_file_mtimes(output_dir).keys() - all_mtimes.keys()
    } == {summary_dir}

    write_parquet(Path(source_dir) / "shop_orders.parquet", "shop_orders", [order("a")])
    assert run_refresh() == [0, 1, 1, 1, 1, 1, 1, 1]


def test_fact_rows_derived_from_sources_match_delivery_fact(spark, tmp_path):
    source_dir = write_sources(tmp_path, **generate_dirty_marketplace())
    fact_df = inputs.load_fact_rows(spark, source_dir).select(*schemas.FACT.names)
    assert_matches_sql(
        fact_df, connect_duckdb(source_dir), build_statement("delivery_fact")
    )


def test_queries_reuse_staged_tables_until_source_changes(spark, tmp_path):
    source_dir = write_sources(tmp_path, **SMALL_SOURCE_TABLES)
    first_df, second_df = (inputs.order_rows(spark, source_dir) for _ in range(2))
    assert first_df.inputFiles() == second_df.inputFiles()
    cleaned_df = preparation.read_fact(inputs.run_cleaning(spark, source_dir))
    assert (
        inputs.load_fact_rows(spark, source_dir).inputFiles() == cleaned_df.inputFiles()
    )

    write_parquet(
        tmp_path / "sellers.parquet",
        "sellers",
        [{"seller_id": "s", "seller_state": "CC"}],
    )
    assert inputs.load_fact_rows(spark, source_dir).first().seller_state == "CC"
    write_parquet(tmp_path / "shop_orders.parquet", "shop_orders", [order("a")])
    assert inputs.order_rows(spark, source_dir).count() == 1
