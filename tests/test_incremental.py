"""Test that incremental jobs match a full rebuild regardless of feed batching or job failures."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelpace.jobs.incremental import (
    RefreshReport,
    StoredFact,
    StoredOrders,
    StoredSummary,
)
from parcelpace.plans import cleaning
from parcelpace.queries import changes, inputs
from parcelpace.queries.statements import build_statement
from parcelpace.sources import schemas
from parcelpace.sources.raw import Sources
from tests.marketplace import item, order, update
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_fact_df,
    stop,
    make_df,
    fail_after_write,
    write_sources,
)


def duckdb_after_updates(source_dir):
    """Return a DuckDB connection to the source tables with the change feed applied to the orders."""
    connection = connect_duckdb(source_dir)
    connection.execute(f"CREATE TABLE updated AS {build_statement('order_upsert')}")
    columns = ", ".join(schemas.ORDERS.names)
    connection.execute(
        f"CREATE OR REPLACE VIEW shop_orders AS SELECT {columns} FROM updated"
    )
    return connection


def test_order_upsert_handles_out_of_order_and_replayed_batches(
    spark, messy_dir, tmp_path
):
    sources = Sources(spark, messy_dir)
    orders_table = StoredOrders(spark, tmp_path)
    orders_table.load(sources["shop_orders"])
    for remainder in (2, 0, 1, 2):
        orders_table.apply(
            sources["order_updates"].filter(F.col("update_id") % 3 == remainder)
        )
    assert_matches_sql(
        orders_table.read(), connect_duckdb(messy_dir), build_statement("order_upsert")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_incremental_refresh_matches_full_rebuild(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    if folder == "messy_dir":
        request.getfixturevalue("as_if_large")
    refreshed_df = changes.fact_incremental_refresh(spark, source_dir)
    assert_matches_sql(
        refreshed_df, duckdb_after_updates(source_dir), build_statement("delivery_fact")
    )


def test_refresh_updates_indirectly_affected_orders_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    weights = {"light": 100.0, "heavy": 900.0, "unweighed": None}
    source_dir = write_sources(
        tmp_path / "sources",
        shop_orders=[
            order("light"),
            order("unweighed"),
            order("steady"),
            order("slow", days=50),
        ],
        order_items=[item(name, product_id=name) for name in weights],
        products=[
            {"product_id": name, "product_weight_g": weight}
            for name, weight in weights.items()
        ],
    )
    change_feed = [
        update(1, 1, order("light", order_status="canceled")),
        update(2, 1, order("heavy", days=90)),
        update(3, 1, order("steady")),
    ]
    sources = Sources(spark, source_dir)
    updates_df = make_df(spark, change_feed, schemas.ORDER_UPDATES)
    fact_table = StoredFact(spark, tmp_path / "stored")

    def read_weights_by_order():
        return dict(fact_table.read().select("order_id", "product_weight_g").collect())

    fact_table.load(sources)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StoredFact, "_republish", stop)
        fact_table.refresh(sources, updates_df)
    assert read_weights_by_order() == {"light": 100, "unweighed": 100, "steady": 100}

    assert fact_table.refresh(sources, updates_df) == RefreshReport(
        inserted=1, updated=2, deleted=1
    )
    assert read_weights_by_order() == {"slow": 900, "unweighed": 900, "steady": 900}
    assert fact_table.refresh(sources, updates_df) == RefreshReport(0, 0, 0)


def test_refresh_interrupted_after_write_can_be_retried_with_new_updates(
    spark, tmp_path, monkeypatch
):
    source_dir = write_sources(
        tmp_path / "sources", shop_orders=[order("a"), order("slow", 50)]
    )
    change_feed = [
        update(1, 1, order("slower", 90)),
        update(2, 2, order("slower", None)),
    ]
    sources = Sources(spark, source_dir)
    fact_table = StoredFact(spark, tmp_path / "stored")
    fact_table.load(sources)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            fact_table._fact, "merge", fail_after_write(fact_table._fact.merge)
        )
        fact_table.refresh(
            sources, make_df(spark, change_feed[:1], schemas.ORDER_UPDATES)
        )
    assert_same_rows(fact_table.read().select("order_id"), [("a",), ("slow",)])
    fact_table.refresh(sources, make_df(spark, change_feed, schemas.ORDER_UPDATES))
    assert_same_rows(fact_table.read().select("order_id"), [("a",)])


def test_summary_refresh_updates_only_open_quarters(spark, messy_dir):
    old_rows = (
        connect_duckdb(messy_dir)
        .execute(build_statement("aggregated_summary"))
        .fetchall()
    )
    new_rows = (
        duckdb_after_updates(messy_dir)
        .execute(build_statement("aggregated_summary"))
        .fetchall()
    )
    latest_quarter = max(row[2:4] for row in old_rows)
    assert_same_rows(
        changes.summary_quarter_refresh(spark, messy_dir),
        [row for row in old_rows if row[2:4] < latest_quarter]
        + [row for row in new_rows if row[2:4] >= latest_quarter],
    )


def test_refresh_computes_value_counts_only_for_changed_orders(
    spark, tmp_path, monkeypatch
):
    source_dir = write_sources(
        tmp_path / "sources", shop_orders=[order(str(n)) for n in range(50)]
    )
    sources = Sources(spark, source_dir)
    fact_table = StoredFact(spark, tmp_path / "stored")
    fact_table.load(sources)
    input_row_counts = []
    original_value_counts = cleaning.value_counts
    monkeypatch.setattr(
        cleaning,
        "value_counts",
        lambda df: input_row_counts.append(df.count()) or original_value_counts(df),
    )
    updates_df = make_df(
        spark, [update(1, 1, order("7", days=3))], schemas.ORDER_UPDATES
    )
    assert fact_table.refresh(sources, updates_df) == RefreshReport(0, 1, 0)
    assert input_row_counts == [1, 1]


def test_closed_quarters_are_filtered_out_before_wide_joins(
    spark, tmp_path, monkeypatch
):
    closed_quarter_order = order(
        "closed", order_purchase_timestamp="2017-12-31 12:00:00"
    )
    source_dir = write_sources(
        tmp_path / "sources",
        shop_orders=[closed_quarter_order, order("open", 6)],
        order_items=[item(order_id, seller_id="s") for order_id in ("closed", "open")],
        shop_customers=[{"customer_id": "customer", "customer_state": "BB"}],
        sellers=[{"seller_id": "s", "seller_state": "AA"}],
    )
    sources = Sources(spark, source_dir)
    summary = StoredSummary(spark, tmp_path / "stored")
    summary.load(inputs.load_fact_rows(spark, source_dir))
    wide_join_order_ids = []
    original_join = cleaning.items_from_sources

    def join_spy(orders_df, items_df, reviews_df):
        if "seller_id" in items_df.columns:
            wide_join_order_ids.extend(
                row.order_id for row in orders_df.collect() + items_df.collect()
            )
        return original_join(orders_df, items_df, reviews_df)

    monkeypatch.setattr(cleaning, "items_from_sources", join_spy)
    assert summary.open_rows(sources, sources["shop_orders"]).count() == 1
    assert wide_join_order_ids == ["open", "open"]


def test_published_totals_match_fact_table_before_and_after_update(spark, messy_dir):
    totals_template = "SELECT count(*), sum(total_orders), sum(late_orders) FROM ({})"
    fact_sql = build_statement("delivery_fact")
    report_names = (
        "aggregated_summary yearly_performance quarterly_performance route_performance"
    )
    report_names += " seller_scorecard eta_bias buffered_late_rate"
    totals_queries = {
        name: totals_template.format(build_statement(name))
        for name in report_names.split()
    } | {
        "delivery_fact": f"SELECT count(*), count(*), count(*) FILTER (is_late) FROM ({fact_sql})",
        "orders_master": f"SELECT count(*), NULL, NULL FROM ({fact_sql})",
        "regional_risk_index": totals_template.format(
            build_statement("buffered_late_rate")
        )
        + " WHERE region_name <> 'Unknown'",
    }
    snapshots = {
        "before": connect_duckdb(messy_dir),
        "after": duckdb_after_updates(messy_dir),
    }
    assert_same_rows(
        changes.update_and_publish(spark, messy_dir),
        [
            (snapshot, name, *connection.execute(sql).fetchone())
            for snapshot, connection in snapshots.items()
            for name, sql in totals_queries.items()
        ],
    )


class TestStoredSummary:
    @pytest.fixture
    def summary(self, spark, tmp_path):
        return StoredSummary(spark, tmp_path)

    @pytest.fixture
    def bought(self, spark):
        def make_fact_for_months(*months):
            base_record = {
                "seller_id": "s",
                "seller_state": "AA",
                "customer_state": "BB",
            }
            purchased_at = F.explode(F.lit(list(months)).cast("array<timestamp_ntz>"))
            return make_fact_df(spark, [base_record]).withColumn(
                schemas.PURCHASED, purchased_at
            )

        return make_fact_for_months

    @staticmethod
    def volumes(summary):
        return dict(summary.read().select("order_quarter", "total_orders").collect())

    def test_closed_quarter_partitions_are_not_rewritten(self, summary, bought):
        summary.load(bought("2017-11", "2018-02"))
        closed_partition = Path(summary.location.path) / "order_quarter=Q4-2017"
        original_mtimes = {
            path: path.stat().st_mtime_ns for path in closed_partition.iterdir()
        }
        for _ in range(2):
            summary.refresh(
                bought("2017-11", "2017-12", "2018-01", "2018-02", "2018-05")
            )
            assert self.volumes(summary) == {"Q4-2017": 1, "Q1-2018": 2, "Q2-2018": 1}
        assert {
            path: path.stat().st_mtime_ns for path in closed_partition.iterdir()
        } == original_mtimes

    def test_emptying_quarter_does_not_reopen_previous_quarter(self, summary, bought):
        summary.load(bought("2017-11", "2018-02"))
        for _ in range(2):
            summary.refresh(bought("2017-11", "2017-12"))
            assert self.volumes(summary) == {"Q4-2017": 1}

    def test_retry_overwrites_same_quarters_as_failed_run(
        self, summary, bought, monkeypatch
    ):
        summary.load(bought())
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(StoredSummary, "_note_boundary", stop)
            summary.refresh(bought("2018-05"))
        summary.refresh(bought("2017-11", "2018-05"))
        assert self.volumes(summary) == {"Q4-2017": 1, "Q2-2018": 1}
