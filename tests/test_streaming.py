"""Streaming jobs match the batch result regardless of arrival order, batching and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from parcelpace.errors import TableError
from parcelpace.operators.joins import join_lookup
from parcelpace.plans.updates import build_status_history
from parcelpace.queries.statements import build_statement
from parcelpace.sources import schemas
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.raw import Sources
from parcelpace.streaming import deliveries
from parcelpace.streaming.deliveries import DailyLateRate, SellerSla
from parcelpace.streaming.job import BatchLog
from parcelpace.streaming.orders import OrderIngest, OrderStatus
from parcelpace.streaming.reviews import LateBadReviews, LatestReview
from tests.marketplace import (
    MALFORMED_TIMES,
    item,
    generate_dirty_marketplace,
    order,
    review,
    update,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    max_partition_fraction,
    make_df,
    fail_after_write,
    write_parquet,
    write_sources,
)

JOBS = {
    "stream_order_ingest": (OrderIngest, ["order_updates"]),
    "stream_order_status": (OrderStatus, ["order_updates"]),
    "stream_daily_late_rate": (DailyLateRate, ["shop_orders"]),
    "stream_seller_sla": (SellerSla, ["order_items"]),
    "stream_latest_review": (LatestReview, ["order_reviews"]),
    "stream_late_bad_reviews": (LateBadReviews, ["shop_orders", "order_reviews"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_crash_and_late_files(
    spark, tmp_path, monkeypatch, name
):
    job_class, streamed_tables = JOBS[name]
    tables = generate_dirty_marketplace()
    source_dir = tmp_path / "sources"
    for table in tables.keys() - streamed_tables:
        write_parquet(source_dir / f"{table}.parquet", table, tables[table])

    def write_part(part):
        for table in streamed_tables:
            path = source_dir / f"{table}.parquet" / f"part-{part}.parquet"
            write_parquet(path, table, tables[table][part::3])

    def run_job():
        return job_class(
            Sources(spark, source_dir), tmp_path / "job", max_files_per_batch=1
        ).run()

    write_part(2)
    run_job()
    write_part(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(KeyedTable, "merge", fail_after_write(KeyedTable.merge))
        patch.setattr(BatchLog, "append", fail_after_write(BatchLog.append))
        run_job()
    write_part(1)
    assert_matches_sql(run_job(), connect_duckdb(source_dir), build_statement(name))


@pytest.mark.parametrize("name", JOBS)
def test_empty_stream_writes_no_rows(spark, tmp_path, name):
    job = JOBS[name][0](
        Sources(spark, write_sources(tmp_path / "sources")), tmp_path / "job"
    )
    assert job.result().count() == job.run().count() == 0


@pytest.mark.parametrize(
    ("job_class", "table", "times"),
    [
        (OrderIngest, "order_updates", schemas.ORDER_TIMESTAMP_COLS),
        (LatestReview, "order_reviews", schemas.REVIEW_TIMESTAMP_COLS),
    ],
)
def test_quarantine_preserves_raw_rows(
    spark, messy_dir, tmp_path, job_class, table, times
):
    job = job_class(Sources(spark, messy_dir), tmp_path)
    job.run()
    columns = schemas.SOURCE_SCHEMAS[table].names
    malformed_rows = {
        tuple(record[column] for column in columns)
        for record in generate_dirty_marketplace()[table]
        if any(record[timestamp_col] in MALFORMED_TIMES for timestamp_col in times)
    }
    assert malformed_rows
    assert_same_rows(job.quarantine.read().select(columns).distinct(), malformed_rows)


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, messy_dir, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    (query,) = SellerSla(Sources(spark, messy_dir), tmp_path).start()
    query.awaitTermination()
    assert (
        "rocksdbCommitFlushLatency"
        in query.lastProgress.stateOperators[0].customMetrics
    )
    assert dict(spark.conf.getAll) == original_conf


def test_new_hot_key_after_restart_is_distributed_across_tasks(spark, tmp_path):
    def write_part(table, part, records):
        write_parquet(
            tmp_path / f"{table}.parquet" / f"part-{part}.parquet", table, records
        )

    def run_job():
        return LateBadReviews(Sources(spark, tmp_path), tmp_path / "job").run()

    reviews = [review("hot", f"r{n}", review_score=1) for n in range(3000)]
    write_part("shop_orders", 0, [order("punctual")])
    write_part("order_reviews", 0, reviews[:2])
    assert run_job().count() == 0
    write_part("shop_orders", 1, [order("hot", days=12)])
    write_part("order_reviews", 1, reviews[1:])
    matched_df = run_job()
    assert_same_rows(
        matched_df.select("review_id"), [(r["review_id"],) for r in reviews]
    )
    assert (
        max(n for _, n in matched_df.groupBy(F.input_file_name()).count().collect())
        < 1500
    )


def test_lookup_is_built_once_and_hot_keys_are_detected_per_batch(
    spark, tmp_path, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    times = {
        schemas.APPROVED: "2018-01-01 13:00:00",
        schemas.HANDED_OVER: "2018-01-05 08:00:00",
    }
    write_parquet(
        tmp_path / "shop_orders.parquet", "shop_orders", [order("hot", **times)]
    )
    max_partition_fractions = []

    def join_and_record_skew(*args):
        joined_df = join_lookup(*args)
        max_partition_fractions.append(max_partition_fraction(joined_df))
        return joined_df

    def write_part_and_run(part, num_sellers):
        items = [item("hot", n, seller_id=f"s{n}") for n in range(num_sellers)]
        write_parquet(
            tmp_path / "order_items.parquet" / f"{part}.parquet", "order_items", items
        )
        weekly_sla_df = SellerSla(Sources(spark, tmp_path), tmp_path / "job").run()
        assert_same_rows(
            weekly_sla_df.select("shipments", "breaches"), [(1, 1)] * num_sellers
        )
        return set((tmp_path / "job" / "lookups").rglob("part-*"))

    monkeypatch.setattr(deliveries, "join_lookup", join_and_record_skew)
    assert write_part_and_run(0, num_sellers=1) == write_part_and_run(
        1, num_sellers=3000
    )
    assert max_partition_fractions[-1] < 0.5


def test_streaming_rejects_csv_sources(spark, tmp_path):
    (tmp_path / "order_updates.csv").write_text("update_id\n")
    with pytest.raises(TableError, match="ingest"):
        OrderIngest(Sources(spark, tmp_path), tmp_path / "job").start()


def test_long_history_counts_status_changes_across_blocks(spark, as_if_large):
    statuses = [None, None, "shipped", "shipped", "shipped", "delivered"] * 200
    feed = [
        update(n, 1 + n // 100, order("busy", order_status=s))
        for n, s in enumerate(statuses)
    ]
    history = build_status_history(
        make_df(spark, feed[::-1] + feed[:50], schemas.ORDER_UPDATES)
    ).first()
    assert (history.update_count, history.status_changes) == (1200, 599)
    assert history.current_status == "delivered"
