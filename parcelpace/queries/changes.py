"""Queries for tables maintained by incremental jobs and by streams run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpace.jobs import publishing
from parcelpace.jobs.incremental import StoredFact, StoredOrders, StoredSummary
from parcelpace.operators.grouping import union_with_label
from parcelpace.plans.lookups import Lookup
from parcelpace.plans.updates import apply_order_updates
from parcelpace.queries.inputs import load_fact_rows, create_empty_warehouse
from parcelpace.sources.raw import SourceDir, Sources
from parcelpace.sources.scratch import new_scratch_path
from parcelpace.streaming.deliveries import DailyLateRate, SellerSla
from parcelpace.streaming.orders import OrderIngest, OrderStatus
from parcelpace.streaming.reviews import LateBadReviews, LatestReview


def order_upsert(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Upsert the change feed into the stored orders table and return the result."""
    sources = Sources.of(spark, source_dir)
    orders = StoredOrders(spark, new_scratch_path(spark, "orders"))
    orders.load(sources["shop_orders"])
    orders.apply(sources["order_updates"])
    return orders.read()


def fact_incremental_refresh(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the fact table after an incremental refresh from the order change feed."""
    sources = Sources.of(spark, source_dir)
    fact = StoredFact(spark, new_scratch_path(spark, "fact"))
    fact.load(sources)
    fact.refresh(sources, sources["order_updates"])
    return fact.read()


def summary_quarter_refresh(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the summary table after rebuilding its open quarters from the updated orders."""
    sources = Sources.of(spark, source_dir)
    summary = StoredSummary(spark, new_scratch_path(spark, "summary"))
    summary.load(load_fact_rows(spark, source_dir, Lookup.JOURNEY))
    orders = apply_order_updates(sources["shop_orders"], sources["order_updates"])
    summary.refresh(summary.open_rows(sources, orders))
    return summary.read()


def update_and_publish(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the published table sizes before and after applying the order change feed."""
    sources = Sources.of(spark, source_dir)
    warehouse = create_empty_warehouse(spark)
    StoredFact(spark, warehouse.folder.path).load(sources)
    sizes_by_edition = {
        "before": publishing.publish(warehouse, sources["state_regions"]),
        "after": publishing.update_and_publish(sources, warehouse),
    }
    return union_with_label("edition", sizes_by_edition)


def stream_order_ingest(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return deduplicated order changes, each labeled as accepted or quarantined."""
    return OrderIngest(
        Sources.of(spark, source_dir), new_scratch_path(spark, "stream")
    ).run()


def stream_order_status(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the current status and a history summary for each updated order."""
    return OrderStatus(
        Sources.of(spark, source_dir), new_scratch_path(spark, "stream")
    ).run()


def stream_daily_late_rate(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the late rate by delivery date and destination state."""
    return DailyLateRate(
        Sources.of(spark, source_dir), new_scratch_path(spark, "stream")
    ).run()


def stream_seller_sla(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each seller's weekly breaches of the 48-hour dispatch SLA."""
    return SellerSla(
        Sources.of(spark, source_dir), new_scratch_path(spark, "stream")
    ).run()


def stream_latest_review(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the latest valid review for each order."""
    return LatestReview(
        Sources.of(spark, source_dir), new_scratch_path(spark, "stream")
    ).run()


def stream_late_bad_reviews(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return all bad reviews of late deliveries."""
    return LateBadReviews(
        Sources.of(spark, source_dir), new_scratch_path(spark, "stream")
    ).run()
