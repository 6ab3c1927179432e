"""Recurring job that applies order updates and republishes all outputs to keep them current."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.measures import late_count, row_count
from parcelpace.functions.numbers import sum_or_zero
from parcelpace.jobs import exports, reporting
from parcelpace.jobs.incremental import apply_feed
from parcelpace.jobs.preparation import read_fact
from parcelpace.operators.grouping import union_with_label, summarize
from parcelpace.session import run_concurrently, create_small_dataframe
from parcelpace.sources.cleaned_table import FACT_TABLE, CleanedTable
from parcelpace.sources.formats import CSV
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ORDERS_MASTER, SUMMARY, select_fields
from parcelpace.sources.warehouse import Warehouse

_VOLUME_SCHEMA = select_fields(SUMMARY, ("total_orders", "late_orders"))
_RECONCILED_REPORTS = (
    "yearly_performance",
    "quarterly_performance",
    "route_performance",
    "seller_scorecard",
    "eta_bias",
    "buffered_late_rate",
    "regional_risk_index",
)


def update_and_publish(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Apply the order change feed, then ``publish``. Safe to rerun after an interruption."""
    sources.require(["order_updates", "state_regions"])
    apply_feed(sources, warehouse)
    return publish(warehouse, sources["state_regions"])


def publish(warehouse: Warehouse, state_regions: DataFrame) -> DataFrame:
    """Overwrite the exploration, impact, test and regional tables and both dashboard exports.

    Returns the row, item and late item counts of the main tables as written, so an operator can
    reconcile them and confirm that they reflect the same data.
    """
    with CleanedTable(warehouse).for_many_readers() as cleaned:

        def run_and_write(
            name: str, job: Callable[[Warehouse], DataFrame]
        ) -> DataFrame:
            return warehouse.write(name, job(cleaned))

        regional_names = [
            name for name in _RECONCILED_REPORTS if name in reporting.REGIONAL_REPORTS
        ]
        tasks = [
            partial(
                run_and_write,
                "network_overview",
                partial(reporting.explore, target=warehouse),
            ),
            partial(run_and_write, "delay_impact_report", reporting.measure_impact),
            partial(run_and_write, "hypothesis_test_suite", reporting.check_hypotheses),
            partial(
                reporting.publish_reports,
                cleaned,
                warehouse,
                regional_names,
                state_regions,
            ),
            partial(exports.export_orders_master, cleaned, warehouse),
            partial(exports.export_summary, cleaned, warehouse),
        ]
        run_concurrently(warehouse.spark, tasks)
        return _compute_reconciliation_counts(cleaned, warehouse)


def _compute_reconciliation_counts(
    cleaned: Warehouse, warehouse: Warehouse
) -> DataFrame:
    """Compute the counts eagerly, because the next run overwrites the tables."""
    sum_exprs = sum_or_zero("total_orders"), sum_or_zero("late_orders")
    master_df = warehouse.in_format(CSV).read_from_display(
        exports.MASTER_EXPORT, ORDERS_MASTER
    )
    tables = {
        FACT_TABLE: (read_fact(cleaned), row_count(), late_count()),
        exports.MASTER_EXPORT: (
            master_df,
            F.lit(None).cast("long"),
            F.lit(None).cast("long"),
        ),
        exports.SUMMARY_EXPORT: (exports.read_summary(warehouse), *sum_exprs),
        **{
            name: (warehouse.read(name, _VOLUME_SCHEMA), *sum_exprs)
            for name in _RECONCILED_REPORTS
        },
    }
    counts_by_table = {
        name: summarize(df, row_count=row_count(), total_orders=total, late_orders=late)
        for name, (df, total, late) in tables.items()
    }
    counts_df = union_with_label("table_name", counts_by_table)
    return create_small_dataframe(
        warehouse.spark, counts_df.collect(), counts_df.schema
    )
