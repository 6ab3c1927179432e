"""Dashboard export jobs. Both exports are written as CSV with display headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelpace.jobs.preparation import read_fact_columns
from parcelpace.operators.sampling import SEED
from parcelpace.plans import dashboard
from parcelpace.sources import schemas
from parcelpace.sources.formats import CSV
from parcelpace.sources.scratch import materialize
from parcelpace.sources.warehouse import Warehouse

MASTER_EXPORT = "orders_master"
SUMMARY_EXPORT = "aggregated_summary"
DRILLDOWN_TABLE = "dashboard_drilldown"

# The columns of the cleaned table that each job reads.
_COMMON_INPUT_COLUMNS = (
    schemas.PURCHASED,
    "seller_id",
    "seller_state",
    "customer_state",
    "is_late",
    "delivery_delay",
    "review_score",
)
SUMMARY_INPUT_COLUMNS = (*_COMMON_INPUT_COLUMNS, "haversine_distance_km")
DRILLDOWN_INPUT_COLUMNS = (*_COMMON_INPUT_COLUMNS, *schemas.ITEM_KEY, "shipping_route")
MASTER_INPUT_COLUMNS = (
    *DRILLDOWN_INPUT_COLUMNS,
    *schemas.COORDINATES,
    "seller_city",
    "customer_city",
    "actual_delivery_days",
    "estimated_delivery_days",
    "haversine_distance_km",
)


def export_orders_master(
    cleaned: Warehouse,
    target: Warehouse,
    size: int = dashboard.MASTER_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Export a sample of detail rows and return it with the item number, which the file omits."""
    fact_df = read_fact_columns(cleaned, MASTER_INPUT_COLUMNS)
    sample_df = materialize(dashboard.orders_master(fact_df, size, seed), "sample")
    # The sample size is fixed, so it is safe to coalesce to the single file dashboard tools prefer.
    export_df = sample_df.select(*schemas.ORDERS_MASTER.names).coalesce(1)
    target.in_format(CSV).write_for_display(MASTER_EXPORT, export_df)
    return sample_df


def export_summary(cleaned: Warehouse, target: Warehouse) -> DataFrame:
    """Export and return the summary aggregated by seller, route and quarter."""
    fact_df = read_fact_columns(cleaned, SUMMARY_INPUT_COLUMNS)
    summary_df = materialize(dashboard.aggregated_summary(fact_df), "summary")
    target.in_format(CSV).write_for_display(SUMMARY_EXPORT, summary_df)
    return summary_df


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Read the exported summary, mapping display headers back to column names."""
    return warehouse.in_format(CSV).read_from_display(SUMMARY_EXPORT, schemas.SUMMARY)


def roll_up_summary(warehouse: Warehouse) -> DataFrame:
    """Re-aggregate the exported summary the same way the dashboards do."""
    # Summary keys are never null, so an empty CSV field represents an empty string.
    summary_df = read_summary(warehouse).fillna("", ["seller_state", "seller_id"])
    return dashboard.summary_rollup(summary_df)


def publish_drilldown(cleaned: Warehouse, target: Warehouse) -> DataFrame:
    """Write and return the unsampled detail table."""
    fact_df = read_fact_columns(cleaned, DRILLDOWN_INPUT_COLUMNS)
    return target.write(DRILLDOWN_TABLE, dashboard.drilldown(fact_df))
