"""Ingestion of a raw CSV export into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.errors import TableError
from parcelpace.functions.measures import row_count
from parcelpace.functions.times import TIMESTAMP_LAYOUTS, parse_time_with_layout
from parcelpace.operators.grouping import union_with_label, summarize_each
from parcelpace.operators.profiling import column_profile
from parcelpace.session import run_concurrently, create_small_dataframe
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ALL_TIMESTAMP_COLS, EXPORT_SCHEMAS, ORDER_TABLES
from parcelpace.sources.warehouse import Warehouse

_TIMESTAMP_PROFILE_SCHEMA = (
    "table_name string, column_name string, layout string, missing_values bigint, "
    "parsed_values bigint, malformed_values bigint, earliest_time timestamp_ntz, "
    "latest_time timestamp_ntz"
)


def ingest(sources: Sources, target: Warehouse) -> DataFrame:
    """Write the eight exported tables with their declared types and return their column profiles.

    Nothing is written unless all tables and required columns are present. Other jobs can then use
    the target directory as their source to avoid parsing CSV.
    """
    written_tables = _write_all(_load_tables_to_ingest(sources, target), target)
    return union_with_label(
        "table_name", {name: column_profile(df) for name, df in written_tables.items()}
    )


def ingest_with_timestamp_formats(
    sources: Sources, target: Warehouse, layouts: Mapping[str, str] | None = None
) -> DataFrame:
    """Ingest an export like ``ingest``, normalizing non-standard timestamp formats.

    Each timestamp column uses the ``TIMESTAMP_LAYOUTS`` entry specified in ``layouts``, or else the
    one that parses the most values (the first on a tie). Parsed values are written in the standard
    format; all others are left unchanged. Returns one row per timestamp column with its layout,
    counts of missing, parsed and malformed values, and the earliest and latest timestamp.
    """
    layout_overrides = dict(layouts or {})
    for column, layout in layout_overrides.items():
        if column not in ALL_TIMESTAMP_COLS or layout not in TIMESTAMP_LAYOUTS:
            raise TableError(
                f"{column} is no time column, or {layout} none of {list(TIMESTAMP_LAYOUTS)}"
            )
    tables = _load_tables_to_ingest(sources, target) | sources.require(ORDER_TABLES)
    profile_rows = []
    for stats in union_with_label(
        "table",
        {name: _profile_timestamp_formats(tables[name]) for name in ORDER_TABLES},
    ).collect():
        column = stats.column
        layout = layout_overrides.get(column) or max(
            TIMESTAMP_LAYOUTS, key=lambda name: stats[name].parsed
        )
        normalized_col = F.coalesce(
            parse_time_with_layout(column, layout).cast("string"), column
        )
        tables[stats.table] = tables[stats.table].withColumn(column, normalized_col)
        parsed_count, *time_range = stats[layout]
        counts = stats.missing, parsed_count, stats.rows - stats.missing - parsed_count
        profile_rows.append((stats.table, column, layout, *counts, *time_range))
    _write_all(tables, target)
    return create_small_dataframe(
        sources.spark, profile_rows, _TIMESTAMP_PROFILE_SCHEMA
    )


def _profile_timestamp_formats(df: DataFrame) -> DataFrame:
    """Compute parse statistics for every timestamp column and layout in a single pass."""

    def build_aggregations(column: str) -> dict[str, Column]:
        parsed_by_layout = {
            layout: parse_time_with_layout(column, layout)
            for layout in TIMESTAMP_LAYOUTS
        }
        return {
            "column": F.lit(column),
            "rows": row_count(),
            "missing": F.count_if(F.coalesce(column, F.lit("")) == ""),
            **{
                layout: F.struct(
                    F.count(timestamp).alias("parsed"),
                    F.min(timestamp),
                    F.max(timestamp),
                )
                for layout, timestamp in parsed_by_layout.items()
            },
        }

    return summarize_each(
        df,
        [build_aggregations(name) for name in df.columns if name in ALL_TIMESTAMP_COLS],
    )


def _load_tables_to_ingest(sources: Sources, target: Warehouse) -> dict[str, DataFrame]:
    tables = sources.for_one_pass(EXPORT_SCHEMAS)
    for name in tables:
        if sources.location(name).uri() == target.location(name).uri():
            raise TableError(
                f"Ingesting would overwrite its own source {sources.location(name)}"
            )
    return tables


def _write_all(
    tables: Mapping[str, DataFrame], target: Warehouse
) -> dict[str, DataFrame]:
    write_actions = (partial(target.write, name, df) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(target.spark, write_actions)))
