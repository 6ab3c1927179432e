"""Shared query inputs, built lazily from the raw sources.

In production, the cleaning job runs once and reports read its fact table. Queries on a raw source
directory do the same once the application has run that job. Until then, they start from the
delivered items and join only the lookups they need. The delivered items and the merged stage are
materialized once in the application's scratch directory. Stored results are invalidated when any
of their source files change.

Jobs that need a materialized table get their columns directly from the sources instead, because
each large lookup joined to the delivered items would shuffle all the items again.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.jobs.preparation import clean
from parcelpace.jobs.refresh import extract_if_stale
from parcelpace.operators.grouping import summarize
from parcelpace.operators.imputation import fill_nulls, compute_global_medians
from parcelpace.operators.profiling import replace_nan_with_null
from parcelpace.operators.quantiles import trim_above
from parcelpace.plans import cleaning
from parcelpace.plans.lookups import Lookup, attach, materialize_centroids
from parcelpace.session import run_concurrently
from parcelpace.sources import schemas
from parcelpace.sources.cleaned_table import FACT_TABLE
from parcelpace.sources.formats import LARGE_TABLE_OPTIONS, PARQUET
from parcelpace.sources.location import Location
from parcelpace.sources.raw import SourceDir, Sources
from parcelpace.sources.scratch import (
    get_application_dir,
    materialized,
    new_scratch_path,
)
from parcelpace.sources.warehouse import Metrics, Warehouse

_ITEMS_TABLE = "delivered_items"
_merged_lock = threading.Lock()
_items_lock = threading.Lock()


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse for a single job's output."""
    return Warehouse(spark, new_scratch_path(spark, "job"))


def build_merged_stage(spark: SparkSession, source_dir: SourceDir) -> Warehouse:
    """Build the merged stage if it is missing or stale, and return its warehouse."""
    sources = Sources.of(spark, source_dir)
    stage = _get_staging_warehouse(sources)
    with _merged_lock:
        extract_if_stale(sources, stage)
    return stage


def run_cleaning(spark: SparkSession, source_dir: SourceDir) -> Warehouse:
    """Run the cleaning job and record its output path in a marker file for later queries."""
    sources = Sources.of(spark, source_dir)
    target = create_empty_warehouse(spark)
    fingerprint = sources.fingerprint(schemas.EXPORT_SCHEMAS)
    clean(build_merged_stage(spark, source_dir), target)
    _get_cleaning_marker(sources).write_json(
        {"folder": target.folder.path, "sources": fingerprint}
    )
    return target


def get_cleaned_stage(
    spark: SparkSession, source_dir: SourceDir, lookups: Lookup, columns: Sequence[str]
) -> Warehouse:
    """Return a warehouse whose fact table has at least ``columns``, supplied by ``lookups``."""
    sources = Sources.of(spark, source_dir)
    return _find_cleaned_warehouse(sources) or _build_cleaned_stage(
        sources, lookups, columns
    )


def load_fact_rows(
    spark: SparkSession, source_dir: SourceDir, lookups: Lookup = Lookup.ALL
) -> DataFrame:
    """Load the fact rows with at least the columns supplied by ``lookups``."""
    sources = Sources.of(spark, source_dir)
    stage = _find_cleaned_warehouse(sources)
    return (
        stage.scan(FACT_TABLE, schemas.FACT)
        if stage
        else _derive_fact_rows(sources, lookups)
    )


def order_rows(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Load the fact rows with only the columns derived from orders, items and reviews."""
    fact = load_fact_rows(spark, source_dir, Lookup.NONE)
    return fact.drop(*(set(schemas.FACT.names) - set(schemas.DELIVERED_ITEMS.names)))


def load_untrimmed_rows(
    spark: SparkSession, source_dir: SourceDir, lookups: Lookup
) -> DataFrame:
    """Load the delivered items joined to ``lookups``, before imputation or outlier trimming."""
    sources = Sources.of(spark, source_dir)
    items, _ = _load_staged_items(sources)
    return attach(items, sources, lookups)


def _find_cleaned_warehouse(sources: Sources) -> Warehouse | None:
    marker = _get_cleaning_marker(sources).read_json()
    if marker is None or marker["sources"] != sources.fingerprint(
        schemas.EXPORT_SCHEMAS
    ):
        return None
    return Warehouse(sources.spark, marker["folder"])


def _get_cleaning_marker(sources: Sources) -> Location:
    return _get_staging_warehouse(sources).folder / "_cleaned.json"


def _build_cleaned_stage(
    sources: Sources, lookups: Lookup, columns: Sequence[str]
) -> Warehouse:
    sources.require([*schemas.ORDER_TABLES, *lookups.tables])
    tables = (sources[name] for name in schemas.ORDER_TABLES)
    df = cleaning.items_from_sources(*tables, lookups_from=sources, lookups=lookups)
    required_cols = dict.fromkeys([*columns, cleaning.TRIM_COL, cleaning.WEIGHT_COL])
    df = cleaning.with_route_and_distance(df).select(*required_cols)
    measure_cols = [name for name in schemas.PRODUCT_MEASURES if name in columns]
    stage = create_empty_warehouse(sources.spark)
    with materialized(df, "items", **LARGE_TABLE_OPTIONS[PARQUET]) as items:
        tasks = [
            lambda: cleaning.trim_slowest(items).rows,
            lambda: (
                compute_global_medians(items, measure_cols, cleaning.WEIGHT_COL)
                if measure_cols
                else {}
            ),
        ]
        trimmed_items, medians = run_concurrently(sources.spark, tasks)
        stage.write(
            FACT_TABLE, fill_nulls(trimmed_items, medians).select(*columns), large=True
        )
    return stage


def _derive_fact_rows(sources: Sources, lookups: Lookup) -> DataFrame:
    load_tasks = [
        lambda: sources.require(lookups.tables),
        lambda: _load_staged_items(sources),
        lambda: (
            materialize_centroids(sources) if Lookup.COORDINATES in lookups else None
        ),
    ]
    _, (items, cutoff), centroids = run_concurrently(sources.spark, load_tasks)
    trimmed_items = trim_above(items, cleaning.TRIM_COL, cutoff).rows.drop(
        cleaning.WEIGHT_COL
    )
    enrich_tasks = [
        lambda: attach(trimmed_items, sources, lookups, centroids),
        lambda: (
            _compute_product_medians(items, sources)
            if Lookup.MEASURES in lookups
            else {}
        ),
    ]
    enriched_items, medians = run_concurrently(sources.spark, enrich_tasks)
    return cleaning.with_route_and_distance(fill_nulls(enriched_items, medians))


def _compute_product_medians(
    items: DataFrame, sources: Sources
) -> dict[str, float | None]:
    sales_weights = summarize(
        items, ["product_id"], **{cleaning.WEIGHT_COL: F.sum(cleaning.WEIGHT_COL)}
    )
    return cleaning.compute_product_medians(
        replace_nan_with_null(sources["products"]).join(sales_weights, "product_id")
    )


def _load_staged_items(sources: Sources) -> tuple[DataFrame, float | None]:
    stage = _get_staging_warehouse(sources)

    def build_items_table() -> Metrics:
        df = cleaning.items_from_sources(
            *sources.require(schemas.ORDER_TABLES).values()
        )
        items = stage.write(_ITEMS_TABLE, df.select(*schemas.DELIVERED_ITEMS.names))
        return {"cutoff_days": cleaning.trim_slowest(items).cutoff}

    with _items_lock:
        metrics = stage.run_once([_ITEMS_TABLE], stage.folder.path, build_items_table)
    return stage.scan(_ITEMS_TABLE, schemas.DELIVERED_ITEMS), metrics["cutoff_days"]


def _get_staging_warehouse(sources: Sources) -> Warehouse:
    """Return the staging warehouse for the current fingerprint of orders, items and reviews."""
    fingerprint = sources.fingerprint(schemas.ORDER_TABLES)
    return Warehouse(
        sources.spark, f"{get_application_dir(sources.spark)}/stage-{fingerprint}"
    )
