"""Restartable end-to-end pipeline from raw sources to dashboard exports."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from parcelpace.jobs import exports
from parcelpace.jobs.preparation import (
    MERGED_TABLE,
    QUARANTINE_TABLE,
    CleaningReport,
    ExtractionReport,
    clean,
    extract,
)
from parcelpace.session import run_concurrently, create_small_dataframe
from parcelpace.sources.cleaned_table import FACT_TABLE, CleanedTable
from parcelpace.sources.formats import CSV
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import EXPORT_SCHEMAS
from parcelpace.sources.warehouse import Warehouse

_AUDIT_SCHEMA = "stage string, stage_number int, row_count bigint, rows_removed bigint, cutoff_days double"
_EXPORTS = {
    exports.MASTER_EXPORT: exports.export_orders_master,
    exports.SUMMARY_EXPORT: exports.export_summary,
}


def full_refresh(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Extract, clean and export, then return an audit table of row counts per stage.

    Stages already completed for their current input are skipped, so the same call resumes an
    interrupted run, is a no-op after a completed one, and reruns everything if a source changed.
    """
    sources.require(EXPORT_SCHEMAS)
    extraction_report = extract_if_stale(sources, warehouse)
    cleaning_report = _clean_if_stale(warehouse)
    export_counts = run_concurrently(
        warehouse.spark,
        (partial(_export_if_stale, warehouse, name) for name in _EXPORTS),
    )
    row_counts = {
        "zip_centroids": extraction_report.zip_prefixes,
        "merged": extraction_report.rows,
        **{step: getattr(cleaning_report, step) for step in cleaning_report.removed},
        **dict(zip(_EXPORTS, export_counts)),
    }
    cutoffs = {"trimmed": cleaning_report.cutoff_days}
    audit_rows = [
        (
            stage,
            stage_number,
            count,
            cleaning_report.removed.get(stage),
            cutoffs.get(stage),
        )
        for stage_number, (stage, count) in enumerate(row_counts.items(), start=1)
    ]
    return create_small_dataframe(warehouse.spark, audit_rows, _AUDIT_SCHEMA)


def extract_if_stale(sources: Sources, warehouse: Warehouse) -> ExtractionReport:
    """Run ``extract`` unless the merged staging table matches the current source fingerprint."""
    metrics = warehouse.run_once(
        [MERGED_TABLE],
        sources.fingerprint(EXPORT_SCHEMAS),
        lambda: asdict(extract(sources, warehouse)),
    )
    return ExtractionReport(**metrics)


def _clean_if_stale(warehouse: Warehouse) -> CleaningReport:
    metrics = warehouse.run_once(
        [FACT_TABLE, QUARANTINE_TABLE],
        warehouse.fingerprint([MERGED_TABLE]),
        lambda: asdict(clean(warehouse, warehouse)),
    )
    return CleaningReport(**metrics)


def _export_if_stale(warehouse: Warehouse, name: str) -> int:
    metrics = warehouse.in_format(CSV).run_once(
        [name],
        CleanedTable(warehouse).version(),
        lambda: {"rows": _EXPORTS[name](warehouse, warehouse).count()},
    )
    return metrics["rows"]
