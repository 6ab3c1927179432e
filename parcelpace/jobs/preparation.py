"""Extraction and cleaning jobs that build the cleaned table from the raw sources."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.timestamps import get_rejected_rows, validate_timestamps
from parcelpace.plans import cleaning
from parcelpace.plans.cleaning import IMPUTED, LENIENT, STANDARD, CleaningRules
from parcelpace.plans.lookups import Lookup, materialize_centroids
from parcelpace.plans.merge import merge_orders, get_rejected_merged_rows
from parcelpace.session import run_concurrently
from parcelpace.sources import schemas
from parcelpace.sources.cleaned_table import CleanedTable
from parcelpace.sources.raw import Sources
from parcelpace.sources.scratch import materialized
from parcelpace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MERGED_TABLE = "merged_orders"
QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class ExtractionReport:
    """The ZIP prefix count and the size of the merged staging table."""

    zip_prefixes: int
    rows: int
    columns: int


@dataclass(frozen=True)
class CleaningReport:
    """Row counts after each cleaning step, and the outlier cutoff in days."""

    merged: int
    well_formed: int
    delivered: int
    deduplicated: int
    trimmed: int
    cutoff_days: float | None

    @property
    def removed(self) -> dict[str, int]:
        """The number of rows removed by each step."""
        return {
            "well_formed": self.merged - self.well_formed,
            "delivered": self.well_formed - self.delivered,
            "deduplicated": self.delivered - self.deduplicated,
            "trimmed": self.deduplicated - self.trimmed,
        }


@dataclass(frozen=True)
class PublishingReport:
    """The cleaned table's size, and the delivered and deduplicated row counts before trimming."""

    rows: int
    columns: int
    delivered: int
    deduplicated: int
    cutoff_days: float | None
    quarantined: int = 0


def read_merged(warehouse: Warehouse) -> DataFrame:
    """Read the merged staging table, including any extra columns from the sources."""
    return warehouse.read(MERGED_TABLE, schemas.MERGED, other_columns=True)


def read_fact(
    warehouse: Warehouse, rules: CleaningRules = STANDARD, years: Collection[int] = ()
) -> DataFrame:
    """Read the current cleaned table, optionally filtered by purchase year."""
    return CleanedTable(warehouse).read(rules.schema, other_columns=True, years=years)


def read_fact_columns(warehouse: Warehouse, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from the current cleaned table, which may be any variant containing them."""
    return CleanedTable(warehouse).read(schemas.select_fields(schemas.FACT, columns))


def extract(sources: Sources, target: Warehouse) -> ExtractionReport:
    """Join the eight sources and write the merged staging table."""
    sources.require(schemas.EXPORT_SCHEMAS)
    centroids_df = materialize_centroids(sources)
    merged_df = target.write(
        MERGED_TABLE, merge_orders(sources, centroids_df), large=True
    )
    report = ExtractionReport(
        centroids_df.count(), merged_df.count(), len(merged_df.columns)
    )
    log.info("%s", report)
    return report


def clean(
    staging: Warehouse,
    target: Warehouse,
    rules: CleaningRules = STANDARD,
    strict: bool = False,
) -> CleaningReport:
    """Build the cleaned table from the merged staging table and quarantine rejected rows.

    With ``strict``, a malformed timestamp fails the run before anything is written.
    """
    merged_df = read_merged(staging)
    timestamp_cols = rules.times_in(merged_df)
    if strict:
        validate_timestamps(merged_df, timestamp_cols)
    rejected_df = get_rejected_rows(merged_df, timestamp_cols).filter(
        F.lit(rules.reject_malformed)
    )
    with cleaning.split_by_repeats(merged_df) as (unique_df, remaining_df):
        unique_items_df = cleaning.items_from_single_rows(unique_df, rules)
        # Compute statistics on a narrow projection so the cleaned rows are written only once.
        projected_df = cleaning.narrow_items_from_merged(remaining_df, rules)
        tasks = [
            lambda: unique_items_df.unionByName(
                cleaning.items_from_merged(remaining_df, rules)
            ),
            lambda: _compute_statistics(
                unique_items_df.select(*projected_df.columns).unionByName(projected_df),
                rules,
            ),
            lambda: target.write(QUARANTINE_TABLE, rejected_df).count(),
            merged_df.count,
        ]
        items_df, stats, quarantined_count, merged_count = run_concurrently(
            staging.spark, tasks
        )
        publishing_report = _publish_fact(items_df, stats, target, rules)
    report = CleaningReport(
        merged=merged_count,
        well_formed=merged_count - quarantined_count,
        delivered=publishing_report.delivered,
        deduplicated=publishing_report.deduplicated,
        trimmed=publishing_report.rows,
        cutoff_days=publishing_report.cutoff_days,
    )
    log.info("%s; rows removed: %s", report, report.removed)
    return report


def extract_and_clean(
    sources: Sources,
    target: Warehouse,
    rules: CleaningRules = IMPUTED,
    strict: bool = False,
) -> CleaningReport:
    """Run ``extract`` and then ``clean``, by default imputing coordinates and keeping comments."""
    extract(sources, target)
    return clean(target, target, rules, strict)


def clean_directly(
    sources: Sources, target: Warehouse, rules: CleaningRules = LENIENT
) -> PublishingReport:
    """Write the cleaned table without a merged staging table, using lenient rules by default.

    Any rejected rows are written to the same quarantine table as in ``clean``.
    """
    lookups = Lookup.ALL if rules.reject_malformed else rules.lookups
    sources.require([*schemas.ORDER_TABLES, *lookups.tables])
    centroids_df = materialize_centroids(sources)
    order_dfs = (sources[name] for name in schemas.ORDER_TABLES)
    items_df = cleaning.items_from_sources(*order_dfs, rules, sources, centroids_df)
    with materialized(items_df, "items") as stored_df:
        report = _publish_fact(
            stored_df, _compute_statistics(stored_df, rules), target, rules
        )
    if rules.reject_malformed:
        rejected_df = get_rejected_merged_rows(sources, centroids_df, rules.times)
        report = replace(
            report, quarantined=target.write(QUARANTINE_TABLE, rejected_df).count()
        )
    log.info("%s", report)
    return report


def _compute_statistics(
    items_df: DataFrame, rules: CleaningRules
) -> cleaning.CleaningStatistics:
    return cleaning.compute_cleaning_statistics(
        cleaning.value_counts(items_df, rules), rules
    )


def _publish_fact(
    items_df: DataFrame,
    stats: cleaning.CleaningStatistics,
    target: Warehouse,
    rules: CleaningRules,
) -> PublishingReport:
    fact_df = CleanedTable(target).write(
        cleaning.fill_and_trim(items_df, rules, stats).rows
    )
    shape = fact_df.count(), len(fact_df.columns)
    return PublishingReport(*shape, stats.delivered, stats.deduplicated, stats.cutoff)
