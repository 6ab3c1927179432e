"""Tables maintained incrementally from the order change feed.

Each table is initialized once by ``load``. An interrupted update can be rerun; the feed may have
grown in the meantime, but must still contain the changes from the interrupted run.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.columns import any_of, null_to_false, all_not_null
from parcelpace.functions.times import quarter_start
from parcelpace.operators.changes import DELETE, INSERT, UPDATE, diff_by_key
from parcelpace.operators.imputation import fill_nulls
from parcelpace.operators.quantiles import histogram, trim_above
from parcelpace.operators.timestamps import get_rejected_rows
from parcelpace.plans import cleaning
from parcelpace.plans.dashboard import aggregated_summary
from parcelpace.plans.lookups import (
    Lookup,
    attach,
    materialize_centroids,
    zip_centroids,
)
from parcelpace.plans.merge import filter_by_order_ids
from parcelpace.plans.updates import get_latest_updates
from parcelpace.session import run_concurrently
from parcelpace.sources import schemas
from parcelpace.sources.cleaned_table import CleanedTable
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.location import Location
from parcelpace.sources.raw import Sources
from parcelpace.sources.scratch import materialize, materialized
from parcelpace.sources.warehouse import Metrics, Warehouse, require_safe_to_overwrite

log = logging.getLogger(__name__)

REJECTED_UPDATES = "rejected_updates"
_VALUE_COUNTS = "value_counts"


class StoredOrders:
    """The orders table, which tracks the last update applied to each order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        location = Location(spark, str(folder)) / "orders"
        self._table = KeyedTable(location, schemas.STORED_ORDERS, ["order_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def of(self, order_ids_df: DataFrame) -> DataFrame:
        """Look up orders by ID without a full table scan. The IDs must be distinct."""
        return filter_by_order_ids(self._table.around(order_ids_df), order_ids_df)

    def load(self, orders_df: DataFrame) -> None:
        """Initialize the table from an orders export."""
        null_version_cols = {
            "last_update_id": F.lit(None).cast("bigint"),
            "last_changed_at": F.lit(None).cast("timestamp_ntz"),
        }
        self._table.replace(orders_df.withColumns(null_version_cols))

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert orders from the change feed, unless the same or a newer version is stored.

        This is idempotent and independent of how the updates are batched or ordered.
        """
        version = F.struct("last_changed_at", "last_update_id")
        stored_df = self._table.around(updates_df).filter(
            all_not_null("last_update_id")
        )
        self._table.merge(
            get_latest_updates(updates_df)
            .join(
                stored_df.select("order_id", version.alias("stored_version")),
                "order_id",
                "left",
            )
            .filter(~null_to_false(version <= F.col("stored_version")))
        )


@dataclass(frozen=True)
class RefreshReport:
    """Counts of rows inserted, updated and deleted by a refresh of the cleaned table."""

    inserted: int
    updated: int
    deleted: int


@dataclass(frozen=True)
class _GlobalStatistics:
    """Table-wide statistics used to clean each row: imputation medians and the outlier cutoff."""

    medians: dict[str, float | None]
    cutoff: float | None

    def cleaned(self, items_df: DataFrame) -> DataFrame:
        trimmed_df = trim_above(items_df, cleaning.TRIM_COL, self.cutoff).rows
        return cleaning.select_output_columns(fill_nulls(trimmed_df, self.medians))

    def matters_since(self, previous: _GlobalStatistics | None) -> Column:
        """Return a predicate for rows that may be affected by the change from ``previous``.

        It gives the same result for an unimputed item and for that item cleaned with ``previous``.
        """
        if previous is None or previous.cutoff is None or self.cutoff is None:
            return F.lit(True)
        conditions = [
            F.isnull(name) | (F.col(name) == median)
            for name, median in previous.medians.items()
            if median != self.medians[name]
        ]
        low, high = sorted(math.floor(stats.cutoff) for stats in (previous, self))
        if low < high:
            conditions.append(F.col(cleaning.TRIM_COL).between(low + 1, high))
        return any_of(conditions)


class StoredFact:
    """The cleaned table, maintained incrementally to match a full rebuild from the updated orders.

    The orders and the delivered items (before imputation and trimming) are stored alongside it. A
    refresh rejoins the sources only for orders in the feed, applies their deltas to the stored
    histograms of weights, sizes and delivery days, and derives the medians and cutoff from those.
    The full table is scanned for affected rows only if one of these statistics changed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = Location(spark, str(folder))
        self.orders = StoredOrders(spark, folder)
        self._lookups = Warehouse(spark, folder)
        self._items = KeyedTable(
            root / "items", schemas.ITEMS_WITH_LOOKUPS, schemas.ITEM_KEY
        )
        self._cleaned = CleanedTable(self._lookups)
        self._fact = self._cleaned.updated
        self._basis_file = root / "_basis.json"

    def read(self) -> DataFrame:
        return self._fact.read()

    def load(self, sources: Sources) -> None:
        """Build the table from the raw export and make it the active table for reports."""
        sources.require(schemas.EXPORT_SCHEMAS)
        orders_df = sources["shop_orders"]
        write_tasks = [
            lambda: self.orders.load(orders_df),
            lambda: self._lookups.write(
                "zip_centroids", zip_centroids(sources["geolocation"])
            ),
        ]
        run_concurrently(sources.spark, write_tasks)
        items_df = self._items_of(
            sources, orders_df, sources["order_items"], sources["order_reviews"]
        )
        self._items.replace(items_df, balanced=True)
        stats = self._basis()
        with self._moving_to(stats):
            self._fact.replace(stats.cleaned(self._items.read()), clustered=True)
        self._cleaned.follow_updates()

    def refresh(self, sources: Sources, updates_df: DataFrame) -> RefreshReport:
        """Apply order updates. All sources except the orders must be unchanged since ``load``."""
        tasks = [
            lambda: self.orders.apply(updates_df),
            lambda: materialize(updates_df.select("order_id").distinct(), "touched"),
        ]
        _, updated_ids_df = run_concurrently(sources.spark, tasks)
        child_dfs = (
            filter_by_order_ids(sources[name], updated_ids_df)
            for name in ("order_items", "order_reviews")
        )
        rebuilt_df = self._items_of(sources, self.orders.of(updated_ids_df), *child_dfs)
        with materialized(rebuilt_df, "items") as after_df:
            self._exchange_items(
                filter_by_order_ids(self._items.around(updated_ids_df), updated_ids_df),
                after_df,
            )

        report = self._republish(updated_ids_df)
        log.info("%s", report)
        return report

    def _items_of(
        self,
        sources: Sources,
        orders_df: DataFrame,
        items_df: DataFrame,
        reviews_df: DataFrame,
    ) -> DataFrame:
        centroids_df = self._lookups.scan("zip_centroids", schemas.GEOLOCATION)
        enriched_df = cleaning.items_from_sources(
            orders_df,
            items_df,
            reviews_df,
            lookups_from=sources,
            centroids=centroids_df,
        )
        return enriched_df.select(*self._items.schema.names)

    def _exchange_items(self, before_df: DataFrame, after_df: DataFrame) -> None:
        self._basis()
        counts_df = self._lookups.scan(_VALUE_COUNTS, schemas.VALUE_COUNTS)
        decrements_df = cleaning.value_counts(before_df).withColumn(
            "frequency", -F.col("frequency")
        )
        combined_df = counts_df.unionByName(decrements_df).unionByName(
            cleaning.value_counts(after_df)
        )
        updated_counts_df = histogram(
            combined_df, "value", cleaning.HISTOGRAM_KEY, "frequency"
        )
        changes_df = diff_by_key(before_df, after_df, schemas.ITEM_KEY)
        tasks = [
            lambda: materialize(updated_counts_df.filter("frequency > 0"), "counts"),
            lambda: self._items.merge(changes_df, deleted=F.col("change") == DELETE),
        ]
        self._basis(run_concurrently(after_df.sparkSession, tasks)[0])

    def _basis(
        self, precomputed_counts_df: DataFrame | None = None
    ) -> _GlobalStatistics:
        """Return current item statistics, recounting only after a load or an interrupted run."""

        def compute_stats() -> Metrics:
            counts_df = precomputed_counts_df or cleaning.value_counts(
                self._items.read()
            )
            stats = cleaning.compute_cleaning_statistics(
                self._lookups.write(_VALUE_COUNTS, counts_df)
            )
            return asdict(_GlobalStatistics(stats.medians, stats.cutoff))

        return _GlobalStatistics(
            **self._lookups.run_once(
                [_VALUE_COUNTS], self._items.version(), compute_stats
            )
        )

    def _republish(self, updated_ids_df: DataFrame) -> RefreshReport:
        stats = self._basis()
        saved_stats = self._basis_file.read_json()
        is_affected = stats.matters_since(
            _GlobalStatistics(**saved_stats) if saved_stats else None
        )

        def read_candidate_rows(table: KeyedTable) -> DataFrame:
            updated_only_df = filter_by_order_ids(
                table.around(updated_ids_df).filter(~null_to_false(is_affected)),
                updated_ids_df,
            )
            return table.read().filter(is_affected).unionByName(updated_only_df)

        before_df = read_candidate_rows(self._fact)
        after_df = stats.cleaned(read_candidate_rows(self._items))
        with materialized(
            diff_by_key(before_df, after_df, schemas.ITEM_KEY), "changes"
        ) as changes_df:
            counts = dict(changes_df.groupBy("change").count().collect())
            with self._moving_to(stats):
                if counts:
                    self._fact.merge(changes_df, deleted=F.col("change") == DELETE)
        return RefreshReport(
            *(counts.get(change, 0) for change in (INSERT, UPDATE, DELETE))
        )

    @contextmanager
    def _moving_to(self, stats: _GlobalStatistics) -> Iterator[None]:
        """Invalidate the saved statistics during a write, so a failure forces a full recheck."""
        self._basis_file.write_json({})
        yield
        self._basis_file.write_json(asdict(stats))


class StoredSummary:
    """The dashboard summary, partitioned by quarter. A refresh overwrites only open quarters.

    The latest stored quarter and all later ones are open. This boundary is checkpointed only after
    a write completes, so a rerun after a partial write overwrites the same partitions.
    """

    _PARTITION = "order_quarter"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.location = Location(spark, str(folder)) / "summary"
        self._boundary_file = self.location / "_open_quarters.json"

    def exists(self) -> bool:
        """Return whether a ``load`` has completed."""
        return self._boundary_file.exists()

    def read(self) -> DataFrame:
        reader = self.location.spark.read.schema(schemas.SUMMARY)
        return reader.parquet(self.location.path).select(*schemas.SUMMARY.names)

    def load(self, fact_df: DataFrame) -> None:
        """Aggregate the cleaned rows and write all quarter partitions."""
        require_safe_to_overwrite(self.location)
        self._write(aggregated_summary(fact_df), "static")
        self._note_boundary()

    def refresh(self, fact_df: DataFrame) -> None:
        """Rebuild the open quarter partitions from the corresponding cleaned rows."""
        start_date = self._open_since()
        fact_df = fact_df.filter(
            F.col(schemas.PURCHASED) >= F.lit(str(start_date)).cast("timestamp_ntz")
        )
        open_quarters = {
            name
            for name in self._stored_quarters()
            if quarter_start(name) >= start_date
        }
        summary_df = materialize(aggregated_summary(fact_df), "summary")
        self._write(summary_df, "dynamic")
        rebuilt_quarters = {
            label
            for (label,) in summary_df.select(self._PARTITION).distinct().collect()
        }
        for stale_quarter in open_quarters - rebuilt_quarters:
            empty_df = summary_df.drop(self._PARTITION).limit(0)
            empty_df.write.parquet(
                str(self.location / f"{self._PARTITION}={stale_quarter}"), "overwrite"
            )
        self._note_boundary()

    def open_rows(self, sources: Sources, orders_df: DataFrame) -> DataFrame:
        """Build cleaned rows for the open quarters, to ``refresh`` without a stored cleaned table.

        Only the cutoff depends on the full history, and it needs just keys and timestamps. Orders
        in closed quarters are filtered out before any other columns are joined.
        """
        items_df = sources["order_items"]
        reviews_df = sources["order_reviews"]
        # Valid timestamp strings sort chronologically, and cleaning drops malformed ones.
        recent_orders_df = orders_df.filter(
            F.col(schemas.PURCHASED) >= str(self._open_since())
        )

        def compute_cutoff() -> float | None:
            item_times_df = items_df.select(
                *schemas.ITEM_KEY, *schemas.ITEM_TIMESTAMP_COLS
            )
            review_times_df = reviews_df.select(
                "order_id", "review_id", *schemas.REVIEW_TIMESTAMP_COLS
            )
            return cleaning.trim_slowest(
                cleaning.items_from_sources(orders_df, item_times_df, review_times_df)
            ).cutoff

        def build_recent_items() -> DataFrame:
            stored_df = materialize(recent_orders_df, "orders")
            child_dfs = (
                filter_by_order_ids(df, stored_df.select("order_id"))
                for df in (items_df, reviews_df)
            )
            return materialize(
                cleaning.items_from_sources(stored_df, *child_dfs), "items"
            )

        tasks = [
            compute_cutoff,
            build_recent_items,
            lambda: materialize_centroids(sources),
        ]
        cutoff_days, recent_items_df, centroids_df = run_concurrently(
            sources.spark, tasks
        )
        trimmed_df = trim_above(recent_items_df, cleaning.TRIM_COL, cutoff_days).rows
        return cleaning.with_route_and_distance(
            attach(trimmed_df, sources, Lookup.JOURNEY, centroids_df)
        )

    def _open_since(self) -> date:
        first_open = (self._boundary_file.read_json() or self._note_boundary())[
            "first_open"
        ]
        return date.min if first_open is None else quarter_start(first_open)

    def _write(self, summary_df: DataFrame, overwrite_mode: str) -> None:
        writer = summary_df.hint("rebalance", self._PARTITION).write.partitionBy(
            self._PARTITION
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.location.path, "overwrite"
        )

    def _stored_quarters(self) -> list[str]:
        prefix = f"{self._PARTITION}="
        return [
            name[len(prefix) :]
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    def _note_boundary(self) -> dict[str, str | None]:
        boundary = {
            "first_open": max(self._stored_quarters(), key=quarter_start, default=None)
        }
        self._boundary_file.write_json(boundary)
        return boundary


def apply_feed(sources: Sources, warehouse: Warehouse) -> RefreshReport:
    """Apply the change feed to the stored orders, cleaned table and summary.

    The first run, and the first after the cleaned table is rebuilt, does a full load from the
    sources. Updates with a malformed timestamp remove their order from the cleaned table and are
    recorded in ``rejected_updates``.
    """
    folder = warehouse.folder.path
    fact = StoredFact(sources.spark, folder)
    summary = StoredSummary(sources.spark, folder)
    updates_df = sources["order_updates"]
    if not CleanedTable(warehouse).follows_updates():
        fact.load(sources)
    if not summary.exists():
        summary.load(fact.read())
    warehouse.write(
        REJECTED_UPDATES, get_rejected_rows(updates_df, schemas.ORDER_TIMESTAMP_COLS)
    )
    report = fact.refresh(sources, updates_df)
    summary.refresh(fact.read())
    return report
