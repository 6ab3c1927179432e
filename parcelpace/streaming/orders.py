"""Streaming jobs for the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelpace.operators.grouping import union_with_label
from parcelpace.operators.joins import inner_join_with_prefilter
from parcelpace.operators.timestamps import accepted_rows, get_rejected_rows
from parcelpace.plans.updates import build_status_history
from parcelpace.sources import schemas
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.scratch import materialized
from parcelpace.streaming.job import BatchLog, StreamJob, deduplicate_stream


class OrderIngest(StreamJob):
    """Deduplicates, parses and appends updates, quarantining raw rows with malformed timestamps."""

    @property
    def accepted(self) -> BatchLog:
        return BatchLog(self.folder / "accepted", schemas.ACCEPTED_UPDATES)

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(
            self.folder / "quarantine",
            schemas.get_quarantine_schema(schemas.ORDER_UPDATES),
        )

    def start(self) -> list[StreamingQuery]:
        updates = deduplicate_stream(self._follow("order_updates"), ["update_id"])
        return [self._start("ingest", updates, "append", self._store)]

    def result(self) -> DataFrame:
        """Return every update, labelled as accepted or quarantined."""
        update_cols = ("update_id", "order_id", "changed_at", "order_status")
        accepted = self.accepted.read().withColumn(
            "bad_columns", F.lit(None).cast("string")
        )
        outcomes = {
            "accepted": accepted.select(*update_cols, "bad_columns"),
            "quarantined": self.quarantine.read().select(*update_cols, "bad_columns"),
        }
        return union_with_label("outcome", outcomes).select(
            *update_cols, "outcome", "bad_columns"
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        updates.persist()
        try:
            self.accepted.append(
                accepted_rows(updates, schemas.ORDER_TIMESTAMP_COLS), batch_id
            )
            self.quarantine.append(
                get_rejected_rows(updates, schemas.ORDER_TIMESTAMP_COLS), batch_id
            )
        finally:
            updates.unpersist()


class OrderStatus(StreamJob):
    """Maintains one row per order with its current status and a summary of its history.

    Updates can arrive out of order, so counting status changes requires the full history. It is
    stored in a table rather than per-key state, where a hot key could exceed a task's memory.
    The table is clustered by order, and each batch reads back only the affected orders.
    """

    @property
    def history(self) -> KeyedTable:
        keys = ["order_id", "update_id"]
        return KeyedTable(self.folder / "history", schemas.STATUS_UPDATES, keys)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "order_status", schemas.ORDER_STATUS, ["order_id"]
        )

    def start(self) -> list[StreamingQuery]:
        updates = self._follow("order_updates").select(*schemas.STATUS_UPDATES.names)
        return [self._start("status", updates, "append", self._store)]

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with materialized(updates.distinct(), "batch") as batch_df:
            self.history.merge(batch_df)
            affected_orders = batch_df.select("order_id").distinct()
            history = inner_join_with_prefilter(
                self.history.around(batch_df),
                affected_orders,
                "order_id",
                ["update_id"],
            )
            self.table.merge(build_status_history(history))
