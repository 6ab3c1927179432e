"""Streaming jobs that maintain delivery and dispatch metrics.

Each job joins its stream to a lookup table. The lookup is parsed once and clustered by join key,
so a micro-batch reads only the part it needs. Hot keys are detected separately for each batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelpace.analysis.dispatch import SLA_HOURS, dispatch_hours
from parcelpace.functions.columns import null_to_false, all_not_null
from parcelpace.functions.measures import late_count, row_count
from parcelpace.functions.numbers import percent, ratio
from parcelpace.functions.times import calendar_date, period_start
from parcelpace.operators.grouping import summarize
from parcelpace.operators.joins import join_lookup
from parcelpace.operators.timestamps import coerce_times
from parcelpace.plans.lead_times import parse_orders_with_lead_times, filter_by_status
from parcelpace.sources import schemas
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.schemas import APPROVED, DELIVERED, HANDED_OVER
from parcelpace.sources.scratch import materialized
from parcelpace.streaming.job import StreamJob, deduplicate_stream


class DailyLateRate(StreamJob):
    """Maintains the late order rate by delivery date and destination state."""

    @property
    def table(self) -> KeyedTable:
        keys = ["delivery_date", "customer_state"]
        return KeyedTable(
            self.folder / "daily_late_rate", schemas.STORED_DAILY_LATE_RATE, keys
        )

    def start(self) -> list[StreamingQuery]:
        customers = self.sources["shop_customers"].select(
            "customer_id", "customer_state"
        )
        customer_lookup = self._lookup("shop_customers", customers, "customer_id")
        orders = (
            parse_orders_with_lead_times(filter_by_status(self._follow("shop_orders")))
            .filter(all_not_null("delivery_delay"))
            .select("order_id", "customer_id", DELIVERED, "delivery_delay", "is_late")
        )
        return [
            self._start("days", orders, "append", partial(self._store, customer_lookup))
        ]

    def result(self) -> DataFrame:
        return self.table.read().select(*schemas.DAILY_LATE_RATE.names)

    def _store(
        self, customer_lookup: KeyedTable, orders: DataFrame, batch_id: int
    ) -> None:
        rates = {
            "late_rate_pct": percent("late_orders", "delivered_orders"),
            "avg_delay_days": ratio("delay_days", "delivered_orders"),
        }
        with materialized(orders, "batch") as batch_df:
            daily_sums = summarize(
                join_lookup(
                    batch_df,
                    customer_lookup.around(batch_df),
                    "customer_id",
                    ["order_id"],
                ),
                {
                    "delivery_date": calendar_date(DELIVERED),
                    "customer_state": "customer_state",
                },
                delivered_orders=row_count(),
                late_orders=late_count(),
                delay_days=F.sum("delivery_delay"),
            )
            _merge_batch_sums(self.table, daily_sums, rates, batch_id)


class SellerSla(StreamJob):
    """Maintains weekly counts of shipments and handover SLA breaches per seller.

    A shipment is a distinct (order, seller) pair, regardless of its number of order items.
    """

    @property
    def table(self) -> KeyedTable:
        keys = ["seller_id", "week_start"]
        return KeyedTable(self.folder / "seller_sla", schemas.STORED_WEEKLY_SLA, keys)

    def start(self) -> list[StreamingQuery]:
        orders = coerce_times(
            self.sources["shop_orders"], (APPROVED, HANDED_OVER)
        ).select(
            "order_id",
            period_start(HANDED_OVER, "week").alias("week_start"),
            (dispatch_hours() > SLA_HOURS).alias("is_breach"),
        )
        handover_lookup = self._lookup(
            "shop_orders", orders.filter(all_not_null("is_breach")), "order_id"
        )
        shipment_keys = ["order_id", "seller_id"]
        order_items = (
            self._follow("order_items")
            .select(*shipment_keys)
            .filter(all_not_null(*shipment_keys))
        )
        shipments = deduplicate_stream(order_items, shipment_keys)
        return [
            self._start(
                "weeks", shipments, "append", partial(self._store, handover_lookup)
            )
        ]

    def result(self) -> DataFrame:
        return self.table.read().select(*schemas.WEEKLY_SLA.names)

    def _store(
        self, handover_lookup: KeyedTable, shipments: DataFrame, batch_id: int
    ) -> None:
        rates = {"breach_rate_pct": percent("breaches", "shipments")}
        with materialized(shipments, "batch") as batch_df:
            weekly_sums = summarize(
                join_lookup(
                    batch_df,
                    handover_lookup.around(batch_df),
                    "order_id",
                    ["seller_id"],
                ),
                ["seller_id", "week_start"],
                shipments=row_count(),
                breaches=F.count_if("is_breach"),
            )
            _merge_batch_sums(self.table, weekly_sums, rates, batch_id)


def _merge_batch_sums(
    table: KeyedTable, batch_sums: DataFrame, rates: Mapping[str, Column], batch_id: int
) -> None:
    """Add a batch's sums to the stored totals. ``last_batch`` makes replays idempotent per row."""
    existing_df = table.around(batch_sums).select(
        *table.keys, F.struct("*").alias("stored")
    )
    totals = {
        name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
        for name in batch_sums.drop(*table.keys).columns
    }
    table.merge(
        batch_sums.join(existing_df, table.keys, "left")
        .filter(~null_to_false(F.col("stored.last_batch") >= batch_id))
        .withColumns(totals | {"last_batch": F.lit(batch_id).cast("long")})
        .withColumns(dict(rates))
    )
