"""Streaming jobs for customer reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelpace.functions.labels import is_bad_review
from parcelpace.operators.joins import join_salted
from parcelpace.operators.timestamps import get_rejected_rows
from parcelpace.plans.cleaning import get_latest_reviews
from parcelpace.plans.lead_times import parse_orders_with_lead_times, filter_by_status
from parcelpace.sources import schemas
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.streaming.job import BatchLog, StreamJob, deduplicate_stream

SALT_BUCKETS_SETTING = "spark.parcelpace.stream.joinSlices"
DEFAULT_SALT_BUCKETS = 32


class LatestReview(StreamJob):
    """Upserts each order's latest review using the cleaning rule and quarantines malformed rows."""

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "latest_review", schemas.LATEST_REVIEW, ["order_id"]
        )

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(
            self.folder / "quarantine", schemas.get_quarantine_schema(schemas.REVIEWS)
        )

    def start(self) -> list[StreamingQuery]:
        reviews = self._follow("order_reviews")
        latest = get_latest_reviews(reviews)
        rejected = get_rejected_rows(reviews, schemas.REVIEW_TIMESTAMP_COLS)
        return [
            self._start(
                "latest",
                latest,
                "update",
                lambda batch_df, _: self.table.merge(batch_df),
            ),
            self._start("quarantine", rejected, "append", self.quarantine.append),
        ]

    def result(self) -> DataFrame:
        return self.table.read()


class LateBadReviews(StreamJob):
    """Appends each bad review of a late delivery once, regardless of which side arrives first.

    Both streams are filtered before the join, so state holds only late orders and bad reviews.
    Any order can become a hot key at any time, so all reviews are salted and each late order is
    replicated to every salt bucket. ``SALT_BUCKETS_SETTING`` controls the number of buckets.
    """

    @property
    def matches(self) -> BatchLog:
        return BatchLog(self.folder / "late_bad_reviews", schemas.LATE_BAD_REVIEWS)

    def start(self) -> list[StreamingQuery]:
        late_orders = (
            parse_orders_with_lead_times(filter_by_status(self._follow("shop_orders")))
            .filter("is_late")
            .select("order_id", "customer_id", "delivery_delay")
        )
        raw_bad_reviews = self._follow("order_reviews").filter(is_bad_review())
        bad_reviews = deduplicate_stream(
            raw_bad_reviews.select("order_id", "review_id", "review_score"),
            ["order_id", "review_id"],
        )
        matches = join_salted(
            bad_reviews, late_orders, "order_id", ["review_id"], self._slices()
        )
        return [self._start("matches", matches, "append", self.matches.append)]

    def result(self) -> DataFrame:
        return self.matches.read()

    def _slices(self) -> int:
        """Return the salt bucket count, fixed at first start because join state depends on it."""
        metadata_file = self.folder / "_slices.json"
        metadata = metadata_file.read_json()
        if metadata is None:
            configured_buckets = self.folder.spark.conf.get(SALT_BUCKETS_SETTING, None)
            metadata = {"slices": int(configured_buckets or DEFAULT_SALT_BUCKETS)}
            metadata_file.write_json(metadata)
        return metadata["slices"]
