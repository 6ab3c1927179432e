"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from parcelpace.operators.grouping import get_latest_per_key
from parcelpace.operators.joins import (
    fits_in_broadcast,
    join_null_safe,
    bitmap_semi_join,
    bitmap_anti_join,
)
from parcelpace.sources.formats import LARGE_TABLE_OPTIONS, PARQUET
from parcelpace.sources.location import Location
from parcelpace.sources.warehouse import is_finished, writer_with_success_marker

MAX_CHANGE_SETS = 16
ROW_GROUP_BYTES = 2**23
_BUCKETS, _MOST_PROBED_BUCKETS = 2**20, 2**16
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_METADATA_FIELDS = (
    StructField("_deleted", BooleanType()),
    StructField("_commit", LongType()),
    StructField("_bucket", LongType()),
)
# The name of a compacted change set includes the first commit number that it covers.
_COMMIT_NAME_PATTERN = re.compile(
    rf"\d{{10}}-(?:{_SNAPSHOT}|{_CHANGES}(?:-from-(\d{{10}}))?)"
)


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus subsequent change sets.

    Commits are atomic: each goes to a new numbered directory and is visible only once complete, so
    readers never see a partial change, even if the writer is interrupted. Only one writer at a
    time is supported. Key comparisons are null-safe.

    Rows are clustered by a hash of the first key column so that lookups can skip Parquet row groups.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        max_change_sets: int = MAX_CHANGE_SETS,
    ) -> None:
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self.max_change_sets = max_change_sets

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._live_commits())

    def version(self) -> str:
        """Return a version identifier that changes with every completed commit."""
        return "".join(self._live_commits()[-1:])

    def has_change_sets(self) -> bool:
        """Return whether reads have to merge change sets into the snapshot."""
        return len(self._live_commits()) > 1

    def read(self) -> DataFrame:
        """Read the current version, empty before the first commit. Later commits are not visible."""
        return self._read(self._live_commits(), F.lit(True))

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose first key occurs in the materialized ``lookup_df``.

        If there are more row groups than lookup keys, row groups without a match are skipped.
        """
        live_commits = self._live_commits()
        key = self.keys[0]
        num_row_groups = (
            sum((self.location / name).size() for name in live_commits)
            // ROW_GROUP_BYTES
        )
        limit = min(num_row_groups, _MOST_PROBED_BUCKETS)
        buckets = (
            lookup_df.select(self._bucket()).distinct().limit(limit).collect()
            if limit
            else []
        )
        bucket_filter = F.expr(
            f"_bucket IN ({''.join(f'{bucket}L, ' for (bucket,) in buckets)}-1L)"
        )
        df = self._read(
            live_commits, bucket_filter if len(buckets) < limit else F.lit(True)
        )
        return (
            df
            if fits_in_broadcast(df)
            else bitmap_semi_join(df, lookup_df, key, coarse=True)
        )

    def replace(
        self, rows: DataFrame, balanced: bool = False, clustered: bool = False
    ) -> None:
        """Overwrite the table with a new snapshot. The two flags affect only the file layout.

        Args:
            balanced: The input partitions are already of similar size, so skip the shuffle.
            clustered: The input retains the storage order of a table with the same first key, so
                skip both the shuffle and the sort.
        """
        self._commit(_SNAPSHOT, rows.select(*self.schema.names), balanced, clustered)

    def merge(self, rows: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``rows`` (at most one per key) and delete the keys where ``deleted`` is true.

        Nothing is written if the input is empty.
        """
        is_deleted = F.lit(False) if deleted is None else deleted
        changes_df = rows.select(
            *self.schema.names, is_deleted.alias("_deleted")
        ).persist()
        try:
            if not changes_df.count():
                return
            if self.exists():
                self._commit(_CHANGES, changes_df)
            else:
                self.replace(changes_df.filter("NOT _deleted"))
        finally:
            changes_df.unpersist()
        self._fold()

    def superseded(self) -> list[str]:
        """List commit directories that are no longer read and that a retention policy can expire."""
        live_commits = self._live_commits()
        stale_commits = (
            name
            for name in self._commits()
            if live_commits and name < live_commits[-1] and name not in live_commits
        )
        return [str(self.location / name) for name in stale_commits]

    def _fold(self) -> None:
        """Compact the latest commits once there are ``max_change_sets`` change sets.

        Compaction extends backwards until a commit is over twice the size of all later ones
        combined, so the snapshot is rewritten only once the changes reach half its size.
        """
        live_commits = self._live_commits()
        if len(live_commits) <= self.max_change_sets:
            return
        sizes = [(self.location / name).size() for name in live_commits]
        start = len(live_commits) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start:
            changes_df = self._latest(live_commits[start:], F.lit(True))
            self._commit(
                f"{_CHANGES}-from-{_parse_first_commit_number(live_commits[start])}",
                changes_df,
            )
        else:
            self.replace(self.read())

    def _read(self, live_commits: Sequence[str], predicate: Column) -> DataFrame:
        snapshot_df = (
            self._scan(live_commits[:1]).filter(predicate).select(*self.schema.names)
        )
        if len(live_commits) < 2:
            return snapshot_df
        unchanged_df = self._untouched(
            snapshot_df, self._scan(live_commits[1:]).filter(predicate)
        )
        upserts_df = self._latest(live_commits[1:], predicate).filter("NOT _deleted")
        return unchanged_df.unionByName(upserts_df.drop("_deleted"))

    def _untouched(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the rows whose key does not appear in ``changes_df``.

        Spark greatly underestimates the size of a wide table's key columns, so the broadcast
        decision uses the full size of the changes. Above the threshold, only a bitmap of the keys
        is broadcast, and only the rows that may match are shuffled.
        """
        keys_df = changes_df.select(self.keys)
        first_key = self.keys[0]
        if fits_in_broadcast(changes_df):
            return join_null_safe(rows, keys_df, self.keys, "left_anti")
        candidates_df = bitmap_semi_join(rows, keys_df, first_key, coarse=True)
        false_positives_df = join_null_safe(
            candidates_df, keys_df.hint("merge"), self.keys, "left_anti"
        )
        return bitmap_anti_join(rows, keys_df, first_key, coarse=True).unionByName(
            false_positives_df
        )

    def _latest(self, change_sets: Sequence[str], predicate: Column) -> DataFrame:
        changes_df = self._scan(change_sets).filter(predicate)
        if len(change_sets) > 1:
            changes_df = get_latest_per_key(changes_df, self.keys, ["_commit"])
        return changes_df.select(*self.schema.names, "_deleted")

    def _commits(self) -> list[str]:
        return [
            name
            for name in self.location.names()
            if _COMMIT_NAME_PATTERN.fullmatch(name)
        ]

    def _live_commits(self) -> list[str]:
        """List the latest completed snapshot and the active change sets after it, oldest first."""
        live_commits = []
        for name in reversed(self._commits()):
            is_compacted = live_commits and name >= _parse_first_commit_number(
                live_commits[0]
            )
            if not is_compacted and is_finished(self.location / name):
                live_commits.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return live_commits

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        balanced: bool = False,
        clustered: bool = False,
    ) -> None:
        commit_number = (
            max((int(name.split("-")[0]) for name in self._commits()), default=0) + 1
        )
        commit_df = rows.withColumn("_commit", F.lit(commit_number).cast("long"))
        commit_df = commit_df.withColumn("_bucket", self._bucket())
        if not clustered:
            commit_df = (
                commit_df if balanced else commit_df.hint("rebalance", "_bucket")
            )
            commit_df = commit_df.sortWithinPartitions("_bucket")
        writer = writer_with_success_marker(commit_df).options(
            **LARGE_TABLE_OPTIONS[PARQUET]
        )
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(str(self.location / f"{commit_number:010d}-{kind}"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(_BUCKETS))

    def _scan(self, commit_names: Sequence[str]) -> DataFrame:
        paths = [str(self.location / name) for name in commit_names]
        return self.location.spark.read.schema(
            StructType([*self.schema, *_METADATA_FIELDS])
        ).parquet(*paths)


def _parse_first_commit_number(commit_name: str) -> str:
    return _COMMIT_NAME_PATTERN.fullmatch(commit_name)[1] or commit_name.split("-")[0]
