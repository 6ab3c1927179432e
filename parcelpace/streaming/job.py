"""Shared source, checkpoint, state store and sink handling for streaming jobs."""

from __future__ import annotations

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelpace.errors import TableError
from parcelpace.session import is_local
from parcelpace.sources.formats import PARQUET
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.location import Location
from parcelpace.sources.raw import Sources, infer_file_format
from parcelpace.sources.schemas import SOURCE_SCHEMAS

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


class StreamJob(ABC):
    """A job that streams Parquet sources and stores its tables and checkpoints in one directory.

    Args:
        sources: The source tables. New rows arrive as new files in a table's directory.
        folder: The output and checkpoint directory. Reuse it to resume the job.
        max_files_per_batch: Maximum number of files per micro-batch, useful for backfills.
        interval: The trigger interval, such as ``"1 minute"``. If omitted, the job processes
            all available files and stops.
    """

    def __init__(
        self,
        sources: Sources,
        folder: str,
        max_files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.folder = Location(self.spark, str(folder))
        self.max_files_per_batch = max_files_per_batch
        self.interval = interval

    @abstractmethod
    def start(self) -> list[StreamingQuery]:
        """Start the job's queries without blocking."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def run(self) -> DataFrame:
        """Start the queries, wait until all terminate or one fails, and return the result."""
        queries = self.start()
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _follow(self, table: str) -> DataFrame:
        """Read a source table as a stream with its declared schema."""
        location = self.sources.location(table)
        if infer_file_format(location) != PARQUET:
            raise TableError(
                f"Only Parquet can be followed as a stream; ingest {location} first"
            )
        if any(location.data_files()):
            self.sources.require([table])
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[table])
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if location.is_file():
            # The file source requires a directory or glob, so pass a single file as a glob.
            return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", location.path))
        return reader.parquet(location.path)

    def _lookup(self, source: str, df: DataFrame, key: str) -> KeyedTable:
        """Materialize ``df`` as a keyed lookup table, once per version of its static source."""
        location = (
            self.folder / "lookups" / f"{source}-{self.sources.fingerprint([source])}"
        )
        table = KeyedTable(location, df.schema, [key])
        if not table.exists():
            table.replace(df)
        return table

    def _start(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent to handle replays."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).trigger(**trigger).foreachBatch(write_batch)
        )
        with _state_store_settings(self.spark):
            return writer.start(
                checkpointLocation=str(self.folder / "checkpoints" / name)
            )


class BatchLog:
    """An append-only table with one partition per micro-batch, overwritten on replay."""

    def __init__(self, location: Location, schema: StructType) -> None:
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        partition_dir = self.location / f"batch={batch_id}"
        df.select(*self.schema.names).write.parquet(partition_dir.path, "overwrite")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        paths = [self.location.path] if self.location.exists() else []
        df = self.location.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*self.schema.names)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a key would go to one
    task. A first pass salted by input partition ID spreads that work across the cluster.
    """
    salted_df = stream.withColumn("_lane", F.spark_partition_id())
    return salted_df.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(keys)


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults during query startup, when Spark copies the session config.

    Explicit session settings take precedence. State defaults to RocksDB, and since each state
    partition opens a database, local mode uses one partition per core instead of Spark's 200.
    """
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        query_settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        previous_settings = {
            name: spark.conf.get(name, None) for name in query_settings
        }
        try:
            _configure(spark, query_settings)
            yield
        finally:
            _configure(spark, previous_settings)


def _configure(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
