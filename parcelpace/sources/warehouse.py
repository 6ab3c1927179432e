"""The warehouse directory where jobs write tables and read those of upstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from parcelpace import __version__
from parcelpace.errors import TableError
from parcelpace.sources.formats import (
    FORMATS,
    LARGE_TABLE_OPTIONS,
    PARQUET,
    WRITE_OPTIONS,
    display_name,
    read_table,
)
from parcelpace.sources.location import Location, fingerprint

log = logging.getLogger(__name__)

Metrics = dict[str, Any]


class Warehouse:
    """Named tables in one directory and format, each stored as ``<name>.<format>/part-*``."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = PARQUET
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self.file_format = file_format

    def in_format(self, file_format: str) -> Warehouse:
        """Return a warehouse for the same directory with a different file format."""
        return Warehouse(self.spark, self.folder.path, file_format)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.{self.file_format}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        large: bool = False,
    ) -> DataFrame:
        """Overwrite the named table and return a DataFrame backed by the written files.

        ``large`` applies the write options for large tables with one row per item.
        """
        location = self.location(name)
        require_safe_to_overwrite(location)
        writer = (
            writer_with_success_marker(rows)
            .mode("overwrite")
            .options(**WRITE_OPTIONS[self.file_format])
        )
        if large:
            writer = writer.options(**LARGE_TABLE_OPTIONS[self.file_format])
        writer.save(location.path, format=self.file_format, partitionBy=partition_by)
        if partition_by and not any(location.data_files()):
            # An empty partitioned write has no data files; write unpartitioned to keep the schema.
            return self.write(name, rows.limit(0))
        return self.scan(name, rows.schema)

    def read(
        self, name: str, schema: StructType, other_columns: bool = False
    ) -> DataFrame:
        """Read a table from a directory or a single file, rejecting incomplete writes."""
        location = self.location(name)
        if location.exists() and not location.is_file() and not is_finished(location):
            raise TableError(
                f"{location} is unfinished; run the job that writes it again"
            )
        return read_table(
            location, schema, self.file_format, other_columns, from_one_write=True
        )

    def scan(self, name: str, schema: StructType) -> DataFrame:
        """Read a table known to be complete. For Parquet, this does not trigger a Spark job."""
        if self.file_format == PARQUET:
            df = self.spark.read.schema(schema).parquet(self.location(name).path)
            return df.drop(*(set(df.columns) - set(schema.names)))
        return self.read(name, schema)

    def write_for_display(self, name: str, rows: DataFrame) -> DataFrame:
        """Like ``write``, but with display headers such as ``Late Rate Pct`` in the files."""
        return self.write(name, rows.toDF(*map(display_name, rows.columns))).toDF(
            *rows.columns
        )

    def read_from_display(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with display headers and restore the schema's column names."""
        display_schema = StructType(
            [StructField(display_name(f.name), f.dataType) for f in schema]
        )
        return self.read(name, display_schema).toDF(*schema.names)

    def fingerprint(self, tables: Sequence[str]) -> str:
        """Return a digest that changes whenever one of the tables is rewritten."""
        return fingerprint(map(self.location, tables))

    def run_once(
        self, tables: Sequence[str], inputs: str, stage: Callable[[], Metrics]
    ) -> Metrics:
        """Run a stage that writes ``tables``, unless it has already completed for these inputs.

        A manifest, written last, records the stage's metrics and its input and output
        fingerprints. The stage reruns if it was interrupted, if ``inputs`` or the library version
        has changed, or if one of its tables has since been overwritten or corrupted.
        """
        inputs = f"{inputs}, read by version {__version__}"
        locations = [self.location(name) for name in tables]
        manifest_file = locations[0] / "_receipt.json"
        manifest = manifest_file.read_json()
        if (
            manifest is not None
            and manifest["inputs"] == inputs
            and all(map(is_finished, locations))
            and manifest["outputs"] == self.fingerprint(tables)
        ):
            log.info("Up to date: %s", ", ".join(tables))
            return manifest["figures"]
        metrics = stage()
        manifest_file.write_json(
            {"inputs": inputs, "outputs": self.fingerprint(tables), "figures": metrics}
        )
        return metrics


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that emits ``_SUCCESS`` for ``is_finished``, overriding cluster defaults."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_finished(location: Location) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return (location / "_SUCCESS").exists()


def require_safe_to_overwrite(location: Location) -> None:
    """Raise ``TableError`` if the location contains anything other than Spark output."""
    unexpected = [
        n
        for n in location.names()
        if not (n.startswith(("part-", "_", ".")) or "=" in n)
    ]
    if unexpected:
        raise TableError(
            f"Refusing to replace {location}: no job wrote {unexpected[0]}"
        )
