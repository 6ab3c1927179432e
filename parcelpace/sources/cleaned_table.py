"""Access to a warehouse's cleaned fact table, regardless of which job last wrote or updated it."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.errors import TableError
from parcelpace.sources.formats import FORMATS, PARQUET
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.schemas import FACT, ITEM_KEY, PURCHASED
from parcelpace.sources.scratch import scratch_folder
from parcelpace.sources.warehouse import Warehouse, is_finished

FACT_TABLE = "delivery_fact"
_YEAR_COL = "purchase_year"
_SUPERSEDED_MARKER = "_superseded.json"


class CleanedTable:
    """The cleaned fact table, backed by either a batch table or an incremental table.

    The cleaning job writes the batch table. The order updates job maintains the incremental table,
    ``updated``, and writes a marker file to the batch table's directory. Rerunning the cleaning job
    overwrites that directory, so the marker alone determines which table is current.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.updated = KeyedTable(warehouse.folder / "fact", FACT, ITEM_KEY)

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table. Parquet output is partitioned by year and sorted by purchase time."""
        if self._warehouse.file_format != PARQUET:
            return self._warehouse.write(FACT_TABLE, rows, large=True)
        sorted_df = rows.withColumn(_YEAR_COL, F.year(PURCHASED)).sortWithinPartitions(
            _YEAR_COL, PURCHASED
        )
        return self._warehouse.write(
            FACT_TABLE, sorted_df, partition_by=_YEAR_COL, large=True
        ).drop(_YEAR_COL)

    def read(
        self,
        schema: StructType,
        other_columns: bool = False,
        years: Collection[int] = (),
    ) -> DataFrame:
        """Read the current table, optionally filtered to the given purchase ``years``."""
        if not self.follows_updates():
            df = self._warehouse.read(FACT_TABLE, schema, other_columns=True)
        elif missing_cols := [name for name in schema.names if name not in FACT.names]:
            raise TableError(
                f"The updated table is the standard one and has no {missing_cols[0]}"
            )
        else:
            df = self.updated.read()
        if years:
            year = F.col(_YEAR_COL) if _YEAR_COL in df.columns else F.year(PURCHASED)
            df = df.filter(year.isin(list(years)))
        return df.drop(_YEAR_COL) if other_columns else df.select(*schema.names)

    @contextmanager
    def for_many_readers(self) -> Iterator[Warehouse]:
        """Yield a warehouse, valid within the block, whose fact table needs no merge on read.

        Any change sets are merged once into a scratch copy, so readers do not repeat the work.
        """
        if not (self.follows_updates() and self.updated.has_change_sets()):
            yield self._warehouse
            return
        with scratch_folder(self._warehouse.spark, "current") as scratch_dir:
            scratch_warehouse = Warehouse(scratch_dir.spark, scratch_dir.path)
            scratch_warehouse.write(FACT_TABLE, self.updated.read(), large=True)
            yield scratch_warehouse

    def follows_updates(self) -> bool:
        """Return whether the incremental table is the current one."""
        batch_location = self._warehouse.location(FACT_TABLE)
        is_batch_current = (
            is_finished(batch_location)
            and not (batch_location / _SUPERSEDED_MARKER).exists()
        )
        return not is_batch_current and self.updated.exists()

    def follow_updates(self) -> None:
        """Mark the batch table as superseded by the incremental table."""
        for file_format in FORMATS:
            batch_location = self._warehouse.in_format(file_format).location(FACT_TABLE)
            if is_finished(batch_location):
                (batch_location / _SUPERSEDED_MARKER).write_json(
                    {"by": str(self.updated.location)}
                )

    def version(self) -> str:
        """Return a version identifier that changes whenever the current data may have changed."""
        if self.follows_updates():
            return self.updated.version()
        return self._warehouse.fingerprint([FACT_TABLE])
