"""Access to the marketplace's raw exports."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelpace.errors import TableError
from parcelpace.session import run_concurrently
from parcelpace.sources.formats import CSV, FORMATS, PARQUET, read_table
from parcelpace.sources.location import Location, fingerprint
from parcelpace.sources.schemas import SOURCE_SCHEMAS
from parcelpace.sources.scratch import materialize


class Sources:
    """A directory of raw tables, each a file or directory named ``<table>.parquet`` or ``<table>.csv``.

    ``sources["order_items"]`` returns the table's declared columns. Parquet takes precedence if a
    table exists in both formats. ``file_names`` overrides the default file name per table. With
    ``other_columns``, undeclared columns such as a price are passed through to the merged and
    cleaned tables; their names must then be unique across tables.

    Query plans scan a table several times, so each CSV source is parsed once into a scratch table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        other_columns: bool = False,
    ) -> None:
        self.spark = spark
        self._folder = Location(spark, str(folder))
        self._file_names = dict(file_names or {})
        self._other_columns = other_columns
        self._opened: dict[str, DataFrame] = {}
        self._typed: dict[str, DataFrame] = {}
        self._locks = {table: threading.Lock() for table in SOURCE_SCHEMAS}
        unknown_tables = sorted(self._file_names.keys() - SOURCE_SCHEMAS.keys())
        if unknown_tables:
            raise TableError(f"Unknown source tables: {', '.join(unknown_tables)}")

    @classmethod
    def of(cls, spark: SparkSession, source_dir: SourceDir) -> Sources:
        """Create ``Sources`` from a directory path, or return an existing instance unchanged."""
        return source_dir if isinstance(source_dir, Sources) else cls(spark, source_dir)

    def __getitem__(self, table: str) -> DataFrame:
        with self._locks[table]:
            if table not in self._typed:
                df = self._open(table)
                is_csv = infer_file_format(self.location(table)) == CSV
                self._typed[table] = materialize(df, table) if is_csv else df
        return self._typed[table]

    def location(self, table: str) -> Location:
        """Resolve the table's location, raising ``TableError`` if it is missing."""
        if table in self._file_names:
            candidate_names = [self._file_names[table]]
        else:
            candidate_names = [f"{table}.{file_format}" for file_format in FORMATS]
        for name in candidate_names:
            location = self._folder / name
            if location.exists():
                return location
        raise TableError(
            f"Source {table} is missing: no {' or '.join(candidate_names)} in {self._folder}"
        )

    def require(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Load the tables, or raise a single error listing all missing tables and columns."""
        names = list(self.for_one_pass(tables))
        dfs = run_concurrently(
            self.spark, (partial(self.__getitem__, name) for name in names)
        )
        return dict(zip(names, dfs))

    def for_one_pass(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Load the tables like ``require``, but without materializing CSV sources."""
        tables = list(tables)
        errors = run_concurrently(
            self.spark, (partial(self._problem_with, table) for table in tables)
        )
        if any(errors):
            raise TableError("; ".join(filter(None, errors)))
        return {table: self._open(table) for table in tables}

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Return a digest that changes whenever any of the tables' data files change."""
        return fingerprint(self.location(table) for table in tables)

    def _open(self, table: str) -> DataFrame:
        if table not in self._opened:
            location = self.location(table)
            self._opened[table] = read_table(
                location,
                SOURCE_SCHEMAS[table],
                infer_file_format(location),
                self._other_columns,
            )
        return self._opened[table]

    def _problem_with(self, table: str) -> str | None:
        try:
            self._open(table)
        except TableError as error:
            return str(error)
        return None


SourceDir = str | Sources


def infer_file_format(location: Location) -> str:
    """Return CSV for names like ``orders.csv`` or ``orders.csv.gz``, otherwise Parquet."""
    extensions = location.path.rsplit("/", 1)[-1].lower().split(".")[1:]
    return CSV if CSV in extensions else PARQUET
