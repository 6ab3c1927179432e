"""Shared test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelpace.session import create_small_dataframe
from parcelpace.sources.schemas import FACT, SOURCE_SCHEMAS

Record = Mapping[str, Any]

# Force large-table query plans on small inputs: no partition coalescing, no automatic broadcasts.
LARGE_TABLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_: Any) -> None:
    """Raise Stopped. Patch this over a job step to inject a failure there."""
    raise Stopped


def fail_after_write(write_fn: Callable[..., Any]) -> Callable[..., None]:
    """Wrap a write function so that it raises Stopped right after the write succeeds."""
    return lambda *args, **kwargs: stop(write_fn(*args, **kwargs))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def make_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType
) -> DataFrame:
    """Create a DataFrame from records, filling omitted columns with null."""
    return create_small_dataframe(
        spark, ([r.get(name) for name in schema.names] for r in records), schema
    )


def make_fact_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Create fact rows. By default, each has a unique order ID and is late if its delay is positive."""
    rows = (
        {
            "order_id": f"order-{index}",
            "order_item_id": 1,
            "is_late": (record.get("delivery_delay") or 0) > 0,
            **record,
        }
        for index, record in enumerate(records)
    )
    return make_df(spark, rows, FACT)


def write_parquet(path: Path, table: str, records: Iterable[Record]) -> None:
    """Write records to a single Parquet file using the source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SOURCE_SCHEMAS[table])
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_sources(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    for table in SOURCE_SCHEMAS:
        write_parquet(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def as_loaded(value: Any) -> Any:
    """Return the value after a CSV round trip, where empty strings and NaN become null."""
    return (
        None
        if value == "" or (isinstance(value, float) and math.isnan(value))
        else value
    )


def write_csv_export(folder: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write one CSV file per source table, mimicking an export from a non-Spark tool."""
    folder.mkdir()
    for table, records in tables.items():
        with (folder / f"{table}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, sorted(SOURCE_SCHEMAS[table].names))
            writer.writeheader()
            writer.writerows(
                {name: as_loaded(v) for name, v in r.items()} for r in records
            )
    return str(folder)


def read_csv_rows(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows from a directory of CSV files using Python's csv module."""
    header, rows = [], []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *file_rows = csv.reader(file)
        rows += file_rows
    return header, rows


def connect_duckdb(source_dir: str) -> Any:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, connection: Any, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert actual_df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
        for name, dtype, *_ in sql_schema
    ]
    assert_same_rows(actual_df, connection.execute(sql).fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence[Any]],
    expected: DataFrame | Iterable[Sequence[Any]],
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, it includes the final adaptive plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its Parquet scans. The plan must not be adaptive."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in str(leaf)
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or scalar Python UDFs."""
    plan = get_physical_plan(df)
    violations = [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
    assert not violations, f"The plan has {violations}"


def _collect_sorted_rows(
    rows: DataFrame | Iterable[Sequence[Any]],
) -> list[tuple[Any, ...]]:
    def sort_key(row: tuple[Any, ...]) -> list[tuple[bool, Any]]:
        return [
            (v is not None, round(v, 4) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, (int, float)):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
