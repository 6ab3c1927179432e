"""Lenient and strict parsing of timestamp string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.errors import MalformedTimeError
from parcelpace.functions.columns import ColumnOrName, any_of
from parcelpace.functions.times import TIME_FORMAT, is_malformed_time, parse_time


def coerce_times(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the columns as timestamps, converting malformed values to null."""
    return rows.withColumns({name: parse_time(name) for name in columns})


def validate_timestamps(rows: DataFrame, columns: Sequence[str]) -> None:
    """Eagerly check for malformed timestamps, raising an error that names a column and value."""
    raise_on_malformed_timestamps(find_malformed_timestamps(rows, columns))


def has_malformed_timestamp(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns has a malformed timestamp."""
    return any_of(is_malformed_time(name) for name in columns)


def get_rejected_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return unparsed rows with malformed timestamps, listing those columns in ``bad_columns``."""
    bad_columns = F.concat_ws(
        ",", *(F.when(is_malformed_time(name), name) for name in columns)
    )
    return rows.filter(has_malformed_timestamp(columns)).withColumn(
        "bad_columns", bad_columns
    )


def accepted_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter out rows with malformed timestamps and parse the columns of the remaining rows."""
    valid_df = rows.filter(~has_malformed_timestamp(columns))
    return valid_df.withColumns(
        {name: F.col(name).try_cast("timestamp_ntz") for name in columns}
    )


def find_malformed_timestamps(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per malformed value, with ``id_cols``, ``column_name`` and ``raw_value``."""
    long_df = rows.unpivot(list(id_cols), list(columns), "column_name", "raw_value")
    return long_df.filter(is_malformed_time("raw_value"))


def raise_on_malformed_timestamps(malformed_df: DataFrame) -> None:
    """Raise an error naming a column and value if ``find_malformed_timestamps`` returned rows."""
    malformed_row = malformed_df.first()
    if malformed_row is not None:
        raise MalformedTimeError(
            f"Column {malformed_row.column_name} holds {malformed_row.raw_value!r}, "
            f"which is not a real time in the form {TIME_FORMAT}"
        )
