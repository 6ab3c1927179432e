"""Schema-enforcing readers for Parquet and CSV with headers, and the write options jobs use."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from parcelpace.errors import TableError
from parcelpace.functions.columns import all_of
from parcelpace.functions.times import TIME_FORMAT
from parcelpace.sources.location import Location

PARQUET, CSV = FORMATS = ("parquet", "csv")

# Standard CSV: a quote is escaped by doubling it, and there is no other escape character.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
WRITE_OPTIONS = {
    PARQUET: {},
    CSV: {
        **_CSV_DIALECT,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": TIME_FORMAT,
    },
}
LARGE_TABLE_OPTIONS = {
    # Item-level tables consist mostly of IDs, which the default Snappy codec cannot compress.
    PARQUET: {"compression": "zstd"},
    # Multiline CSV files are not splittable, so cap the rows per file to keep reads parallel.
    CSV: {"maxRecordsPerFile": 50_000},
}
# Match a line on which every quoted field is closed.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+)?+'
_CSV_RECORD_PATTERN = rf"\A\ufeff?+{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"


class _CsvLayout(NamedTuple):
    """Properties that CSV files must share to be read in a single scan."""

    header: tuple[str, ...]
    line_end: str
    spans_lines: bool


def read_table(
    location: Location,
    schema: StructType,
    file_format: str,
    other_columns: bool = False,
    from_one_write: bool = False,
) -> DataFrame:
    """Read a file or directory, matching columns by name and casting them to the schema's types.

    Args:
        other_columns: Append columns that are not in the schema. From CSV they are read as strings.
        from_one_write: Assume all files share a layout, so only one header is inspected.
    """
    if not location.exists():
        raise TableError(f"There is no table at {location}")
    if file_format == PARQUET:
        df = _read_parquet(location, schema)
    else:
        df = _read_csv(location, schema, from_one_write)
    return df if other_columns else df.selectExpr(*map(_quote_identifier, schema.names))


def display_name(column: str) -> str:
    """Format a column name for dashboards: ``late_rate_pct`` becomes ``Late Rate Pct``."""
    return " ".join(word.capitalize() for word in column.split("_"))


def _read_parquet(location: Location, schema: StructType) -> DataFrame:
    df = location.spark.read.parquet(location.path)
    _require_columns(location, df.columns, schema)
    cast_exprs = (
        f"CAST({_quote_identifier(field.name)} AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    extra_cols = (
        _quote_identifier(name) for name in df.columns if name not in schema.names
    )
    return df.selectExpr(*cast_exprs, *extra_cols)


def _read_csv(
    location: Location, schema: StructType, from_one_write: bool
) -> DataFrame:
    """Read CSV files grouped by layout, since Spark matches CSV columns by position.

    A file is split across tasks unless it contains multiline records. Output written by our own
    jobs already has at least one file per task.
    """
    first_file = next((file for file in location.data_files() if file.size), None)
    if first_file is None:
        raise TableError(f"There is no CSV file with a header at {location}")
    file_metadata = (
        [] if from_one_write else sorted(_inspect_csv_files(location, schema).collect())
    )
    if not file_metadata:
        header = Location(location.spark, first_file.path).first_line()
        return _scan_csv(
            [location], _parse_csv_layout(header, spans_lines=True), schema
        )
    files_by_layout = defaultdict(list)
    for path, header, spans_lines in file_metadata:
        file = Location(location.spark, unquote(path))
        layout = _parse_csv_layout(header or file.first_line(), spans_lines)
        _require_columns(file, layout.header, schema)
        files_by_layout[layout].append(file)
    scans = (
        _scan_csv(files, layout, schema) for layout, files in files_by_layout.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def _inspect_csv_files(location: Location, schema: StructType) -> DataFrame:
    """Return each file's path, header and multiline flag, computed in one parallel pass.

    Only lines containing all required column names are shuffled. The header is null if a file does
    not begin with such a line.
    """
    line = F.col("value")
    is_first_split = F.col("_metadata.file_block_start") == 0
    lines_df = location.spark.read.text(
        location.path, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.when(all_of(map(line.contains, schema.names)), line).alias("header"),
        F.when(is_first_split, F.monotonically_increasing_id()).alias("place"),
        (line.contains('"') & ~line.rlike(_CSV_RECORD_PATTERN)).alias("runs_on"),
    )
    return (
        lines_df.groupBy("path", "header")
        .agg(F.min("place").alias("place"), F.bool_or("runs_on").alias("runs_on"))
        .groupBy("path")
        .agg(F.min_by("header", "place"), F.bool_or("runs_on"))
    )


def _parse_csv_layout(header: str, spans_lines: bool) -> _CsvLayout:
    line = header.removeprefix("\N{BYTE ORDER MARK}")
    line_end = "\r\n" if line.endswith("\r") else "\n"
    return _CsvLayout(tuple(next(csv.reader([line]))), line_end, spans_lines)


def _scan_csv(
    files: Sequence[Location], layout: _CsvLayout, schema: StructType
) -> DataFrame:
    _require_columns(files[0], layout.header, schema)
    column_names = [
        name if name and name not in layout.header[:position] else f"column_{position}"
        for position, name in enumerate(layout.header)
    ]
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    reader = files[0].spark.read.options(**_CSV_DIALECT, multiLine=layout.spans_lines)
    raw_df = reader.csv(
        [file.path for file in files], string_schema, lineSep=layout.line_end
    )
    extra_cols = (
        _quote_identifier(name) for name in column_names if name not in schema.names
    )
    return raw_df.selectExpr(*map(_build_cast_sql, schema), *extra_cols)


def _build_cast_sql(field: StructField) -> str:
    """Build SQL that casts a string column to the field's type and raises on invalid values."""
    quoted_col = _quote_identifier(field.name)
    if isinstance(field.dataType, StringType):
        return quoted_col
    target_type = field.dataType.simpleString()
    candidate_exprs = [quoted_col]
    if isinstance(field.dataType, IntegralType):
        # Tools without nullable integers write a score of 4 as 4.0.
        candidate_exprs.append(rf"regexp_replace({quoted_col}, r'\.0*\z', '')")
    casts_sql = ", ".join(
        f"try_cast({expr} AS {target_type})" for expr in candidate_exprs
    )
    error_sql = f"raise_error('Column {field.name} holds a value that is not {target_type}: ' || {quoted_col})"
    return f"if({quoted_col} IS NULL, NULL, coalesce({casts_sql}, {error_sql})) AS {quoted_col}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _require_columns(
    location: Location, actual_cols: Sequence[str], schema: StructType
) -> None:
    missing_cols = [name for name in schema.names if name not in actual_cols]
    if missing_cols:
        raise TableError(
            f"{location} lacks the required columns: {', '.join(missing_cols)}"
        )
