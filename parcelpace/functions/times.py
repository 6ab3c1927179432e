"""Timestamp parsing, durations and calendar labels.

All timestamps are ``timestamp_ntz``. ``timestampdiff`` and ``date_format`` are avoided because they
convert these values through the session time zone, which shifts them around DST transitions.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName, as_column

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Spark's cast validates the date, but also accepts padding, short fields, time zones and year 0.
_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


class TimestampLayout(NamedTuple):
    """A timestamp regex and the replacement that converts its groups to the standard format."""

    pattern: str
    standard: str


_DAY = r"(\d{4}-\d\d-\d\d)"
_SLASHED_DAY = r"(\d\d)/(\d\d)/(\d{4})"
_CLOCK = r"(\d\d:\d\d:\d\d)"
TIMESTAMP_LAYOUTS = {
    "standard": TimestampLayout(f"{_DAY} {_CLOCK}", "$1 $2"),
    "iso": TimestampLayout(f"{_DAY}T{_CLOCK}", "$1 $2"),
    "month_first": TimestampLayout(f"{_SLASHED_DAY} {_CLOCK}", "$3-$1-$2 $4"),
    "day_first": TimestampLayout(f"{_SLASHED_DAY} {_CLOCK}", "$3-$2-$1 $4"),
    "date_only": TimestampLayout(_DAY, "$1 00:00:00"),
}


def parse_time_with_layout(column: str, layout: str) -> Column:
    """Parse strings in one of the ``TIMESTAMP_LAYOUTS``, as strictly as ``parse_time``."""
    pattern, replacement = TIMESTAMP_LAYOUTS[layout]
    normalized = F.regexp_replace(column, pattern, replacement)
    matches_layout = F.col(column).rlike(rf"\A(?!.*\b0000){pattern}\z")
    return F.when(matches_layout, normalized.try_cast("timestamp_ntz"))


def parse_time(column: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd HH:mm:ss``; invalid values become null."""
    return F.expr(_parse_time_sql(column))


def is_malformed_time(column: str) -> Column:
    """Flag unparseable timestamps. Nulls and empty strings count as missing, not malformed."""
    return F.expr(
        f"coalesce(`{column}`, '') <> '' AND {_parse_time_sql(column)} IS NULL"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional 24-hour days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed days, floored: minus one hour is -1, and 23:00 to 01:00 is 0."""
    return F.floor(days_between(start, end))


def calendar_date(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def period_start(time: ColumnOrName, period: str) -> Column:
    """Return the first day of the ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(calendar_date(time), period)


def month_label(time: ColumnOrName) -> Column:
    """Return the month label, e.g. ``2018-05``. Labels sort chronologically."""
    return calendar_date(time).cast("string").substr(1, 7)


def quarter_index(time: ColumnOrName) -> Column:
    """Return quarters since year 0, so consecutive quarters differ by one even across years."""
    return F.year(time) * 4 + F.quarter(time) - 1


def quarter_label(time: ColumnOrName) -> Column:
    """Return the quarter label used in reports, e.g. ``2018Q2``."""
    return F.concat(
        F.year(time).cast("string"), F.lit("Q"), F.quarter(time).cast("string")
    )


def dashboard_quarter_label(time: ColumnOrName) -> Column:
    """Return the dashboard quarter label, e.g. ``Q2-2018``. Labels do not sort chronologically."""
    return F.concat(
        F.lit("Q"),
        F.quarter(time).cast("string"),
        F.lit("-"),
        F.year(time).cast("string"),
    )


def quarter_start(dashboard_label: str) -> date:
    """Return the first day of the quarter for a label such as ``Q2-2018``."""
    quarter, year = dashboard_label.removeprefix("Q").split("-")
    return date(int(year), 3 * int(quarter) - 2, 1)


def _parse_time_sql(column: str) -> str:
    return f"if(`{column}` RLIKE r'{_TIME_PATTERN}', try_cast(`{column}` AS TIMESTAMP_NTZ), NULL)"
