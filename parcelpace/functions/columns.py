"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_not_null(*cols: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return all_of(map(F.isnotnull, cols))


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false, so comparisons with null evaluate to false."""
    return F.coalesce(condition, F.lit(False))


def explode_variants(*variants: dict[str, Column]) -> Column:
    """Explode each row into one row per variant. All variants must define the same columns."""
    structs = [
        F.struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))
