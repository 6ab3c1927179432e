"""Numeric helpers for ratios, rounding and null/NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100``, or null if ``denominator`` is zero."""
    return ratio(numerator, denominator) * 100


def round_half_even(col: ColumnOrName, digits: int = 2) -> Column:
    """Round as NumPy does: scale in floating point, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on near-ties, which
    would move sellers across the risk threshold. Adding 0.0 normalizes negative zero.
    """
    scale = float(10**digits)
    return F.rint(as_column(col) * scale) / scale + 0.0


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return F.nanvl(col, F.lit(None).cast("double"))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column of counts, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))
