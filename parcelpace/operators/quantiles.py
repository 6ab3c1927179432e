"""Exact quantiles from histograms.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead counts rows per value, with partial aggregation before the shuffle, and derives quantiles
from the cumulative frequency. Quantiles interpolate linearly between adjacent values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from parcelpace.functions.columns import ColumnOrName, as_column, all_not_null
from parcelpace.operators.ranking import with_running_totals


class TrimResult(NamedTuple):
    """The rows retained after trimming, and the cutoff (``None`` if there were no values)."""

    rows: DataFrame
    cutoff: float | None


def histogram(
    rows: DataFrame,
    value: ColumnOrName,
    keys: Sequence[str] = (),
    weight: str | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key and ``value`` with its ``frequency`` and any extra aggregates.

    Each row counts ``weight`` times, or once if unweighted. Null values have a frequency of 0, so
    they do not affect quantiles, but their rows still feed the aggregates and keep their group in
    the output.
    """
    frequency = F.sum(
        F.when(all_not_null(value), F.col(weight) if weight else 1).otherwise(0)
    )
    return rows.groupBy(*keys, as_column(value).alias("value")).agg(
        frequency.alias("frequency"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def with_cumulative_frequency(
    hist_df: DataFrame, keys: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Add the cumulative frequency ``at_or_below`` and group total ``population`` to a histogram.

    Set ``bounded`` for low-cardinality values, such as whole days or scores.
    """
    totals_df = with_running_totals(
        hist_df, ["value"], {"at_or_below": F.col("frequency")}, keys, bounded
    )
    return totals_df.withColumnRenamed("at_or_below_total", "population")


def quantile(q: float, over: WindowSpec | None = None) -> Column:
    """Return the ``q`` quantile as an aggregate or window function over a cumulative histogram."""
    if not 0 <= q <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {q}")

    def agg_min(values: Column) -> Column:
        return F.min(values) if over is None else F.min(values).over(over)

    def value_at(index: Column) -> Column:
        return agg_min(
            F.when(F.col("at_or_below") > index, F.col("value").cast("double"))
        )

    position = (F.col("population") - 1) * float(q)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = agg_min(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def frequency_where(condition: Column) -> Column:
    """Return an aggregate that sums the frequencies of histogram values matching ``condition``."""
    return F.sum(F.when(condition, F.col("frequency")).otherwise(0))


def histogram_mean() -> Column:
    """Return an aggregate for the frequency-weighted mean of a histogram."""
    return F.try_divide(F.sum(F.col("value") * F.col("frequency")), F.sum("frequency"))


def exact_quantiles(
    rows: DataFrame,
    value: ColumnOrName,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    weight: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Compute the named quantiles of the non-null values, per key or as one global row."""
    hist_df = with_cumulative_frequency(
        histogram(rows, value, keys, weight), keys, bounded
    )
    return hist_df.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )


def trim_upper_quantile(
    rows: DataFrame, column: str, q: float, bounded: bool = False
) -> TrimResult:
    """Keep rows whose value is non-null and at most the column's ``q`` quantile."""
    cutoff = (
        exact_quantiles(rows, column, {"cutoff": q}, bounded=bounded).first().cutoff
    )
    return trim_above(rows, column, cutoff)


def trim_above(rows: DataFrame, column: str, cutoff: float | None) -> TrimResult:
    """Keep rows whose value is at most a precomputed cutoff."""
    # Parquet predicate pushdown requires the bound to match the column's type.
    is_integral = cutoff is not None and isinstance(
        rows.schema[column].dataType, IntegralType
    )
    upper_bound = math.floor(cutoff) if is_integral else cutoff
    return TrimResult(rows.filter(F.col(column) <= F.lit(upper_bound)), cutoff)
