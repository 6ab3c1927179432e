"""Grouped aggregations and deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName, as_column, all_not_null

GroupKeys = Sequence[str] | Mapping[str, ColumnOrName]


def summarize(
    rows: DataFrame, keys: GroupKeys = (), /, **measures: Column
) -> DataFrame:
    """Compute named aggregates per key, or globally without keys. Rows with a null key are dropped.

    ``keys`` is a list of column names or a mapping from derived key names to expressions.
    """
    if isinstance(keys, Mapping):
        rows = rows.withColumns({name: as_column(key) for name, key in keys.items()})
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return rows.filter(all_not_null(*keys)).groupBy(*keys).agg(*aggregates)


def summarize_each(
    rows: DataFrame, summaries: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per set of global aggregates in a single pass, even for empty input."""
    structs = [
        F.struct(*(m.alias(name) for name, m in summary.items()))
        for summary in summaries
    ]
    return rows.agg(F.array(*structs).alias("_summaries")).select(
        F.inline("_summaries")
    )


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **measures: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any group-level ``measures``.

    Nulls in ``order_by`` sort lowest, and null keys are grouped like any other value. Map-side
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    grouped_df = rows.groupBy(*keys).agg(
        latest, *(m.alias(name) for name, m in measures.items())
    )
    return grouped_df.select(
        *(name if name in keys else f"_latest.{name}" for name in rows.columns),
        *measures,
    )


def attach_scalar_columns(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Append the columns of the single-row DataFrames ``others`` to every row of ``df``.

    Each is evaluated once as a scalar subquery, which fails if it returns more than one row.
    """
    subqueries = {
        f"_row_{i}": other.select(F.struct("*")).scalar()
        for i, other in enumerate(others)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, prepending each row's source table name as ``label_col``."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
