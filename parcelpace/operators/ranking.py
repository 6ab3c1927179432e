"""Running totals, ranking, top-k selection and Pareto curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName
from parcelpace.operators.grouping import summarize
from parcelpace.operators.joins import join_null_safe
from parcelpace.sources.scratch import materialize

BLOCK_COL = "_block"


def partition_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows into similarly sized blocks, numbered in order in ``BLOCK_COL``.

    Spark resamples the range boundaries on every evaluation, so use the result only once or
    materialize it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        BLOCK_COL, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    Totals are partitioned by ``keys``, and ``order_by`` must have no ties. Rows are summed in
    range-partitioned blocks, each offset by the preceding blocks, so no task has to process a whole
    group. Set ``bounded`` when group size does not grow with the data, such as one row per state or
    per day count, to use a cheaper plain window instead.
    """
    if bounded:
        group_window = Window.partitionBy(*keys)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
            | {
                f"{name}_total": F.sum(expr).over(group_window)
                for name, expr in measures.items()
            }
        )

    blocks_df = materialize(partition_by_range(df, [*keys, *order_by]), "blocks")
    if len(blocks_df.inputFiles()) <= 1:
        # All rows fit in a single block, so no offsets are needed.
        return with_running_totals(
            blocks_df, order_by, measures, [*keys, BLOCK_COL], bounded=True
        ).drop(BLOCK_COL)
    block_sums_df = blocks_df.groupBy(*keys, BLOCK_COL).agg(
        *(F.sum(expr).alias(f"_{name}_in_block") for name, expr in measures.items())
    )
    block_sum_cols = {name: F.col(f"_{name}_in_block") for name in measures}
    prefix_sums_df = with_running_totals(
        block_sums_df, [BLOCK_COL], block_sum_cols, keys, bounded=True
    )
    running_window = (
        Window.partitionBy(*keys, BLOCK_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_null_safe(blocks_df, prefix_sums_df, [*keys, BLOCK_COL]).select(
        *df.columns,
        *(
            (
                F.col(name) - block_sum_cols[name] + F.sum(expr).over(running_window)
            ).alias(name)
            for name, expr in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, bounded: bool = False
) -> DataFrame:
    """Add a global, 1-based row number. See ``with_running_totals`` for ``bounded``."""
    return with_running_totals(df, order_by, {name: F.lit(1)}, bounded=bounded).drop(
        f"{name}_total"
    )


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows with their rank. Each task keeps ``k``, avoiding a full sort."""
    return with_row_number(df.orderBy(*order_by).limit(k), order_by, name, bounded=True)


def top_values(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return a column's ``k`` most frequent non-null values, breaking ties by ascending value."""
    counts_df = summarize(df, [key], row_count=F.count(F.lit(1)))
    return top_k(counts_df, [F.desc("row_count"), key], k, "frequency_rank")


def keep_top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """Keep rows whose key is among the ``k`` most frequent. Only those keys are broadcast."""
    return df.join(F.broadcast(top_values(df, key, k).select(key)), key, "left_semi")


def pareto_curve(
    df: DataFrame, key: str, value_col: str, target_pct: float, bounded: bool = False
) -> DataFrame:
    """Accumulate ``value_col`` over the keys in descending value order, with ties by ascending key.

    Adds ``rank``, ``cumulative``, ``cumulative_pct``, ``rank_pct`` and ``in_focus``, which flags
    the smallest set of top-ranked keys that reaches ``target_pct`` of the total.
    """
    measures = {"rank": F.lit(1), "cumulative": F.col(value_col)}
    curve_df = with_running_totals(
        df, [F.desc(value_col), key], measures, bounded=bounded
    )
    prev_cumulative = F.col("cumulative") - F.col(value_col)
    return curve_df.select(
        *df.columns,
        "rank",
        "cumulative",
        (F.try_divide("cumulative", "cumulative_total") * 100).alias("cumulative_pct"),
        (F.col("rank") / F.col("rank_total") * 100).alias("rank_pct"),
        (prev_cumulative * 100 < F.col("cumulative_total") * target_pct).alias(
            "in_focus"
        ),
    )
