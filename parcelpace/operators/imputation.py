"""Null imputation for numeric columns using exact medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import all_not_null
from parcelpace.operators.quantiles import exact_quantiles
from parcelpace.sources.scratch import materialize


def medians(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute each column's median in a single pass, per non-null key or as one global row."""
    id_cols = [*keys, weight] if weight else list(keys)
    long_df = df.filter(all_not_null(*keys)).unpivot(
        id_cols, list(columns), "_column", "_value"
    )
    medians_df = exact_quantiles(
        long_df, "_value", {"median": 0.5}, [*keys, "_column"], weight
    )
    return medians_df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_column") == name, F.col("median"))).alias(name)
            for name in columns
        )
    )


def compute_global_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float | None]:
    """Return each column's global median, or ``None`` if it has no non-null values."""
    return medians(df, columns, weight=weight).first().asDict()


def fill_nulls(df: DataFrame, defaults: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in each column with its default. A ``None`` default leaves the nulls in place."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast("double"))
            for name, value in defaults.items()
        }
    )


def fill_with_median(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Fill nulls in each column with its global median."""
    return fill_nulls(df, compute_global_medians(df, columns, weight))


def compute_group_medians(
    df: DataFrame, key: str, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute and materialize the medians per non-null key.

    Materializing gives Spark size statistics, so it can broadcast a small result when joining it
    back. This avoids shuffling the input, which may be heavily skewed towards one group.
    """
    return materialize(medians(df, columns, [key], weight), "medians")


def fill_by_group(df: DataFrame, key: str, defaults_df: DataFrame) -> DataFrame:
    """Fill nulls from the same-named columns of ``defaults_df``, which has one row per key."""
    fill_cols = {name: f"_fill_{name}" for name in defaults_df.columns if name != key}
    return (
        df.join(defaults_df.withColumnsRenamed(fill_cols), key, "left")
        .withColumns(
            {name: F.coalesce(name, fill_col) for name, fill_col in fill_cols.items()}
        )
        .select(*df.columns)
    )


def fill_with_group_median(
    df: DataFrame, key: str, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Fill nulls with the group median. Rows with a null key and all-null groups are not filled."""
    return fill_by_group(df, key, compute_group_medians(df, key, columns, weight))
