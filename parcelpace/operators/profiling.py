"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.numbers import nan_to_null, percent, sum_or_zero
from parcelpace.operators.grouping import summarize_each

MOSTLY_MISSING_PCT = 80


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def null_profile(
    df: DataFrame, mostly_missing_pct: float = MOSTLY_MISSING_PCT
) -> DataFrame:
    """Compute the count and percentage of missing values in a single pass, one row per column."""
    counts_df = summarize_each(
        replace_nan_with_null(df), [_null_counts(name) for name in df.columns]
    )
    return counts_df.withColumns(
        {
            "null_pct": percent("null_count", "row_count"),
            "mostly_missing": F.col("null_count") * 100
            > F.col("row_count") * mostly_missing_pct,
        }
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with row, null and exact distinct counts and total text length."""

    def build_aggs(name: str, dtype: str) -> dict[str, Column]:
        text_length = sum_or_zero(F.length(name)) if dtype == "string" else F.lit(None)
        return _null_counts(name) | {
            "distinct_count": F.count_distinct(name),
            "text_length": text_length.cast("bigint"),
        }

    return summarize_each(df, [build_aggs(name, dtype) for name, dtype in df.dtypes])


def _null_counts(name: str) -> dict[str, Column]:
    total = F.count(F.lit(1))
    return {
        "column_name": F.lit(name),
        "row_count": total,
        "null_count": total - F.count(name),
    }
