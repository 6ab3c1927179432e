"""Late delivery rates by product category and weight."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import all_not_null
from parcelpace.functions.measures import late_count, late_pct, mean_delay, row_count
from parcelpace.functions.numbers import percent, ratio

# Exclusive upper bound of each band in grams, in ascending order.
WEIGHT_BANDS = {"light": 1000.0, "medium": 5000.0, "heavy": None}


def product_sensitivity(
    fact: DataFrame, bands: Mapping[str, float | None] = WEIGHT_BANDS
) -> DataFrame:
    """Compute the late rate per category and weight band, and its ratio to the overall rate."""
    weight_g = F.col("product_weight_g")
    band = F.coalesce(
        *(
            F.when(
                weight_g.isNotNull() if upper_bound is None else weight_g < upper_bound,
                name,
            )
            for name, upper_bound in bands.items()
        )
    )
    keys = ("product_category_name", "weight_band")
    groups = (
        fact.withColumn("weight_band", band)
        .groupBy(*keys)
        .agg(
            row_count().alias("total_orders"),
            late_count().alias("late_orders"),
            late_pct().alias("late_rate_pct"),
            mean_delay().alias("avg_delay"),
        )
    )
    # An unpartitioned window is safe: the group count is bounded by categories times bands.
    global_window = Window.partitionBy()
    overall_late_pct = percent(
        F.sum("late_orders").over(global_window),
        F.sum("total_orders").over(global_window),
    )
    relative_risk = ratio("late_rate_pct", overall_late_pct).alias("relative_risk")
    return groups.select(*groups.columns[:-1], relative_risk, "avg_delay").filter(
        all_not_null(*keys)
    )
