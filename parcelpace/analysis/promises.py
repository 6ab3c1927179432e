"""Delivery ETA accuracy and the buffers needed to meet a target late rate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.analysis.regions import REGION_BUFFERS, regional_buffer
from parcelpace.functions.columns import explode_variants, all_not_null
from parcelpace.functions.distributions import Z_95
from parcelpace.functions.geo import shipping_route
from parcelpace.functions.measures import row_count
from parcelpace.functions.numbers import percent, ratio
from parcelpace.functions.times import days_between, month_label
from parcelpace.operators.grouping import summarize
from parcelpace.operators.quantiles import (
    with_cumulative_frequency,
    frequency_where,
    histogram,
    histogram_mean,
    quantile,
)
from parcelpace.sources.schemas import DELIVERED, PURCHASED
from parcelpace.sources.scratch import materialize

DELAY_PERCENTILES = (10, 25, 50, 75, 90)
DELIVERY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p995_days": 0.995}
MIN_ROUTE_ROWS = 50
TARGET_LATE_PCT = 5


def eta_accuracy(fact: DataFrame) -> DataFrame:
    """Summarize the delivery delay distribution, overall (``all``) and per purchase year."""
    period_keys = ["period_label"]
    items = fact.filter(all_not_null("delivery_delay")).withColumn(
        "year", F.year(PURCHASED)
    )
    yearly_histogram = histogram(items, "delivery_delay", ["year"]).withColumn(
        "period_label", F.explode(F.array(F.lit("all"), F.col("year").cast("string")))
    )
    delay_histogram = with_cumulative_frequency(
        histogram(yearly_histogram, "value", period_keys, "frequency"),
        period_keys,
        bounded=True,
    )

    delay = F.col("value")
    frequency = F.col("frequency")
    period_mean = F.sum(delay * frequency).over(
        Window.partitionBy(*period_keys)
    ) / F.col("population")
    n = F.sum(frequency)
    stddev = F.sqrt(ratio(F.sum("squares"), n - 1))
    margin = Z_95 * stddev / F.sqrt(n)
    return summarize(
        delay_histogram.withColumn("squares", frequency * (delay - period_mean) ** 2),
        period_keys,
        n=n,
        mean_delay=histogram_mean(),
        stddev_delay=stddev,
        ci_low=histogram_mean() - margin,
        ci_high=histogram_mean() + margin,
        **{
            f"p{percentile}": quantile(percentile / 100)
            for percentile in DELAY_PERCENTILES
        },
        early_pct=percent(frequency_where(delay < 0), n),
        on_day_pct=percent(frequency_where(delay == 0), n),
        late_pct=percent(frequency_where(delay > 0), n),
    )


def route_eta_buffers(
    fact: DataFrame,
    target_late_pct: float = TARGET_LATE_PCT,
    min_rows: int = MIN_ROUTE_ROWS,
) -> DataFrame:
    """Find the minimum ETA buffer, in days, that keeps each route's late rate below the target.

    A negative buffer means the route's ETAs could be shortened.
    """
    route_keys = ["shipping_route"]
    delay_histogram = histogram(
        fact.filter(all_not_null(*route_keys, "delivery_delay")),
        "delivery_delay",
        route_keys,
    )
    return _find_min_buffers(delay_histogram, route_keys, target_late_pct, min_rows)


def eta_buffer_backtest(
    fact: DataFrame,
    regions: DataFrame,
    buffers: Mapping[str, int] = REGION_BUFFERS,
    target_late_pct: float = TARGET_LATE_PCT,
    min_rows: int = MIN_ROUTE_ROWS,
) -> DataFrame:
    """Backtest the no-buffer, regional and route buffer policies for each purchase month.

    A month's route buffers are fitted only on items purchased and delivered before it began. Rows
    are aggregated once by month, route and delay in days; the backtest runs on those counts.
    """
    route_key = "shipping_route"
    items = fact.filter(all_not_null("delivery_delay")).withColumns(
        {
            "order_month": month_label(PURCHASED),
            "known_in": month_label(F.greatest(PURCHASED, DELIVERED)),
        }
    )
    group_keys = ["order_month", "known_in", route_key, "customer_state"]
    counts = materialize(histogram(items, "delivery_delay", group_keys), "delays")

    all_months = counts.agg(F.collect_set("order_month")).scalar()
    later_months = F.filter("months", lambda month: month > F.col("known_in"))
    history = (
        histogram(
            counts.filter(all_not_null(route_key)),
            "value",
            [route_key, "known_in"],
            "frequency",
        )
        .withColumn("months", all_months)
        .withColumn("order_month", F.explode(later_months))
    )
    keys = ["order_month", route_key]
    training_histogram = histogram(history, "value", keys, "frequency")
    route_buffers = _find_min_buffers(
        training_histogram, keys, target_late_pct, min_rows
    ).select(*keys, "buffer_days")
    policies = {
        "none": F.lit(0),
        "regional": regional_buffer(F.col("region_name"), buffers),
        "route": F.coalesce("buffer_days", F.lit(0)),
    }
    exploded_policies = explode_variants(
        *({"policy": F.lit(p), "buffer": b} for p, b in policies.items())
    )
    backtest_counts = (
        counts.join(route_buffers, keys, "left")
        .join(regions, F.col("customer_state") == F.col("state_code"), "left")
        .select("order_month", "value", "frequency", exploded_policies)
    )
    delay, buffer, frequency = map(F.col, ("value", "buffer", "frequency"))
    return summarize(
        backtest_counts,
        ["order_month", "policy"],
        total_orders=F.sum(frequency),
        late_orders=frequency_where(delay > buffer),
        late_rate_pct=percent(frequency_where(delay > buffer), F.sum(frequency)),
        avg_buffer_days=ratio(F.sum(buffer * frequency), F.sum(frequency)),
        mean_abs_error_days=ratio(
            F.sum(F.abs(delay - buffer) * frequency), F.sum(frequency)
        ),
    )


def approx_delivery_percentiles(items: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Compute approximate quantiles of delivery days, per route and overall (``ALL``).

    Expects untrimmed items with seller and customer states. The relative rank error is at most
    ``1 / accuracy``; only sketches are shuffled.
    """
    days = days_between(PURCHASED, DELIVERED)
    deliveries = items.filter(all_not_null(PURCHASED, DELIVERED)).select(
        shipping_route().alias("route"), days.alias("days")
    )
    route_and_all = F.explode(F.array("route", F.lit("ALL")))
    routes = summarize(
        deliveries.withColumn("shipping_route", route_and_all),
        ["shipping_route"],
        n=row_count(),
        estimates=F.percentile_approx(
            "days", list(DELIVERY_QUANTILES.values()), accuracy
        ),
    )
    quantile_cols = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(DELIVERY_QUANTILES)
    )
    return routes.select("shipping_route", "n", *quantile_cols)


def _find_min_buffers(
    delay_histogram: DataFrame, keys: list[str], target_late_pct: float, min_rows: int
) -> DataFrame:
    remaining_late = F.col("population") - F.col("at_or_below")
    meets_target = remaining_late * 100 < F.col("population") * target_late_pct
    buffered_late_rows = F.max(F.when(meets_target, remaining_late))
    return summarize(
        with_cumulative_frequency(delay_histogram, keys, bounded=True).filter(
            F.col("population") >= min_rows
        ),
        keys,
        total_orders=F.sum("frequency"),
        late_orders=frequency_where(F.col("value") > 0),
        buffer_days=F.min(F.when(meets_target, F.col("value"))),
        buffered_late_orders=buffered_late_rows,
        buffered_late_rate_pct=percent(buffered_late_rows, F.sum("frequency")),
    )
