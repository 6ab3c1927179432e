"""Late delivery trends. Window functions run on per-period aggregates, never on fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import null_to_false, all_not_null
from parcelpace.functions.labels import severity
from parcelpace.functions.measures import late_count, late_pct, mean_delay, row_count
from parcelpace.functions.numbers import percent, ratio, round_half_even, sum_or_zero
from parcelpace.functions.times import month_label, period_start, quarter_label
from parcelpace.operators.grouping import summarize
from parcelpace.sources.schemas import PURCHASED

MIN_QUARTER_ROWS = 100
ROLLING_MONTHS = 3
BASELINE_WEEKS = 8
ALARM_SIGMAS = 3.0
MIN_ALARM_ORDERS = 5

# Inclusive start and end of a season, each as (month, day).
Season = tuple[tuple[int, int], tuple[int, int]]
HOLIDAY_SEASON = ((11, 20), (12, 24))


def coverage_measures() -> dict[str, Column]:
    """Return aggregates for row counts, year range, distance coverage and distinct routes."""
    return {
        "fact_rows": row_count(),
        "late_rows": late_count(),
        "first_year": F.year(F.min(PURCHASED)),
        "last_year": F.year(F.max(PURCHASED)),
        "rows_with_distance": F.count("haversine_distance_km"),
        "distinct_routes": F.count_distinct("shipping_route"),
    }


def lateness_measures() -> dict[str, Column]:
    """Return aggregates for the late rate and its severity label."""
    return {"overall_late_pct": late_pct(), "severity": severity(late_pct())}


def fact_profile(fact: DataFrame) -> DataFrame:
    """Return a one-row profile of the fact table: rows, years, distances, routes and columns."""
    return summarize(fact, **coverage_measures(), fact_columns=F.lit(len(fact.columns)))


def overall_late_rate(fact: DataFrame) -> DataFrame:
    """Return one row with the overall late rate and its severity label."""
    return summarize(fact, **lateness_measures())


def yearly_performance(fact: DataFrame) -> DataFrame:
    """Volume, mean delay and late rate per year of purchase."""
    return summarize(
        fact,
        {"order_year": F.year(PURCHASED)},
        total_orders=row_count(),
        late_orders=late_count(),
        avg_delay_days=round_half_even(mean_delay()),
        late_rate_pct=round_half_even(late_pct()),
    )


def quarterly_performance(
    fact: DataFrame, more_than: int = MIN_QUARTER_ROWS
) -> DataFrame:
    """Compute volume, mean delay and late rate per purchase quarter with over ``more_than`` rows."""
    quarterly_stats = summarize(
        fact,
        {"order_quarter": period_start(PURCHASED, "quarter")},
        total_orders=row_count(),
        late_orders=late_count(),
        avg_delay_days=mean_delay(),
        late_rate_pct=round_half_even(late_pct()),
    ).filter(F.col("total_orders") > more_than)
    return quarterly_stats.withColumn("order_quarter", quarter_label("order_quarter"))


def monthly_delay(fact: DataFrame) -> DataFrame:
    """Compute the mean delay per purchase month."""
    month_key = {"order_month": period_start(PURCHASED, "month")}
    monthly_stats = summarize(fact, month_key, avg_delay_days=mean_delay())
    return monthly_stats.withColumn("order_month", month_label("order_month"))


def rolling_delay(fact: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Return ``monthly_delay`` with an unweighted rolling average.

    The window covers the last ``months`` months that have data.
    """
    rolling_window = Window.orderBy("order_month").rowsBetween(1 - months, 0)
    is_full_window = F.count("avg_delay_days").over(rolling_window) == months
    return monthly_delay(fact).withColumn(
        "rolling_avg_delay",
        F.when(is_full_window, F.avg("avg_delay_days").over(rolling_window)),
    )


def late_rate_trend(fact: DataFrame) -> DataFrame:
    """Compute each year's change in late rate and volume from the previous year with data."""
    year_window = Window.orderBy("order_year")
    rate_change = round_half_even(
        F.col("late_rate_pct") - F.lag("late_rate_pct").over(year_window)
    )
    prev_volume = F.lag("total_orders").over(year_window)
    direction = (
        F.when(rate_change > 0, "deteriorating")
        .when(rate_change < 0, "improving")
        .when(rate_change == 0, "stable")
    )
    return yearly_performance(fact).select(
        "order_year",
        "total_orders",
        "late_rate_pct",
        rate_change.alias("change_points"),
        direction.alias("direction"),
        percent(F.col("total_orders") - prev_volume, prev_volume).alias(
            "volume_growth_pct"
        ),
        severity("late_rate_pct").alias("severity"),
    )


def is_purchased_in_season(season: Season = HOLIDAY_SEASON) -> Column:
    """Check whether the purchase date falls in the season, which may cross a year boundary."""
    start, end = (month * 100 + day for month, day in season)
    month_day = F.month(PURCHASED) * 100 + F.dayofmonth(PURCHASED)
    return (
        month_day.between(start, end)
        if start <= end
        else (month_day >= start) | (month_day <= end)
    )


def seasonal_spike(fact: DataFrame, season: Season = HOLIDAY_SEASON) -> DataFrame:
    """Compare the late rates of in-season and off-season purchases for each year."""
    in_season = is_purchased_in_season(season)
    season_pct = percent("season_late", "season_rows")
    off_season_pct = percent("other_late", "other_rows")
    return summarize(
        fact,
        {"order_year": F.year(PURCHASED)},
        season_rows=F.count_if(in_season),
        season_late=F.count_if(in_season & F.col("is_late")),
        other_rows=F.count_if(~in_season),
        other_late=F.count_if(~in_season & F.col("is_late")),
    ).withColumns(
        {
            "season_late_pct": season_pct,
            "other_late_pct": off_season_pct,
            "spike_ratio": ratio(season_pct, off_season_pct),
        }
    )


def order_level_performance(fact: DataFrame) -> DataFrame:
    """Compare monthly late rates at order level and at item level, which weights orders by size."""
    orders = summarize(
        fact,
        ["order_id"],
        bought=F.min(PURCHASED),
        items=row_count(),
        late_items=late_count(),
        has_several_sellers=F.min("seller_id") != F.max("seller_id"),
    )
    late_order_count = F.count_if(F.col("late_items") > 0)
    return summarize(
        orders,
        {"order_month": month_label("bought")},
        order_count=row_count(),
        late_order_count=late_order_count,
        item_rows=F.sum("items"),
        multi_seller_orders=F.count_if("has_several_sellers"),
        order_late_pct=percent(late_order_count, row_count()),
        item_late_pct=percent(F.sum("late_items"), F.sum("items")),
    )


def late_rate_attribution(fact: DataFrame, key: str = "shipping_route") -> DataFrame:
    """Decompose the year-over-year change in late rate into mix and rate effects by ``key``.

    ``mix_points`` measures volume shifting to or from a segment whose late rate differs from the
    overall rate; ``rate_points`` measures the change in the segment's own rate. Both are in
    percentage points and weighted at the midpoint of the two years, so they sum to the total
    change among rows with a non-null ``key``.
    """
    segment_stats = summarize(
        fact, {"year": F.year(PURCHASED), key: key}, volume=row_count(), rate=late_pct()
    )
    comparison_years = F.explode(F.array("year", F.col("year") + 1))
    is_current_year = F.col("year") == F.col("order_year")
    yoy_stats = summarize(
        segment_stats.withColumn("order_year", comparison_years),
        ["order_year", key],
        earlier_orders=sum_or_zero(F.when(~is_current_year, F.col("volume"))),
        total_orders=sum_or_zero(F.when(is_current_year, F.col("volume"))),
        earlier_late_pct=F.max(F.when(~is_current_year, F.col("rate"))),
        late_rate_pct=F.max(F.when(is_current_year, F.col("rate"))),
    )
    year_window = Window.partitionBy("order_year")
    volume_shares = yoy_stats.withColumns(
        {
            "then": ratio("earlier_orders", F.sum("earlier_orders").over(year_window)),
            "now": ratio("total_orders", F.sum("total_orders").over(year_window)),
        }
    ).filter(all_not_null("then", "now"))
    # Assume an unchanged rate for segments that appear in only one of the two years.
    prev_rate = F.coalesce("earlier_late_pct", "late_rate_pct")
    curr_rate = F.coalesce("late_rate_pct", "earlier_late_pct")
    prev_share = F.col("then")
    curr_share = F.col("now")
    overall_rate = (
        F.sum(prev_share * prev_rate + curr_share * curr_rate).over(year_window) / 2
    )
    return volume_shares.select(
        *yoy_stats.columns,
        (
            (curr_share - prev_share) * ((prev_rate + curr_rate) / 2 - overall_rate)
        ).alias("mix_points"),
        ((prev_share + curr_share) / 2 * (curr_rate - prev_rate)).alias("rate_points"),
    )


def late_rate_alarms(
    fact: DataFrame, baseline_weeks: int = BASELINE_WEEKS, sigmas: float = ALARM_SIGMAS
) -> DataFrame:
    """Flag spikes in the weekly order-level late rate of each destination state.

    ``z_score`` is a two-proportion z-statistic against the preceding ``baseline_weeks`` calendar
    weeks. A week is flagged if it exceeds ``sigmas`` and there are enough late orders for the
    normal approximation to hold.
    """
    orders = fact.select(
        "customer_state",
        period_start(PURCHASED, "week").alias("week_start"),
        "order_id",
        "is_late",
    ).distinct()
    weekly_stats = summarize(
        orders,
        ["customer_state", "week_start"],
        order_count=row_count(),
        late_order_count=late_count(),
        late_rate_pct=late_pct(),
    )
    baseline_window = (
        Window.partitionBy("customer_state")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    n, late, base_n, base_late = map(
        F.col, ("order_count", "late_order_count", "base_n", "base_late")
    )
    pooled_rate = (late + base_late) / (n + base_n)
    z = ratio(
        late / n - base_late / base_n,
        F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / base_n)),
    )
    baselines = {
        "base_n": F.sum(n).over(baseline_window),
        "base_late": F.sum(late).over(baseline_window),
    }
    return weekly_stats.withColumns(baselines).select(
        *weekly_stats.columns,
        percent(base_late, base_n).alias("baseline_late_pct"),
        z.alias("z_score"),
        null_to_false((z > sigmas) & (late >= MIN_ALARM_ORDERS)).alias("is_alarm"),
    )
