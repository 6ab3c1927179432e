"""Seller late rates, risk ratings and risk streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import explode_variants, all_not_null
from parcelpace.functions.distributions import Z_95
from parcelpace.functions.labels import RISKY_LATE_PCT, risk_label
from parcelpace.functions.measures import (
    late_count,
    late_pct,
    mean_delay,
    mean_score,
    row_count,
)
from parcelpace.functions.numbers import percent, round_half_even
from parcelpace.functions.times import quarter_index, quarter_label
from parcelpace.operators.grouping import summarize
from parcelpace.operators.ranking import with_running_totals, top_k
from parcelpace.operators.sampling import SEED, sample_exactly
from parcelpace.sources.schemas import DELIVERED, ITEM_KEY, PURCHASED

# Minimum row count required to rate a seller, overall or within a quarter.
MIN_SELLER_ROWS = 10
SELLER_LOCATION_COLUMNS = ("seller_state", "seller_city")


def seller_scorecard(
    fact: DataFrame, min_rows: int = MIN_SELLER_ROWS, risky_pct: float = RISKY_LATE_PCT
) -> DataFrame:
    """Compute delivery and review metrics for each seller with at least ``min_rows`` rows.

    A seller is flagged as risky if the rounded late rate exceeds ``risky_pct``. The seller's
    state and city are included if those columns are present.
    """
    location_cols = [name for name in SELLER_LOCATION_COLUMNS if name in fact.columns]
    return (
        fact.filter(all_not_null("seller_id"))
        .groupBy("seller_id", *location_cols)
        .agg(
            row_count().alias("total_orders"),
            late_count().alias("late_orders"),
            round_half_even(mean_delay()).alias("avg_delay"),
            round_half_even(mean_score()).alias("avg_review_score"),
            round_half_even(late_pct()).alias("delay_rate_pct"),
        )
        .filter(F.col("total_orders") >= min_rows)
        .withColumn("is_risky", F.col("delay_rate_pct") > risky_pct)
    )


def seller_record_at_purchase(
    fact: DataFrame, min_rows: int = MIN_SELLER_ROWS, risky_pct: float = RISKY_LATE_PCT
) -> DataFrame:
    """Compute point-in-time seller metrics for each item from deliveries before its purchase.

    Each item produces two events on its seller's timeline: a purchase and a delivery. Running
    totals over ordered blocks of that timeline avoid a self-join against all earlier items and
    spread high-volume sellers across tasks to limit skew.
    """
    events = explode_variants(
        {"moment": F.col(PURCHASED), "enters": F.lit(0)},
        {"moment": F.greatest(PURCHASED, DELIVERED), "enters": F.lit(1)},
    )
    passthrough_cols = [*ITEM_KEY, "seller_id", "is_late"]
    timeline = fact.filter(all_not_null("seller_id")).select(*passthrough_cols, events)
    delivery_flag = F.col("enters")
    increments = {
        "prior_orders": delivery_flag,
        "prior_late": delivery_flag * F.col("is_late").cast("int"),
    }
    running_totals = with_running_totals(
        timeline, ["moment", "enters", *ITEM_KEY], increments, ["seller_id"]
    )
    prior_late_pct = round_half_even(percent("prior_late", "prior_orders"))
    rating = F.when(F.col("prior_orders") < min_rows, "Unrated")
    return running_totals.filter(delivery_flag == 0).select(
        *passthrough_cols,
        *increments,
        prior_late_pct.alias("prior_late_pct"),
        rating.otherwise(risk_label(prior_late_pct, risky_pct)).alias(
            "seller_standing"
        ),
    )


def risky_seller_count(scorecard: DataFrame) -> DataFrame:
    """Return one row with the counts of rated and risky sellers in a scorecard."""
    return summarize(
        scorecard, rated_sellers=row_count(), risky_sellers=F.count_if("is_risky")
    )


def worst_sellers(scorecard: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` sellers in a scorecard with the highest rounded late rate."""
    order_by = [F.desc("delay_rate_pct"), "seller_id"]
    return top_k(scorecard.drop("is_risky"), order_by, k, "seller_rank")


def seller_scatter(
    scorecard: DataFrame, size: int = 500, seed: int = SEED
) -> DataFrame:
    """Return a deterministic scorecard sample for plotting late rate against mean score."""
    points = scorecard.select("seller_id", "delay_rate_pct", "avg_review_score")
    return sample_exactly(points, ["seller_id"], size, seed)


def seller_late_intervals(
    fact: DataFrame, risky_pct: float = RISKY_LATE_PCT
) -> DataFrame:
    """Compute each seller's shipment-level late rate with a 95% Wilson confidence interval.

    No minimum volume applies. One late multi-item order can make a low-volume seller look risky
    on the scorecard, so here a seller is ``risky`` or ``reliable`` only if the entire interval
    lies above or below ``risky_pct``, respectively.
    """
    n = F.col("shipments")
    rate = F.col("late_rate_pct") / 100
    z_squared = Z_95**2
    center = (n * rate + z_squared / 2) / (n + z_squared)
    margin = Z_95 * F.sqrt(n * rate * (1 - rate) + z_squared / 4) / (n + z_squared)
    risk_category = (
        F.when(F.col("low_pct") > risky_pct, "risky")
        .when(F.col("high_pct") < risky_pct, "reliable")
        .otherwise("undecided")
    )
    seller_stats = summarize(
        fact.select("seller_id", "order_id", "is_late").distinct(),
        ["seller_id"],
        shipments=row_count(),
        late_shipments=late_count(),
        late_rate_pct=late_pct(),
    )
    interval_bounds = {
        "low_pct": F.greatest((center - margin) * 100, F.lit(0.0)),
        "high_pct": F.least((center + margin) * 100, F.lit(100.0)),
    }
    return seller_stats.withColumns(interval_bounds).withColumn(
        "verdict", risk_category
    )


def seller_risk_streaks(
    fact: DataFrame, min_rows: int = MIN_SELLER_ROWS, risky_pct: float = RISKY_LATE_PCT
) -> DataFrame:
    """Count each seller's rated and risky quarters and find their longest risky streak.

    Ties are broken by the earliest start.
    """
    quarterly_stats = summarize(
        fact,
        {"seller_id": "seller_id", "quarter": quarter_index(PURCHASED)},
        rows=row_count(),
        first_purchase=F.min(PURCHASED),
        is_risky=round_half_even(late_pct()) > risky_pct,
    ).filter(F.col("rows") >= min_rows)
    # Gaps and islands: the quarter index minus the running risky count is constant in a streak.
    running_risky_count = F.count_if("is_risky").over(
        Window.partitionBy("seller_id").orderBy("quarter")
    )
    streaks = (
        quarterly_stats.withColumn(
            "run", F.when(F.col("is_risky"), F.col("quarter") - running_risky_count)
        )
        .groupBy("seller_id", "run")
        .agg(
            row_count().alias("rated"),
            F.count_if("is_risky").alias("length"),
            F.min(F.when(F.col("is_risky"), F.col("first_purchase"))).alias("start"),
        )
    )
    return summarize(
        streaks,
        ["seller_id"],
        rated_quarters=F.sum("rated"),
        risky_quarters=F.sum("length"),
        longest_streak=F.max("length"),
        streak_start=quarter_label(
            F.min_by("start", F.struct(-F.col("length"), "start"))
        ),
    )
