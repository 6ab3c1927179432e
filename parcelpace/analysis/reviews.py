"""Impact of late deliveries on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import all_not_null
from parcelpace.functions.labels import (
    MAX_BAD_SCORE,
    delivery_status,
    is_bad_review,
    is_one_star,
)
from parcelpace.functions.measures import mean_score, row_count, score_gap
from parcelpace.functions.numbers import percent, ratio, round_half_even
from parcelpace.operators.grouping import summarize
from parcelpace.operators.quantiles import (
    with_cumulative_frequency,
    frequency_where,
    histogram,
    histogram_mean,
    quantile,
)
from parcelpace.operators.ranking import with_row_number
from parcelpace.operators.sampling import SEED, sample_exactly
from parcelpace.sources.schemas import ITEM_KEY, PURCHASED

REVIEW_SCORES = range(1, 6)


def average_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate the raw reviews and compute the mean score per order."""
    return summarize(
        reviews.select("order_id", "review_id", "review_score").distinct(),
        ["order_id"],
        review_count=row_count(),
        scored_count=F.count("review_score"),
        avg_review_score=mean_score(),
        min_score=F.min("review_score"),
        max_score=F.max("review_score"),
    )


def bad_reviews_by_year(fact: DataFrame, max_score: int = MAX_BAD_SCORE) -> DataFrame:
    """Compute bad reviews as a percentage of scored rows for each purchase year."""
    scored_count = F.count("review_score")
    bad_count = F.count_if(is_bad_review(max_score))
    return summarize(
        fact,
        {"order_year": F.year(PURCHASED)},
        total_reviews=scored_count,
        bad_reviews=bad_count,
        bad_review_rate_pct=round_half_even(percent(bad_count, scored_count)),
    )


def reviews_by_lateness(fact: DataFrame, whisker_reach: float = 1.5) -> DataFrame:
    """Compute the mean score and box plot statistics for late and on-time rows.

    Whiskers extend to the most extreme scores within ``whisker_reach`` times the interquartile
    range (IQR) of the box.
    """
    group_cols = ["delivery_status"]
    labeled = fact.withColumn("delivery_status", delivery_status())
    score_histogram = histogram(labeled, "review_score", group_cols)
    q1, q3 = (quantile(q, over=Window.partitionBy(*group_cols)) for q in (0.25, 0.75))
    fence_offset = (q3 - q1) * whisker_reach
    score_histogram = with_cumulative_frequency(
        score_histogram, group_cols, bounded=True
    ).withColumn(
        "is_inside", F.col("value").between(q1 - fence_offset, q3 + fence_offset)
    )
    inlier_score = F.when(F.col("is_inside"), F.col("value"))
    return summarize(
        score_histogram,
        group_cols,
        review_count=F.sum("frequency"),
        avg_review_score=histogram_mean(),
        q1=quantile(0.25),
        median_review_score=quantile(0.5),
        q3=quantile(0.75),
        whisker_low=F.min(inlier_score),
        whisker_high=F.max(inlier_score),
        outlier_count=frequency_where(~F.col("is_inside")),
    )


def one_star_by_state(fact: DataFrame) -> DataFrame:
    """Rank seller states by one-star review count, with the rate over all rows in each state."""
    one_star_count = F.count_if(is_one_star())
    state_stats = summarize(
        fact,
        ["seller_state"],
        one_star_reviews=one_star_count,
        total_orders=row_count(),
        one_star_rate_pct=round_half_even(percent(one_star_count, row_count())),
    ).filter(F.col("one_star_reviews") > 0)
    order_by = [F.desc("one_star_reviews"), "seller_state"]
    state_stats = with_row_number(state_stats, order_by, "one_star_rank", bounded=True)
    return state_stats.withColumn("is_top_ten", F.col("one_star_rank") <= 10)


def delay_review_scatter(
    fact: DataFrame, size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of rows with a non-null delay and review score."""
    plot_cols = ("delivery_delay", "review_score")
    return sample_exactly(
        fact.filter(all_not_null(*plot_cols)).select(*ITEM_KEY, *plot_cols),
        ITEM_KEY,
        size,
        seed,
    )


def score_by_delay(fact: DataFrame, max_score: int = MAX_BAD_SCORE) -> DataFrame:
    """Compute the review score distribution by days of delay, including early deliveries."""
    return summarize(
        fact.filter(all_not_null("review_score")),
        ["delivery_delay"],
        review_count=row_count(),
        **{
            f"stars_{stars}": F.count_if(F.col("review_score") == stars)
            for stars in REVIEW_SCORES
        },
        avg_review_score=mean_score(),
        bad_review_pct=percent(F.count_if(is_bad_review(max_score)), row_count()),
    )


def gap_measures() -> dict[str, Column]:
    """Return aggregates for on-time and late review counts, mean scores and the score gap."""
    is_late = F.col("is_late")
    is_scored = all_not_null("review_score")
    return {
        "on_time_scored": F.count_if(is_scored & ~is_late),
        "late_scored": F.count_if(is_scored & is_late),
        "on_time_avg_score": mean_score(late=False),
        "late_avg_score": mean_score(late=True),
        "satisfaction_gap": score_gap(),
        "gap_pct": percent(score_gap(), mean_score(late=False)),
    }


def lift_measures(max_score: int = MAX_BAD_SCORE) -> dict[str, Column]:
    """Return aggregates for the on-time and late bad review rates, their difference and ratio.

    Each rate is a percentage of all rows in the cohort, including those without a score.
    """
    on_time_bad_pct, late_bad_pct = (
        percent(F.count_if(in_cohort & is_bad_review(max_score)), F.count_if(in_cohort))
        for in_cohort in (~F.col("is_late"), F.col("is_late"))
    )
    return {
        "on_time_bad_pct": on_time_bad_pct,
        "late_bad_pct": late_bad_pct,
        "bad_lift_points": late_bad_pct - on_time_bad_pct,
        "bad_lift_ratio": ratio(late_bad_pct, on_time_bad_pct),
    }


def satisfaction_gap(fact: DataFrame) -> DataFrame:
    """Return one row with the gap in mean review score between on-time and late deliveries."""
    return summarize(fact, **gap_measures())


def bad_review_lift(fact: DataFrame, max_score: int = MAX_BAD_SCORE) -> DataFrame:
    """Return one row with the lift in bad review rate for late versus on-time deliveries."""
    return summarize(fact, **lift_measures(max_score))


def complaint_share(fact: DataFrame, max_score: int = MAX_BAD_SCORE) -> DataFrame:
    """Compute the share of all rows and of all bad reviews for each delivery status."""
    status_counts = summarize(
        fact,
        {"delivery_status": delivery_status()},
        total_orders=row_count(),
        bad_reviews=F.count_if(is_bad_review(max_score)),
    )
    global_window = Window.partitionBy()
    return status_counts.select(
        "delivery_status",
        "total_orders",
        percent("total_orders", F.sum("total_orders").over(global_window)).alias(
            "order_share_pct"
        ),
        "bad_reviews",
        percent("bad_reviews", "total_orders").alias("bad_review_pct"),
        percent("bad_reviews", F.sum("bad_reviews").over(global_window)).alias(
            "complaint_share_pct"
        ),
    )
