"""Queries for reviews, repeat purchases and customer lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpace.analysis import customers, reviews
from parcelpace.plans.lookups import Lookup
from parcelpace.queries.inputs import load_fact_rows, order_rows
from parcelpace.sources.raw import SourceDir, Sources


def average_reviews(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the mean review score per order."""
    return reviews.average_reviews(Sources.of(spark, source_dir)["order_reviews"])


def bad_reviews_by_year(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the share of one- and two-star reviews per year."""
    return reviews.bad_reviews_by_year(order_rows(spark, source_dir))


def reviews_by_lateness(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute box plot statistics of review scores for late and on-time deliveries."""
    return reviews.reviews_by_lateness(order_rows(spark, source_dir))


def one_star_by_state(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Rank seller states by one-star reviews."""
    return reviews.one_star_by_state(load_fact_rows(spark, source_dir, Lookup.SELLER))


def top_one_star_states(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the ten seller states with the most one-star reviews."""
    return one_star_by_state(spark, source_dir).filter("is_top_ten").drop("is_top_ten")


def delay_review_scatter(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Sample 5,000 deliveries with their delay and review score."""
    return reviews.delay_review_scatter(order_rows(spark, source_dir))


def score_by_delay(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Summarize the review score distribution by days of delay."""
    return reviews.score_by_delay(order_rows(spark, source_dir))


def satisfaction_gap(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the review score gap between on-time and late deliveries."""
    return reviews.satisfaction_gap(order_rows(spark, source_dir))


def bad_review_lift(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the lift in the bad review rate for late deliveries."""
    return reviews.bad_review_lift(order_rows(spark, source_dir))


def complaint_share(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare late deliveries' share of all rows with their share of bad reviews."""
    return reviews.complaint_share(order_rows(spark, source_dir))


def customer_late_experience(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each customer's purchase totals and whether they ever had a late delivery."""
    return customers.customer_late_experience(order_rows(spark, source_dir))


def retention_by_experience(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count one-time and repeat customers, overall and by whether they had a late delivery."""
    return customers.retention_by_experience(order_rows(spark, source_dir))


def repeat_customers(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count one-time and repeat customers, measuring purchases at both item and order level."""
    cohorts = retention_by_experience(spark, source_dir)
    return cohorts.filter(cohorts.cohort == "all").drop("cohort")


def ltv_at_risk(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Estimate the lifetime value at risk from customers who had a late delivery."""
    return customers.ltv_at_risk(order_rows(spark, source_dir))


def churn_rate(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare customer churn after a late and an on-time first order."""
    return customers.churn_rate(order_rows(spark, source_dir))


def approx_affected_customers(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Estimate monthly and cumulative counts of customers served and affected by delays."""
    return customers.approx_affected_customers(order_rows(spark, source_dir))
