"""Item-level forecasts: the delivery time to promise at purchase and the risk of late delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.analysis.trends import is_purchased_in_season
from parcelpace.functions.columns import all_not_null
from parcelpace.functions.measures import row_count
from parcelpace.functions.numbers import round_half_even
from parcelpace.functions.times import days_between, whole_days_between
from parcelpace.models.duration import DurationModel
from parcelpace.operators.grouping import summarize
from parcelpace.operators.imputation import fill_nulls, compute_global_medians
from parcelpace.operators.joins import join_lookup
from parcelpace.session import run_concurrently
from parcelpace.sources.schemas import (
    DELIVERED,
    HANDED_OVER,
    ITEM_KEY,
    PROMISED,
    PURCHASED,
)
from parcelpace.sources.scratch import materialize

BACKTEST_FROM = date(2018, 6, 1)
PROMISE_QUANTILE = 0.95

# Columns of the cleaned table required for training and backtesting.
_COMMON_INPUT = (
    *ITEM_KEY,
    PURCHASED,
    DELIVERED,
    "customer_state",
    "seller_state",
    "haversine_distance_km",
    "product_weight_g",
    "freight_value",
)
ETA_INPUT = (
    *_COMMON_INPUT,
    "seller_id",
    "actual_delivery_days",
    "estimated_delivery_days",
)
LATE_RISK_INPUT = (*_COMMON_INPUT, HANDED_OVER, PROMISED, "is_late")
PROMISE_INPUT = (*ETA_INPUT, HANDED_OVER)

_STATE_COLS = ("customer_state", "seller_state")
_AGE_COL = "years_ago"


def train_late_risk(fact: DataFrame, path: str) -> DurationModel:
    """Train and save a model of carrier transit time."""
    return _fit_duration_model(
        fact,
        days_between(HANDED_OVER, DELIVERED),
        _purchase_time_features(),
        _STATE_COLS,
        path,
    )


def with_late_probability(
    items: DataFrame, model: DurationModel, as_of: Column | None = None
) -> DataFrame:
    """Add the probability of late delivery to items that have been handed over to the carrier.

    By default this is the probability at handover. With ``as_of``, it is conditional on the item
    being undelivered at that time, never decreases over time, and is 1 once the item is late.
    """
    # An item is late once the time since purchase exceeds the promised days by a full day.
    late_threshold = F.make_dt_interval(
        (whole_days_between(PURCHASED, PROMISED) + 1).cast("int")
    )
    days_to_deadline = days_between(HANDED_OVER, F.col(PURCHASED) + late_threshold)
    days_in_transit = None if as_of is None else days_between(HANDED_OVER, as_of)
    features_df = _with_features(
        items.filter(all_not_null(PURCHASED, HANDED_OVER, PROMISED)), model
    )
    scored_df = model.with_chance_of_exceeding(
        features_df, days_to_deadline, "late_probability", days_in_transit
    )
    return scored_df.select(*items.columns, "late_probability")


def train_eta(fact: DataFrame, path: str) -> DurationModel:
    """Train and save a model of the days from purchase to delivery.

    Delivery times drift as the network grows. A row-age feature absorbs that drift, so
    predictions reflect recent performance rather than the historical average.
    """
    latest_purchase = fact.agg(F.max(PURCHASED)).scalar()
    features = _purchase_time_features() | {
        _AGE_COL: days_between(PURCHASED, latest_purchase) / 365
    }
    return _fit_duration_model(
        fact, F.col("actual_delivery_days"), features, (*_STATE_COLS, "seller_id"), path
    )


def with_predicted_days(
    items: DataFrame, model: DurationModel, quantile: float = PROMISE_QUANTILE
) -> DataFrame:
    """Add ``predicted_days``, the given quantile of the days from purchase to delivery."""
    scored_df = model.with_quantile(
        _with_features(items, model), quantile, "predicted_days"
    )
    return scored_df.select(
        *items.columns, round_half_even("predicted_days").alias("predicted_days")
    )


def with_updated_promise(
    items: DataFrame,
    eta_model: DurationModel,
    transit_model: DurationModel,
    as_of: Column,
    quantile: float = PROMISE_QUANTILE,
) -> DataFrame:
    """Add ``promised_days``, counted from purchase, to items still undelivered at ``as_of``.

    Items in transit get their remaining transit time. Items that have not shipped, or have
    exceeded their predicted end-to-end time, get at least that full time again from ``as_of``:
    the cleaned table excludes the slowest deliveries, so there is little data on such delays.
    """
    elapsed_days = days_between(PURCHASED, as_of)
    is_shipped = F.col(HANDED_OVER) <= as_of
    transit_start = F.when(is_shipped, F.col(HANDED_OVER)).otherwise(as_of)
    scored_df = eta_model.with_quantile(
        _with_features(items, eta_model), quantile, "_whole"
    )
    scored_df = transit_model.with_quantile(
        scored_df, quantile, "_transit", days_between(transit_start, as_of)
    )
    transit_eta = days_between(PURCHASED, transit_start) + F.col("_transit")
    is_on_schedule = is_shipped & (elapsed_days < F.col("_whole"))
    days = F.when(is_on_schedule, transit_eta).otherwise(
        F.greatest(transit_eta, elapsed_days + F.col("_whole"))
    )
    return scored_df.select(
        *items.columns, F.floor(F.greatest(days, elapsed_days)).alias("promised_days")
    )


def backtest_late_risk(
    fact: DataFrame, path: str, since: date = BACKTEST_FROM
) -> DataFrame:
    """Train on deliveries before ``since`` and score late risk for purchases on or after it."""
    train_df, test_df = _split_train_test(
        fact.filter(all_not_null(HANDED_OVER, PROMISED)), since
    )
    scored_df = with_late_probability(test_df, train_late_risk(train_df, path))
    return scored_df.select(*ITEM_KEY, "is_late", "late_probability")


def backtest_eta(fact: DataFrame, path: str, since: date = BACKTEST_FROM) -> DataFrame:
    """Train on deliveries before ``since`` and predict ETAs for purchases on or after it."""
    train_df, test_df = _split_train_test(fact, since)
    scored_df = with_predicted_days(test_df, train_eta(train_df, path))
    return scored_df.select(
        *ITEM_KEY, "actual_delivery_days", "estimated_delivery_days", "predicted_days"
    )


def _fit_duration_model(
    fact: DataFrame,
    days: Column,
    features: dict[str, Column],
    keys: tuple[str, ...],
    path: str,
) -> DurationModel:
    """Fit a model weighting each item by 1 / order size, since an order's items arrive together."""
    multi_item_orders = summarize(fact, ["order_id"], basket=row_count()).filter(
        "basket > 1"
    )
    jobs = [
        lambda: materialize(multi_item_orders, "baskets"),
        lambda: compute_global_medians(fact, ["product_weight_g"]),
    ]
    order_sizes, fill_values = run_concurrently(fact.sparkSession, jobs)
    items = fact.withColumns(features).select(
        *ITEM_KEY, *features, *keys, days.alias("days")
    )
    items = join_lookup(items, order_sizes, "order_id", ["order_item_id"], census=fact)
    sample_weight = 1 / F.coalesce("basket", F.lit(1))
    return DurationModel.fit(
        items, F.col("days"), sample_weight, list(features), keys, fill_values, path
    )


def _with_features(items: DataFrame, model: DurationModel) -> DataFrame:
    return fill_nulls(items, model.fills).withColumns(
        _purchase_time_features() | {_AGE_COL: F.lit(0.0)}
    )


def _split_train_test(fact: DataFrame, since: date) -> tuple[DataFrame, DataFrame]:
    cutoff = F.lit(since.isoformat()).cast("timestamp_ntz")
    train_df = fact.filter((F.col(PURCHASED) < cutoff) & (F.col(DELIVERED) < cutoff))
    return train_df, fact.filter(F.col(PURCHASED) >= cutoff)


def _purchase_time_features() -> dict[str, Column]:
    return {
        "log_distance": F.log1p(F.col("haversine_distance_km") / 100),
        "log_weight": F.log1p(F.col("product_weight_g") / 1000),
        "log_freight": F.log1p("freight_value"),
        "within_state": (F.col("seller_state") == F.col("customer_state")).cast(
            "double"
        ),
        "in_season": is_purchased_in_season().cast("double"),
    }
