"""Batch scoring of open orders with saved forecast models.

Where a job takes ``as_of``, it defaults to the latest purchase timestamp, never the system time.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.times import whole_days_between
from parcelpace.models import forecasts
from parcelpace.models.duration import DurationModel
from parcelpace.operators.grouping import summarize
from parcelpace.plans.lead_times import (
    resolve_as_of_time,
    parse_orders_with_lead_times,
    with_lead_times,
    filter_by_status,
)
from parcelpace.plans.open_items import get_open_items
from parcelpace.plans.updates import get_latest_updates
from parcelpace.session import run_concurrently
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import ITEM_KEY, PROMISED, PURCHASED

_PROMISE_TRAINERS = {"eta": forecasts.train_eta, "transit": forecasts.train_late_risk}


def score_late_risk(
    sources: Sources, model_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Predict the late delivery probability of each in-transit item, given the time elapsed."""
    model = DurationModel.load(sources.spark, model_path)
    as_of_time = resolve_as_of_time(sources["shop_orders"], as_of)
    scored_df = forecasts.with_late_probability(
        get_open_items(sources), model, as_of_time
    )
    return scored_df.select(
        *ITEM_KEY, "customer_id", "seller_id", PROMISED, "late_probability"
    )


def score_eta(sources: Sources, model_path: str) -> DataFrame:
    """Return the originally promised and the predicted delivery days for each undelivered item."""
    model = DurationModel.load(sources.spark, model_path)
    scored_df = forecasts.with_predicted_days(
        with_lead_times(get_open_items(sources)), model
    )
    return scored_df.select(
        *ITEM_KEY, "customer_id", "estimated_delivery_days", "predicted_days"
    )


def train_promises(fact: DataFrame, path: str) -> None:
    """Fit and save the two models that ``score_promises`` needs."""
    tasks = (
        partial(train, fact, f"{path}/{name}")
        for name, train in _PROMISE_TRAINERS.items()
    )
    run_concurrently(fact.sparkSession, tasks)


def score_promises(
    sources: Sources, model_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each open order's elapsed days and updated promised days (the max over its items)."""
    models = (
        DurationModel.load(sources.spark, f"{model_path}/{name}")
        for name in _PROMISE_TRAINERS
    )
    as_of_time = resolve_as_of_time(sources["shop_orders"], as_of)
    items_df = get_open_items(sources, itemless=True).filter(F.isnotnull(PURCHASED))
    return summarize(
        forecasts.with_updated_promise(items_df, *models, as_of_time),
        {
            "order_id": "order_id",
            "waited_days": whole_days_between(PURCHASED, as_of_time),
        },
        promised_days=F.max("promised_days"),
    )


def with_outcomes(promises_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Add ``actual_delivery_days`` for orders whose latest update marks them as delivered."""
    delivered_df = parse_orders_with_lead_times(
        filter_by_status(get_latest_updates(updates_df))
    )
    return promises_df.join(
        delivered_df.select("order_id", "actual_delivery_days"), "order_id", "left"
    )
