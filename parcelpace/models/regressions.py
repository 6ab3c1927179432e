"""Linear regressions for delay and freight, and a logistic regression of bad reviews on delay.

Spark computes sufficient statistics in one pass: a covariance matrix for the linear fits, and
counts per day of lateness for the logistic fit. Only these are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.analysis.dispatch import dispatch_hours
from parcelpace.errors import FitError
from parcelpace.functions.columns import all_of, all_not_null
from parcelpace.functions.labels import MAX_BAD_SCORE, is_bad_review
from parcelpace.functions.measures import late_count, row_count
from parcelpace.operators.grouping import summarize
from parcelpace.session import create_small_dataframe
from parcelpace.sources.schemas import APPROVED, HANDED_OVER

# Columns of the cleaned table required by each regression.
_PARCEL_INPUT = ("haversine_distance_km", "product_weight_g")
DELAY_INPUT = (*_PARCEL_INPUT, "delivery_delay", APPROVED, HANDED_OVER)
FREIGHT_INPUT = (*_PARCEL_INPUT, "freight_value", "shipping_route", "is_late")

_NESTED_MODELS = ("distance", "distance_dispatch", "distance_dispatch_weight")
_LINEAR_FIT_SCHEMA = (
    "model_name string, n bigint, intercept double, days_per_km double, "
    "days_per_dispatch_hour double, days_per_kg double, r_squared double"
)
_LOGISTIC_TERMS = ("intercept", "is_late", "days_late")
_LOGISTIC_FIT_SCHEMA = "term string, n bigint, coefficient double, odds_ratio double"
_COLLINEARITY_THRESHOLD = 1e-11
_MIN_EXPECTED_FREIGHT = 0.01
_MAX_NEWTON_ITERATIONS = 200


def delay_regressions(fact: DataFrame) -> DataFrame:
    """Fit nested least-squares models of delay, adding distance, dispatch time and weight in turn.

    All three use only rows with no null variable. A model with no unique solution has null results.
    """
    variables = {
        "km": F.col("haversine_distance_km"),
        "hours": dispatch_hours(),
        "kg": F.col("product_weight_g") / 1000,
        "delay": F.col("delivery_delay").cast("double"),
    }
    valid_df = fact.withColumns(variables).filter(all_not_null(*variables))
    n, means, covariance = _compute_moments(valid_df, variables)
    fits = [
        (name, n, *_fit_least_squares(means, covariance, num_features))
        for num_features, name in enumerate(_NESTED_MODELS, start=1)
    ]
    return create_small_dataframe(fact.sparkSession, fits, _LINEAR_FIT_SCHEMA)


def route_freight_benchmark(fact: DataFrame) -> DataFrame:
    """Return the total, late-item and expected freight for each route.

    Expected freight comes from one least-squares fit on distance and weight across all routes,
    so a ``cost_ratio`` above 1 means a route costs more than expected for its parcels. Only items
    with a route and finite distance, weight and freight are included.
    """
    *feature_cols, freight_col = variables = (
        "haversine_distance_km",
        "product_weight_g",
        "freight_value",
    )
    are_finite = all_of(F.abs(name) < float("inf") for name in variables)
    valid_df = fact.filter(all_not_null("shipping_route") & are_finite)
    _, means, covariance = _compute_moments(valid_df, variables)
    # Fitted values are unique even if a feature is constant or the features are collinear.
    stddev = np.sqrt(covariance.diagonal()[:-1])
    stddev[stddev == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    slopes = (
        np.linalg.pinv(correlation, _COLLINEARITY_THRESHOLD)
        @ (covariance[:-1, -1] / stddev)
        / stddev
    )
    prediction = F.lit(means[-1]) + sum(
        (F.col(name) - mean) * slope
        for name, mean, slope in zip(feature_cols, means, slopes)
    )
    routes = summarize(
        valid_df,
        ["shipping_route"],
        total_orders=row_count(),
        late_orders=late_count(),
        total_freight=F.sum(freight_col),
        late_freight=F.sum(F.when(F.col("is_late"), F.col(freight_col)).otherwise(0.0)),
        expected_freight=F.sum(prediction),
    )
    actual = F.col("total_freight")
    expected = F.col("expected_freight")
    return routes.withColumn(
        "cost_ratio", F.when(expected >= _MIN_EXPECTED_FREIGHT, actual / expected)
    )


def bad_review_odds(fact: DataFrame, max_score: int = MAX_BAD_SCORE) -> DataFrame:
    """Fit a logistic regression of bad reviews on a late indicator and the number of days late.

    The coefficients are null if the likelihood has no unique, finite maximum.
    """
    review_counts = summarize(
        fact.filter(all_not_null("review_score", "delivery_delay")),
        {"days_late": F.greatest("delivery_delay", F.lit(0))},
        bad=F.count_if(is_bad_review(max_score)),
        good=F.count_if(~is_bad_review(max_score)),
    )
    days, n_bad, n_good = (
        np.array(sorted(review_counts.collect()), dtype=float).reshape(-1, 3).T
    )
    n = int(n_bad.sum() + n_good.sum())
    if _outcomes_overlap(days, n_bad, n_good):
        design = np.column_stack([np.ones_like(days), days > 0, days])
        coefficients = _maximize_likelihood(design, n_bad, n_good)
        rows = [
            (term, n, coef, np.exp(coef))
            for term, coef in zip(_LOGISTIC_TERMS, coefficients)
        ]
    else:
        rows = [(term, n, None, None) for term in _LOGISTIC_TERMS]
    return create_small_dataframe(fact.sparkSession, rows, _LOGISTIC_FIT_SCHEMA)


def _compute_moments(
    df: DataFrame, variables: Collection[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column means and population covariance matrix."""
    moments = summarize(
        df,
        n=row_count(),
        means=F.array(*(F.avg(name) for name in variables)),
        varies=F.array(*(F.min(name) < F.max(name) for name in variables)),
        covariance=F.array(
            *(F.array(*(F.covar_pop(a, b) for b in variables)) for a in variables)
        ),
    ).first()
    # Floating-point error can give a constant column a small nonzero variance.
    has_variance = np.array(moments.varies, dtype=bool)
    covariance = np.where(
        np.outer(has_variance, has_variance),
        np.array(moments.covariance, dtype=float),
        0,
    )
    return moments.n, np.array(moments.means, dtype=float), covariance


def _fit_least_squares(
    means: np.ndarray, covariance: np.ndarray, num_features: int
) -> list[float | None]:
    """Regress the last variable on the first ``num_features``; return intercept, slopes and R^2."""
    unused_slopes = [None] * (len(means) - 1 - num_features)
    null_result = [None] * (len(means) + 1)
    stddev = np.sqrt(covariance.diagonal()[:num_features])
    if not stddev.all():
        return null_result
    correlation = covariance[:num_features, :num_features] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_THRESHOLD:
        return null_result
    target_covariance = covariance[:num_features, -1]
    target_variance = covariance[-1, -1]
    slopes = np.linalg.solve(correlation, target_covariance / stddev) / stddev
    r_squared = (
        float(slopes @ target_covariance / target_variance) if target_variance else None
    )
    return [
        float(means[-1] - slopes @ means[:num_features]),
        *slopes.tolist(),
        *unused_slopes,
        r_squared,
    ]


def _outcomes_overlap(days: np.ndarray, n_bad: np.ndarray, n_good: np.ndarray) -> bool:
    """Return whether on-time rows have both outcomes and late rows are not separable by delay."""
    is_late = days > 0
    bad_days = days[is_late & (n_bad > 0)]
    good_days = days[is_late & (n_good > 0)]
    if not (
        n_bad[~is_late].any()
        and n_good[~is_late].any()
        and bad_days.size
        and good_days.size
    ):
        return False
    return bad_days.min() < good_days.max() and good_days.min() < bad_days.max()


def _maximize_likelihood(
    design: np.ndarray, n_bad: np.ndarray, n_good: np.ndarray
) -> np.ndarray:
    """Fit logistic coefficients by Newton's method, halving any step that lowers the likelihood."""

    def log_loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return n_bad @ np.logaddexp(0, -logits) + n_good @ np.logaddexp(0, logits)

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probability = np.exp(-np.logaddexp(0, -design @ coefficients))
        hessian = (
            design.T * ((n_bad + n_good) * probability * (1 - probability)) @ design
        )
        step = np.linalg.solve(
            hessian, design.T @ (n_bad - (n_bad + n_good) * probability)
        )
        while log_loss(coefficients + step) > log_loss(coefficients):
            step /= 2
        coefficients += step
        if np.abs(step).max() < 1e-9:
            return coefficients
    raise FitError(f"The logistic fit did not settle in {_MAX_NEWTON_ITERATIONS} steps")
