"""A duration model that predicts the full distribution, not just the mean.

``log(1 + days)`` is the sum of a linear predictor over numeric features, a group effect for each
key column, and a residual. Effects are DataFrames, so they scale to high-cardinality keys such as
seller. Residuals are stored as a histogram, which makes no parametric assumption about the long
tail of stalled parcels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.errors import TableError
from parcelpace.operators.grouping import summarize
from parcelpace.operators.joins import duplicate_safe_salt_columns, join_lookup
from parcelpace.sources.location import Location
from parcelpace.sources.scratch import materialized

# Shrinkage pseudo-count: each group is treated as having this many extra zero-effect observations.
PRIOR_ROWS = 10

_BINS_PER_UNIT = 200
_PARAMETERS_FILE = "parameters.json"
_EXPECTED_LOG_DAYS_COL = "_expected_log_days"


@dataclass(frozen=True)
class DurationModel:
    """A fitted duration model.

    Scoring requires the model's feature and key columns, whose values may be null or unseen.

    Attributes:
        numbers: Names of the numeric feature columns.
        weights: The intercept, then a slope and a missing-indicator coefficient for each feature.
        effects: For each key column, a lookup table of its values and their ``effect``.
        lowest_bin: Index of the histogram bin containing the smallest residual.
        residual_counts: Weighted observation count per bin, starting at ``lowest_bin``.
        fills: Values used to impute nulls before training, by column.
    """

    numbers: list[str]
    weights: list[float]
    effects: dict[str, DataFrame]
    lowest_bin: int
    residual_counts: list[float]
    fills: dict[str, float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        days: Column,
        sample_weight: Column,
        feature_cols: Sequence[str],
        keys: Sequence[str],
        fill_values: Mapping[str, float | None],
        path: str,
    ) -> DurationModel:
        """Fit the model and save it to a new directory.

        Rows are weighted by ``sample_weight``, where 1 is a full observation. List ``keys`` from
        coarsest to finest.
        """
        model_dir = Location(df.sparkSession, str(path))
        if model_dir.exists():
            raise TableError(
                f"{model_dir} exists already; save each model in a folder of its own"
            )
        labelled_df = df.filter(days.isNotNull()).select(
            *feature_cols,
            *keys,
            _log_days(days).alias("target"),
            sample_weight.alias("share"),
        )
        target = F.col("target")
        sample_weight = F.col("share")
        residual = target - F.col(_EXPECTED_LOG_DAYS_COL)
        with materialized(labelled_df, "training") as train_df:
            coefficients = _fit_least_squares(
                train_df, _build_regression_terms(feature_cols), target, sample_weight
            )
            fitted_df = train_df.withColumn(
                _EXPECTED_LOG_DAYS_COL, _linear_predictor(feature_cols, coefficients)
            )
            effects = {}
            for key in keys:
                shrunk_effect = F.sum(sample_weight * residual) / (
                    F.sum(sample_weight) + PRIOR_ROWS
                )
                effect_df = summarize(fitted_df, [key], effect=shrunk_effect)
                effect_df.write.parquet(str(model_dir / key))
                effects[key] = model_dir.spark.read.schema(effect_df.schema).parquet(
                    str(model_dir / key)
                )
                fitted_df = _add_group_effect(fitted_df, key, effects[key], train_df)
            # Safe to collect: log durations span a few units, giving a few thousand bins at most.
            bin_counts = fitted_df.groupBy(_bin_residual(residual)).agg(
                F.round(F.sum(sample_weight), 6)
            )
            bins = dict(bin_counts.collect()) or {0: 0}
        parameters = {
            "numbers": list(feature_cols),
            "weights": coefficients,
            "lowest_bin": min(bins),
            "residual_counts": [
                bins.get(index, 0) for index in range(min(bins), max(bins) + 1)
            ],
            "fills": dict(fill_values),
        }
        (model_dir / _PARAMETERS_FILE).write_json(parameters | {"keys": list(keys)})
        return cls(effects=effects, **parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        """Load the model that ``fit`` saved at ``path``."""
        model_dir = Location(spark, str(path))
        parameters = (model_dir / _PARAMETERS_FILE).read_json()
        if parameters is None:
            raise TableError(f"There is no finished model at {model_dir}")
        effects = {
            key: spark.read.parquet(str(model_dir / key))
            for key in parameters.pop("keys")
        }
        return cls(effects=effects, **parameters)

    def with_quantile(
        self, df: DataFrame, q: float, output_col: str, elapsed: Column | None = None
    ) -> DataFrame:
        """Add the ``q`` quantile of the predicted duration, in days.

        If ``elapsed`` is given, condition on the duration exceeding that many days.
        """
        survival_counts = self._remaining()
        # For each bin, find the first bin where its survival count has dropped by a fraction q.
        quantile_bins = np.searchsorted(-survival_counts, -(1 - q) * survival_counts)
        offsets = (self.lowest_bin + quantile_bins - 1) / _BINS_PER_UNIT
        offset = (
            float(offsets[0]) if elapsed is None else self._in_bin_of(elapsed, offsets)
        )
        days = F.expm1(F.greatest(F.col(_EXPECTED_LOG_DAYS_COL) + offset, F.lit(0.0)))
        days = days if elapsed is None else F.greatest(days, elapsed)
        return self._with_expectation(df).select(*df.columns, days.alias(output_col))

    def with_chance_of_exceeding(
        self,
        df: DataFrame,
        days: Column,
        output_col: str,
        elapsed: Column | None = None,
    ) -> DataFrame:
        """Add the probability that the duration exceeds ``days``.

        If ``elapsed`` is given, condition on the duration exceeding that many days.
        """
        survival_counts = self._remaining()
        # Smooth with a pseudo-count of 0.5 per outcome so estimates are never exactly 0 or 1.
        survival_probs = (survival_counts + 0.5) / (survival_counts[0] + 1)
        probability = self._in_bin_of(days, survival_probs)
        if elapsed is not None:
            survival_at_elapsed = self._in_bin_of(elapsed, survival_probs)
            probability = F.when(elapsed >= days, 1.0).otherwise(
                probability / survival_at_elapsed
            )
        return self._with_expectation(df).select(
            *df.columns, probability.alias(output_col)
        )

    def _remaining(self) -> np.ndarray:
        """Return survival counts: the total observation count, then the count above each bin."""
        return np.cumsum([0.0, *reversed(self.residual_counts)])[::-1]

    def _in_bin_of(self, days: Column, values: np.ndarray) -> Column:
        """Look up the residual bin of ``days`` in ``values``, indexed like ``_remaining``."""
        index = (
            _bin_residual(_log_days(days) - F.col(_EXPECTED_LOG_DAYS_COL))
            - self.lowest_bin
            + 1
        )
        index = F.least(F.greatest(index, F.lit(0)), F.lit(len(values) - 1)).cast("int")
        return F.get(F.from_json(F.lit(str(values.tolist())), "array<double>"), index)

    def _with_expectation(self, df: DataFrame) -> DataFrame:
        predicted_df = df.withColumn(
            _EXPECTED_LOG_DAYS_COL, _linear_predictor(self.numbers, self.weights)
        )
        for key, effect_df in self.effects.items():
            predicted_df = _add_group_effect(predicted_df, key, effect_df, df)
        return predicted_df


def _log_days(days: Column) -> Column:
    return F.log1p(F.greatest(days, F.lit(0)))


def _bin_residual(residual: Column) -> Column:
    return F.ceil(residual * _BINS_PER_UNIT)


def _build_regression_terms(feature_cols: Sequence[str]) -> list[Column]:
    terms = [F.lit(1.0)]
    for name in feature_cols:
        is_finite = F.abs(name) < float("inf")
        terms.append(F.when(is_finite, F.col(name)).otherwise(0.0))
        terms.append(F.when(is_finite, 0.0).otherwise(1.0))
    return terms


def _linear_predictor(
    feature_cols: Sequence[str], coefficients: Sequence[float]
) -> Column:
    return sum(
        term * coef
        for term, coef in zip(_build_regression_terms(feature_cols), coefficients)
    )


def _add_group_effect(
    df: DataFrame, key: str, effect_df: DataFrame, census: DataFrame
) -> DataFrame:
    prediction = F.col(_EXPECTED_LOG_DAYS_COL) + F.coalesce("effect", F.lit(0.0))
    joined_df = join_lookup(
        df, effect_df, key, duplicate_safe_salt_columns(census.columns), census
    )
    return joined_df.withColumn(_EXPECTED_LOG_DAYS_COL, prediction).drop("effect")


def _fit_least_squares(
    df: DataFrame, terms: Sequence[Column], target: Column, sample_weight: Column
) -> list[float]:
    """Aggregate the weighted normal equations in one pass and solve them.

    The minimum-norm solution splits the coefficient among collinear terms.
    """
    weighted_terms = (term * F.sqrt(sample_weight) for term in [*terms, target])
    weighted_df = df.select(
        *(term.alias(f"x{i}") for i, term in enumerate(weighted_terms))
    )
    cross_products = (
        weighted_df.select("*", F.posexplode(F.array("*")))
        .groupBy("pos")
        .agg(*(F.expr(f"sum(col * {name})") for name in weighted_df.columns))
    )
    gram_matrix = np.zeros((len(weighted_df.columns), len(weighted_df.columns)))
    for index, *totals in cross_products.collect():
        gram_matrix[index] = totals
    return np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-10)[
        0
    ].tolist()
