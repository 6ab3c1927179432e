"""Each seller's effect on delivery delay, controlling for destination.

The model is ``delay = mean + seller effect + destination effect`` with a ridge penalty on every
effect. Given the destination effects, each seller's effect has a closed form. Substituting it
leaves a linear system over destinations, solved by the preconditioned conjugate gradient method.
The matrix is stored as a DataFrame of (seller, destination) cells; vectors are DataFrames too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.errors import FitError
from parcelpace.functions.columns import all_not_null
from parcelpace.functions.measures import mean_delay, row_count
from parcelpace.operators.grouping import summarize
from parcelpace.sources.scratch import materialize, successive_tables

PENALTY = 10.0
TOLERANCE_DAYS = 0.005
MAX_ITERATIONS = 500
_DESTINATION_COL = "customer_zip_code_prefix"


def seller_adjusted_delay(
    fact: DataFrame, penalty: float = PENALTY, tolerance_days: float = TOLERANCE_DAYS
) -> DataFrame:
    """Return each seller's mean delay and adjusted effect, accurate to ``tolerance_days``."""
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    valid_df = fact.filter(
        all_not_null("seller_id", _DESTINATION_COL, "delivery_delay")
    )
    cell_totals = summarize(
        valid_df,
        ["seller_id", _DESTINATION_COL],
        n=row_count(),
        days=F.sum("delivery_delay"),
    )
    excess_delay = F.col("days") - F.col("n") * valid_df.agg(mean_delay()).scalar()
    cells = materialize(cell_totals.withColumn("excess", excess_delay), "cells")

    # A seller has at most one cell per zip prefix regardless of row count, which bounds skew.
    # Partition by seller and persist so that every iteration reuses the same partitioning.
    cells_by_seller = cells.repartition(len(cells.inputFiles()) or 1, "seller_id")
    cells_by_seller = cells_by_seller.sortWithinPartitions("seller_id").persist()
    try:
        with successive_tables("trial-effects") as checkpoint:
            solution = _solve_destination_effects(
                cells_by_seller, penalty, tolerance_days, checkpoint
            )
            destination_effects = materialize(solution, "effects")
    finally:
        cells_by_seller.unpersist()
    residual_delay = F.sum(F.col("excess") - F.col("n") * F.col("effect"))
    return summarize(
        cells.join(destination_effects, _DESTINATION_COL),
        ["seller_id"],
        total_orders=F.sum("n"),
        avg_delay=F.sum("days") / F.sum("n"),
        seller_effect_days=residual_delay / (F.sum("n") + penalty),
    )


def _solve_destination_effects(
    cells: DataFrame,
    penalty: float,
    tolerance: float,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Solve for the destination effects with the preconditioned conjugate gradient method.

    Each iteration makes one pass over ``cells`` and saves its state with ``checkpoint``. The
    normal equations are diagonally dominant by a margin of ``penalty``, so the error in any
    effect is bounded by the maximum absolute residual divided by ``penalty``.
    """
    n, residual, direction, matvec = map(F.col, ("n", "residual", "direction", "image"))
    diagonal = F.col("diagonal")
    seller_window = Window.partitionBy("seller_id")
    cell_weight = n / (F.sum(n).over(seller_window) + penalty)

    def subtract_seller_effect(value: Column) -> Column:
        return value - cell_weight * F.sum(value).over(seller_window)

    cell_terms = {
        "own": n * (1 - cell_weight),
        "left": subtract_seller_effect(F.col("excess")),
    }
    state = summarize(
        cells.withColumns(cell_terms),
        [_DESTINATION_COL],
        diagonal=F.sum("own") + penalty,
        residual=F.sum("left"),
    ).withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    state = checkpoint(state)

    for _ in range(MAX_ITERATIONS):
        joined_df = cells.join(state, _DESTINATION_COL)
        state = summarize(
            joined_df.withColumn("left", subtract_seller_effect(n * direction)),
            [_DESTINATION_COL, "diagonal", "residual", "effect", "direction"],
            image=F.sum("left") + penalty * direction,
        )
        state = checkpoint(state)
        stats = summarize(
            state,
            worst=F.max(F.abs(residual)),
            curvature=F.sum(direction * matvec),
            residuals=F.sum(residual * residual / diagonal),
            mixed=F.sum(residual * matvec / diagonal),
            images=F.sum(matvec * matvec / diagonal),
        ).first()
        if stats.worst is None or stats.worst <= tolerance * penalty:
            return state.select(_DESTINATION_COL, "effect")
        alpha = stats.residuals / stats.curvature
        beta = 1 + alpha * (alpha * stats.images - 2 * stats.mixed) / stats.residuals
        next_residual = residual - alpha * matvec
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + beta * direction,
            }
        )
    raise FitError(
        f"Seller effects did not settle to {tolerance} days in {MAX_ITERATIONS} steps"
    )
