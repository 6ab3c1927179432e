"""The hub location in each state that minimizes the mean distance to its late deliveries.

This is the geometric median on the sphere. All states are solved together: each iteration
evaluates several candidates derived from each state's current hub and keeps the best. Candidates
come from the Weiszfeld step, which guarantees descent, the Newton step, which converges quickly,
and the point with the highest weight-to-distance ratio, in case the median is a data point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.errors import FitError
from parcelpace.functions.geo import EARTH_RADIUS_KM
from parcelpace.functions.measures import row_count
from parcelpace.operators.grouping import get_latest_per_key, summarize
from parcelpace.sources.scratch import materialize, materialized, successive_tables

# A hub has converged once its mean distance is within either tolerance of the optimum.
RELATIVE_TOLERANCE = 0.0005
TOLERANCE_KM = 0.005
MAX_ITERATIONS = 200

_STATE_COL = "customer_state"
_ON_SITE_KM = 0.001
_START_CELL_DEGREES = 30
_NEWTON_LENGTHS = (1.0, 0.5, 0.2, 0.05, 0.01)
_WEISZFELD_LENGTHS = (1.0, 2.0, 8.0, 64.0, 512.0)


def state_hub_locations(fact: DataFrame) -> DataFrame:
    """Return one hub per destination state, with the count of late rows and their mean distance."""
    keys = {_STATE_COL: _STATE_COL, "lat": "customer_lat", "lng": "customer_lng"}
    weighted_points = summarize(fact.filter("is_late"), keys, weight=row_count())
    with materialized(weighted_points, "points") as points, successive_tables(
        "trial-hubs"
    ) as checkpoint:
        hubs = checkpoint(
            _select_best_candidates(points, _get_initial_candidates(points))
        )
        for _ in range(MAX_ITERATIONS):
            unconverged_hubs = hubs.filter("NOT is_settled")
            if unconverged_hubs.isEmpty():
                result = hubs.select(
                    _STATE_COL, "late_orders", "hub_lat", "hub_lng", "mean_distance_km"
                )
                return materialize(result, "hubs")
            updated_hubs = _select_best_candidates(
                points, _generate_next_candidates(unconverged_hubs)
            )
            hubs = checkpoint(hubs.filter("is_settled").unionByName(updated_hubs))
    raise FitError(f"The hubs did not settle in {MAX_ITERATIONS} passes")


def _get_initial_candidates(points: DataFrame) -> DataFrame:
    """Return each state's weighted centroid and its highest-weight point in each grid cell.

    The per-cell candidates matter when outlier coordinates form a separate, distant cluster.
    """
    centroids = summarize(
        points,
        [_STATE_COL],
        x=F.expr("sum(weight * cos(radians(lat)) * cos(radians(lng)))"),
        y=F.expr("sum(weight * cos(radians(lat)) * sin(radians(lng)))"),
        z=F.expr("sum(weight * sin(radians(lat)))"),
    ).selectExpr(
        _STATE_COL,
        "1 AS attempt",
        "degrees(atan2(z, hypot(x, y))) AS hub_lat",
        "degrees(atan2(y, x)) AS hub_lng",
    )
    cell_keys = {
        f"{axis}_cell": F.floor(F.col(axis) / _START_CELL_DEGREES)
        for axis in ("lat", "lng")
    }
    by_weight = F.struct("weight", "lat", "lng")
    top_points = summarize(
        points, {_STATE_COL: _STATE_COL, **cell_keys}, point=F.max(by_weight)
    )
    return centroids.union(
        top_points.selectExpr(_STATE_COL, "0", "point.lat", "point.lng")
    )


def _select_best_candidates(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each state's lowest-mean-distance candidate, with its gradient and Hessian terms."""
    point_offsets = (
        points.join(candidates, _STATE_COL)
        .selectExpr("*", "radians(hub_lat) AS here", "radians(lat) AS there")
        .selectExpr("*", "radians(lng - hub_lng) AS turn")
        .selectExpr(
            "*",
            "cos(there) * sin(turn) AS east",
            "cos(here) * sin(there) - sin(here) * cos(there) * cos(turn) AS north",
            "sin(here) * sin(there) + cos(here) * cos(there) * cos(turn) AS up",
        )
        .selectExpr(
            "*", "hypot(east, north) AS reach", "atan2(hypot(east, north), up) AS arc"
        )
        .selectExpr(
            "*", f"if(arc * {EARTH_RADIUS_KM} > {_ON_SITE_KM}, weight, NULL) AS away"
        )
        .selectExpr("*", "try_divide(away, reach) AS pull")
        .selectExpr("*", "try_divide(pull * up, reach * reach) AS bend")
    )
    candidate_stats = summarize(
        point_offsets,
        [_STATE_COL, "attempt", "hub_lat", "hub_lng"],
        late_orders=F.expr("sum(weight)"),
        mean_distance_km=F.expr(f"sum(weight * arc) / sum(weight) * {EARTH_RADIUS_KM}"),
        on_site=F.expr("sum(if(away IS NULL, weight, 0))"),
        pull_east=F.expr("sum(pull * east)"),
        pull_north=F.expr("sum(pull * north)"),
        closeness=F.expr("sum(try_divide(away, arc))"),
        bend_east=F.expr("sum(bend * north * north)"),
        bend_north=F.expr("sum(bend * east * east)"),
        bend_mixed=F.expr("-sum(bend * east * north)"),
        magnet=F.expr("max(struct(float(try_divide(away, arc)), lat, lng))"),
    )
    # Round so that floating-point summation order cannot break ties between candidates.
    ranking = [
        F.expr("-round(mean_distance_km, 8)"),
        F.expr("-attempt"),
        "hub_lat",
        "hub_lng",
    ]
    # The optimum is within twice the mean distance, and the current gradient bounds the slope.
    max_improvement = "2 * mean_distance_km * net_pull / late_orders"
    tolerance = f"greatest(mean_distance_km * {RELATIVE_TOLERANCE}, {TOLERANCE_KM})"
    return (
        get_latest_per_key(candidate_stats, [_STATE_COL], ranking)
        .drop("attempt")
        .selectExpr(
            "*", "greatest(hypot(pull_east, pull_north) - on_site, 0) AS net_pull"
        )
        .selectExpr("*", f"{max_improvement} <= {tolerance} AS is_settled")
    )


def _generate_next_candidates(hubs: DataFrame) -> DataFrame:
    """Return the candidates reached by scaled Newton and Weiszfeld steps from each hub.

    Also includes the point with the highest weight-to-distance ratio.
    """
    step_exprs = [
        f"named_struct('east', {method}_east * {step_size}, 'north', {method}_north * {step_size})"
        for method, step_sizes in (
            ("newton", _NEWTON_LENGTHS),
            ("weiszfeld", _WEISZFELD_LENGTHS),
        )
        for step_size in step_sizes
    ]
    steps = (
        hubs.selectExpr(
            "*",
            "try_divide(1, bend_east * bend_north - bend_mixed * bend_mixed) AS inverse",
            "try_divide(net_pull, hypot(pull_east, pull_north) * closeness) AS damping",
        )
        .selectExpr(
            "*",
            "(bend_north * pull_east - bend_mixed * pull_north) * inverse AS newton_east",
            "(bend_east * pull_north - bend_mixed * pull_east) * inverse AS newton_north",
            "pull_east * damping AS weiszfeld_east",
            "pull_north * damping AS weiszfeld_north",
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(step_exprs)})) AS (attempt, step)"
        )
    )
    return _apply_geodesic_steps(steps).union(
        hubs.selectExpr(_STATE_COL, "-1", "magnet.lat", "magnet.lng")
    )


def _apply_geodesic_steps(steps: DataFrame) -> DataFrame:
    """Move each hub along a great circle by its ``step``, given in radians east and north."""
    return (
        steps.filter("step.east IS NOT NULL")
        .selectExpr(
            "*",
            "radians(hub_lat) AS here",
            "hypot(step.east, step.north) AS arc",
            "atan2(step.east, step.north) AS bearing",
        )
        .selectExpr(
            "*",
            "cos(here) * cos(arc) - sin(here) * sin(arc) * cos(bearing) AS x",
            "sin(arc) * sin(bearing) AS y",
            "sin(here) * cos(arc) + cos(here) * sin(arc) * cos(bearing) AS z",
        )
        .selectExpr(
            _STATE_COL,
            "attempt",
            "degrees(atan2(z, hypot(x, y))) AS hub_lat",
            "pmod(hub_lng + degrees(atan2(y, x)) + 180, 360) - 180 AS hub_lng",
        )
    )
