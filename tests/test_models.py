"""Test models against NumPy reference solutions and held-out data."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelpace.errors import TableError
from parcelpace.jobs import scoring
from parcelpace.models import (
    bootstrap,
    clusters,
    forecasts,
    hubs,
    regressions,
    seller_effects,
)
from parcelpace.models.duration import DurationModel
from parcelpace.plans.lead_times import parse_orders_with_lead_times, filter_by_status
from parcelpace.plans.updates import get_latest_updates
from parcelpace.queries import inputs, statistics
from parcelpace.queries.statements import build_statement
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import (
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    PROMISED,
    PURCHASED,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_fact_df,
    max_partition_fraction,
)

COORDINATE_COLUMNS = ["customer_lat", "customer_lng"]
CUTOFF = pd.Timestamp(forecasts.BACKTEST_FROM)


@pytest.fixture(scope="module")
def fact(spark, sample_dir):
    inputs.run_cleaning(spark, sample_dir)
    return inputs.load_fact_rows(spark, sample_dir)


@pytest.fixture(scope="module")
def frame(fact):
    return fact.toArrow().to_pandas()


@pytest.fixture(scope="module")
def promise_model(fact, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("promises")
    scoring.train_promises(fact, model_dir)
    return model_dir


def make_late_deliveries_df(spark, **points_by_state):
    records = [
        {
            "delivery_delay": 1,
            "customer_state": state,
            "customer_lat": lat,
            "customer_lng": lng,
        }
        for state, points in points_by_state.items()
        for lat, lng in points
    ]
    return make_fact_df(spark, records)


def test_bootstrap_error_approximates_clustered_standard_error(fact, frame):
    scored = frame.dropna(subset="review_score")
    cohorts = scored.groupby("is_late").review_score
    influence = (scored.review_score - cohorts.transform("mean")) / cohorts.transform(
        "size"
    )
    expected = math.sqrt((influence.groupby(scored.order_id).sum() ** 2).sum())

    result = bootstrap.satisfaction_gap_interval(fact).first()
    assert (result.scored_rows, result.scored_orders) == (
        len(scored),
        scored.order_id.nunique(),
    )
    assert result.satisfaction_gap == pytest.approx(
        cohorts.mean()[False] - cohorts.mean()[True]
    )
    assert result.std_error == pytest.approx(expected, rel=0.2)
    assert result.ci_high == pytest.approx(
        result.satisfaction_gap + 1.96 * result.std_error
    )
    assert_same_rows(bootstrap.satisfaction_gap_interval(fact.repartition(3)), [result])


def test_linear_fits_match_least_squares(fact, frame):
    handling_hours = (frame[HANDED_OVER] - frame[APPROVED]).dt.total_seconds() / 3600
    columns = [
        frame.delivery_delay,
        frame.haversine_distance_km,
        handling_hours,
        frame.product_weight_g / 1000,
    ]
    delay, *features = pd.concat(columns, axis=1).dropna().to_numpy().T
    for n_features, fit in enumerate(
        regressions.delay_regressions(fact).collect(), start=1
    ):
        design = np.column_stack([np.ones_like(delay), *features[:n_features]])
        weights, (rss,), *_ = np.linalg.lstsq(design, delay)
        r_squared = 1 - rss / (delay.var() * len(delay))
        assert_same_rows(
            [fit[1:]], [(len(delay), *weights, *[None] * (3 - n_features), r_squared)]
        )


def test_linear_fits_without_unique_solution_are_null(spark):
    start = datetime(2018, 1, 1)
    collinear_records = [
        {
            "delivery_delay": 3,
            "haversine_distance_km": 0.1 * n,
            APPROVED: start,
            HANDED_OVER: start + timedelta(hours=7 * n),
            "product_weight_g": float(n * n),
        }
        for n in range(9)
    ]
    fits_df = regressions.delay_regressions(
        make_fact_df(spark, collinear_records)
    ).drop("model_name")
    assert_same_rows(
        fits_df, [(9, 3, 0, None, None, None), (9, *[None] * 5), (9, *[None] * 5)]
    )


def test_logistic_fit_has_zero_log_likelihood_gradient(fact, frame):
    terms = regressions.bad_review_odds(fact).collect()
    rows = frame.dropna(subset=["review_score", "delivery_delay"])
    design = np.column_stack(
        [np.ones(len(rows)), rows.is_late, rows.delivery_delay.clip(lower=0)]
    )
    probability = 1 / (1 + np.exp(-design @ [term.coefficient for term in terms]))
    assert np.abs(design.T @ ((rows.review_score <= 2) - probability)).max() < 1e-4
    assert all(
        t.n == len(rows) and t.odds_ratio == np.exp(t.coefficient) for t in terms
    )


@pytest.mark.parametrize(
    "scores_by_delay",
    [
        {0: [1, 5]},
        {0: [1, 5], 2: [1, 5]},
        {0: [5, 5], 1: [1, 5], 2: [1, 5]},
        {0: [1, 5], 1: [5], 2: [1, 5], 3: [1]},
    ],
    ids=[
        "nothing late",
        "one day of lateness",
        "no bad review on time",
        "a day parts the outcomes",
    ],
)
def test_logistic_fit_without_unique_finite_mle_is_null(spark, scores_by_delay):
    records = [
        {"delivery_delay": delay, "review_score": score}
        for delay, scores in scores_by_delay.items()
        for score in scores
    ]
    fit_df = regressions.bad_review_odds(make_fact_df(spark, records)).drop("term")
    assert_same_rows(fit_df, [(len(records), None, None)] * 3)


def assert_solves_ridge(df):
    keys = ["seller_id", "customer_zip_code_prefix"]
    data = df.select(*keys, "delivery_delay").toArrow().to_pandas().dropna()
    sellers, destinations = (pd.get_dummies(data[key], dtype=float) for key in keys)
    design = np.hstack([sellers, destinations])
    demeaned_delay = data.delivery_delay - data.delivery_delay.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ demeaned_delay
    )
    result = sorted(seller_effects.seller_adjusted_delay(df).collect())
    seller_stats = data.groupby("seller_id").delivery_delay.agg(["size", "mean"])
    assert_same_rows([row[:3] for row in result], seller_stats.itertuples())
    assert [row.seller_effect_days for row in result] == pytest.approx(
        effects[: len(seller_stats)], abs=0.005
    )


def test_seller_effects_on_sample_tables(fact):
    assert_solves_ridge(fact)


def test_seller_effects_with_low_destination_overlap(spark, as_if_large):
    groups = [
        ("a", 1, 9, 900),
        ("b", 2, -9, 900),
        ("b", 1, 0, 3),
        ("c", 3, 4, 1),
        (None, 3, 50, 5),
    ]
    records = [
        {
            "seller_id": seller,
            "customer_zip_code_prefix": prefix,
            "delivery_delay": delay,
        }
        for seller, prefix, delay, count in groups
        for _ in range(count)
    ]
    assert_solves_ridge(make_fact_df(spark, records))


def mean_distances(sites, points):
    def to_unit_vectors(degrees):
        lat, lng = np.radians(np.asarray(degrees, dtype=float)).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        )

    chords = np.linalg.norm(
        to_unit_vectors(sites)[:, None] - to_unit_vectors(points), axis=2
    )
    return (2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))).mean(axis=1)


def find_min_mean_distance(points):
    """Run a coarse-to-fine grid search, starting from the input points and a global grid."""
    grid = np.mgrid[-12:13, -12:13].reshape(2, -1).T
    sites = np.vstack([points, grid * (7.5, 15)])
    step = 4.0
    while step > 1e-7:
        sites = sites[mean_distances(sites, points).argmin()] + grid * step
        step = step / 2
    return mean_distances(sites, points).min()


def assert_hubs_are_optimal(result, points_by_state):
    assert {row.customer_state for row in result} == points_by_state.keys()
    for state, count, lat, lng, distance in result:
        points = points_by_state[state]
        min_distance = find_min_mean_distance(points)
        assert count == len(points)
        assert distance == pytest.approx(
            mean_distances([(lat, lng)], points)[0], abs=1e-6
        )
        assert distance <= min_distance + max(min_distance / 1000, 0.01), state


def test_hubs_on_sample_tables(fact, frame):
    late = frame[frame.is_late].dropna(subset=COORDINATE_COLUMNS)
    result = hubs.state_hub_locations(fact).collect()
    assert_hubs_are_optimal(
        result,
        {
            s: rows[COORDINATE_COLUMNS].to_numpy()
            for s, rows in late.groupby("customer_state")
        },
    )


def test_hubs_are_optimal_for_edge_cases_regardless_of_partitioning(spark, configure):
    edge_cases = {
        "single": [(-3.3, -41.7)] * 2,
        "even pair": [(0, 0), (4, 4)],
        "nearly even pair": [(0, 0)] * 200 + [(4, 4)] * 201,
        "line": [(0, lng) for lng in (0, 1, 2, 30, 31)],
        "blunt triangle": [(0, 0), (0.58, 1), (0.58, -1)],
        "date line": [(10, 179), (11, -179), (12, 178), (9, -177)],
        "pole": [(88, 0), (88, 120), (87, -120)],
        "strays": [(-23, -46), (-22, -47), (-23.5, -45), (23, 46), (-46, -23), (0, 0)],
        "globe": np.random.default_rng(3)
        .uniform((-80, -180), (80, 180), (12, 2))
        .tolist(),
    }
    df = make_late_deliveries_df(spark, **edge_cases)
    result = hubs.state_hub_locations(df).collect()
    assert_hubs_are_optimal(result, edge_cases)
    assert ("single", 2, -3.3, -41.7, 0) in [tuple(row) for row in result]
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(hubs.state_hub_locations(df.repartition(3)), result)


def test_clusters_converge_regardless_of_partitioning(fact, frame, configure):
    result = clusters.late_delivery_clusters(fact).collect()
    points = frame[frame.is_late][COORDINATE_COLUMNS].dropna().to_numpy()
    centroids = [(row.center_lat, row.center_lng) for row in result]
    assert [row.cluster_id for row in result] == list(range(1, 9))
    assert centroids == sorted(centroids)
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, row in enumerate(result):
        cluster_mask = squared_distances.argmin(axis=1) == index
        assert row.late_orders == cluster_mask.sum() > 0
        assert row.squared_error == pytest.approx(
            squared_distances[cluster_mask, index].sum()
        )
        assert math.dist(centroids[index], points[cluster_mask].mean(axis=0)) <= 0.01
    assert (
        squared_distances.min(axis=1).sum()
        <= points.var(axis=0).sum() * len(points) / 2
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(clusters.late_delivery_clusters(fact.repartition(3)), result)


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    original_seeded = clusters._seeded

    def seed_with_distant_centroid(points, centroids, k, seed):
        return original_seeded(
            points, centroids or [(0.0, 0.0), (80.0, 170.0)], k, seed
        )

    monkeypatch.setattr(clusters, "_seeded", seed_with_distant_centroid)
    result_df = clusters.late_delivery_clusters(
        make_late_deliveries_df(spark, anywhere=[(0, 0), (0, 1), (9, 0)]), k=2
    )
    assert_same_rows(result_df, [(1, 0, 0.5, 2, 0.5), (2, 9, 0, 1, 0)])


def test_fewer_than_k_distinct_points_form_one_cluster_each(spark):
    df = make_late_deliveries_df(
        spark, anywhere=[(1.1, 5), (1.1, 5), (1.1, 5), (-2, 7), (None, 3)]
    )
    assert_same_rows(
        clusters.late_delivery_clusters(df), [(1, -2, 7, 1, 0), (2, 1.1, 5, 3, 0)]
    )


def test_late_risk_outperforms_base_rate_on_holdout_orders(fact, frame, tmp_path):
    scores = (
        forecasts.backtest_late_risk(fact, tmp_path / "model").toArrow().to_pandas()
    )
    eligible = frame.dropna(subset=[HANDED_OVER, PROMISED])
    base_rate = eligible.is_late[
        (eligible[PURCHASED] < CUTOFF) & (eligible[DELIVERED] < CUTOFF)
    ].mean()
    probability = scores.late_probability.to_numpy()
    is_late = scores.is_late.to_numpy()
    assert len(scores) == (eligible[PURCHASED] >= CUTOFF).sum()
    assert ((probability > 0) & (probability < 1)).all()
    assert (probability[is_late][:, None] > probability[~is_late]).mean() >= 0.8
    assert ((probability - is_late) ** 2).mean() < 0.8 * (
        (base_rate - is_late) ** 2
    ).mean()


def test_eta_meets_coverage_target_and_outperforms_constant_baseline(
    fact, frame, tmp_path
):
    predictions = forecasts.backtest_eta(fact, tmp_path / "model").toArrow().to_pandas()
    training_rows = frame[(frame[PURCHASED] < CUTOFF) & (frame[DELIVERED] < CUTOFF)]

    def pinball_loss(predicted_days):
        residual = predictions.actual_delivery_days - predicted_days
        return np.maximum(0.95 * residual, -0.05 * residual).mean()

    assert len(predictions) == (frame[PURCHASED] >= CUTOFF).sum()
    assert (
        0.92
        <= (predictions.actual_delivery_days <= predictions.predicted_days).mean()
        <= 0.98
    )
    assert pinball_loss(predictions.predicted_days) < 0.8 * pinball_loss(
        training_rows.actual_delivery_days.quantile(0.95)
    )


@pytest.mark.parametrize(
    "backtest", [forecasts.backtest_late_risk, forecasts.backtest_eta]
)
def test_forecasts_have_no_target_leakage_or_partition_dependence(
    fact, tmp_path, backtest
):
    is_before_cutoff = F.col(PURCHASED) < F.lit(str(CUTOFF)).cast("timestamp_ntz")
    outcome_cols = (
        DELIVERED,
        "actual_delivery_days",
        "delivery_delay",
        "is_late",
        "review_score",
    )
    masked_df = fact.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in outcome_cols}
    )
    assert_same_rows(
        backtest(masked_df.repartition(3), tmp_path / "blind").drop(*outcome_cols),
        backtest(fact, tmp_path / "sighted").drop(*outcome_cols),
    )


def test_order_with_many_items_counts_once_in_training(fact, tmp_path):
    first_order_id = fact.orderBy(PURCHASED).first().order_id
    extra_items_df = fact.where(F.col("order_id") == first_order_id).withColumns(
        {"order_item_id": F.explode(F.sequence(F.lit(-3000), F.lit(-1)))}
    )
    assert_same_rows(
        forecasts.backtest_eta(fact.union(extra_items_df), tmp_path / "huge"),
        forecasts.backtest_eta(fact, tmp_path / "plain"),
    )


def test_saved_model_scores_unseen_and_missing_values(spark, fact, tmp_path):
    trained_model = forecasts.train_eta(fact, tmp_path / "model")
    new_items_df = make_fact_df(
        spark,
        [{}, {"seller_id": "new", "customer_state": "??", "freight_value": math.inf}],
    )
    predictions_df = forecasts.with_predicted_days(
        new_items_df, DurationModel.load(spark, tmp_path / "model")
    )
    assert_same_rows(
        predictions_df, forecasts.with_predicted_days(new_items_df, trained_model)
    )
    assert all(5 < row.predicted_days < 60 for row in predictions_df.collect())
    with pytest.raises(TableError, match="exists already"):
        forecasts.train_eta(fact, tmp_path / "model")
    with pytest.raises(TableError, match="no finished model"):
        DurationModel.load(spark, tmp_path / "elsewhere")


def test_model_without_training_data_scores_all_rows(fact, tmp_path):
    scores_df = forecasts.backtest_late_risk(
        fact, tmp_path / "model", since=date(2000, 1, 1)
    )
    assert_same_rows(scores_df.select("late_probability").distinct(), [(0.5,)])


def test_late_risk_scores_all_in_transit_items(spark, messy_dir):
    scores = statistics.open_item_late_risk(spark, messy_dir).collect()
    in_transit_sql = f"""
        SELECT DISTINCT order_id, order_item_id
        FROM ({build_statement("parsed_orders")}) JOIN order_items USING (order_id)
        WHERE order_status IN ('shipped', 'approved') AND {DELIVERED} IS NULL
          AND {PURCHASED} IS NOT NULL AND {HANDED_OVER} IS NOT NULL AND {PROMISED} IS NOT NULL"""
    expected = connect_duckdb(messy_dir).execute(in_transit_sql).fetchall()
    assert expected
    assert_same_rows([row[:2] for row in scores], expected)
    assert all(0 < row.late_probability <= 1 for row in scores)


def test_eta_fits_effects_for_sellers_of_only_lighter_items(spark, tmp_path):
    items = [
        {"order_id": f"o{n}", "actual_delivery_days": 5 + 20 * (n % 2), **item}
        for n in range(40)
        for item in (
            {"order_item_id": 1, "seller_id": "heavy", "product_weight_g": 900.0},
            {
                "order_item_id": 2,
                "seller_id": ("quick", "slow")[n % 2],
                "product_weight_g": 1.0,
            },
        )
    ]
    model = forecasts.train_eta(make_fact_df(spark, items), tmp_path / "model")
    effects = dict(model.effects["seller_id"].collect())
    assert effects["quick"] < -0.2 and effects["slow"] > 0.2
    assert sum(model.residual_counts) == 40


def test_late_risk_is_monotonic_in_time_and_reaches_one_when_overdue(
    spark, promise_model
):
    purchased_at = datetime(2018, 1, 1, 12)
    timestamps = {
        PURCHASED: purchased_at,
        HANDED_OVER: datetime(2018, 1, 3),
        PROMISED: datetime(2018, 1, 21),
    }
    items_df = make_fact_df(
        spark,
        [timestamps | {APPROVED: purchased_at + timedelta(n / 2)} for n in range(60)],
    )
    model = DurationModel.load(spark, promise_model / "transit")
    scores_df = forecasts.with_late_probability(items_df, model, as_of=F.col(APPROVED))
    risks = [row.late_probability for row in scores_df.orderBy(APPROVED).collect()]
    assert risks == sorted(risks)
    assert risks[0] < risks[30] < risks[39] < risks[40] == 1


def test_open_item_late_risk_predicts_actual_outcomes(spark, sample_dir, promise_model):
    sources = Sources(spark, sample_dir)
    outcomes_df = parse_orders_with_lead_times(
        filter_by_status(get_latest_updates(sources["order_updates"]))
    )
    scores_df = scoring.score_late_risk(sources, promise_model / "transit")
    labels_df = outcomes_df.where("delivery_delay IS NOT NULL").select(
        "order_id", "is_late"
    )
    labeled = scores_df.join(labels_df, "order_id").toArrow().to_pandas()
    probability = labeled.late_probability.to_numpy()
    is_late = labeled.is_late.to_numpy()
    assert len(labeled) > 100 and is_late[probability == 1].mean() > 0.9
    assert ((probability - is_late) ** 2).mean() < 0.6 * is_late.var()


def test_missing_weight_is_imputed_with_median(spark, frame, promise_model):
    items_df = make_fact_df(
        spark, [{}, {"product_weight_g": frame.product_weight_g.median()}]
    )
    model = DurationModel.load(spark, promise_model / "eta")
    predictions_df = forecasts.with_predicted_days(items_df, model)
    assert predictions_df.select("predicted_days").distinct().count() == 1


def test_scoring_identical_features_avoids_partition_skew(
    spark, promise_model, as_if_large, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    item_ids = F.explode(F.sequence(F.lit(1), F.lit(10_000)))
    items_df = make_fact_df(spark, [{"seller_id": "s"}]).withColumn(
        "order_item_id", item_ids
    )
    model = DurationModel.load(spark, promise_model / "eta")
    predictions_df = forecasts.with_predicted_days(items_df, model)
    assert max_partition_fraction(predictions_df) < 0.15


def test_all_open_orders_are_scored_with_target_coverage(
    spark, sample_dir, frame, promise_model
):
    sources = Sources(spark, sample_dir)
    promises_df = scoring.score_promises(sources, promise_model)
    result = (
        scoring.with_outcomes(promises_df, sources["order_updates"])
        .toArrow()
        .to_pandas()
    )
    open_orders_sql = f"""
        SELECT order_id, floor(epoch(max({PURCHASED}) OVER () - {PURCHASED}) / 86400)
        FROM ({build_statement("parsed_orders")})
        QUALIFY order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
            AND {DELIVERED} IS NULL AND {PURCHASED} IS NOT NULL"""
    expected = connect_duckdb(sample_dir).execute(open_orders_sql).fetchall()
    assert_same_rows(zip(result.order_id, result.waited_days), expected)
    assert (result.promised_days >= result.waited_days).all()

    labeled = result.dropna()

    def pinball_loss(predicted_days):
        residual = labeled.actual_delivery_days - predicted_days
        return np.maximum(0.95 * residual, -0.05 * residual).mean()

    baseline_days = labeled.waited_days.clip(
        lower=frame.actual_delivery_days.quantile(0.95)
    )
    assert 0.9 <= (labeled.actual_delivery_days <= labeled.promised_days).mean() <= 0.99
    assert pinball_loss(labeled.promised_days) < 0.7 * pinball_loss(baseline_days)


def test_model_queries_match_before_and_after_cleaning_job(
    spark, sample_dir, fact, tmp_path
):
    (tmp_path / "uncleaned").symlink_to(sample_dir)
    queries = [
        statistics.satisfaction_gap_interval,
        statistics.delay_regressions,
        statistics.bad_review_model,
        statistics.seller_adjusted_delay,
        statistics.state_hub_locations,
        statistics.late_delivery_clusters,
        statistics.late_risk_model,
        statistics.eta_model,
        statistics.open_order_promises,
    ]

    def assert_results_match(query):
        assert_same_rows(
            query(spark, str(tmp_path / "uncleaned")), query(spark, sample_dir)
        )

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(assert_results_match, queries))
