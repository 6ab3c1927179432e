"""Test hypothesis tests against textbook values and reference computations on the sample tables."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from parcelpace.operators import inference
from parcelpace.queries import dashboards, statistics
from parcelpace.queries.statements import build_statement
from parcelpace.session import create_small_dataframe
from tests.support import assert_same_rows, assert_scalable_plan, connect_duckdb


def make_two_sample_df(spark, unflagged, flagged):
    rows = [(x, False) for x in unflagged] + [(x, True) for x in flagged]
    return create_small_dataframe(spark, rows, "x int, flag boolean")


def make_grouped_samples_df(spark, **samples):
    rows = [(key, x) for key, sample in samples.items() for x in sample]
    return create_small_dataframe(spark, rows, "key string, x int")


def test_t_tests_match_textbook_values(spark):
    scores_df = make_two_sample_df(spark, [5, 4, 5, 3, 4, 5, None], [1, 2, 1, 4])
    assert_same_rows(
        inference.student_t_test(scores_df, "x", "flag"),
        [(10, 3.3466401061, 8, None, 0.0101307215, True)],
    )
    assert_same_rows(
        inference.welch_t_test(scores_df, "x", "flag", alpha=0.01),
        [(10, 2.9848100290, 4.3525179856, None, 0.0364420993, False)],
    )


@pytest.mark.parametrize("t_test", [inference.student_t_test, inference.welch_t_test])
@pytest.mark.parametrize(
    "samples", [([], []), ([1, 2, 3], []), ([4, 4], [2, 2]), ([1], [2])]
)
def test_undefined_t_tests_return_only_sample_size(spark, t_test, samples):
    n = sum(map(len, samples))
    assert_same_rows(
        t_test(make_two_sample_df(spark, *samples), "x", "flag"), [(n, *[None] * 5)]
    )


def test_welch_statistic_is_null_for_constant_samples_across_partitions(spark):
    scores_df = spark.range(0, 294, 1, 3).selectExpr(
        "1 + id % 2 AS x", "id % 2 = 0 AS flag"
    )
    assert inference.welch_t_test(scores_df, "x", "flag").first().statistic is None


def test_only_pooled_t_test_supports_single_observation_sample(spark):
    scores_df = make_two_sample_df(spark, [3, 4, 5], [1])
    pooled = inference.student_t_test(scores_df, "x", "flag").first()
    assert pooled.statistic == pytest.approx(2.598076)
    assert inference.welch_t_test(scores_df, "x", "flag").first().statistic is None


def test_chi_square_with_and_without_yates(spark):
    df = make_two_sample_df(spark, [0] * 30 + [1] * 10, [0] * 10 + [1] * 30)
    corrected_df = inference.chi_square_tests(df, ["x"], "flag")
    assert_same_rows(corrected_df, [("x", 2, 80, 18.05, 1, None, 2.15178644e-05, True)])
    assert (
        inference.chi_square_tests(df, ["x"], "flag", yates=False).first().statistic
        == 20
    )


@pytest.mark.parametrize(
    ("samples", "group_count"), [(([1, 1], [1]), 1), (([1, 2, 2], []), 2)]
)
def test_chi_square_requires_two_categories_per_variable(spark, samples, group_count):
    result_df = inference.chi_square_tests(
        make_two_sample_df(spark, *samples), ["x"], "flag"
    )
    assert_same_rows(result_df, [("x", group_count, 3, *[None] * 5)])


def test_contingency_table_includes_zero_cells_but_not_unobserved_categories(spark):
    cells_df = inference.contingency_table(
        make_two_sample_df(spark, [0, 0, 1], [1]), "x", "flag"
    )
    assert_same_rows(
        cells_df,
        [(0, False, 2, 1.5), (0, True, 0, 0.5), (1, False, 1, 1.5), (1, True, 1, 0.5)],
    )
    single_cell_df = inference.contingency_table(
        make_two_sample_df(spark, [0], []), "x", "flag"
    )
    assert_same_rows(single_cell_df, [(0, False, 1, 1)])


def test_anova_selects_largest_groups_before_dropping_nulls(spark):
    df = make_grouped_samples_df(
        spark, a=[1, 2, 3], b=[2, 3, 4], c=[3, 4, 5], blank=[None] * 5, rare=[50, 60]
    )
    assert_same_rows(
        inference.one_way_anova(df, "x", "key", 4), [(9, 3, 2, 6, 0.125, False)]
    )


@pytest.mark.parametrize("samples", [{"a": [1, 2, 3, 4]}, {"a": [1, 1], "b": [2, 2]}])
def test_anova_requires_two_groups_and_within_group_variance(spark, samples):
    assert_same_rows(
        inference.one_way_anova(
            make_grouped_samples_df(spark, **samples), "x", "key", 5
        ),
        [(4, *[None] * 5)],
    )


def test_pairwise_means_reports_difference_when_variance_is_zero(spark):
    pairs_df = inference.pairwise_means(
        make_grouped_samples_df(spark, b=[2, 2], a=[5]), "x", "key", 5
    )
    assert_same_rows(pairs_df, [("a", "b", 1, 2, 3, None, None, None)])


@pytest.mark.parametrize(
    ("ys", "expected"),
    [
        ([2, 1, 4, 3, 5], (5, 0.8, 0.64, 0.1040880387, False, "strong")),
        ([0.3, 0.2, 0.1, 0.0, None], (4, -1, 1, 0, True, "strong")),
        ([0.1] * 5, (5, *[None] * 5)),
        ([1, 2], (2, *[None] * 5)),
    ],
)
def test_pearson(spark, ys, expected):
    pairs_df = create_small_dataframe(spark, enumerate(ys, start=1), "x int, y double")
    assert_same_rows(
        inference.pearson_tests(pairs_df, {"xy": ("x", "y")}), [("xy", *expected)]
    )


@pytest.fixture(scope="module")
def stated(sample_dir):
    connection = connect_duckdb(sample_dir)

    def run_statement(name):
        cursor = connection.execute(build_statement(name))
        return pd.DataFrame(
            cursor.fetchall(), columns=[column[0] for column in cursor.description]
        )

    return run_statement


def upper_tail(log_density, start):
    """Integrate a density from ``start`` upwards using the trapezoidal rule on a geometric grid."""
    x = start + np.concatenate([[0], np.geomspace(1e-7, 1e7, 400_000)])
    density = np.exp(log_density(x))
    return float(((density[1:] + density[:-1]) / 2) @ np.diff(x))


def f_upper_tail(f, df1, df2):
    log_beta = (
        math.lgamma(df1 / 2) + math.lgamma(df2 / 2) - math.lgamma((df1 + df2) / 2)
    )

    def log_density(x):
        odds = df1 * x / df2
        return (
            df1 / 2 * np.log(odds)
            - (df1 + df2) / 2 * np.log1p(odds)
            - np.log(x)
            - log_beta
        )

    return upper_tail(log_density, f)


def chi_square(keys, flags):
    observed = pd.crosstab(keys, flags).to_numpy()
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    dof = len(observed) - 1
    deviation = np.maximum(abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
    chi2 = (deviation**2 / expected).sum()
    log_scale = math.lgamma(dof / 2) + dof / 2 * math.log(2)
    return (
        chi2,
        dof,
        upper_tail(lambda x: (dof / 2 - 1) * np.log(x) - x / 2 - log_scale, chi2),
    )


def get_top_state_delays(fact):
    states = sorted(fact.seller_state.value_counts().index[:5])
    return {
        state: fact.delivery_delay[fact.seller_state == state].dropna()
        for state in states
    }


def within_mean_square(samples):
    dof = sum(len(sample) - 1 for sample in samples)
    return sum(((sample - sample.mean()) ** 2).sum() for sample in samples) / dof, dof


def cohort_scores(fact):
    return (
        fact.review_score[fact.is_late == is_late].dropna() for is_late in (False, True)
    )


def approx_row(*expected):
    return tuple(
        (
            pytest.approx(value, rel=1e-6, abs=1e-300)
            if isinstance(value, float)
            else value
        )
        for value in expected
    )


def test_suite_on_sample_tables(spark, sample_dir, stated):
    suite_df = statistics.hypothesis_test_suite(spark, sample_dir)
    results = {row.test_name: row[1:] for row in suite_df.collect()}
    assert_scalable_plan(suite_df)
    fact = stated("delivery_fact")

    on_time, late = cohort_scores(fact)
    sizes = np.array([len(on_time), len(late)])
    se_squared = [on_time.var(), late.var()] / sizes
    t = (on_time.mean() - late.mean()) / math.sqrt(sum(se_squared))
    dof = sum(se_squared) ** 2 / sum(se_squared**2 / (sizes - 1))
    assert results["welch_t"] == approx_row(
        sum(sizes), t, dof, None, f_upper_tail(t * t, 1, dof), True
    )

    chi2, dof, p = chi_square(fact.review_score == 1, fact.is_late)
    assert results["chi_square"] == approx_row(len(fact), chi2, dof, None, p, p < 0.05)

    samples = get_top_state_delays(fact).values()
    all_delays = pd.concat(samples)
    ms_within, dof = within_mean_square(samples)
    ss_between = sum(
        len(sample) * (sample.mean() - all_delays.mean()) ** 2 for sample in samples
    )
    f = ss_between / 4 / ms_within
    p = f_upper_tail(f, 4, dof)
    assert results["anova"] == approx_row(len(all_delays), f, 4, dof, p, p < 0.05)

    queries = (
        statistics.welch_t_test,
        statistics.chi_square_test,
        statistics.one_way_anova,
    )
    for query, name in zip(queries, ("welch_t", "chi_square", "anova")):
        assert_same_rows(query(spark, sample_dir), [results[name]])


def test_pairwise_states_on_sample_tables(spark, sample_dir, stated):
    results = {
        row[:2]: row[2:]
        for row in statistics.pairwise_states(spark, sample_dir).collect()
    }
    samples = get_top_state_delays(stated("delivery_fact"))
    ms_within, dof = within_mean_square(samples.values())
    assert sorted(results) == list(combinations(samples, 2))
    for states, result in results.items():
        a, b = (samples[state] for state in states)
        q = abs(a.mean() - b.mean()) / math.sqrt(
            ms_within / 2 * (1 / len(a) + 1 / len(b))
        )
        p = min(1, 10 * f_upper_tail(q * q / 2, 1, dof))
        assert result == approx_row(len(a), len(b), a.mean() - b.mean(), q, p, p < 0.05)


def test_homogeneity_on_sample_tables(spark, sample_dir, stated):
    fact = stated("delivery_fact")
    results = statistics.late_rate_homogeneity(spark, sample_dir).collect()
    assert {row.dimension for row in results} == {
        "shipping_route",
        "customer_state",
        "seller_id",
    }
    for dimension, *result in results:
        rows = fact[fact.groupby(dimension).is_late.transform("size") >= 10]
        chi2, dof, p = chi_square(rows[dimension], rows.is_late)
        assert tuple(result) == approx_row(dof + 1, len(rows), chi2, dof, p, p < 0.05)


def test_correlations_on_sample_tables(spark, sample_dir, stated):
    fact = stated("delivery_fact")
    pairs = {
        "distance_delay": fact[["haversine_distance_km", "delivery_delay"]],
        "delay_score": fact[["delivery_delay", "review_score"]],
        "seller_rate_score": stated("seller_scorecard")[
            ["delay_rate_pct", "avg_review_score"]
        ],
    }
    results = {
        row[0]: row[1:6]
        for row in statistics.pearson_tests(spark, sample_dir).collect()
    }
    for name, pair in pairs.items():
        n, r = len(pair.dropna()), pair.corr().iloc[0, 1]
        p = f_upper_tail(r * r * (n - 2) / (1 - r * r), 1, n - 2)
        assert results[name] == approx_row(n, r, r * r, p, p < 0.05)


def test_impact_report_on_sample_tables(spark, sample_dir, stated):
    on_time, late = cohort_scores(stated("delivery_fact"))
    ms_within, dof = within_mean_square([on_time, late])
    t = (on_time.mean() - late.mean()) / math.sqrt(
        ms_within * (1 / len(on_time) + 1 / len(late))
    )
    p = f_upper_tail(t * t, 1, dof)
    report_df = dashboards.delay_impact_report(spark, sample_dir)
    assert tuple(report_df.first()) == approx_row(
        *stated("satisfaction_gap").iloc[0],
        t,
        p,
        p < 0.001,
        *stated("bad_review_lift").iloc[0],
        stated("seller_pareto").sellers_needed[0],
        stated("state_pareto").in_focus.sum(),
        stated("ltv_at_risk").set_index("unit").total_ltv_at_risk["rows"],
    )
    assert_scalable_plan(report_df)
    pooled = statistics.student_t_test(spark, sample_dir).first()
    assert tuple(pooled) == approx_row(dof + 2, t, dof, None, p, p < 0.001)
