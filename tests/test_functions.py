"""Test column expressions against Python reference implementations and hand-computed values."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelpace.functions import distributions, geo, labels, numbers, times
from parcelpace.session import create_small_dataframe
from tests.marketplace import MALFORMED_TIMES


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def reference_parse_timestamp(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[-: ]", text)))
    except ValueError:
        return None


@st.composite
def almost_times(draw):
    """Generate timestamp strings with up to two adjacent characters inserted or overwritten."""
    text = draw(st.datetimes()).isoformat(" ", "seconds")
    start = draw(st.integers(0, len(text)))
    mutation = draw(st.text("0123456789 -:.+TZ\n٣", max_size=2))
    return (
        text[:start]
        + mutation
        + text[start + draw(st.sampled_from([0, len(mutation)])) :]
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(almost_times(), min_size=30, max_size=60))
def test_timestamp_parsing_matches_python_reference(spark, texts):
    parsed = evaluate(
        spark, "text string", [[text] for text in texts], times.parse_time("text")
    )
    assert parsed == [reference_parse_timestamp(text) for text in texts]


def test_malformed_check_flags_invalid_but_not_missing_timestamps(spark):
    malformed = [
        *MALFORMED_TIMES,
        "0000-01-01 00:00:00",
        "2018-01-01 23:59:60",
        "2018-01-01 10:00:00\n",
    ]
    accepted = [
        None,
        "",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2016-02-29 00:00:00",
    ]
    flags = evaluate(
        spark,
        "t string",
        [[t] for t in malformed + accepted],
        times.is_malformed_time("t"),
    )
    assert flags == [True] * len(malformed) + [False] * len(accepted)


def test_whole_days_between_floors_elapsed_time(spark):
    intervals = [
        (datetime(2018, 1, 1, 1), datetime(2018, 1, 1, 0)),
        (datetime(2018, 1, 1, 23), datetime(2018, 1, 2, 1)),
        (datetime(2018, 1, 1), datetime(2018, 1, 3)),
        (datetime(2018, 1, 1), None),
    ]
    days = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        intervals,
        times.whole_days_between("a", "b"),
    )
    assert days == [-1, 0, 2, None]


def test_hours_between_ignores_daylight_saving(spark):
    dst_intervals = [(datetime(2017, 10, 14, 0, 30), datetime(2017, 10, 15, 0, 30))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, schema, dst_intervals, times.hours_between("a", "b")) == [24]


def test_calendar_labels(spark):
    label_functions = (
        times.month_label,
        times.quarter_label,
        times.dashboard_quarter_label,
    )
    week_start = times.period_start("t", "week")
    expression = F.struct(*(label_fn("t") for label_fn in label_functions), week_start)
    (sunday_labels,) = evaluate(
        spark, "t timestamp_ntz", [[datetime(2018, 4, 1, 23, 59)]], expression
    )
    assert tuple(sunday_labels) == ("2018-04", "2018Q2", "Q2-2018", date(2018, 3, 26))
    assert times.quarter_start("Q4-2017") == date(2017, 10, 1)


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-20_000, 20_001) / 1000
    result = evaluate(
        spark, "x double", values[:, None].tolist(), numbers.round_half_even("x")
    )
    assert result == np.round(values, 2).tolist()
    assert "-0.0" not in map(str, result)


def test_percent_is_null_for_zero_denominator(spark):
    percentages = evaluate(
        spark, "a int, b int", [(1, 4), (0, 0)], numbers.percent("a", "b")
    )
    assert percentages == [25, None]


def test_great_circle_distances(spark):
    coordinate_pairs = [
        (0, 0, 0, 1),
        (0, 1, 0, 0),
        (0, 0, 0, 180),
        (8, 20, -8, -160),
        (5, 5, 5, 5),
    ]
    *distances, null_result = evaluate(
        spark,
        "a double, b double, c double, d double",
        [*coordinate_pairs, (0, 0, None, 1)],
        geo.haversine_km(("a", "b"), ("c", "d")),
    )
    assert distances == pytest.approx(
        [111.194927, 111.194927, 20015.086796, 20015.086796, 0]
    )
    assert null_result is None


def test_labels_at_threshold_boundaries(spark):
    rates = [[4.99], [5.0], [10.0], [13.0], [13.01], [None]]
    severities = evaluate(spark, "rate double", rates, labels.severity("rate"))
    assert severities == ["minor", "moderate", "moderate", "severe", "severe", None]
    risk_labels = evaluate(spark, "rate double", rates[3:5], labels.risk_label("rate"))
    assert risk_labels == ["Normal", "High Risk"]


def test_zero_score_is_bad_review_but_not_one_star(spark):
    flags = F.array(labels.is_bad_review(), labels.is_one_star())
    result = evaluate(spark, "review_score int", [[0], [1], [2], [3], [None]], flags)
    assert result == [
        [True, False],
        [True, True],
        [True, False],
        [False, False],
        [False, False],
    ]


@pytest.mark.parametrize(
    ("tail", "closed_form"),
    [
        (
            lambda: distributions.t_two_sided_p("x", F.lit(1)),
            lambda x: 2 * math.atan2(1, x) / math.pi,
        ),
        (
            lambda: distributions.f_upper_p("x", F.lit(2), F.lit(6)),
            lambda x: (1 + x / 3) ** -3,
        ),
        (
            lambda: distributions.chi_square_upper_p("x", F.lit(2)),
            lambda x: math.exp(-x / 2),
        ),
        (
            lambda: distributions.chi_square_upper_p("x", F.lit(1)),
            lambda x: math.erfc(math.sqrt(x / 2)),
        ),
    ],
)
def test_tail_probabilities_match_closed_forms(spark, tail, closed_form):
    points = [0.0, 0.1, 1.0, 7.5, 900.0]
    *p_values, null_result = evaluate(
        spark, "x double", [[x] for x in [*points, None]], tail()
    )
    assert p_values == pytest.approx([closed_form(x) for x in points], rel=1e-10, abs=0)
    assert null_result is None


def test_t_tail_converges_to_normal_for_large_degrees_of_freedom(spark):
    points = [0.001, 0.5, 2.0, 10.0]
    p_value_col = distributions.t_two_sided_p("x", F.lit(1e12))
    p_values = evaluate(spark, "x double", [[x] for x in points], p_value_col)
    assert p_values == pytest.approx(
        [math.erfc(x / math.sqrt(2)) for x in points], rel=1e-3, abs=0
    )
