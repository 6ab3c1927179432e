"""Tests for the containment search against a brute-force comparison of items and documents."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from parcelpace.llm import queries
from parcelpace.llm.decontamination import drop_contaminated, find_leaks
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    make_edge_case_rows,
    generate_prose,
    sample,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def generate_shingles(rows):
    for row_id, text in set(rows):
        if words := tokenize_words(text):
            yield row_id, {
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }


def reference_contamination(docs, items, threshold="0.8"):
    items = list(generate_shingles(items))
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in generate_shingles(docs)
        for item_id, item_shingles in items
        if len(doc_shingles & item_shingles) >= Fraction(threshold) * len(item_shingles)
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    docs = sample(sample_dir, "documents", "doc_id", "text")
    leaks = reference_contamination(
        docs, sample(sample_dir, "benchmark", "item_id", "text")
    )
    assert leaks
    expected = []
    for doc_id, _ in docs:
        scores = {
            item_id: score
            for leak_doc_id, item_id, score in leaks
            if leak_doc_id == doc_id
        }
        expected.append(
            (doc_id, bool(scores), max(scores.values(), default=0.0), sorted(scores))
        )
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir), expected)


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_perturbed_items_of_varying_length_near_threshold(
    spark, as_if_large, threshold
):
    rng = random.Random(1)
    items = [
        (n, generate_prose(n, size))
        for n, size in enumerate([5, 6, 9, 14, 20, 21, 54, 300])
    ]
    docs = []
    for n in range(400):
        words = rng.choice(items)[1].split()
        words = words[: len(words) - rng.randint(0, len(words) // 4)]
        for _ in range(rng.randint(0, 2)):
            words.insert(
                rng.randint(0, len(words)), generate_prose(n, rng.choice([1, 200]))
            )
        docs.append((n, f"{generate_prose(1000 + n, n)}\n{', '.join(words).upper()}"))
    expected = reference_contamination(docs, items, threshold)
    assert 50 < len(expected) < 380
    leaks_df = find_leaks(
        documents(spark, docs), make_benchmark_df(spark, items), float(threshold)
    )
    assert_same_rows(leaks_df, expected)
    assert_native_plan(leaks_df)


def test_handles_edge_cases_and_skewed_benchmark_item(spark, as_if_large):
    trailing_passage = " ".join(generate_prose(902, 60_000).split()[-20:])
    items = [
        (1, trailing_passage),
        (1, trailing_passage),
        (None, generate_prose(901, 12)),
        (2, None),
        (3, "?!"),
    ]
    items += [
        (4, "two words"),
        (5, "the"),
        (6, generate_prose(903, 10)),
        (6, generate_prose(905, 10)),
    ]
    docs = make_edge_case_rows() + [
        (1000 + n, generate_prose(903, 12)) for n in range(1500)
    ]
    expected = reference_contamination(docs, items)
    assert {item_id for _, item_id, _ in expected} == {1, None, 4, 6}
    assert_same_rows(
        find_leaks(documents(spark, docs), make_benchmark_df(spark, items)), expected
    )


def test_only_contaminated_rows_are_dropped(spark):
    items = [
        (1, generate_prose(901, 12)),
        (2, generate_prose(903, 12)),
        (3, generate_prose(905, 12)),
    ]
    result = drop_contaminated(
        documents(spark, make_edge_case_rows()), make_benchmark_df(spark, items)
    ).collect()
    clean_rows = [
        row
        for row in make_edge_case_rows()
        if not reference_contamination([row], items)
    ]
    assert len(clean_rows) == len(make_edge_case_rows()) - 4
    assert_same_rows([row[:2] for row in result], clean_rows)
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_input(spark, docs, items):
    clean_df = drop_contaminated(
        documents(spark, docs), make_benchmark_df(spark, items)
    )
    assert clean_df.count() == len(docs)
