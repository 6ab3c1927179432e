"""Tests for deduplication of repeated line spans against a sequential single-pass reference."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parcelpace.llm import queries
from parcelpace.llm.repeated_lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    make_edge_case_rows,
    sample,
)
from tests.support import assert_same_rows


def reference_remove_repeated_lines(rows, window_size=3):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, cleaned_text, len(cleaned_text), len(removed_indices)


def select_result_columns(df):
    return df.select("doc_id", "text", "n_chars", "n_removed_lines")


def test_sample_documents_match_reference(spark, sample_dir):
    expected = list(
        reference_remove_repeated_lines(
            sample(sample_dir, "documents", "doc_id", "text")
        )
    )
    assert any(n_removed for *_, n_removed in expected)
    assert_same_rows(
        select_result_columns(queries.deduplicated_lines(spark, sample_dir)), expected
    )


def test_overlapping_spans_long_text_and_skew_match_reference(spark, as_if_large):
    rng = random.Random(1)
    lines = [*"abcdefghij", " a\r", "", " \t"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 20)))) for n in range(200)
    ]
    rows += [(n, f"own {n}\nall\nrights\nreserved") for n in range(200, 3200)]
    rows += [(-1, "\n".join(str(n % 9000) for n in range(12_000)))]
    result_df = remove_repeated_lines(
        documents(spark, rows).withColumn("n_chars", F.length("text"))
    )
    assert_same_rows(
        select_result_columns(result_df), reference_remove_repeated_lines(rows)
    )
    assert_native_plan(result_df)


def test_merges_overlapping_and_adjacent_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nz"),
        (3, "a\nb\nc\nd\nx\ny\nz\nown\nb\n\nc\nd"),
    ]
    last_doc = (
        remove_repeated_lines(documents(spark, rows)).filter("doc_id = 3").first()
    )
    assert (last_doc.text, last_doc.removed_spans) == ("own", [(0, 6), (8, 11)])


def test_edge_case_rows_without_repeated_lines_are_unchanged(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert_same_rows(drop_repeated_lines(docs_df), docs_df)


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    span = "a\nb\nc"
    rows = [
        (None, f"{span}\nmine"),
        (5, span),
        (5, span),
        (6, f"own\n{span}"),
        (6, f"own\n{span}"),
    ]
    cleaned_rows = drop_repeated_lines(
        documents(spark, [*rows, (7, f"{span}\n ")])
    ).collect()
    expected = [(None, "mine"), (5, span), (5, span), (6, "own"), (6, "own")]
    assert_same_rows([row[:2] for row in cleaned_rows], expected)
    assert_conflicting_columns_preserved(cleaned_rows)


def test_keeps_span_once_when_different_texts_share_an_id(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert_same_rows(result_df.select("n_removed_lines"), [(0,), (3,)])


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
