"""Tests for weighted SimHash fingerprints and neighbour search against brute-force references."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import pytest
from xxhash import xxh64_intdigest

from parcelpace.llm.fingerprints import (
    count_neighbours,
    find_neighbours,
    fingerprint_documents,
)
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import (
    assert_native_plan,
    hamming_distance,
    generate_clustered_fingerprints,
    documents,
    make_edge_case_rows,
    generate_prose,
    tokenize_words,
)
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "doc_id long, fingerprint long"


def reference_fingerprint(text):
    words, votes = [word.encode() for word in tokenize_words(text)], [0] * 64
    for start in range(max(len(words) - 1, 1)):
        bigram = words[start : start + 2]
        hashed = reduce(lambda seed, word: xxh64_intdigest(word, seed), bigram, 42)
        weight = sum(min(len(word), 10) for word in bigram)
        votes = [
            v + (weight if hashed >> bit & 1 else -weight)
            for bit, v in enumerate(votes)
        ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_edge_case_fingerprints_match_reference(spark):
    result_df = fingerprint_documents(documents(spark, make_edge_case_rows()))
    expected = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in set(make_edge_case_rows())
    ]
    assert_same_rows(
        [(doc_id, fp % 2**64) for doc_id, fp in result_df.collect()], expected
    )
    assert_native_plan(result_df)


def test_mean_hamming_distance_approximates_angular_distance(spark):
    n_pairs, overlaps = 40, (1, 0.99, 0.5, 0)
    texts = [
        f"{generate_prose(n, int(1000 * overlap))} {generate_prose(100 + n, 1000 - int(1000 * overlap))}"
        for overlap in overlaps
        for n in range(n_pairs)
    ]
    fingerprints = dict(
        fingerprint_documents(documents(spark, enumerate(texts))).collect()
    )
    for i, overlap in enumerate(overlaps):
        mean = (
            sum(
                hamming_distance(fingerprints[n], fingerprints[i * n_pairs + n])
                for n in range(n_pairs)
            )
            / n_pairs
        )
        assert mean == pytest.approx(64 * math.acos(overlap) / math.pi, abs=2)


@pytest.mark.parametrize(("radius", "page_size"), [(3, 256), (5, 8), (0, 256)])
def test_finds_each_pair_within_radius_exactly_once(
    spark, as_if_large, radius, page_size
):
    fingerprints = generate_clustered_fingerprints(radius)
    rows = list(enumerate(fingerprints + fingerprints[:100] + [None]))
    doc_ids = defaultdict(list)
    for doc_id, fp in rows[:-1]:
        doc_ids[fp].append(doc_id)
    query_fingerprints = [fp for doc_id, fp in rows[:-1] if doc_id % 20 == 0]
    expected = [
        (query, fp, hamming_distance(query, fp), len(doc_ids[fp]), min(doc_ids[fp]))
        for query in set(query_fingerprints)
        for fp in fingerprints
        if hamming_distance(query, fp) <= radius
    ]
    corpus_df = create_small_dataframe(spark, rows, SCHEMA)
    neighbours_df = find_neighbours(
        corpus_df.filter("doc_id % 20 = 0"), corpus_df, radius, page_size
    )
    assert_same_rows(neighbours_df, expected)
    assert_native_plan(neighbours_df)


def test_count_neighbours_handles_many_duplicates_and_unmatched_queries(
    spark, as_if_large
):
    corpus_df = create_small_dataframe(
        spark, [(n, 0) for n in range(5, 3005)] + [(2, 7), (None, 15)], SCHEMA
    )
    queries_df = create_small_dataframe(
        spark, [(1, 0), (1, 0), (2, 15), (3, -1), (4, None)], SCHEMA
    )
    assert_same_rows(
        count_neighbours(queries_df, corpus_df),
        [
            (1, 0, 3001, 2),
            (1, 0, 3001, 2),
            (2, 15, 2, 2),
            (3, -1, 0, None),
            (4, None, 0, None),
        ],
    )


def test_splits_skewed_bucket_without_losing_pairs(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    fingerprints = [n * 0x9E3779B9 % 2**20 for n in range(3000)]
    corpus_df = create_small_dataframe(spark, enumerate(fingerprints), SCHEMA)
    neighbours_df = find_neighbours(corpus_df.filter("doc_id % 20 = 0"), corpus_df)
    assert "_slice" in get_physical_plan(neighbours_df)
    expected = [
        (a, b)
        for a in fingerprints[::20]
        for b in fingerprints
        if hamming_distance(a, b) <= 3
    ]
    assert_same_rows(neighbours_df.select("fingerprint", "neighbour"), expected)


def test_empty_input(spark):
    empty_df = fingerprint_documents(documents(spark, []))
    assert empty_df.count() == count_neighbours(empty_df, empty_df).count() == 0
