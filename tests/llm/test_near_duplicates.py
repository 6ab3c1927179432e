"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelpace.llm import queries
from parcelpace.llm.block_tables import build_table_masks
from parcelpace.llm.components import find_component_roots
from parcelpace.llm.gray_index import gray_rank, find_spanning_edges
from parcelpace.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    hamming_distance,
    generate_clustered_fingerprints,
    documents,
    find_connected_components,
    make_edge_case_rows,
    generate_prose,
    sample,
)
from tests.support import assert_same_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


def reference_duplicate_groups(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in hashed_rows}
    roots = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    min_id_by_root = {
        roots[fp]: doc_id
        for doc_id, fp in sorted((r for r in hashed_rows if r[0] is not None))[::-1]
    }
    return [
        (doc_id, f"{fp:016x}", min_id_by_root.get(roots[fp]))
        for doc_id, fp in hashed_rows
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        sample(sample_dir, "documents", "doc_id", "text")
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_edge_cases_and_many_duplicates_match_reference(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (1000 + n, generate_prose(1, 20)) for n in range(1500)
    ]
    groups = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(
        [(doc_id, f"{fp % 2**64:016x}", group_id) for doc_id, fp, group_id in groups],
        reference_duplicate_groups(rows),
    )


@pytest.mark.parametrize(
    ("radius", "branch_size"), [(4, 4096), (4, 37), (2, 5), (0, 64)]
)
def test_spanning_edges_preserve_connected_components(
    spark, as_if_large, radius, branch_size
):
    fingerprints = generate_clustered_fingerprints(radius)
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, radius, branch_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster_df = spark.range(2**11).toDF("fingerprint")
    assert find_spanning_edges(cluster_df, 4).count() < 10 * 2**11


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes_df = spark.range(256).select(
        F.expr("shiftleft(id >> 4, 60) | id & 15").alias("code")
    )
    ordered = [row.code for row in codes_df.orderBy(gray_rank(F.col("code"))).collect()]
    assert ordered[:4] == [0, 1, 3, 2]
    assert {hamming_distance(*pair) for pair in pairwise(ordered)} == {1}


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**5, 5), (10**8, 15), (10**11, 35)]
)
def test_fingerprints_within_radius_share_a_bucket_at_each_corpus_size(
    fingerprints, tables
):
    masks = build_table_masks(4, fingerprints, 256)
    rng = random.Random(1)
    assert len(masks) == tables
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_finds_chain_and_star_components_split_across_tasks(spark):
    nodes = random.Random(1).sample(range(-200, 200), 400)
    edges = [
        *pairwise(nodes[:24]),
        *pairwise(sorted(nodes[24:56])),
        (nodes[0], nodes[0]),
    ]
    edges += [(nodes[-1], node) for node in nodes[56:-1]]
    roots_df = find_component_roots(
        create_small_dataframe(spark, edges, "node long, peer long"), chunk_links=2
    )
    assert_same_rows(
        roots_df,
        [
            (node, root)
            for node, root in find_connected_components(nodes, edges).items()
            if node != root
        ],
    )


def test_keeps_one_row_per_duplicate_group(spark, as_if_large):
    long_text = generate_prose(1, 3000)
    short_text = generate_prose(2, 50)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
        (5, short_text),
        (5, short_text),
    ]
    rows += [
        (5, generate_prose(3, 50)),
        (9, None),
        (8, " "),
        (None, generate_prose(4, 50)),
    ]
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows], [rows[i] for i in (1, 3, 5, 7, 8)]
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
