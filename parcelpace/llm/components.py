"""Connected components of a graph whose edges do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.tasks import map_batches
from parcelpace.operators.joins import join_lookup
from parcelpace.sources.scratch import materialize, materialized, successive_tables

# Number of edges that a task contracts at a time.
EDGES_PER_CHUNK = 2**20


def find_component_roots(
    links: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with bigint ``node`` and ``peer`` columns. Tasks first contract
    bounded chunks of edges into stars. Each iteration then points every node at its smallest
    neighbour, performs one pointer-jumping step and reattaches the other edges to the parents.
    This converges in a polylogarithmic number of iterations, never increases the edge count, and
    never collects a node's adjacency list.
    """
    stars = map_batches(
        links.select("node", "peer").distinct(),
        lambda batches: map(_contract_to_stars, _chunk_batches(batches, chunk_links)),
        "node long, peer long",
    )
    with successive_tables("links") as checkpoint:
        edges = checkpoint(stars)
        while True:
            min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("parent"))
            with materialized(min_neighbours, "parents") as parents:
                edges = checkpoint(_relink_to_parents(edges, parents))
            if edges.filter("moved").isEmpty():
                return materialize(
                    edges.select("node", F.col("peer").alias("root")), "roots"
                )


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return labels pointing to each set's smallest member."""
    labels = labels.copy()
    while len(left):
        left_roots = labels[left]
        right_roots = labels[right]
        np.minimum.at(
            labels,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[left] != labels[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the root of its set."""
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch({"node": nodes[non_roots], "peer": nodes[labels[non_roots]]})


def _relink_to_parents(links: DataFrame, parents: DataFrame) -> DataFrame:
    peer_parents = parents.select(
        F.col("node").alias("peer"), F.col("parent").alias("beyond")
    )
    joined = join_lookup(
        join_lookup(links, parents, "node", ["peer"]),
        peer_parents,
        "peer",
        ["node"],
        census=links,
    )
    is_parent_edge = F.col("peer") == F.col("parent")
    source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    endpoints = source, F.coalesce("beyond", "peer")
    return (
        joined.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("peer")
        )
        .agg(F.bool_or(~is_parent_edge | F.isnotnull("beyond")).alias("moved"))
        .filter("node != peer")
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += len(buffer[-1])
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([links["node"].to_numpy(), links["peer"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes, union_sets(np.arange(len(nodes)), *indices.reshape(2, -1))
    )
