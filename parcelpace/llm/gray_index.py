"""Connect 64-bit fingerprints within a Hamming radius using a tree index in Gray code order.

Fingerprints adjacent in Gray order share most of their leading bits. The tree is built bottom-up,
with each parent storing the bits common to its children as a mask and a pattern. The number of bits
in which two nodes' masked patterns differ is a lower bound on the distance between their
descendants, so a pair of subtrees is pruned as soon as that bound exceeds the radius.

To distribute the index, the block table buckets serve as its roots, and the sorted fingerprints are
split into branches of bounded size. Tasks search within each branch. When a bucket spans several
branches, Spark prunes branch pairs by their root nodes, and tasks search the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.block_tables import explode_table_keys, build_table_masks
from parcelpace.llm.components import build_star_edges, union_sets
from parcelpace.llm.tasks import build_list_array, map_batches, lengths_to_offsets
from parcelpace.sources.scratch import materialize

BRANCH_SIZE = 4096
_FAN_OUT = 4
_PAIR_BATCH_SIZE = 4096
_BRANCH_SCHEMA = "key_mask long, key long, mask long, pattern long, codes array<long>"


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in reflected Gray order, starting from the minimum bigint."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, branch_size: int = BRANCH_SIZE
) -> DataFrame:
    """Return ``node`` to ``peer`` edges with the same connectivity as all pairs within the radius.

    ``fingerprints`` must be a materialized table with unique ``fingerprint`` values. A task emits
    fewer edges than it has fingerprints, so a cluster of near-duplicates never expands to all pairs.
    """
    masks = build_table_masks(
        radius, fingerprints.count(), bucket_size=BRANCH_SIZE // 16
    )
    sort_columns = ["table", "key_rank", "rank"]
    sorted_entries = (
        explode_table_keys(fingerprints.select("fingerprint"), masks)
        .withColumns(
            {
                "key_rank": gray_rank(F.col("key")),
                "rank": gray_rank(F.col("fingerprint")),
            }
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("key_mask", "key", "fingerprint")
    )
    branch_rows = map_batches(
        sorted_entries,
        lambda batches: _split_into_branches(batches, branch_size),
        _BRANCH_SCHEMA,
    )
    branches = materialize(
        branch_rows.withColumn("branch", F.monotonically_increasing_id()), "branches"
    )

    intra_branch = branches.select(
        "key_mask", "codes", F.array().cast("array<long>").alias("others")
    )
    comparisons = intra_branch.unionByName(
        _find_branch_pairs(branches.filter(F.isnotnull("key")), radius)
    )
    return map_batches(
        comparisons,
        lambda batches: _generate_edges(batches, radius),
        "node long, peer long",
    )


def _find_branch_pairs(branches: DataFrame, radius: int) -> DataFrame:
    """Return pairs of branches in the same bucket whose root nodes are within the radius."""
    roots = branches.select("key_mask", "key", "mask", "pattern", "branch")
    other_roots = roots.toDF(
        "key_mask", "key", "other_mask", "other_pattern", "other_branch"
    )
    min_distance = F.expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    pairs = roots.join(other_roots, ["key_mask", "key"]).filter(
        (F.col("branch") < F.col("other_branch")) & (min_distance <= radius)
    )
    branch_codes = branches.select("branch", "codes")
    return (
        pairs.join(branch_codes, "branch")
        .join(branch_codes.toDF("other_branch", "others"), "other_branch")
        .repartition("branch", "other_branch")
        .select("key_mask", "codes", "others")
    )


def _split_into_branches(
    batches: Iterable[pa.RecordBatch], branch_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into branches that hold either whole buckets or part of one bucket.

    ``key`` is the bucket's key, or null if the branch holds several buckets.
    """
    for batch in batches:
        for start in range(0, len(batch), branch_size):
            chunk = batch.slice(start, branch_size)
            masks, keys, codes = (column.to_numpy() for column in chunk.columns)
            is_new_table = masks[1:] != masks[:-1]
            table_starts = np.flatnonzero(is_new_table) + 1
            bucket_starts = np.flatnonzero(is_new_table | (keys[1:] != keys[:-1])) + 1
            # Only the first and last buckets can extend beyond this chunk.
            offsets = np.unique(
                np.r_[
                    0, table_starts, bucket_starts[:1], bucket_starts[-1:], len(chunk)
                ]
            )
            first_idx = offsets[:-1]
            last_idx = offsets[1:] - 1
            common_ones = np.bitwise_and.reduceat(codes, first_idx)
            yield pa.record_batch(
                {
                    "key_mask": masks[first_idx],
                    "key": pa.array(
                        keys[first_idx], mask=keys[first_idx] != keys[last_idx]
                    ),
                    "mask": common_ones | np.bitwise_and.reduceat(~codes, first_idx),
                    "pattern": common_ones,
                    "codes": build_list_array(codes, offsets),
                }
            )


def _generate_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key_mask, *code_lists in zip(
            batch["key_mask"].to_numpy(), batch["codes"], batch["others"]
        ):
            branches = [codes.values.to_numpy() for codes in code_lists if len(codes)]
            codes = np.concatenate(branches)
            forest = _BranchForest(
                codes.view(np.uint64), [len(branch) for branch in branches]
            )
            yield build_star_edges(
                codes, forest.labels_within(radius, key_mask.view(np.uint64))
            )


class _BranchForest:
    """One or two branches stored as complete trees in shared arrays. Level 0 holds the leaves."""

    def __init__(self, codes: np.ndarray, sizes: list[int]) -> None:
        self._depth = 0
        while _FAN_OUT**self._depth < max(sizes):
            self._depth += 1
        # Pad each tree by repeating its last code, which leaves masks and patterns unchanged.
        slots = np.arange(_FAN_OUT**self._depth)
        self._leaves = np.concatenate(
            [
                np.minimum(start + slots, stop - 1)
                for start, stop in pairwise(lengths_to_offsets(sizes))
            ]
        )
        self._patterns = self._upwards(np.bitwise_and, codes[self._leaves])
        common_zeros = self._upwards(np.bitwise_and, ~codes[self._leaves])
        self._masks = [
            ones | zeros for ones, zeros in zip(self._patterns, common_zeros)
        ]

    def labels_within(self, radius: int, key_mask: np.uint64) -> np.ndarray:
        """Return component labels after connecting same-bucket codes within the radius.

        With one tree, compare pairs inside it. With two, compare only pairs across the trees.
        """
        labels = np.arange(self._leaves[-1] + 1)
        min_labels, max_labels = self._label_ranges(labels)
        stack = [(self._depth, np.array([0]), np.array([len(self._masks[-1]) - 1]))]
        while stack:
            level, left, right = stack.pop()
            masks = self._masks[level]
            patterns = self._patterns[level]
            diff_bits = (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
            is_candidate = (np.bitwise_count(diff_bits) <= radius) & (
                diff_bits & key_mask == 0
            )
            left, right = left[is_candidate], right[is_candidate]
            # Skip node pairs whose codes are all in the same component already.
            low, high = min_labels[level], max_labels[level]
            is_unmerged = (low[left] != high[right]) | (high[left] != low[right])
            is_unmerged |= low[left] != high[left]
            left, right = left[is_unmerged], right[is_unmerged]
            if level:
                stack += [
                    (level - 1, *pairs) for pairs in _batch_child_pairs(left, right)
                ]
            elif len(left):
                labels = union_sets(labels, self._leaves[left], self._leaves[right])
                min_labels, max_labels = self._label_ranges(labels)
        return labels

    def _label_ranges(
        self, labels: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        leaf_labels = labels[self._leaves]
        return self._upwards(np.minimum, leaf_labels), self._upwards(
            np.maximum, leaf_labels
        )

    def _upwards(self, reducer: np.ufunc, leaf_values: np.ndarray) -> list[np.ndarray]:
        levels = [leaf_values]
        for _ in range(self._depth):
            levels.append(reducer.reduce(levels[-1].reshape(-1, _FAN_OUT), axis=1))
        return levels


def _batch_child_pairs(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left = (left[:, None] * _FAN_OUT + left_child).ravel()
    right = (right[:, None] * _FAN_OUT + right_child).ravel()
    is_ordered = left <= right
    left, right = left[is_ordered], right[is_ordered]
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        yield left[start : start + _PAIR_BATCH_SIZE], right[
            start : start + _PAIR_BATCH_SIZE
        ]
