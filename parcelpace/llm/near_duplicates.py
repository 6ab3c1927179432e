"""Find and remove near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelpace.llm.components import find_component_roots
from parcelpace.llm.documents import apply_findings, document_key, text_or_empty
from parcelpace.llm.gray_index import find_spanning_edges
from parcelpace.llm.tasks import array_udf
from parcelpace.operators.joins import duplicate_safe_salt_columns, join_lookup
from parcelpace.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def shingle_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms one shingle, and a blank text hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), "big"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each input row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id``
    is the minimum ``doc_id`` in the connected component. The search is exact. Fingerprints are
    deduplicated first, so exact duplicates add no search cost.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are included, but ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input yields an empty result.
    """
    return _with_canonical_document(docs, shingle_words, max_distance).select(
        F.col("document.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum id from each group of ``find_near_duplicate_groups``.

    All columns are preserved. Among rows with the same id and text, an arbitrary one is kept.
    """
    matches_canonical = F.col("document") == F.col("leader")
    findings = (
        _with_canonical_document(docs, shingle_words, max_distance)
        .groupBy("document", matches_canonical.alias("finding"))
        .count()
        .filter("NOT finding OR count > 1")
    )
    findings = materialize(findings, "near-duplicates")

    def deduplicate(df: DataFrame, is_canonical: Column) -> DataFrame:
        unaffected_df = df.filter(F.isnull(is_canonical))
        if findings.filter("finding").isEmpty():
            return unaffected_df
        return unaffected_df.union(
            df.filter(is_canonical).dropDuplicates(["doc_id", "text"])
        )

    return apply_findings(docs, findings, deduplicate)


def _with_canonical_document(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its group's minimum key, ``leader``."""
    if shingle_words < 1:
        raise ValueError("A shingle takes at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [shingle_simhash(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    fingerprint = array_udf(docs.sparkSession, hash_batch, "long")(
        text_or_empty().cast("binary")
    )
    hashed_df = materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("document").alias("first")),
        "distinct-fingerprints",
    )
    roots_df = find_component_roots(find_spanning_edges(distinct_df, max_distance))
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = materialize(
        components_df.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("leader"))
    lookup_df = join_lookup(
        components_df, canonical_df, "root", ["fingerprint"]
    ).select("fingerprint", "leader")
    return join_lookup(
        hashed_df, lookup_df, "fingerprint", duplicate_safe_salt_columns(["document"])
    )
