"""Weighted SimHash fingerprints and neighbour search within a Hamming radius.

This module uses only native Spark operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName, any_of, as_column
from parcelpace.llm.block_tables import (
    FINGERPRINT_BITS,
    explode_table_keys,
    build_table_masks,
)
from parcelpace.llm.documents import explode_shingles, text_or_empty
from parcelpace.operators.joins import duplicate_safe_salt_columns, join_lookup
from parcelpace.sources.scratch import materialize

TERM_WORDS = 2
RADIUS = 3
PAGE_SIZE = 256
_MAX_WEIGHT_PER_WORD = 10


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), term_words: int = TERM_WORDS
) -> DataFrame:
    """Return each document's ``keys`` and the bigint SimHash ``fingerprint`` of its full text.

    A term is an n-gram of ``term_words`` words. Each occurrence casts a weighted vote for the bits
    set in its hash and against the rest. The weight is the total length of its words, capped at ten
    bytes each, which downweights stop words without relying on corpus statistics.

    Ties produce a 0 bit, so a null text or one without words has a fingerprint of zero. Rows with
    the same keys and text count as one document, and null is a valid key. Other columns are
    ignored. Votes are aggregated map-side.
    """
    key_columns = {f"_key_{i}": F.col(key) for i, key in enumerate(keys)}
    terms = explode_shingles(
        docs, key_columns | {"_text": F.xxhash64(text_or_empty())}, term_words
    )
    weight = sum(
        F.least(
            F.octet_length(text_or_empty(f"shingle.word_{i}")),
            F.lit(_MAX_WEIGHT_PER_WORD),
        )
        for i in range(term_words)
    )
    weighted_terms = terms.withColumns(
        {"hash": F.xxhash64("shingle"), "weight": weight}
    )
    # A bit is set exactly when its votes exceed half the total weight, so votes against need no sum.
    bit_weights = weighted_terms.groupBy(*key_columns, "_text").agg(
        F.sum("weight").alias("total"),
        *(
            F.expr(f"sum((shiftright(hash, {i}) & 1) * weight) AS for_{i}")
            for i in range(FINGERPRINT_BITS)
        ),
    )
    bits_sql = " | ".join(
        f"shiftleft(bigint(2 * for_{i} > total), {i})" for i in range(FINGERPRINT_BITS)
    )
    return bit_weights.select(*key_columns, F.expr(bits_sql)).toDF(*keys, "fingerprint")


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as an unsigned, 16-digit lowercase hex string."""
    return F.format_string("%016x", fingerprint)


def find_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    radius: int = RADIUS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Pair each distinct query ``fingerprint`` with every corpus ``neighbour`` within the radius.

    Both inputs must be materialized tables with ``doc_id`` and ``fingerprint``; null fingerprints
    are ignored. Each pair appears once, with its ``distance``, the number of ``documents`` that
    have the neighbour's fingerprint, and their minimum id as ``first_id``.
    """
    return _find_matches(queries, corpus, radius, page_size).select(
        "fingerprint", F.inline("matches")
    )


def count_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    radius: int = RADIUS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each query row's ``doc_id``, ``fingerprint`` and ``find_neighbours`` summary.

    ``n_within_radius`` counts the matching documents, including the query itself if it is in the
    corpus, and ``first_within_radius`` is their minimum id. Pairs are never exploded into rows.
    """
    doc_count = F.aggregate(
        "matches.documents", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    match_stats = (
        _find_matches(queries, corpus, radius, page_size)
        .groupBy("fingerprint")
        .agg(
            F.sum(doc_count).alias("n_within_radius"),
            F.min(F.array_min("matches.first_id")).alias("first_within_radius"),
        )
    )
    query_rows = queries.select("doc_id", "fingerprint")
    joined = join_lookup(
        query_rows, match_stats, "fingerprint", duplicate_safe_salt_columns(["doc_id"])
    )
    return joined.fillna({"n_within_radius": 0}).select("doc_id", *match_stats.columns)


def _find_matches(
    queries: DataFrame, corpus: DataFrame, radius: int, page_size: int
) -> DataFrame:
    """Return the ``matches`` for each query fingerprint and each block table page it probes.

    A bucket is normally one page. Skewed buckets are split into pages of about ``page_size``
    distinct fingerprints.
    """
    indexed = materialize(
        corpus.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id")),
        "indexed-fingerprints",
    )
    masks = build_table_masks(radius, indexed.count(), bucket_size=PAGE_SIZE // 16)

    def assign_buckets(df: DataFrame) -> DataFrame:
        return explode_table_keys(df, masks).withColumn(
            "bucket", F.struct("table", "key")
        )

    entries = assign_buckets(indexed)
    query_entries = assign_buckets(queries.select("fingerprint").distinct())
    bucket_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / page_size).alias("pages")
    )
    skewed_buckets = materialize(bucket_sizes.filter("pages > 1"), "crowded-buckets")
    page_count = F.coalesce("pages", F.lit(1))
    pages = (
        join_lookup(entries, skewed_buckets, "bucket", ["fingerprint"])
        .groupBy("bucket", F.pmod(F.xxhash64("fingerprint"), page_count).alias("page"))
        .agg(
            F.collect_list(F.struct("fingerprint", "documents", "first_id")).alias(
                "entries"
            )
        )
    )
    page_ids = F.explode(F.sequence(F.lit(0), page_count - 1))
    probes = join_lookup(
        query_entries, skewed_buckets, "bucket", ["fingerprint"]
    ).withColumn("page", page_ids)

    def is_match(entry: Column) -> Column:
        # Deduplicate pairs that share several buckets by keeping only the first table's match.
        diff_bits = entry.fingerprint.bitwiseXOR(F.col("fingerprint"))
        in_earlier_table = any_of(
            (F.col("bucket.table") > table) & (diff_bits.bitwiseAND(mask) == 0)
            for table, mask in enumerate(masks)
        )
        return (F.bit_count(diff_bits) <= radius) & ~in_earlier_table

    matches = F.transform(
        F.filter("entries", is_match),
        lambda entry: F.struct(
            entry.fingerprint.alias("neighbour"),
            hamming_distance(entry.fingerprint, "fingerprint").alias("distance"),
            entry.documents.alias("documents"),
            entry.first_id.alias("first_id"),
        ),
    )
    return probes.join(pages, ["bucket", "page"]).select(
        "fingerprint", matches.alias("matches")
    )
