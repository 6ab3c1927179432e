"""Detect benchmark contamination in documents, even those much longer than the benchmark items.

The metric is containment: the fraction of an item's distinct word shingles found in a document.

Items are partitioned by size, in powers of two. Each gets a bottom-k MinHash signature, where k is
one more than the number of shingles a match may be missing at the partition's upper size bound.
Each partition's hash cutoff is its largest signature value. A document's signature is its hashes
up to the highest cutoff among the partitions whose items it is large enough to contain. Signatures
therefore grow with document length, and a document that meets the threshold is guaranteed to share
signature values with the item. Candidate pairs are then verified against the exact shingles.

This module uses only native Spark operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.documents import apply_findings, document_key, explode_shingles
from parcelpace.operators.joins import join_lookup, bitmap_semi_join
from parcelpace.sources.scratch import materialize, materialized

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair whose ``containment`` is at least the threshold.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. Null
    texts and texts without words never match, and an item shorter than a shingle matches only a
    document with exactly the same words. Rows are deduplicated by id and text, and null is a valid
    id. Other columns are ignored. The result is empty if either input is empty.
    """
    return _compute_leaks(docs, benchmark, threshold, shingle_words).select(
        F.col("document.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        "containment",
    )


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``find_leaks`` matches.

    Matches are summarized as sorted ``item_ids`` and the maximum ``containment`` (0 if none).
    """
    leaks_by_doc = (
        _compute_leaks(docs, benchmark, threshold, shingle_words)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("item.id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    doc_keys = docs.select("doc_id", document_key().alias("document"))
    return doc_keys.join(materialize(leaks_by_doc, "leaks"), "document", "left").select(
        "doc_id",
        F.isnotnull("containment").alias("contaminated"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, leaving all columns unchanged."""
    leaks = _compute_leaks(docs, benchmark, threshold, shingle_words)
    findings = leaks.groupBy("document").agg(F.count("*").alias("finding"))
    return apply_findings(
        docs,
        materialize(findings, "leaks"),
        lambda df, leak_count: df.filter(F.isnull(leak_count)),
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle takes at least one word"
        )

    def extract_shingles(df: DataFrame, key_name: str, id_column: str) -> DataFrame:
        return explode_shingles(df, {key_name: document_key(id_column)}, width).filter(
            F.isnotnull("shingle")
        )

    docs = docs.select("doc_id", "text")
    item_shingles = (
        extract_shingles(benchmark, "item", "item_id")
        .select("item", "shingle")
        .distinct()
    )
    item_shingles = materialize(item_shingles, "item-shingles")
    signatures = materialize(
        _build_signatures(item_shingles, threshold), "item-signatures"
    )
    candidates = _find_candidate_pairs(
        extract_shingles(docs, "document", "doc_id"), signatures
    )

    candidate_docs = bitmap_semi_join(
        docs, candidates.selectExpr("document.id AS doc_id"), "doc_id"
    )
    doc_shingles = bitmap_semi_join(
        extract_shingles(candidate_docs, "document", "doc_id"), item_shingles, "shingle"
    )
    return (
        join_lookup(candidates, item_shingles, "item", ["document"])
        .join(
            doc_shingles.select("document", "shingle").distinct(),
            ["document", "shingle"],
        )
        .groupBy("document", "item", "size", "needed")
        .count()
        .filter("count >= needed")
        .select(
            "document", "item", (F.col("count") / F.col("size")).alias("containment")
        )
    )


def _build_signatures(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Build each item's MinHash signature, with one row per ``hash``.

    A document must contain ``needed`` of the item's ``size`` shingles to meet the threshold. Any
    such document matches at least ``least_hits`` of the signature's hashes.
    """

    def min_overlap(size: Column) -> Column:
        return F.ceil(size * F.lit(threshold).cast("decimal(10, 9)")).cast("int")

    size = F.size("hashes")
    upper_bound = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("int")
    signature_length = F.least(upper_bound - min_overlap(upper_bound) + 1, size)
    hashed = item_shingles.groupBy("item").agg(
        F.collect_list(F.xxhash64("shingle")).alias("hashes")
    )
    return hashed.select(
        "item",
        size.alias("size"),
        upper_bound.alias("partition"),
        min_overlap(size).alias("needed"),
        (signature_length - size + min_overlap(size)).alias("least_hits"),
        F.explode(F.slice(F.sort_array("hashes"), 1, signature_length)).alias("hash"),
    )


def _find_candidate_pairs(shingles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Materialize the ``document`` and ``item`` pairs whose signatures share enough hashes."""
    partitions = (
        signatures.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    hashed = shingles.withColumn("hash", F.xxhash64("shingle"))
    hash_cutoff = F.lit(None).cast("long")
    for _, min_overlap, max_hash in sorted(
        partitions, key=lambda partition: partition[-1]
    ):
        hash_cutoff = F.when(F.col("n_shingles") >= min_overlap, max_hash).otherwise(
            hash_cutoff
        )
    # Prefilter with a bitmap of the item signatures so that only likely matches are shuffled.
    probes = bitmap_semi_join(
        hashed.filter(F.col("hash") <= hash_cutoff), signatures, "hash"
    )
    with materialized(
        probes.select("document", "hash").distinct(), "probes"
    ) as distinct_probes:
        pairs = (
            join_lookup(distinct_probes, signatures, "hash", ["document"])
            .groupBy("document", "item", "size", "needed", "least_hits")
            .count()
            .filter("count >= least_hits")
        )
        return materialize(
            pairs.select("document", "item", "size", "needed"), "candidates"
        )
