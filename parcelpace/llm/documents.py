"""Shared helpers for building document keys, shingling text and applying findings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import unique_column_name
from parcelpace.operators.joins import (
    fits_in_broadcast,
    bitmap_semi_join,
    bitmap_anti_join,
)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(name, F.lit(""))


def document_key(id_column: str = "doc_id") -> Column:
    """Build a composite key that identifies a document by its id and text hash.

    Keys sort by id (nulls last), then by text hash, which is deterministic but arbitrary.
    """
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def explode_shingles(
    df: DataFrame, keys: Mapping[str, Column], width: int
) -> DataFrame:
    """Return one row per ``width``-word ``shingle``, with the keys and the text's ``n_shingles``.

    Words are lowercased sequences of letters and digits, and a shingle is a struct of words. A text
    shorter than ``width`` yields one null-padded shingle; one without words yields one null shingle.
    """
    words = F.array_remove(
        F.split(F.lower(text_or_empty()), _WORD_SEPARATOR_PATTERN), ""
    )
    count = F.greatest(F.size("_words") - width + 1, F.lit(1))
    shifted = (F.slice("_words", i + 1, count).alias(f"word_{i}") for i in range(width))
    tokenized = df.select(
        *(key.alias(name) for name, key in keys.items()), words.alias("_words")
    )
    return tokenized.select(
        *keys,
        count.alias("n_shingles"),
        F.explode_outer(F.arrays_zip(*shifted)).alias("shingle"),
    )


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Update or drop documents that have a finding, without shuffling the other documents' text.

    Args:
        findings: A materialized table with one row per ``document`` key and its ``finding``.
        transform: Takes the candidate documents and their finding column, and returns the rows
            to keep. It must pass through false positives, whose finding is null, unchanged.
    """
    key_col = unique_column_name(docs, "document")
    finding_col = unique_column_name(docs, "finding")
    ids = findings.select(F.col("document.id").alias("doc_id"))
    lookup = findings.select(
        F.col("document").alias(key_col), F.col("finding").alias(finding_col)
    )
    lookup = lookup.hint("broadcast" if fits_in_broadcast(lookup) else "shuffle_hash")
    candidates = bitmap_semi_join(docs, ids, "doc_id").withColumn(
        key_col, document_key()
    )
    updated = transform(
        candidates.join(lookup, key_col, "left").drop(key_col), F.col(finding_col)
    ).drop(finding_col)
    return bitmap_anti_join(docs, ids, "doc_id").union(updated)
