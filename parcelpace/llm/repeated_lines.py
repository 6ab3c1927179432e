"""Deduplicate sequences of lines across the corpus.

Each sliding window of three lines is hashed to find its first occurrence in the corpus. Lines
covered by later occurrences are merged into spans and removed. A line that only repeats on its own,
such as a heading, is kept. Only the hashes and the modified documents are shuffled.

The implementation uses only native Spark operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.documents import apply_findings, document_key, let
from parcelpace.operators.joins import (
    duplicate_safe_salt_columns,
    inner_join_with_prefilter,
)
from parcelpace.sources.scratch import materialize, materialized

WINDOW_LINES = 3
_WHITESPACE_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate line windows from ``text`` and record them in ``removed_spans``.

    All rows are kept. Each span holds its zero-based ``first`` and ``last`` line numbers, and
    ``n_removed_lines`` is the total number of lines removed. Existing columns with these names are
    overwritten, and ``n_chars`` is updated if present.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines do not count towards the window size, but are removed with an enclosing window.
    The first occurrence is chosen by ``doc_id`` (ascending, nulls last) and then line number, so
    duplicates within a document are also removed. Rows with the same ID and text are treated as
    one document and get the same result. Null texts and texts shorter than one window are
    unchanged. If every line is removed, the text becomes an empty string.
    """
    empty_spans = F.array().cast("array<struct<first int, last int>>")

    def remove_and_record_spans(df: DataFrame, spans: Column) -> DataFrame:
        return _remove_spans(df, spans).withColumn(
            "removed_spans", F.coalesce(spans, empty_spans)
        )

    n_removed_lines = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.last - span.first + 1,
    )
    with_empty_spans = docs.withColumn("removed_spans", empty_spans)
    cleaned = apply_findings(
        with_empty_spans,
        _find_repeated_spans(docs, window_lines),
        remove_and_record_spans,
    )
    return cleaned.withColumn("n_removed_lines", n_removed_lines)


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that become blank."""

    def remove_spans_and_drop_blanks(df: DataFrame, spans: Column) -> DataFrame:
        return _remove_spans(df, spans).filter(
            F.isnull(spans) | F.col("text").rlike(r"\S")
        )

    return apply_findings(
        docs, _find_repeated_spans(docs, window_lines), remove_spans_and_drop_blanks
    )


def _find_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Materialize one row per ``document`` with duplicate windows, with its spans in ``finding``."""
    if window_lines < 1:
        raise ValueError("A window takes at least one line")
    with materialized(
        _hash_line_windows(docs, window_lines), "line-windows"
    ) as windows:
        position = F.struct("document", "span")
        duplicate_hashes = (
            windows.groupBy("hash")
            .agg(F.min(position).alias("earliest"), F.count("*").alias("uses"))
            .filter("uses > 1")
        )
        salt_cols = duplicate_safe_salt_columns(["document", "span"])
        duplicate_spans = (
            inner_join_with_prefilter(
                windows,
                materialize(duplicate_hashes, "repeated-windows"),
                "hash",
                salt_cols,
            )
            .filter(position > F.col("earliest"))
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("span")).alias("spans"))
        )
        merged = duplicate_spans.select(
            "document", let(F.col("spans"), _merge_spans).alias("finding")
        )
        return materialize(merged, "repeated-spans")


def _hash_line_windows(docs: DataFrame, size: int) -> DataFrame:
    """Return the ``document``, ``span`` and 128-bit ``hash`` of each sliding window of lines."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("number"), F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("text")
        ),
    )

    def hash_window(window: Column) -> Column:
        digest = F.unhex(F.md5(F.array_join(window["text"], "\n")))
        span = _make_span(window[0].number, window[size - 1].number)
        return F.struct(span.alias("span"), digest.alias("hash"))

    def build_windows(lines: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(lines) - size + 1)
        windows = F.transform(
            starts, lambda start: let(F.slice(lines, start, size), hash_window)
        )
        return F.when(F.size(lines) >= size, windows)

    non_blank_lines = F.filter(numbered_lines, lambda line: line.text != "")
    keyed_docs = docs.select(document_key().alias("document"), "text")
    return keyed_docs.select("document", F.inline(let(non_blank_lines, build_windows)))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first > left.last + 1, F.lit(True))

    start_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        start_spans, end_spans, lambda start, end: _make_span(start.first, end.last)
    )


def _remove_spans(df: DataFrame, spans: Column) -> DataFrame:
    """Remove the lines covered by ``spans`` from ``text``. Rows with null spans are unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span.last + 1), 0)
        stops = F.array_append(spans["first"], F.size(lines))
        segments = F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    has_spans = F.isnotnull(spans)
    text = F.when(
        has_spans, let(F.split("text", "\n"), join_remaining_lines)
    ).otherwise(F.col("text"))
    df = df.withColumn("text", text)
    if "n_chars" not in df.columns:
        return df
    length = F.length("text").cast(df.schema["n_chars"].dataType)
    return df.withColumn(
        "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
    )


def _make_span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))
