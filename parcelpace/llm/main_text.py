"""Extract the main text of web pages with two-pass, rule-based block classification.

The first pass classifies each block independently by length, stop word density and link density.
The second resolves the ambiguous blocks, mostly short ones, using the nearest good or bad block
on either side. Only the HTML parsing, in ``html_blocks``, runs in Python.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from parcelpace.functions.columns import unique_column_name
from parcelpace.llm.documents import let, text_or_empty
from parcelpace.llm.html_blocks import BLOCK_TYPE, HEADLINE_PRIORITY, blocks_of
from parcelpace.llm.tasks import array_udf

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the their
    they this to was we were which will with you
    als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von wird zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con del el las lo los más no para por su una y
    """.split())

_GOOD, _BAD = "good", "bad"
_NEARLY_GOOD = "nearly good"
_SHORT = "short"
_DOUBTFUL = "doubtful"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters and densities are fractions."""

    short_below: int = 70
    long_from: int = 200
    least_stop_density: float = 0.1
    good_stop_density: float = 0.2
    most_link_density: float = 0.5
    good_link_density: float = 0.25
    stop_words: Collection[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by spaces, and its length ``n_chars``.

    HTML entities are decoded and whitespace within a block is collapsed. If the markup identifies
    the article, only its blocks are candidates and its boundaries count as good neighbours.
    Otherwise the boundaries count as bad, and if most of the text follows the headline within its
    container, only that text is considered.

    Each page is parsed in full, row by row and without a shuffle. A null or empty page, or one
    with no good block, yields an empty string. Existing output columns are overwritten.
    """
    return_type = f"array<{BLOCK_TYPE}>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(blocks_of, batch.to_pylist()), arrow_type)

    temp_col = unique_column_name(pages, "blocks")
    blocks = F.col(temp_col)
    content_texts = let(
        _max_content_priority(blocks),
        lambda priority: let(
            _classify_blocks(blocks, priority, rules), _select_texts_by_context
        ),
    )
    return (
        pages.withColumn(
            temp_col,
            array_udf(pages.sparkSession, parse_batch, return_type)(
                text_or_empty("html")
            ),
        )
        .withColumn("text", F.array_join(content_texts, " "))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(temp_col)
    )


def _max_content_priority(blocks: Column) -> Column:
    """Return the highest content priority on the page.

    ``HEADLINE_PRIORITY`` counts only if its blocks hold most of the non-link text.
    """

    def add_signed_length(acc: Column, block: Column) -> Column:
        non_link_chars = F.length(block.text) - block.link_chars
        return acc + F.when(block.claim > 0, non_link_chars).otherwise(-non_link_chars)

    max_priority = F.array_max(blocks["claim"])
    is_reliable = (max_priority > HEADLINE_PRIORITY) | (
        F.aggregate(blocks, F.lit(0), add_signed_length) > 0
    )
    return F.when(is_reliable, max_priority).otherwise(0)


def _classify_blocks(blocks: Column, max_priority: Column, rules: BlockRules) -> Column:
    """Label the candidate blocks and add a null sentinel block at each end."""
    in_article = max_priority > HEADLINE_PRIORITY
    labelled = F.transform(
        F.filter(blocks, lambda block: block.claim >= max_priority),
        lambda block: _labelled_block(block, _classify_block(block, rules)),
    )
    sentinel = F.array(
        _labelled_block(
            F.lit(None).cast(BLOCK_TYPE), F.when(in_article, _GOOD).otherwise(_BAD)
        )
    )
    return F.concat(sentinel, let(labelled, _promote_fallback_blocks), sentinel)


def _classify_block(block: Column, rules: BlockRules) -> Column:
    length = F.length(block.text)
    link_density = block.link_chars / length
    stop_words = sorted(rules.stop_words)
    stop_density = let(
        F.array_remove(F.split(F.lower(block.text), r"\P{L}+"), ""),
        lambda words: F.size(F.filter(words, lambda word: word.isin(stop_words)))
        / F.greatest(F.size(words), F.lit(1)),
    )
    is_long_prose = (length >= rules.long_from) & (
        link_density <= rules.good_link_density
    )
    stop_word_label = let(
        stop_density,
        lambda density: F.when(
            is_long_prose & (density >= rules.good_stop_density), _GOOD
        )
        .when(density >= rules.least_stop_density, _NEARLY_GOOD)
        .otherwise(_DOUBTFUL),
    )
    return (
        F.when(link_density > rules.most_link_density, _BAD)
        .when(length < rules.short_below, _SHORT)
        .otherwise(stop_word_label)
    )


def _promote_fallback_blocks(entries: Column) -> Column:
    """If no block is good, promote the longest blocks that are neither bad nor short."""

    def eligible_length(entry: Column) -> Column:
        return F.when(
            entry.label.isin(_NEARLY_GOOD, _DOUBTFUL), F.length(entry.block.text)
        )

    def promote_longest(max_length: Column) -> Column:
        return F.transform(
            entries,
            lambda e: _labelled_block(
                e.block,
                F.when(eligible_length(e) == max_length, _GOOD).otherwise(e.label),
            ),
        )

    promoted = let(F.array_max(F.transform(entries, eligible_length)), promote_longest)
    return F.when(F.array_contains(entries["label"], _GOOD), entries).otherwise(
        promoted
    )


def _select_texts_by_context(entries: Column) -> Column:
    """Return the texts to keep, filtering each segment between anchors (good or bad blocks)."""

    def filter_segment(left: Column, right: Column) -> Column:
        segment = F.slice(entries, left + 2, right - left)
        return F.filter(
            segment,
            lambda entry: _should_keep_block(entry, entries[left], entries[right]),
        )

    def select_entries(anchors: Column) -> Column:
        num_segments = F.size(anchors) - 1
        bounds = F.slice(anchors, 1, num_segments), F.slice(anchors, 2, num_segments)
        return F.flatten(F.zip_with(*bounds, filter_segment))

    indices = F.sequence(F.lit(0), F.size(entries) - 1)
    anchor_indices = F.filter(
        indices, lambda index: entries[index].label.isin(_GOOD, _BAD)
    )
    return F.array_compact(let(anchor_indices, select_entries)["block"]["text"])


def _should_keep_block(
    entry: Column, prev_anchor: Column, next_anchor: Column
) -> Column:
    """Return whether to keep a block, given the nearest good or bad block on either side.

    An ambiguous block is kept if it belongs with a good neighbour, is a short block between two
    good neighbours, or is a heading before a good neighbour.
    """

    def belongs_with(neighbour: Column) -> Column:
        same_container = entry.block.container == neighbour.block.container
        return (
            same_container
            | (entry.block.claim > HEADLINE_PRIORITY)
            | (entry.label == _NEARLY_GOOD)
        )

    prev_is_good = prev_anchor.label == _GOOD
    next_is_good = next_anchor.label == _GOOD
    has_good_context = (
        (prev_is_good & next_is_good & (entry.label == _SHORT))
        | (prev_is_good & belongs_with(prev_anchor))
        | (next_is_good & (belongs_with(next_anchor) | entry.block.is_heading))
    )
    return (entry.label == _GOOD) | ((entry.label != _BAD) & has_good_context)


def _labelled_block(block: Column, label: Column) -> Column:
    return F.struct(block.alias("block"), label.alias("label"))
