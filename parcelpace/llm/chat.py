"""Format conversations as training examples, one per assistant reply.

A turn is serialized as ``<turn>role<text>content</turn>`` followed by a newline. Any of these three
markers inside a role or content is escaped by inserting a backslash after its ``<``, even if
backslashes are already there. Escaping is reversible and leaves all other text unchanged.

This module uses only native Spark operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName
from parcelpace.llm.documents import let, text_or_empty
from parcelpace.operators.joins import (
    duplicate_safe_salt_columns,
    join_lookup,
    get_shuffle_partitions,
)
from parcelpace.operators.ranking import with_running_totals
from parcelpace.sources.scratch import materialize

TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1024
_OPEN = "<turn>"
_MIDDLE = "<text>"
_CLOSE = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"


def build_prefix_examples(
    conversations: DataFrame,
    trained_role: str = TRAINED_ROLE,
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per ``trained_role`` turn, with all earlier turns as untrained context.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Each example has ``conv_id``, ``n_turns``, ``is_last`` (whether it covers the whole
    conversation), ``text``, and a loss mask given as the zero-based character range
    ``[loss_start, loss_end)``. The mask excludes the markers.

    Examples are never truncated, but no task holds more than ``turns_per_part`` turns of a
    conversation: a longer example spans several rows whose texts concatenate in ``part`` order.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Turns are sorted by number (nulls last), then by role and text. Duplicate rows
    count as separate turns. Empty input produces no examples.

    Args:
        keep_unanswered: If a conversation does not end with a reply, add an example containing
            all its turns with an empty loss mask, so that no turn is dropped.
    """
    turn_offset = F.col("part") * turns_per_part

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn.role == trained_role
        n_turns = turn_offset + index + 1
        loss_length = F.when(is_reply, F.length(escape(turn.text))).otherwise(0)
        is_target = is_reply | (F.lit(keep_unanswered) & (n_turns == F.col("length")))
        return F.when(
            is_target, F.struct(n_turns.alias("n_turns"), loss_length.alias("trained"))
        )

    serialized = F.transform("turns", _serialize_turn)
    targets = F.array_compact(F.transform("turns", build_target))

    def build_final_parts(parts: DataFrame) -> DataFrame:
        prefix = F.slice("written", 1, (F.col("n_turns") - turn_offset).cast("int"))
        prepared = parts.withColumns({"written": serialized, "targets": targets}).drop(
            "turns"
        )
        exploded = prepared.select("*", F.inline("targets"))
        return exploded.withColumn("text", F.array_join(prefix, ""))

    unsplit, split = _split_conversations(conversations, turns_per_part)
    examples = _with_loss_mask(build_final_parts(unsplit))
    if split is None:
        return examples
    contexts = _build_context_parts(split, targets, F.array_join(serialized, ""))
    return examples.union(_with_loss_mask(build_final_parts(split))).union(
        _with_loss_mask(contexts)
    )


def parse_turns(text: ColumnOrName = "text") -> Column:
    """Parse an example's text into an array of ``role`` and ``text`` structs."""

    def parse_turn(fields: Column) -> Column:
        role = F.substr(fields[0], F.lit(len(_OPEN) + 1))
        return F.struct(unescape(role).alias("role"), unescape(fields[1]).alias("text"))

    serialized = F.array_remove(F.split(text, _CLOSE), "")
    return F.transform(serialized, lambda turn: let(F.split(turn, _MIDDLE), parse_turn))


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substr("text", start + 1, end - start))


def escape(text: ColumnOrName) -> Column:
    """Escape any turn markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: ColumnOrName) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def _serialize_turn(turn: Column) -> Column:
    parts = (
        F.lit(_OPEN),
        escape(turn.role),
        F.lit(_MIDDLE),
        escape(turn.text),
        F.lit(_CLOSE),
    )
    return F.concat(*parts)


def _split_conversations(
    conversations: DataFrame, part_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return sorted ``turns`` per short conversation and per part of each long conversation.

    The second DataFrame is ``None`` if no conversation exceeds ``part_size`` turns.
    """
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = conversations.select(
        "conv_id", F.struct("conv_id").alias("key"), turn.alias("turn")
    )
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    lengths = turns.groupBy("key").agg(F.count("*").alias("length"))
    oversized = materialize(
        lengths.filter(F.col("length") > part_size), "long-conversations"
    )
    split = None
    if not oversized.isEmpty():
        joined = join_lookup(
            turns, oversized, "key", duplicate_safe_salt_columns(["turn"])
        )
        turns = joined.filter(F.isnull("length"))
        turns_to_split = joined.filter(F.isnotnull("length"))
        numbered = with_running_totals(
            turns_to_split, ["turn"], {"place": F.lit(1)}, ["conv_id"]
        )
        part = F.floor((F.col("place") - 1) / part_size).alias("part")
        split = materialize(
            numbered.groupBy("conv_id", "length", part).agg(sorted_turns), "parts"
        )
    unsplit = turns.groupBy("conv_id").agg(sorted_turns, F.count("*").alias("length"))
    return unsplit.withColumn("part", F.lit(0).cast("long")), split


def _build_context_parts(parts: DataFrame, targets: Column, text: Column) -> DataFrame:
    """Build the context-only parts that precede each example's final part and carry no loss."""
    join_key = F.struct("conv_id", "part")
    required_parts = (
        parts.filter("part > 0")
        .select("conv_id", "length", "part", F.inline(targets))
        .repartition(get_shuffle_partitions(parts), "conv_id", "n_turns")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("part") - 1)))
        .withColumns({"source": join_key, "trained": F.lit(0)})
    )
    texts = parts.select(join_key.alias("source"), text.alias("text"))
    return join_lookup(required_parts, texts, "source", ["n_turns"])


def _with_loss_mask(examples: DataFrame) -> DataFrame:
    loss_end = F.length("text") - len(_CLOSE)
    return examples.select(
        "conv_id",
        "n_turns",
        (F.col("n_turns") == F.col("length")).alias("is_last"),
        "part",
        "text",
        (loss_end - F.col("trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
