"""Round-trip tests for chat examples. All turns defined here are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from parcelpace.llm.chat import (
    build_prefix_examples,
    extract_trainable_text,
    parse_turns,
)
from parcelpace.llm.queries import read_table
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    generate_prose,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    "<",
    "\\",
    "/",
    ">",
    "turn",
    "text",
    "<turn>",
    "</turn>\n",
    "<text>",
    "<\\",
    "$1",
    "🐌",
]


def make_conversations_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df).withColumn("turns", F.lit(0))


def collect_examples(examples):
    rows = examples.select(
        "conv_id", "n_turns", parse_turns(), extract_trainable_text()
    ).collect()
    return [
        (conv_id, n_turns, list(map(tuple, turns)), reply)
        for conv_id, n_turns, turns, reply in rows
    ]


def reference_examples(rows):
    for conv_id, group in groupby(sorted(rows), key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        for n_turns, (role, text) in enumerate(turns, 1):
            if role == "assistant":
                yield conv_id, n_turns, turns[:n_turns], text


def test_example_format_and_loss_span(spark):
    rows = [(1, 1, "assistant", "a < b"), (1, 0, "user", "<text>?")]
    example = build_prefix_examples(make_conversations_df(spark, rows)).first()
    assert (
        example.text
        == "<turn>user<text><\\text>?</turn>\n<turn>assistant<text>a < b</turn>\n"
    )
    assert example.text[example.loss_start : example.loss_end] == "a < b"


def test_sample_conversations_match_reference(spark, sample_dir):
    examples = build_prefix_examples(read_table(spark, sample_dir, "conversations"))
    rows = sample(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_same_rows(collect_examples(examples), reference_examples(rows))
    assert_native_plan(examples)


def test_delimiters_in_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 60_000), "<" + "\\" * 50_000]
    rows = [
        (n // 5, n, rng.choice(["assistant", texts[n // 2]]), t)
        for n, t in enumerate(texts)
    ]
    examples = build_prefix_examples(make_conversations_df(spark, rows))
    assert_same_rows(collect_examples(examples), reference_examples(rows))


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "z"),
    ]
    rows += [
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (None, 0, "user", "alone"),
    ]
    turns = [
        ("", "z"),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "")] * 2,
        ("user", "last"),
    ]
    answered = [(1, 4, turns[:4], ""), (1, 5, turns[:5], "")]
    df = make_conversations_df(spark, rows)
    assert_same_rows(collect_examples(build_prefix_examples(df)), answered)
    assert_same_rows(
        collect_examples(build_prefix_examples(df, keep_unanswered=True)),
        [*answered, (1, 6, turns, ""), (None, 1, [("user", "alone")], "")],
    )


def test_splits_long_examples_into_bounded_parts(spark, as_if_large):
    roles = ["user", "assistant", "tool"]
    rows = [
        (n, t // 2, roles[t % 3], f"line {t}") for n in (1, None) for t in range(100)
    ]
    df = make_conversations_df(spark, [*rows, *rows[:9], (2, 0, "assistant", "short")])
    unsplit_df = build_prefix_examples(df, keep_unanswered=True)
    parts_df = build_prefix_examples(df, keep_unanswered=True, turns_per_part=7)
    assert parts_df.agg(F.max(F.size(parse_turns()))).first()[0] == 7

    def concat_parts(column):
        parts = F.collect_list(F.struct("part", column.alias("piece")))
        return F.array_join(F.sort_array(parts)["piece"], "")

    example_keys = ["conv_id", "n_turns", "is_last"]
    assert_same_rows(
        parts_df.groupBy(*example_keys).agg(
            concat_parts(F.col("text")), concat_parts(extract_trainable_text())
        ),
        unsplit_df.select(*example_keys, "text", extract_trainable_text()),
    )
    assert_native_plan(parts_df)


def test_handles_empty_input(spark):
    assert build_prefix_examples(make_conversations_df(spark, [])).count() == 0
