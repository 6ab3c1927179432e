"""Tests for separator-based token counting against a sequential scan of the token stream."""

from __future__ import annotations

import random

import numpy as np
import pytest

from parcelpace.errors import TableError
from parcelpace.llm.token_counts import count_tokens, write_flat_tokens
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows

EOS_TOKEN_ID = 0x0707


def reference_pack_sequences(stream):
    rows, start = [], 0
    for offset, token in enumerate(stream):
        if token == EOS_TOKEN_ID:
            rows.append((len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(len(rows), start, len(stream) - start, False)] * (
        start < len(stream)
    )


@pytest.mark.parametrize(
    ("block_tokens", "id_type", "tail"),
    [(1, "<u2", []), (7, "<u4", [5] * 20), (4096, "<u2", [5])],
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, as_if_large, tmp_path, block_tokens, id_type, tail
):
    rng = random.Random(block_tokens)
    lengths = [0, 0, 6, 7, 300, 0, 13, *rng.choices(range(12), k=40)]
    # When adjacent, these two ids contain the separator's bytes at an unaligned offset.
    stream = [
        t for n in lengths for t in [*rng.choices([0x0700, 0x0007], k=n), EOS_TOKEN_ID]
    ] + tail
    tokens_dir = tmp_path / "odd name"
    tokens_dir.mkdir()
    for name, tokens in (
        ("a", stream[:100]),
        ("b", []),
        ("c", stream[100:105]),
        ("d", stream[105:]),
    ):
        np.array(tokens, id_type).tofile(tokens_dir / f"{name}.bin")
    assert_same_rows(
        count_tokens(spark, str(tokens_dir), EOS_TOKEN_ID, id_type, block_tokens),
        reference_pack_sequences(stream),
    )


def test_token_counts_match_written_documents(spark, tmp_path, vocabulary, ids_of):
    tokens_dir = str(tmp_path / "tokens")
    separator = 65_535
    docs_df = documents(spark, make_edge_case_rows()).repartition(3)
    doc_index_df = write_flat_tokens(docs_df, tokens_dir, vocabulary, separator)
    counts_df = count_tokens(spark, tokens_dir, separator, block_tokens=5000).join(
        doc_index_df, "doc_index"
    )
    expected = [
        (doc_id, len(ids_of(text)), True) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "is_terminated"), expected)
    with pytest.raises(FileExistsError):
        write_flat_tokens(docs_df, tokens_dir, vocabulary, separator)


def test_empty_input(spark, tmp_path, vocabulary):
    tokens_dir = str(tmp_path / "tokens")
    assert (
        write_flat_tokens(
            documents(spark, []), tokens_dir, vocabulary, EOS_TOKEN_ID
        ).count()
        == 0
    )
    assert count_tokens(spark, tokens_dir, EOS_TOKEN_ID).count() == 0


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(TableError, match=r"torn\.bin ends in the middle"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
