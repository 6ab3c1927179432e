"""Tests that word-by-word encoding produces the same token ids as encoding the full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpace.errors import ParcelpaceError
from parcelpace.llm.tokenizing import (
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
    tokenize,
    get_vocabulary_path,
)
from parcelpace.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
)

FRAGMENTS = [*" \n\t.,!'sAé1́ ", "'ll", "word", "<|endoftext|>", "<|ENDOFTEXT|>"]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
)
def test_arbitrary_text_encoding_matches_tokenizer(vocabulary, ids_of, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_encoding_matches_whitespace_preserving_tokenizer():
    vocabulary = Vocabulary.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    expected = vocabulary.tokenizer.encode_batch(
        EDGE_CASE_TEXTS, add_special_tokens=False
    )
    assert vocabulary.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == [
        e.ids for e in expected
    ]


def test_full_cache_resets_without_changing_results():
    split_mask = np.zeros((256, 256), bool)
    split_mask[:, ord(" ")] = True

    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(split_mask, encode_as_bytes, max_bytes=5000)
    for seed in range(10):
        texts = ["unused", generate_prose(seed, 50), "", generate_prose(seed + 1, 50)]
        encoded = cache.encode(pa.array(texts, pa.large_string())[1:])
        assert [bytes(ids).decode() for ids in encoded.to_pylist()] == texts[1:]


def test_appends_eos_token_to_edge_case_rows(spark, vocabulary, ids_of):
    rows = tokenize(documents(spark, make_edge_case_rows()), vocabulary, 1).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        np.frombuffer(row.ids, "<u2").tolist() == [*ids_of(row.text), 1] for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_error_names_missing_tokenizer_dir_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ParcelpaceError, match=TOKENIZER_DIR_ENV_VAR):
        get_vocabulary_path("any.json")
