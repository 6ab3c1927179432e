"""Tests for the Viterbi encoder: parity with SentencePiece and encode/decode round trips."""

from __future__ import annotations

import itertools
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from parcelpace.errors import ParcelpaceError
from parcelpace.llm import queries
from parcelpace.llm.piece_model import PieceModel
from parcelpace.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    sample,
)
from tests.support import assert_same_rows, get_physical_plan

UNIGRAM, BPE, WORD = 1, 2, 3
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "a",
    "ab",
    "ing",
    "the",
    "=",
    "-",
    "_",
    ".",
    "0",
    "é",
    "▁",
    "字",
    "🐌",
]


@pytest.fixture(scope="module")
def model():
    return queries.piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def write_model(path, model_type, scores):
    """Write a synthetic SentencePiece model as a hand-encoded protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    options = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    path.write_bytes(b"".join(pieces) + options)
    return path


def test_sample_document_encodings_match_sentencepiece(spark, sample_dir, processor):
    rows = sample(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids := processor.encode(text)), True, ids) for doc_id, text in rows
    ]
    assert_same_rows(queries.piece_encodings(spark, sample_dir), expected)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
)
def test_arbitrary_text_encoding_matches_sentencepiece(codec, processor, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_models_with_tied_scores_and_unknown_characters(tmp_path, kind, seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(p) for size in (2, 3, 4) for p in itertools.product("▁ab", repeat=size)
    ]
    scores = {
        text: -rng.randint(1, 6) for text in [*"▁ab", *rng.sample(multichar_pieces, 70)]
    }
    path = write_model(tmp_path / "tiny.model", kind, scores)
    texts = [
        "".join(rng.choices("aaabbb  xy", k=rng.randint(0, 30))) for _ in range(500)
    ]
    texts.append("".join(rng.choices("ab", k=2000)))
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceCodec(PieceModel(path)).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ParcelpaceError, match="no unigram or BPE"):
        PieceModel(write_model(tmp_path / "words.model", WORD, {"▁a": -1}))


def test_edge_case_rows_round_trip_without_shuffle(spark, model, processor):
    encoded_df = encode_pieces(documents(spark, make_edge_case_rows()), model)
    decoded_df = decode_pieces(encoded_df.withColumnRenamed("text", "original"), model)
    rows = decoded_df.collect()
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert row.text == (row.original or "") and row.round_trips
        assert row.ids == processor.encode(row.text) and row.n_pieces == len(row.ids)
    assert_conflicting_columns_preserved(rows)


def test_encodes_very_long_words(codec, processor):
    texts = [
        "x" * 100_001,
        "ab" * 1500 + "=" * 1001,
        generate_prose(1, 3000).replace(" ", ""),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == processor.encode(texts)


def test_flags_text_that_does_not_round_trip(spark, model):
    assert not encode_pieces(documents(spark, [(1, "a▁b")]), model).first().round_trips


def test_decodes_null_special_and_invalid_ids(spark, model, processor):
    word_id, lead_byte_id = processor.piece_to_id(["▁the", "<0xE2>"])
    rows = [
        (None,),
        ([],),
        ([1, word_id, 2],),
        ([word_id, None, -1, 99_999],),
        ([word_id, lead_byte_id],),
    ]
    decoded_df = decode_pieces(
        create_small_dataframe(spark, rows, "ids array<int>"), model
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "the",
        "the ⁇  ⁇  ⁇ ",
        "the�",
    ]


def test_empty_input(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).count() == 0
