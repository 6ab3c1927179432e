"""Tests for the token store: write/read round trips and the binary format."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from parcelpace.errors import TableError
from parcelpace.llm import byte_coding, queries
from parcelpace.llm.token_store import read_token_store, write_token_store
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import sample, with_conflicting_columns
from tests.support import assert_same_rows


def write_store(spark, store_dir, rows, **options):
    packed_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    tokens_df = with_conflicting_columns(
        create_small_dataframe(spark, packed_rows, "doc_id long, ids binary")
    )
    write_token_store(tokens_df, str(store_dir), "<u4", **options)


def read_store(spark, store_dir):
    rows = read_token_store(spark, str(store_dir)).orderBy("start", "doc_id").collect()
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_byte_coding_round_trips_uint32_values(numbers):
    control, data = byte_coding.encode(np.array(numbers, np.uint32))
    assert len(data) == sum(
        max(1, (number.bit_length() + 7) // 8) for number in numbers
    )
    assert byte_coding.decode(control, data, len(numbers)).tolist() == numbers


def test_byte_coding_produces_expected_bytes():
    control, data = byte_coding.encode(np.array([255, 256, 65_536, 2**24, 1]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes() == bytes.fromhex("ff 0001 000001 00000001 01")


def test_sample_documents_are_stored_in_order(spark, sample_dir, ids_of, as_if_large):
    expected, start = [], 0
    for doc_id, text in sorted(sample(sample_dir, "documents", "doc_id", "text")):
        ids = np.array([*ids_of(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_with_small_frames(spark, tmp_path, as_if_large):
    rows = [(9, list(range(200_000))), (-3, [1]), (None, [4, 1]), (5, None), (6, [])]
    rows += [
        (7, [2, 1]),
        (7, [2, 1]),
        (7, [3]),
        *((n, [n, 1]) for n in range(60, 10, -1)),
    ]
    write_store(spark, tmp_path / "store", rows, frame_tokens=7)
    actual = read_store(spark, tmp_path / "store")
    assert [doc_id for doc_id, _ in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert_same_rows(actual, [(doc_id, ids or []) for doc_id, ids in rows])


def test_frequent_ids_use_one_byte_and_ties_rank_lower_id_first(spark, tmp_path):
    write_store(
        spark, tmp_path / "store", [(1, [70_000] * 4000 + [9, 8]), (2, [300, 300])]
    )
    assert np.fromfile(tmp_path / "store" / "ranks.bin", "<u4").tolist() == [
        70_000,
        300,
        8,
        9,
    ]
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("store/shard-*"))
        < 1.3 * 4004
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_store(spark, tmp_path / "store", [])
    assert read_store(spark, tmp_path / "store") == []


def test_rejects_corrupt_incomplete_and_existing_stores(spark, tmp_path):
    write_store(spark, tmp_path / "store", [(1, [5, 6, 7])])
    shard = max(tmp_path.glob("store/shard-*"), key=lambda path: path.stat().st_size)
    shard.write_bytes(shard.read_bytes()[:-1] + b"\x00")
    with pytest.raises(PythonException, match="is damaged"):
        read_store(spark, tmp_path / "store")
    with pytest.raises(TableError, match="no complete token store"):
        read_token_store(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_store(spark, tmp_path / "store", [])
