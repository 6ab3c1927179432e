"""Tests for task utilities: bounded batches and atomic file writes."""

from __future__ import annotations

import pyarrow as pa
import pytest

from parcelpace.llm.tasks import SLICE_ROWS, bounded_slices, publishing, read_range
from tests.support import Stopped


def test_slices_are_bounded_and_cover_every_row():
    texts = pa.array(["skipped", "abc", "de", "f" * 50, "g", *[""] * 5000])[1:]
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in bounded_slices(texts, size=5)
    ]
    assert batches[:2] == [["abc", "de"], ["f" * 50]]
    assert max(map(len, batches)) == SLICE_ROWS
    assert [text for batch in batches for text in batch] == texts.to_pylist()


def test_publishing_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/shard.bin"
    with pytest.raises(Stopped), publishing(uri) as file:
        file.write(b"half")
        raise Stopped
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with publishing(uri) as file:
            file.write(b"whole")
    assert (read_range(uri), read_range(uri, 1, 3)) == (b"whole", b"hol")
