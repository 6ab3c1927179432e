"""Cache tokenization per word, so workers avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelpace.llm.tasks import (
    build_binary_array,
    get_value_bytes,
    build_list_array,
    compute_offsets,
)

MAX_BYTES = 2**26


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def exclude_splits_within_tokens(
    split_table: np.ndarray, tokens: Iterable[str]
) -> np.ndarray:
    """Return a copy of the 256x256 split table with splits inside any of ``tokens`` disabled."""
    allowed = split_table.flatten()
    for token in tokens:
        allowed[encode_byte_pairs(np.frombuffer(token.encode(), np.uint8))] = False
    return allowed.reshape(split_table.shape)


class WordCache:
    """A size-bounded cache of words and their token IDs, backed by two Arrow arrays.

    Args:
        split_table: Boolean lookup table marking the byte pairs that form a word boundary.
            No token may span a boundary.
        encode_words: Function that returns the list of token IDs for each word.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode_words: Callable[[pa.StringArray], pa.ListArray],
        max_bytes: int = MAX_BYTES,
    ) -> None:
        self._cuts = split_table.ravel()
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by concatenating the token IDs of its words."""
        data = get_value_bytes(texts)
        offsets = compute_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[encode_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            build_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        return build_list_array(
            ids.flatten(), compute_offsets(ids)[np.searchsorted(boundaries, offsets)]
        )

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = distinct_words, ids
        return ids
