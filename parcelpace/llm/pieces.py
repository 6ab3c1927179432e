"""SentencePiece encoding and decoding, using a batched Viterbi search over words.

Substring hashes are looked up in the sorted piece keys to find every piece in every word. Words are
then sorted by length and processed in lockstep, one character per step. A vectorised argmax picks
the best piece ending at that character and stores its length as the backpointer.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks and
cannot be summed, so a path is instead pruned as soon as two adjacent pieces would have merged
differently, which leaves a single path. In both cases the ids match the model's own encoder.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import unique_column_name
from parcelpace.llm.documents import text_or_empty
from parcelpace.llm.piece_model import HASH_BASE, NO_PIECE, PieceModel
from parcelpace.llm.tasks import (
    array_udf,
    bounded_slices,
    get_value_bytes,
    build_list_array,
    lengths_to_offsets,
    compute_offsets,
)
from parcelpace.llm.word_cache import WordCache, exclude_splits_within_tokens

PIECE_MODEL = "piece_bpe_32k.model"
# Bytes of input words per lattice, to bound memory use.
_LATTICE_SIZE = 2**18
# Below this many words, vectorisation overhead outweighs the speedup.
_MIN_BATCH_SIZE = 8


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full text, adding ``ids``, their count ``n_pieces``, and ``round_trips``.

    ``round_trips`` is true if decoding the ids reproduces the text. It is false if normalization
    changes the text, or if the text contains U+2581, which SentencePiece treats as a space.

    A null or empty text has no ids. Ties between paths go to the one with the longer last piece.
    Every row is encoded, including duplicates, without a shuffle. Existing output columns are
    overwritten.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        matches_input = pc.equal(broadcast_codec.value.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, matches_input], ["ids", "round_trips"])

    return_type = "struct<ids array<int>, round_trips boolean>"
    encode_udf = array_udf(docs.sparkSession, encode_and_verify, return_type)
    temp_col = unique_column_name(docs, "encoded")
    ids = F.col(temp_col).ids
    round_trips = F.col(temp_col).round_trips
    return (
        docs.withColumn(temp_col, encode_udf(text_or_empty()))
        .withColumns(
            {
                "ids": ids,
                "n_pieces": F.size(ids).cast("long"),
                "round_trips": round_trips,
            }
        )
        .drop(temp_col)
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    A null or empty list yields an empty string. Control pieces are skipped, null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    spark = encoded.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(PieceCodec(model))
    decode_udf = array_udf(
        spark, lambda ids: broadcast_codec.value.decode(ids), "string"
    )
    return encoded.withColumn("text", decode_udf(F.coalesce("ids", F.array())))


class PieceCodec:
    """Encodes and decodes batches within one worker, caching the encoded words."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(self._model.normalize(texts.to_pylist()), pa.string())
        encoded = self._cache.encode(normalized)
        return (
            encoded if len(self._model.byte_ids) else self._with_unknowns_fused(encoded)
        )

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        model = self._model
        ids = encoded.flatten().fill_null(NO_PIECE).to_numpy()
        is_known = (ids >= 0) & (ids < len(model.surfaces))
        surfaces = model.surfaces.take(np.where(is_known, ids, model.unknown_id))
        data = get_value_bytes(surfaces).data
        offsets = compute_offsets(surfaces)[compute_offsets(encoded)]
        texts = (
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(offsets)
        )
        return pa.array(
            (text.removeprefix(" " * model.adds_space) for text in texts), pa.string()
        )

    @cached_property
    def _cache(self) -> WordCache:
        """The word cache, which splits text at character boundaries that no piece can span."""
        is_leading_byte = np.arange(256) >> 6 != 0b10
        split_mask = exclude_splits_within_tokens(
            np.tile(is_leading_byte, (256, 1)), self._model.pieces
        )
        return WordCache(split_mask, self._encode_words)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        chunks = bounded_slices(words, _LATTICE_SIZE)
        return pa.concat_arrays(
            [_segment_words(self._model, words[chunk]) for chunk in chunks]
        )

    def _with_unknowns_fused(self, encoded: pa.ListArray) -> pa.ListArray:
        ids = encoded.flatten().to_numpy()
        offsets = compute_offsets(encoded)
        is_unknown = ids == self._model.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return build_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
        )


def _segment_words(model: PieceModel, words: pa.StringArray) -> pa.ListArray:
    """Return each word's piece ids, using byte fallback for unknown characters if supported."""
    data = get_value_bytes(words)
    offsets = compute_offsets(words)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    char_starts = np.flatnonzero(data >> 6 != 0b10)
    word_offsets = np.searchsorted(char_starts, offsets)
    path_ids = _find_best_paths(
        model, _lattice(model, code_points, word_offsets), word_offsets
    )

    ids = np.full(len(data), NO_PIECE, np.int32)
    ids[char_starts] = path_ids
    if len(model.byte_ids):
        needs_fallback = np.repeat(
            path_ids == model.unknown_id, np.diff(char_starts, append=len(data))
        )
        ids[needs_fallback] = model.byte_ids[data[needs_fallback]]
    return build_list_array(
        ids[ids != NO_PIECE], lengths_to_offsets(ids != NO_PIECE)[offsets]
    )


def _lattice(
    model: PieceModel, code_points: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Build a lattice where ``[i, k]`` is the piece of length ``k + 1`` ending at character ``i``."""
    lattice = np.full((len(code_points), model.longest), NO_PIECE, np.int32)
    lattice[:, 0] = model.unknown_id
    is_word_end = np.zeros(len(code_points), bool)
    is_word_end[word_offsets[1:] - 1] = True
    ends = np.arange(len(code_points))
    hashes = np.ones(len(ends), np.uint64)
    parents = np.full(len(ends), -1)
    for column in range(model.longest):
        hashes = hashes * np.uint64(HASH_BASE) + code_points[ends]
        slots = np.searchsorted(model.keys[:-1], hashes)
        # If both the hash and the prefix match, the last character must match too.
        is_key = (model.keys[slots] == hashes) & (model.key_parents[slots] == parents)
        matches = np.flatnonzero(is_key)
        full_matches = matches[model.key_pieces[slots[matches]] != NO_PIECE]
        lattice[ends[full_matches], column] = model.key_pieces[slots[full_matches]]
        active = matches[~is_word_end[ends[matches]]]
        ends = ends[active] + 1
        hashes = hashes[active]
        parents = slots[active]
    return lattice


def _find_best_paths(
    model: PieceModel, lattice: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return the piece ending at each character on its word's best path, or ``NO_PIECE``."""
    lengths = np.diff(word_offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    state = _ViterbiState(model, lattice)
    for depth, count in enumerate(active_counts[:-1]):
        positions = word_offsets[longest_first[:count]] + depth
        if count < _MIN_BATCH_SIZE and depth > 8 * model.longest:
            for start, stop in zip(positions, word_offsets[longest_first[:count] + 1]):
                state.advance_alone(range(start, stop))
            break
        state.advance_together(positions, depth)

    path_ids = np.full(len(lattice), NO_PIECE, np.int32)
    starts = word_offsets[:-1]
    positions = word_offsets[1:] - 1
    while len(positions):
        path_ids[positions] = state.piece[positions]
        positions = positions - state.backpointer[positions]
        starts, positions = starts[positions >= starts], positions[positions >= starts]
    return path_ids


class _ViterbiState:
    """The score, last piece and last piece length of the best path ending at each character."""

    def __init__(self, model: PieceModel, lattice: np.ndarray) -> None:
        self._gains = model.gains
        self._merges = model.merges
        self._lattice = lattice
        self.score = np.zeros(len(lattice))
        self.piece = np.zeros(len(lattice), np.int32)
        self.backpointer = np.zeros(len(lattice), np.int64)

    def advance_together(self, positions: np.ndarray, depth: int) -> None:
        """Run one vectorised Viterbi step for the character at offset ``depth`` in each word."""
        candidates = self._lattice[positions, : depth + 1]
        rows, columns = np.nonzero(candidates != NO_PIECE)
        pieces = candidates[rows, columns]
        scores = self._gains[pieces]
        non_initial = np.flatnonzero(columns < depth)
        prev_ends = positions[rows[non_initial]] - columns[non_initial] - 1
        scores[non_initial] += self.score[prev_ends]
        if self._merges:
            scores[
                non_initial[
                    ~self._merges.stay_apart(self.piece[prev_ends], pieces[non_initial])
                ]
            ] = -np.inf
        totals = np.full(candidates.shape, -np.inf)
        totals[rows, columns] = scores
        self.backpointer[positions] = candidates.shape[1] - totals[:, ::-1].argmax(
            axis=1
        )
        best_indices = np.arange(len(positions)), self.backpointer[positions] - 1
        self.score[positions], self.piece[positions] = (
            totals[best_indices],
            candidates[best_indices],
        )

    def advance_alone(self, positions: Iterable[int]) -> None:
        """Run scalar Viterbi steps over the rest of a single very long word."""

        @cache
        def is_valid_pair(left: int, right: int) -> bool:
            return (
                not self._merges
                or self._merges.stay_apart(*np.array([[left], [right]]))[0]
            )

        for pos in positions:
            self.score[pos], self.backpointer[pos], self.piece[pos] = max(
                (self._gains.item(piece) + self.score.item(pos - length), length, piece)
                for length, piece in enumerate(self._lattice[pos].tolist(), 1)
                if piece != NO_PIECE
                and is_valid_pair(self.piece.item(pos - length), piece)
            )
