"""Load a SentencePiece model file into lookup arrays for batched Viterbi search."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from parcelpace.errors import ParcelpaceError

HASH_BASE = 0x9E3779B97F4A7C15
NO_PIECE = -1

# SentencePiece format constants: the space marker, the unknown piece's surface form and score
# penalty, and protobuf field numbers and enum values.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceModel:
    """The vocabulary of a unigram or BPE model, with space markers replaced by literal spaces.

    Attributes:
        keys: Sorted hashes of all pieces and their prefixes.
        key_pieces: Piece id for each key, or ``NO_PIECE`` if the key is only a prefix.
        key_parents: For each key, the index of its prefix that is one character shorter, or -1.
        gains: Contribution of each piece to the path score, indexed by piece id.
        merges: For a BPE model, the rules for which pieces may be adjacent.
    """

    def __init__(self, path: str | Path) -> None:
        content = Path(path).read_bytes()
        self._processor = SentencePieceProcessor(model_proto=content)
        model_type, types = _parse_model_types(content)
        if model_type not in (_UNIGRAM, _BPE) or not set(types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ParcelpaceError(
                f"{path} is no unigram or BPE model of ordinary pieces"
            )
        piece_ids = list(range(len(types)))
        names = [
            name.replace(_SPACE_MARK, " ")
            for name in self._processor.id_to_piece(piece_ids)
        ]
        scores = np.array(self._processor.get_score(piece_ids))
        self.pieces = {names[i]: i for i in piece_ids if types[i] == _NORMAL}
        self.unknown_id = self._processor.unk_id()
        self.surfaces = pa.array(map(_surface_bytes, names, types), pa.binary())
        self.byte_ids = np.array([i for i in piece_ids if types[i] == _BYTE], np.int32)
        self.adds_space = self.normalize(["a"]) == [" a"]

        self.merges = Merges(self.pieces, scores) if model_type == _BPE else None
        self.gains = np.zeros_like(scores) if self.merges else scores.copy()
        self.gains[self.unknown_id] = self.gains.min() - _UNKNOWN_PENALTY
        vocab = self.merges.reachable if self.merges else self.pieces
        self.longest = max(map(len, vocab), default=1)
        hashes = _compute_prefix_hashes(vocab)
        prefixes = sorted(hashes, key=hashes.get)
        prefix_to_index = {text: index for index, text in enumerate(prefixes)}
        self.keys = np.array([hashes[text] for text in prefixes], np.uint64)
        self.key_pieces = np.array(
            [vocab.get(text, NO_PIECE) for text in prefixes], np.int32
        )
        self.key_parents = np.array(
            [prefix_to_index.get(text[:-1], -1) for text in prefixes]
        )

    def normalize(self, texts: list[str]) -> list[str]:
        """Apply the model's normalization, which may add a leading space."""
        return [
            text.replace(_SPACE_MARK, " ") for text in self._processor.normalize(texts)
        ]


class Merges:
    """BPE merge rules, expressed as a constraint on adjacent pieces.

    A piece sequence is the BPE encoding of its text if and only if BPE leaves every adjacent pair
    unchanged. A pair is checked by replaying the merges that build both pieces: it is valid unless,
    at some step, a merge across their boundary outranks the next merge within either piece.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        shape = (self._size, max(map(len, pieces), default=1))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first = np.full(shape, self._size, np.int32)
        self._last = np.full(shape, self._size, np.int32)
        piece_scores = {text: scores[i] for text, i in pieces.items()}
        self.reachable: dict[str, int] = {}
        for text, i in pieces.items():
            for step, (parts, score) in enumerate(
                _iter_merge_steps(text, piece_scores)
            ):
                self._next_score[i, step] = score
                self._first[i, step] = pieces.get(parts[0], self._size)
                self._last[i, step] = pieces.get(parts[-1], self._size)
                if len(parts) == 1:
                    self.reachable[text] = i
        merge_scores = {
            self._pair(pieces[text[:split]], pieces[text[split:]]): score
            for text, score in piece_scores.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        merge_scores[self._pair(self._size, self._size)] = -np.inf
        self._pairs = np.array(sorted(merge_scores))
        self._pair_scores = np.array(
            [merge_scores[pair] for pair in self._pairs], np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        pairs, inverse = np.unique(self._pair(left, right), return_inverse=True)
        max_steps = self._next_score.shape[1]
        left_pos, right_pos = (
            piece * max_steps for piece in np.divmod(pairs, self._size + 1)
        )
        is_valid = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary = self._pair(
                self._last.take(left_pos), self._first.take(right_pos)
            )
            slots = np.searchsorted(self._pairs, boundary)
            cross_score = np.where(
                self._pairs[slots] == boundary, self._pair_scores[slots], -np.inf
            )
            left_score = self._next_score.take(left_pos)
            right_score = self._next_score.take(right_pos)
            # On tied scores, the leftmost merge is applied first.
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_pos = (left_pos + (left_score >= right_score))[active]
            right_pos = (right_pos + (left_score < right_score))[active]
            pending = pending[active]
        return is_valid[inverse]

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * np.int64(self._size + 1) + right


def _iter_merge_steps(
    text: str, piece_scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield ``(parts, merge_score)`` before each BPE merge, then the final parts with ``-inf``."""
    parts = list(text)
    while True:
        scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(scores, default=-np.inf)
        yield parts, best_score
        if best_score == -np.inf:
            return
        index = scores.index(best_score)
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]


def _compute_prefix_hashes(pieces: Mapping[str, int]) -> dict[str, int]:
    hashes = {}
    for text in pieces:
        value = 1
        for length, character in enumerate(text, 1):
            value = hashes[text[:length]] = (value * HASH_BASE + ord(character)) % 2**64
    return hashes


def _surface_bytes(name: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(name.strip("<>"), 16)])
    return {_NORMAL: name, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[
        piece_type
    ].encode()


def _parse_model_types(model_proto: bytes) -> tuple[int, list[int]]:
    """Parse the model type and piece types, which ``SentencePieceProcessor`` does not expose."""
    types_by_field: dict[int, list[int]] = {
        _PIECE_FIELD: [],
        _TRAINER_FIELD: [_UNIGRAM],
    }
    for field, message in _iter_protobuf_fields(model_proto):
        if field in types_by_field:
            types_by_field[field].append(
                dict(_iter_protobuf_fields(message)).get(_TYPE_FIELD, 1)
            )
    return types_by_field[_TRAINER_FIELD][-1], types_by_field[_PIECE_FIELD]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
