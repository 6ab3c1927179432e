"""Stream VByte encoding of 32-bit unsigned integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. A control byte stores the byte lengths of
four values as 2-bit codes (length minus one), starting at the least significant bits. Offsets
depend only on the control bytes, so a whole array decodes in a few vectorized operations.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables: control byte -> byte lengths of its four values, and byte length -> bit mask.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = np.array([2 ** (8 * length) - 1 for length in range(5)], np.uint32)


def control_byte_count(count: int) -> int:
    """Return the number of control bytes needed to encode ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return their control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_byte_count(len(values)), np.uint8)
    for limit in _MASKS[1:-1]:
        codes[: len(values)] += values > limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    is_used = (_MASKS[1:] & 0x01010101).astype("<u4")[codes[: len(values)]].view(bool)
    return control, np.compress(is_used, values.view(np.uint8))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values."""
    lengths = _LENGTHS.take(control, axis=0).ravel()[:count]
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    uint32_windows = np.ndarray(len(data) + 1, "<u4", padded, strides=1)
    return uint32_windows[offsets] & _MASKS[lengths]
