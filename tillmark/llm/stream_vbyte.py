"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, in control bytes of four two-bit fields, low bits
first. Encoding and decoding are each one lookup in a table of 256 byte masks, with no branch per
value.
"""

from __future__ import annotations

import numpy as np

# For each control byte, which of the 16 bytes of four little-endian integers are stored.
_LENGTH_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as (control bytes, data bytes), zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, np.compress(
        _BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view("<u4")[:count]
