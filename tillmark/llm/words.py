"""Vectorized word splitting on the UTF-8 bytes of a text column."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import (
    read_64bit_windows,
    lengths_to_offsets,
    pack,
    concat_ranges,
    lengths_to_row_indices,
    mix64,
    unpack,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes in a character class to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Byte classes for word characters. Both include all non-ASCII characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a ``byte_class`` table."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


class Words:
    """Splits a text column into words, defined as maximal runs of bytes from ``alphabet``.

    ``data`` holds the concatenated texts, delimited by ``text_offsets``. Word i is
    ``data[starts[i]:ends[i]]``, and ``offsets`` gives each text's range of words. ``cut_between``
    is an optional pair of byte classes: words are also split where the second follows the first.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        alphabet: bytes = NON_SPACE,
        *,
        lower: bool = False,
        cut_between: tuple[bytes, bytes] | None = None,
    ):
        self.text_offsets, data = unpack(texts)
        self.data = lower_ascii(data) if lower else data
        self._inside = in_class(self.data, alphabet)

        padded = np.zeros(len(data) + 2, bool)
        padded[1:-1] = self._inside
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_offsets] = True
        if cut_between:
            left_mask, right_mask = (
                in_class(self.data, table) for table in cut_between
            )
            is_boundary[1:-1] |= left_mask[:-1] & right_mask[1:]

        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return lengths_to_row_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as a binary column."""
        return pack(
            lengths_to_offsets(self.lengths), np.compress(self._inside, self.data)
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return (
            read_64bit_windows(self.data)[self.starts]
            & _LOW_BYTES[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing position-dependent hashes of its 8-byte blocks."""
        hashes = mix64(self.heads())
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_indices = concat_ranges(1, extra_blocks)
        block_starts = self.starts[word_indices] + 8 * block_indices
        blocks = (
            read_64bit_windows(self.data)[block_starts]
            & _LOW_BYTES[np.minimum(self.ends[word_indices] - block_starts, 8)]
        )
        np.add.at(hashes, word_indices, mix64(blocks ^ mix64(block_indices)))
        return mix64(hashes + self.lengths.view(np.uint64))
