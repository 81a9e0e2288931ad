"""The run-length Burrows-Wheeler index of one shard (Gagie, Navarro and Prezza, 2018)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillmark.llm.arrays import read_64bit_windows, run_offsets


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last byte must be unique.

    Uses prefix doubling, where each round sorts only the suffixes that are still tied.
    """
    keys = read_64bit_windows(text, ">u8")[:-1].astype(np.uint64)
    order = np.argsort(keys)
    suffixes = order
    keys = keys[order]
    slots = np.arange(len(text))
    prefix_len = 8
    ranks = np.empty(len(text), np.int32)
    while True:
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        group_ranks = np.maximum.accumulate(slots * is_boundary[:-1])
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if not len(tied):
            return order
        suffixes, slots = suffixes[tied], slots[tied]
        keys = group_ranks[tied] << 32 | ranks[prefix_len:][suffixes]
        # The keys are already nearly sorted, which the stable sort exploits.
        permutation = np.argsort(keys, kind="stable")
        suffixes = suffixes[permutation]
        keys = keys[permutation]
        prefix_len = 2 * prefix_len
        order[slots] = suffixes


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT, with the suffix array sampled at both ends of each run.

    Its size is proportional to the number of runs, which barely grows with duplicate passages.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> RunLengthIndex:
        """Index bytes that end in a terminator. The full suffix array is not kept."""
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        runs = run_offsets(bwt)
        return cls(
            bwt[runs[:-1]], np.diff(runs), suffixes[runs[:-1]], suffixes[runs[1:] - 1]
        )

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return the length of the longest match elsewhere for each position of the indexed text.

        The longest match is with a neighbor in suffix order. Neighbors within a run are also
        neighbors one text position earlier, so they continue that match, one byte shorter. New
        matches begin only at run boundaries, where the two samples are compared. A single pass over
        the text then propagates each match to its end.
        """
        upper = self.last_samples[:-1]
        lower = self.first_samples[1:]
        lcp = _common_prefix_lengths(text, upper, lower)
        positions = np.arange(len(text))
        match_ends = positions.copy()
        match_ends[upper] += lcp
        match_ends[lower] = np.maximum(match_ends[lower], lower + lcp)
        return np.maximum.accumulate(match_ends) - positions


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes. The stride grows as pairs finish."""
    windows = read_64bit_windows(text).copy()
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    bytes_compared = 0
    stride = 1
    while len(pairs):
        offsets = bytes_compared + 8 * np.arange(stride)
        diff = windows.take(left[pairs, None] + offsets, mode="clip")
        diff ^= windows.take(right[pairs, None] + offsets, mode="clip")
        column = (diff != 0).argmax(axis=1)
        first_diff = diff[np.arange(len(pairs)), column]
        lengths[pairs] = (
            offsets[column]
            + np.bitwise_count(~first_diff & (first_diff - np.uint64(1))) // 8
        )
        pairs = pairs[first_diff == 0]
        bytes_compared = bytes_compared + 8 * stride
        stride = min(2 * stride, max(1, len(text) // (len(pairs) + 1)))
    return lengths
