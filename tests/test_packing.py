"""Round-trip and encoded-size tests for packed integer runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillmark.plans.packing import pack_runs, unpack_runs


def test_round_trip_preserves_all_bit_widths_and_empty_runs():
    bounds = [
        sign * 2**bits + step
        for sign in (1, -1)
        for bits in range(63)
        for step in (-1, 0)
    ]
    values = np.array([2**63 - 1, -(2**63), *bounds])
    entries = np.column_stack([values, values[::-1]])
    lengths = np.array([0, 3, 0, 1, len(entries) - 4, 0])
    packed = pack_runs(lengths, entries)

    unpacked_lengths, unpacked = unpack_runs(
        pa.chunked_array([packed[:2], packed[2:]]), 2
    )
    assert (
        unpacked_lengths.tolist() == lengths.tolist()
        and unpacked.tolist() == entries.tolist()
    )
    assert unpack_runs(packed[3:4], 2)[1].tolist() == entries[3:4].tolist()


def test_large_consecutive_ids_use_one_byte_per_delta():
    (packed,) = pack_runs(np.array([100]), 2**60 + np.arange(100)[:, None]).to_pylist()
    assert len(packed) == 9 + 99
