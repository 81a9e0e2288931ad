"""Pack integer sequences into compact byte strings to reduce per-row shuffle overhead.

An *entry* is an id followed by zero or more integers, and a *run* is a sequence of entries. Ids are
delta-encoded, and every value is stored as a varint with seven bits per byte. All 64-bit values
round-trip; runs sorted by id compress best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Set in every byte of a varint except the last.
_CONTINUATION_BIT = 128
_WIDTH_LIMITS = np.array(
    [_CONTINUATION_BIT**width for width in range(1, 10)], np.uint64
)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge record batches into batches of at least ``min_bytes``; the last may be smaller."""
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(buffered.nbytes for buffered in pending) >= min_bytes:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending = []
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(array: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array; the inverse of ``to_binary_array``."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lists_to_runs(
    lists: ArrowColumn, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of flattened entries, one list per run, to run lengths and an entry matrix."""
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64) // num_columns
    return lengths, pc.list_flatten(lists).to_numpy().reshape(-1, num_columns)


def group_sorted_runs(
    entries: np.ndarray, *keys: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Group entries by ``keys`` into runs sorted by id; return run keys, lengths and entries."""
    order = np.lexsort((entries[:, 0], *keys[::-1]))
    key_changed = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    starts = np.flatnonzero(np.r_[True, key_changed])
    return (
        [key[order[starts]] for key in keys],
        np.diff(starts, append=len(order)),
        entries[order],
    )


def pack_runs(lengths: np.ndarray, entries: np.ndarray) -> pa.Array:
    """Encode each run as a byte string; ``entries`` has one row per entry, ordered by run."""
    bounds = np.r_[0, np.cumsum(lengths)]
    starts = bounds[:-1][lengths > 0]
    deltas = entries.astype(np.int64)
    deltas[1:, 0] -= entries[:-1, 0]
    deltas[starts, 0] = entries[starts, 0]

    values = deltas.ravel().view(np.uint64)
    widths = 1 + np.searchsorted(_WIDTH_LIMITS, values, side="right")
    offsets = np.r_[0, np.cumsum(widths)]
    shifts = 7 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], widths))
    data = (np.repeat(values, widths) >> shifts.view(np.uint64)).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    data[offsets[1:] - 1] -= _CONTINUATION_BIT
    return to_binary_array(data, offsets[bounds * entries.shape[1]])


def unpack_runs(packed: ArrowColumn, num_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``pack_runs`` output into run lengths and entries of ``num_columns`` values each."""
    data, offsets = from_binary_array(packed)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] >= _CONTINUATION_BIT)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] - _CONTINUATION_BIT
        remaining = np.flatnonzero(data[positions - 1] >= _CONTINUATION_BIT)
        pending = pending[remaining]
        positions = positions[remaining] - 1

    entries = values.reshape(-1, num_columns)
    bounds = np.searchsorted(ends, offsets) // num_columns
    lengths = np.diff(bounds)
    prefix_sums = np.r_[0, np.cumsum(entries[:, 0])]
    entries[:, 0] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], lengths)
    return lengths, entries


def count_entries_below(
    packed: ArrowColumn, num_columns: int, run_indices: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the ids below the corresponding limit in each selected run. Runs must be sorted."""
    lengths, entries = unpack_runs(packed, num_columns)
    ids, codes = np.unique(entries[:, 0], return_inverse=True)
    keys = np.repeat(np.arange(len(lengths)), lengths) * len(ids) + codes
    stops = np.searchsorted(keys, run_indices * len(ids) + np.searchsorted(ids, limits))
    return stops - (np.cumsum(lengths) - lengths)[run_indices]


def prefix_byte_lengths(
    packed: ArrowColumn, num_columns: int, run_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the encoded size in bytes of the first ``lengths`` entries of each selected run."""
    data, offsets = from_binary_array(packed)
    starts = np.r_[0, np.flatnonzero(data < _CONTINUATION_BIT) + 1]
    return (
        starts[np.searchsorted(starts, offsets)[run_indices] + lengths * num_columns]
        - offsets[run_indices]
    )
