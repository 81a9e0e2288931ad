"""NumPy and Arrow building blocks for the work inside a task.

Ragged data is held flat: all values in one array, and beside it each row's length or offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or flags."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes."""
    edge = np.zeros(len(columns[0]) + 1, bool)
    edge[[0, -1]] = True
    for column in columns:
        edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edge)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    runs = run_offsets(values)
    return values[runs[:-1]], np.diff(runs)


def slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into runs that weigh at most ``budget``. A heavier item is a run of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unite touching spans of equal keys: the index of each union's first span, and its end."""
    order = np.lexsort((starts, *keys))
    shift = (
        lengths_to_row_indices(np.diff(run_offsets(*(key[order] for key in keys))))
        << 32
    )
    reach = np.maximum.accumulate(ends[order] + shift)
    edge = np.ones(len(order) + 1, bool)
    edge[1:-1] = (starts[order] + shift)[1:] > reach[:-1]
    return order[edge[:-1]], (reach - shift)[edge[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one onto 64-bit values that look random."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN)
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values, built by doubling the width."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < size:
        return values[:0]
    hashes, width = values, 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_GOLDEN, width, 1 << 64)) + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[width:]
            width += 1
    return mix64(hashes)


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the start of every window of ``size`` values that lies within one row."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return lengths_to_row_indices(counts), concat_ranges(offsets[:-1], counts)


def pad_short_rows(
    offsets: np.ndarray, values: np.ndarray, size: int, filler: int
) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, values) with every row that is short, but not empty, filled up to one window."""
    lengths = np.diff(offsets)
    missing = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    return offsets + lengths_to_offsets(missing), np.insert(
        values, offsets[1:].repeat(missing), filler
    )


def read_64bit_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on as one number. Zeros follow the end."""
    return np.ndarray(len(data) + 1, dtype, data.tobytes() + bytes(8), strides=(1,))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values as they first appear: each value's number, and those values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def first_occurrence_mask(numbers: np.ndarray) -> np.ndarray:
    """Flags for the first appearance of each number that ``number_values`` gave."""
    return np.diff(np.maximum.accumulate(numbers), prepend=-1) > 0


def lookup_indices(values: np.ndarray | pa.Array, known: pa.Array) -> np.ndarray:
    """The index of each value in ``known``, or -1."""
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy()


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column as (offsets, values), without a copy. Null counts as empty."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def pack(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """The binary column that ``unpack`` turns back into these offsets and values."""
    bounds = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces with at most ``max_bytes`` in ``column``, or with a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for part in slices(sizes, max_bytes):
            yield batch[part]
