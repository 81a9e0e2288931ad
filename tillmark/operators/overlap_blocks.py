"""Count shared baskets using block partitioning.

Items are hashed into *blocks*. Each task receives the packed edges of two blocks and counts the
pairs with one item in each. An edge is therefore replicated once per block, while the task count
grows with the square of the block count. Skewed items and large baskets need no special handling,
since their work is already spread over many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.plans.packing import coalesce_batches, pack_runs, unpack_runs
from tillmark.plans.parallel import union_all

# Bytes of unpacked edges to sort and pack in one batch.
_PILE_BYTES = 24_000_000

# Co-occurrences counted per step, small enough to fit in the CPU cache.
_STEP_WORK = 200_000

# Bits per code when two codes are packed into one sort key.
_CODE_BITS = 32

Batches = Iterable[pa.RecordBatch]

# Item columns, then neighbor columns, then the shared basket count.
Columns = list[np.ndarray]


class _Block(NamedTuple):
    """A block's item ``columns`` sorted by id, and its dictionary-encoded edges sorted by item."""

    columns: np.ndarray
    items: np.ndarray
    baskets: np.ndarray


def block_overlaps(
    sides: Sequence[DataFrame],
    blocks: int,
    downward: bool,
    build_batch: Callable[[Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count pairs across two ``sides``, or within one, and pass final counts to ``build_batch``.

    Each side has integer columns: the basket, the item, and any columns that depend on the item.
    Pairs are sorted by item and neighbor, and an item's pairs arrive in one batch per block. If
    ``downward``, each pair is instead emitted once, unsorted, with the higher id as its item.
    """
    # Block ids of the second side start after those of the first.
    offsets = [i * blocks for i in range(len(sides))]
    replicated = union_all(
        _pack_blocks(edges, blocks, offset).selectExpr(
            "*",
            f"explode(sequence({partner_offset}, {partner_offset + blocks - 1})) AS partner",
        )
        for edges, offset, partner_offset in zip(sides, offsets, offsets[::-1])
    )
    low = "least(block, partner)"
    high = "greatest(block, partner)"
    if len(sides) == 1:
        num_tasks = blocks * (blocks + 1) // 2
        task_sql = f"{high} * ({high} + 1) DIV 2 + {low}"
    else:
        num_tasks = blocks**2
        task_sql = f"({high} - {blocks}) * {blocks} + {low}"
    step_work = _STEP_WORK
    widths = [len(edges.columns) - 1 for edges in sides]

    def count_pairs(batches: Batches) -> Batches:
        chunks = defaultdict(list)
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            chunks[row["block"][0].as_py(), row["partner"][0].as_py()].append(row)
        baskets = _distinct_ids(
            (row["edges"] for rows in chunks.values() for row in rows), 2
        )
        unpacked = {
            (block, partner): _opened(rows, widths[block // blocks], baskets)
            for (block, partner), rows in chunks.items()
        }
        chunks.clear()
        for (block, partner), left in unpacked.items():
            right = unpacked.get((partner, block))
            if right and block < blocks and (block <= partner or not downward):
                for pairs in _count_blocks(left, right, len(baskets), step_work):
                    yield build_batch(
                        _canonicalize_pairs(pairs, left is right) if downward else pairs
                    )

    routed = replicated.selectExpr("*", f"int({task_sql}) AS task")
    return routed.repartitionById(num_tasks, "task").mapInArrow(count_pairs, schema)


def _pack_blocks(edges: DataFrame, blocks: int, first: int) -> DataFrame:
    """Pack each ``block`` into chunks of ``items`` and their ``edges`` as (basket, item index)."""
    basket, item, *_ = names = edges.columns

    def pack(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _PILE_BYTES):
            block_ids, baskets, *columns = (
                column.to_numpy() for column in batch.columns
            )
            for block in np.unique(block_ids):
                rows = np.flatnonzero(block_ids == block)
                rows = rows[np.argsort(baskets[rows])]
                _, first_indices, item_indices = np.unique(
                    columns[0][rows], return_index=True, return_inverse=True
                )
                items = np.column_stack(
                    [column[rows[first_indices]] for column in columns]
                )
                runs = items, np.column_stack([baskets[rows], item_indices])
                packed = (pack_runs(np.array([len(run)]), run) for run in runs)
                yield pa.record_batch(
                    [np.array([block]), *packed], ["block", "items", "edges"]
                )

    block_sql = f"int({first} + pmod(xxhash64({item}), {blocks})) AS block"
    return (
        edges.dropna(subset=basket)
        .selectExpr(block_sql, *[f"bigint({name}) AS {name}" for name in names])
        .mapInArrow(pack, "block int, items binary, edges binary")
    )


def _distinct_ids(runs: Iterable[pa.Array], columns: int) -> np.ndarray:
    """Return the distinct ids from sorted, packed runs in ascending order."""

    def deduplicate_sorted(ids: np.ndarray) -> np.ndarray:
        return np.r_[ids[:1], ids[1:][ids[1:] != ids[:-1]]]

    ids_per_run = (
        deduplicate_sorted(unpack_runs(run, columns)[1][:, 0]) for run in runs
    )
    ids = np.concatenate([np.empty(0, np.int64), *ids_per_run])
    ids.sort()
    return deduplicate_sorted(ids)


def _pack_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    keys = np.left_shift(major, _CODE_BITS, dtype=np.int64)
    keys |= minor
    return keys


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_pack_keys``, modifying ``keys`` in place to avoid a copy."""
    minor = keys.astype(np.int32)
    keys >>= _CODE_BITS
    return keys.astype(np.int32), minor


def _opened(
    chunks: Sequence[pa.RecordBatch], width: int, baskets: np.ndarray
) -> _Block:
    """Assemble a block from its chunks, unpacking only one chunk at a time."""
    ids = _distinct_ids((chunk["items"] for chunk in chunks), width)
    columns = np.empty((width, len(ids)), np.int64)

    def encode_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        (_, items), (_, edges) = unpack_runs(chunk["items"], width), unpack_runs(
            chunk["edges"], 2
        )
        codes = np.searchsorted(ids, items[:, 0])
        columns[:, codes] = items.T
        return _pack_keys(codes[edges[:, 1]], np.searchsorted(baskets, edges[:, 0]))

    keys = np.concatenate([encode_chunk(chunk) for chunk in chunks])
    keys.sort()
    return _Block(columns, *_unpack_keys(keys))


def _items_by_basket(block: _Block) -> np.ndarray:
    """Return the block's item codes, sorted by basket."""
    keys = _pack_keys(block.baskets, block.items)
    keys.sort()
    return keys.astype(np.int32)


def _split_work_ranges(work: np.ndarray, step_work: int) -> Iterator[tuple[int, int]]:
    """Split ``work`` into ranges that total under twice ``step_work`` or have a single element."""
    is_boundary = (np.diff(np.cumsum(work) // step_work) > 0) | (work[:-1] > step_work)
    return pairwise([0, *np.flatnonzero(is_boundary) + 1, len(work)])


def _count_blocks(
    left: _Block, right: _Block, baskets: int, step_work: int
) -> Iterator[Columns]:
    right_items = _items_by_basket(right)
    widths = np.bincount(right.baskets, minlength=baskets)
    ends = np.cumsum(widths)
    bounds = np.r_[0, np.cumsum(np.bincount(left.items))]

    def get_neighbors(codes: np.ndarray) -> np.ndarray:
        sizes = widths[codes]
        return right_items[
            np.arange(sizes.sum()) + np.repeat(ends[codes] - np.cumsum(sizes), sizes)
        ]

    for start, stop in _split_work_ranges(
        np.add.reduceat(widths[left.baskets], bounds[:-1]), step_work
    ):
        edges = slice(bounds[start], bounds[stop])
        basket_codes = left.baskets[edges]
        if stop - start > 1:
            pair_keys = _pack_keys(
                np.repeat(left.items[edges], widths[basket_codes]),
                get_neighbors(basket_codes),
            )
            unique_keys, shared = np.unique(pair_keys, return_counts=True)
            items, neighbors = _unpack_keys(unique_keys)
        else:
            totals = np.zeros(len(right.columns[0]), np.int64)
            for begin, end in _split_work_ranges(widths[basket_codes], step_work):
                np.add.at(totals, get_neighbors(basket_codes[begin:end]), 1)
            neighbors = np.flatnonzero(totals)
            items = np.full(len(neighbors), start)
            shared = totals[neighbors]
        yield [
            *left.columns.take(items, axis=1),
            *right.columns.take(neighbors, axis=1),
            shared,
        ]


def _canonicalize_pairs(pairs: Columns, is_symmetric: bool) -> Columns:
    """Return each pair once, with the higher id as its item."""
    width = len(pairs) // 2
    is_descending = pairs[0] > pairs[width]
    if is_symmetric:
        return [column[is_descending] for column in pairs]
    swapped = [*pairs[width:-1], *pairs[:width], pairs[-1]]
    return [np.where(is_descending, *choices) for choices in zip(pairs, swapped)]
