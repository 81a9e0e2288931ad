"""Count the baskets shared by each pair of items, computed as a sparse matrix product.

A basket is any set of items, such as a customer's purchase history or a single order. A self-join
would shuffle one row for every pair in every basket. Instead, items are hashed into buckets called
*lanes*, which are assigned to tasks. A task receives each basket containing its items once, packed
into a few bytes per entry. It processes one lane at a time: it unpacks the baskets, counts
co-occurrences with NumPy, and returns only the pairs that pass the caller's filter.

The number of lanes is derived from the measured workload, so memory per lane does not grow with
the data. Skewed items that exceed one lane are aggregated map-side, and only their packed partial
counts are shuffled. Baskets too large for one array are split into tiles. No basket or item is
ever dropped.

Basket replication grows with the number of tasks, up to one copy per item in the basket. Both
sides are therefore block-partitioned instead when that copies less data; see ``overlap_blocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import IntegralType

from tillmark.operators.overlap_blocks import Batches, Columns, block_overlaps
from tillmark.plans.grouping import aggregate
from tillmark.plans.packing import (
    count_entries_below,
    coalesce_batches,
    prefix_byte_lengths,
    lists_to_runs,
    pack_runs,
    group_sorted_runs,
    unpack_runs,
)
from tillmark.plans.parallel import core_count
from tillmark.plans.scratch import materialize

# Target (item, neighbor) co-occurrences per lane. Each uses about 100 bytes during counting.
LANE_WORK = 2_000_000

# Every extra task increases basket replication. A few tasks per core balance the load; more are
# added only when a task would otherwise hold the packed baskets of too many lanes.
TASKS_PER_CORE = 3
LANES_PER_TASK = 16

# Number of items, or neighbors, of a basket that are shuffled in a single array.
TILE_WIDTH = 10_000

# Target edges per block. A task holds two blocks, at about 20 bytes per edge.
BLOCK_EDGES = 12_000_000

# Cost of shuffling an edge as a row to group it by basket, relative to a packed edge.
_ROW_WEIGHT = 3

# Maximum underestimate of an item's work, as a fraction of LANE_WORK.
_WORK_MARGIN = 0.1

# Bytes of packed baskets aggregated into one partial count per pair of a skewed item.
_PILE_BYTES = 12_000_000

Pairs = dict[str, np.ndarray]
PairFilter = Callable[[Pairs], np.ndarray]
EncodedEntries = tuple[np.ndarray, np.ndarray, Pairs]

# Item entries, their row indices in ascending order, and the packed neighbors of all rows.
BasketEntries = tuple[np.ndarray, np.ndarray, pa.Array]


class Workload(NamedTuple):
    """Size statistics: co-occurrences (``meetings``), neighbor ``entries``, the ``widest`` basket.

    ``visits`` counts item entries, and ``baskets`` counts baskets with an entry on either side.
    """

    meetings: float
    entries: int
    widest: int
    visits: int
    baskets: int


class _OverlapSpec(NamedTuple):
    """Overlap settings. If ``downward``, items are paired only with neighbors with lower ids."""

    item_columns: Sequence[str]
    neighbor_columns: Sequence[str]
    sieve: PairFilter | None
    downward: bool

    @property
    def schema(self) -> str:
        return _bigint_schema(*self.item_columns, *self.neighbor_columns, "shared")

    def visits(self, baskets: pa.RecordBatch) -> BasketEntries:
        counts, items = unpack_runs(baskets["items"], len(self.item_columns))
        return items, np.repeat(np.arange(len(baskets)), counts), baskets["neighbors"]

    def work(
        self, items: np.ndarray, rows: np.ndarray, neighbors: pa.Array
    ) -> np.ndarray:
        """Return the number of neighbors each item entry is paired with."""
        if self.downward:
            return count_entries_below(
                neighbors, len(self.neighbor_columns), rows, items[:, 0]
            )
        return unpack_runs(neighbors, len(self.neighbor_columns))[0][rows]

    def sifted(self, pairs: Pairs) -> pa.RecordBatch:
        selection = (
            self.sieve(pairs) if self.sieve and len(pairs["shared"]) else slice(None)
        )
        return pa.record_batch(
            {name: values[selection] for name, values in pairs.items()}
        )


def as_neighbors(items: DataFrame) -> DataFrame:
    """Rename the item columns to their neighbor equivalents."""
    return items.toDF(
        *[column.replace("item", "neighbor", 1) for column in items.columns]
    )


def measure_workload(items: DataFrame, neighbors: DataFrame | None = None) -> Workload:
    """Measure the ``overlaps`` workload. Without ``neighbors``, pair ``items`` with themselves."""
    metrics = (
        "sum(double(items) * neighbors)",
        "sum(neighbors)",
        "max(greatest(items, neighbors))",
    )
    sizes = _basket_sizes(items, neighbors)
    (totals,) = sizes.selectExpr(*metrics, "sum(items)", "count(*)").collect()
    return Workload(*(total or 0 for total in totals))


def overlaps(
    items: DataFrame,
    neighbors: DataFrame | None,
    pair_filter: PairFilter | None = None,
    load: Workload | None = None,
) -> DataFrame:
    """Return one row per co-occurring item and neighbor, with their ``shared`` basket count.

    ``items`` must have distinct (basket, item) rows and ``neighbors`` distinct (basket, neighbor)
    rows. If ``neighbors`` is None, items are paired with themselves and grouped only once. Extra
    columns must be integers that depend only on the item or only on the neighbor; they are passed
    through to the result. Pass a known upper bound as ``load`` to skip measuring the workload.

    ``pair_filter`` receives fully counted pairs as arrays keyed by column name, sorted by item and
    neighbor, and returns a mask or the indices to keep. It is only an optimization: an item's pairs
    may arrive in several batches, so the caller must still apply its condition to the result.
    """
    return _multiply(
        items,
        neighbors,
        load or measure_workload(items, neighbors),
        pair_filter,
        downward=False,
    )


def unordered_overlaps(items: DataFrame, load: Workload | None = None) -> DataFrame:
    """Return the ``overlaps`` among items, counting each pair once with the lower id first."""
    load = load or measure_workload(items)
    pairs = _multiply(
        items, None, load._replace(meetings=load.meetings / 2), None, downward=True
    )
    left = _payload_columns(items, "item")
    right = _payload_columns(as_neighbors(items), "neighbor")
    return pairs.select(*right, *left, "shared").toDF(*pairs.columns)


def ascending_overlaps(
    items: DataFrame, neighbors: DataFrame, load: Workload | None = None
) -> DataFrame:
    """Return the ``overlaps`` where the item id is less than the neighbor id."""

    def is_ascending(pairs: Pairs) -> np.ndarray:
        return pairs["item"] < pairs["neighbor"]

    return overlaps(items, neighbors, is_ascending, load).filter("item < neighbor")


def _payload_columns(edges: DataFrame, id_col: str) -> list[str]:
    return [
        id_col,
        *[column for column in edges.columns if column not in ("basket", id_col)],
    ]


def _basket_sizes(items: DataFrame, neighbors: DataFrame | None) -> DataFrame:
    """Return the item and neighbor counts per basket as (basket, items, neighbors)."""
    if neighbors is None:
        return aggregate(items, ["basket"], items="count(*)", neighbors="count(*)")
    edges = items.selectExpr("basket", "true AS own").union(
        neighbors.selectExpr("basket", "false")
    )
    return aggregate(
        edges, ["basket"], items="count_if(own)", neighbors="count_if(NOT own)"
    )


def _tile_baskets(
    items: DataFrame, neighbors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split large baskets into a grid so each (item, neighbor) pair falls in exactly one tile."""
    grids = materialize(
        _basket_sizes(items, neighbors)
        .filter(f"greatest(items, neighbors) > {TILE_WIDTH}")
        .selectExpr(
            "basket",
            f"items DIV {TILE_WIDTH} + 1 AS item_bands",
            f"neighbors DIV {TILE_WIDTH} + 1 AS neighbor_bands",
        )
    )

    def assign_tiles(edges: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            edges.join(grids, "basket", "left")
            .selectExpr(
                "*",
                f"pmod(xxhash64({side}, 'band'), coalesce({side}_bands, 1)) AS {side}_band",
                f"explode(sequence(0L, coalesce({other_side}_bands, 1) - 1)) AS {other_side}_band",
            )
            .withColumn("basket", struct("basket", "item_band", "neighbor_band"))
            .select(*edges.columns)
        )

    return assign_tiles(items, "item", "neighbor"), assign_tiles(
        neighbors, "neighbor", "item"
    )


def _bigint_schema(*columns: str) -> str:
    return ", ".join(f"{name} bigint" for name in columns)


def _collect_flat_sql(columns: Sequence[str]) -> str:
    """Build SQL that aggregates rows into one flat array in row-major order."""
    return f"flatten(collect_list(CAST(array({', '.join(columns)}) AS ARRAY<BIGINT>)))"


def _tasks_and_lanes(
    spark: SparkSession, meetings: float, entries: int
) -> tuple[int, int]:
    cores = core_count(spark)
    min_lanes = max(cores, ceil(meetings / LANE_WORK))
    tasks_for_memory = ceil(max(min_lanes / LANES_PER_TASK, entries / LANE_WORK))
    num_tasks = min(min_lanes, max(TASKS_PER_CORE * cores, tasks_for_memory))
    return num_tasks, num_tasks * ceil(min_lanes / num_tasks)


def _hash_to_buckets(ids: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash ids evenly into ``[0, num_buckets)``, regardless of any pattern in the ids."""
    hashes = ids.astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> 30) * np.uint64(factor)
    return (hashes >> 32).astype(np.int64) % num_buckets


def _multiply(
    items: DataFrame,
    neighbors: DataFrame | None,
    load: Workload,
    pair_filter: PairFilter | None,
    downward: bool,
) -> DataFrame:
    neighbor_columns = _payload_columns(neighbors or as_neighbors(items), "neighbor")
    spec = _OverlapSpec(
        _payload_columns(items, "item"), neighbor_columns, pair_filter, downward
    )
    sides = [items.select("basket", *spec.item_columns)]
    if neighbors is not None:
        sides.append(neighbors.select("basket", *neighbor_columns))

    def build_batch(pairs: Columns) -> pa.RecordBatch:
        names = *spec.item_columns, *neighbor_columns, "shared"
        return spec.sifted(dict(zip(names, pairs)))

    if num_blocks := _block_count(sides, load):
        return block_overlaps(sides, num_blocks, downward, build_batch, spec.schema)
    return _multiply_in_lanes(items, neighbors, load, spec)


def _block_count(sides: Sequence[DataFrame], load: Workload) -> int | None:
    """Return the blocks per side that use all cores and fit memory, or None to use lanes."""
    # Blocks need integer basket ids for packing, and one item may have an edge for every basket.
    is_packable = all(
        isinstance(side.schema["basket"].dataType, IntegralType) for side in sides
    )
    if not is_packable or load.baskets > BLOCK_EDGES:
        return None
    spark = sides[0].sparkSession
    lane_tasks, _ = _tasks_and_lanes(spark, load.meetings, load.entries)
    num_tasks = min(lane_tasks, TASKS_PER_CORE * core_count(spark))
    if len(sides) == 1:
        num_edges = load.entries
        blocks_for_cores = sqrt(2 * num_tasks + 0.25) - 0.5
    else:
        num_edges = load.entries + load.visits
        blocks_for_cores = sqrt(num_tasks)
    num_blocks = ceil(
        max(blocks_for_cores, max(load.entries, load.visits) / BLOCK_EDGES)
    )
    lane_shuffle_cost = (
        _ROW_WEIGHT * num_edges
        + load.visits
        + min(load.meetings, lane_tasks * load.entries)
    )
    return num_blocks if num_blocks * num_edges < lane_shuffle_cost else None


def _multiply_in_lanes(
    items: DataFrame, neighbors: DataFrame | None, load: Workload, spec: _OverlapSpec
) -> DataFrame:
    """Count overlaps by lane, packing baskets once so later steps avoid individual edges."""
    if load.widest > TILE_WIDTH:
        items, neighbors = _tile_baskets(items, neighbors or as_neighbors(items))
    packing_tasks, _ = _tasks_and_lanes(items.sparkSession, load.meetings, load.entries)
    baskets = _pack_baskets(items, neighbors, packing_tasks)

    # An item's co-occurrences cannot exceed the number of neighbor entries.
    if may_be_skewed := min(load.entries, load.meetings) > LANE_WORK:
        baskets = materialize(baskets)
    if neighbors is None:
        baskets = baskets.withColumn("neighbors", col("items"))
    skewed = _find_skewed_items(baskets, spec, load.meetings) if may_be_skewed else {}

    unskewed_work = load.meetings - sum(skewed.values())
    num_tasks, num_lanes = _tasks_and_lanes(
        items.sparkSession, unskewed_work, load.entries
    )
    pairs = _count_unskewed_items(
        baskets, spec, np.array(list(skewed), np.int64), num_tasks, num_lanes
    )
    return (
        pairs.unionByName(_count_skewed_items(baskets, spec, skewed))
        if skewed
        else pairs
    )


def _pack_baskets(
    items: DataFrame, neighbors: DataFrame | None, num_tasks: int
) -> DataFrame:
    """Return one row per basket with its packed ``items`` and, if given, packed ``neighbors``."""
    sides = {"item": items} | ({"neighbor": neighbors} if neighbors else {})
    payloads = {
        f"{side}s": _payload_columns(edges, side) for side, edges in sides.items()
    }

    # Basket size is bounded here, and the aggregation and the join reuse the same partitioning.
    partitioned = (
        edges.dropna(subset="basket").repartition(num_tasks, "basket")
        for edges in sides.values()
    )
    grouped = (
        aggregate(edges, ["basket"], **{name: _collect_flat_sql(columns)})
        for edges, (name, columns) in zip(partitioned, payloads.items())
    )

    def pack_column(batch: pa.RecordBatch, name: str) -> pa.Array:
        widths, entries = lists_to_runs(batch[name], len(payloads[name]))
        return pack_runs(
            *group_sorted_runs(entries, np.repeat(np.arange(len(batch)), widths))[1:]
        )

    def pack(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield pa.record_batch({name: pack_column(batch, name) for name in payloads})

    baskets = reduce(
        lambda left, right: left.join(right.hint("merge"), "basket"), grouped
    )
    return baskets.drop("basket").mapInArrow(
        pack, ", ".join(f"{name} binary" for name in payloads)
    )


def _find_skewed_items(
    baskets: DataFrame, spec: _OverlapSpec, meetings: float
) -> dict[int, float]:
    """Estimate co-occurrences for items that exceed one lane; there are fewer of these than lanes.

    Each batch reports only items above a minimum share of its work, which keeps an item's total
    underestimate within ``_WORK_MARGIN`` of a lane's work.
    """
    min_share = _WORK_MARGIN * LANE_WORK / meetings

    def estimate_work(batches: Batches) -> Batches:
        for items, rows, neighbors in map(spec.visits, filter(len, batches)):
            ids, codes = np.unique(items[:, 0], return_inverse=True)
            work = np.bincount(codes, spec.work(items, rows, neighbors))
            is_candidate = work > min_share * work.sum()
            yield pa.record_batch(
                {"item": ids[is_candidate], "work": work[is_candidate]}
            )

    candidates = baskets.mapInArrow(estimate_work, "item bigint, work double")
    skewed = aggregate(candidates, ["item"], work="sum(work)").filter(
        f"work > {LANE_WORK}"
    )
    return dict(sorted(skewed.collect()))


def _count_unskewed_items(
    baskets: DataFrame,
    spec: _OverlapSpec,
    skewed_ids: np.ndarray,
    num_tasks: int,
    num_lanes: int,
) -> DataFrame:
    """Hash items not in ``skewed_ids`` into lanes, shuffle their baskets, and count the pairs."""

    def route_batches(batches: Batches) -> Batches:
        for items, rows, neighbors in map(spec.visits, filter(len, batches)):
            if (unskewed := ~np.isin(items[:, 0], skewed_ids)).any():
                yield _route_baskets(
                    (items[unskewed], rows[unskewed], neighbors), spec, num_tasks
                )

    def count_pairs(batches: Batches) -> Batches:
        entry_batches = list(map(spec.visits, filter(len, batches)))
        lane_ids = [
            _hash_to_buckets(items[:, 0], num_lanes) for items, _, _ in entry_batches
        ]
        yield from map(spec.sifted, _count_lanes(entry_batches, lane_ids, spec))

    copies_schema = "copies array<struct<task: int, items: binary, needed: int>>"
    return (
        baskets.mapInArrow(route_batches, f"{copies_schema}, neighbors binary")
        .selectExpr("inline(copies)", "neighbors")
        .selectExpr("task", "items", "substring(neighbors, 1, needed) AS neighbors")
        .repartitionById(num_tasks, "task")
        .mapInArrow(count_pairs, spec.schema)
    )


def _route_baskets(
    entries: BasketEntries, spec: _OverlapSpec, num_tasks: int
) -> pa.RecordBatch:
    """Pack each basket's items by target task, with the number of neighbor bytes each needs."""
    items, rows, neighbors = entries
    (row, task), counts, items = group_sorted_runs(
        items, rows, _hash_to_buckets(items[:, 0], num_tasks)
    )
    if spec.downward:
        neighbor_counts = spec.work(items[np.cumsum(counts) - 1], row, neighbors)
        nbytes = prefix_byte_lengths(
            neighbors, len(spec.neighbor_columns), row, neighbor_counts
        )
    else:
        nbytes = pc.binary_length(neighbors).to_numpy()[row]
    fields = [
        pa.array(task, pa.int32()),
        pack_runs(counts, items),
        pa.array(nbytes, pa.int32()),
    ]
    copies = pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(neighbors) + 1)),
        pa.StructArray.from_arrays(fields, ["task", "items", "needed"]),
    )
    return pa.record_batch({"copies": copies, "neighbors": neighbors})


def _count_skewed_items(
    baskets: DataFrame, spec: _OverlapSpec, skewed: dict[int, float]
) -> DataFrame:
    """Count ``skewed`` items without shuffling baskets, then merge partial counts by partition."""
    lane_work = LANE_WORK
    ids = np.array(list(skewed), np.int64)
    num_partitions = np.array([ceil(work / lane_work) for work in skewed.values()])
    offsets = np.cumsum(num_partitions) - num_partitions

    def pack(pairs: Pairs) -> pa.RecordBatch:
        idx = np.searchsorted(ids, pairs["item"])
        partition = (
            offsets[idx] + _hash_to_buckets(pairs["neighbor"], num_partitions[idx])
        ).astype(np.int32)
        entries = np.column_stack(
            [pairs[name] for name in (*spec.neighbor_columns, "shared")]
        )
        keys, *runs = group_sorted_runs(
            entries, partition, *(pairs[name] for name in spec.item_columns)
        )
        return pa.record_batch(
            [*keys, pack_runs(*runs)], ["part", *spec.item_columns, "run"]
        )

    def pre_aggregate(batches: Batches) -> Batches:
        for items, rows, neighbors in map(
            spec.visits, coalesce_batches(batches, _PILE_BYTES)
        ):
            is_skewed = np.isin(items[:, 0], ids)
            items, rows = items[is_skewed], rows[is_skewed]
            by_item = np.argsort(items[:, 0], kind="stable")
            lanes = np.empty_like(rows)
            lanes[by_item] = (
                np.cumsum(spec.work(items, rows, neighbors)[by_item]) // lane_work
            )
            for pairs in _count_lanes([(items, rows, neighbors)], [lanes], spec):
                if len(pairs["shared"]):
                    yield pack(pairs)

    return (
        baskets.mapInArrow(
            pre_aggregate, f"part int, {_bigint_schema(*spec.item_columns)}, run binary"
        )
        .repartitionById(int(num_partitions.sum()), "part")
        .groupBy("part")
        .applyInArrow(
            lambda partials: _merge_partial_counts(partials, spec), spec.schema
        )
    )


def _merge_partial_counts(partials: pa.Table, spec: _OverlapSpec) -> pa.Table:
    """Sum the partial counts for one item and one partition of its neighbors."""
    lengths, entries = unpack_runs(partials["run"], len(spec.neighbor_columns) + 1)
    _, codes, neighbors = _encode_entries(lengths, entries, spec.neighbor_columns)
    shared = np.bincount(codes, entries[:, -1]).astype(np.int64)
    item = {
        name: np.full(len(shared), partials[name][0].as_py())
        for name in spec.item_columns
    }
    return pa.Table.from_batches([spec.sifted({**item, **neighbors, "shared": shared})])


def _count_lanes(
    entry_batches: Sequence[BasketEntries],
    lane_ids: Sequence[np.ndarray],
    spec: _OverlapSpec,
) -> Iterator[Pairs]:
    """Yield pair counts lane by lane, unpacking only one lane's baskets at a time."""
    for lane in sorted({lane for lanes in lane_ids for lane in np.unique(lanes)}):
        chunks = []
        for (items, rows, baskets), lanes in zip(entry_batches, lane_ids):
            in_lane = lanes == lane
            basket_rows, counts = np.unique(rows[in_lane], return_counts=True)
            chunks.append((counts, items[in_lane], baskets.take(basket_rows)))
        counts, items, baskets = zip(*chunks)
        left = _encode_entries(
            np.concatenate(counts), np.concatenate(items), spec.item_columns
        )
        runs = unpack_runs(pa.chunked_array(baskets), len(spec.neighbor_columns))
        yield _count_lane(
            left, _encode_entries(*runs, spec.neighbor_columns), spec.downward
        )


def _encode_entries(
    lengths: np.ndarray, entries: np.ndarray, columns: Sequence[str]
) -> EncodedEntries:
    """Dictionary-encode entries in id order, returning (row lengths, codes, columns by code)."""
    ids = pc.dictionary_encode(entries[:, 0])
    codes = np.argsort(np.argsort(ids.dictionary.to_numpy()))[ids.indices.to_numpy()]
    entry_by_code = np.empty(len(ids.dictionary), np.int64)
    entry_by_code[codes] = np.arange(len(codes))
    return (
        lengths,
        codes,
        {name: entries[entry_by_code, i] for i, name in enumerate(columns)},
    )


def _count_lane(left: EncodedEntries, right: EncodedEntries, downward: bool) -> Pairs:
    items_per_row, item_codes, items = left
    row_widths, neighbor_codes, neighbors = right
    shift = len(neighbors["neighbor"]).bit_length()

    # Pair each item entry with the slice of neighbor entries that belongs to its row.
    widths = np.repeat(row_widths, items_per_row)
    slice_ends = np.repeat(np.cumsum(row_widths), items_per_row)
    if downward:
        row_keys = np.arange(len(row_widths)) << shift
        keys = np.repeat(row_keys, row_widths) | neighbor_codes
        cutoffs = np.searchsorted(neighbors["neighbor"], items["item"])[item_codes]
        stops = np.searchsorted(keys, np.repeat(row_keys, items_per_row) | cutoffs)
        widths = widths - (slice_ends - stops)
        slice_ends = stops
    neighbor_indices = np.arange(widths.sum()) + np.repeat(
        slice_ends - np.cumsum(widths), widths
    )
    pair_keys = (
        np.repeat(item_codes << shift, widths) | neighbor_codes[neighbor_indices]
    )
    unique_keys, shared = np.unique(pair_keys, return_counts=True)

    rows = unique_keys >> shift
    columns = unique_keys & ((1 << shift) - 1)
    return {
        **{name: values[rows] for name, values in items.items()},
        **{name: values[columns] for name, values in neighbors.items()},
        "shared": shared,
    }
