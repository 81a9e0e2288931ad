"""Customer and product vectors learned from binary purchases by alternating least squares.

This is the implicit-feedback model of Hu, Koren and Volinsky (2008), with regularization weighted
by an id's purchase count. The ids of each side are hash-partitioned into a few *blocks*. A vector
is shuffled once to each block that needs it, however many purchases there refer to it. The
``routes`` column lists those destination blocks.

The normal equations of an id are sums over its purchases, and are solved in the task that sums
them. Only hot keys (best sellers and very large customers) are salted into *slices*, whose partial
sums spread the work across blocks without changing the resulting vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.models.vector_search import find_top_k_items
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key
from tillmark.plans.literal import create_local_df
from tillmark.plans.packing import (
    ArrowColumn,
    to_binary_array,
    from_binary_array,
    lists_to_runs,
    pack_runs,
    group_sorted_runs,
    unpack_runs,
)
from tillmark.plans.parallel import run_concurrently, union_all
from tillmark.plans.scratch import materialize, release

PURCHASES_PER_SLICE = 50_000

# Target size of the chunk a task processes at a time, counting both purchases and equations.
PURCHASES_PER_LANE = 50_000

# Each extra block increases vector replication, so the default count is exceeded only when a block
# would be too large: a vector takes five bytes per dimension, a purchase about three bytes.
USUAL_BLOCKS = 6
VECTORS_PER_BLOCK = 2_500_000
PURCHASES_PER_BLOCK = 20_000_000

# Vectors are quantized to integers for the shuffle, with one scale per vector. This preserves
# eleven significant digits of the largest component.
_VECTOR_BITS = 39

_VECTORS = "id bigint, routes array<int>, vector binary"

Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _BlockedInteractions(NamedTuple):
    """``slices`` is (block, id, is_whole, degree, routes, others); most ids have a single row."""

    slices: DataFrame
    blocks: int
    is_sliced: bool


def recommend_with_als(
    purchases: DataFrame,
    k: int = 5,
    dimensions: int = 24,
    iterations: int = 8,
    confidence: float = 2.0,
    regularization: float = 0.5,
    seed: int = 7,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products.

    ``purchases`` must hold distinct (customer_id, product_id) rows and be stored or materialized.
    The output columns are (customer_id, rank, product_id, score).
    """
    spark = purchases.sparkSession
    if purchases.isEmpty():
        return create_local_df(
            spark, [], "customer_id long, rank int, product_id long, score double"
        )

    interactions = purchases.selectExpr("customer_id AS buyer", "product_id AS item")
    by_buyer, by_item = _build_interaction_blocks(interactions)
    update_factors = partial(
        _als_half_step,
        dimensions=dimensions,
        confidence=confidence,
        regularization=regularization,
    )

    buyer_factors = item_factors = [_init_random_vectors(by_buyer, dimensions, seed)]
    for _ in range(iterations):
        previous_factors = *buyer_factors, *item_factors
        item_factors = update_factors(by_item, _select_vectors(buyer_factors))
        buyer_factors = update_factors(by_buyer, _select_vectors(item_factors))
        release(*previous_factors)

    factors = {"buyer": buyer_factors, "item": item_factors}
    vector_dfs = run_concurrently(
        spark,
        [
            partial(_as_arrays, _select_vectors(factors[key]), key, dimensions)
            for key in factors
        ],
    )
    release(*buyer_factors, *item_factors, by_buyer.slices, by_item.slices)
    top_items = find_top_k_items(*vector_dfs, interactions, k)
    return top_items.selectExpr(
        "buyer AS customer_id", "rank", "item AS product_id", "score"
    )


def _build_interaction_blocks(bought: DataFrame) -> list[_BlockedInteractions]:
    """Partition the purchases into blocks, once by buyer and once by item."""
    spark = bought.sparkSession
    opposite = {"buyer": "item", "item": "buyer"}
    degrees = {key: count_by_key(bought, key, "degree") for key in opposite}
    histogram_jobs = [
        degrees[key].groupBy("degree").count().collect for key in opposite
    ]
    degree_histograms = dict(
        zip(opposite, map(dict, run_concurrently(spark, histogram_jobs)))
    )
    num_blocks = {
        key: _block_count(degree_histograms[other]) for key, other in opposite.items()
    }
    is_sliced = {
        key: max(degree_histograms[key]) > PURCHASES_PER_SLICE for key in opposite
    }

    edges = bought
    for key, other in opposite.items():
        salt_expr = "bigint(NULL)"
        if is_sliced[key]:
            hot_keys = materialize(
                degrees[key].filter(f"degree > {PURCHASES_PER_SLICE}")
            )
            edges = edges.join(hot_keys, key, "left")
            salt_expr = f"pmod(xxhash64({other}), ceil(degree / {PURCHASES_PER_SLICE}))"
        block_expr = f"int(pmod(hash({key}) + coalesce({salt_expr}, 0), {num_blocks[key]})) AS {key}_block"
        edges = edges.selectExpr("*", f"{salt_expr} AS {key}_slice", block_expr).drop(
            "degree"
        )

    slice_dfs = run_concurrently(
        spark, [partial(_slice_edges, edges, *keys) for keys in opposite.items()]
    )
    return [
        _BlockedInteractions(df, num_blocks[key], is_sliced[key])
        for key, df in zip(opposite, slice_dfs)
    ]


def _block_count(degree_histogram: dict[int, int]) -> int:
    """Return one side's block count, given the other side's number of ids per purchase count."""
    degrees, id_counts = np.transpose(list(degree_histogram.items()))
    num_purchases = int(degrees @ id_counts)
    default_blocks = min(ceil(num_purchases / PURCHASES_PER_LANE), USUAL_BLOCKS)
    num_blocks = max(default_blocks, ceil(num_purchases / PURCHASES_PER_BLOCK))
    while id_counts @ (1 - (1 - 1 / num_blocks) ** degrees) > VECTORS_PER_BLOCK:
        num_blocks = ceil(1.1 * num_blocks)
    return num_blocks


def _slice_edges(edges: DataFrame, end: str, other: str) -> DataFrame:
    def pack_batches(batches):
        for batch in filter(len, batches):
            packed_ids = pack_runs(*lists_to_runs(batch["others"], 1))
            yield batch.drop_columns("others").append_column("others", packed_ids)

    slices = aggregate(
        edges.filter(f"{end} IS NOT NULL").repartition(end, f"{end}_slice"),
        [f"{end}_block", end, f"{end}_slice"],
        degree="count(*)",
        routes=f"sort_array(collect_set({other}_block))",
        others=f"sort_array(collect_list(bigint({other})))",
    ).selectExpr(
        f"{end}_block AS block",
        f"bigint({end}) AS id",
        f"{end}_slice IS NULL AS is_whole",
        "degree",
        "routes",
        "others",
    )
    schema = "block int, id long, is_whole boolean, degree long, routes array<int>, others binary"
    return materialize(slices.mapInArrow(pack_batches, schema))


def _init_random_vectors(
    side: _BlockedInteractions, dimensions: int, seed: int
) -> DataFrame:
    def pack_batches(batches):
        for batch in filter(len, batches):
            vectors = _pack_vectors(_to_matrix(batch["vector"]))
            yield batch.drop_columns("vector").append_column("vector", vectors)

    random_expr = f"xxhash64(id, at, {seed}) / pow(2, 63) * sqrt(3 / {dimensions})"
    initial_vector = expr(f"transform(sequence(1, {dimensions}), at -> {random_expr})")
    ids = aggregate(
        side.slices, ["id"], routes="array_distinct(flatten(collect_list(routes)))"
    )
    return materialize(
        ids.withColumn("vector", initial_vector).mapInArrow(pack_batches, _VECTORS)
    )


def _select_vectors(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the outputs of an ALS half step into (id, routes, vector), dropping null vectors."""
    combined = union_all(table.select("id", "routes", "vector") for table in tables)
    return combined.filter("vector IS NOT NULL")


def _as_arrays(vectors: DataFrame, name: str, dimensions: int) -> DataFrame:
    def unpack_batches(batches):
        for batch in filter(len, batches):
            values = _decode_vectors(_unpack_records(batch["vector"], dimensions))
            yield pa.record_batch({name: batch["id"], "vector": pa.array(list(values))})

    schema = f"{name} bigint, vector array<double>"
    return materialize(
        vectors.select("id", "vector").mapInArrow(unpack_batches, schema)
    )


def _als_half_step(
    side: _BlockedInteractions,
    fixed: DataFrame,
    dimensions: int,
    confidence: float,
    regularization: float,
) -> list[DataFrame]:
    """Solve for one side's vectors, given the ``fixed`` vectors of the other side."""
    gram = _gram_matrix(fixed, dimensions)

    def solve(degrees: np.ndarray, sums: np.ndarray) -> np.ndarray:
        lhs = gram + confidence * sums[:, :-1]
        lhs[:, *np.diag_indices(dimensions)] += regularization * degrees[:, None]
        return np.linalg.solve(lhs, (1 + confidence) * sums[:, -1, :, None])[..., 0]

    def merge_slices(slices: pa.Table) -> pa.Table:
        sums = _to_matrix(slices["sums"]).sum(axis=0).reshape(1, -1, dimensions)
        vector = solve(slices["degree"].to_numpy().sum(keepdims=True), sums)
        routes = pa.array([np.unique(pc.list_flatten(slices["routes"]))])
        return pa.table(
            {"id": slices["id"][:1], "routes": routes, "vector": _pack_vectors(vector)}
        )

    def fit_partition(batches):
        yield from _fit_block(batches, dimensions, solve)

    fitted = materialize(
        side.slices.filter("length(others) > 0")
        .unionByName(
            _route_vectors_to_blocks(fixed, dimensions), allowMissingColumns=True
        )
        .repartitionById(side.blocks, "block")
        .mapInArrow(fit_partition, f"{_VECTORS}, degree bigint, sums array<double>")
    )
    if not side.is_sliced:
        return [fitted]
    hot_key_vectors = (
        fitted.filter("vector IS NULL")
        .groupBy("id")
        .applyInArrow(merge_slices, _VECTORS)
    )
    return [fitted, materialize(hot_key_vectors)]


def _route_vectors_to_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Replicate vectors to their destination blocks as packed (block, others, vectors) rows."""

    def pack_by_block(batches):
        for batch in filter(len, batches):
            row_indices = pc.list_parent_indices(batch["routes"]).to_numpy()
            replicas = np.column_stack(
                [batch["id"].to_numpy()[row_indices], row_indices]
            )
            (blocks,), lengths, replicas = group_sorted_runs(
                replicas, batch["routes"].flatten().to_numpy()
            )
            records = _unpack_records(batch["vector"], dimensions).take(replicas[:, 1])
            packed_vectors = to_binary_array(
                records, np.r_[0, np.cumsum(lengths)] * records.itemsize
            )
            packed_ids = pack_runs(lengths, replicas[:, :1])
            yield pa.record_batch(
                {"block": blocks, "others": packed_ids, "vectors": packed_vectors}
            )

    return vectors.mapInArrow(pack_by_block, "block int, others binary, vectors binary")


def _fit_block(
    batches: Iterable[pa.RecordBatch], dimensions: int, solve: Solver
) -> Iterator[pa.RecordBatch]:
    """Yield a block's solved vectors for unsliced ids, and partial sums for sliced ids."""
    slices = []
    ids = bytearray()
    records = bytearray()
    for batch in batches:
        slices.append(batch.drop_columns("vectors").filter(batch["vectors"].is_null()))
        if len(vector_rows := batch.filter(batch["vectors"].is_valid())):
            ids += unpack_runs(vector_rows["others"], 1)[1].data
            records += from_binary_array(vector_rows["vectors"])[0].data
    ids = np.frombuffer(ids, np.int64)
    records = np.frombuffer(records, _record_dtype(dimensions))
    sort_order = np.argsort(ids)
    ids = ids[sort_order]

    for chunk in _batch_slices(slices, dimensions):
        lengths, other_ids = unpack_runs(chunk["others"], 1)
        other_vectors = _decode_vectors(
            records.take(sort_order[np.searchsorted(ids, other_ids[:, 0])])
        )
        sums = np.empty((len(chunk), dimensions + 1, dimensions))
        for row_sums, (start, stop) in zip(
            sums, pairwise([0, *np.cumsum(lengths).tolist()])
        ):
            vectors = other_vectors[start:stop]
            row_sums[:-1], row_sums[-1] = vectors.T @ vectors, vectors.sum(axis=0)

        solved = _pack_vectors(solve(chunk["degree"].to_numpy(), sums))
        is_partial = ~chunk["is_whole"].to_numpy(zero_copy_only=False)
        offsets = np.r_[0, np.cumsum(is_partial)] * sums[0].size
        yield (
            chunk.select(["id", "routes"])
            .append_column("vector", pc.if_else(chunk["is_whole"], solved, None))
            .append_column("degree", chunk["degree"])
            .append_column(
                "sums", pa.ListArray.from_arrays(offsets, sums[is_partial].ravel())
            )
        )


def _batch_slices(
    slices: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices in bounded chunks, counting each slice's equations as ``dimensions`` vectors."""
    for batch in filter(len, slices):
        chunk_ids = (
            np.cumsum(batch["degree"].to_numpy() + dimensions) // PURCHASES_PER_LANE
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _to_matrix(column: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _record_dtype(dimensions: int) -> np.dtype:
    shape = (dimensions,)
    return np.dtype([("scale", "<i2"), ("high", "<i4", shape), ("low", "u1", shape)])


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    scales = np.frexp(np.abs(vectors).max(axis=1))[1] - _VECTOR_BITS
    quantized = np.rint(np.ldexp(vectors, -scales[:, None])).astype(np.int64)
    records = np.empty(len(vectors), _record_dtype(vectors.shape[1]))
    records["scale"] = scales
    records["high"], records["low"] = np.divmod(
        np.minimum(quantized, 2**_VECTOR_BITS - 1), 256
    )
    return to_binary_array(records, np.arange(len(records) + 1) * records.itemsize)


def _unpack_records(packed: ArrowColumn, dimensions: int) -> np.ndarray:
    return from_binary_array(packed)[0].view(_record_dtype(dimensions))


def _decode_vectors(records: np.ndarray) -> np.ndarray:
    values = records["high"] * 256.0
    values += records["low"]
    values *= np.ldexp(1.0, records["scale"])[:, None]
    return values


def _gram_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the sum of the outer products of all vectors."""

    def compute_partial_grams(batches):
        for batch in filter(len, batches):
            matrix = _decode_vectors(_unpack_records(batch["vector"], dimensions))
            cells = {
                "cell": np.arange(dimensions**2),
                "value": (matrix.T @ matrix).ravel(),
            }
            yield pa.record_batch(cells)

    partials = vectors.select("vector").mapInArrow(
        compute_partial_grams, "cell bigint, value double"
    )
    cells = sorted(aggregate(partials, ["cell"], value="sum(value)").collect())
    return np.reshape([cell.value for cell in cells], (dimensions, dimensions))
