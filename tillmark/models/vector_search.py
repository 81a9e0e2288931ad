"""Exact top-k maximum inner product search, without scoring every buyer against every item.

An inner product is at most the product of the two norms (Teflioudi, Gemulla and Mykytiuk, 2015).
Items are therefore searched by descending norm, in block batches of growing size, and a buyer is
pruned as soon as no remaining item has a large enough norm to enter their top k. Norms learned
from purchases correlate with popularity, so most buyers are pruned after the first few batches.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc

from tillmark.plans.grouping import aggregate
from tillmark.plans.parallel import core_count, union_all
from tillmark.plans.ranking import top_k
from tillmark.plans.scratch import materialize

# A task scores a shard of buyers against a span of item blocks, in steps that fit a CPU cache. Each
# vector is replicated once per span or shard of the other side, so both are large.
BUYERS_PER_SHARD = 100_000
MIN_BUYERS_PER_SHARD = 1_000
BUYERS_PER_STEP = 128
ITEMS_PER_BLOCK = 4_096
BLOCKS_PER_SPAN = 32

WAVE_GROWTH = 4

_LENGTH = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
_FOUND = pa.schema({"buyer": pa.int64(), "item": pa.int64(), "score": pa.float64()})


def find_top_k_items(
    buyers: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return each buyer's top ``k`` items as (buyer, item, score, rank), omitting ``excluded``.

    ``buyers`` is (buyer, vector), ``items`` is (item, vector) and ``excluded`` is (buyer, item).
    All three are read several times, so pass stored or materialized DataFrames.
    """
    num_blocks = items.count() // ITEMS_PER_BLOCK + 1
    blocks = materialize(
        items.selectExpr("*", f"{_LENGTH} AS length")
        .repartitionByRange(num_blocks, desc("length"), "item")
        .selectExpr("*", "spark_partition_id() AS block")
    )

    final_results, partial_results = [], []
    block_range = range(1)
    while True:
        candidates = union_all(
            [
                _score_block_batch(buyers, blocks, block_range, excluded, k),
                *partial_results,
            ]
        )
        top_items = top_k(candidates, k, [desc("score"), "item"], ["buyer"])
        block_range = range(
            block_range.stop, min(block_range.stop * WAVE_GROWTH, num_blocks)
        )
        if not block_range:
            return union_all([top_items, *final_results])

        top_items = materialize(top_items)
        remaining = blocks.filter(f"block >= {block_range.start}")
        (max_norm,) = remaining.selectExpr("coalesce(max(length), 0)").first()
        buyers = materialize(
            buyers.join(top_items.filter(f"rank = {k}"), "buyer", "left")
            .filter(f"score IS NULL OR {_LENGTH} * {max_norm!r}D > score")
            .select("buyer", "vector")
        )
        if buyers.isEmpty():
            return union_all([top_items, *final_results])
        excluded = materialize(excluded.join(buyers, "buyer", "left_semi"))
        final_results.append(top_items.join(buyers, "buyer", "left_anti"))
        partial_results = [top_items.join(buyers, "buyer", "left_semi").drop("rank")]


def _score_block_batch(
    buyers: DataFrame,
    blocks: DataFrame,
    block_range: range,
    excluded: DataFrame,
    k: int,
) -> DataFrame:
    """Return each buyer's top ``k`` items from every span in ``block_range``."""
    num_buyers = buyers.count()
    num_spans = ceil(len(block_range) / BLOCKS_PER_SPAN)
    min_shards = min(
        ceil(core_count(buyers.sparkSession) / num_spans),
        num_buyers // MIN_BUYERS_PER_SHARD,
    )
    num_shards = max(min_shards, num_buyers // BUYERS_PER_SHARD + 1)
    items = blocks.filter(
        f"block >= {block_range.start} AND block < {block_range.stop}"
    ).selectExpr(
        "item",
        "vector",
        f"int((block - {block_range.start}) DIV {BLOCKS_PER_SPAN}) AS span",
    )
    exclusions = aggregate(
        excluded.join(items, "item"), ["buyer", "span"], barred="collect_list(item)"
    )
    replicated_buyers = (
        buyers.selectExpr("*", f"explode(sequence(0, {num_spans - 1})) AS span")
        .join(exclusions, ["buyer", "span"], "left")
        .selectExpr("*", f"pmod(hash(buyer), {num_shards}) AS shard")
    )
    replicated_items = items.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )

    def group_by_cell(df: DataFrame) -> GroupedData:
        cells = df.selectExpr("*", f"span * {num_shards} + shard AS cell")
        return cells.repartitionById(num_spans * num_shards, "cell").groupBy("cell")

    def score_cell(buyer_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return _score_span(buyer_rows, item_rows, k)

    schema = "buyer bigint, item bigint, score double"
    return (
        group_by_cell(replicated_buyers)
        .cogroup(group_by_cell(replicated_items))
        .applyInArrow(score_cell, schema)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _score_span(buyers: pa.Table, items: pa.Table, k: int) -> pa.Table:
    results = [_FOUND.empty_table()]
    if not len(items):
        return results[0]
    items = items.sort_by("item")
    item_ids = items["item"].to_numpy()
    item_vectors = _to_matrix(items)
    for batch in filter(len, buyers.to_batches(BUYERS_PER_STEP)):
        excluded_rows = pc.list_parent_indices(batch["barred"]).to_numpy()
        excluded_columns = np.searchsorted(
            item_ids, batch["barred"].flatten().to_numpy()
        )

        buyer_vectors, rows = _to_matrix(batch), np.arange(len(batch))
        candidate_ids, candidate_scores = [], []
        for start in range(0, len(items), ITEMS_PER_BLOCK):
            scores = buyer_vectors @ item_vectors[start : start + ITEMS_PER_BLOCK].T
            in_block = (excluded_columns >= start) & (
                excluded_columns < start + ITEMS_PER_BLOCK
            )
            scores[excluded_rows[in_block], excluded_columns[in_block] - start] = (
                -np.inf
            )
            for _ in range(k):
                columns = scores.argmax(axis=1)
                candidate_ids.append(item_ids[start + columns])
                candidate_scores.append(scores[rows, columns])
                scores[rows, columns] = -np.inf

        # Ties were selected in ascending id order, which the stable sort preserves.
        top_indices = np.argsort(-np.array(candidate_scores), axis=0, kind="stable")[:k]
        top_ids, top_scores = (
            np.array(x)[top_indices, rows].ravel()
            for x in (candidate_ids, candidate_scores)
        )
        top_items = pa.table(
            [np.tile(batch["buyer"].to_numpy(), k), top_ids, top_scores], schema=_FOUND
        )
        results.append(top_items.filter(top_scores > -np.inf))
    return pa.concat_tables(results).combine_chunks()
