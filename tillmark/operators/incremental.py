"""Incremental operators that update stored results from a new batch without a full recompute."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, desc_nulls_last

from tillmark.operators.overlap import ascending_overlaps
from tillmark.plans.joins import count_by_key, filter_by_keys, prune_by_key_ranges
from tillmark.plans.packing import pack_runs, group_sorted_runs, unpack_runs
from tillmark.plans.parallel import core_count
from tillmark.plans.ranking import top_k
from tillmark.plans.scratch import materialize

PAIR = ["item", "neighbor"]

# Target number of pairs joined at a time, and the number of such buckets per task.
PAIRS_PER_BUCKET = 1_000_000
BUCKETS_PER_TASK = 8


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per order by ``updated_at``, then highest ``feed_id`` (nulls last)."""
    newest_first = [desc("updated_at"), desc_nulls_last("feed_id")]
    return top_k(versions, 1, newest_first, ["id"]).drop("rank")


def filter_new_versions(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed rows to upsert: new orders and newer versions of stored orders.

    Stale and duplicate rows are dropped, so a feed can be replayed in any order.
    """
    incoming = get_latest_versions(feed.select(*stored.columns))
    version = "struct(updated_at, feed_id)"
    existing = prune_by_key_ranges(stored, feed, "id").join(incoming, "id", "left_semi")
    current = existing.selectExpr("id", f"{version} AS held")
    upserts = incoming.join(current, "id", "left").filter(
        f"held IS NULL OR {version} > held"
    )
    return upserts.select(*stored.columns)


def increment_totals(
    stored: DataFrame, increments: DataFrame, key: list[str], amount: str
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, pruning ``stored`` by key range."""
    affected = prune_by_key_ranges(stored, increments, key[0]).join(
        increments, key, "left_semi"
    )
    total = F.sum(amount).cast(stored.schema[amount].dataType).alias(amount)
    return affected.unionByName(increments).groupBy(*key).agg(total)


def increment_shared_counts(stored: DataFrame, gains: DataFrame) -> DataFrame:
    """Return updated (item, neighbor, shared) totals for the distinct pairs in ``gains``.

    Counts only increase, so ``stored`` may contain stale rows for a pair alongside the latest one.
    It is much larger than ``gains``, so it is shuffled as packed runs of each item's neighbors.
    Both sides are bucketed by item; skewed items that exceed one bucket are salted across several.
    """
    pruned = prune_by_key_ranges(stored, gains, "item")
    pair_counts = materialize(count_by_key(pruned.unionByName(gains), "item", "pairs"))
    ((num_pairs,),) = pair_counts.selectExpr("coalesce(sum(pairs), 0)").collect()
    hot_keys = materialize(pair_counts.filter(f"pairs > {PAIRS_PER_BUCKET}"))
    num_tasks = max(
        core_count(stored.sparkSession),
        ceil(num_pairs / PAIRS_PER_BUCKET / BUCKETS_PER_TASK),
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        salt = (
            f"coalesce(pmod(xxhash64(neighbor), ceil(pairs / {PAIRS_PER_BUCKET})), 0)"
        )
        bucket = (
            f"int(pmod(hash(item) + {salt}, {num_tasks * BUCKETS_PER_TASK})) AS bucket"
        )
        return df.join(broadcast(hot_keys), "item", "left").selectExpr(
            bucket, *PAIR, "shared"
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tasks, "bucket").groupBy("bucket")

    def pack_batches(batches):
        for batch in filter(len, batches):
            bucket, item, *values = (column.to_numpy() for column in batch.columns)
            (bucket, item), *runs = group_sorted_runs(
                np.column_stack(values), bucket, item
            )
            yield pa.record_batch(
                {"bucket": bucket, "item": item, "run": pack_runs(*runs)}
            )

    runs = assign_buckets(pruned).mapInArrow(
        pack_batches, "bucket int, item bigint, run binary"
    )
    cogrouped = group_by_bucket(runs).cogroup(group_by_bucket(assign_buckets(gains)))
    return cogrouped.applyInArrow(
        _merge_bucket_counts, "item bigint, neighbor bigint, shared bigint"
    )


def _merge_bucket_counts(runs: pa.Table, gains: pa.Table) -> pa.Table:
    gains = gains.select([*PAIR, "shared"])
    if not len(runs) or not len(gains):
        return gains
    lengths, entries = unpack_runs(runs["run"], 2)
    stored = pa.table(
        [np.repeat(runs["item"].to_numpy(), lengths), *entries.T], [*PAIR, "before"]
    )
    versions = stored.join(gains, PAIR, join_type="right outer", use_threads=False)
    latest = versions.group_by([*PAIR, "shared"], use_threads=False).aggregate(
        [("before", "max")]
    )
    totals = pc.add(latest["shared"], latest["before_max"].fill_null(0))
    return latest.select(PAIR).append_column("shared", totals)


def shared_count_deltas(existing_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return (item, neighbor, shared): the baskets ``new_edges`` add to each ascending pair.

    A basket counts if the pair's item is new to it or, failing that, its neighbor is. Each case
    uses its own copy of the basket, so one product covers both without recounting existing pairs.
    """
    affected = materialize(
        filter_by_keys(existing_edges, new_edges, "basket")
        .selectExpr("*", "false AS is_fresh")
        .unionByName(new_edges.selectExpr("*", "true AS is_fresh"))
    )
    items = affected.selectExpr(
        "struct(basket, is_fresh AS of_fresh_items) AS basket", "item"
    )
    neighbors = affected.selectExpr(
        "*", "explode(IF(is_fresh, array(true, false), array(true))) AS of_fresh_items"
    ).selectExpr("struct(basket, of_fresh_items) AS basket", "item AS neighbor")
    return ascending_overlaps(items, neighbors)
