"""Tests comparing similarity, frequent itemsets and recommendations with brute-force results.

Partitioning thresholds are also lowered so that small inputs exercise every large-input code path.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations
from math import comb

import pytest

from tests.compare import assert_same_rows
from tillmark.operators import (
    baskets,
    incremental,
    overlap,
    overlap_blocks,
    recommend,
    similarity,
)
from tillmark.operators.incremental import shared_count_deltas
from tillmark.plans.scratch import materialize

EDGE_SCHEMA = "basket bigint, item bigint"


def make_edges():
    """Build small baskets sharing a hot item and three large ones, with negative and 64-bit IDs."""
    rng = random.Random(4)
    items = [*range(-3, 36), 2**62]
    itemsets = [{7, *rng.sample(items[:25], rng.randint(1, 5))} for _ in range(50)]
    itemsets += [items, items[::2], items[10:35], [99], *[items[26:31]] * 3]
    return [
        (-basket, item) for basket, itemset in enumerate(itemsets) for item in itemset
    ]


EDGES = make_edges()


def group_baskets_by_item(edges):
    baskets_by_item = defaultdict(set)
    for basket, item in edges:
        baskets_by_item[item].add(basket)
    return baskets_by_item


def reference_pair_similarities(edges=EDGES):
    """Return (item, neighbor, shared, item_size, neighbor_size, similarity) in both directions."""
    baskets_by_item = group_baskets_by_item(edges)
    return [
        (a, b, len(baskets_a & baskets_b), len(baskets_a), len(baskets_b), cosine)
        for (a, baskets_a), (b, baskets_b) in permutations(baskets_by_item.items(), 2)
        if (
            cosine := len(baskets_a & baskets_b)
            / (len(baskets_a) * len(baskets_b)) ** 0.5
        )
    ]


def reference_top_k_neighbors(k, pair_filter=lambda item, neighbor: True, edges=EDGES):
    candidates_by_item = defaultdict(list)
    for item, neighbor, shared, _, size, cosine in reference_pair_similarities(edges):
        if pair_filter(item, neighbor):
            candidates_by_item[item].append(
                (-Fraction(shared**2, size), neighbor, cosine)
            )
    return [
        (item, neighbor, cosine, rank)
        for item, candidates in candidates_by_item.items()
        for rank, (_, neighbor, cosine) in enumerate(sorted(candidates)[:k], start=1)
    ]


@pytest.fixture(params=["whole", "split", "small_blocks", "lanes"])
def edges(request, frame, monkeypatch):
    if request.param == "small_blocks":
        monkeypatch.setattr(overlap, "BLOCK_EDGES", 60)
        monkeypatch.setattr(overlap_blocks, "_STEP_WORK", 12)
    if request.param == "lanes":
        monkeypatch.setattr(overlap, "BLOCK_EDGES", 1)
    if request.param in ("split", "lanes"):
        monkeypatch.setattr(overlap, "LANE_WORK", 100)
        monkeypatch.setattr(overlap, "TILE_WIDTH", 15)
        monkeypatch.setattr(similarity, "GIANT_WIDTH", 10)
    return frame(EDGE_SCHEMA, *EDGES)


def test_item_similarity_matches_brute_force(edges):
    expected = [pair for pair in reference_pair_similarities() if pair[0] < pair[1]]
    assert_same_rows(similarity.item_similarity(edges), expected)


def test_precomputed_sizes_give_same_neighbors(edges):
    sizes = materialize(similarity.item_sizes(edges))
    assert_same_rows(
        similarity.nearest_neighbors(edges, 3, sizes=sizes),
        reference_top_k_neighbors(3),
    )


def test_partial_counts_for_hot_items_merge_across_arrow_batches(
    session_with, monkeypatch
):
    monkeypatch.setattr(overlap, "LANE_WORK", 40)
    monkeypatch.setattr(overlap, "_PILE_BYTES", 1)
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    edges = spark.createDataFrame(EDGES, EDGE_SCHEMA)
    expected = [pair for pair in reference_pair_similarities() if pair[0] < pair[1]]
    assert_same_rows(similarity.item_similarity(edges), expected)
    assert_same_rows(
        similarity.nearest_neighbors(edges, 3), reference_top_k_neighbors(3)
    )


@pytest.mark.parametrize("block_edges", [60, 1], ids=["blocks", "lanes"])
def test_handles_items_split_across_arrow_batches(
    session_with, monkeypatch, block_edges
):
    monkeypatch.setattr(overlap, "BLOCK_EDGES", block_edges)
    monkeypatch.setattr(overlap, "LANE_WORK", 40)
    for module in (overlap, overlap_blocks):
        monkeypatch.setattr(module, "_PILE_BYTES", 1)
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    edges = spark.createDataFrame(EDGES, EDGE_SCHEMA)
    expected = [pair for pair in reference_pair_similarities() if pair[0] < pair[1]]
    assert_same_rows(similarity.item_similarity(edges), expected)
    assert_same_rows(
        similarity.nearest_neighbors(edges, 3), reference_top_k_neighbors(3)
    )


def test_block_count_bounds_block_size_and_falls_back_on_high_replication(
    frame, monkeypatch
):
    monkeypatch.setattr(overlap, "core_count", lambda spark: 12)

    def get_block_count(num_customers, width):
        num_edges = num_customers * width
        workload = overlap.Workload(
            num_edges * width, num_edges, width, num_edges, num_customers
        )
        return overlap._block_count([frame(EDGE_SCHEMA, *EDGES)], workload)

    assert get_block_count(50_000, 50) == get_block_count(1_500_000, 50) == 8
    assert get_block_count(6_000_000, 50) * overlap.BLOCK_EDGES == 6_000_000 * 50
    assert (
        get_block_count(10_000_000, 3) is None
        and get_block_count(100_000_000, 50) is None
    )


def test_single_item_baskets_produce_no_pairs(frame):
    assert (
        similarity.item_similarity(frame(EDGE_SCHEMA, (1, 5), (2, 5), (3, 6))).count()
        == 0
    )


def test_shared_counts(edges):
    expected = [pair[:3] for pair in reference_pair_similarities() if pair[0] < pair[1]]
    assert_same_rows(similarity.shared_counts(edges), expected)


def test_null_baskets_produce_no_cooccurrences(frame):
    edges = frame(EDGE_SCHEMA, (None, 5), (None, 6), (None, 7), (1, 5), (1, 6))
    assert_same_rows(similarity.item_similarity(edges), [(5, 6, 1, 2, 2, 0.5)])
    assert_same_rows(
        similarity.nearest_neighbors(edges, 3), [(5, 6, 0.5, 1), (6, 5, 0.5, 1)]
    )


def test_nearest_neighbors(edges):
    assert_same_rows(
        similarity.nearest_neighbors(edges, 3), reference_top_k_neighbors(3)
    )


def test_neighbors_are_filtered_before_ranking(edges):
    items = edges.selectExpr("item", "pmod(item, 3) AS item_family").distinct()
    sources = items.filter("item > 0")
    candidates = items.filter("item < 34")
    result = similarity.nearest_neighbors(edges, 2, sources, candidates)
    assert_same_rows(
        result,
        reference_top_k_neighbors(2, lambda a, b: a > 0 and b < 34 and a % 3 != b % 3),
    )


def test_large_baskets_avoid_full_pair_expansion(frame, monkeypatch):
    rng = random.Random(6)
    item_groups = [range(start, start + 6) for start in range(0, 1200, 6)]
    itemsets = [rng.sample(group, 5) for group in item_groups for _ in range(25)]
    itemsets += [[*rng.sample(range(1200), 100), 2000 + i % 7] for i in range(100)]
    edges = [
        (basket, item) for basket, itemset in enumerate(itemsets) for item in itemset
    ]

    pair_counts = []

    def spy_overlaps(items, neighbors, *args):
        pair_counts.append(overlap.measure_workload(items, neighbors).meetings)
        return overlap.overlaps(items, neighbors, *args)

    monkeypatch.setattr(similarity, "GIANT_WIDTH", 50)
    monkeypatch.setattr(similarity, "overlaps", spy_overlaps)
    result = similarity.nearest_neighbors(materialize(frame(EDGE_SCHEMA, *edges)), 3)
    assert_same_rows(result, reference_top_k_neighbors(3, edges=edges))
    assert sum(pair_counts) < sum(len(itemset) ** 2 for itemset in itemsets) / 3


def test_association_rules_cover_all_frequent_pairs(edges):
    num_orders = len({basket for basket, _ in EDGES})
    expected = [
        (
            a,
            b,
            shared,
            size_a,
            size_b,
            shared / size_a,
            shared / size_a / (size_b / num_orders),
        )
        for a, b, shared, size_a, size_b, _ in reference_pair_similarities()
        if shared >= 3
    ]
    assert_same_rows(baskets.mine_association_rules(edges, 3), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_strong_pairs_returns_all_pairs_meeting_threshold(edges, threshold):
    expected = [
        (a, b, shared, size_a, size_b, cosine)
        for a, b, shared, size_a, size_b, cosine in reference_pair_similarities()
        if a < b
        and min(size_a, size_b) >= 2
        and shared**2 >= threshold**2 * size_a * size_b
    ]
    assert_same_rows(similarity.strong_pairs(edges, threshold, 2), expected)


def test_deltas_equal_difference_between_full_counts(edges):
    def count_pairs(subset):
        return Counter(
            {
                (a, b): shared
                for a, b, shared, *_ in reference_pair_similarities(subset)
                if a < b
            }
        )

    deltas = count_pairs(EDGES) - count_pairs([edge for edge in EDGES if sum(edge) % 4])
    is_new = "pmod(basket + item, 4) = 0"
    result = shared_count_deltas(edges.filter(f"NOT {is_new}"), edges.filter(is_new))
    assert_same_rows(result, [(*pair, delta) for pair, delta in deltas.items()])


@pytest.mark.parametrize("bucket_size", [10, 1_000_000])
def test_deltas_are_added_to_latest_stored_count(frame, monkeypatch, bucket_size):
    monkeypatch.setattr(incremental, "PAIRS_PER_BUCKET", bucket_size)
    counts = Counter(
        {(a, b): shared for a, b, shared, *_ in reference_pair_similarities() if a < b}
    )
    stored = [
        (*pair, shared) for pair, latest in counts.items() for shared in {1, latest}
    ]
    deltas = [(a, b, 1 + b % 3) for a, b in [*list(counts)[::3], (7, 99), (98, 99)]]
    schema = "item bigint, neighbor bigint, shared bigint"
    result = incremental.increment_shared_counts(
        frame(schema, *stored), frame(schema, *deltas)
    )
    assert_same_rows(result, [(a, b, counts[a, b] + delta) for a, b, delta in deltas])


def test_frequent_itemsets_of_each_size_match_brute_force(frame):
    items_by_basket = group_baskets_by_item((item, basket) for basket, item in EDGES)
    counts = Counter(
        itemset
        for items in items_by_basket.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(items_by_basket))
        for itemset, count in counts.items()
        if count >= 4
    ]
    assert_same_rows(
        baskets.mine_frequent_itemsets(frame(EDGE_SCHEMA, *EDGES), 4, 4), expected
    )


def test_frequent_itemsets_handle_large_kit_repeated_across_orders(spark):
    kit_size, num_orders = 20, 9_000
    items_sql = (
        f"concat(array(-1 - id), IF(id % 3 = 0, sequence(1L, {kit_size}L), array()))"
    )
    edges = spark.range(num_orders).selectExpr(
        "id AS basket", f"explode({items_sql}) AS item"
    )
    itemsets = baskets.mine_frequent_itemsets(materialize(edges))
    result = itemsets.groupBy("bundle_size", "order_count").count()
    assert_same_rows(
        result, [(k, num_orders // 3, comb(kit_size, k)) for k in (2, 3, 4, 5)]
    )


@pytest.mark.parametrize("slice_size", [4, 5_000])
def test_recommends_most_similar_unpurchased_neighbors(frame, monkeypatch, slice_size):
    monkeypatch.setattr(recommend, "PURCHASES_PER_SLICE", slice_size)
    neighbor_rows = sorted(
        reference_top_k_neighbors(3), key=lambda row: (-row[2], row[1], row[0])
    )
    expected = []
    for customer, seen in group_baskets_by_item(
        (item, basket) for basket, item in EDGES
    ).items():
        candidates = {}
        for item, neighbor, score, _ in neighbor_rows:
            if item in seen and neighbor not in seen:
                candidates.setdefault(neighbor, (neighbor, score, item))
        expected += [
            (customer, rank, *row) for rank, row in zip((1, 2), candidates.values())
        ]
    purchases = frame("customer_id long, product_id long", *EDGES)
    neighbors = frame(
        "item long, neighbor long, similarity double, rank int", *neighbor_rows
    )
    assert_same_rows(
        recommend.recommend_personalized(purchases, neighbors, 2), expected
    )


def test_popular_recommendations_exclude_purchased_products(frame):
    history = {1: range(2500), 2: [0, 2], 3: range(2502), 4: [2, 2501]}
    purchases = [
        (customer, product) for customer in history for product in history[customer]
    ]
    buyer_counts = Counter(product for _, product in purchases)
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))
    expected = [
        (customer, rank, product)
        for customer, seen in history.items()
        for rank, product in enumerate(
            [item for item in ranked if item not in seen][:3], start=1
        )
    ]
    result = recommend.recommend_popular(
        frame("customer_id long, product_id long", *purchases), 3
    )
    assert_same_rows(result, expected)
