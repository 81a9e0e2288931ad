"""Tests for the ML models: holdout accuracy, data leakage and edge-case datasets."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.shops import make_edge_case_tables, write_shop
from tillmark.jobs import demand, loyalty, recommendations
from tillmark.jobs.demand_sql import FORECAST_ERROR_BANDS
from tillmark.jobs.loyalty_sql import CATEGORY_MIX, CUSTOMER_RECENCY
from tillmark.jobs.recommendations_sql import (
    KNOWN_AND_NEW_PURCHASES,
    PRODUCT_SIMILARITY_MATRIX,
)
from tillmark.models import cold_start, factors, vector_search
from tillmark.models.segments import segment_customers
from tillmark.operators.customers import gap_offers
from tillmark.operators.recommend import as_edges, interactions
from tillmark.operators.similarity import nearest_neighbors
from tillmark.plans.scratch import materialize
from tillmark.sources.shop import Shop


@pytest.fixture(params=["large", "sample", "odd", "young", "empty"])
def data(request):
    """Return a data directory and whether its data has patterns a model can learn."""
    return request.getfixturevalue(f"{request.param}_dir"), request.param in (
        "large",
        "sample",
    )


def group_by_first_column(rows):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    return groups


def test_demand_model_outperforms_moving_average(spark, data):
    data_dir, has_patterns = data
    result = demand.learned_demand_forecast(spark, data_dir).collect()
    expected = fetch_sql_rows(FORECAST_ERROR_BANDS, data_dir)
    assert_same_rows([row[:4] for row in result], [row[:4] for row in expected])
    assert all(0 <= row.forecast < np.inf for row in result)
    if has_patterns:
        actual, baseline, forecast = np.log1p(
            np.maximum([row[2:] for row in result], 0)
        ).T
        assert np.linalg.norm(forecast - actual) <= 0.95 * np.linalg.norm(
            baseline - actual
        )


def test_propensity_ranks_customers_and_is_calibrated(spark, data):
    data_dir, has_patterns = data
    result = loyalty.repeat_purchase_propensity(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in result], fetch_sql_rows(CUSTOMER_RECENCY, data_dir)
    )
    assert all(0 <= row.probability <= 1 for row in result)
    if has_patterns:
        labels = np.array([row.ordered_again for row in result])
        probabilities = np.array([row.probability for row in result])
        roc_auc = (probabilities[labels][:, None] > probabilities[~labels]).mean()
        assert roc_auc >= 0.75
        assert abs(probabilities.mean() - labels.mean()) <= 0.1


def test_holdout_months_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    for i in range(1, 40):
        order = dict(id=9000 + i, customer_id=i, placed_at=datetime(2026, 3, 9))
        tables["shop_orders"].append(order)
        tables["order_items"].append(
            dict(
                id=order["id"], order_id=order["id"], product_variant_id=i, quantity=500
            )
        )
    spike_dir = write_shop(tmp_path, **tables)
    for job in (demand.learned_demand_forecast, loyalty.repeat_purchase_propensity):
        baseline_rows, spike_rows = (
            job(spark, data_dir).drop("actual", "ordered_again").collect()
            for data_dir in (odd_dir, spike_dir)
        )
        assert_same_rows(spike_rows, baseline_rows)


def test_segments_are_compact_with_correct_centroid_distances(spark, data):
    data_dir, has_patterns = data
    result = sorted(loyalty.customer_segments(spark, data_dir).collect())
    mixes = defaultdict(Counter)
    for customer, category, units in fetch_sql_rows(CATEGORY_MIX, data_dir):
        mixes[customer][category] = units
    buyers = sorted(
        (customer, mix.total()) for customer, mix in mixes.items() if mix.total() > 0
    )
    assert [(row.customer_id, row.units) for row in result] == buyers
    if not result:
        return

    categories = set().union(*mixes.values())
    vectors = np.array(
        [[mixes[buyer][c] / units for c in categories] for buyer, units in buyers]
    )
    labels = np.array([row.segment for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), labels]
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    if has_patterns:
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (assigned_distances**2).sum() <= 0.88 * (
            (vectors - vectors.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("distinct_mixes", [1, 3])
def test_identical_category_mixes_share_a_segment(frame, distinct_mixes):
    rows = [
        (customer, customer % distinct_mixes, customer + 1) for customer in range(12)
    ]
    result = segment_customers(
        frame("customer_id long, category_id long, units long", *rows)
    )
    assert_same_rows(
        result.select("segment", "distance").distinct(),
        [(n, 0.0) for n in range(distinct_mixes)],
    )


def assert_recommendation_quality(result, data_dir, has_patterns):
    known = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_known in fetch_sql_rows(
        KNOWN_AND_NEW_PURCHASES, data_dir
    ):
        (known if is_known else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in known.values() for product in products
    )
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))

    rows_by_customer = group_by_first_column(result.collect())
    hits = 0
    baseline_hits = 0
    assert rows_by_customer.keys() <= known.keys()
    for customer, seen in known.items():
        rows = rows_by_customer[customer]
        offered = {row.product_id for row in rows}
        best_sellers = [
            product for product in ranked[: len(seen) + 5] if product not in seen
        ][:5]
        assert [row.rank for row in rows] == list(range(1, len(best_sellers) + 1))
        assert (
            len(offered) == len(rows)
            and offered <= buyer_counts.keys()
            and not offered & seen
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += not holdout[customer].isdisjoint(offered)
        baseline_hits += not holdout[customer].isdisjoint(best_sellers)
    if has_patterns:
        assert hits >= 0.8 * baseline_hits > 0


def test_als_recommendations_predict_holdout_purchases(spark, data):
    assert_recommendation_quality(
        recommendations.latent_factor_recommendations(spark, data[0]), *data
    )


def test_splitting_hot_keys_preserves_als_scores(spark, sample_dir, monkeypatch):
    purchases = materialize(
        interactions(Shop(spark, sample_dir).product_lines("customer_id"))
    )
    expected = (
        factors.recommend_with_als(purchases, iterations=2).drop("product_id").collect()
    )
    monkeypatch.setattr(factors, "PURCHASES_PER_SLICE", 20)
    monkeypatch.setattr(factors, "PURCHASES_PER_LANE", 500)
    assert_same_rows(
        factors.recommend_with_als(purchases, iterations=2).drop("product_id"), expected
    )


def test_blocked_als_matches_dense_reference(frame, monkeypatch):
    monkeypatch.setattr(factors, "PURCHASES_PER_SLICE", 12)
    monkeypatch.setattr(factors, "VECTORS_PER_BLOCK", 25)
    purchased = np.random.default_rng(5).random((40, 30)) < 0.25
    purchased[:, 0], purchased[0] = True, True
    purchases = frame(
        "customer_id long, product_id long", *np.argwhere(purchased).tolist()
    )
    init_sql = "transform(sequence(1, 4), at -> xxhash64(id, at, 7) / pow(2, 63) * sqrt(3 / 4))"
    buyer_factors = np.array(
        purchases.sparkSession.range(40).selectExpr(init_sql).collect()
    )[:, 0]

    def update_factors(matrix, fixed):
        def solve(observed):
            lhs = (
                fixed.T @ fixed
                + 2 * observed.T @ observed
                + 0.5 * len(observed) * np.eye(4)
            )
            return np.linalg.solve(lhs, 3 * observed.sum(axis=0))

        return np.array([solve(fixed[row]) for row in matrix])

    for _ in range(2):
        item_factors = update_factors(purchased.T, buyer_factors)
        buyer_factors = update_factors(purchased, item_factors)
    expected = [
        (buyer, rank, int(item), float(row[item]))
        for buyer, row in enumerate(
            np.where(purchased, -np.inf, buyer_factors @ item_factors.T)
        )
        for rank, item in enumerate(np.argsort(-row)[:3], start=1)
        if row[item] > -np.inf
    ]
    assert_same_rows(
        factors.recommend_with_als(purchases, 3, dimensions=4, iterations=2), expected
    )


def test_top_k_breaks_ties_by_lowest_id_across_blocks_and_spans(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCKS_PER_SPAN", 2)
    # Vector norms grow with the item ID, and every thousandth item ties for the top score.
    items = spark.range(15_000).selectExpr(
        "id AS item", "array(double(id % 1000 = 0), double(id)) AS vector"
    )
    buyers = frame("buyer long, vector array<double>", (1, [1.0, 0.0]), (2, [1.0, 0.0]))
    excluded = frame("buyer long, item long", (2, 0), (2, 5000), (2, 9000))
    result = vector_search.find_top_k_items(buyers, items, excluded, 10)
    top_items_by_buyer = {1: range(10), 2: [1, 2, 3, 4, 6, 7, 8, 10, 11, 12]}
    expected = [
        (buyer, 1000 * item, 1.0, rank)
        for buyer, top_items in top_items_by_buyer.items()
        for rank, item in enumerate(top_items, start=1)
    ]
    assert_same_rows(result, expected)


def test_earliest_demand_affects_forecast(spark, tmp_path):
    def run_forecast(quantity):
        tables = make_edge_case_tables()
        tables["shop_orders"].append(dict(id=9000, placed_at=datetime(2020, 2, 3)))
        for variant in range(1, 40):
            line = dict(order_id=9000, product_variant_id=variant, quantity=quantity)
            tables["order_items"].append(line)
        data_dir = write_shop(tmp_path / str(quantity), **tables)
        result = demand.learned_demand_forecast(spark, data_dir)
        return [row.forecast for row in sorted(result.collect())]

    assert run_forecast(1) != pytest.approx(run_forecast(1000))


def test_segments_and_offers_handle_high_cardinality_categories(spark):
    ids = spark.range(10_001)
    mix = ids.selectExpr("id DIV 11 AS customer_id", "id AS category_id", "1L AS units")
    assert segment_customers(mix).count() == 910
    catalog = ids.selectExpr(
        "id", "'x' AS name", "id AS category_id", "true AS is_active"
    )
    offers = gap_offers(mix.withColumn("product_id", mix.category_id), catalog, catalog)
    assert offers.filter("customer_id = 3").count() == 10_001 - 11


def test_multi_pass_vector_search_matches_brute_force(frame, monkeypatch):
    monkeypatch.setattr(vector_search, "ITEMS_PER_BLOCK", 8)
    rng = np.random.default_rng(3)
    buyers = rng.normal(size=(40, 3))
    items = rng.normal(size=(70, 3)) * rng.lognormal(size=(70, 1))
    excluded = rng.random((40, 70)) < 0.2
    excluded[0], excluded[1, 2:] = True, True
    scores = np.where(excluded, -np.inf, buyers @ items.T)
    expected = [
        (buyer, int(item), float(row[item]), rank)
        for buyer, row in enumerate(scores)
        for rank, item in enumerate(np.argsort(-row)[:3], start=1)
        if row[item] > -np.inf
    ]
    result = vector_search.find_top_k_items(
        frame("buyer long, vector array<double>", *enumerate(buyers.tolist())),
        frame("item long, vector array<double>", *enumerate(items.tolist())),
        frame("buyer long, item long", *np.argwhere(excluded).tolist()),
        3,
    )
    assert_same_rows(result, expected)


def test_every_unsold_product_gets_sold_neighbors(spark, odd_dir):
    sold_ids = {
        product for _, product, _ in fetch_sql_rows(KNOWN_AND_NEW_PURCHASES, odd_dir)
    }
    catalog_ids = {
        product for (product,) in fetch_sql_rows("SELECT id FROM products", odd_dir)
    }
    groups = group_by_first_column(
        recommendations.cold_start_neighbors(spark, odd_dir).collect()
    )
    assert groups and groups.keys() == catalog_ids - sold_ids
    for rows in groups.values():
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert len({row.neighbor for row in rows} & sold_ids) == 5


def test_pruning_to_top_k_rules_per_trait_preserves_neighbors(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    edges = as_edges(materialize(interactions(shop.product_lines("customer_id"))))
    neighbors = materialize(nearest_neighbors(edges, 5))
    traits = materialize(cold_start.product_traits(shop.products, shop.variants))
    rules, pruned = (
        materialize(cold_start.learn_rules(traits, neighbors, k)) for k in (None, 3)
    )

    assert pruned.count() < rules.count()
    assert max(Counter(rule.trait for rule in pruned.collect()).values()) == 3
    expected = cold_start.apply_rules(traits, rules, 3).collect()
    assert_same_rows(cold_start.apply_rules(traits, pruned, 3), expected)


def test_cold_start_rules_outperform_best_sellers_on_holdout_products(
    spark, sample_dir
):
    shop = Shop(spark, sample_dir)
    is_holdout = "pmod(hash(product_id), 5) = 0"
    train = materialize(
        interactions(shop.product_lines("customer_id")).filter(f"NOT {is_holdout}")
    )
    traits = cold_start.product_traits(shop.products, shop.variants)
    rules = cold_start.learn_rules(traits, nearest_neighbors(as_edges(train), 5))
    result = cold_start.apply_rules(traits.filter(is_holdout), rules, 5).collect()

    truth = {
        frozenset(row[:2]): row[-1]
        for row in fetch_sql_rows(PRODUCT_SIMILARITY_MATRIX, sample_dir)
    }
    best_sellers = Counter(row.product_id for row in train.collect()).most_common(5)

    def sum_true_similarity(get_neighbor):
        return sum(
            truth.get(frozenset([row.product_id, get_neighbor(row)]), 0)
            for row in result
        )

    model_score = sum_true_similarity(lambda row: row.neighbor)
    assert model_score > 1.1 * sum_true_similarity(
        lambda row: best_sellers[row.rank - 1][0]
    )
