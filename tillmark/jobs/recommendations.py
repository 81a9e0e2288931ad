"""Product similarity and recommendation jobs. Purchases count regardless of status or quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import midnight
from tillmark.jobs import CAMPAIGN_PRODUCT
from tillmark.models import cold_start
from tillmark.models.factors import recommend_with_als
from tillmark.operators import baskets, graphs, recommend, similarity
from tillmark.operators.calendars import HOLDOUT, Holdout
from tillmark.operators.lines import stock_on_hand
from tillmark.operators.recommend import NEIGHBOR_COUNT, PURCHASE_KEY, as_edges
from tillmark.plans.grouping import aggregate
from tillmark.plans.scratch import materialize, materialize_sorted, output_folder
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import Transaction, Warehouse, overwrite_table

_BUYER_NAMES = {
    "shared": "shared_buyers",
    "item_size": "item_buyers",
    "neighbor_size": "neighbor_buyers",
}


def _purchases(shop: Shop) -> DataFrame:
    purchases = recommend.interactions(shop.product_lines("customer_id"))
    return materialize_sorted(purchases, *PURCHASE_KEY)


def _aggregate_purchases(shop: Shop, **agg_exprs: str) -> DataFrame:
    lines = shop.product_lines("customer_id", "placed_at")
    return materialize_sorted(
        aggregate(lines, PURCHASE_KEY, **agg_exprs), *PURCHASE_KEY
    )


def _split_train_test_purchases(
    shop: Shop, holdout: Holdout
) -> tuple[DataFrame, DataFrame]:
    """Split purchases into train (first made before the holdout period) and test (the rest)."""
    purchases = _aggregate_purchases(
        shop, is_known=f"min(placed_at) < {midnight(holdout.first)}"
    )
    return purchases.filter("is_known").drop("is_known"), purchases.filter(
        "NOT is_known"
    ).drop("is_known")


def _load_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(baskets.order_baskets(Shop(spark, data_dir).product_lines()))


def write_recommendations(rows: DataFrame, txn: Transaction, table: str) -> DataFrame:
    """Overwrite a table with the output of ``recommend``, enforcing NOT NULL on every column."""
    return txn.replace_checked(table, rows, not_null=rows.columns)


def purchase_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``interactions`` with the customer-product matrix used for recommendations."""
    purchases = recommend.interactions(
        Shop(spark, data_dir).product_lines("customer_id")
    )
    return overwrite_table(
        purchases, output_folder(spark, out_dir, "interactions"), "interactions"
    )


def interaction_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, density and skew of the customer-product interaction matrix."""
    lines = Shop(spark, data_dir).product_lines("customer_id")
    return recommend.interaction_matrix_stats(recommend.interactions(lines))


def product_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for every product pair with at least one shared buyer."""
    edges = as_edges(_purchases(Shop(spark, data_dir)))
    return similarity.item_similarity(edges).withColumnsRenamed(_BUYER_NAMES)


def approx_similar_product_pairs(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5, min_buyers: int = 3
) -> DataFrame:
    """Find highly similar product pairs without scoring all pairs, with no false negatives."""
    edges = as_edges(_purchases(Shop(spark, data_dir)))
    pairs = similarity.strong_pairs(edges, min_similarity, min_buyers)
    return pairs.drop("item_size", "neighbor_size").withColumnsRenamed(_BUYER_NAMES)


def similar_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: str = CAMPAIGN_PRODUCT,
    k: int = NEIGHBOR_COUNT,
) -> DataFrame:
    """Overwrite ``recommendations`` with the nearest neighbors of ``product`` by buyer overlap."""
    shop = Shop(spark, data_dir)
    table = "recommendations"
    recommend.require_product(shop.products, product)
    recommendations = recommend.recommend(_purchases(shop), shop.products, product, k)
    with Warehouse(spark, output_folder(spark, out_dir, table)).transaction() as txn:
        return write_recommendations(recommendations, txn, table)


def catalog_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = NEIGHBOR_COUNT,
) -> DataFrame:
    """Overwrite ``catalog_recommendations`` with the nearest neighbors of every sold product."""
    shop = Shop(spark, data_dir)
    table = "catalog_recommendations"
    recommendations = recommend.recommend(_purchases(shop), shop.products, k=k)
    with Warehouse(spark, output_folder(spark, out_dir, table)).transaction() as txn:
        return write_recommendations(recommendations, txn, table)


def customer_recommendations(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Recommend unpurchased products per customer, each with the purchase that explains it."""
    purchases = _purchases(Shop(spark, data_dir))
    neighbors = materialize(similarity.nearest_neighbors(as_edges(purchases), k))
    return recommend.recommend_personalized(purchases, neighbors, k)


def cross_sell_audience(
    spark: SparkSession,
    data_dir: str,
    product: str = CAMPAIGN_PRODUCT,
    k: int = NEIGHBOR_COUNT,
) -> DataFrame:
    """Return active buyers of ``product``, each with the most similar unpurchased product."""
    shop = Shop(spark, data_dir)
    purchases = _aggregate_purchases(shop, last_bought_at="max(placed_at)")
    target = recommend.find_product(shop.products, product)
    offers = recommend.cross_sell_offers(purchases, target, k)
    active_customers = shop.customers.filter("is_active").selectExpr(
        "id AS customer_id"
    )
    return offers.join(active_customers, "customer_id", "left_semi")


def in_stock_cross_category_recommendations(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Find each product's nearest neighbors among active, in-stock products in other categories."""
    shop = Shop(spark, data_dir)
    catalog = shop.products.selectExpr(
        "id AS item", "category_id AS item_family", "is_active"
    )
    stock = stock_on_hand(shop.table("stock_levels"), shop.variants).toDF(
        "item", "on_hand"
    )
    candidates = materialize(
        catalog.join(stock, "item").filter("is_active AND on_hand > 0")
    )
    pair_sides = (
        products.select("item", "item_family") for products in (catalog, candidates)
    )
    neighbors = similarity.nearest_neighbors(as_edges(_purchases(shop)), k, *pair_sides)
    return neighbors.join(
        candidates.withColumnRenamed("item", "neighbor"), "neighbor"
    ).selectExpr(
        "item",
        "rank",
        "neighbor",
        "item_family AS neighbor_category_id",
        "on_hand",
        "similarity",
    )


def recommendation_holdout(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOR_COUNT,
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Evaluate cosine recommendations against a popularity baseline on holdout purchases."""
    train_df, test_df = _split_train_test_purchases(Shop(spark, data_dir), holdout)
    neighbors = materialize(similarity.nearest_neighbors(as_edges(train_df), k))
    recommendations_by_method = {
        "cosine": recommend.recommend_personalized(train_df, neighbors, k),
        "popular": recommend.recommend_popular(train_df, k),
    }
    return recommend.holdout_scores(recommendations_by_method, train_df, test_df)


def basket_pair_rules(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Mine pairwise association rules from order baskets to suggest complementary products."""
    return baskets.mine_association_rules(
        _load_order_baskets(spark, data_dir), min_orders
    )


def frequent_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Mine frequent itemsets from order baskets as candidates for product bundles."""
    return baskets.mine_frequent_itemsets(
        _load_order_baskets(spark, data_dir), min_orders, max_size
    )


def product_affinity_groups(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Group products connected by mutual recommendations, directly or transitively."""
    edges = as_edges(_purchases(Shop(spark, data_dir)))
    buyer_counts = materialize(similarity.item_sizes(edges))
    neighbors = similarity.nearest_neighbors(edges, k, sizes=buyer_counts)
    return graphs.affinity_groups(
        buyer_counts.selectExpr("item AS product_id"), neighbors
    )


def random_walk_recommendations(
    spark: SparkSession, data_dir: str, product: str = CAMPAIGN_PRODUCT, steps: int = 10
) -> DataFrame:
    """Score multi-hop similarity to ``product`` with a random walk through shared buyers."""
    shop = Shop(spark, data_dir)
    target = recommend.find_product(shop.products, product)
    return graphs.random_walk(_purchases(shop), target, steps)


def latent_factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOR_COUNT,
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Recommend new products to each customer using ALS trained on pre-holdout purchases."""
    train_df, _ = _split_train_test_purchases(Shop(spark, data_dir), holdout)
    return recommend_with_als(train_df, k)


def cold_start_neighbors(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Recommend sold products for each product with no buyers, based on catalog features."""
    shop = Shop(spark, data_dir)
    edges = as_edges(_purchases(shop))
    buyer_counts = materialize(similarity.item_sizes(edges))
    features = materialize(cold_start.product_traits(shop.products, shop.variants))
    rules = cold_start.learn_rules(
        features, similarity.nearest_neighbors(edges, k, sizes=buyer_counts), k
    )
    sold_products = buyer_counts.selectExpr("item AS product_id")
    return cold_start.apply_rules(
        features.join(sold_products, "product_id", "left_anti"), rules, k
    )
