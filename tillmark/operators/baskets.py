"""Market basket analysis: products bought together in the same order.

``baskets`` has distinct (basket, item) rows, each an order and one of its products. It is read
several times, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillmark.operators.similarity import frequent_pairs
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key, filter_by_keys
from tillmark.plans.parallel import ensure_parallelism, union_all
from tillmark.plans.scratch import materialize


def order_baskets(order_lines: DataFrame) -> DataFrame:
    """Return the distinct products of each order."""
    return order_lines.selectExpr("order_id AS basket", "product_id AS item").distinct()


def _with_basket_count(df: DataFrame, baskets: DataFrame) -> DataFrame:
    return df.withColumn(
        "all_orders", baskets.selectExpr("count(DISTINCT basket)").scalar()
    )


def mine_association_rules(baskets: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute confidence and lift of ``item`` -> ``companion`` rules, in both directions."""
    item_cols = "item, item_size"
    neighbor_cols = "neighbor, neighbor_size"
    directed_pairs = frequent_pairs(baskets, min_orders).selectExpr(
        "shared AS pair_orders",
        f"stack(2, {item_cols}, {neighbor_cols}, {neighbor_cols}, {item_cols})"
        " AS (item, item_orders, companion, companion_orders)",
    )
    return _with_basket_count(directed_pairs, baskets).selectExpr(
        "item",
        "companion",
        "pair_orders",
        "item_orders",
        "companion_orders",
        "pair_orders / item_orders AS confidence",
        "double(pair_orders) * all_orders / (double(item_orders) * companion_orders) AS lift",
    )


def mine_frequent_itemsets(
    baskets: DataFrame, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` products found in at least ``min_orders`` baskets.

    An itemset starts from its rarest product and is extended only by products that form a frequent
    pair with that one, so the subsets of a large basket are never enumerated. Spark's FPGrowth has
    no maximum itemset size: ten identical orders of 40 products would yield 2 ** 40 itemsets.
    """
    pairs = materialize(frequent_pairs(baskets, min_orders))
    basket_pairs = _match_pairs_in_baskets(baskets, pairs.select("item", "neighbor"))
    prefixes = aggregate(
        basket_pairs, ["basket", "item"], rest="sort_array(collect_list(neighbor))"
    )

    levels = [
        pairs.selectExpr("array(item, neighbor) AS bundle", "shared AS order_count")
    ]
    itemsets = _extend_itemsets(
        prefixes.selectExpr("array(item) AS bundle", "rest", "1L AS orders")
    )
    for _ in range(3, max_size + 1):
        candidates = _extend_itemsets(itemsets)
        support_counts = aggregate(candidates, ["bundle"], order_count="sum(orders)")
        levels.append(support_counts.filter(f"order_count >= {min_orders}"))
        itemsets = filter_by_keys(candidates, levels[-1], "bundle")

    return _with_basket_count(union_all(levels), baskets).selectExpr(
        "array_join(CAST(sort_array(bundle) AS ARRAY<STRING>), ',') AS bundle",
        "size(bundle) AS bundle_size",
        "order_count",
        "order_count / all_orders AS support",
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend (bundle, rest, orders) by each product in ``rest``, keeping later ones as ``rest``.

    Rows with the same ``bundle`` and ``rest`` are aggregated first, so a frequently ordered
    combination is exploded only once.
    """
    merged = aggregate(
        itemsets.filter("size(rest) > 0"), ["bundle", "rest"], orders="sum(orders)"
    )
    return (
        ensure_parallelism(materialize(merged))
        .selectExpr("*", "posexplode(rest) AS (at, added)")
        .selectExpr(
            "array_append(bundle, added) AS bundle",
            "slice(rest, at + 2, size(rest)) AS rest",
            "orders",
        )
    )


def _match_pairs_in_baskets(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (basket, item, neighbor) for each pair contained in a basket of three or more items.

    To limit fan-out, each row joins the smaller of its basket and its item's pairs, then
    semi-joins the other.
    """
    fanouts = count_by_key(pairs, "item", "fan")
    basket_sizes = count_by_key(baskets, "basket", "width")
    basket_items = baskets.join(fanouts, "item").join(
        basket_sizes.filter("width > 2"), "basket"
    )
    neighbors = baskets.withColumnRenamed("item", "neighbor")
    matched_by_basket = (
        basket_items.filter("width < fan")
        .join(neighbors, "basket")
        .join(pairs, ["item", "neighbor"], "left_semi")
    )
    matched_by_item = (
        basket_items.filter("width >= fan")
        .join(pairs, "item")
        .join(neighbors, ["basket", "neighbor"], "left_semi")
    )
    return matched_by_basket.unionByName(matched_by_item).select(
        "basket", "item", "neighbor"
    )
