"""Product recommendations based on purchase history.

``purchases`` is the binary customer-product matrix, stored as distinct (customer_id, product_id)
rows. It is read several times, so pass a stored or materialized DataFrame. ``neighbors`` has the
columns (item, neighbor, similarity, rank).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, inline, lit, struct

from tillmark.functions.numbers import ratio
from tillmark.operators.lines import filter_products, resolve_product
from tillmark.operators.similarity import (
    item_sizes,
    nearest_neighbors,
    rank_neighbors,
    similarity_to,
)
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key, splittable
from tillmark.plans.literal import collect_bounded, create_local_df
from tillmark.plans.parallel import ensure_parallelism, repartition_by_keys, union_all
from tillmark.plans.ranking import with_row_number, top_k
from tillmark.plans.scratch import materialize

NEIGHBOR_COUNT = 5
UNKNOWN_NAME = "?"

PURCHASE_KEY = ["customer_id", "product_id"]

# Each customer's best-seller positions are generated in chunks to spread them across tasks.
PLACES_PER_RUN = 1_000

# To limit skew, candidates of customers with more purchases than this are first ranked per slice.
PURCHASES_PER_SLICE = 5_000


def interactions(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null customer-product pairs in order lines, ignoring quantities."""
    return lines.select(*PURCHASE_KEY).dropna().distinct()


def as_edges(purchases: DataFrame) -> DataFrame:
    """Convert purchases to edges for the similarity operators, with one basket per customer."""
    return purchases.selectExpr("customer_id AS basket", "product_id AS item")


def interaction_matrix_stats(purchases: DataFrame) -> DataFrame:
    """Return one row with the size, density and skew of the matrix, computed in a single pass."""
    endpoints = purchases.selectExpr(
        "posexplode(array(customer_id, product_id)) AS (side, id)"
    )
    degrees = aggregate(
        endpoints,
        ["side", "id"],
        items="IF(side = 0, count(*), NULL)",
        users="IF(side = 1, count(*), NULL)",
    )
    return aggregate(
        degrees,
        [],
        user_count="count(items)",
        item_count="count(users)",
        interaction_count="coalesce(sum(items), 0)",
        density=ratio("sum(items)", "double(count(items)) * count(users)"),
        max_items_per_user="max(items)",
        max_users_per_item="max(users)",
    )


def attach_names(neighbors: DataFrame, products: DataFrame) -> DataFrame:
    """Add the item and neighbor names, using ``?`` for ids missing from ``products``."""
    for side in ("item", "neighbor"):
        names = products.selectExpr(f"id AS {side}", f"name AS {side}_name")
        neighbors = neighbors.join(names, side, "left").fillna(
            UNKNOWN_NAME, f"{side}_name"
        )
    return neighbors.select(
        "item", "item_name", "neighbor", "neighbor_name", "similarity", "rank"
    )


def find_product(products: DataFrame, name: str) -> int | None:
    """Return the lowest product id whose name matches exactly, or ``None`` if there is none."""
    match = resolve_product(products, name).first()
    return None if match is None else match.product_id


def require_product(products: DataFrame, name: str) -> int:
    """Look up an id like ``find_product``, but raise ``ValueError`` if the name is unknown."""
    if (product_id := find_product(products, name)) is None:
        raise ValueError(f"No product is named {name!r}")
    return product_id


def recommend(
    purchases: DataFrame,
    products: DataFrame,
    name: str | None = None,
    k: int = NEIGHBOR_COUNT,
) -> DataFrame:
    """Return the ``k`` most similar sold products for the named product, or for each sold product.

    Short lists are padded with products that share no buyer, at similarity 0 and lowest id first.
    Raises ``ValueError`` if the name is unknown or its product has no buyers.
    """
    edges = as_edges(purchases)
    if name is None:
        sizes = materialize(item_sizes(edges))
        neighbors = nearest_neighbors(edges, k, sizes=sizes)
        return attach_names(
            _pad_neighbors(neighbors, sizes.select("item"), k), products
        )
    target_id = require_product(products, name)
    if edges.filter(f"item = {target_id}").isEmpty():
        raise ValueError(f"Product {name!r} (id {target_id}) has no buyers")
    return attach_names(rank_neighbors(similarity_to(edges, target_id), k), products)


def _pad_neighbors(neighbors: DataFrame, sold: DataFrame, k: int) -> DataFrame:
    """Pad lists to ``k`` from the ``k + 1`` lowest sold ids; the extra id covers a self-match."""
    lowest_ids = lit([row.item for row in sold.orderBy("item").take(k + 1)]).cast(
        "array<bigint>"
    )
    # Match the partitioning of the neighbors so the union needs no further shuffle.
    items = sold.repartition("item")
    padding = items.withColumns(
        {"neighbor": explode(lowest_ids), "similarity": lit(0.0)}
    )
    candidates = neighbors.drop("rank").unionByName(padding.filter("item != neighbor"))
    by_item = candidates.repartition("item")
    return rank_neighbors(
        aggregate(by_item, ["item", "neighbor"], similarity="max(similarity)"), k
    )


def recommend_personalized(
    purchases: DataFrame, neighbors: DataFrame, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased neighbors and the purchase that led to each.

    Each purchase is shuffled by customer as one row carrying its full neighbor list. If a customer
    has several slices, the row is replicated to every slice that contains one of those neighbors,
    and to the purchased product's own slice so that the product is excluded there.
    """

    def slice_sql(product_col: str) -> str:
        return f"pmod(hash(bigint({product_col})), slices)"

    links_sql = "collect_list(struct(neighbor, similarity))"
    neighbor_lists = aggregate(neighbors, ["item"], links=links_sql).selectExpr(
        "item", "links.neighbor AS products", "links.similarity AS scores"
    )
    skewed_customers = materialize(
        count_by_key(purchases, "customer_id", "owned")
        .filter(f"owned > {PURCHASES_PER_SLICE}")
        .selectExpr("customer_id", f"ceil(owned / {PURCHASES_PER_SLICE}) AS slices")
    )
    slice_ids = f"transform(array_append(coalesce(products, array()), item), id -> {slice_sql('id')})"
    sliced_purchases = (
        ensure_parallelism(purchases)
        .selectExpr("customer_id", "product_id AS item")
        .join(skewed_customers, "customer_id", "left")
        .join(splittable(neighbor_lists, "item"), "item", "left")
        .selectExpr(
            "*",
            f"IF(slices IS NULL, array(0L), array_distinct({slice_ids})) AS touched",
        )
        .withColumn("slice", explode("touched"))
    )
    candidate = "struct(-score AS weakness, id AS product_id, item AS because_of)"
    candidates = f"zip_with(products, scores, (id, score) -> {candidate})"
    in_slice = f"slices IS NULL OR {slice_sql('claim.product_id')} = slice"
    per_slice = aggregate(
        repartition_by_keys(sliced_purchases, "customer_id", "slice"),
        ["customer_id", "slice"],
        claims=f"sort_array(flatten(collect_list(filter({candidates}, claim -> {in_slice}))))",
        bought="collect_list(item)",
    )
    # Each product's highest-scoring candidate sorts first, and array_except preserves that order.
    top_ids = f"slice(array_except(claims.product_id, bought), 1, {max(k, 0)})"
    best_candidate = "claims[array_position(claims.product_id, id) - 1]"
    unpurchased = per_slice.selectExpr(
        "customer_id", f"inline(transform({top_ids}, id -> {best_candidate}))"
    ).withColumn("score", -col("weakness"))
    return top_k(unpurchased, k, [desc("score"), "product_id"], ["customer_id"]).select(
        "customer_id", "rank", "product_id", "score", "because_of"
    )


def recommend_popular(purchases: DataFrame, k: int = NEIGHBOR_COUNT) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products by buyer count.

    For a customer with n purchases, the top n + k best sellers contain ``k`` unpurchased products.
    Only the top of the ranking is therefore needed, and only purchases within it count towards n.
    """
    buyer_counts = purchases.groupBy("product_id").count()
    ranking = with_row_number(
        buyer_counts, "place", [desc("count"), "product_id"]
    ).drop("count")
    ((max_owned,),) = (
        count_by_key(purchases, "customer_id", "owned")
        .selectExpr("max(owned)")
        .collect()
    )
    top_sellers = materialize(ranking.filter(f"place <= {(max_owned or 0) + k}"))
    purchased = purchases.join(top_sellers, "product_id", "left")
    chunk_end = f"least(start + {PLACES_PER_RUN - 1}, owned + {k})"
    positions = (
        aggregate(purchased, ["customer_id"], owned="count(place)")
        .selectExpr(
            "*", f"explode(sequence(1, owned + {k}, {PLACES_PER_RUN})) AS start"
        )
        .repartition("customer_id", "start")
        .selectExpr("*", f"explode(sequence(start, {chunk_end})) AS place")
    )
    unpurchased = positions.join(purchased, ["customer_id", "place"], "left_anti").join(
        top_sellers, "place"
    )
    return top_k(unpurchased, k, ["place"], ["customer_id"]).select(
        "customer_id", "rank", "product_id"
    )


def holdout_scores(
    recommendations: Mapping[str, DataFrame], train: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Score each method's recommendations against the holdout purchases of returning customers."""
    returning_customers = materialize(
        holdout.select("customer_id")
        .distinct()
        .intersect(train.select("customer_id").distinct())
    )
    customer_count = returning_customers.count()
    all_recommendations = union_all(
        df.select(lit(method).alias("method"), *PURCHASE_KEY)
        for method, df in recommendations.items()
    )
    metrics = aggregate(
        all_recommendations.join(returning_customers, "customer_id", "left_semi").join(
            holdout.selectExpr(*PURCHASE_KEY, "customer_id AS pleased"),
            PURCHASE_KEY,
            "left",
        ),
        ["method"],
        suggested="count(*)",
        hits="count(pleased)",
        pleased="count(DISTINCT pleased)",
    )
    method_rows = [(method, customer_count) for method in recommendations]
    return (
        create_local_df(
            train.sparkSession, method_rows, "method string, customer_count bigint"
        )
        .join(metrics, "method", "left")
        .fillna(0)
        .withColumn("hit_rate", expr(ratio("pleased", "customer_count")))
        .drop("pleased")
    )


def cross_sell_offers(
    purchases: DataFrame, target_id: int | None, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """For each buyer of ``target_id``, return the best of its ``k`` neighbors they have not bought.

    ``purchases`` must also have ``last_bought_at``; the result keeps the target product's value.
    """
    neighbors = rank_neighbors(
        similarity_to(as_edges(purchases), target_id).filter("shared > 0"), k
    )
    top_rows = collect_bounded(neighbors.select("neighbor", "similarity", "rank"), k)
    offers = array(*[struct(*map(lit, row)) for row in top_rows]).cast(
        "array<struct<product_id: bigint, similarity: double, rank: int>>"
    )
    unpurchased = (
        filter_products(purchases, [target_id])
        .select("customer_id", inline(offers), "last_bought_at")
        .join(
            filter_products(purchases, [row.neighbor for row in top_rows]),
            PURCHASE_KEY,
            "left_anti",
        )
    )
    return top_k(unpurchased, 1, ["rank"], ["customer_id"], "choice").drop("choice")
