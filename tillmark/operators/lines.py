"""Joins between order lines, orders and the product catalog.

Referential integrity is not enforced, so the joins drop orphaned lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import QUANTITY_SUM
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import (
    filter_by_keys_with_pushdown,
    filter_by_keys,
    splittable,
)


def build_catalog(
    variants: DataFrame,
    products: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Return one row per variant, joined to its product and category if those tables are given.

    Joining the small tables first means order lines need only a single catalog join.
    """
    catalog = variants.selectExpr("id AS product_variant_id", "product_id")
    if products is not None:
        product_dim = products.selectExpr(
            "id AS product_id", "name AS product_name", "category_id"
        )
        catalog = catalog.join(product_dim, "product_id")
    if categories is not None:
        catalog = with_category_name(catalog, categories)
    return catalog


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``categories``, placing ``category_id`` and ``category_name`` first."""
    names = categories.selectExpr("id AS category_id", "name AS category_name")
    return names.join(df, "category_id")


def order_lines(
    orders: DataFrame, items: DataFrame, catalog: DataFrame, *order_columns: str
) -> DataFrame:
    """Join order lines to the catalog and the given order columns for aggregation.

    Duplicate order rows fan out, so their lines are counted once per copy. ``units`` is the line
    quantity.
    """
    return (
        items.withColumnRenamed("id", "line_id")
        .join(orders.selectExpr("id AS order_id", *order_columns), "order_id")
        .transform(splittable, "order_id")
        .join(catalog, "product_variant_id")
        .selectExpr("*", "quantity AS units")
    )


def sales_lines(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Return one denormalized row per line and matching order row, preserving duplicates."""
    catalog = build_catalog(variants, products, categories)
    order_headers = orders.selectExpr(
        "id AS order_id", "customer_id", "channel", "status", "placed_at"
    )
    catalog_columns = ("product_id", "product_name", "category_id", "category_name")
    return (
        items.join(order_headers, "order_id")
        .join(catalog, "product_variant_id")
        .selectExpr(
            "id AS line_id",
            *order_headers.columns,
            f"{month_start('placed_at')} AS month",
            "product_variant_id",
            *[column for column in catalog_columns if column in catalog.columns],
            "quantity",
            "line_total",
        )
    )


def resolve_product(products: DataFrame, name: str, match: str = "first") -> DataFrame:
    """Look up ``product_id`` by exact name, returning ``"all"`` matches or the ``"first"`` by id."""
    if match not in ("first", "all"):
        raise ValueError(f"match must be 'first' or 'all', not {match!r}")
    ids = products.filter(col("name") == name).selectExpr("id AS product_id")
    return ids if match == "all" else ids.orderBy("product_id").limit(1)


def filter_products(df: DataFrame, product_ids: Sequence[int] | DataFrame) -> DataFrame:
    """Filter rows by ``product_id``, given a list of ids or a DataFrame with that column."""
    if isinstance(product_ids, DataFrame):
        return df.join(product_ids, "product_id", "left_semi")
    return df.filter(col("product_id").isin(list(product_ids)))


def filter_items_by_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter order lines to a small catalog subset, using predicate pushdown where possible."""
    return filter_by_keys_with_pushdown(items, catalog, "product_variant_id")


def filter_orders_by_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the orders referenced by materialized ``items``.

    When ``items`` is small, unmatched orders are not shuffled.
    """
    return filter_by_keys(orders, items.selectExpr("order_id AS id"), "id")


def stock_on_hand(stock_levels: DataFrame, variants: DataFrame) -> DataFrame:
    """Return (product_id, on_hand): stock summed over all variants and locations."""
    stock = stock_levels.join(build_catalog(variants), "product_variant_id")
    on_hand = f"CAST(sum(quantity_on_hand) AS {QUANTITY_SUM})"
    return aggregate(stock, ["product_id"], on_hand=on_hand)
