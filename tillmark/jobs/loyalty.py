"""Customer value and loyalty jobs. All order statuses are included; rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.propensity import predict_repeat_propensity
from tillmark.models.segments import segment_customers
from tillmark.operators import customers
from tillmark.operators.calendars import HOLDOUT, Holdout
from tillmark.operators.customers import LOYAL_COUNT, MIN_CATEGORIES
from tillmark.operators.daily import filter_channel
from tillmark.operators.lines import build_catalog, order_lines
from tillmark.operators.quality import IS_PAID
from tillmark.plans.joins import filter_by_keys
from tillmark.plans.scratch import materialize
from tillmark.sources.shop import Shop, register_views


def _materialize_category_mix(shop: Shop) -> DataFrame:
    """Materialize units per customer and category so the order lines are joined only once."""
    return materialize(customers.category_mix(shop.category_lines("customer_id")))


def define_loyalty_views(
    orders: DataFrame,
    lines: DataFrame,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Replace the ``customer_metrics`` and derived ``loyal_customers`` views; return the latter."""
    register_views({"customer_metrics": customers.customer_metrics(orders, lines)})
    metrics = orders.sparkSession.table("customer_metrics")
    loyal_df = customers.loyal_customers(metrics, min_categories, k).select(
        "customer_id", "rank", "order_count", "revenue", "avg_ticket", "category_count"
    )
    register_views({"loyal_customers": loyal_df})
    return loyal_df


def _get_mix_and_loyal_customers(
    shop: Shop, min_categories: int, k: int
) -> tuple[DataFrame, DataFrame]:
    category_mix = _materialize_category_mix(shop)
    metrics = customers.customer_metrics(shop.orders, category_mix)
    return category_mix, customers.loyal_customers(metrics, min_categories, k)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average order value and distinct category count per buyer."""
    shop = Shop(spark, data_dir)
    return customers.customer_metrics(shop.orders, shop.category_lines("customer_id"))


def loyal_customers(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Return the top ``k`` customers by average order value who meet ``min_categories``."""
    shop = Shop(spark, data_dir)
    return define_loyalty_views(
        shop.orders, shop.category_lines("customer_id"), min_categories, k
    )


def loyal_top_category(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Return the category with the most total units sold to loyal customers."""
    shop = Shop(spark, data_dir)
    category_mix, loyal_df = _get_mix_and_loyal_customers(shop, min_categories, k)
    return customers.cohort_top_category(category_mix, loyal_df, shop.categories)


def loyal_category_mix(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Compare units per category between loyal customers and all customers."""
    shop = Shop(spark, data_dir)
    category_mix, loyal_df = _get_mix_and_loyal_customers(shop, min_categories, k)
    return customers.cohort_category_shares(category_mix, loyal_df, shop.categories)


def loyal_lookalikes(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Score each non-loyal customer by category mix similarity to the nearest loyal customer."""
    category_mix, loyal_df = _get_mix_and_loyal_customers(
        Shop(spark, data_dir), min_categories, k
    )
    return customers.find_lookalikes(category_mix, loyal_df, k)


def loyal_customers_by_store(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Rank loyal customers per store, assigning each to the store they order from most."""
    shop = Shop(spark, data_dir)
    metrics = customers.customer_metrics(
        shop.orders, shop.category_lines("customer_id")
    )
    metrics_with_store = metrics.join(
        customers.home_stores(filter_channel(shop.orders)), "customer_id"
    )
    return customers.loyal_customers(
        metrics_with_store, min_categories, k, ["location_id"]
    ).select("location_id", "rank", "customer_id", "avg_ticket", "category_count")


def loyal_customers_by_threshold(
    spark: SparkSession, data_dir: str, k: int = LOYAL_COUNT
) -> DataFrame:
    """Rank loyal customers at every ``min_categories`` threshold, for sensitivity analysis."""
    return customers.loyal_by_threshold(customer_metrics(spark, data_dir), k)


def loyal_customers_history(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Return month-end snapshots of the loyal customer ranking."""
    shop = Shop(spark, data_dir)
    lines = shop.category_lines("customer_id", "placed_at")
    return customers.loyal_history(shop.orders, lines, min_categories, k)


def loyal_customers_paid_only(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Compare loyalty rankings based on all orders and on paid orders only.

    Returns customers in the top ``k`` of either ranking, with their uncapped rank in both.
    """
    shop = Shop(spark, data_dir)
    orders = shop.orders.selectExpr("*", f"{IS_PAID} AS is_paid")
    catalog = build_catalog(shop.variants, shop.products)
    lines = order_lines(orders, shop.items, catalog, "customer_id", "is_paid")
    scope_expr = "explode(IF(is_paid, array('all', 'paid'), array('all'))) AS scope"
    metrics = customers.customer_metrics(
        orders.selectExpr("*", scope_expr),
        lines.selectExpr("*", scope_expr),
        ["customer_id", "scope"],
    )
    eligible_metrics = materialize(customers.filter_diverse(metrics, min_categories))
    return customers.compare_rankings(eligible_metrics, ["all", "paid"], k)


def category_gap_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products to customers just below the loyalty category threshold.

    Returns the product with the most buyers in each category the customer has not bought from.
    """
    shop = Shop(spark, data_dir)
    lines = shop.category_lines("customer_id")
    purchases = materialize(
        lines.select("customer_id", "product_id", "category_id").distinct()
    )
    return customers.gap_offers(purchases, shop.products, shop.categories)


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs shared by multiple accounts and aggregate customer metrics per tax ID."""
    shop = Shop(spark, data_dir)
    duplicates = customers.find_duplicate_accounts(shop.customers)
    accounts = shop.customers.selectExpr("id AS customer_id", "tax_id")
    orders = shop.orders.join(
        materialize(filter_by_keys(accounts, duplicates, "tax_id")), "customer_id"
    )
    lines = order_lines(
        orders, shop.items, build_catalog(shop.variants, shop.products), "tax_id"
    )
    return (
        duplicates.join(customers.customer_spend(orders, ["tax_id"]), "tax_id", "left")
        .join(customers.category_diversity(lines, ["tax_id"]), "tax_id", "left")
        .fillna(0, ["order_count", "revenue", "category_count"])
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(Shop(spark, data_dir).orders)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers by category mix and report each one's distance to the cluster centroid."""
    return segment_customers(_materialize_category_mix(Shop(spark, data_dir)), segments)


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the holdout quarter."""
    shop = Shop(spark, data_dir)
    return predict_repeat_propensity(shop.orders, shop.customers, holdout)
