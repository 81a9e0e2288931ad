"""Jobs that update stored tables incrementally.

Each job writes its initial state on the first run in an ``out_dir`` and resumes from the stored
state on later runs. Every update is idempotent and runs in a single transaction.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillmark.functions.dates import midnight
from tillmark.functions.numbers import cosine_similarity
from tillmark.operators.calendars import day_calendar
from tillmark.operators.daily import calendar_sales, daily_sales, filter_channel
from tillmark.operators.incremental import (
    PAIR,
    filter_new_versions,
    increment_totals,
    increment_shared_counts,
    shared_count_deltas,
)
from tillmark.operators.lines import build_catalog, order_lines
from tillmark.operators.recommend import PURCHASE_KEY, as_edges, interactions
from tillmark.operators.similarity import item_sizes, shared_counts
from tillmark.plans.joins import prune_by_key_ranges
from tillmark.plans.parallel import run_concurrently
from tillmark.plans.scratch import (
    DELTA_ENCODING_OPTIONS,
    materialize,
    output_folder,
    scratch_scope,
)
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import Warehouse


def _get_initial_order_versions(orders: DataFrame) -> DataFrame:
    return (
        orders.distinct()
        .selectExpr("*", "CAST(NULL AS BIGINT) AS feed_id")
        .orderBy("id")
    )


def merge_orders(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert one batch of the order feed into the ``orders`` table."""
    with warehouse.transaction() as txn:
        txn.upsert("orders", filter_new_versions(txn.read("orders"), updates), ["id"])


def orders_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the order feed into the ``orders`` table, batched by equal arrival date ranges."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, out_dir, "orders"))
    if "orders" not in warehouse:
        with warehouse.transaction() as txn:
            txn.replace("orders", _get_initial_order_versions(shop.orders))

    feed = shop.table("order_feed")
    calendar = day_calendar(feed, "received_at")
    bounds = {
        calendar.first + timedelta(calendar.length * i // batches)
        for i in range(batches + 1)
    }
    for start, end in pairwise(map(midnight, sorted(bounds))):
        merge_orders(
            warehouse, feed.filter(f"received_at >= {start} AND received_at < {end}")
        )
    return warehouse.read("orders")


def init_daily_sales(warehouse: Warehouse, orders: DataFrame) -> None:
    """Initialize ``daily_sales`` and ``counted_orders``, which tracks each order's contribution."""
    projected = orders.select("id", "channel", "total", "placed_at", "updated_at")
    with warehouse.transaction() as txn:
        stored_orders = txn.replace(
            "counted_orders", _get_initial_order_versions(projected)
        )
        txn.replace("daily_sales", calendar_sales(stored_orders).select("day", "sales"))


def update_daily_sales(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply order updates to daily totals, retracting old versions and extending the calendar."""
    stored_orders = warehouse.read("counted_orders")
    stored_sales = warehouse.read("daily_sales")
    with scratch_scope(), warehouse.transaction() as txn:
        upserted = txn.upsert(
            "counted_orders", filter_new_versions(stored_orders, updates), ["id"]
        )
        replaced = prune_by_key_ranges(stored_orders, upserted, "id").join(
            upserted, "id", "left_semi"
        )
        retractions = replaced.withColumn("total", expr("-total"))
        deltas = daily_sales(filter_channel(upserted.unionByName(retractions))).drop(
            "order_count"
        )

        days = stored_sales.select("day").union(upserted.selectExpr("date(placed_at)"))
        calendar = day_calendar(days, "day").frame(warehouse.spark)
        new_days = calendar.join(stored_sales, "day", "left_anti").selectExpr(
            "day", "0 AS sales"
        )
        totals = increment_totals(
            stored_sales, materialize(deltas.unionByName(new_days)), ["day"], "sales"
        )
        txn.upsert("daily_sales", totals, ["day"])


def daily_sales_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``daily_sales`` from the order feed and return each day's sales before and after."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, out_dir, "daily_sales"))
    if "daily_sales" not in warehouse:
        init_daily_sales(warehouse, shop.orders)
    before = warehouse.read("daily_sales").toDF("day", "sales_before")
    update_daily_sales(warehouse, shop.table("order_feed"))
    after = warehouse.read("daily_sales").toDF("day", "sales_after")
    comparison = before.join(after, "day", "right").fillna(0)
    return comparison.selectExpr("*", "sales_before != sales_after AS changed")


def init_similarity(warehouse: Warehouse, purchases: DataFrame) -> None:
    """Initialize the similarity state: ``purchases``, ``buyer_counts`` and ``shared_counts``."""
    with warehouse.transaction() as txn:
        edges = as_edges(txn.replace("purchases", purchases.orderBy(*PURCHASE_KEY)))
        run_concurrently(
            warehouse.spark,
            [
                lambda: txn.replace("buyer_counts", item_sizes(edges)),
                lambda: txn.replace(
                    "shared_counts", shared_counts(edges), **DELTA_ENCODING_OPTIONS
                ),
            ],
        )


def update_similarity(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    """Merge purchases into stored counts; return changed pairs (item, neighbor, shared, gain)."""
    purchases = materialize(purchases)
    existing_purchases = prune_by_key_ranges(
        warehouse.read("purchases"), purchases, "customer_id"
    )
    with warehouse.transaction() as txn:
        new_purchases = purchases.join(existing_purchases, PURCHASE_KEY, "left_anti")
        new_edges = as_edges(txn.upsert("purchases", new_purchases, PURCHASE_KEY))
        deltas = materialize(
            shared_count_deltas(as_edges(existing_purchases), new_edges)
        )

        def upsert_shared_counts() -> DataFrame:
            totals = increment_shared_counts(txn.read_versions("shared_counts"), deltas)
            return txn.upsert("shared_counts", totals, PAIR)

        def upsert_buyer_counts() -> DataFrame:
            stored_counts = txn.read("buyer_counts")
            totals = increment_totals(
                stored_counts, item_sizes(new_edges), ["item"], "item_size"
            )
            return txn.upsert("buyer_counts", totals, ["item"])

        updated_pairs, _ = run_concurrently(
            warehouse.spark, [upsert_shared_counts, upsert_buyer_counts]
        )
    return updated_pairs.join(deltas.withColumnRenamed("shared", "gain"), PAIR)


def similarity_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2026, 12, 1),
) -> DataFrame:
    """Update similarity counts with purchases on or after ``since``; return the changed pairs."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, out_dir, "similarity"))
    if "shared_counts" not in warehouse:
        prior_orders = shop.orders.filter(f"placed_at < {midnight(since)}")
        history = order_lines(
            prior_orders, shop.items, build_catalog(shop.variants), "customer_id"
        )
        init_similarity(warehouse, interactions(history))
    recent_lines = shop.product_lines_since(since, "customer_id")
    updated_pairs = update_similarity(warehouse, interactions(recent_lines))

    buyer_counts = warehouse.read("buyer_counts")
    return (
        updated_pairs.join(buyer_counts, "item")
        .join(buyer_counts.toDF("neighbor", "neighbor_size"), "neighbor")
        .selectExpr(
            *PAIR,
            "shared - gain AS shared_before",
            "shared AS shared_after",
            f"{cosine_similarity('shared', 'item_size', 'neighbor_size')} AS similarity",
        )
    )
