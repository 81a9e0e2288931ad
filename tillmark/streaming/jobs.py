"""Streaming jobs that update tables incrementally as files arrive.

Simple aggregations use Spark's state store. Jobs with joins store their state in tables and join
per micro-batch, because Spark can only split skewed keys (best sellers, very large orders) across
tasks in batch joins. Jobs that stream order lines expect each line's order and variant to be stored
before it arrives. ``files_per_batch`` limits the batch size; 0 processes all new files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.numbers import QUANTITY_SUM, money_sum
from tillmark.operators import customers, demand, inference, records
from tillmark.operators.calendars import Calendar, date_bounds
from tillmark.operators.daily import filter_channel
from tillmark.operators.incremental import increment_totals
from tillmark.operators.lines import build_catalog, order_lines, filter_orders_by_items
from tillmark.operators.quality import IS_PAID, timely_payments
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import (
    filter_by_keys,
    prune_by_key_ranges,
    filter_by_key_bounds,
)
from tillmark.plans.parallel import ensure_parallelism
from tillmark.plans.scratch import materialize, output_folder
from tillmark.sources import layouts
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import Transaction, Warehouse
from tillmark.streaming.sinks import deduplicate_stream, merge_stream, upsert_stream


def _read_order_items_stream(shop: Shop, files_per_batch: int) -> DataFrame:
    items = shop.stream("order_items", files_per_batch)
    return items.select("order_id", "product_variant_id", "quantity")


def _get_orders_for_batch(shop: Shop, items: DataFrame) -> DataFrame:
    return filter_orders_by_items(
        filter_by_key_bounds(shop.orders, "id", items, "order_id"), items
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Append new stock movements to a typed table or quarantine, and return a per-file summary."""
    target_table = "stock_movements"
    quarantine_table = "stock_movements_quarantine"

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        lineage_columns = "file_path", "record_id"
        loaded, rejected = records.split_valid_invalid(
            ensure_parallelism(batch), layouts.STREAMED_MOVEMENTS, *lineage_columns
        )
        txn.append(target_table, loaded)
        txn.append(quarantine_table, rejected)

    raw_records = Shop(spark, data_dir).stream("csv_records", files_per_batch)
    movements = raw_records.filter("endswith(file_path, '/stock_movements.csv')")
    root = output_folder(spark, out_dir, target_table)
    loaded = merge_stream(movements, root, target_table, merge_batch)
    rejected = Warehouse(spark, root).read(quarantine_table)
    return aggregate(
        loaded.unionByName(rejected, allowMissingColumns=True),
        ["file_path"],
        loaded_count="count(id)",
        rejected_count="count(outcome)",
        net_quantity=f"CAST(coalesce(sum(quantity), 0) AS {QUANTITY_SUM})",
        last_occurred_at="max(occurred_at)",
    )


def stream_column_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update ``column_types``, tracking which record caused a column to fall back to text."""
    shop = Shop(spark, data_dir)
    files = shop.table("csv_files")
    key = inference.COLUMN_KEY
    column_stats = inference.compute_column_stats(
        shop.stream("csv_records", files_per_batch), inference.header_widths(files)
    ).select(*key, "sql_type", "nullable", "text_since")

    def merge_batch(txn: Transaction, updated_stats: DataFrame) -> None:
        txn.upsert("column_evidence", updated_stats, key)
        columns = inference.join_header_columns(files, txn.read("column_evidence"))
        txn.replace("column_types", columns.fillna(inference.EMPTY_COLUMN_DEFAULTS))

    root = output_folder(spark, out_dir, "column_types")
    return merge_stream(column_stats, root, "column_types", merge_batch).drop(
        "position"
    )


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update ``order_status`` from a feed with late, duplicate and out-of-order events."""
    feed = Shop(spark, data_dir).stream("order_feed", files_per_batch)
    row_image = "struct(updated_at, feed_id, status, total) AS image"
    # Add one row per new version to count distinct versions without storing a set per order.
    versions = deduplicate_stream(feed.select("id", "updated_at"), ["id", "updated_at"])
    latest_status = aggregate(
        feed.selectExpr("id", "received_at", row_image).unionByName(
            versions, allowMissingColumns=True
        ),
        ["id"],
        status="max(image).status",
        total="max(image).total",
        updated_at="max(image).updated_at",
        delivery_count="count(image)",
        version_count="count(updated_at)",
        first_received_at="min(received_at)",
    )
    root = output_folder(spark, out_dir, "order_status")
    return upsert_stream(latest_status, root, "order_status", ["id"])


def stream_daily_store_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update ``store_sales``, deduplicating orders and counting late ones on their order date."""
    orders = filter_channel(
        Shop(spark, data_dir).stream("shop_orders", files_per_batch)
    )
    sales = orders.selectExpr(
        "id", "location_id", "total", "date(placed_at) AS day", "created_at"
    )
    key = ["location_id", "day"]
    totals = aggregate(
        deduplicate_stream(sales, ["id"]),
        key,
        order_count="count(*)",
        sales=money_sum("total"),
        late_orders="count_if(date(created_at) > day)",
    )
    return upsert_stream(
        totals, output_folder(spark, out_dir, "store_sales"), "store_sales", key
    )


def stream_loyal_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    min_categories: int = customers.MIN_CATEGORIES,
) -> DataFrame:
    """Update ``loyal_candidates`` with customers who reached ``min_categories``, and when."""
    shop = Shop(spark, data_dir)
    catalog = build_catalog(shop.variants, shop.products)

    def merge_batch(txn: Transaction, items: DataFrame) -> None:
        orders = _get_orders_for_batch(shop, items)
        lines = order_lines(orders, items, catalog, "customer_id", "placed_at")
        purchases = customers.first_category_purchases(lines)
        if "category_entries" in txn:
            purchases = materialize(purchases)
            pruned = prune_by_key_ranges(
                txn.read("category_entries"), purchases, "customer_id"
            )
            existing = filter_by_keys(pruned, purchases, "customer_id")
            purchases = customers.first_category_purchases(
                purchases.unionByName(existing)
            )
        purchases = txn.upsert(
            "category_entries", purchases, ["customer_id", "category_id"]
        )
        candidates = customers.qualification_times(purchases, min_categories)
        txn.upsert("loyal_candidates", candidates, ["customer_id"])

    root = output_folder(spark, out_dir, "loyal_candidates")
    return merge_stream(
        _read_order_items_stream(shop, files_per_batch),
        root,
        "loyal_candidates",
        merge_batch,
    )


def stream_demand_surges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update ``monthly_demand`` and flag months with demand far above the moving average."""
    shop = Shop(spark, data_dir)
    key = ["product_id", "month"]

    def merge_batch(txn: Transaction, items: DataFrame) -> None:
        orders = _get_orders_for_batch(shop, items)
        lines = order_lines(orders, items, build_catalog(shop.variants), "placed_at")
        units = demand.monthly_units(lines, ["product_id"])
        if "monthly_demand" in txn:
            units = increment_totals(
                txn.read("monthly_demand"), materialize(units), key, "units"
            )
        txn.upsert("monthly_demand", units, key)

    root = output_folder(spark, out_dir, "monthly_demand")
    monthly = merge_stream(
        _read_order_items_stream(shop, files_per_batch),
        root,
        "monthly_demand",
        merge_batch,
    )
    return demand.detect_demand_spikes(
        monthly, Calendar.months(*date_bounds(shop.orders)), ["product_id"]
    )


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update ``payment_matches`` with orders paid within a week, whichever event arrives first."""
    shop = Shop(spark, data_dir)
    orders = shop.stream("shop_orders", files_per_batch).selectExpr(
        "id AS order_id", "true AS is_order", "id", "total", "placed_at"
    )
    payments = (
        shop.stream("payments", files_per_batch)
        .filter(f"{IS_PAID} AND paid_at IS NOT NULL")
        .selectExpr(
            "order_id", "false AS is_order", "id", "status", "amount", "paid_at"
        )
    )

    def merge_batch(txn: Transaction, events: DataFrame) -> None:
        events = txn.upsert("payment_events", events.distinct(), ["is_order", "id"])
        pruned = filter_by_key_bounds(
            txn.read("payment_events"), "order_id", events, "order_id"
        )
        related_events = filter_by_keys(pruned, events, "order_id")
        matches = timely_payments(
            related_events.filter("is_order").select("id", "total", "placed_at"),
            related_events.filter("NOT is_order").select(
                "order_id", "status", "amount", "paid_at"
            ),
        )
        txn.upsert("payment_matches", matches, ["order_id"])

    root = output_folder(spark, out_dir, "payment_matches")
    event_stream = orders.unionByName(payments, allowMissingColumns=True)
    return merge_stream(event_stream, root, "payment_matches", merge_batch)
