"""Inventory and purchasing jobs that read directly from the raw exports.

A record that does not match its table's schema fails the job. Tables with an ``id`` column are
deduplicated on it, keeping the last record.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tillmark.functions.dates import midnight, add_months
from tillmark.jobs.ingest import FIRST_DELIVERY
from tillmark.operators import inventory
from tillmark.operators.calendars import date_bounds
from tillmark.operators.forecast import MOVING_AVERAGE_WINDOW
from tillmark.operators.records import CsvExport, parse_records_strict
from tillmark.plans.parallel import run_concurrently
from tillmark.plans.ranking import top_k
from tillmark.plans.scratch import materialize, output_folder
from tillmark.sources import layouts
from tillmark.sources.csv_files import list_csv_files, read_csv_files
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import overwrite_table

PURCHASING_TABLES = {
    "orders": layouts.ORDERS,
    "order_items": layouts.ORDER_ITEMS,
    "product_variants": layouts.PRODUCT_VARIANTS,
    "product_suppliers": layouts.PRODUCT_SUPPLIERS,
    "stock_levels": layouts.STOCK_LEVELS,
    "purchase_orders": layouts.PURCHASE_ORDERS,
    "purchase_order_items": layouts.PURCHASE_ORDER_ITEMS,
    "goods_receipt_items": layouts.GOODS_RECEIPT_ITEMS,
}


def _get_latest_records(export: CsvExport, layout: StructType) -> DataFrame:
    df = materialize(parse_records_strict(export.records, layout, "record_id"))
    if "id" in layout.names:
        df = top_k(df, 1, [desc("record_id")], ["id"])
    return df.select(*layout.names)


def stockout_periods(
    spark: SparkSession, data_dir: str, folder: str = FIRST_DELIVERY
) -> DataFrame:
    """Return each variant's stockout periods, to distinguish stockouts from zero demand."""
    shop = Shop(spark, data_dir)
    tables = {
        "stock_movements": layouts.STOCK_MOVEMENTS,
        "stock_levels": layouts.STOCK_LEVELS,
    }
    load_tasks = [
        partial(_get_latest_records, shop.archive(f"{folder}/{table}.csv"), layout)
        for table, layout in tables.items()
    ]
    return inventory.stockouts(*run_concurrently(spark, load_tasks))


def replenishment_plan(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``replenishment_plan`` with the order quantity and supplier for each variant."""
    file_by_table = {
        name[: -len(".csv")]: name for name in list_csv_files(spark, csv_dir)
    }
    if missing := sorted(PURCHASING_TABLES.keys() - file_by_table.keys()):
        raise FileNotFoundError(f"{csv_dir} has no file for {', '.join(missing)}")
    input_files = [file_by_table[table] for table in PURCHASING_TABLES]
    export = read_csv_files(spark, csv_dir, input_files, numbered=True)
    load_tasks = [
        partial(_get_latest_records, export.only(file_by_table[table]), layout)
        for table, layout in PURCHASING_TABLES.items()
    ]
    orders, items, variants, suppliers, stock, *purchasing = run_concurrently(
        spark, load_tasks
    )

    window_start = add_months(date_bounds(orders)[1], 1 - MOVING_AVERAGE_WINDOW)
    recent_orders = orders.filter(f"placed_at >= {midnight(window_start)}").selectExpr(
        "id AS order_id"
    )
    on_order = inventory.open_quantities(*purchasing)
    plan = inventory.plan_replenishment(
        variants, suppliers, items.join(recent_orders, "order_id"), stock, on_order
    )
    return overwrite_table(
        plan, output_folder(spark, out_dir, "purchasing"), "replenishment_plan"
    )
