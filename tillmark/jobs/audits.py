"""Profiling and data quality checks to run on the loaded tables before analysis."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tillmark.operators import names, profile, quality, sketches
from tillmark.operators.lines import build_catalog, order_lines
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import filter_by_keys, splittable
from tillmark.plans.parallel import run_concurrently, union_all
from tillmark.plans.ranking import top_k
from tillmark.plans.scratch import materialize, output_folder
from tillmark.sources.documents import (
    MAX_LIST_LENGTH,
    build_json_array,
    export_report,
    build_json_object,
)
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import Warehouse

TABLES = (
    "shop_orders",
    "order_items",
    "product_variants",
    "products",
    "categories",
    "customers",
    "payments",
    "return_items",
    "stock_levels",
)

# (child table, foreign key column, parent table)
LINKS = (
    ("order_items", "order_id", "shop_orders"),
    ("payments", "order_id", "shop_orders"),
    ("order_items", "product_variant_id", "product_variants"),
    ("stock_levels", "product_variant_id", "product_variants"),
    ("product_variants", "product_id", "products"),
    ("products", "category_id", "categories"),
    ("shop_orders", "customer_id", "customers"),
    ("return_items", "order_item_id", "order_items"),
)

# Fact tables that may contain duplicate rows, mapped to the measure that duplicates inflate.
FACT_MEASURES = {
    "shop_orders": "total",
    "order_items": "line_total",
    "payments": "amount",
    "return_items": "unit_refund_amount",
}

# Categorical code columns that downstream analyses compare by exact match.
CODE_COLUMNS = {
    "shop_orders": ("channel", "status"),
    "payments": ("status",),
    "return_items": ("action",),
}


def _union_table_reports(
    spark: SparkSession, tables: Iterable[str], report: Callable[[str], DataFrame]
) -> DataFrame:
    def build_report(table: str) -> DataFrame:
        return report(table).selectExpr(f"'{table}' AS table_name", "*")

    return union_all(
        run_concurrently(spark, [partial(build_report, table) for table in tables])
    )


def build_profile_document(orders: DataFrame, max_rows: int) -> DataFrame:
    """Build the orders profile as one object, with a nested list of statuses by descending count."""
    status_counts = profile.value_counts(orders).toDF("status", "status_count")
    # Take one row over the limit so that an oversized list fails instead of being truncated.
    ranked = top_k(status_counts, max_rows + 1, [desc("status_count"), "status"])
    statuses = build_json_array(ranked, "rank", max_rows)
    return build_json_object(profile.table_profile(orders), statuses=statuses)


def orders_profile_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Write the orders table's size, time range and status counts to ``profile.json``.

    Returns one row per status. The file is assembled on a single node, so the job fails if there
    are more than ``max_rows`` statuses.
    """
    orders = Shop(spark, data_dir).as_stored("shop_orders")
    path = f"{output_folder(spark, out_dir, 'reports')}/profile.json"
    report = export_report(build_profile_document(orders, max_rows), path)
    return report.selectExpr("*", "inline(statuses)").selectExpr(
        "status",
        "rank",
        "status_count",
        "row_count",
        "column_count",
        "first_ts",
        "last_ts",
        *[
            f"double({metric}) AS {metric}"
            for metric in ("min_value", "max_value", "avg_value")
        ],
    )


def order_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status's share of order count and order value, overall and per month."""
    return profile.value_shares(Shop(spark, data_dir).orders)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each loaded table, for reconciliation against the export."""
    shop = Shop(spark, data_dir)
    return profile.load_audit(spark, {table: shop.table(table) for table in TABLES})


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column of the loaded tables."""
    shop = Shop(spark, data_dir)
    return _union_table_reports(
        spark, TABLES, lambda table: profile.null_profile(shop.as_stored(table))
    )


def code_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistently spelled codes, with the rows and amounts exact-match filters miss."""
    shop = Shop(spark, data_dir)

    def audit_codes(table: str) -> DataFrame:
        return quality.find_inconsistent_codes(
            shop.table(table), CODE_COLUMNS[table], FACT_MEASURES[table]
        )

    return _union_table_reports(spark, CODE_COLUMNS, audit_codes)


def recording_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each channel's recording delay in days, to show when daily totals are final."""
    return quality.recording_delays(Shop(spark, data_dir).orders, ["channel"])


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, which downstream analyses silently drop, and unreferenced parents."""
    shop = Shop(spark, data_dir)
    return quality.audit_foreign_keys(
        {
            f"{child}.{foreign_key}": (
                shop.table(child),
                foreign_key,
                shop.table(parent),
            )
            for child, foreign_key, parent in LINKS
        }
    )


def deduplicate_fact_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated fact tables and report how much the duplicates inflated their sums."""
    shop = Shop(spark, data_dir)
    with Warehouse(
        spark, output_folder(spark, out_dir, "distinct_rows")
    ).transaction() as txn:

        def deduplicate_table(table: str) -> DataFrame:
            df = shop.as_stored(table)
            txn.replace(table, df.distinct())
            return quality.summarize_duplicates(df, FACT_MEASURES[table])

        return _union_table_reports(spark, FACT_MEASURES, deduplicate_table)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amounts do not match their line items to the cent."""
    shop = Shop(spark, data_dir)
    return quality.find_order_total_mismatches(shop.orders, shop.items)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status or total is inconsistent with the payments received."""
    shop = Shop(spark, data_dir)
    return quality.payment_issues(shop.orders, shop.table("payments"))


def order_total_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order total percentiles and outliers per customer type, including unknown."""
    shop = Shop(spark, data_dir)
    customer_types = shop.customers.selectExpr("id AS customer_id", "person_type")
    orders = shop.orders.join(customer_types, "customer_id", "left").fillna(
        "unknown", "person_type"
    )
    return profile.total_distribution(orders, "person_type")


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per channel and period."""
    return sketches.total_quantiles(Shop(spark, data_dir).orders, "channel")


def duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by several products, with units sold in total and for the lowest id."""
    shop = Shop(spark, data_dir)
    duplicates = names.duplicate_names(shop.products)
    catalog = build_catalog(shop.variants, shop.products)
    variants = materialize(
        catalog.join(splittable(duplicates, "name"), expr("product_name = name"))
    )
    items = filter_by_keys(shop.items, variants, "product_variant_id")
    units_by_name = aggregate(
        order_lines(shop.orders, items, variants),
        ["name"],
        units="sum(units)",
        first_id_units="sum(IF(product_id = min_id, units, 0))",
    )
    return duplicates.join(units_by_name, "name", "left").fillna(0)


def near_duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product names that differ by case, surrounding spaces or one character."""
    return names.near_duplicate_names(Shop(spark, data_dir).products)
