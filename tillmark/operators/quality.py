"""Data quality checks for unenforced constraints: unique keys, foreign keys, matching amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillmark.functions.numbers import MONEY_SUM, money_sum
from tillmark.functions.text import strip
from tillmark.functions.windows import over
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import splittable
from tillmark.plans.literal import create_local_df
from tillmark.plans.parallel import union_all

PAID = "paid"
IS_PAID = f"status = '{PAID}'"


def deduplicate_by_id(df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``id`` and ``columns``, assuming rows with the same id are identical."""
    return df.select("id", *columns).distinct()


def summarize_duplicates(df: DataFrame, amount_col: str) -> DataFrame:
    """Return one row with duplicate counts and the amount total before and after deduplication."""
    return aggregate(
        aggregate(df, ["id"], copies="count(*)", amount=f"first({amount_col})"),
        [],
        row_count="coalesce(sum(copies), 0)",
        kept_count="count(*)",
        repeated_ids="count_if(copies > 1)",
        raw_sum=money_sum("copies * amount"),
        kept_sum=money_sum("amount"),
    )


def audit_foreign_keys(
    foreign_keys: Mapping[str, tuple[DataFrame, str, DataFrame]],
) -> DataFrame:
    """Count orphans and unreferenced parents for each ``{name: (child, column, parent)}``.

    Both sides of every foreign key are counted per key in one aggregation. Avoiding a join means a
    skewed key is already reduced to one row per task before the shuffle.
    """
    all_keys = union_all(
        table.selectExpr(
            f"{index} AS number", f"{key} AS key", f"{is_child} AS is_child"
        )
        for index, (child, column, parent) in enumerate(foreign_keys.values())
        for table, key, is_child in ((child, column, True), (parent, "id", False))
    )
    key_counts = aggregate(
        all_keys,
        ["number", "key"],
        children="count_if(is_child)",
        is_orphan="bool_and(is_child)",
    )
    metrics = aggregate(
        key_counts,
        ["number"],
        child_rows="sum(children)",
        orphan_rows="sum(IF(is_orphan, children, 0))",
        orphan_keys="count_if(is_orphan)",
        unused_parents="count_if(children = 0)",
    )
    names = create_local_df(
        all_keys.sparkSession, enumerate(foreign_keys), "number int, link string"
    )
    return names.join(metrics, "number", "left").drop("number").fillna(0)


def find_inconsistent_codes(
    df: DataFrame, code_columns: Sequence[str], amount_col: str
) -> DataFrame:
    """Find codes that differ from a more frequent one only by case or surrounding whitespace.

    Returns (column_name, value, usual_value, row_count, amount), showing what a filter on the most
    frequent spelling would miss.
    """
    map_args = ", ".join(f"'{column}', {column}" for column in code_columns)
    counts = aggregate(
        df.selectExpr(amount_col, f"explode(map({map_args})) AS (column_name, value)"),
        ["column_name", "value"],
        row_count="count(*)",
        amount=money_sum(amount_col),
    )
    frequency_window = over(["column_name", "plain"], "row_count DESC, value")
    mode_sql = f"first(value) {frequency_window} AS usual_value"
    return (
        counts.selectExpr("*", f"lower({strip('value')}) AS plain")
        .selectExpr("column_name", "value", mode_sql, "row_count", "amount")
        .filter("value != usual_value")
    )


def recording_delays(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count orders by days from ``placed_at`` to ``created_at``, with the cumulative share."""
    delays = aggregate(
        orders,
        [*keys, "datediff(date(created_at), date(placed_at)) AS delay_days"],
        order_count="count(*)",
        revenue=money_sum("total"),
    )
    cumulative, total = (
        f"sum(order_count) {over(keys, order)}" for order in ("delay_days", "")
    )
    return delays.selectExpr("*", f"{cumulative} / {total} AS recorded_share")


def find_order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders with no line items, an incorrect line total, or amounts that do not reconcile."""
    line_totals = aggregate(
        deduplicate_by_id(items, "order_id", "quantity", "unit_price", "line_total"),
        ["order_id"],
        line_count="count(*)",
        lines_total=money_sum("line_total"),
        bad_lines="count_if(line_total != quantity * unit_price)",
    )
    return (
        deduplicate_by_id(orders, "subtotal", "discount_amount", "total")
        .withColumnRenamed("id", "order_id")
        .join(line_totals, "order_id", "left")
        .fillna(0)
        .selectExpr(
            *line_totals.columns,
            f"CAST(subtotal - lines_total AS {MONEY_SUM}) AS subtotal_gap",
            f"CAST(total - (subtotal - discount_amount) AS {MONEY_SUM}) AS total_gap",
        )
        .filter(
            "line_count = 0 OR bad_lines > 0 OR subtotal_gap != 0 OR total_gap != 0"
        )
    )


def payment_issues(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders whose status or total does not match their payments, and orphaned payments."""
    payment_totals = aggregate(
        deduplicate_by_id(payments.filter(IS_PAID), "order_id", "amount"),
        ["order_id"],
        payment_count="count(*)",
        paid_amount=money_sum("amount"),
    )
    issue_sql = f"""CASE
        WHEN status IS NULL THEN 'unknown_order'
        WHEN NOT {IS_PAID} THEN IF(payment_count > 0, 'unexpected_payment', NULL)
        WHEN paid_amount < total THEN 'underpaid'
        WHEN paid_amount > total THEN 'overpaid'
    END"""
    metric_columns = ["payment_count", "paid_amount"]
    return (
        deduplicate_by_id(orders, "status", "total")
        .withColumnRenamed("id", "order_id")
        .join(payment_totals, "order_id", "full")
        .fillna(0, metric_columns)
        .selectExpr(
            "order_id", f"{issue_sql} AS issue", "status", "total", *metric_columns
        )
        .filter("issue IS NOT NULL")
    )


def timely_payments(
    orders: DataFrame, payments: DataFrame, hours: int = 168
) -> DataFrame:
    """Aggregate payments made within ``hours`` of placing each order and flag settled orders.

    Both inputs must have one row per id.
    """
    matched = (
        payments.filter(IS_PAID)
        .join(orders.selectExpr("id AS order_id", "total", "placed_at"), "order_id")
        .filter(
            f"paid_at >= placed_at AND paid_at <= placed_at + INTERVAL '{hours}' HOUR"
        )
    )
    return aggregate(
        splittable(matched, "order_id"),
        ["order_id", "total"],
        payment_count="count(*)",
        paid_amount=money_sum("amount"),
        last_paid_at="max(paid_at)",
        settled="sum(amount) >= total",
    )
