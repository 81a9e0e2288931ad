"""Stockout detection and replenishment planning per variant, aggregated across locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillmark.functions.numbers import QUANTITY_SUM
from tillmark.functions.windows import over
from tillmark.operators.calendars import day_calendar
from tillmark.operators.forecast import MOVING_AVERAGE_WINDOW
from tillmark.plans.grouping import aggregate
from tillmark.plans.ranking import top_k

VARIANT_KEY = ["product_variant_id"]
DAYS_PER_MONTH = 30


def stockouts(movements: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Return each maximal period of consecutive days on which a variant had no closing stock.

    History is reconstructed backwards from the current ``stock_levels`` over the date range of
    ``movements``. Stock is constant between movements, so days without one need no rows.
    """
    calendar = day_calendar(movements, "occurred_at")
    start_date, end_date = (f"DATE'{day}'" for day in (calendar.first, calendar.last))
    events_expr = f"stack(2, date(occurred_at), quantity, {start_date}, quantity - quantity) AS (day, moved)"
    events = (
        movements.withColumn("quantity", col("quantity").cast("decimal(38,3)"))
        .selectExpr(*VARIANT_KEY, events_expr)
        .unionByName(
            stock_levels.selectExpr(
                *VARIANT_KEY, f"{start_date} AS day", "quantity_on_hand AS held"
            ),
            allowMissingColumns=True,
        )
        .filter(f"{start_date} <= {end_date}")
        .fillna(0)
    )
    variant_window = over(VARIANT_KEY)
    running_window = over(VARIANT_KEY, "day")
    balances = (
        aggregate(events, [*VARIANT_KEY, "day"], moved="sum(moved)", held="sum(held)")
        .selectExpr(
            "*",
            f"sum(held - moved) {variant_window} + sum(moved) {running_window} AS stock",
            f"coalesce(lead(day) {running_window} - 1, {end_date}) AS until",
        )
        .selectExpr("*", f"count_if(stock > 0) {running_window} AS run")
    )
    return aggregate(
        balances.filter("stock <= 0"),
        [*VARIANT_KEY, "run"],
        first_day="min(day)",
        last_day="max(until)",
        day_count="datediff(max(until), min(day)) + 1L",
        lowest_stock=f"CAST(min(stock) AS {QUANTITY_SUM})",
        ongoing=f"max(until) = {end_date}",
    ).drop("run")


def open_quantities(
    orders: DataFrame, items: DataFrame, receipts: DataFrame
) -> DataFrame:
    """(product_variant_id, on_order): what suppliers still owe on the purchase orders sent."""
    sent_orders = orders.filter("status = 'sent'").selectExpr("id AS purchase_order_id")
    received = aggregate(
        receipts, ["purchase_order_item_id AS id"], got="sum(quantity_received)"
    )
    lines = items.join(sent_orders, "purchase_order_id").join(received, "id", "left")
    outstanding = "sum(greatest(quantity_ordered - coalesce(got, 0), 0))"
    return aggregate(
        lines, VARIANT_KEY, on_order=f"CAST({outstanding} AS {QUANTITY_SUM})"
    )


def plan_replenishment(
    variants: DataFrame,
    offers: DataFrame,
    recent_lines: DataFrame,
    stock_levels: DataFrame,
    on_order: DataFrame,
) -> DataFrame:
    """Return each variant's best supplier and the units to order to cover lead time plus a month.

    ``recent_lines`` holds the last three months of order lines; ``on_order`` holds open quantities.
    Suppliers are ranked by preferred status, then lowest cost, shortest lead time and lowest id.
    """
    sort_order = [
        desc("is_preferred"),
        "last_quoted_cost",
        "lead_time_days",
        "supplier_id",
    ]
    best_offers = top_k(offers, 1, sort_order, VARIANT_KEY).select(
        *VARIANT_KEY, "supplier_id", "lead_time_days"
    )
    units_sold = aggregate(recent_lines, VARIANT_KEY, sold="sum(quantity)")
    on_hand = aggregate(
        stock_levels,
        VARIANT_KEY,
        on_hand=f"CAST(sum(quantity_on_hand) AS {QUANTITY_SUM})",
    )

    plan = variants.selectExpr("id AS product_variant_id")
    for df in (best_offers, units_sold, on_hand, on_order):
        plan = plan.join(df, VARIANT_KEY, "left")
    # Scale the shortfall by the window length in days and divide last to keep it exact.
    window_days = MOVING_AVERAGE_WINDOW * DAYS_PER_MONTH
    scaled_shortfall = f"sold * ({DAYS_PER_MONTH} + nvl(lead_time_days, 0)) - {window_days} * (on_hand + on_order)"
    return plan.fillna(0, ["sold", "on_hand", "on_order"]).selectExpr(
        *VARIANT_KEY,
        "supplier_id",
        "lead_time_days",
        f"sold / {MOVING_AVERAGE_WINDOW} AS forecast",
        "on_hand",
        "on_order",
        f"(greatest(ceil({scaled_shortfall}), 0) + {window_days - 1}) DIV {window_days} AS order_units",
    )
