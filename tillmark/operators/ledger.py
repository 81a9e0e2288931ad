"""Net revenue per order line after discounts and refunds, deduplicated by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import MONEY_SUM, money_sum
from tillmark.operators.quality import IS_PAID, deduplicate_by_id
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import splittable
from tillmark.plans.ranking import running_sum


def _to_cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS DECIMAL(18, 0))"


def _prorated_discount_sql(gross: str) -> str:
    """Build SQL for the order discount in cents prorated to ``gross``, rounded half away from 0."""
    numerator = f"{_to_cents('discount_amount')} * {_to_cents(gross)}"
    denominator = _to_cents("so_far_total")
    rounded = (
        f"(2 * abs({numerator}) + abs({denominator})) DIV (2 * abs({denominator}))"
    )
    return f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1) * ({rounded})"


def net_ledger(
    orders: DataFrame, items: DataFrame, variants: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return gross, discount, refund, net revenue, cost and margin for each paid order line.

    An order's discount is prorated by gross. Rounding the running total instead of each share makes
    the shares add up to the cent. If the order's gross is zero, the full discount is allocated to
    its last line. Product, cost and margin are null for an unknown variant.
    """
    paid_orders = deduplicate_by_id(
        orders.filter(IS_PAID), "discount_amount", "placed_at"
    ).selectExpr(
        "id AS order_id", "discount_amount", f"{month_start('placed_at')} AS month"
    )
    lines = deduplicate_by_id(
        items, "order_id", "product_variant_id", "quantity", "line_total"
    )
    running_totals = running_sum(
        lines, "so_far", col("line_total"), ["id"], ["order_id"]
    )
    last_lines = aggregate(
        running_totals.filter("so_far_total = 0"), ["order_id"], last_id="max(id)"
    )
    refunded = returns.filter("action = 'refund'")
    refunds = aggregate(
        deduplicate_by_id(refunded, "order_item_id", "quantity", "unit_refund_amount"),
        ["order_item_id AS id"],
        refund=money_sum("quantity * unit_refund_amount"),
        returned="sum(quantity)",
    )
    costs = variants.selectExpr("id AS product_variant_id", "product_id", "cost_price")

    discount_cents = f"""IF(
        so_far_total = 0,
        IF(id = last_id, {_to_cents("discount_amount")}, 0),
        {_prorated_discount_sql("so_far")} - {_prorated_discount_sql("so_far - line_total")}
    )"""
    return (
        running_totals.join(splittable(paid_orders, "order_id"), "order_id")
        .transform(splittable, "order_id")
        .join(splittable(last_lines, "order_id"), "order_id", "left")
        .join(refunds, "id", "left")
        .join(costs, "product_variant_id", "left")
        .fillna(0, ["refund", "returned"])
        .selectExpr(
            "id AS line_id",
            "order_id",
            "month",
            "product_id",
            "line_total AS gross",
            f"CAST({discount_cents} * 0.01 AS {MONEY_SUM}) AS discount",
            "refund",
            f"CAST(gross - discount - refund AS {MONEY_SUM}) AS net_revenue",
            f"CAST(cost_price * (quantity - returned) AS {MONEY_SUM}) AS cost",
            f"CAST(net_revenue - cost AS {MONEY_SUM}) AS margin",
        )
    )
