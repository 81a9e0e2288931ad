"""DuckDB SQL equivalents of ``tillmark.jobs.inventory``, run on the archived first delivery."""

from pyspark.sql.types import StructType

from tillmark.jobs.deliveries_sql import CELLS, validated_records_sql
from tillmark.jobs.inventory import PURCHASING_TABLES
from tillmark.sources import layouts


def _latest_records_cte(table: str, layout: StructType) -> str:
    records_sql = validated_records_sql(
        f"file_path ILIKE 'initial/{table}.csv'", layout
    )
    dedup_clause = "QUALIFY record_id = max(record_id) OVER (PARTITION BY id)" * (
        "id" in layout.names
    )
    return f"raw_{table} AS (SELECT * FROM ({records_sql}) {dedup_clause})"


STOCKOUT_PERIODS = f"""
WITH {CELLS},
{_latest_records_cte("stock_movements", layouts.STOCK_MOVEMENTS)},
{_latest_records_cte("stock_levels", layouts.STOCK_LEVELS)},
days AS (
    SELECT unnest(generate_series(min(occurred_at)::DATE, max(occurred_at), INTERVAL 1 DAY))::DATE
           AS day
    FROM raw_stock_movements
),
held AS (
    SELECT product_variant_id, sum(units) AS units
    FROM (SELECT product_variant_id, quantity_on_hand AS units FROM raw_stock_levels
          UNION ALL SELECT product_variant_id, 0 FROM raw_stock_movements) GROUP BY ALL
),
moved AS (
    SELECT product_variant_id, occurred_at::DATE AS day, sum(quantity) AS change
    FROM raw_stock_movements GROUP BY ALL
),
sold_out AS (
    SELECT product_variant_id, day, units - coalesce(sum(change) OVER (
        PARTITION BY product_variant_id ORDER BY day
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 0) AS stock
    FROM (FROM held, days) LEFT JOIN moved USING (product_variant_id, day) QUALIFY stock <= 0
)
SELECT product_variant_id, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       min(stock) AS lowest_stock, max(day) = (SELECT max(day) FROM days) AS ongoing
FROM (SELECT *, day - row_number() OVER (PARTITION BY product_variant_id ORDER BY day)::INT AS run
      FROM sold_out)
GROUP BY product_variant_id, run
"""

PURCHASE_LIST = f"""
WITH {CELLS},
{", ".join(_latest_records_cte(*table) for table in PURCHASING_TABLES.items())},
best AS (
    FROM raw_product_suppliers QUALIFY 1 = row_number() OVER (
        PARTITION BY product_variant_id
        ORDER BY is_preferred DESC, last_quoted_cost, lead_time_days, supplier_id)
),
sold AS (
    SELECT product_variant_id, sum(quantity) AS units
    FROM raw_order_items i JOIN raw_orders o ON o.id = i.order_id
    WHERE date_diff('month', placed_at, (SELECT max(placed_at) FROM raw_orders)) < 3 GROUP BY ALL
),
held AS (
    SELECT product_variant_id, sum(quantity_on_hand) AS units FROM raw_stock_levels GROUP BY 1
),
owed AS (
    SELECT product_variant_id, sum(greatest(0, quantity_ordered - (
        SELECT coalesce(sum(quantity_received), 0) FROM raw_goods_receipt_items
        WHERE purchase_order_item_id = i.id))) AS units
    FROM raw_purchase_order_items i
    WHERE purchase_order_id IN (SELECT id FROM raw_purchase_orders WHERE status = 'sent') GROUP BY 1
)
SELECT product_variant_id, supplier_id, lead_time_days, coalesce(sold.units, 0) / 3 AS forecast,
       coalesce(held.units, 0) AS on_hand, coalesce(owed.units, 0) AS on_order,
       greatest(0, ceil(round(
           forecast * (1 + coalesce(lead_time_days, 0) / 30) - on_hand - on_order, 7
       )))::BIGINT AS order_units
FROM (SELECT id AS product_variant_id FROM raw_product_variants)
LEFT JOIN best USING (product_variant_id) LEFT JOIN sold USING (product_variant_id)
LEFT JOIN held USING (product_variant_id) LEFT JOIN owed USING (product_variant_id)
"""
