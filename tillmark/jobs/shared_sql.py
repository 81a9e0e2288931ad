"""Common table expressions that the DuckDB statements of the jobs are built from.

The statements spell each result out in the most direct way, with no regard for scale, so that they
can serve as an independent check.
"""

from tillmark.jobs import CAMPAIGN_PRODUCT

LINES_CTE = """
lines AS (
    SELECT i.id AS line_id, i.order_id, i.product_variant_id, i.quantity, i.line_total,
           o.customer_id, o.channel, o.status, o.placed_at,
           CAST(date_trunc('month', o.placed_at) AS DATE) AS month, v.product_id
    FROM order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
),
listed_lines AS (
    SELECT lines.*, p.name AS product_name, p.category_id
    FROM lines JOIN products p ON p.id = lines.product_id
)"""

CALENDAR_CTE = """
calendar AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT CAST(min(placed_at) AS DATE) AS first_day, CAST(max(placed_at) AS DATE) AS last_day
          FROM shop_orders)
)"""

DAY_NAME_EXPR = """['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
               'Sábado', 'Domingo'][isodow(day)]"""

STOCK_CTE = """
stock AS (
    SELECT v.product_id, sum(s.quantity_on_hand) AS on_hand
    FROM stock_levels s JOIN product_variants v ON v.id = s.product_variant_id
    GROUP BY ALL
)"""

CAMPAIGN_PRODUCT_ID_SQL = (
    f"(SELECT min(id) FROM products WHERE name = '{CAMPAIGN_PRODUCT}')"
)
