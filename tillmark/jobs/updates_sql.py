"""DuckDB reference queries that fully recompute the results of ``tillmark.jobs.updates``."""

from tillmark.jobs.shared_sql import LINES_CTE

ORDERS_UPSERT = """
SELECT * EXCLUDE (received_at) FROM (FROM shop_orders UNION ALL BY NAME FROM order_feed)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, feed_id DESC NULLS LAST) = 1
"""

DAILY_SALES_INCREMENTAL = f"""
WITH states AS (
    SELECT is_new, CAST(placed_at AS DATE) AS day, if(channel = 'pos', total, 0) AS amount
    FROM (SELECT DISTINCT false AS is_new, * FROM shop_orders
          UNION ALL BY NAME
          SELECT true AS is_new, * FROM ({ORDERS_UPSERT}))
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM states
)
SELECT day, coalesce(sum(amount) FILTER (NOT is_new), 0) AS sales_before,
       coalesce(sum(amount) FILTER (is_new), 0) AS sales_after,
       sales_before <> sales_after AS changed
FROM calendar LEFT JOIN states USING (day) GROUP BY day
"""

SIMILARITY_INCREMENTAL = f"""
WITH {LINES_CTE},
purchases AS (
    SELECT customer_id, product_id, min(placed_at) < DATE '2026-12-01' AS is_old,
           count(*) OVER (PARTITION BY product_id) AS n
    FROM lines GROUP BY customer_id, product_id
)
SELECT a.product_id AS item, b.product_id AS neighbor,
       count(*) FILTER (a.is_old AND b.is_old) AS shared_before, count(*) AS shared_after,
       count(*) / sqrt(a.n * b.n) AS similarity
FROM purchases a JOIN purchases b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING shared_after > shared_before
"""
