"""DuckDB queries that compute the final results of ``tillmark.streaming.jobs`` from full tables."""

from tillmark.jobs.deliveries_sql import CELLS, validated_records_sql
from tillmark.jobs.shared_sql import LINES_CTE
from tillmark.sources import layouts

STREAM_CSV_INGEST = f"""
WITH {CELLS}
SELECT file_path, count(*) FILTER (outcome = 'loaded') AS loaded_count,
       count(*) FILTER (outcome <> 'loaded') AS rejected_count,
       coalesce(sum(quantity) FILTER (outcome = 'loaded'), 0) AS net_quantity,
       max(occurred_at) FILTER (outcome = 'loaded') AS last_occurred_at
FROM ({validated_records_sql("ends_with(file_path, '/stock_movements.csv')", layouts.STREAMED_MOVEMENTS)})
GROUP BY ALL
"""

STREAM_COLUMN_TYPES = f"WITH {CELLS} SELECT * EXCLUDE (position) FROM column_types"

STREAM_ORDER_STATUS = """
SELECT id, last(status ORDER BY updated_at, feed_id) AS status,
       last(total ORDER BY updated_at, feed_id) AS total, max(updated_at) AS updated_at,
       count(*) AS delivery_count, count(DISTINCT updated_at) AS version_count,
       min(received_at) AS first_received_at
FROM order_feed GROUP BY id
"""

STREAM_DAILY_STORE_SALES = """
SELECT location_id, CAST(placed_at AS DATE) AS day, count(*) AS order_count, sum(total) AS sales,
       count(*) FILTER (CAST(created_at AS DATE) > CAST(placed_at AS DATE)) AS late_orders
FROM (SELECT DISTINCT * FROM shop_orders) WHERE channel = 'pos' GROUP BY ALL
"""

STREAM_LOYAL_CANDIDATES = f"""
WITH {LINES_CTE}
SELECT customer_id, count(*) AS category_count, min(entered) AS first_bought_at,
       list(entered ORDER BY entered)[13] AS qualified_at
FROM (SELECT customer_id, category_id, min(placed_at) AS entered FROM listed_lines GROUP BY ALL)
GROUP BY customer_id HAVING category_count >= 13
"""

STREAM_DEMAND_SURGES = f"""
WITH {LINES_CTE},
demand AS (
    SELECT product_id, month, CAST(sum(quantity) AS BIGINT) AS actual FROM lines GROUP BY ALL
)
SELECT d.product_id, d.month, d.actual, coalesce(sum(h.actual), 0) / 3 AS forecast
FROM demand d
LEFT JOIN demand h
  ON h.product_id = d.product_id AND date_diff('month', h.month, d.month) BETWEEN 1 AND 3
WHERE date_diff('month', (SELECT min(placed_at) FROM shop_orders), d.month) >= 3 AND d.actual >= 10
GROUP BY ALL HAVING 3 * d.actual > 2 * coalesce(sum(h.actual), 0)
"""

STREAM_ORDER_PAYMENT_MATCH = """
SELECT order_id, total, count(*) AS payment_count, sum(amount) AS paid_amount,
       max(paid_at) AS last_paid_at, sum(amount) >= total AS settled
FROM (SELECT DISTINCT * FROM payments) p
JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.id = order_id
WHERE p.status = 'paid' AND paid_at BETWEEN placed_at AND placed_at + INTERVAL 168 HOUR
GROUP BY order_id, total
"""
