"""DuckDB SQL equivalents of the jobs in ``tillmark.jobs.loyalty``."""

from tillmark.jobs.shared_sql import LINES_CTE

_LOYAL = f"""{LINES_CTE},
breadth AS (
    SELECT customer_id, count(DISTINCT category_id) AS category_count FROM listed_lines GROUP BY ALL
),
metrics AS (
    SELECT customer_id, count(*) AS order_count, sum(total) AS revenue,
           sum(CAST(total * 100 AS BIGINT)) / (100 * count(*)) AS avg_ticket, category_count
    FROM shop_orders JOIN breadth USING (customer_id)
    GROUP BY ALL
),
loyal AS (
    SELECT *, row_number() OVER (ORDER BY avg_ticket DESC, customer_id) AS rank
    FROM metrics WHERE category_count >= 13
    QUALIFY rank <= 10
)"""

CUSTOMER_METRICS = f"WITH {_LOYAL} SELECT * FROM metrics"

LOYAL_CUSTOMERS = f"""
WITH {_LOYAL}
SELECT customer_id, rank, order_count, revenue, avg_ticket, category_count FROM loyal
"""

LOYAL_TOP_CATEGORY = f"""
WITH {_LOYAL}
SELECT category_id, c.name AS category_name, CAST(sum(quantity) AS BIGINT) AS units
FROM listed_lines JOIN categories c ON c.id = category_id
WHERE customer_id IN (SELECT customer_id FROM loyal)
GROUP BY ALL ORDER BY units DESC, category_id LIMIT 1
"""

LOYAL_CATEGORY_MIX = f"""
WITH {_LOYAL},
sold AS (
    SELECT category_id, c.name AS category_name, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(if(loyal.rank IS NULL, 0, quantity)) AS BIGINT) AS loyal_units
    FROM listed_lines JOIN categories c ON c.id = category_id LEFT JOIN loyal USING (customer_id)
    GROUP BY ALL
)
SELECT *, units / nullif(sum(units) OVER (), 0) AS share,
       loyal_units / nullif(sum(loyal_units) OVER (), 0) AS loyal_share
FROM sold
"""

LOYAL_LOOKALIKES = f"""
WITH {_LOYAL},
mix AS (SELECT customer_id, category_id, sum(quantity) AS units FROM listed_lines GROUP BY ALL),
lengths AS (
    SELECT customer_id, sqrt(sum(units * units)) AS size FROM mix GROUP BY ALL HAVING size > 0
),
dots AS (
    SELECT a.customer_id, b.customer_id AS model, sum(a.units * b.units) AS dot
    FROM mix a JOIN mix b USING (category_id)
    WHERE b.customer_id IN (SELECT customer_id FROM loyal)
    GROUP BY ALL
),
cosines AS (
    SELECT a.customer_id, b.customer_id AS model, coalesce(dot, 0) / (a.size * b.size) AS cosine
    FROM lengths a CROSS JOIN lengths b
    LEFT JOIN dots ON dots.customer_id = a.customer_id AND dots.model = b.customer_id
    WHERE b.customer_id IN (SELECT customer_id FROM loyal)
      AND a.customer_id NOT IN (SELECT customer_id FROM loyal)
    QUALIFY cosine >= max(cosine) OVER (PARTITION BY a.customer_id) - 1e-12
)
SELECT customer_id, min(model) AS loyal_customer_id, max(cosine) AS similarity
FROM cosines GROUP BY ALL
"""

LOYAL_CUSTOMERS_BY_STORE = f"""
WITH {_LOYAL},
homes AS (
    SELECT customer_id, location_id FROM shop_orders WHERE channel = 'pos'
    GROUP BY customer_id, location_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, location_id) = 1
)
SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY avg_ticket DESC, customer_id) AS rank,
       customer_id, avg_ticket, category_count
FROM metrics JOIN homes USING (customer_id)
WHERE category_count >= 13
QUALIFY rank <= 10
"""

LOYAL_CUSTOMERS_BY_THRESHOLD = f"""
WITH {_LOYAL}
SELECT min_categories,
       row_number() OVER (PARTITION BY min_categories ORDER BY avg_ticket DESC, customer_id)
           AS rank,
       customer_id, order_count, avg_ticket, category_count
FROM (SELECT *, unnest(generate_series(1, category_count)) AS min_categories FROM metrics)
QUALIFY rank <= 10
"""

LOYAL_CUSTOMERS_HISTORY = f"""
WITH {LINES_CTE},
months AS (
    SELECT CAST(unnest(generate_series(opened, latest, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM (SELECT date_trunc('month', min(placed_at)) AS opened, max(placed_at) AS latest
          FROM shop_orders)
),
spend AS (
    SELECT month, customer_id, count(*) AS order_count,
           sum(CAST(total * 100 AS BIGINT)) / (100 * count(*)) AS avg_ticket
    FROM months JOIN shop_orders ON date_trunc('month', placed_at) <= month
    GROUP BY ALL
),
breadth AS (
    SELECT m.month, customer_id, count(DISTINCT category_id) AS category_count
    FROM months m JOIN listed_lines l ON l.month <= m.month
    GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY avg_ticket DESC, customer_id) AS rank,
       customer_id, order_count, avg_ticket, category_count
FROM spend JOIN breadth USING (month, customer_id)
WHERE category_count >= 13
QUALIFY rank <= 10
"""

LOYAL_CUSTOMERS_PAID_ONLY = f"""
WITH {LINES_CTE},
scopes(paid_only) AS (VALUES (false), (true)),
broad AS (
    SELECT paid_only, customer_id FROM listed_lines, scopes WHERE NOT paid_only OR status = 'paid'
    GROUP BY ALL HAVING count(DISTINCT category_id) >= 13
),
tickets AS (
    SELECT paid_only, customer_id, sum(CAST(total * 100 AS BIGINT)) / (100 * count(*)) AS ticket
    FROM shop_orders JOIN broad USING (customer_id) WHERE NOT paid_only OR status = 'paid'
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY paid_only ORDER BY ticket DESC, customer_id) AS rank
    FROM tickets
)
SELECT customer_id,
       max(rank) FILTER (NOT paid_only) AS rank_all,
       max(ticket) FILTER (NOT paid_only) AS avg_ticket_all,
       max(rank) FILTER (paid_only) AS rank_paid,
       max(ticket) FILTER (paid_only) AS avg_ticket_paid
FROM ranked GROUP BY ALL HAVING min(rank) <= 10
"""

CATEGORY_GAP_OFFERS = f"""
WITH {_LOYAL},
offers AS (
    SELECT l.category_id, product_id, product_name, count(DISTINCT customer_id) AS buyers
    FROM listed_lines l JOIN products p ON p.id = product_id
    WHERE p.is_active AND l.category_id IN (SELECT id FROM categories)
    GROUP BY l.category_id, product_id, product_name
    QUALIFY row_number() OVER (PARTITION BY l.category_id ORDER BY buyers DESC, product_id) = 1
)
SELECT customer_id, category_id, category_count, product_id, product_name, buyers
FROM breadth b, offers o
WHERE category_count BETWEEN 10 AND 12
  AND NOT EXISTS (
      FROM listed_lines l WHERE l.customer_id = b.customer_id AND l.category_id = o.category_id
  )
"""

DUPLICATE_CUSTOMER_ACCOUNTS = f"""
WITH {LINES_CTE},
breadth AS (
    SELECT tax_id, count(DISTINCT category_id) AS categories
    FROM listed_lines JOIN customers c ON c.id = customer_id GROUP BY ALL
)
SELECT tax_id, count(DISTINCT c.id) AS account_count, min(c.id) AS min_id,
       count(o.id) AS order_count, coalesce(sum(total), 0) AS revenue, avg(total) AS avg_ticket,
       coalesce(max(categories), 0) AS category_count
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.id LEFT JOIN breadth USING (tax_id)
GROUP BY tax_id HAVING account_count > 1
"""

CUSTOMER_RETENTION = """
WITH starts AS (
    SELECT customer_id, CAST(date_trunc('month', min(placed_at)) AS DATE) AS first_month
    FROM shop_orders GROUP BY ALL
),
sizes AS (SELECT first_month, count(*) AS joined FROM starts GROUP BY ALL),
grid AS (
    SELECT *, unnest(range(
        date_diff('month', first_month, (SELECT max(placed_at) FROM shop_orders)) + 1
    )) AS months_later
    FROM sizes
),
placed AS (
    SELECT *, date_diff('month', first_month, placed_at) AS months_later
    FROM shop_orders JOIN starts USING (customer_id)
)
SELECT first_month, months_later, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(total), 0) AS revenue, active_customers / max(joined) AS retained_share
FROM grid LEFT JOIN placed USING (first_month, months_later) GROUP BY ALL
"""

# Input features for customer segmentation.
CATEGORY_MIX = f"""
WITH {LINES_CTE}
SELECT customer_id, category_id, sum(quantity) AS units FROM listed_lines GROUP BY ALL
"""

# The columns of ``repeat_purchase_propensity`` that can be computed exactly, without the model.
CUSTOMER_RECENCY = """
SELECT customer_id, count(*) FILTER (year(placed_at) < 2026) AS order_count,
       DATE '2026-01-01' - CAST(max(placed_at) FILTER (year(placed_at) < 2026) AS DATE)
           AS days_since_last,
       bool_or(year(placed_at) = 2026 AND quarter(placed_at) = 1) AS ordered_again
FROM shop_orders GROUP BY customer_id HAVING order_count > 0
"""
