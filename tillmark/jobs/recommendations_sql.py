"""DuckDB reference queries for ``tillmark.jobs.recommendations``."""

from tillmark.jobs.shared_sql import LINES_CTE, STOCK_CTE, CAMPAIGN_PRODUCT_ID_SQL

_PURCHASES = (
    f"{LINES_CTE}, purchases AS (SELECT DISTINCT customer_id, product_id FROM lines)"
)

# Requires a ``purchases`` CTE.
_SIMILARITY = """
buyers AS (SELECT product_id, count(*) AS n FROM purchases GROUP BY ALL),
pairs AS (
    SELECT item, neighbor, shared_buyers, i.n AS item_buyers, j.n AS neighbor_buyers,
           sqrt(shared_buyers * shared_buyers / (i.n * j.n)) AS similarity
    FROM (SELECT a.product_id AS item, b.product_id AS neighbor, count(*) AS shared_buyers
          FROM purchases a JOIN purchases b USING (customer_id) GROUP BY ALL)
    JOIN buyers i ON i.product_id = item JOIN buyers j ON j.product_id = neighbor
    WHERE item <> neighbor
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, neighbor) AS rank
    FROM pairs QUALIFY rank <= 5
),
suggestions AS (
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, neighbor) AS rank,
           neighbor AS product_id, score, because_of
    FROM (SELECT customer_id, neighbor, max(similarity) AS score,
                 first(item ORDER BY similarity DESC, item) AS because_of
          FROM purchases p JOIN nearest ON item = product_id
          WHERE NOT EXISTS (
              FROM purchases own WHERE own.customer_id = p.customer_id AND own.product_id = neighbor
          )
          GROUP BY ALL)
    QUALIFY rank <= 5
)"""

_TOP_FIVE = f"""
WITH {_PURCHASES}, {_SIMILARITY},
dense AS (
    SELECT i.product_id AS item, j.product_id AS neighbor, coalesce(similarity, 0) AS similarity
    FROM buyers i JOIN buyers j ON i.product_id <> j.product_id AND {{wanted}}
    LEFT JOIN pairs ON pairs.item = i.product_id AND pairs.neighbor = j.product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, neighbor) AS rank
    FROM dense QUALIFY rank <= 5
)
SELECT item, coalesce(a.name, '?') AS item_name, neighbor, coalesce(b.name, '?') AS neighbor_name,
       similarity, rank
FROM ranked LEFT JOIN products a ON a.id = item LEFT JOIN products b ON b.id = neighbor
"""

_BASKETS = f"""{LINES_CTE},
baskets AS (SELECT DISTINCT order_id, product_id FROM lines),
total AS (SELECT count(DISTINCT order_id) AS all_orders FROM baskets)"""

PURCHASE_INTERACTIONS = f"WITH {_PURCHASES} SELECT * FROM purchases"

INTERACTION_MATRIX_SHAPE = f"""
WITH {_PURCHASES}
SELECT count(DISTINCT customer_id) AS user_count, count(DISTINCT product_id) AS item_count,
       count(*) AS interaction_count, count(*) / nullif(user_count * item_count, 0) AS density,
       max(items) AS max_items_per_user, max(users) AS max_users_per_item
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS items,
             count(*) OVER (PARTITION BY product_id) AS users
      FROM purchases)
"""

PRODUCT_SIMILARITY_MATRIX = f"""
WITH {_PURCHASES}, {_SIMILARITY} SELECT * FROM pairs WHERE item < neighbor
"""

STRONG_PRODUCT_PAIRS = f"""
WITH {_PURCHASES}, {_SIMILARITY}
SELECT item, neighbor, shared_buyers, similarity FROM pairs
WHERE item < neighbor AND least(item_buyers, neighbor_buyers) >= 3
  AND 4 * shared_buyers * shared_buyers >= item_buyers * neighbor_buyers
"""

SIMILAR_PRODUCTS = _TOP_FIVE.format(wanted=f"i.product_id = {CAMPAIGN_PRODUCT_ID_SQL}")

CATALOG_RECOMMENDATIONS = _TOP_FIVE.format(wanted="true")

CUSTOMER_RECOMMENDATIONS = f"WITH {_PURCHASES}, {_SIMILARITY} SELECT * FROM suggestions"

CROSS_SELL_AUDIENCE = f"""
WITH {_PURCHASES}, {_SIMILARITY},
audience AS (
    SELECT customer_id, max(placed_at) AS last_bought_at FROM lines
    WHERE product_id = {CAMPAIGN_PRODUCT_ID_SQL} AND customer_id IN (SELECT id FROM customers WHERE is_active)
    GROUP BY ALL
)
SELECT customer_id, neighbor AS product_id, similarity, rank, last_bought_at
FROM audience a, nearest
WHERE item = {CAMPAIGN_PRODUCT_ID_SQL}
  AND NOT EXISTS (FROM purchases p WHERE p.customer_id = a.customer_id AND p.product_id = neighbor)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rank) = 1
"""

IN_STOCK_CROSS_CATEGORY_RECOMMENDATIONS = f"""
WITH {_PURCHASES}, {_SIMILARITY}, {STOCK_CTE}
SELECT item, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, neighbor) AS rank,
       neighbor, b.category_id AS neighbor_category_id, on_hand, similarity
FROM pairs JOIN products a ON a.id = item JOIN products b ON b.id = neighbor
JOIN stock ON stock.product_id = neighbor
WHERE a.category_id <> b.category_id AND b.is_active AND on_hand > 0
QUALIFY rank <= 5
"""

RECOMMENDATION_HOLDOUT = f"""
WITH {LINES_CTE},
purchases AS (SELECT DISTINCT customer_id, product_id FROM lines WHERE year(placed_at) < 2026),
later AS (SELECT customer_id, product_id FROM lines EXCEPT FROM purchases),
judged AS (SELECT customer_id FROM purchases INTERSECT SELECT customer_id FROM later),
{_SIMILARITY},
offered AS (
    SELECT 'cosine' AS method, customer_id, product_id
    FROM suggestions JOIN judged USING (customer_id)
    UNION ALL
    SELECT 'popular', customer_id, product_id
    FROM (FROM judged, buyers) ANTI JOIN purchases USING (customer_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) <= 5
),
methods AS (SELECT unnest(['cosine', 'popular']) AS method, count(*) AS customer_count FROM judged)
SELECT method, customer_count, count(o.product_id) AS suggested, count(l.product_id) AS hits,
       count(DISTINCT l.customer_id) / nullif(customer_count, 0) AS hit_rate
FROM methods LEFT JOIN offered o USING (method)
LEFT JOIN later l ON l.customer_id = o.customer_id AND l.product_id = o.product_id
GROUP BY method, customer_count
"""

BASKET_PAIR_RULES = f"""
WITH {_BASKETS},
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM baskets)
SELECT a.product_id AS item, b.product_id AS companion, count(*) AS pair_orders,
       a.n AS item_orders, b.n AS companion_orders, count(*) / a.n AS confidence,
       confidence / (b.n / all_orders) AS lift
FROM sized a JOIN sized b USING (order_id), total
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n, all_orders HAVING pair_orders >= 5
"""

FREQUENT_BUNDLES = f"""
WITH RECURSIVE {_BASKETS},
found(order_id, members) AS (
    SELECT order_id, [product_id] FROM baskets
    UNION ALL
    SELECT order_id, list_append(members, product_id)
    FROM found JOIN baskets USING (order_id)
    WHERE product_id > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 10
)
SELECT array_to_string(members, ',') AS bundle, len(members) AS bundle_size,
       count(*) AS order_count, count(*) / all_orders AS support
FROM found, total WHERE len(members) > 1 GROUP BY members, all_orders
"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE {_PURCHASES}, {_SIMILARITY},
links AS MATERIALIZED (
    SELECT a.item, a.neighbor
    FROM nearest a JOIN nearest b ON (a.item, a.neighbor) = (b.neighbor, b.item)
),
reach(product_id, origin) AS (
    SELECT product_id, product_id FROM buyers
    UNION
    SELECT neighbor, origin FROM reach JOIN links ON item = product_id WHERE origin < neighbor
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE item = product_id) AS link_count
FROM (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY ALL)
"""

_WALK_STEPS = ",".join(f"""
    step_{step} AS (
        SELECT product_id,
               0.85 * sum(received / items) + if(product_id = {CAMPAIGN_PRODUCT_ID_SQL}, 0.15, 0) AS score
        FROM (SELECT customer_id, sum(score / users) AS received
              FROM step_{step - 1} JOIN edges USING (product_id) GROUP BY ALL)
        JOIN edges USING (customer_id) GROUP BY product_id
    )""" for step in range(1, 11))

RANDOM_WALK_RECOMMENDATIONS = f"""
WITH {_PURCHASES},
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS items,
           count(*) OVER (PARTITION BY product_id) AS users
    FROM purchases
),
step_0 AS (SELECT {CAMPAIGN_PRODUCT_ID_SQL} AS product_id, 1::DOUBLE AS score),
{_WALK_STEPS}
SELECT * FROM step_10
"""

# Ground truth for evaluating the trained model's recommendations.
KNOWN_AND_NEW_PURCHASES = f"""
WITH {LINES_CTE}
SELECT customer_id, product_id, year(min(placed_at)) < 2026 AS is_known FROM lines GROUP BY ALL
"""
