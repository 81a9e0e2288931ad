"""DuckDB reference queries for ``tillmark.jobs.audits``."""

from tillmark.jobs.audits import CODE_COLUMNS, FACT_MEASURES, LINKS, TABLES
from tillmark.jobs.shared_sql import LINES_CTE

ORDERS_PROFILE_REPORT = """
WITH whole AS (
    SELECT count(*) AS row_count,
           (SELECT len([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) FROM shop_orders))
               AS column_count,
           min(created_at) AS first_ts, max(created_at) AS last_ts,
           CAST(min(total) AS DOUBLE) AS min_value, CAST(max(total) AS DOUBLE) AS max_value,
           avg(total) AS avg_value
    FROM shop_orders
),
statuses AS (
    SELECT status, row_number() OVER (ORDER BY count(*) DESC, status) AS rank,
           count(*) AS status_count
    FROM shop_orders GROUP BY status
)
SELECT * FROM statuses, whole
"""

ORDER_STATUS_SHARES = """
WITH periods AS (
    SELECT unnest([strftime(placed_at, '%Y-%m'), 'all']) AS period, status, total FROM shop_orders
)
SELECT period, status, count(*) AS row_count, count(*) / sum(count(*)) OVER same AS share,
       sum(total) AS revenue, sum(total) / nullif(sum(sum(total)) OVER same, 0) AS revenue_share
FROM periods GROUP BY period, status WINDOW same AS (PARTITION BY period)
"""

NULL_PROFILE = "UNION ALL".join(rf"""
    SELECT '{table}' AS table_name, column_name, counts[1] AS row_count, counts[2] AS null_count,
           counts[2] / nullif(counts[1], 0) AS null_share, counts[3] AS blank_count
    FROM (
        SELECT [count(*), count(*) - count(COLUMNS(*)),
                count(nullif(regexp_full_match(COLUMNS(*)::VARCHAR, '[\t-\r\x85\pZ]*'), false))]
        FROM {table}
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    """ for table in TABLES)

CODE_SPELLING_AUDIT = "UNION ALL".join(rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
           first({column}) OVER (PARTITION BY plain ORDER BY count(*) DESC, {column})
               AS usual_value,
           count(*) AS row_count, sum({FACT_MEASURES[table]}) AS amount
    FROM (SELECT *, lower(regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
                 AS plain FROM {table})
    GROUP BY {column}, plain QUALIFY value <> usual_value
    """ for table, columns in CODE_COLUMNS.items() for column in columns)

RECORDING_DELAY_PROFILE = """
SELECT channel, delay_days, count(*) AS order_count, sum(total) AS revenue, recorded_share
FROM (SELECT *, CAST(created_at AS DATE) - CAST(placed_at AS DATE) AS delay_days,
             cume_dist() OVER (PARTITION BY channel ORDER BY delay_days) AS recorded_share
      FROM shop_orders)
GROUP BY ALL
"""

KEY_LINK_AUDIT = "UNION ALL".join(f"""
    SELECT '{child}.{column}' AS link, count(*) AS child_rows,
           count(*) FILTER (orphan) AS orphan_rows,
           count(DISTINCT {column}) FILTER (orphan) AS orphan_keys,
           (SELECT count(*) FROM (SELECT id FROM {parent} EXCEPT SELECT {column} FROM {child}))
               AS unused_parents
    FROM (SELECT {column}, {column} NOT IN (SELECT id FROM {parent}) AS orphan FROM {child})
    """ for child, column, parent in LINKS)

REMOVE_REPEATED_ROWS = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS kept_count,
           count(*) FILTER (nth = 2) AS repeated_ids, coalesce(sum({measure}), 0) AS raw_sum,
           coalesce(sum({measure}) FILTER (nth = 1), 0) AS kept_sum
    FROM (SELECT *, row_number() OVER (PARTITION BY id) AS nth FROM {table})
    """ for table, measure in FACT_MEASURES.items())

ORDER_TOTAL_RECONCILIATION = """
SELECT o.id AS order_id, count(i.id) AS line_count, coalesce(sum(line_total), 0) AS lines_total,
       count(*) FILTER (line_total <> quantity * unit_price) AS bad_lines,
       subtotal - lines_total AS subtotal_gap, total - subtotal + discount_amount AS total_gap
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.id
GROUP BY o.id, subtotal, discount_amount, total
HAVING line_count = 0 OR bad_lines > 0 OR subtotal_gap <> 0 OR total_gap <> 0
"""

PAYMENT_RECONCILIATION = """
WITH balances AS (
    SELECT coalesce(o.id, p.order_id) AS order_id, o.status, o.total,
           count(p.id) AS payment_count, coalesce(sum(amount), 0) AS paid_amount
    FROM (SELECT DISTINCT * FROM shop_orders) o
    FULL JOIN (SELECT DISTINCT * FROM payments WHERE status = 'paid') p ON p.order_id = o.id
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN status IS NULL THEN 'unknown_order'
            WHEN status <> 'paid' THEN 'unexpected_payment'
            WHEN paid_amount < total THEN 'underpaid' ELSE 'overpaid' END AS issue,
       status, total, payment_count, paid_amount
FROM balances WHERE if(status = 'paid', paid_amount <> total, payment_count > 0)
"""

ORDER_TOTAL_DISTRIBUTION = """
WITH kinds AS (
    SELECT coalesce(person_type, 'unknown') AS person_type, total
    FROM shop_orders LEFT JOIN customers c ON c.id = customer_id
),
marks AS (
    SELECT person_type, totals[(25 * n + 99) // 100] AS p25, totals[(50 * n + 99) // 100] AS p50,
           totals[(75 * n + 99) // 100] AS p75, totals[(99 * n + 99) // 100] AS p99
    FROM (SELECT person_type, list(total ORDER BY total) AS totals, count(*) AS n
          FROM kinds GROUP BY ALL)
)
SELECT person_type, count(*) AS order_count, min(total) AS min_total, p25, p50, p75, p99,
       max(total) AS max_total, count(*) FILTER (total > 4 * p75 - 3 * p25) AS outlier_count,
       coalesce(sum(total) FILTER (total > 4 * p75 - 3 * p25), 0) AS outlier_revenue
FROM kinds JOIN marks USING (person_type) GROUP BY ALL
"""

DUPLICATE_PRODUCT_NAMES = f"""
WITH {LINES_CTE},
sold AS (
    SELECT name, id, coalesce(sum(quantity), 0) AS units
    FROM products LEFT JOIN lines ON product_id = id GROUP BY ALL
)
SELECT name, count(*) AS id_count, min(id) AS min_id, CAST(sum(units) AS BIGINT) AS units,
       CAST(arg_min(units, id) AS BIGINT) AS first_id_units
FROM sold GROUP BY name HAVING id_count > 1
"""

# Two strings are one edit apart if their prefixes and suffixes match around a single position.
NEAR_DUPLICATE_PRODUCT_NAMES = """
WITH spellings AS (
    SELECT name, min(id) AS id, lower(trim(name, ' ')) AS plain, length(plain) AS size
    FROM products GROUP BY name
)
SELECT a.name AS name_a, b.name AS name_b, CAST(a.plain <> b.plain AS INT) AS distance,
       a.id AS id_a, b.id AS id_b
FROM spellings a JOIN spellings b ON a.name < b.name AND abs(a.size - b.size) <= 1
WHERE CASE WHEN levenshtein(a.plain, b.plain) > 4 THEN false
ELSE a.plain = b.plain OR list_bool_or([
    left(a.plain, n) = left(b.plain, n)
    AND right(a.plain, greatest(a.size, b.size) - n - 1)
        = right(b.plain, greatest(a.size, b.size) - n - 1)
    FOR n IN range(greatest(a.size, b.size))
]) END
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in TABLES
)

# Exact sorted totals, used to validate the approximate quantiles.
SORTED_ORDER_TOTALS = """
SELECT channel, period, list(total ORDER BY total) AS totals
FROM (SELECT *, unnest([strftime(placed_at, '%Y-%m'), 'all']) AS period FROM shop_orders)
GROUP BY ALL
"""
