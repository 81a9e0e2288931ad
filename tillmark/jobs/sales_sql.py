"""DuckDB reference queries for ``tillmark.jobs.sales``."""

from tillmark.jobs.shared_sql import CALENDAR_CTE, DAY_NAME_EXPR, LINES_CTE

_DAYS = f"""{CALENDAR_CTE},
days AS (
    SELECT day, isodow(day) AS iso_dow, {DAY_NAME_EXPR} AS day_name,
           coalesce(sum(total), 0) AS sales, count(id) > 0 AS active
    FROM calendar LEFT JOIN shop_orders ON CAST(placed_at AS DATE) = day AND channel = 'pos'
    GROUP BY day
)"""

# Requires a ``calendar`` CTE.
_STORE_DAYS = """
sold AS (
    SELECT location_id, CAST(placed_at AS DATE) AS day, sum(total) AS amount
    FROM shop_orders WHERE channel = 'pos' GROUP BY ALL
),
store_days AS (
    SELECT location_id, day, isodow(day) AS iso_dow, coalesce(amount, 0) AS sales, amount
    FROM (SELECT DISTINCT location_id FROM sold) CROSS JOIN calendar
    LEFT JOIN sold USING (location_id, day)
)"""

DAILY_SALES_CALENDAR = f"WITH {_DAYS} SELECT day, iso_dow, day_name, sales FROM days"

WEEKDAY_SALES = f"""
WITH {_DAYS}
SELECT iso_dow, day_name, count(*) AS calendar_days, sum(sales) AS total_sales,
       avg(sales) AS avg_sales, count(*) FILTER (active) AS active_days,
       avg(sales) FILTER (active) AS avg_sales_active_days
FROM days GROUP BY ALL
"""

CHAIN_WEEKDAY_EXTREMES = f"""
SELECT last(iso_dow ORDER BY avg_sales, iso_dow) AS best_dow,
       last(day_name ORDER BY avg_sales, iso_dow) AS best_day, max(avg_sales) AS best_avg,
       last(iso_dow ORDER BY avg_sales DESC, iso_dow) AS worst_dow,
       last(day_name ORDER BY avg_sales DESC, iso_dow) AS worst_day, min(avg_sales) AS worst_avg,
       last(iso_dow ORDER BY naive, iso_dow) FILTER (active_days > 0) AS naive_best_dow,
       last(day_name ORDER BY naive, iso_dow) FILTER (active_days > 0) AS naive_best_day,
       max(naive) AS naive_best_avg
FROM (SELECT *, avg_sales_active_days AS naive FROM ({WEEKDAY_SALES}))
"""

STORE_WEEKDAY_EXTREMES = f"""
WITH {CALENDAR_CTE}, {_STORE_DAYS},
means AS (
    SELECT location_id, iso_dow, sum(CAST(sales * 100 AS BIGINT)) AS cents,
           cents / (100 * count(*)) AS mean, cents / nullif(100 * count(amount), 0) AS naive
    FROM store_days GROUP BY location_id, iso_dow
)
SELECT location_id,
       first(iso_dow ORDER BY mean DESC, iso_dow DESC) AS best_dow, max(mean) AS best_avg,
       first(iso_dow ORDER BY mean, iso_dow DESC) AS worst_dow, min(mean) AS worst_avg,
       first(iso_dow ORDER BY naive DESC NULLS LAST, iso_dow DESC) AS naive_best_dow,
       max(naive) AS naive_best_avg
FROM means GROUP BY ALL
"""

STORE_ZERO_SALE_RUNS = f"""
WITH {CALENDAR_CTE}, {_STORE_DAYS},
runs AS (
    SELECT *, count(amount) OVER (PARTITION BY location_id ORDER BY day) AS run FROM store_days
)
SELECT location_id, min(day) AS first_day, max(day) AS last_day, count(*) AS idle_days
FROM runs WHERE amount IS NULL GROUP BY location_id, run HAVING idle_days >= 7
"""

STORE_DAILY_BACKTEST = f"""
WITH calendar AS (SELECT DATE '2026-01-01' + CAST(range AS INT) AS day FROM range(-21, 90)),
{_STORE_DAYS},
forecasts AS (
    SELECT d.location_id, d.day, d.sales,
           avg(h.sales) FILTER (h.iso_dow = d.iso_dow) AS by_weekday, avg(h.sales) AS plain
    FROM store_days d
    JOIN store_days h ON h.location_id = d.location_id AND d.day - h.day BETWEEN 1 AND 21
    WHERE d.day >= DATE '2026-01-01'
    GROUP BY ALL
)
SELECT location_id, sum(sales) AS actual_total, avg(abs(sales - by_weekday)) AS mae_weekday,
       avg(abs(sales - plain)) AS mae_plain
FROM forecasts GROUP BY ALL
"""

STORE_WEEKDAY_TREND_MODEL = f"""
WITH origin AS (SELECT CAST(min(placed_at) AS DATE) AS first_day FROM shop_orders),
calendar AS (
    SELECT CAST(unnest(generate_series(first_day, DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE)
        AS day
    FROM origin WHERE DATE '2026-01-01' - first_day >= 14
),
{_STORE_DAYS},
points AS (SELECT store_days.*, day - first_day AS t FROM store_days, origin),
centers AS (
    SELECT location_id, iso_dow, avg(t) AS mid_t, avg(sales) AS mid_sales
    FROM points WHERE year(day) < 2026 GROUP BY ALL
),
slopes AS (
    SELECT location_id, regr_slope(sales - mid_sales, t - mid_t) AS slope
    FROM points JOIN centers USING (location_id, iso_dow) WHERE year(day) < 2026 GROUP BY ALL
),
fits AS (
    SELECT location_id, iso_dow, mid_sales - slope * mid_t AS level, slope
    FROM centers JOIN slopes USING (location_id)
)
SELECT location_id, iso_dow, level, slope, avg(abs(sales - level - slope * t)) AS test_mae
FROM fits JOIN points USING (location_id, iso_dow) WHERE year(day) = 2026 GROUP BY ALL
"""

CAMPAIGN_TIMING_BY_CATEGORY = f"""
WITH {LINES_CTE}, {CALENDAR_CTE},
sold AS (
    SELECT category_id, CAST(placed_at AS DATE) AS day, sum(quantity) AS units
    FROM listed_lines GROUP BY ALL
),
means AS (
    SELECT category_id, isodow(day) AS dow, month(day) AS moy,
           avg(coalesce(units, 0)) OVER (PARTITION BY category_id, isodow(day)) AS by_dow,
           avg(coalesce(units, 0)) OVER (PARTITION BY category_id, month(day)) AS by_month
    FROM (SELECT DISTINCT category_id FROM sold) CROSS JOIN calendar
    LEFT JOIN sold USING (category_id, day)
)
SELECT category_id, name AS category_name,
       last(dow ORDER BY by_dow, dow) AS best_dow, max(by_dow) AS best_dow_units,
       last(moy ORDER BY by_month, moy) AS peak_month, max(by_month) AS peak_month_units
FROM means JOIN categories ON id = category_id GROUP BY ALL
"""

CATEGORY_TREE_SALES = f"""
WITH RECURSIVE {LINES_CTE},
below(root, member) AS (
    SELECT id, id FROM categories
    UNION
    SELECT root, id FROM below JOIN categories ON parent_category_id = member
)
SELECT root AS category_id, name AS category_name, count(DISTINCT member) AS subtree_size,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(line_total), 0) AS revenue,
       count(DISTINCT customer_id) AS buyers
FROM below JOIN categories ON id = root LEFT JOIN listed_lines l ON l.category_id = member
GROUP BY root, name
"""

SALES_LINES_TABLE = f"""
WITH {LINES_CTE}
SELECT line_id, order_id, customer_id, channel, status, placed_at, month, product_variant_id,
       product_id, product_name, category_id, name AS category_name, quantity, line_total
FROM listed_lines JOIN categories ON id = category_id
"""

# Exact counts used to validate the approximate distinct buyer counts.
EXACT_DISTINCT_BUYERS = f"""
WITH {LINES_CTE}
SELECT category_id, m.month, count(*) FILTER (l.month = m.month) AS line_count,
       count(DISTINCT customer_id) FILTER (l.month = m.month) AS buyers,
       count(DISTINCT customer_id) AS buyers_12m
FROM (SELECT DISTINCT category_id, month FROM listed_lines) m
JOIN listed_lines l USING (category_id)
WHERE date_diff('month', l.month, m.month) BETWEEN 0 AND 11
GROUP BY category_id, m.month
"""

NET_REVENUE_LEDGER = """
WITH shares AS (
    SELECT i.*, placed_at, (100 * discount_amount)::HUGEINT AS cents,
           cents * (100 * sum(line_total) OVER (same_order ORDER BY i.id))::HUGEINT AS part,
           (100 * sum(line_total) OVER same_order)::HUGEINT AS whole,
           i.id = max(i.id) OVER same_order AS is_last
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN (SELECT DISTINCT * FROM shop_orders WHERE status = 'paid') o ON o.id = i.order_id
    WINDOW same_order AS (PARTITION BY order_id)
),
running AS (
    SELECT *, CASE WHEN whole = 0 THEN if(is_last, cents, 0)
        ELSE sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole)))
    END AS given
    FROM shares
),
refunds AS (
    SELECT order_item_id AS id, round(sum(quantity * unit_refund_amount), 2) AS paid_back,
           sum(quantity) AS returned
    FROM (SELECT DISTINCT * FROM return_items) WHERE action = 'refund' GROUP BY 1
)
SELECT l.id AS line_id, order_id, date_trunc('month', placed_at)::DATE AS month, product_id,
       line_total AS gross,
       (given - lag(given, 1, 0) OVER (PARTITION BY order_id ORDER BY l.id))::BIGINT * 0.01
           AS discount,
       coalesce(paid_back, 0) AS refund, gross - discount - refund AS net_revenue,
       round(cost_price * (quantity - coalesce(returned, 0)), 2) AS cost,
       net_revenue - cost AS margin
FROM running l LEFT JOIN refunds r ON r.id = l.id
LEFT JOIN product_variants v ON v.id = l.product_variant_id
"""
