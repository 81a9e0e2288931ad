"""DuckDB SQL equivalents of the jobs in ``tillmark.jobs.demand``."""

from tillmark.jobs import FORECAST_PRODUCT
from tillmark.jobs.shared_sql import LINES_CTE, STOCK_CTE

_MONTHS = """
months AS (
    SELECT CAST(unnest(generate_series(opened, TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE)
        AS month
    FROM (SELECT date_trunc('month', min(placed_at)) AS opened FROM shop_orders)
)"""

_NAMED_BACKTEST = f"""{LINES_CTE}, {_MONTHS},
series AS (
    SELECT month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS actual
    FROM months
    LEFT JOIN (FROM listed_lines WHERE product_name = '{FORECAST_PRODUCT}') USING (month)
    GROUP BY ALL
),
backtest AS (
    SELECT month, actual,
           CASE WHEN year(month) = 2026 AND count(*) OVER earlier = 3
                THEN avg(actual) OVER earlier END AS forecast,
           if(year(month) = 2026, 'test', 'train') AS split
    FROM series WINDOW earlier AS (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)"""

# Requires the ``lines`` and ``months`` CTEs.
_PRODUCT_SERIES = """
series AS (
    SELECT product_id, month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS actual
    FROM (SELECT DISTINCT product_id FROM lines) CROSS JOIN months
    LEFT JOIN lines USING (product_id, month)
    GROUP BY ALL
),
known AS (
    FROM series WHERE product_id IN (SELECT product_id FROM lines WHERE year(month) < 2026)
)"""

_SINCE_2023 = f"""{LINES_CTE},
months AS (
    SELECT CAST(DATE '2023-01-01' + to_months(CAST(range AS INT)) AS DATE) AS month FROM range(39)
),
{_PRODUCT_SERIES}"""

PUBLISH_FORECAST_TABLE = f"WITH {_NAMED_BACKTEST} SELECT * FROM backtest"

RECENT_PRODUCT_DEMAND = f"""
WITH {_NAMED_BACKTEST}
SELECT month, actual, forecast, abs(actual - forecast) AS abs_error, split
FROM backtest WHERE month >= DATE '2025-04-01'
"""

DEMAND_FORECAST_SCORE = f"""
WITH {_NAMED_BACKTEST}
SELECT CASE WHEN count(forecast) = 3 THEN avg(abs(actual - forecast)) END AS mae,
       CASE WHEN count(forecast) = 3 THEN CAST(sum(forecast) AS BIGINT) END AS forecast_total,
       CAST(coalesce(sum(actual), 0) AS BIGINT) AS actual_total
FROM backtest WHERE split = 'test'
"""

CATALOG_DEMAND_SERIES = (
    f"WITH {LINES_CTE}, {_MONTHS}, {_PRODUCT_SERIES} SELECT * FROM series"
)

CATEGORY_RECENT_DEMAND = f"""
WITH {LINES_CTE}, {_MONTHS},
series AS (
    SELECT category_id, month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS actual
    FROM (SELECT DISTINCT category_id FROM listed_lines) CROSS JOIN months
    LEFT JOIN listed_lines USING (category_id, month)
    GROUP BY ALL
)
SELECT s.*, past.actual AS year_before, s.month >= DATE '2025-04-01' AS in_last_12
FROM series s
LEFT JOIN series past ON past.category_id = s.category_id AND past.month + INTERVAL 1 YEAR = s.month
WHERE year(s.month) >= 2025
"""

DEMAND_PATTERN_CLASSES = f"""
WITH {LINES_CTE},
sold AS (SELECT product_id, month, sum(quantity) AS units FROM lines GROUP BY ALL HAVING units > 0),
figures AS (
    SELECT product_id, count(*) AS selling_months,
           date_diff('month', min(month), (SELECT max(placed_at) FROM shop_orders)) + 1 AS span,
           var_pop(units) / avg(units) ** 2 AS variation,
           100 * count(*) * sum(units * units) >= 149 * sum(units) * sum(units) AS uneven
    FROM sold GROUP BY product_id
)
SELECT product_id, selling_months, span / selling_months AS mean_interval, variation,
       CASE WHEN 100 * span >= 132 * selling_months THEN if(uneven, 'lumpy', 'intermittent')
            ELSE if(uneven, 'erratic', 'smooth') END AS pattern
FROM figures
"""

PRODUCT_REVENUE_CLASSES = f"""
WITH {LINES_CTE},
earned AS (
    SELECT product_id, sum(line_total) AS revenue, sum(sum(line_total)) OVER () AS whole,
           sum(sum(line_total)) OVER (ORDER BY sum(line_total) DESC, product_id) AS reached
    FROM lines GROUP BY product_id HAVING revenue > 0
)
SELECT product_id, revenue, reached / whole AS cumulative_share,
       CASE WHEN reached - revenue < 0.8 * whole THEN 'A'
            WHEN reached - revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS revenue_class
FROM earned
UNION ALL
SELECT product_id, sum(line_total) AS revenue, NULL, 'C' FROM lines GROUP BY 1 HAVING revenue <= 0
"""

NET_DEMAND_AFTER_RETURNS = f"""
WITH {LINES_CTE},
refunded AS (
    SELECT l.*, (SELECT coalesce(sum(r.quantity), 0) FROM (SELECT DISTINCT * FROM return_items) r
                 WHERE r.order_item_id = l.line_id AND r.action = 'refund') AS back
    FROM (SELECT DISTINCT * FROM lines) l
)
SELECT product_id, month, CAST(sum(quantity) AS BIGINT) AS units, sum(back) AS refunded_units,
       sum(quantity - back) AS net_units
FROM refunded GROUP BY ALL
"""

CATALOG_FORECAST_BACKTEST = f"""
WITH {LINES_CTE},
tests(target) AS (VALUES (DATE '2026-01-01'), (DATE '2026-02-01'), (DATE '2026-03-01')),
forecasts AS (
    SELECT product_name AS name, target, sum(if(month = target, quantity, 0)) AS actual,
           CASE WHEN (SELECT min(placed_at) FROM shop_orders) < DATE '2025-11-01'
                THEN sum(if(date_diff('month', month, target) BETWEEN 1 AND 3, quantity, 0)) / 3
           END AS forecast
    FROM listed_lines, tests GROUP BY product_name, target
)
SELECT name, avg(abs(actual - forecast)) AS mae, CAST(sum(forecast) AS BIGINT) AS forecast_total,
       CAST(sum(actual) AS BIGINT) AS actual_total
FROM forecasts GROUP BY ALL
"""

FORECAST_WINDOW_SELECTION = f"""
WITH {_SINCE_2023},
windows(size) AS (VALUES (1), (2), (3), (6), (12)),
errors AS (
    SELECT k.product_id, size, k.month, abs(k.actual * size - sum(h.actual)) AS scaled
    FROM known k CROSS JOIN windows
    JOIN known h
      ON h.product_id = k.product_id AND date_diff('month', h.month, k.month) BETWEEN 1 AND size
    WHERE year(k.month) >= 2025
    GROUP BY k.product_id, size, k.month, k.actual
),
scores AS (
    SELECT product_id, size AS window_months,
           sum(scaled) FILTER (year(month) = 2025) / (12 * size) AS train_mae,
           sum(scaled) FILTER (year(month) = 2026) / (3 * size) AS test_mae
    FROM errors GROUP BY product_id, size
)
SELECT *, max(if(window_months = 3, test_mae, NULL)) OVER (PARTITION BY product_id) AS baseline_mae
FROM scores
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY train_mae, window_months) = 1
"""

FORECAST_BASELINE_COMPARISON = f"""
WITH {LINES_CTE}, {_MONTHS}, {_PRODUCT_SERIES},
methods(method, nearest, farthest) AS (
    VALUES ('moving_average', 1, 3), ('last_month', 1, 1), ('last_year', 12, 12)
),
forecasts AS (
    SELECT product_id, method, actual,
           avg(actual) OVER (own ROWS BETWEEN farthest PRECEDING AND nearest PRECEDING) AS forecast
    FROM series, methods
    WINDOW own AS (PARTITION BY product_id, method ORDER BY month)
    QUALIFY row_number() OVER own > 12
)
SELECT category_id, method, count(*) AS forecast_count, avg(abs(forecast - actual)) AS mae,
       avg(forecast - actual) AS bias, sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS wape
FROM forecasts JOIN products ON id = product_id GROUP BY ALL
"""

FORECAST_ERROR_BANDS = f"""
WITH {_SINCE_2023},
sums AS (
    SELECT *, sum(actual) OVER (
        PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    ) AS thrice
    FROM known
),
history AS (
    SELECT product_id, list_sort(list(3 * actual - thrice)) AS errors
    FROM sums WHERE year(month) IN (2024, 2025) GROUP BY ALL
)
SELECT product_id, month, actual, thrice / 3 AS forecast,
       greatest(thrice + errors[3], 0) / 3 AS lower_bound,
       greatest(thrice + errors[22], 0) / 3 AS upper_bound,
       actual BETWEEN lower_bound AND upper_bound AS covered
FROM sums JOIN history USING (product_id) WHERE year(month) = 2026
"""

TREND_SMOOTHING_FORECAST = f"""
WITH RECURSIVE {LINES_CTE}, {_MONTHS}, {_PRODUCT_SERIES},
states(product_id, month, actual, prediction, level, trend) AS (
    SELECT product_id, month, actual, NULL::DOUBLE, actual::DOUBLE, 0::DOUBLE
    FROM known WHERE month = (SELECT min(month) FROM months)
    UNION ALL
    SELECT k.product_id, k.month, k.actual, level + trend,
           0.3::DOUBLE * k.actual + 0.7 * (level + trend) AS next_level,
           0.1 * (next_level - level) + 0.9 * trend
    FROM states s
    JOIN known k ON k.product_id = s.product_id AND k.month = s.month + INTERVAL 1 MONTH
)
SELECT product_id, month, actual, greatest(prediction, 0) AS forecast
FROM states WHERE year(month) = 2026
"""

STOCK_COVER = f"""
WITH {LINES_CTE}, {STOCK_CTE},
recent AS (
    SELECT product_id, sum(quantity) AS units FROM lines
    WHERE date_diff('month', month, (SELECT max(placed_at) FROM shop_orders)) <= 2 GROUP BY ALL
),
figures AS (
    SELECT id AS product_id, coalesce(units, 0) AS units, coalesce(on_hand, 0) AS on_hand
    FROM products LEFT JOIN recent r ON r.product_id = id LEFT JOIN stock s ON s.product_id = id
    WHERE is_active
)
SELECT product_id, units / 3 AS forecast, on_hand,
       CASE WHEN units > 0 THEN on_hand / forecast END AS months_of_cover,
       CASE WHEN 3 * on_hand < units THEN 'short' WHEN on_hand > 4 * units THEN 'excess'
            ELSE 'ok' END AS state
FROM figures
"""
