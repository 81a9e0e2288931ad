"""DuckDB reference queries for ``tillmark.jobs.reports``."""

from tillmark.jobs.audits_sql import ORDERS_PROFILE_REPORT
from tillmark.jobs.demand_sql import PUBLISH_FORECAST_TABLE
from tillmark.jobs.loyalty_sql import LOYAL_CUSTOMERS, LOYAL_TOP_CATEGORY
from tillmark.jobs.recommendations_sql import SIMILAR_PRODUCTS
from tillmark.jobs.sales_sql import WEEKDAY_SALES

_REPORT_CTES = f"""
profile_report AS ({ORDERS_PROFILE_REPORT}),
loyal_report AS ({LOYAL_CUSTOMERS}),
category_report AS ({LOYAL_TOP_CATEGORY}),
weekday_report AS ({WEEKDAY_SALES}),
forecast_report AS ({PUBLISH_FORECAST_TABLE}),
neighbor_report AS ({SIMILAR_PRODUCTS})"""

HEADLINE_METRICS = f"""
WITH {_REPORT_CTES}
SELECT *
FROM (SELECT count(*) AS order_count, avg(total) AS avg_total FROM shop_orders),
     (SELECT arg_min(customer_id, rank) AS top_customer_id FROM loyal_report),
     (SELECT max(category_name) AS top_category, max(units) AS top_category_units
      FROM category_report),
     (SELECT last(day_name ORDER BY avg_sales, iso_dow) AS best_day, max(avg_sales) AS best_avg,
             last(day_name ORDER BY avg_sales DESC, iso_dow) AS worst_day,
             min(avg_sales) AS worst_avg
      FROM weekday_report),
     (SELECT avg(abs(actual - forecast)) AS mae, CAST(sum(forecast) AS BIGINT) AS forecast_total,
             CAST(sum(actual) AS BIGINT) AS actual_total
      FROM forecast_report WHERE split = 'test'),
     (SELECT arg_min(neighbor_name, rank) AS top_neighbor FROM neighbor_report)
"""

REPORT_ENTRIES = f"""
WITH {_REPORT_CTES}
SELECT 'profile' AS report, rank AS position, status AS label, status_count::DOUBLE AS value
FROM profile_report
UNION ALL SELECT 'loyalty', 0, category_name, units FROM category_report
UNION ALL SELECT 'loyalty', rank, customer_id::VARCHAR, avg_ticket FROM loyal_report
UNION ALL SELECT 'weekday', iso_dow, day_name, avg_sales FROM weekday_report
UNION ALL SELECT 'forecast', row_number() OVER (ORDER BY month), month::VARCHAR,
                 if(split = 'test', forecast, actual) FROM forecast_report
UNION ALL SELECT 'recommendations', rank, neighbor_name, similarity FROM neighbor_report
"""
