"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables or reports also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, which the tests use to compute the expected results.
"""

# Products tracked by analysts, used as the defaults for single-product jobs.
FORECAST_PRODUCT = "Lanterna Zarvo 310"
CAMPAIGN_PRODUCT = "Guincho Belmur 880"
