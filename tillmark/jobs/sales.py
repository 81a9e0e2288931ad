"""Sales by day, weekday, store and category, including all order statuses and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import daily, sketches
from tillmark.operators.calendars import (
    HOLDOUT,
    Calendar,
    Holdout,
    date_bounds,
    day_calendar,
    fill_gaps,
)
from tillmark.operators.graphs import rollup_category_sales
from tillmark.operators.ledger import net_ledger
from tillmark.operators.lines import sales_lines, with_category_name
from tillmark.plans.grouping import aggregate
from tillmark.plans.scratch import output_folder
from tillmark.sources.shop import Shop, register_views
from tillmark.sources.warehouse import overwrite_table

STORE = ["location_id"]


def _get_store_daily_sales(orders: DataFrame) -> DataFrame:
    return daily.daily_sales(daily.filter_channel(orders), STORE)


def define_weekday_report(orders: DataFrame) -> DataFrame:
    """Replace the view ``daily_sales_calendar`` and return the weekday means built on it."""
    dense_sales = daily.calendar_sales(orders)
    register_views({"daily_sales_calendar": dense_sales})
    return daily.weekday_sales(dense_sales)


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily in-store sales from the first order date to the last, zero-filling gaps."""
    return daily.calendar_sales(Shop(spark, data_dir).orders).drop("order_count")


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average in-store sales per weekday, over all days and over days with sales only."""
    return define_weekday_report(Shop(spark, data_dir).orders)


def chain_weekday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain-wide best and worst weekday, and the best excluding days without sales."""
    dense_sales = daily.calendar_sales(Shop(spark, data_dir).orders)
    return daily.weekday_extremes(daily.weekday_sales(dense_sales))


def store_weekday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's best and worst weekday, and the best excluding days without sales."""
    dense_sales = daily.calendar_sales(Shop(spark, data_dir).orders, keys=STORE)
    extremes = daily.weekday_extremes(daily.weekday_sales(dense_sales, STORE), STORE)
    return extremes.drop("best_day", "worst_day", "naive_best_day")


def store_zero_sale_runs(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Find long gaps in each store's sales, which may indicate closures or missing data."""
    orders = Shop(spark, data_dir).orders
    return daily.find_sales_gaps(
        _get_store_daily_sales(orders), day_calendar(orders), STORE, min_days
    )


def store_daily_backtest(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Backtest a same-weekday moving average against a simple one on each store's daily sales."""
    store_sales = _get_store_daily_sales(Shop(spark, data_dir).orders)
    return daily.weekday_backtest(store_sales, holdout.first, holdout.last_day, STORE)


def store_weekday_trend_model(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Fit weekday intercepts and a linear trend per store, to compare detrended weekday sales."""
    orders = Shop(spark, data_dir).orders
    start_date, _ = date_bounds(orders)
    calendar = Calendar.days(start_date, holdout.last_day)
    return daily.weekday_trend_fit(
        _get_store_daily_sales(orders), calendar, holdout.train_end, STORE
    )


def campaign_timing_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's peak weekday and month, for promotion and inventory planning."""
    shop = Shop(spark, data_dir)
    keys = ["category_id"]
    group_exprs = [*keys, "date(placed_at) AS day"]
    daily_units = aggregate(
        shop.category_lines("placed_at"), group_exprs, units="sum(units)"
    )
    peaks = daily.seasonal_peaks(
        fill_gaps(daily_units, day_calendar(shop.orders), keys), keys
    )
    return with_category_name(peaks, shop.categories)


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and distinct buyers through a category hierarchy of any depth."""
    shop = Shop(spark, data_dir)
    return rollup_category_sales(shop.category_lines("customer_id"), shop.categories)


def sales_lines_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``sales_lines`` table with denormalized order lines, partitioned by month."""
    shop = Shop(spark, data_dir)
    lines = sales_lines(
        shop.orders, shop.items, shop.variants, shop.products, shop.categories
    )
    # Rebalance to avoid small files and to split skewed months across tasks.
    rebalanced = lines.hint("rebalance", "month")
    root = output_folder(spark, out_dir, "sales_lines")
    return overwrite_table(rebalanced, root, "sales_lines", partition_by=["month"])


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``buyer_sketches`` and estimate monthly and trailing 12-month buyers per category."""
    lines = Shop(spark, data_dir).category_lines("customer_id", "placed_at")
    root = output_folder(spark, out_dir, "buyer_sketches")
    stored = overwrite_table(
        sketches.buyer_sketches(lines, "category_id"), root, "buyer_sketches"
    )
    return sketches.trailing_buyers(stored, "category_id")


def net_revenue_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``revenue_ledger`` table with paid order lines net of discounts and refunds."""
    shop = Shop(spark, data_dir)
    ledger = net_ledger(
        shop.orders, shop.items, shop.variants, shop.table("return_items")
    )
    return overwrite_table(
        ledger, output_folder(spark, out_dir, "ledger"), "revenue_ledger"
    )
