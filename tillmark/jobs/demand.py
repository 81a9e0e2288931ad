"""Monthly demand and forecasting jobs. Demand includes all order statuses and duplicate rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import add_months
from tillmark.jobs import FORECAST_PRODUCT
from tillmark.models import demand as demand_model
from tillmark.operators import demand, forecast
from tillmark.operators.calendars import (
    HOLDOUT,
    Calendar,
    Holdout,
    date_bounds,
    month_calendar,
)
from tillmark.operators.forecast import MOVING_AVERAGE_WINDOW
from tillmark.operators.lines import (
    build_catalog,
    filter_products,
    filter_items_by_catalog,
    order_lines,
    filter_orders_by_items,
    resolve_product,
    stock_on_hand,
)
from tillmark.operators.quality import deduplicate_by_id
from tillmark.plans.joins import splittable
from tillmark.plans.scratch import materialize, output_folder
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import Transaction, Warehouse, overwrite_table

PRODUCT = ["product_id"]


def _backtest_by_product_name(shop: Shop, product: str, holdout: Holdout) -> DataFrame:
    """Backtest the combined demand of all products with this name, from the shop's first month."""
    matching_products = resolve_product(shop.products, product, "all")
    catalog = filter_products(build_catalog(shop.variants), matching_products)
    items = materialize(filter_items_by_catalog(shop.items, catalog))
    lines = order_lines(
        filter_orders_by_items(shop.orders, items), items, catalog, "placed_at"
    )
    series = demand.demand_series(lines, month_calendar(shop.orders, holdout.last))
    return forecast.moving_average_backtest(series, holdout.train_end, holdout.months)


def _build_backtest_calendar(lookback: int, holdout: Holdout) -> Calendar:
    return Calendar.months(holdout.months_before(lookback), holdout.last)


def _get_known_product_demand(shop: Shop, lookback: int, holdout: Holdout) -> DataFrame:
    """Return demand for the holdout period and the ``lookback`` months before it.

    Only products with sales before the holdout period are included.
    """
    lines = shop.product_lines("placed_at")
    return demand.demand_series(
        lines, _build_backtest_calendar(lookback, holdout), PRODUCT, holdout.first
    )


def write_forecast(
    shop: Shop, txn: Transaction, product: str, holdout: Holdout
) -> DataFrame:
    """Overwrite the ``forecast`` table with the backtest for one product name."""
    backtest = _backtest_by_product_name(shop, product, holdout).drop("abs_error")
    required_columns = ["month", "actual", "split"]
    return txn.replace_checked(
        "forecast", backtest, not_null=required_columns, unique=["month"]
    )


def demand_forecast_score(
    spark: SparkSession,
    data_dir: str,
    product: str = FORECAST_PRODUCT,
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Score the three-month moving average forecast for one product name on the holdout period."""
    backtest = _backtest_by_product_name(Shop(spark, data_dir), product, holdout)
    return forecast.forecast_score(backtest).fillna(0, "actual_total")


def publish_forecast_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: str = FORECAST_PRODUCT,
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Overwrite ``forecast`` with one product name's demand, holdout forecasts and split labels."""
    with Warehouse(
        spark, output_folder(spark, out_dir, "forecast")
    ).transaction() as txn:
        return write_forecast(Shop(spark, data_dir), txn, product, holdout)


def recent_product_demand(
    spark: SparkSession,
    data_dir: str,
    product: str = FORECAST_PRODUCT,
    months: int = 12,
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Return the latest ``months`` of demand for one product name, with holdout forecast errors."""
    return demand.last_periods(
        _backtest_by_product_name(Shop(spark, data_dir), product, holdout), months
    )


def catalog_demand_series(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Return gap-filled monthly demand for every ordered product through the last holdout month."""
    shop = Shop(spark, data_dir)
    calendar = month_calendar(shop.orders, holdout.last)
    return demand.demand_series(shop.product_lines("placed_at"), calendar, PRODUCT)


def category_recent_demand(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 1, 1),
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Return recent monthly demand per category with a year-over-year comparison."""
    shop = Shop(spark, data_dir)
    keys = ["category_id"]
    calendar = month_calendar(shop.orders, holdout.last)
    series = demand.demand_series(shop.category_lines("placed_at"), calendar, keys)
    return demand.recent_periods(demand.with_year_before(series, keys), since)


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify product demand, from smooth (suited to a moving average) to intermittent or lumpy."""
    shop = Shop(spark, data_dir)
    monthly = demand.monthly_units(shop.product_lines("placed_at"), PRODUCT)
    return demand.classify_demand_patterns(
        monthly, Calendar.months(*date_bounds(shop.orders)), PRODUCT
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC revenue classes to prioritize forecasting effort."""
    return demand.classify_revenue_abc(Shop(spark, data_dir).product_lines())


def net_demand_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly demand per product net of refunded units, after deduplicating the inputs."""
    shop = Shop(spark, data_dir)
    items = deduplicate_by_id(shop.items, "order_id", "product_variant_id", "quantity")
    orders = deduplicate_by_id(shop.orders, "placed_at")
    lines = order_lines(
        splittable(orders, "id"), items, build_catalog(shop.variants), "placed_at"
    )
    return demand.net_demand(lines, shop.table("return_items"))


def catalog_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Overwrite ``catalog_forecast`` with holdout forecasts per product name and score each name."""
    shop = Shop(spark, data_dir)
    keys = ["name"]
    first_order_date, _ = date_bounds(shop.orders)
    # Exclude months before the first order from the history, but always cover the full holdout.
    start = min(
        max(first_order_date, holdout.months_before(MOVING_AVERAGE_WINDOW)),
        holdout.first,
    )
    lines = shop.category_lines("placed_at").withColumnRenamed("product_name", "name")
    series = demand.demand_series(lines, Calendar.months(start, holdout.last), keys)
    backtest = forecast.moving_average_backtest(
        series, holdout.train_end, holdout.months, keys=keys
    )
    output_path = output_folder(spark, out_dir, "catalog_forecast")
    forecasts = overwrite_table(
        backtest.filter("split = 'test'"), output_path, "catalog_forecast"
    )
    return forecast.forecast_score(forecasts, keys)


def forecast_window_selection(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Select each product's best moving average window and report its holdout error.

    Windows are compared on the last training year.
    """
    series = _get_known_product_demand(Shop(spark, data_dir), 24, holdout)
    return forecast.select_window(series, holdout, PRODUCT)


def forecast_baseline_comparison(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Compare the moving average with two naive baselines over the full history, per category."""
    shop = Shop(spark, data_dir)
    keys = ["product_id", "category_id"]
    calendar = month_calendar(shop.orders, holdout.last)
    series = demand.demand_series(shop.category_lines("placed_at"), calendar, keys)
    return forecast.compare_baselines(series, keys, "category_id")


def forecast_error_bands(
    spark: SparkSession,
    data_dir: str,
    error_months: int = 24,
    holdout: Holdout = HOLDOUT,
) -> DataFrame:
    """Compute holdout prediction intervals per product from past errors, to size safety stock."""
    series = _get_known_product_demand(
        Shop(spark, data_dir), error_months + MOVING_AVERAGE_WINDOW, holdout
    )
    return forecast.prediction_intervals(series, holdout, PRODUCT)


def trend_smoothing_forecast(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Forecast each product's holdout demand using Holt's linear trend method."""
    shop = Shop(spark, data_dir)
    first_order_date, _ = date_bounds(shop.orders)
    return forecast.holt_forecast(
        shop.product_lines("placed_at"), first_order_date, holdout, PRODUCT
    )


def learned_demand_forecast(
    spark: SparkSession, data_dir: str, holdout: Holdout = HOLDOUT
) -> DataFrame:
    """Forecast each product's holdout demand with a global model fit on the catalog's history."""
    shop = Shop(spark, data_dir)
    categories = shop.products.selectExpr("id AS product_id", "category_id")
    catalog = build_catalog(shop.variants).join(categories, "product_id", "left")
    first_order_date, _ = date_bounds(shop.orders)
    min_history = demand_model.LOOKBACK_MONTHS + demand_model.MIN_TRAINING_MONTHS
    series = demand.demand_series(
        order_lines(shop.orders, shop.items, catalog, "placed_at"),
        Calendar.months(
            min(first_order_date, holdout.months_before(min_history)), holdout.last
        ),
        demand_model.SERIES_KEY,
        holdout.first,
    )
    return demand_model.learned_forecast(series, holdout)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify active products that are overstocked or at risk of stockout, given recent demand."""
    shop = Shop(spark, data_dir)
    _, last_order_date = date_bounds(shop.orders)
    recent_lines = shop.product_lines_since(
        add_months(last_order_date, 1 - MOVING_AVERAGE_WINDOW)
    )
    stock = stock_on_hand(shop.table("stock_levels"), shop.variants)
    return demand.stock_cover(shop.products, recent_lines, stock, MOVING_AVERAGE_WINDOW)
