"""Monthly demand for a single product or, with ``keys``, for a whole catalog in one job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import QUANTITY_SUM, money_sum, ratio
from tillmark.functions.windows import over
from tillmark.operators.calendars import Calendar, fill_gaps
from tillmark.operators.quality import deduplicate_by_id
from tillmark.plans.grouping import aggregate
from tillmark.plans.parallel import repartition_by_keys
from tillmark.plans.ranking import running_sum, top_k
from tillmark.plans.scratch import materialize

REFUND = "refund"

# Demand classification cutoffs for the average demand interval (ADI, in months) and the squared
# coefficient of variation (Syntetos, Boylan and Croston, 2005).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49


def monthly_units(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return (keys, month, units) for months with at least one order line."""
    return aggregate(
        lines, [*keys, f"{month_start('placed_at')} AS month"], units="sum(units)"
    )


def demand_series(
    lines: DataFrame,
    calendar: Calendar,
    keys: Sequence[str] = (),
    sold_before: date | None = None,
) -> DataFrame:
    """Return (keys, month, actual) for every calendar month, zero-filling months without sales.

    A keyed series is included if it has an order line at any date or, with ``sold_before``, before
    that month. Out-of-range months are clamped before the shuffle, so a short calendar is cheap.
    """
    group_keys = [*keys, f"{calendar.clamp('placed_at')} AS month"]
    monthly = aggregate(lines, group_keys, actual="sum(units)")
    if keys and sold_before:
        monthly = (
            repartition_by_keys(monthly, *keys)
            .selectExpr("*", f"min(month) {over(keys, 'month')} AS first_sold")
            .filter(f"first_sold < DATE'{sold_before}'")
            .drop("first_sold")
        )
    return fill_gaps(monthly, calendar, keys)


def recent_periods(series: DataFrame, since: date) -> DataFrame:
    """Keep the months on or after ``since``."""
    return series.filter(f"month >= DATE'{since}'")


def last_periods(series: DataFrame, n: int = 12, keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``n`` months of each series in chronological order."""
    return top_k(series, n, [desc("month")], keys).drop("rank").orderBy(*keys, "month")


def with_year_before(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``year_before`` (``actual`` lagged by 12 months) and the ``in_last_12`` flag."""
    month_window = over(keys, "month")
    return series.selectExpr(
        "*",
        f"lag(actual, 12) {month_window} AS year_before",
        f"lead(month, 12) {month_window} IS NULL AS in_last_12",
    )


def classify_demand_patterns(
    monthly: DataFrame, calendar: Calendar, keys: Sequence[str]
) -> DataFrame:
    """Return (keys, selling_months, mean_interval, variation, pattern) from ``monthly_units``.

    A series runs from its first month with positive demand to the end of the calendar. A moving
    average suits ``smooth`` demand. ``erratic`` demand has high variation, ``intermittent`` demand
    has long intervals between sales, and ``lumpy`` demand has both.
    """
    squared_sum = "pow(sum(units), 2)"
    demand_stats = aggregate(
        monthly.filter(f"units > 0 AND month <= DATE'{calendar.last}'"),
        keys,
        selling_months="count(*)",
        mean_interval=f"({calendar.length} - {calendar.step_of('min(month)')}) / count(*)",
        variation=f"(count(*) * sum(pow(units, 2)) - {squared_sum}) / {squared_sum}",
    )
    has_high_variation = f"variation >= {CV2_THRESHOLD}"
    pattern = f"""IF(
        mean_interval >= {ADI_THRESHOLD},
        IF({has_high_variation}, 'lumpy', 'intermittent'),
        IF({has_high_variation}, 'erratic', 'smooth')
    )"""
    return demand_stats.selectExpr("*", f"{pattern} AS pattern")


def classify_revenue_abc(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Return (product_id, revenue, cumulative_share, revenue_class) for each product in ``lines``.

    In descending revenue order, class ``A`` is the smallest set of products that covers
    ``a_percent`` of revenue, ``B`` extends that to ``b_percent``, and ``C`` is the rest. Products
    with zero or negative revenue get class ``C`` and a null share.
    """
    product_revenue = materialize(
        aggregate(lines, ["product_id"], revenue=money_sum("line_total"))
    )
    sort_order = [desc("revenue"), "product_id"]
    ranked = running_sum(
        product_revenue.filter("revenue > 0"), "reached", col("revenue"), sort_order
    )
    revenue_class = f"""CASE
        WHEN (reached - revenue) * 100 < reached_total * {a_percent} THEN 'A'
        WHEN (reached - revenue) * 100 < reached_total * {b_percent} THEN 'B'
        ELSE 'C'
    END"""
    share = f"{ratio('reached', 'reached_total')} AS cumulative_share"
    classified = ranked.selectExpr(
        "product_id", "revenue", share, f"{revenue_class} AS revenue_class"
    )
    return classified.union(
        product_revenue.filter("revenue <= 0").selectExpr("*", "NULL", "'C'")
    )


def detect_demand_spikes(
    monthly: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    window: int = 3,
    factor: int = 2,
    min_units: int = 10,
) -> DataFrame:
    """Return (keys, month, actual, forecast) where demand exceeds ``factor`` times its moving average.

    A range frame over the month index treats gaps in the sparse ``monthly_units`` output as zeros.
    The first ``window`` months of the calendar have no forecast.
    """
    trailing_window = over(
        keys, f"step RANGE BETWEEN {window} PRECEDING AND 1 PRECEDING"
    )
    return (
        monthly.selectExpr("*", f"{calendar.step_of('month')} AS step")
        .selectExpr("*", f"coalesce(sum(units) {trailing_window}, 0) AS earlier")
        .filter(f"step >= {window} AND units >= {min_units}")
        .filter(f"units * {window} > earlier * {factor}")
        .selectExpr(
            *keys, "month", "units AS actual", f"earlier / {window} AS forecast"
        )
    )


def net_demand(lines: DataFrame, return_items: DataFrame) -> DataFrame:
    """Return sold, refunded and net units per product and month of sale.

    ``lines`` must have one row per ``line_id``. Exchanges do not reduce demand.
    """
    returns = deduplicate_by_id(
        return_items.filter(f"action = '{REFUND}'"), "order_item_id", "quantity"
    )
    refunds = aggregate(returns, ["order_item_id AS line_id"], refunded="sum(quantity)")
    refunded = "coalesce(sum(refunded), 0)"
    return aggregate(
        lines.join(refunds, "line_id", "left"),
        ["product_id", f"{month_start('placed_at')} AS month"],
        units="sum(quantity)",
        refunded_units=f"CAST({refunded} AS {QUANTITY_SUM})",
        net_units=f"CAST(sum(quantity) - {refunded} AS {QUANTITY_SUM})",
    )


def stock_cover(
    products: DataFrame,
    recent_lines: DataFrame,
    stock: DataFrame,
    window: int = 3,
    excess_months: int = 12,
) -> DataFrame:
    """Compute months of stock cover for each active product at its recent sales rate.

    ``recent_lines`` spans ``window`` months. Stock is ``short`` below one month of demand and
    ``excess`` above ``excess_months``. Comparisons multiply rather than divide to stay exact.
    """
    state = f"""CASE
        WHEN on_hand * {window} < units THEN 'short'
        WHEN on_hand * {window} > units * {excess_months} THEN 'excess'
        ELSE 'ok'
    END"""
    return (
        products.filter("is_active")
        .selectExpr("id AS product_id")
        .join(
            aggregate(recent_lines, ["product_id"], units="sum(units)"),
            "product_id",
            "left",
        )
        .join(stock, "product_id", "left")
        .fillna(0)
        .selectExpr(
            "product_id",
            f"units / {window} AS forecast",
            "on_hand",
            f"IF(units > 0, {ratio(f'on_hand * {window}', 'units')}, NULL) AS months_of_cover",
            f"{state} AS state",
        )
    )
