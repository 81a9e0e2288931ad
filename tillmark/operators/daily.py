"""Daily and weekday sales, either chain-wide or as one series per ``keys`` group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillmark.functions.dates import DAY_NAMES, day_name, iso_dow
from tillmark.functions.numbers import mean_amount, money_sum, ratio
from tillmark.functions.windows import over
from tillmark.operators.calendars import Calendar, day_calendar, fill_gaps
from tillmark.plans.grouping import aggregate

STORE_CHANNEL = "pos"

# Two observations per weekday make the trend and all seven weekday intercepts identifiable.
MIN_TRAINING_DAYS = 14


def filter_channel(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Filter orders to ``channel``. The match is case- and whitespace-sensitive."""
    return orders.filter(col("channel") == channel)


def daily_sales(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return (keys, day, order_count, sales) for days with at least one order."""
    group_keys = [*keys, "date(placed_at) AS day"]
    return aggregate(
        orders, group_keys, order_count="count(*)", sales=money_sum("total")
    )


def _with_weekday(
    daily: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    dow = iso_dow("day")
    weekday_cols = f"{dow} AS iso_dow", f"{day_name(dow, names)} AS day_name"
    return daily.selectExpr(*keys, "day", *weekday_cols, "sales", "order_count")


def calendar_sales(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    keys: Sequence[str] = (),
    names: Sequence[str] = DAY_NAMES,
) -> DataFrame:
    """Return gap-filled (keys, day, iso_dow, day_name, sales, order_count) for one channel.

    The calendar covers the order date range across all channels.
    """
    daily = daily_sales(filter_channel(orders, channel), keys)
    return _with_weekday(fill_gaps(daily, day_calendar(orders), keys), keys, names)


def weekday_sales(dense_daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean sales per weekday from the output of ``calendar_sales``.

    ``avg_sales`` counts days without a sale as 0. ``avg_sales_active_days`` excludes them, as a
    plain GROUP BY on the orders would.
    """
    total = money_sum("sales")
    active_days = "count_if(order_count > 0)"
    return aggregate(
        dense_daily,
        [*keys, "iso_dow", "day_name"],
        calendar_days="count(*)",
        total_sales=total,
        avg_sales=mean_amount(total, "count(*)"),
        active_days=active_days,
        avg_sales_active_days=mean_amount(total, active_days),
    )


def weekday_sales_active(
    daily: DataFrame, keys: Sequence[str] = (), names: Sequence[str] = DAY_NAMES
) -> DataFrame:
    """Compute active-day means from ``daily_sales``, omitting weekdays without orders."""
    weekdays = weekday_sales(_with_weekday(daily, keys, names), keys)
    return weekdays.drop("calendar_days", "total_sales", "avg_sales")


def weekday_extremes(weekdays: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``best``, ``worst`` and ``naive_best`` weekdays by mean sales.

    Each has columns suffixed ``_dow``, ``_day`` and ``_avg``. Ties go to the later weekday.
    """
    day_fields = "iso_dow AS dow, day_name AS day"
    naive_struct = f"struct(avg_sales_active_days AS avg, {day_fields})"
    extremes = {
        "best": f"max(struct(avg_sales AS avg, {day_fields}))",
        "worst": f"min(struct(avg_sales AS avg, -iso_dow AS later_first, {day_fields}))",
        "naive_best": f"max(IF(active_days > 0, {naive_struct}, NULL))",
    }
    agg_exprs = {
        f"{label}_{field}": f"{extreme}.{field}"
        for label, extreme in extremes.items()
        for field in ("dow", "day", "avg")
    }
    return aggregate(weekdays, keys, **agg_exprs)


def find_sales_gaps(
    daily: DataFrame, calendar: Calendar, keys: Sequence[str], min_days: int = 7
) -> DataFrame:
    """Return (keys, first_day, last_day, idle_days) for sales gaps of at least ``min_days``.

    Includes leading and trailing gaps. Gaps are derived from adjacent sale dates, so no rows are
    generated for the missing days.
    """
    day_window = over(keys, "day")
    leading_gap = f"struct(DATE'{calendar.first}' AS first_day, day - 1 AS last_day)"
    gap_end = f"coalesce(next - 1, DATE'{calendar.last}')"
    next_gap = f"struct(day + 1 AS first_day, {gap_end} AS last_day)"
    return (
        daily.selectExpr(
            "*", f"lag(day) {day_window} AS previous", f"lead(day) {day_window} AS next"
        )
        .selectExpr(
            *keys,
            f"inline(array(IF(previous IS NULL, {leading_gap}, NULL), {next_gap}))",
        )
        .selectExpr("*", "datediff(last_day, first_day) + 1 AS idle_days")
        .filter(f"idle_days >= {min_days}")
    )


def weekday_backtest(
    daily: DataFrame,
    test_start: date,
    test_end: date,
    keys: Sequence[str],
    weeks: int = 3,
) -> DataFrame:
    """Compute the mean absolute error of two one-day-ahead forecasts over the test period.

    ``mae_weekday`` scores the mean of the same weekday over the preceding ``weeks`` weeks, and
    ``mae_plain`` scores the mean of all days in those weeks.
    """
    lookback_days = 7 * weeks
    weekly_lags = [
        f"lag(sales, {offset}) {over(keys, 'day')}"
        for offset in range(7, lookback_days + 1, 7)
    ]
    history = fill_gaps(
        daily, Calendar.days(test_start - timedelta(lookback_days), test_end), keys
    ).selectExpr(
        "*",
        f"{' + '.join(weekly_lags)} AS same_weekdays",
        f"sum(sales) {over(keys, 'day', preceding=lookback_days)} AS all_days",
    )
    return aggregate(
        history.filter(f"day >= DATE'{test_start}'"),
        keys,
        actual_total=money_sum("sales"),
        mae_weekday=ratio(
            f"sum(abs(sales * {weeks} - same_weekdays))", f"count(*) * {weeks}"
        ),
        mae_plain=ratio(
            f"sum(abs(sales * {lookback_days} - all_days))",
            f"count(*) * {lookback_days}",
        ),
    )


def weekday_trend_fit(
    daily: DataFrame, calendar: Calendar, train_end: date, keys: Sequence[str]
) -> DataFrame:
    """Fit ``sales = level[weekday] + slope * t`` by least squares, where t is the calendar step.

    With one intercept per weekday, the shared slope is the pooled within-weekday covariance of time
    and sales divided by the pooled variance of time, so grouped sums replace a solver. ``test_mae``
    evaluates the fit on the days after ``train_end``. Returns no rows if the training period is
    shorter than ``MIN_TRAINING_DAYS``.
    """
    training_days = Calendar.days(calendar.first, train_end).length
    points = (
        fill_gaps(daily, calendar, keys)
        .filter(lit(training_days >= MIN_TRAINING_DAYS))
        .selectExpr(
            "*", f"double({calendar.step_of('day')}) AS t", "double(sales) AS y"
        )
    )
    train_filter = f"FILTER (WHERE t < {training_days})"
    weekday_stats = aggregate(
        points,
        [*keys, f"{iso_dow('day')} AS iso_dow"],
        mean_t=f"avg(t) {train_filter}",
        mean_y=f"avg(y) {train_filter}",
        sxy=f"regr_sxy(y, t) {train_filter}",
        sxx=f"regr_sxx(y, t) {train_filter}",
        test=f"collect_list(struct(t, y)) FILTER (WHERE t >= {training_days})",
    )
    total_error = "aggregate(test, 0D, (total, day) -> total + abs(day.y - level - slope * day.t))"
    test_mae = ratio(total_error, "size(test)")
    return (
        weekday_stats.selectExpr(
            "*", f"sum(sxy) {over(keys)} / sum(sxx) {over(keys)} AS slope"
        )
        .selectExpr("*", "mean_y - slope * mean_t AS level")
        .selectExpr(*keys, "iso_dow", "level", "slope", f"{test_mae} AS test_mae")
    )


def seasonal_peaks(dense_daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the weekday and month of the year with the highest mean daily ``units``.

    Ties go to the later weekday or month.
    """
    seasons = (
        f"explode(map('dow', {iso_dow('day')}, 'month', month(day))) AS (cycle, season)"
    )
    means = aggregate(
        dense_daily.selectExpr("*", seasons),
        [*keys, "cycle", "season"],
        mean=ratio("sum(units)", "count(*)"),
    )
    peak_weekday, peak_month = (
        f"max(IF(cycle = '{cycle}', struct(mean, season), NULL))"
        for cycle in ("dow", "month")
    )
    return aggregate(
        means,
        keys,
        best_dow=f"{peak_weekday}.season",
        best_dow_units=f"{peak_weekday}.mean",
        peak_month=f"{peak_month}.season",
        peak_month_units=f"{peak_month}.mean",
    )
