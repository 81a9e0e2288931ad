"""One-month-ahead forecasts and error metrics for gap-filled (keys, month, actual) series.

Forecasts are walk-forward: each can use the actuals of all earlier months, including test months,
but never its own month's actual or another forecast. Errors used in comparisons are scaled by the
window size and kept as integers, so ties are exact. A series has one row per calendar month
regardless of sales volume, so window partitions stay bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillmark.functions.numbers import ratio
from tillmark.functions.windows import over
from tillmark.operators.calendars import Calendar, Holdout
from tillmark.plans.grouping import aggregate

MOVING_AVERAGE_WINDOW = 3


def lagged_actual_sql(months: int, keys: Sequence[str]) -> str:
    """Build SQL for ``actual`` lagged by ``months``; null if the history is too short."""
    return f"lag(actual, {months}) {over(keys, 'month')}"


def trailing_sum_sql(months: int, keys: Sequence[str]) -> str:
    """Build SQL summing ``actual`` over the preceding ``months``; null if the history is too short."""
    total = f"sum(actual) {over(keys, 'month', preceding=months)}"
    return f"IF({lagged_actual_sql(months, keys)} IS NULL, NULL, {total})"


def label_split(
    series: DataFrame, train_end: date, test_periods: Sequence[date]
) -> DataFrame:
    """Add a ``split`` column labeling each month.

    Months in ``test_periods`` are ``test``. The rest are ``train`` through ``train_end`` and
    ``out_of_period`` after it.
    """
    month = col("month")
    split = when(month.isin(list(test_periods)), "test").when(
        month <= train_end, "train"
    )
    return series.withColumn("split", split.otherwise("out_of_period"))


def moving_average_backtest(
    series: DataFrame,
    train_end: date,
    test_periods: Sequence[date],
    window: int = MOVING_AVERAGE_WINDOW,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Label each month's ``split`` and add ``forecast`` and ``abs_error`` for test months."""
    forecast = f"IF(split = 'test', {trailing_sum_sql(window, keys)} / {window}, NULL) AS forecast"
    error = "abs(actual - forecast) AS abs_error"
    return (
        label_split(series, train_end, test_periods)
        .selectExpr("*", forecast)
        .selectExpr(*keys, "month", "actual", "forecast", error, "split")
    )


def forecast_score(
    backtest: DataFrame, keys: Sequence[str] = (), *, skip_missing: bool = False
) -> DataFrame:
    """Return (keys, mae, forecast_total, actual_total) over the test months.

    Forecasts are summed, then rounded half to even. If any test month has no forecast, ``mae`` and
    ``forecast_total`` are null, unless ``skip_missing`` excludes that month from both.
    """
    is_scorable = f"{skip_missing} OR count(forecast) = count(*)"
    return aggregate(
        backtest.filter("split = 'test'"),
        keys,
        mae=f"IF({is_scorable}, avg(abs(actual - forecast)), NULL)",
        forecast_total=f"IF({is_scorable}, bigint(bround(sum(forecast))), NULL)",
        actual_total="sum(actual)",
    )


def select_window(
    series: DataFrame,
    holdout: Holdout,
    keys: Sequence[str],
    windows: Sequence[int] = (1, 2, 3, 6, 12),
    train_months: int = 12,
) -> DataFrame:
    """Select each series' moving-average window by lowest MAE over the last training months.

    Ties go to the shorter window. Returns the test MAE of both the selected and default windows.
    """
    errors = [
        f"abs(actual * {months} - {trailing_sum_sql(months, keys)}) AS error_{months}"
        for months in {*windows, MOVING_AVERAGE_WINDOW}
    ]
    in_test = f"month >= DATE'{holdout.first}'"

    def mae_sql(months: int, condition: str) -> str:
        error = f"IF({condition}, error_{months}, NULL)"
        return ratio(f"sum({error})", f"count({error}) * {months}")

    candidates = ", ".join(
        f"struct({mae_sql(months, f'NOT {in_test}')} AS train_mae, {months} AS window_months, "
        f"{mae_sql(months, in_test)} AS test_mae)"
        for months in windows
    )
    train_start = holdout.months_before(train_months)
    scores = aggregate(
        series.selectExpr("*", *errors).filter(f"month >= DATE'{train_start}'"),
        keys,
        best=f"array_min(array({candidates}))",
        baseline_mae=mae_sql(MOVING_AVERAGE_WINDOW, in_test),
    )
    best_cols = "best.window_months", "best.train_mae", "best.test_mae"
    return scores.select(*keys, *best_cols, "baseline_mae")


def compare_baselines(
    series: DataFrame, keys: Sequence[str], group_key: str
) -> DataFrame:
    """Compare moving-average, naive and seasonal naive forecast errors per ``group_key``.

    Errors are computed per series and month, then aggregated over all months with a year of history.
    """
    scaled_forecasts = {
        "moving_average": trailing_sum_sql(MOVING_AVERAGE_WINDOW, keys),
        "last_month": f"{lagged_actual_sql(1, keys)} * {MOVING_AVERAGE_WINDOW}",
        "last_year": f"{lagged_actual_sql(12, keys)} * {MOVING_AVERAGE_WINDOW}",
    }
    errors = [
        f"{scaled} - actual * {MOVING_AVERAGE_WINDOW} AS {method}"
        for method, scaled in scaled_forecasts.items()
    ]

    def score_sql(method: str) -> str:
        return f"""struct(
            '{method}' AS method,
            count(*) AS forecast_count,
            {ratio(f"sum(abs({method}))", f"count(*) * {MOVING_AVERAGE_WINDOW}")} AS mae,
            {ratio(f"sum({method})", f"count(*) * {MOVING_AVERAGE_WINDOW}")} AS bias,
            {ratio(f"sum(abs({method}))", f"sum(actual) * {MOVING_AVERAGE_WINDOW}")} AS wape
        )"""

    group_scores = aggregate(
        series.selectExpr("*", *errors).filter("last_year IS NOT NULL"),
        [group_key],
        scores=f"array({', '.join(map(score_sql, scaled_forecasts))})",
    )
    return group_scores.selectExpr(group_key, "inline(scores)")


def prediction_intervals(
    series: DataFrame, holdout: Holdout, keys: Sequence[str], tail_rank: int = 3
) -> DataFrame:
    """Return test forecasts with empirical prediction intervals from each series' training errors.

    The bounds add the ``tail_rank``-th smallest and ``tail_rank``-th largest training error to the
    forecast, and are clipped at zero.
    """
    in_test = f"month >= DATE'{holdout.first}'"
    train_errors = f"collect_list(IF({in_test}, NULL, actual * {MOVING_AVERAGE_WINDOW} - expected)) {over(keys)}"
    return (
        series.selectExpr(
            "*", f"{trailing_sum_sql(MOVING_AVERAGE_WINDOW, keys)} AS expected"
        )
        .selectExpr("*", f"{train_errors} AS errors")
        .filter(in_test)
        .selectExpr(
            "*",
            f"greatest(expected + element_at(sort_array(errors), {tail_rank}), 0) AS lower",
            f"greatest(expected + element_at(sort_array(errors), {-tail_rank}), 0) AS upper",
        )
        .selectExpr(
            *keys,
            "month",
            "actual",
            f"expected / {MOVING_AVERAGE_WINDOW} AS forecast",
            f"lower / {MOVING_AVERAGE_WINDOW} AS lower_bound",
            f"upper / {MOVING_AVERAGE_WINDOW} AS upper_bound",
            f"actual * {MOVING_AVERAGE_WINDOW} BETWEEN lower AND upper AS covered",
        )
    )


def holt_forecast(
    lines: DataFrame,
    start_date: date,
    holdout: Holdout,
    keys: Sequence[str],
    alpha: float = 0.3,
    beta: float = 0.1,
) -> DataFrame:
    """Forecast test months with Holt's linear method, which tracks trends better than a mean.

    Smoothing starts in the month of ``start_date``, with that month's demand as the initial level.
    The method is linear in demand, so each forecast is a weighted sum of earlier order lines, with
    the same weights for every series. This needs one aggregation and no gap filling or sorting.
    Only series with an order line before the test months are included.
    """
    calendar = Calendar.months(start_date, holdout.last)

    def impulse_response(level: float, trend: float) -> list[float]:
        """Return successive predictions from an initial state, assuming all later demand is zero."""
        predictions = []
        for _ in range(calendar.length):
            predictions.append(level + trend)
            residual = -predictions[-1]
            level = predictions[-1] + alpha * residual
            trend = trend + alpha * beta * residual
        return predictions

    first_month_weights = impulse_response(1.0, 0.0)
    later_month_weights = impulse_response(alpha, alpha * beta)

    def forecast_sql(month: date) -> str:
        target_step = Calendar.months(start_date, month).length - 1
        weights = [
            f"{(later_month_weights if step else first_month_weights)[target_step - step - 1]!r}D"
            for step in range(target_step)
        ]
        return f"""struct(
            DATE'{month}' AS month,
            sum(IF(step = {target_step}, units, 0)) AS actual,
            greatest(sum(units * get(array({", ".join([*weights, "0D"])}), step)), 0) AS forecast
        )"""

    forecasts = aggregate(
        lines.selectExpr("*", f"{calendar.step_of('placed_at')} AS step"),
        keys,
        first_sold="date(min(placed_at))",
        outcomes=f"array({', '.join(map(forecast_sql, holdout.months))})",
    )
    with_history = forecasts.filter(f"first_sold < DATE'{holdout.first}'")
    return with_history.selectExpr(*keys, "inline(outcomes)")
