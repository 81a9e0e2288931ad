"""Tests for walk-forward forecasts on short series with known results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tillmark.functions.dates import add_months
from tillmark.operators import demand, forecast
from tillmark.operators.calendars import HOLDOUT, Calendar, Holdout


@pytest.fixture
def lines(frame):
    """Build order lines and a calendar from monthly units up to March 2026; None means no line."""

    def make_lines(*units):
        months = [
            add_months(HOLDOUT.last, offset) for offset in range(1 - len(units), 1)
        ]
        rows = [
            (month, quantity)
            for month, quantity in zip(months, units)
            if quantity is not None
        ]
        return frame("placed_at date, units bigint", *rows), Calendar.months(
            months[0], months[-1]
        )

    return make_lines


@pytest.fixture
def backtest(lines):
    def run_backtest(*units, test_months=HOLDOUT.months, window=3):
        series_df = demand.demand_series(*lines(*units))
        return forecast.moving_average_backtest(
            series_df, HOLDOUT.train_end, test_months, window
        )

    return run_backtest


def collect_column_by_month(df, column):
    return [row[column] for row in df.orderBy("month").collect()]


def test_forecasts_use_prior_actuals_and_are_scored_in_aggregate(backtest):
    result_df = backtest(34, 60, 22, 79, 68, 60)
    assert collect_column_by_month(result_df, "forecast") == [
        None,
        None,
        None,
        116 / 3,
        161 / 3,
        169 / 3,
    ]
    assert_same_rows(forecast.forecast_score(result_df), [(175 / 9, 149, 207)])


def test_month_without_sales_counts_as_zero(backtest):
    assert collect_column_by_month(backtest(6, None, 3, 1, 1, 1), "forecast")[3] == 3


def test_future_actuals_do_not_leak_into_forecasts(backtest):
    baseline_df = backtest(1, 2, 3, 4, 5, 6)
    spiked_df = backtest(1, 2, 3, 4, 500, 600)
    assert (
        collect_column_by_month(baseline_df, "forecast")[:5]
        == collect_column_by_month(spiked_df, "forecast")[:5]
    )


def test_insufficient_history_yields_null_forecast(backtest):
    result_df = backtest(3, 3, 3, 9, 5)
    assert collect_column_by_month(result_df, "forecast") == [None, None, None, 3, 5]
    assert_same_rows(forecast.forecast_score(result_df), [(None, None, 17)])
    assert_same_rows(
        forecast.forecast_score(result_df, skip_missing=True), [(3.0, 8, 17)]
    )


def test_rounds_half_to_even_and_marks_skipped_months_out_of_period(backtest):
    result_df = backtest(9, 2, 3, 7, test_months=[HOLDOUT.last], window=2)
    assert collect_column_by_month(result_df, "split") == [
        "train",
        "out_of_period",
        "out_of_period",
        "test",
    ]
    assert_same_rows(forecast.forecast_score(result_df), [(4.5, 2, 7)])


def test_recent_and_last_periods(lines):
    series_df = demand.demand_series(*lines(1, 2, 3, 4))
    assert collect_column_by_month(
        demand.recent_periods(series_df, date(2026, 1, 1)), "actual"
    ) == [2, 3, 4]
    assert [row.actual for row in demand.last_periods(series_df, 2).collect()] == [3, 4]


@pytest.mark.parametrize(
    "units", [(5, 7, None, 12, 20, 31, 40), (90, 40, 0, 0, 0, 0, 0, 0)]
)
def test_holt_forecast_matches_recursive_smoothing(lines, units):
    alpha, beta = 0.6, 0.5
    level, trend, predictions = units[0], 0, []
    for actual in units[1:]:
        predictions.append(level + trend)
        new_level = alpha * (actual or 0) + (1 - alpha) * predictions[-1]
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend

    lines_df, calendar = lines(*units)
    result_df = forecast.holt_forecast(
        lines_df, calendar.first, HOLDOUT, [], alpha, beta
    )
    assert collect_column_by_month(result_df, "forecast") == pytest.approx(
        [max(p, 0) for p in predictions[-3:]]
    )


def test_holdout_aligns_to_month_boundaries():
    assert Holdout(date(2023, 12, 1), 3).last_day == date(2024, 2, 29)
    with pytest.raises(ValueError):
        Holdout(date(2026, 1, 15))
