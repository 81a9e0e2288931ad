"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import fetch_sql_rows
from tillmark.jobs import audits, deliveries, sales
from tillmark.jobs.audits_sql import SORTED_ORDER_TOTALS
from tillmark.jobs.deliveries_sql import CSV_COLUMN_PROFILE
from tillmark.jobs.sales_sql import EXACT_DISTINCT_BUYERS


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def index_by_key_pair(rows):
    return {tuple(row[:2]): row[2:] for row in rows}


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    approx = index_by_key_pair(
        audits.approx_order_total_quantiles(spark, data_dir).collect()
    )
    exact = index_by_key_pair(fetch_sql_rows(SORTED_ORDER_TOTALS, data_dir))
    assert approx.keys() == exact.keys()
    for group, (count, *quantiles) in approx.items():
        (totals,) = exact[group]
        assert count == len(totals)
        for probability, total in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(totals, total) + 1
            max_rank = bisect_right(totals, total)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_distinct_buyers_per_month_and_trailing_year(spark, data_dir):
    approx = index_by_key_pair(sales.approx_distinct_buyers(spark, data_dir).collect())
    exact = index_by_key_pair(fetch_sql_rows(EXACT_DISTINCT_BUYERS, data_dir))
    assert approx.keys() == exact.keys()
    for group, (line_count, *estimates) in approx.items():
        assert line_count == exact[group][0]
        assert all(map(is_near, estimates, exact[group][1:]))


def test_approx_key_candidates(spark, data_dir):
    approx = index_by_key_pair(
        deliveries.approx_key_candidates(spark, data_dir).collect()
    )
    exact = index_by_key_pair(fetch_sql_rows(CSV_COLUMN_PROFILE, data_dir))
    assert approx.keys() == exact.keys()
    for column, (row_count, blank_count, estimate, likely_key) in approx.items():
        assert (row_count, blank_count) == exact[column][:2]
        assert is_near(estimate, exact[column][2]) and (estimate == 0) == (
            row_count == blank_count
        )
        assert likely_key == (
            row_count > 0 and blank_count == 0 and 10 * estimate >= 9 * row_count
        )
