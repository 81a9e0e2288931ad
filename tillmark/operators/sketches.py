"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.dates import month_start
from tillmark.operators.profile import explode_periods, period_label
from tillmark.plans.grouping import aggregate

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(expr: str) -> str:
    """Build SQL that aggregates values into a HyperLogLog sketch, ignoring nulls."""
    return f"hll_sketch_agg({expr}, {SKETCH_BITS})"


def total_quantiles(
    orders: DataFrame, key: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order totals per ``key``, by month and across all months."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = aggregate(
        orders.selectExpr(
            key, "total", f"{explode_periods(month_start('placed_at'))} AS period"
        ),
        [key, "period"],
        order_count="count(*)",
        found=f"percentile_approx(total, array({quantiles}), {QUANTILE_ACCURACY})",
    )
    return estimates.selectExpr(
        key,
        f"{period_label('period')} AS period",
        "order_count",
        *[f"found[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)],
    )


def buyer_sketches(lines: DataFrame, key: str) -> DataFrame:
    """Build monthly sketches of distinct buyers, returning (key, month, line_count, sketch)."""
    group_keys = [key, f"{month_start('placed_at')} AS month"]
    return aggregate(
        lines, group_keys, line_count="count(*)", sketch=distinct_sketch("customer_id")
    )


def trailing_buyers(sketches: DataFrame, key: str, months: int = 12) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing ``months``, using only sketches."""
    estimates = aggregate(
        sketches.selectExpr("*", f"explode(sequence(0, {months - 1})) AS age"),
        [key, "add_months(month, age) AS month"],
        line_count="max(IF(age = 0, line_count, NULL))",
        buyers="max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
        **{f"buyers_{months}m": "hll_sketch_estimate(hll_union_agg(sketch))"},
    )
    return estimates.filter("line_count IS NOT NULL")
