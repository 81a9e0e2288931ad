"""Profile raw tables without cleaning them. Duplicate rows are included in all counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StringType, StructField

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import money_sum, ratio
from tillmark.functions.text import identifier, is_blank, text_literal
from tillmark.functions.windows import over
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import splittable
from tillmark.plans.literal import create_local_df
from tillmark.plans.parallel import union_all
from tillmark.plans.ranking import running_sum

ALL_PERIODS = "all"


def _time_range_aggs(ts_col: str) -> dict[str, str]:
    return {"first_ts": f"min({ts_col})", "last_ts": f"max({ts_col})"}


def _value_summary_aggs(value_col: str) -> dict[str, str]:
    mean = ratio(f"sum({value_col})", f"count({value_col})")
    return {
        "min_value": f"min({value_col})",
        "max_value": f"max({value_col})",
        "avg_value": mean,
    }


def time_coverage(df: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Return the row count and time range as (row_count, first_ts, last_ts)."""
    return aggregate(df, [], row_count="count(*)", **_time_range_aggs(ts_col))


def column_count(df: DataFrame) -> DataFrame:
    """Return (column_count) from the schema, without scanning the data."""
    return create_local_df(df.sparkSession, [(len(df.columns),)], "column_count int")


def value_summary(df: DataFrame, value_col: str = "total") -> DataFrame:
    """Return (min_value, max_value, avg_value) for a numeric column, ignoring nulls."""
    return aggregate(df, [], **_value_summary_aggs(value_col))


def table_profile(
    df: DataFrame, ts_col: str = "created_at", value_col: str = "total"
) -> DataFrame:
    """Summarize table size, time range and value range in one row, using a single scan."""
    size_aggs = {"row_count": "count(*)", "column_count": str(len(df.columns))}
    return aggregate(
        df,
        [],
        **size_aggs,
        **_time_range_aggs(ts_col),
        **_value_summary_aggs(value_col),
    )


def value_counts(df: DataFrame, column: str = "status") -> DataFrame:
    """Return (value, row_count), sorted by descending frequency."""
    counts = aggregate(df, [f"{column} AS value"], row_count="count(*)")
    return counts.orderBy(desc("row_count"), "value")


def explode_periods(month: str) -> str:
    """Build SQL that emits one row for the month and one null-month row for the all-time rollup."""
    return f"explode(array({month}, NULL))"


def period_label(month: str) -> str:
    """Build SQL that labels a period from ``explode_periods`` as ``yyyy-MM`` or ``all``."""
    return f"coalesce(left(string({month}), 7), '{ALL_PERIODS}')"


def value_shares(
    df: DataFrame,
    column: str = "status",
    amount_col: str = "total",
    ts_col: str = "placed_at",
) -> DataFrame:
    """Compute each value's share of the row count and amount, per month and overall."""
    monthly = aggregate(
        df,
        [f"{month_start(ts_col)} AS month", column],
        row_count="count(*)",
        revenue=f"sum({amount_col})",
    )
    totals = aggregate(
        monthly.selectExpr("*", f"{explode_periods('month')} AS period"),
        ["period", column],
        row_count="sum(row_count)",
        revenue=money_sum("revenue"),
    )
    period_window = over(["period"])
    return totals.selectExpr(
        f"{period_label('period')} AS period",
        column,
        "row_count",
        f"{ratio('row_count', f'sum(row_count) {period_window}')} AS share",
        "revenue",
        f"{ratio('revenue', f'sum(revenue) {period_window}')} AS revenue_share",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return (column_name, row_count, null_count, null_share, blank_count) for every column."""

    def build_stats_sql(field: StructField) -> str:
        column = identifier(field.name)
        null_count = f"count(*) - count({column})"
        is_string = isinstance(field.dataType, StringType)
        return f"""struct(
            {text_literal(field.name)} AS column_name,
            count(*) AS row_count,
            {null_count} AS null_count,
            {ratio(null_count, "count(*)")} AS null_share,
            {f"count_if({is_blank(column)})" if is_string else "0L"} AS blank_count
        )"""

    stats = aggregate(
        df, [], columns=f"array({', '.join(map(build_stats_sql, df.schema))})"
    )
    return stats.selectExpr("inline(columns)")


def load_audit(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, row_count) for each table, counting all tables in one stage."""
    defaults = create_local_df(
        spark, [(name, 0) for name in tables], "table_name string, weight int"
    )
    tagged = (
        table.selectExpr(f"{text_literal(name)} AS table_name", "1 AS weight")
        for name, table in tables.items()
    )
    return aggregate(
        union_all([defaults, *tagged]), ["table_name"], row_count="sum(weight)"
    )


def total_distribution(
    orders: DataFrame,
    key: str,
    percents: Sequence[int] = (25, 50, 75, 99),
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Compute exact nearest-rank percentiles and high outliers of order totals per ``key``.

    An outlier is more than ``iqr_multiplier`` interquartile ranges above the upper quartile. Totals
    are counted per value and ranked in ranges, so even a single group is spread across all tasks.
    """
    counts = aggregate(orders, [key, "total"], orders="count(*)")
    ranked = running_sum(counts, "reached", col("orders"), ["total"], [key])
    percentile_aggs = {
        f"p{percent}": f"min(IF(reached * 100 >= reached_total * {percent}, total, NULL))"
        for percent in sorted({25, 75, *percents})
    }
    percentiles = splittable(aggregate(ranked, [key], **percentile_aggs), key)
    outlier_count = f"IF(total > p75 + {iqr_multiplier} * (p75 - p25), orders, 0)"
    return aggregate(
        splittable(ranked.join(percentiles, key), key),
        [key],
        order_count="sum(orders)",
        min_total="min(total)",
        **{name: f"first({name})" for name in percentile_aggs},
        max_total="max(total)",
        outlier_count=f"sum({outlier_count})",
        outlier_revenue=money_sum(f"{outlier_count} * total"),
    )
