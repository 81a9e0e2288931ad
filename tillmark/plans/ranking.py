"""Ranks and running sums that never sort a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from tillmark.plans.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    k: int,
    order: SortOrder,
    keys: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall without ``keys``, with a 1-based rank.

    In both cases Spark can limit each partition to ``k`` rows per group before the shuffle.
    """
    if not keys:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {k}") if keys else ranked


def running_sum(
    df: DataFrame, name: str, amount: Column, order: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each group's inclusive running sum of ``amount`` as ``name``, plus ``<name>_total``.

    Rows are range-partitioned and each partition is summed independently. Only the partition
    totals are shuffled to a single task, to compute each partition's starting offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(amount).alias("_sum"))
        .withColumn(
            "_start", F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")
        )
        .withColumn(f"{name}_total", F.sum("_sum").over(group_window))
    )
    sum_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns,
        (col("_start") + F.sum(amount).over(sum_window)).alias(name),
        f"{name}_total",
    )


def with_row_number(df: DataFrame, name: str, order: SortOrder) -> DataFrame:
    """Add a global, 1-based row number as column ``name``."""
    return running_sum(df, name, lit(1), order).drop(f"{name}_total")
