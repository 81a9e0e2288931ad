"""Join helpers optimized for small lookup sides and skewed keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

MAX_LITERAL_KEYS = 200
KEY_RANGES = 16


def splittable(frame: DataFrame, *keys: str) -> DataFrame:
    """Hide existing partitioning on ``keys`` from the optimizer, leaving the rows unchanged.

    Adaptive query execution splits a skewed join key across tasks only if the join shuffles both
    sides itself and no later step relies on its partitioning. Apply this to an aggregate that is
    joined on its grouping key, and to a join that feeds an aggregate on the join key.
    """
    return frame.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def filter_by_keys(frame: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi-join ``frame`` to ``wanted`` on ``key``, tolerating skew on either side."""
    distinct_keys = splittable(wanted.select(key).distinct(), key)
    return splittable(frame.join(distinct_keys, key, "left_semi"), key)


def filter_by_keys_with_pushdown(
    frame: DataFrame, wanted: DataFrame, key: str
) -> DataFrame:
    """Filter like ``filter_by_keys``, but push a short key list down to the file scan."""
    key_rows = wanted.select(key).take(MAX_LITERAL_KEYS + 1)
    if len(key_rows) > MAX_LITERAL_KEYS:
        return filter_by_keys(frame, wanted, key)
    return frame.filter(col(key).isin([row[key] for row in key_rows]))


def filter_by_key_bounds(
    frame: DataFrame, key: str, wanted: DataFrame, wanted_key: str
) -> DataFrame:
    """Keep rows whose ``key`` is between the min and max of ``wanted_key``; no match is dropped.

    Ids mostly increase over time, so before a join with recent rows the scan can skip older data.
    """
    low, high = wanted.selectExpr(f"min({wanted_key})", f"max({wanted_key})").first()
    return frame.filter(col(key).between(low, high))


def prune_by_key_ranges(frame: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` falls in one of a few ranges covering all keys in ``wanted``.

    If the table is stored sorted by the key, the scan skips the data between those ranges.
    """
    partitioned = wanted.select(key).repartitionByRange(KEY_RANGES, key)
    ranges = (
        partitioned.groupBy(spark_partition_id()).agg(F.min(key), F.max(key)).collect()
    )
    predicates = (col(key).between(low, high) for _, low, high in ranges)
    return frame.filter(reduce(or_, predicates, lit(False)))


def count_by_key(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Count rows per ``key`` as column ``name``, allowing a skew join back to ``frame``."""
    return splittable(frame.groupBy(key).agg(expr(f"count(*) AS {name}")), key)
