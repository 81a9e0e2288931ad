"""Aggregations defined by Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute one named column per aggregation; no keys gives a single row.

    Keys and aggregations are SQL expressions: this is to ``groupBy`` what ``selectExpr`` is to
    ``select``.
    """
    agg_cols = [F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()]
    return df.groupBy(*map(F.expr, keys)).agg(*agg_cols)
