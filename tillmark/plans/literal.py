"""Helpers for creating and collecting small DataFrames on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows.

    Passing the rows as an Arrow table embeds them in the plan with a known size, whereas a plain
    list would be read through Python workers on every use.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating beyond ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} rows of ({', '.join(df.columns)})"
        )
    return rows


def materialize_local(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a small result, such as a top-k list, on the driver to avoid recomputation."""
    return create_local_df(df.sparkSession, collect_bounded(df, max_rows), df.schema)
