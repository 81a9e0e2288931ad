"""Shared Spark helpers for the corpus operators: row keys, sampling, staging and filtering."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.llm.arrays import iter_chunks
from tillmark.plans.scratch import materialize
from tillmark.session import with_defaults

Value = TypeVar("Value")

# Return type of executor-side functions: Arrow or NumPy arrays keyed by column name.
Columns = Mapping[str, Any]

KEY = "key struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_BYTES = 48 << 20
BATCH_BYTES = 8 << 20

_STAGE_SETTINGS = {
    # Shuffle files left over from materializing a table can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Transferring a batch to Python creates several off-heap copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def row_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    Only rows with the same id and text hash share a key.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(sanitize_text()).alias("text_hash")).alias("key")


def sanitize_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) with the text sanitized."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select (key, text) with the text sanitized."""
    return docs.select(row_key(), sanitize_text().alias("text"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select (key, row), nesting all input columns in a struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def exclude_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded``."""
    keys = broadcast_if_small(stage(excluded.select("key").distinct()))
    return pack_keyed_rows(docs).join(keys, "key", "left_anti").select("row.*")


def stage(df: DataFrame, **write_options: str) -> DataFrame:
    """Materialize ``df`` with small Arrow batches and shuffle file cleanup enabled."""
    with with_defaults(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, **write_options)


def broadcast_if_small(df: DataFrame, row_bytes: str = "100") -> DataFrame:
    """Add a broadcast hint to a staged table if it is small enough, to avoid shuffling the texts.

    ``row_bytes`` is a SQL expression for the in-memory size of a row. Larger tables fall back to
    a shuffle join.
    """
    total_bytes = df.selectExpr(f"sum(bigint({row_bytes}))").first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def chance(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labels(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Return a staged (doc_id, positive) table of up to ``limit`` labelled ids, sampled by hash.

    Null ids and labels are ignored. Multiple labels for an id are resolved by majority vote, with
    ties counted as negative.
    """
    majority_labels = (
        labels.select(
            col("doc_id").cast("bigint"), col(label).cast("int").alias("vote")
        )
        .dropna()
        .groupBy("doc_id")
        .agg((avg("vote") > 0.5).alias("positive"))
    )
    # Downsample first so that the final sort's input stays near the limit for any number of tasks.
    sampled = majority_labels.where(
        chance("doc_id") * majority_labels.count() < 2 * limit + 100
    )
    return stage(sampled.orderBy(chance("doc_id"), "doc_id").limit(limit))


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts named arrays to a record batch with this Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        def cast_column(field: pa.Field) -> pa.Array:
            values = columns[field.name]
            if isinstance(values, pa.ChunkedArray):
                values = values.combine_chunks()
            if isinstance(values, pa.Array):
                return values.cast(field.type)
            return pa.array(values, field.type)

        return pa.record_batch(
            [cast_column(field) for field in arrow_schema], schema=arrow_schema
        )

    return build_batch


def map_chunks(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = 1 << 20,
    column: str = "text",
) -> DataFrame:
    """Apply ``work`` to ``df`` in chunks with about ``max_bytes`` in ``column``."""
    build_batch = make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, max_bytes, column):
            yield build_batch(work(chunk))

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``work`` to each group. The caller must bound the group size."""
    build_batch = make_batch_builder(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(build_batch(work(group))), schema
    )


def broadcast_per_worker(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size and return a getter that caches one copy per worker."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_value
