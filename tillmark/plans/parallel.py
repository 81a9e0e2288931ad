"""Concurrency and partitioning helpers for using all available cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, raising errors only after all have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, so one stage can process them all."""
    return reduce(DataFrame.unionByName, dfs)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE does not coalesce, at least one per core."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    A large table already has enough partitions and is returned without a shuffle.
    """
    cores = core_count(df.sparkSession)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, before a step that multiplies rows.

    AQE would size the partitions from the input rows, without accounting for the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
