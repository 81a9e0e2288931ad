"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillmark.files import HadoopFileSystem, TemporaryFolder, escape_glob

# Enable Parquet delta encoding, which stores the small differences between sorted ids.
DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_SCOPE_FOLDERS: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root. In local mode, default to a folder in the SQL warehouse."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/tillmark-work"


def output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return a job's output path: ``out_dir`` if given, otherwise a new shared folder."""
    return out_dir or HadoopFileSystem(spark).new_folder(shared_root(spark), label)


def create_working_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared temp folder, removed when its ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(HadoopFileSystem(spark), shared_root(spark))
    if (scope_folders := _SCOPE_FOLDERS.get()) is not None:
        scope_folders.append(folder)
    return folder


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also enables column
    pruning downstream and gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    folder = create_working_folder(spark)
    df.write.mode("append").options(**write_options).parquet(folder.path)
    materialized = spark.read.schema(df.schema).parquet(escape_glob(folder.path))
    _TABLE_FOLDERS[materialized] = folder
    return materialized


def materialize_sorted(df: DataFrame, *id_cols: str) -> DataFrame:
    """Materialize as delta-encoded files sorted by ``id_cols``, compact at any cardinality."""
    return materialize(df.sortWithinPartitions(*id_cols), **DELTA_ENCODING_OPTIONS)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if folder := _TABLE_FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all working folders created in the block, e.g. during one micro-batch."""
    folders: list[TemporaryFolder] = []
    token = _SCOPE_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPE_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()
