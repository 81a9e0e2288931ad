"""Exactly-once building blocks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmark.files import HadoopFileSystem
from tillmark.plans.literal import create_local_df
from tillmark.plans.scratch import scratch_scope
from tillmark.session import STATE_STORE_SETTINGS, with_defaults
from tillmark.sources.warehouse import Transaction, Warehouse

MergeFunction = Callable[[Transaction, DataFrame], object]


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream across micro-batches, keeping the first row for each key.

    The state store holds one entry per key. Exact duplicates within each Arrow batch are dropped
    first, so a heavily duplicated row does not skew a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def merge_stream(
    stream: DataFrame, root: str, name: str, merge_fn: MergeFunction
) -> DataFrame:
    """Apply ``merge_fn`` to each available batch in its own transaction and return table ``name``.

    The batch count is committed with the tables, so a batch that Spark replays after a restart is
    detected and skipped. Writes are idempotent even if ``merge_fn`` appends or increments totals.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{root}/progress/{name}"
    batch_count_key = f"{name}_batches"
    if Warehouse(spark, root).notes.get(batch_count_key) and not HadoopFileSystem(
        spark
    ).exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so it is unknown which files {name} holds"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch.sparkSession, root)
        if batch_id < warehouse.notes.get(batch_count_key, 0):
            # Stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), warehouse.transaction() as txn:
            merge_fn(txn, batch)
            txn.notes[batch_count_key] = batch_id + 1

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    with with_defaults(spark, STATE_STORE_SETTINGS):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    warehouse = Warehouse(spark, root)
    if name not in warehouse:
        # No files have arrived yet, so merge an empty batch to create the tables.
        with warehouse.transaction() as txn:
            merge_fn(txn, create_local_df(spark, [], stream.schema))
    return warehouse.read(name)


def upsert_stream(
    stream: DataFrame, root: str, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into table ``name`` by ``key`` and return the table."""
    return merge_stream(
        stream, root, name, lambda txn, batch: txn.upsert(name, batch, key)
    )
