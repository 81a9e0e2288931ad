"""Tests for the helpers that bound per-task memory usage."""

from __future__ import annotations

from tillmark.llm import corpus


def test_staging_limits_batch_size_and_restores_session_conf(spark):
    n_rows = 300
    row_bytes = 100_000
    original_conf = spark.conf.getAll
    docs = spark.range(n_rows, numPartitions=1).selectExpr(
        f"rpad(id, {row_bytes}, 'x') AS text"
    )
    sizes_df = corpus.map_chunks(
        docs, lambda batch: {"rows": [len(batch)]}, "rows int", 1 << 30
    )
    batch_sizes = [size for (size,) in corpus.stage(sizes_df).collect()]
    assert sum(batch_sizes) == n_rows
    assert (max(batch_sizes) - 1) * row_bytes <= corpus.BATCH_BYTES
    assert spark.conf.getAll == original_conf
