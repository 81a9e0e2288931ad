"""Spark expressions for half-open spans (start, end) within a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array, struct

from tillmark.llm.corpus import broadcast_if_small, select_keyed_texts, stage

EMPTY_SPANS = "CAST(array() AS array<struct<start: int, end: int>>)"


def collect_spans() -> Column:
    """Aggregate distinct (start, end) pairs into the ``spans`` array used by ``merge_spans``."""
    return collect_set(struct("start", "end")).alias("spans")


def merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals in the ``spans`` array, sorted by start.

    With starts and ends sorted independently, a gap lies wherever a start exceeds the previous end.
    """
    merge_sql = """zip_with(
        filter(starts, (s, i) -> i = 0 OR s > get(ends, i - 1)),
        filter(ends, (e, i) -> i = size(ends) - 1 OR get(starts, i + 1) > e),
        (s, e) -> named_struct('start', s, 'end', e))"""
    bounds = {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
    return df.withColumns(bounds).withColumn("spans", expr(merge_sql)).drop(*bounds)


def covered_length() -> Column:
    """Return the total length of ``spans``, which must be disjoint."""
    return expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return (doc_id, bytes, spans, kept): each text, its merged spans and the bytes outside them.

    ``spans`` holds (key, start, end) in bytes. Its rows per document are bounded by the text size.
    """
    merged = stage(merge_spans(spans.groupBy("key").agg(collect_spans())))
    docs_with_spans = select_keyed_texts(docs).join(
        broadcast_if_small(merged, "100 + 32 * size(spans)"), "key", "left"
    )
    retained_sql = """zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, length(bytes)),
        (start, end) -> string(substring(bytes, start + 1, end - start)))"""
    return docs_with_spans.selectExpr(
        "key.doc_id AS doc_id",
        "binary(text) AS bytes",
        f"coalesce(spans, {EMPTY_SPANS}) AS spans",
    ).withColumn("kept", expr(f"binary(array_join({retained_sql}, ''))"))
