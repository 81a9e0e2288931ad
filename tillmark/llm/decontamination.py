"""Benchmark decontamination: find documents that would leak evaluation data into training.

Benchmark items have ``item_id`` and ``text``. An item with no words matches nothing. Rows with the
same id count as one item. Items with a null id still match, but are omitted from ``item_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from tillmark.llm.corpus import exclude_by_key
from tillmark.llm.positional_index import PositionalIndex
from tillmark.llm.spans import EMPTY_SPANS, collect_spans, covered_length, merge_spans

_DOCUMENT_KEY = ["segment", "slot"]


def benchmark_overlap(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return (doc_id, n_words, item_ids, spans, n_hit) for every indexed document.

    ``spans`` are the merged word ranges matched by ``PositionalIndex.search``, and ``n_hit`` is
    their total length. ``item_ids`` are the ids of the matching items, sorted as strings.
    """
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    matches = (
        index.search(benchmark, window, slop)
        .groupBy(*_DOCUMENT_KEY)
        .agg(item_ids, collect_spans())
    )
    return (
        index.documents()
        .join(merge_spans(matches), _DOCUMENT_KEY, "left")
        .selectExpr(
            "key.doc_id AS doc_id",
            "n_words",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(spans, {EMPTY_SPANS}) AS spans",
        )
        .withColumn("n_hit", covered_length())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a word window from any benchmark item."""
    index = PositionalIndex.build(docs)
    matches = index.search(benchmark, window, slop)
    return exclude_by_key(
        docs, index.documents().join(matches, _DOCUMENT_KEY, "left_semi")
    )
