"""Build the sparse text-by-n-gram incidence matrix, excluding word n-grams unique to one text.

Those columns make up most of the matrix and never contribute to an overlap. To find them, texts
are hash-partitioned into row blocks and n-grams into column blocks, and the counts are shuffled
between blocks as packed arrays. A row block emits each n-gram once, as a four-byte key, regardless
of its frequency.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillmark.llm import arrays
from tillmark.llm.corpus import Columns, make_batch_builder, map_groups
from tillmark.llm.words import Words
from tillmark.plans.parallel import repartition_by_keys

_COUNTS_SCHEMA = "row_block bigint, column_block bigint, columns binary, counts binary"
_ROWS_SCHEMA = (
    "node binary, size bigint, grams binary, prefix array<bigint>, rank bigint"
)


def build_incidence_rows(
    texts: DataFrame, blocks: int, n: int, threshold: Fraction
) -> DataFrame:
    """Build (node, size, grams, prefix, rank) per node from (node, text), in ``blocks`` blocks.

    ``size`` is the number of distinct n-grams in a text. ``grams`` packs the 64-bit hashes of those
    shared with other texts, and is empty if there are too few to meet ``threshold``. ``prefix``
    holds the rarest n-grams for prefix filtering: any two rows that meet the threshold share at
    least one. ``rank`` orders rows by the document frequency of their n-grams, so the original of
    many near-duplicates ranks highest.
    """
    partitioned = repartition_by_keys(
        texts.withColumn("block", pmod(xxhash64("node"), lit(blocks))), "block"
    )
    partial_counts = map_groups(
        partitioned,
        "block",
        partial(_count_columns, blocks=blocks, n=n),
        _COUNTS_SCHEMA,
    )
    shared_counts = map_groups(
        repartition_by_keys(partial_counts, "column_block"),
        "column_block",
        _sum_column_counts,
        _COUNTS_SCHEMA,
    )
    build_batch = make_batch_builder(_ROWS_SCHEMA)

    def build_rows(block: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(_build_block_rows(block, totals, blocks, n, threshold))
        )

    return (
        partitioned.groupBy("block")
        .cogroup(shared_counts.groupBy("row_block"))
        .applyInArrow(build_rows, _ROWS_SCHEMA)
    )


def _extract_ngram_entries(
    block: pa.Table, n: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct nodes, plus the row index and hash of their distinct n-grams."""
    node_codes, nodes = arrays.factorize(block["node"].combine_chunks())
    deduplicated = block.filter(arrays.first_occurrence_mask(node_codes))
    sizes, hashes = [], []
    for chunk in arrays.iter_chunks(deduplicated.to_batches(), 1 << 18):
        words = Words(chunk["text"], lower=True)
        offsets, word_hashes = arrays.pad_short_rows(
            words.offsets, words.hashes(), n, 0
        )
        rows, starts = arrays.window_starts(offsets, n)
        ngrams = arrays.window_hashes(word_hashes, n)[starts]
        is_first = arrays.first_occurrence_mask(
            arrays.factorize(ngrams + rows.view(np.uint64))[0]
        )
        sizes.append(np.bincount(rows[is_first], minlength=len(chunk)))
        hashes.append(ngrams[is_first])
    return (
        nodes,
        arrays.lengths_to_row_indices(np.concatenate(sizes)),
        np.concatenate(hashes),
    )


def _compute_column_keys(ngrams: np.ndarray, blocks: int) -> np.ndarray:
    """Compute n-gram aggregation keys: the column block in the high 32 bits, a hash in the low 32.

    Collisions only overestimate n-gram frequencies, so they cause no false negatives.
    """
    return (
        ((ngrams >> 32) * np.uint64(blocks) >> 32) << 32 | ngrams & 0xFFFFFFFF
    ).view(np.int64)


def _count_columns(block: pa.Table, blocks: int, n: int) -> Columns:
    column_keys, counts = arrays.value_counts(
        _compute_column_keys(_extract_ngram_entries(block, n)[2], blocks)
    )
    offsets = arrays.run_offsets(column_keys >> 32)
    return {
        "row_block": np.full(len(offsets) - 1, block["block"][0].as_py()),
        "column_block": column_keys[offsets[:-1]] >> 32,
        "columns": arrays.pack(offsets, column_keys.astype("<u4")),
        "counts": arrays.pack(offsets, counts.astype("<f4")),
    }


def _sum_column_counts(messages: pa.Table) -> Columns:
    """Sum the partial counts and return, for each row block, its columns with a total above 1."""
    offsets, column_keys = arrays.unpack(messages["columns"], "<u4")
    _, counts = arrays.unpack(messages["counts"], "<f4")
    sorted_entries = np.sort(
        column_keys.astype(np.uint64) << 32
        | np.arange(len(column_keys), dtype=np.uint64)
    )
    key_offsets = arrays.run_offsets(sorted_entries >> 32)
    order = sorted_entries.astype(np.uint32)
    totals = np.empty_like(counts)
    totals[order] = arrays.row_sums(counts[order].astype(np.int64), key_offsets).repeat(
        np.diff(key_offsets)
    )
    shared_indices = np.flatnonzero(totals > 1)
    shared_offsets = shared_indices.searchsorted(offsets)
    nonempty_rows = np.flatnonzero(np.diff(shared_offsets))
    shared_offsets = np.append(shared_offsets[nonempty_rows], len(shared_indices))
    return {
        "row_block": messages["row_block"].take(nonempty_rows),
        "column_block": messages["column_block"].take(nonempty_rows),
        "columns": arrays.pack(shared_offsets, column_keys[shared_indices]),
        "counts": arrays.pack(shared_offsets, totals[shared_indices]),
    }


def _build_block_rows(
    block: pa.Table, totals: pa.Table, blocks: int, n: int, threshold: Fraction
) -> Columns:
    nodes, rows, ngrams = _extract_ngram_entries(block, n)
    sizes = np.bincount(rows, minlength=len(nodes))
    offsets, column_keys = arrays.unpack(totals["columns"], "<u4")
    column_keys = (
        totals["column_block"].to_numpy().repeat(np.diff(offsets)) << 32 | column_keys
    )
    column_indices = arrays.lookup_indices(
        _compute_column_keys(ngrams, blocks), pa.array(column_keys)
    )

    # A match must share at least ceil(threshold * size) of the row's n-grams.
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    num_shared = np.bincount(rows[column_indices >= 0], minlength=len(nodes))
    num_shared[num_shared < min_overlap] = 0
    candidate_indices = np.flatnonzero((column_indices >= 0) & (num_shared > 0)[rows])
    rows = rows[candidate_indices]
    ngrams = ngrams[candidate_indices].view(np.int64)
    doc_freqs = arrays.unpack(totals["counts"], "<f4")[1][
        column_indices[candidate_indices]
    ]
    ngrams = ngrams[np.lexsort((ngrams, doc_freqs, rows))]
    offsets = arrays.lengths_to_offsets(num_shared)

    prefix_lengths = np.where(num_shared > 0, num_shared - min_overlap + 1, 0)
    prefixes = ngrams[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    mean_log_freq = np.bincount(rows, np.log2(doc_freqs), len(nodes)) / np.maximum(
        sizes, 1
    )
    tie_breaker = arrays.unpack(nodes, "<i8")[1][::2] & (1 << 48) - 1
    return {
        "node": nodes,
        "size": sizes,
        "grams": arrays.pack(offsets, ngrams),
        "prefix": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
        ),
        "rank": (mean_log_freq * 512).astype(np.int64) << 48 | tie_breaker,
    }
