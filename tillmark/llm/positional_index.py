"""A positional inverted index of a corpus, stored as a table, with phrase and proximity search.

The corpus is indexed as it is read, in segments of a few megabytes and without a shuffle. The table
has one row per segment and term, holding the term's delta-encoded word positions. Posting lists are
therefore bounded by the segment size, even for frequent terms. A search shuffles only the lists of
its query terms and intersects them per segment, starting from the rarest term.

Words are runs of letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillmark.files import escape_glob
from tillmark.llm import arrays
from tillmark.llm.corpus import (
    Columns,
    select_keyed_texts,
    map_chunks,
    map_groups,
    broadcast_per_worker,
    stage,
    sanitize_text,
)
from tillmark.llm.words import ALPHANUMERIC, Words
from tillmark.plans.parallel import repartition_by_keys, union_all

# The empty term is reserved for a segment's documents: their keys, and their word counts in gaps.
_DOCUMENTS_TERM = b""
_SCHEMA = """segment bigint, term binary, gaps binary,
    keys array<struct<doc_id: bigint, text_hash: bigint>>"""
_MATCHES_SCHEMA = "segment bigint, slot int, item_id string, start int, end int"

_MAX_CANDIDATES_PER_BATCH = 1 << 19
_MISSING_TERM = -1


@dataclass(frozen=True)
class PositionalIndex:
    """Posting lists for every word in a corpus. Documents are identified by segment and slot."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, *, segment_bytes: int = 4 << 20
    ) -> PositionalIndex:
        """Index ``docs`` into the new directory ``path``, or into a staging table if omitted."""
        segment_counter = iter(range(1 << 32))

        def index_segment(chunk: pa.RecordBatch) -> Columns:
            return _build_postings(
                chunk, TaskContext.get().partitionId() << 32 | next(segment_counter)
            )

        postings = map_chunks(
            select_keyed_texts(docs), index_segment, _SCHEMA, segment_bytes
        )
        options = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
        if path is None:
            return cls(stage(postings, **options))
        postings.write.options(**options).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an existing index for searching."""
        return cls(spark.read.schema(_SCHEMA).parquet(escape_glob(path)))

    def documents(self) -> DataFrame:
        """Return (segment, slot, key, n_words) for every indexed row."""

        def explode_documents(batch: pa.RecordBatch) -> Columns:
            offsets, word_counts = arrays.unpack(batch["gaps"], "<u4")
            return {
                "segment": batch["segment"].to_numpy().repeat(np.diff(offsets)),
                "slot": arrays.concat_ranges(0, np.diff(offsets)),
                "key": batch["keys"].flatten(),
                "n_words": word_counts,
            }

        schema = """segment bigint, slot int,
            key struct<doc_id: bigint, text_hash: bigint>, n_words bigint"""
        doc_metadata = self.postings.filter(col("term") == lit(_DOCUMENTS_TERM))
        return map_chunks(doc_metadata, explode_documents, schema, column="gaps")

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        *,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return (segment, slot, item_id, start, end) for the maximal word spans matching an item.

        ``items`` has ``item_id`` and ``text``. Every ``window`` consecutive words of an item form a
        phrase; a shorter item is a single phrase, and one without words matches nothing. A phrase
        matches at any occurrence of its first word where the remaining words follow in order, with
        at most ``slop`` intervening words in total. Items are searched in blocks of about
        ``block_bytes``, so there is no limit on their number.
        """
        items = items.select(
            col("item_id").cast("string"), sanitize_text().alias("text")
        ).distinct()
        total_bytes = items.selectExpr("sum(octet_length(text) + 32)").first()[0] or 0
        num_blocks = total_bytes // block_bytes + 1
        block = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        return union_all(
            self._search_block(
                _build_phrases(items.filter(block == block_id).toArrow(), window), slop
            )
            for block_id in range(num_blocks)
        )

    def _search_block(self, phrases: _Phrases, slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        terms = pa.concat_arrays([pa.array([_DOCUMENTS_TERM]), phrases.vocabulary])
        query_terms = broadcast(spark.createDataFrame(pa.table({"term": terms})))
        postings = self.postings.drop("keys").join(query_terms, "term", "left_semi")
        get_phrases = broadcast_per_worker(spark, phrases)
        return map_groups(
            repartition_by_keys(postings, "segment"),
            "segment",
            lambda segment: _search_segment(segment, get_phrases(), slop),
            _MATCHES_SCHEMA,
        )


def _build_postings(chunk: pa.RecordBatch, segment_id: int) -> Columns:
    words = Words(chunk["text"], ALPHANUMERIC, lower=True)
    term_ids, terms = arrays.factorize(words.strings())
    sizes = np.bincount(term_ids)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    gaps = np.diff(positions, prepend=positions[:1])
    list_starts = arrays.lengths_to_offsets(sizes)[:-1]
    gaps[list_starts] = positions[list_starts]

    key_offsets = np.full(len(terms) + 2, len(chunk), np.int32)
    key_offsets[0] = 0
    return {
        "segment": np.full(len(terms) + 1, segment_id),
        "term": pa.concat_arrays([pa.array([_DOCUMENTS_TERM]), terms]),
        "gaps": arrays.pack(
            arrays.lengths_to_offsets(np.append(len(chunk), sizes)),
            np.append(words.counts.astype("<u4"), gaps),
        ),
        "keys": pa.ListArray.from_arrays(key_offsets, chunk["key"]),
    }


class _Phrases(NamedTuple):
    """Row i of ``terms`` is a phrase of item ``items[i]``, padded with ``_MISSING_TERM``."""

    vocabulary: pa.Array
    item_ids: pa.Array
    items: np.ndarray
    terms: np.ndarray


def _build_phrases(items: pa.Table, window: int) -> _Phrases:
    words = Words(items["text"], ALPHANUMERIC, lower=True)
    term_ids, vocabulary = arrays.factorize(words.strings())
    offsets, term_ids = arrays.pad_short_rows(
        words.offsets, term_ids, window, _MISSING_TERM
    )
    rows, starts = arrays.window_starts(offsets, window)
    terms = term_ids.astype(np.int32)[starts[:, None] + np.arange(window)]
    distinct = np.unique(np.column_stack([rows.astype(np.int32), terms]), axis=0)
    return _Phrases(
        vocabulary, items["item_id"].combine_chunks(), distinct[:, 0], distinct[:, 1:]
    )


class _PostingLists:
    """A segment's posting lists, stored as one sorted array of packed (term, position) pairs."""

    def __init__(self, postings: pa.Table, vocabulary: pa.Array):
        terms = arrays.lookup_indices(postings["term"], vocabulary).astype(np.int64)
        order = np.argsort(terms)
        offsets, gaps = arrays.unpack(postings["gaps"].take(order), "<u4")
        prefix_sums = arrays.lengths_to_offsets(gaps)
        sizes = np.diff(offsets)
        entries = prefix_sums[1:] + (
            (terms[order] << 32) - prefix_sums[offsets[:-1]]
        ).repeat(sizes)
        self.entries = np.append(entries, len(vocabulary) + 1 << 32)
        self.offsets = self.entries.searchsorted(np.arange(len(vocabulary) + 1) << 32)
        # The last size belongs to _MISSING_TERM, which must never rank as rare.
        self.sizes = np.append(np.diff(self.offsets), 1 << 30).astype(np.int32)

    def following(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or at least 2**32 if none."""
        base = terms.astype(np.int64) << 32
        return (
            self.entries[self.entries.searchsorted(base + np.maximum(positions, 0))]
            - base
        )


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> Columns:
    is_metadata = pc.equal(pc.binary_length(segment["term"]), 0)
    doc_offsets = arrays.lengths_to_offsets(
        arrays.unpack(segment["gaps"].filter(is_metadata), "<u4")[1]
    )
    postings = _PostingLists(segment.filter(pc.invert(is_metadata)), phrases.vocabulary)

    spans = np.zeros((4, 0), np.int64)
    for phrase_ids, starts, ends in _find_phrase_matches(postings, phrases.terms, slop):
        slots = doc_offsets.searchsorted(starts, "right") - 1
        matches = np.stack([starts, ends, slots, phrases.items[phrase_ids]])
        spans = np.hstack([spans, matches[:, ends <= doc_offsets[slots + 1]]])
        first_indices, ends = arrays.merge_spans(*spans)
        spans = spans[:, first_indices]
        spans[1] = ends
    starts, ends, slots, items = spans
    return {
        "segment": np.full(len(slots), segment["segment"][0].as_py()),
        "slot": slots,
        "item_id": phrases.item_ids.take(items),
        "start": starts - doc_offsets[slots],
        "end": ends - doc_offsets[slots],
    }


def _find_phrase_matches(
    postings: _PostingLists, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (phrase, start, end) for every match in a segment, in batches of bounded size."""
    candidates = np.flatnonzero(postings.sizes[terms].all(axis=1))
    terms = terms[candidates]
    by_rarity = np.argsort(postings.sizes[terms], axis=1, kind="stable")
    rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]

    for batch in arrays.slices(
        postings.sizes[rarest], _MAX_CANDIDATES_PER_BATCH // (slop + 1)
    ):
        # Candidate starts are the positions of the rarest term minus its offset in the phrase.
        sizes = postings.sizes[rarest[batch]]
        phrase_ids = batch.start + arrays.lengths_to_row_indices(sizes)
        positions = (
            postings.entries[
                arrays.concat_ranges(postings.offsets[rarest[batch]], sizes)
            ]
            & 0xFFFFFFFF
        )
        starts = positions - by_rarity[phrase_ids, 0]
        for rank in range(1, terms.shape[1]):
            offset = by_rarity[phrase_ids, rank]
            term = terms[phrase_ids, offset]
            expected = starts + offset
            in_range = (term == _MISSING_TERM) | (
                postings.following(term, expected - slop) <= expected + slop
            )
            phrase_ids = phrase_ids[in_range]
            starts = starts[in_range]

        # All terms are near their expected positions. Verify each start that the slop allows.
        phrase_ids = phrase_ids.repeat(slop + 1)
        earliest = (starts[:, None] - np.arange(slop + 1)).ravel()
        starts = postings.following(terms[phrase_ids, 0], earliest)
        ends = starts + 1
        skipped = np.zeros(len(starts), np.int64)
        for offset in range(1, terms.shape[1]):
            active = np.flatnonzero(
                (terms[phrase_ids, offset] != _MISSING_TERM) & (skipped <= slop)
            )
            next_positions = postings.following(
                terms[phrase_ids[active], offset], ends[active] & 0xFFFFFFFF
            )
            skipped[active] += next_positions - ends[active]
            ends[active] = next_positions + 1
        matched = (starts == earliest) & (skipped <= slop)
        yield candidates[phrase_ids[matched]], starts[matched], ends[matched]
