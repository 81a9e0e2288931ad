"""Remove long duplicate byte strings using run-length Burrows-Wheeler indexes.

``passages`` partitions candidate duplicates into shards, co-locating the copies of a text. Each
shard is indexed, the index gives the longest match elsewhere for every byte position, and matches
of at least the minimum length are marked for removal.

Texts are UTF-8 bytes, and matches never cross documents. All occurrences are removed, including the
first, even if they overlap or are in the same document; duplicate rows count as copies of each
other. A text shorter than the minimum is left unchanged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm import arrays
from tillmark.llm.corpus import Columns
from tillmark.llm.passages import SHARD_BYTES, WindowConfig, search_shards
from tillmark.llm.run_length_index import RunLengthIndex
from tillmark.llm.spans import remove_spans

# Sentinel bytes that never occur in valid UTF-8.
_SEPARATOR, _TERMINATOR = 0xFE, 0xFF


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate byte strings and return (doc_id, bytes, spans, kept) for every document.

    ``spans`` are the maximal ranges of ``bytes`` covered by substrings of ``min_bytes`` that also
    occur elsewhere. ``kept`` is the remainder, as binary because a span may split a character.
    """
    search = partial(_find_long_matches, min_bytes=min_bytes)
    matches = search_shards(
        docs, WindowConfig(min_bytes), search, "longest int", shard_bytes
    )
    return remove_spans(docs, matches)


def _find_long_matches(shard: pa.Table, min_bytes: int) -> Columns:
    # Index at most two copies of a passage, since more would produce the same matches.
    rows = arrays.lengths_to_row_indices(np.minimum(shard["copies"].to_numpy(), 2))
    offsets, data = arrays.unpack(shard["text"].take(rows))
    text = np.insert(data, offsets[1:], _SEPARATOR)
    text[-1] = _TERMINATOR
    offsets = offsets + np.arange(len(offsets))

    lengths = RunLengthIndex.build(text).matching_statistics(text)
    remaining_bytes = (offsets[1:] - 1).repeat(np.diff(offsets)) - np.arange(len(text))
    lengths = np.minimum(lengths, remaining_bytes)

    starts = np.flatnonzero(lengths >= min_bytes)
    runs = arrays.run_offsets(starts - np.arange(len(starts)))
    first_starts = starts[runs[:-1]]
    last_starts = starts[runs[1:] - 1]
    passage_ids = offsets.searchsorted(first_starts, "right") - 1
    is_first_copy = arrays.first_occurrence_mask(rows)[passage_ids]
    return {
        "row": rows[passage_ids][is_first_copy],
        "start": (first_starts - offsets[passage_ids])[is_first_copy],
        "end": (last_starts + min_bytes - offsets[passage_ids])[is_first_copy],
        "longest": np.maximum.reduceat(lengths[starts], runs[:-1])[is_first_copy],
    }
