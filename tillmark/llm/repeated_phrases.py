"""Deduplicate passages across documents using sharded Aho-Corasick automata.

``passages`` scans all documents and routes each passage to the one shard whose phrases it could
contain. Each shard confirms which windows occur in multiple documents, merges those that always
co-occur into phrases, compiles the phrases into automata and scans its text with them. Only
occurrences reported by the automata are removed, so every match is exact.

Words are delimited by ASCII whitespace and compared without normalization. The document with the
smallest id keeps all of its occurrences of a passage. Rows with the same id are not deduplicated
against each other, and a row with a null id is neither modified nor causes removals elsewhere.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm import arrays
from tillmark.llm.corpus import Columns
from tillmark.llm.passages import SHARD_BYTES, WindowConfig, search_shards
from tillmark.llm.spans import remove_spans
from tillmark.llm.words import Words

# Word budget per automaton. Each distinct word maps to one character, starting at _FIRST_SYMBOL.
AUTOMATON_WORDS = 1 << 19
_FIRST_SYMBOL, _OTHER_WORD = 0x10000, ord(" ")

_IDS = np.iinfo(np.int64)


def find_copied_phrases(
    docs: DataFrame, min_words: int = 50, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return (key, start, end, first_doc_id) for byte spans copied from an earlier document."""
    search = partial(_find_copied_occurrences, min_words=min_words)
    windows = WindowConfig(min_words, of_words=True)
    matches = search_shards(docs, windows, search, "first_doc_id bigint", shard_bytes)
    return matches.filter("key.doc_id > first_doc_id")


def remove_copied_phrases(
    docs: DataFrame, min_words: int = 50, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove copied phrases and return (doc_id, bytes, spans, kept) for every document.

    ``spans`` are the ranges of ``bytes`` covered by windows of ``min_words`` that also occur in a
    document with a smaller id. ``kept`` is the remaining text, with its whitespace preserved.
    """
    deduped = remove_spans(
        docs, find_copied_phrases(docs, min_words, shard_bytes=shard_bytes)
    )
    return deduped.withColumn("kept", deduped["kept"].cast("string"))


def _find_copied_occurrences(shard: pa.Table, min_words: int) -> Columns:
    words = Words(shard["text"])
    word_ids, _ = arrays.factorize(words.strings())
    first_ids = shard["first_doc_id"].fill_null(_IDS.max).to_numpy()
    last_ids = shard["last_doc_id"].fill_null(_IDS.min).to_numpy()
    starts, sizes = _find_shared_phrases(
        words, word_ids, first_ids, last_ids, min_words
    )

    matches = [np.zeros((0, 2), np.int64)]
    for batch in arrays.slices(sizes, AUTOMATON_WORDS):
        matches.append(
            _locate(word_ids, starts[batch], sizes[batch]) + (0, batch.start)
        )
    last_words, phrases = np.concatenate(matches).T
    first_words = last_words - sizes[phrases] + 1
    word_rows = words.rows()
    same_row = word_rows[first_words] == word_rows[last_words]
    first_words = first_words[same_row]
    last_words = last_words[same_row]
    phrases = phrases[same_row]

    rows = word_rows[first_words]
    source_ids = _min_id_per_group(phrases, first_ids[rows])
    first_indices, ends = arrays.merge_spans(
        words.starts[first_words], words.ends[last_words], source_ids, rows
    )
    is_copied = last_ids[rows[first_indices]] > source_ids[first_indices]
    first_indices = first_indices[is_copied]
    ends = ends[is_copied]
    base = words.text_offsets[rows[first_indices]]
    return {
        "row": rows[first_indices],
        "start": words.starts[first_words[first_indices]] - base,
        "end": ends - base,
        "first_doc_id": source_ids[first_indices],
    }


def _min_id_per_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each element's group."""
    min_ids = np.full(groups.max(initial=0) + 1, _IDS.max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids[groups]


def _find_shared_phrases(
    words: Words,
    word_ids: np.ndarray,
    first_ids: np.ndarray,
    last_ids: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length, in words, of one occurrence of each cross-document phrase.

    A phrase is a maximal chain of windows that always co-occur. Every occurrence of a repeated
    window therefore lies within a full occurrence of its phrase, and a copied page needs a single
    pattern instead of one per word.
    """
    rows, starts = arrays.window_starts(words.offsets, size)
    windows, _ = arrays.factorize(
        arrays.window_hashes(arrays.mix64(word_ids), size)[starts]
    )
    counts = np.bincount(windows)[windows]
    in_later_doc = last_ids[rows] > _min_id_per_group(windows, first_ids[rows])
    is_shared = np.bincount(windows, in_later_doc)[windows] > 0

    pair_starts = np.flatnonzero(rows[1:] == rows[:-1])
    pair_ids, _ = arrays.factorize(
        windows[pair_starts] << 32 | windows[pair_starts + 1]
    )
    pair_counts = np.bincount(pair_ids)[pair_ids]
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[pair_starts + 1] = (pair_counts != counts[pair_starts]) | (
        pair_counts != counts[pair_starts + 1]
    )
    chain_offsets = np.flatnonzero(is_boundary)
    selected = (is_shared & arrays.first_occurrence_mask(windows))[chain_offsets[:-1]]
    return (
        starts[chain_offsets[:-1][selected]],
        np.diff(chain_offsets)[selected] + size - 1,
    )


def _locate(word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Scan all words with an automaton of the phrases, returning (last word, phrase) per match."""
    vocabulary, _ = arrays.value_counts(word_ids[arrays.concat_ranges(starts, sizes)])
    symbols = np.full(word_ids.max() + 1, _OTHER_WORD, "<u4")
    symbols[vocabulary] = _FIRST_SYMBOL + np.arange(len(vocabulary))
    stream = symbols[word_ids].tobytes().decode("utf-32-le")

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
        automaton.add_word(stream[start : start + size], phrase_id)
    automaton.make_automaton()
    return np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64).reshape(
        -1, 2
    )
