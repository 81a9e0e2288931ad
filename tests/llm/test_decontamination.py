"""Tests for phrase and proximity search in the positional index."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import tokenize, read_table_rows, sliding_windows
from tillmark.llm import jobs
from tillmark.llm.decontamination import benchmark_overlap, drop_contaminated
from tillmark.llm.positional_index import PositionalIndex


def reference_hits(documents, items, window: int = 10, slop: int = 0):
    """Yield each document's id, word count, hit positions and matching benchmark item ids."""
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for phrase in sliding_windows(words, min(window, len(words))):
            phrases_by_first_word[phrase[0]].add((item_id, phrase))

    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                if end := find_match_end(words, start, phrase, slop):
                    hit_positions.update(range(start, end))
                    matched_ids.add(item_id)
        yield doc_id, len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def find_match_end(
    words: list[str], start: int, phrase: tuple, slop: int
) -> int | None:
    end = start
    for count, word in enumerate(phrase, 1):
        if word not in words[end : start + count + slop]:
            return None
        end = words.index(word, end) + 1
    return end


def test_overlap_matches_brute_force(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    items = read_table_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in reference_hits(documents, items)
    ]
    assert_same_rows(jobs.benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_persisted_multi_segment_index_finds_proximity_matches(
    spark, frame, tmp_path, slop
):
    rng = random.Random(slop)

    def generate_rows(count: int, max_words: int) -> list[tuple[int, str]]:
        sizes = (rng.randint(0, max_words) for _ in range(count))
        return list(
            enumerate(" ".join(rng.choices("aaabbcdefg", k=size)) for size in sizes)
        )

    documents = generate_rows(150, 25)
    items = generate_rows(12, 8)
    docs = frame("doc_id long, text string", *documents)
    benchmark = frame("item_id int, text string", *items)
    PositionalIndex.build(docs, f"{tmp_path}/index", segment_bytes=200)
    index = PositionalIndex.open(spark, f"{tmp_path}/index")
    actual = [
        (
            row.doc_id,
            row.n_words,
            {pos for span in row.spans for pos in range(*span)},
            row.item_ids,
        )
        for row in benchmark_overlap(index, benchmark, 4, slop)
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == list(reference_hits(documents, items, 4, slop))
    blockwise_hits = index.search(benchmark, 4, slop, block_bytes=200)
    assert_same_rows(blockwise_hits, index.search(benchmark, 4, slop).collect())


def test_rows_with_duplicate_ids_are_filtered_independently(frame):
    rows = [
        (1, "the exam answer"),
        (1, "clean"),
        (None, "Exam: answer"),
        (None, None),
        (2, "exam"),
    ]
    benchmark = frame("item_id long, text string", (7, "exam answer"))
    clean_df = drop_contaminated(frame("doc_id long, text string", *rows), benchmark)
    assert_same_rows(clean_df, [(1, "clean"), (None, None), (2, "exam")])
