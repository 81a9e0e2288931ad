"""Tests for the n-gram Jaccard join against a brute-force all-pairs reference."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    spaced_words,
    read_table_rows,
    sliding_windows,
)
from tillmark.llm import jobs
from tillmark.llm.jaccard import JaccardJoin, drop_near_duplicates


def reference_similar_pairs(
    documents, n: int = 5, threshold: Fraction = Fraction(3, 4)
):
    """Return each document's n-gram set and the overlap of every pair that meets the threshold."""
    doc_words = [spaced_words(text, lower=True) for _, text in documents]
    ngram_sets = [
        set(map(hash, sliding_windows(words, min(n, len(words)))))
        for words in doc_words
    ]
    pairs = combinations(range(len(ngram_sets)), 2)
    overlaps = {
        (left, right): len(ngram_sets[left] & ngram_sets[right])
        for left, right in pairs
    }
    return ngram_sets, {
        (left, right): overlap
        for (left, right), overlap in overlaps.items()
        if overlap and overlap >= threshold * len(ngram_sets[left] | ngram_sets[right])
    }


def reference_components(documents, **options):
    ngram_sets, edges = reference_similar_pairs(documents, **options)
    components = [{row} for row in range(len(ngram_sets))]
    for left, right in edges:
        components[left] |= components[right]
        for row in components[right]:
            components[row] = components[left]
    for (doc_id, _), ngrams, component in zip(documents, ngram_sets, components):
        ids = {documents[row][0] for row in component} - {None}
        yield doc_id, len(ngrams), min(ids, default=None), len(component)


def test_components_match_brute_force(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert_same_rows(
        jobs.near_duplicates(spark, corpus_dir), reference_components(documents)
    )


@pytest.mark.parametrize(("n", "threshold"), [(1, Fraction(3, 4)), (3, Fraction(3, 5))])
def test_finds_all_similar_pairs_with_small_tiles(frame, n, threshold):
    texts = [generate_text(0, 40)]
    for step in range(40):
        texts.append(f"{texts[-1].split(' ', 4)[-1]} {generate_text(step + 1, 4)}")
    texts += [
        apply_random_edits(generate_text(50, 30), seed, 1 + seed % 7)
        for seed in range(90)
    ]
    texts += [generate_text(seed, seed % 8, ["a", "b"]) for seed in range(120)]
    documents = list(enumerate(texts))
    docs = frame("doc_id long, text string", *documents)
    join = JaccardJoin.of(docs, n, float(threshold), block_bytes=2000, tile_rows=8)

    expected = reference_components(documents, n=n, threshold=threshold)
    assert_same_rows(join.components().drop("key", "is_first"), expected)
    _, edges = reference_similar_pairs(documents, n, threshold)
    degrees = Counter(row for pair in edges for row in pair)
    assert_same_rows(
        join.link_counts(), [(row, degrees[row]) for row in range(len(texts))]
    )
    distinct_pairs = {
        frozenset((texts[a], texts[b])): overlap for (a, b), overlap in edges.items()
    }
    overlaps = [
        (overlap,) for pair, overlap in distinct_pairs.items() if len(pair) == 2
    ]
    assert_same_rows(join.pairs().select("overlap"), overlaps)


def test_counts_each_edge_once_in_large_near_duplicate_cluster(frame):
    base_text = generate_text(1, 60)
    texts = [f"{base_text} ending{i % 1200}" for i in range(1500)]
    docs = frame(
        "doc_id long, text string", *enumerate([*texts, generate_text(2, 60), None])
    )
    counts = JaccardJoin.of(docs).link_counts()
    assert_same_rows(counts.groupBy("n_links").count(), [(1499, 1500), (0, 2)])


def test_keeps_one_row_per_cluster(frame):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    expected = [
        (3, text_a),
        (3, text_b),
        (6, ""),
        (7, ""),
        (8, None),
        (8, None),
        (None, "alone"),
    ]
    duplicates = [
        (3, text_a),
        (4, apply_random_edits(text_a, 1, 1)),
        (None, text_b),
        (5, text_b),
    ]
    deduped_df = drop_near_duplicates(
        frame("doc_id long, text string", *duplicates, *expected)
    )
    assert_same_rows(deduped_df, expected)
