"""Tests for removing passages that already appear in an earlier document."""

from __future__ import annotations

from hashlib import sha256

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    generate_text,
    spaced_words,
    read_table_rows,
    sliding_windows,
)
from tillmark.llm import jobs, repeated_phrases


def reference_retained_words(documents, window_size: int):
    """Yield each document's id, word count and the words retained after deduplication."""
    first_doc_ids = {}
    for doc_id, text in documents:
        for window in (
            sliding_windows(spaced_words(text), window_size)
            if doc_id is not None
            else ()
        ):
            first_doc_ids[window] = min(first_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in documents:
        words, removed = spaced_words(text), set()
        for start, window in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed.update(range(start, start + window_size))
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def test_removal_matches_brute_force(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in reference_retained_words(documents, 50)
    ]
    assert_same_rows(jobs.copied_passages(spark, corpus_dir), expected)


def test_removes_overlapping_phrases_with_small_shards_and_automata(frame, monkeypatch):
    monkeypatch.setattr(repeated_phrases, "AUTOMATON_WORDS", 30)
    documents = [
        (n, " ".join(generate_text(n, 12, ["a", "b"]).replace(" ", "")))
        for n in range(250)
    ]
    docs = frame("doc_id long, text string", *documents)
    actual = repeated_phrases.remove_copied_phrases(docs, 13, shard_bytes=100).collect()
    assert_same_rows(
        [(row.doc_id, row.kept.split()) for row in actual],
        [
            (doc_id, retained)
            for doc_id, _, retained in reference_retained_words(documents, 13)
        ],
    )


def test_reports_first_doc_id_and_preserves_surrounding_whitespace(frame):
    rows = (5, "a b c\nown a b c"), (7, "x\n\na  b\tc y z"), (9, "b c y z")
    docs = frame("doc_id long, text string", *rows)
    copied_df = repeated_phrases.find_copied_phrases(docs, 3)
    actual = copied_df.select("key.doc_id", "start", "end", "first_doc_id")
    assert_same_rows(actual, [(7, 3, 9, 5), (9, 0, 7, 7)])
    deduped_df = repeated_phrases.remove_copied_phrases(docs, 3).select(
        "doc_id", "kept"
    )
    assert_same_rows(deduped_df, [rows[0], (7, "x\n\n y z"), (9, "")])
