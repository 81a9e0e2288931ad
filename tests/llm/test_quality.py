"""Tests for text statistics and learned quality rules."""

from __future__ import annotations

import re
from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    generate_text,
    spaced_words,
    read_table_rows,
    sliding_windows,
)
from tillmark.llm import jobs, quality


def reference_quality_stats(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = list(filter(spaced_words, (text or "").split("\n")))
    ngram_counts = Counter(sliding_windows(words, 8))
    starts = (
        start
        for start, ngram in enumerate(sliding_windows(words, 8))
        if ngram_counts[ngram] > 1
    )
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference(spark, corpus_dir):
    actual = jobs.quality_rules(spark, corpus_dir).collect()
    documents = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *reference_quality_stats(text)) for doc_id, text in documents]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in actual)


def test_learns_conjunction_when_no_single_threshold_separates_classes(frame):
    def make_text(doc_id: int) -> str:
        text = generate_text(doc_id, 60 + doc_id % 7)
        text = text.upper() if doc_id % 2 else text
        return text.replace(" ", "7 ") if doc_id % 4 > 1 else text

    docs = frame(
        "doc_id long, text string",
        *((doc_id, make_text(doc_id)) for doc_id in range(400)),
    )
    labels = frame(
        "doc_id long, quality int", *((n, int(n % 4 != 3)) for n in range(200))
    )
    stats_df = quality.text_statistics(docs)
    rules = quality.learn_rules(stats_df, labels)
    rejected_df = stats_df.filter(
        quality.first_matching_rule(rules).isNotNull()
    ).select("doc_id")
    assert [len(rule) for rule in rules] == [2]
    assert_same_rows(rejected_df, [(doc_id,) for doc_id in range(3, 400, 4)])
    assert quality.learn_rules(stats_df, labels.filter("quality = 1")) == []


def test_rules_generalize_to_held_out_labels(spark, large_dir):
    labels = jobs.read_table(spark, large_dir, "labels")
    stats_df = quality.text_statistics(jobs.read_documents(spark, large_dir))
    stats_df = stats_df.filter(~quality.fails_heuristic_filters())
    rules = quality.learn_rules(
        stats_df, labels.filter(jobs.in_fold(2, 0)), max_examples=1000
    )
    held_out_df = stats_df.join(labels.filter(jobs.in_fold(2, 1)), "doc_id")
    predictions_df = held_out_df.withColumn(
        "kept", quality.first_matching_rule(rules).isNull().cast("int")
    )
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
