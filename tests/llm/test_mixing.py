"""Tests for source mixing: exponent selection, token budgets and sampling."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.corpora import spaced_words, read_table_rows
from tillmark.llm import jobs
from tillmark.llm.mixing import choose_exponent, plan_mixture

SIZES = np.array([100.0, 900.0])
COUNTS = np.array([1.0, 1.0])


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    # At exponent 0.5 the weights are 1/4 and 3/4: 0.811 bits, and 2.5 epochs of the small source.
    entropy = -(0.25 * np.log2(0.25) + 0.75 * np.log2(0.75))
    assert choose_exponent(SIZES, COUNTS, 1000, entropy, 4) == pytest.approx(0.5)
    assert choose_exponent(SIZES, COUNTS, 1000, 1, 2.5) == pytest.approx(0.5)
    assert choose_exponent(SIZES, COUNTS, 1000, 1, 9) == pytest.approx(0, abs=1e-6)
    assert choose_exponent(SIZES, COUNTS, 1000, 0.1, 9) == 1
    with pytest.raises(ValueError, match="cannot be drawn"):
        choose_exponent(SIZES, COUNTS, 3000, 1, 2)


def test_budgets_are_met_within_one_document_regardless_of_partitioning(frame):
    rows = [
        (n, "w " * (1 + n // 10 % 9), "hot" if n % 10 else None) for n in range(1800)
    ]
    docs = frame("doc_id long, text string, source string", *rows, (-1, None, "void"))
    options = {"target_entropy": 1.0, "max_epochs": 2.5, "block_tokens": 100}
    mixture = plan_mixture(docs, **options)
    samples = mixture.draws().collect()

    assert mixture.exponent == pytest.approx(0.5)
    for source, budget, repeat_counts in (("hot", 6750, {1}), (None, 2250, {2, 3})):
        source_samples = [sample for sample in samples if sample.source == source]
        assert budget - 9 < sum(sample.n_tokens for sample in source_samples) <= budget
        assert (
            set(Counter(sample.doc_id for sample in source_samples).values())
            == repeat_counts
        )
        prefix_tokens = sum(
            sample.n_tokens for sample in source_samples if sample.position < 0.4
        )
        assert prefix_tokens == pytest.approx(0.4 * budget, abs=100)

    block_order = defaultdict(dict)
    for sample in sorted(samples, key=lambda sample: sample.position):
        block_order[sample.source, sample.epoch][sample.block] = True
    assert block_order[None, 0] == block_order[None, 1] and list(
        block_order[None, 0]
    ) != list(block_order[None, 1])
    assert_same_rows(plan_mixture(docs.repartition(5), **options).draws(), samples)


def test_accepts_token_count_column(frame):
    rows = [(doc_id, None, "ab"[doc_id % 2], 10) for doc_id in range(20)]
    docs = frame("doc_id long, text string, source string, n_tokens int", *rows)
    mixed_df = plan_mixture(docs, tokens=col("n_tokens"), budget=100).documents()
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df.groupBy("source").count(), [("a", 5), ("b", 5)])


def test_no_source_exceeds_its_weight_or_max_epochs(spark, corpus_dir):
    input_tokens = Counter()
    sampled_tokens = Counter()
    weights = {}
    for text, source in read_table_rows(corpus_dir, "documents", "text", "source"):
        input_tokens[source] += len(spaced_words(text))
    for sample in jobs.source_mixture(spark, corpus_dir).collect():
        sampled_tokens[sample.source] += sample.n_tokens
        weights[sample.source] = sample.weight
    assert sampled_tokens.keys() == input_tokens.keys()
    assert sum(weights.values()) == pytest.approx(1 if input_tokens else 0)
    for source, n_tokens in sampled_tokens.items():
        assert (
            n_tokens
            <= min(weights[source] * input_tokens.total(), 1.25 * input_tokens[source])
            + 0.5
        )
