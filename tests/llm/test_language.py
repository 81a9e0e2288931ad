"""Tests for the GRU and language identification."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, read_table_rows
from tillmark.llm import gru, jobs
from tillmark.llm.language import train_language_model

# Two synthetic languages that share an alphabet and differ only in character order.
FORWARD, BACKWARD = ["abc", "def"], ["cba", "fed"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = gru.GRUWeights(
        *(weight.astype(float) for weight in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(0, 5, (6, 7))
    classes = rng.integers(0, 3, 6)
    windows[0, 3:] = gru.PAD

    def loss(weights: gru.GRUWeights) -> float:
        target_probs = gru.probabilities(weights, windows)[:, classes, np.arange(6)]
        return -np.log(target_probs[windows.T != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, classes)._asdict().items()
    ):
        weight, delta = getattr(network, name), 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weight + step})) for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_padding_does_not_change_probabilities():
    network = gru.init_weights(3, 8, np.random.default_rng(0))
    padded = gru.probabilities(network, np.array([[5, 6, 7, gru.PAD, gru.PAD]]))
    assert padded[:3] == pytest.approx(
        gru.probabilities(network, np.array([[5, 6, 7]])), abs=1e-6
    )


def test_mixed_language_prediction_labels_and_aggregates_all_bytes(frame):
    rows = [
        (n, generate_text(n, 40, (FORWARD, BACKWARD)[n % 2]), "fb"[n % 2])
        for n in range(60)
    ]
    model = train_language_model(
        frame("doc_id long, text string, lang string", *rows), steps=80
    )
    prefix = generate_text(1, 5_000, FORWARD)
    suffix = generate_text(2, 15_000, BACKWARD)
    mixed_df = frame("doc_id long, text string", (1, prefix + suffix))
    prediction = model.predict(mixed_df, label_bytes=True).first()
    labels = np.frombuffer(prediction.byte_labels, np.uint8)

    assert (model.languages, prediction.lang_pred) == (("b", "f"), "b")
    assert prediction.probabilities == pytest.approx([0.75, 0.25], abs=0.03)
    assert (labels == (np.arange(len(prefix + suffix)) < len(prefix))).mean() > 0.98


def test_texts_without_letters_are_undetermined(spark, corpus_dir):
    actual = jobs.language_id(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2,
            any(map(str.isalpha, text or "")),
        )
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([(*row[:2], row.lang_pred != "und") for row in actual], expected)
    assert all(0 <= row.score <= 1 for row in actual)


def test_held_out_accuracy(spark, large_dir):
    true_langs = dict(read_table_rows(large_dir, "documents", "doc_id", "lang"))
    held_out = jobs.language_id(spark, large_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.97
