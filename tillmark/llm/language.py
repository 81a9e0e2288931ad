"""Language identification with a byte-level recurrent network (based on Kocmi and Bojar, 2017).

Each text is ASCII-lowercased and split into 64-byte windows. A bidirectional GRU predicts language
probabilities for every byte, which are averaged over the document. Windows are processed in large
batches, so each time step is a single matrix multiplication.

Texts with no letters are labelled undetermined with a score of 0, as are all texts if the training
set was empty. Ties between languages are broken alphabetically.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from tillmark.llm import arrays, gru
from tillmark.llm.corpus import Columns, chance, map_chunks, select_texts, sanitize_text
from tillmark.llm.words import lower_ascii
from tillmark.plans.literal import materialize_local

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Per-byte language labels are stored as uint8.
MAX_LANGUAGES = 256

# Sized so that a batch's hidden states fit in the CPU cache.
_WINDOWS_PER_BATCH = 1536


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: alphabetically sorted language labels and GRU weights."""

    languages: tuple[str, ...]
    network: gru.GRUWeights | None

    def predict(self, docs: DataFrame, *, label_bytes: bool = False) -> DataFrame:
        """Return (doc_id, lang_pred, score, probabilities) for each document.

        ``probabilities`` follows the order of ``languages``. Setting ``label_bytes`` appends a
        ``byte_labels`` column with the index of the most likely language for each byte, which
        shows where a multilingual text switches language.
        """
        schema = (
            "doc_id bigint, lang_pred string, score double, probabilities array<double>"
        )
        schema += ", byte_labels binary" * label_bytes
        return map_chunks(
            select_texts(docs), partial(self._predict, label_bytes=label_bytes), schema
        )

    def _predict(self, batch: pa.RecordBatch, label_bytes: bool) -> Columns:
        offsets, windows, row_indices = _build_byte_windows(batch["text"])
        doc_probs = np.zeros((len(batch), len(self.languages)))
        byte_labels = np.zeros(windows.shape, np.uint8)
        for start in range(
            0, len(windows) if self.languages else 0, _WINDOWS_PER_BATCH
        ):
            minibatch = slice(start, start + _WINDOWS_PER_BATCH)
            byte_probs = gru.probabilities(self.network, windows[minibatch])
            byte_probs *= (windows[minibatch].T != gru.PAD).astype(
                np.float32, order="C"
            )[:, None, :]
            np.add.at(doc_probs, row_indices[minibatch], byte_probs.sum(axis=0).T)
            if label_bytes:
                byte_labels[minibatch] = byte_probs.argmax(axis=1).T

        has_letter = np.asarray(pc.match_substring_regex(batch["text"], r"\pL"))
        doc_probs *= has_letter[:, None] / np.maximum(
            doc_probs.sum(axis=1, keepdims=True), 1e-9
        )
        # Prepend a zero so that argmax selects UNDETERMINED only when all probabilities are zero.
        scores = np.pad(doc_probs.round(6), ((0, 0), (1, 0)))
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            ),
            "score": scores.max(axis=1),
            "probabilities": scores[:, 1:].tolist(),
            "byte_labels": label_bytes
            and arrays.pack(offsets, byte_labels[windows != gru.PAD]),
        }


def train_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 8_000,
    windows_per_document: int = 4,
    units: int = 12,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no language or no letters.

    Samples at most ``max_documents`` documents by hash, with an equal quota per language, and takes
    ``windows_per_document`` pseudorandom windows from each. ``units`` is the hidden state size per
    direction; increase it and ``steps`` when training on more than a few languages.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
        chance(lit(seed), "doc_id", "text").alias("chance"),
    ).filter("lang IS NOT NULL")
    lang_counts_df = materialize_local(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES
    )
    docs_per_lang = max_documents / max(lang_counts_df.count(), 1)

    index_sql = (
        f"pmod(xxhash64(chance, pick), ceil(octet_length(text) / {WINDOW_BYTES}))"
    )
    window_sql = f"substring(binary(text), int(1 + {WINDOW_BYTES} * {index_sql}), {WINDOW_BYTES})"
    sample = (
        labelled_df.join(broadcast(lang_counts_df), "lang")
        .filter(
            (col("chance") * col("count") < docs_per_lang) & col("text").rlike(r"\p{L}")
        )
        .withColumn("pick", explode(sequence(lit(1), lit(windows_per_document))))
        .selectExpr("chance * count AS turn", "lang", f"{window_sql} AS window")
        .orderBy("turn", "lang", "window")
        .limit(max_documents * windows_per_document)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, class_ids = np.unique(np.asarray(sample["lang"]), return_inverse=True)
    _, windows, _ = _build_byte_windows(sample["window"])
    network = gru.train(windows, class_ids, units=units, steps=steps, seed=seed)
    return LanguageModel(tuple(languages), network)


def _build_byte_windows(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text offsets, the lowercased, padded byte windows and each window's row index."""
    offsets, data = arrays.unpack(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    row_indices = arrays.lengths_to_row_indices(n_windows)
    window_lengths = np.minimum(
        lengths[row_indices] - WINDOW_BYTES * arrays.concat_ranges(0, n_windows),
        WINDOW_BYTES,
    )
    windows = np.full((len(row_indices), WINDOW_BYTES), gru.PAD, np.int16)
    windows[np.arange(WINDOW_BYTES) < window_lengths[:, None]] = lower_ascii(data)
    return offsets, windows, row_indices
