"""k-nearest-neighbor toxicity scoring, with the labelled neighbors returned to explain each score.

A few abusive words barely affect the cosine similarity of two long texts, so features are limited
to terms associated with the toxic class: words, plus their four- to seven-byte prefixes to match
other word forms. Documents are TF-IDF vectors over these terms, with document frequencies from the
whole corpus. Exact nearest neighbors are retrieved from a block-max index and vote weighted by
similarity. Platt scaling, fitted by cross-validation, converts the vote to a probability.

A text with none of these terms, including an empty text, has no neighbors and gets the lowest
score. Unless both classes have examples, every score is the fraction of toxic examples, or 0 if
there are no examples. Similarity ties are broken by lowest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit

from tillmark.llm import arrays
from tillmark.llm.block_max import BlockMaxIndex
from tillmark.llm.corpus import (
    KEY,
    Columns,
    select_keyed_texts,
    map_chunks,
    broadcast_per_worker,
    sample_labels,
    stage,
    select_texts,
    exclude_by_key,
)
from tillmark.llm.words import ALPHANUMERIC, Words
from tillmark.plans.grouping import aggregate

STEM_BYTES = (4, 5, 6, 7)

# Minimum lift in a term's toxic rate, on a scale from the base rate (0) to always toxic (1).
# The lower threshold only picks candidates: each cross-validation fold then selects its own terms.
SHORTLIST_LIFT, CHOSEN_LIFT = 0.2, 0.25

# Prior weight for the non-toxic class, so that distant neighbors have little influence.
VOTE_SMOOTHING = 1.0

ATTRIBUTION_ROUNDS = 3
CALIBRATION_FOLDS = 4

# A term's vocabulary index and its frequency in one document.
_TERM_COUNT_DTYPE = np.dtype([("term", "<i4"), ("count", "<i4")])
_PREDICTION_SCHEMA = f"""{KEY}, score double, vote double,
    neighbors array<struct<doc_id: bigint, toxic: boolean, similarity: double>>"""


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", **options: int
) -> DataFrame:
    """Train on the documents in ``labels`` and return (doc_id, score, vote, neighbors) for ``docs``.

    ``neighbors`` lists the voting examples, nearest first. See ``ClassifierConfig`` for ``options``.
    """
    predictions = _predict_toxicity(
        docs, labels, label_col, ClassifierConfig(**options)
    )
    return predictions.select("key.doc_id", "score", "vote", "neighbors")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    threshold: float = 0.5,
    **options: int,
) -> DataFrame:
    """Return the rows of ``docs`` with a toxicity score below ``threshold``."""
    predictions = _predict_toxicity(
        docs, labels, label_col, ClassifierConfig(**options)
    )
    return exclude_by_key(docs, predictions.filter(col("score") >= threshold))


@dataclass(frozen=True)
class ClassifierConfig:
    """Number of neighbors and size limits for the classifier that each task holds in memory.

    Training uses at most ``max_examples`` labelled documents, sampled by hash, with at most
    ``max_terms`` terms and ``max_postings`` index entries. Examples are deduplicated by text.
    """

    k: int = 10
    max_examples: int = 100_000
    max_terms: int = 50_000
    max_postings: int = 2_000_000


def _predict_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str, config: ClassifierConfig
) -> DataFrame:
    sampled_labels = broadcast(sample_labels(labels, label_col, config.max_examples))
    vocabulary = _select_candidate_terms(
        select_texts(docs).join(sampled_labels, "doc_id"), config.max_terms
    )
    count_terms = partial(_count_terms, vocabulary=vocabulary)
    vectors = stage(
        map_chunks(select_keyed_texts(docs), count_terms, f"{KEY}, entries binary")
    )

    idf = _compute_idf(vectors, len(vocabulary))
    labelled = vectors.join(sampled_labels, col("key.doc_id") == col("doc_id"))
    examples = _collect_examples(labelled, config)
    get_index = broadcast_per_worker(
        docs.sparkSession, _KnnIndex(examples, idf, config.k)
    )
    slope, intercept = _calibrate(examples, idf, config.k)

    def predict(chunk: pa.RecordBatch) -> Columns:
        votes, neighbors = get_index().poll(chunk["entries"])
        score = _sigmoid(slope * votes + intercept)
        return {
            "key": chunk["key"],
            "score": score,
            "vote": votes,
            "neighbors": neighbors,
        }

    return map_chunks(vectors, predict, _PREDICTION_SCHEMA, column="entries")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit code of every word and stem in ``texts``."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    rows, prefixes = words.rows(), words.heads()
    parts = [(rows, words.hashes())]
    for stem_bytes in STEM_BYTES:
        eligible = np.flatnonzero(words.lengths >= stem_bytes)
        parts.append(
            (rows[eligible], prefixes[eligible] & np.uint64(256**stem_bytes - 1))
        )
    rows, terms = map(np.concatenate, zip(*parts))
    return rows, terms.view(np.int64)


def _wilson_lift(
    positives: Column | np.ndarray, total: Column | np.ndarray, base_rate: float
):
    """Return the Wilson lower bound (z = 2) of the toxic rate, as lift over ``base_rate``."""
    lower_bound = (
        positives + 2 - 2 * (positives * (total - positives) / total + 1) ** 0.5
    ) / (total + 4)
    return (lower_bound - base_rate) / max(1 - base_rate, 1e-9)


def _select_candidate_terms(labelled: DataFrame, max_terms: int) -> pa.Array:
    """Return the terms most strongly associated with the toxic class, ranked by Wilson lift."""

    def count_documents(chunk: pa.RecordBatch) -> Columns:
        rows, terms = _extract_terms(chunk["text"])
        term_ids, unique_terms = arrays.factorize(terms)
        pairs, _ = arrays.value_counts(term_ids << 32 | rows)
        is_toxic = np.asarray(chunk["positive"])[pairs & 0xFFFFFFFF]
        doc_freq, toxic_freq = (
            np.bincount(p >> 32, minlength=len(unique_terms))
            for p in (pairs, pairs[is_toxic])
        )
        return {"term": unique_terms, "seen": doc_freq, "toxic": toxic_freq}

    base_rate = labelled.selectExpr("avg(int(positive))").first()[0] or 0.0
    counts = map_chunks(
        labelled, count_documents, "term bigint, seen int, toxic int", 2 << 20
    )
    ranked = (
        aggregate(counts, ["term"], seen="sum(seen)", toxic="sum(toxic)")
        .select(
            "term", _wilson_lift(col("toxic"), col("seen"), base_rate).alias("lift")
        )
        .filter(col("lift") >= SHORTLIST_LIFT)
        .orderBy(desc("lift"), "term")
    )
    return ranked.limit(max_terms).toArrow()["term"].combine_chunks()


def _count_terms(chunk: pa.RecordBatch, vocabulary: pa.Array) -> Columns:
    rows, terms = _extract_terms(chunk["text"])
    term_ids = arrays.lookup_indices(terms, vocabulary)
    in_vocab = np.flatnonzero(term_ids >= 0)
    pairs, counts = arrays.value_counts(rows[in_vocab] << 32 | term_ids[in_vocab])
    entries = np.rec.fromarrays([pairs & 0xFFFFFFFF, counts], dtype=_TERM_COUNT_DTYPE)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(chunk) + 1))
    return {"key": chunk["key"], "entries": arrays.pack(offsets, entries)}


def _compute_idf(vectors: DataFrame, vocab_size: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""

    def count_documents(chunk: pa.RecordBatch) -> Columns:
        terms, counts = arrays.value_counts(
            arrays.unpack(chunk["entries"], _TERM_COUNT_DTYPE)[1]["term"]
        )
        return {"term": terms, "seen": counts}

    counts = map_chunks(
        vectors.select("entries"),
        count_documents,
        "term int, seen bigint",
        column="entries",
    )
    totals = aggregate(counts, ["term"], seen="sum(seen)").toArrow()
    doc_freq = np.bincount(
        totals["term"].to_numpy(), totals["seen"].to_numpy(), vocab_size
    )
    return 1 + np.log((1 + vectors.count()) / (1 + doc_freq))


def _collect_examples(labelled: DataFrame, config: ClassifierConfig) -> pa.Table:
    """Collect (doc_id, toxic, text_hash, entries) per distinct text, sorted by id.

    The result is capped by ``config.max_examples`` and ``config.max_postings``.
    """
    deduplicated = stage(
        aggregate(
            labelled,
            ["key.text_hash AS text_hash", "entries"],
            doc_id="min(doc_id)",
            toxic="avg(int(positive)) > 0.5",
        )
        .orderBy("text_hash")
        .limit(config.max_examples)
    )
    sizes = deduplicated.selectExpr("text_hash", "length(entries) AS size").toArrow()
    sizes = sizes.sort_by("text_hash")
    within_limit = sizes.filter(
        np.cumsum(sizes["size"]) <= config.max_postings * _TERM_COUNT_DTYPE.itemsize
    )
    max_hash = within_limit["text_hash"][-1].as_py() if len(within_limit) else None
    examples = deduplicated.filter(col("text_hash") <= lit(max_hash)).toArrow()
    return examples.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _select_terms(
    term_counts: pa.ChunkedArray, is_toxic: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a boolean mask of the candidate terms that reach ``CHOSEN_LIFT`` on these examples.

    Many rare terms appear in a few toxic texts by chance, so a toxic text's contribution to a term
    is weighted by that term's strength relative to the strongest term in the text.
    """
    offsets, entries = arrays.unpack(term_counts, _TERM_COUNT_DTYPE)
    doc_freq = np.maximum(np.bincount(entries["term"], minlength=vocab_size), 1)
    rows = arrays.lengths_to_row_indices(np.diff(offsets))
    rows, terms = rows[is_toxic[rows]], entries["term"][is_toxic[rows]]
    toxic_freq = np.bincount(terms, minlength=vocab_size)
    for _ in range(ATTRIBUTION_ROUNDS):
        strength = (toxic_freq / (doc_freq + 2))[terms]
        max_strength = np.zeros(len(is_toxic))
        np.maximum.at(max_strength, rows, strength)
        toxic_freq = np.bincount(terms, strength / max_strength[rows], vocab_size)
    return (
        _wilson_lift(toxic_freq, doc_freq, is_toxic.sum() / max(len(is_toxic), 1))
        >= CHOSEN_LIFT
    )


class _Vectors(NamedTuple):
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class _KnnIndex:
    """Nearest-neighbor index of labelled examples, over the terms selected from those examples."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, k: int):
        is_toxic = np.asarray(examples["toxic"], bool)
        self.k = k
        self.idf = idf * _select_terms(examples["entries"], is_toxic, len(idf))
        rows, terms, weights = self._unit_vectors(examples["entries"])
        indexed_rows, rows = np.unique(rows, return_inverse=True)
        self.index = BlockMaxIndex(rows, terms, weights)
        self.doc_ids = examples["doc_id"].to_numpy()[indexed_rows]
        self.toxic = is_toxic[indexed_rows]

    def _unit_vectors(self, term_counts: pa.Array | pa.ChunkedArray) -> _Vectors:
        offsets, entries = arrays.unpack(term_counts, _TERM_COUNT_DTYPE)
        weights = (1 + np.log(entries["count"])) * self.idf[entries["term"]]
        nonzero = np.flatnonzero(weights)
        rows = arrays.lengths_to_row_indices(np.diff(offsets))[nonzero]
        weights = weights[nonzero]
        norms = np.sqrt(np.bincount(rows, weights**2))
        return _Vectors(rows, entries["term"][nonzero], weights / norms[rows])

    def _search(
        self, queries: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        rows, terms, weights = self._unit_vectors(queries)
        yield rows[:0], rows[:0], weights[:0]
        offsets = arrays.run_offsets(rows)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            neighbor_indices, cosines = self.index.nearest(
                terms[start:stop], weights[start:stop], self.k
            )
            yield np.full(len(neighbor_indices), rows[start]), neighbor_indices, cosines

    def poll(self, queries: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
        """Return each query's toxic vote share, weighted by squared cosine, and its neighbors."""
        rows, neighbor_indices, cosines = map(
            np.concatenate, zip(*self._search(queries))
        )
        total_weight = np.bincount(rows, cosines**2, len(queries))
        votes = np.bincount(
            rows, cosines**2 * self.toxic[neighbor_indices], len(queries)
        ) / (total_weight + VOTE_SMOOTHING)
        neighbors = pa.StructArray.from_arrays(
            [self.doc_ids[neighbor_indices], self.toxic[neighbor_indices], cosines],
            ["doc_id", "toxic", "similarity"],
        )
        offsets = np.searchsorted(rows, np.arange(len(queries) + 1)).astype(np.int32)
        return votes, pa.ListArray.from_arrays(offsets, neighbors)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _calibrate(examples: pa.Table, idf: np.ndarray, k: int) -> tuple[float, float]:
    """Fit Platt scaling on out-of-fold votes and return (slope, intercept)."""
    is_toxic = np.asarray(examples["toxic"], bool)
    if is_toxic.all() or not is_toxic.any():
        return 0.0, np.inf if is_toxic.any() else -np.inf
    folds = examples["text_hash"].to_numpy() % CALIBRATION_FOLDS
    votes = np.zeros(len(examples))
    for fold in range(CALIBRATION_FOLDS):
        train_index = _KnnIndex(examples.filter(folds != fold), idf, k)
        votes[folds == fold], _ = train_index.poll(
            examples.filter(folds == fold)["entries"]
        )

    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(coefficients @ inputs)
        hessian = (inputs * fitted * (1 - fitted)) @ inputs.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs @ (targets - fitted)).clip(
            -2, 2
        )
    return float(coefficients[0]), float(coefficients[1])
