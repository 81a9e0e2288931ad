"""Tests for the block-max index and nearest-neighbor toxicity scoring."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, read_table_rows
from tillmark.llm import jobs
from tillmark.llm.block_max import BlockMaxIndex
from tillmark.llm.toxicity import drop_toxic, score_toxicity

# Insults made up for the test.
INSULTS = ("grobnik", "zarfle", "mungwit")


@pytest.fixture
def forum(frame):
    def make_text(doc_id: int) -> str:
        return f"{generate_text(doc_id, 200)} {INSULTS[doc_id % 3] if doc_id % 8 == 0 else ''}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    rows += [
        (400, f"{generate_text(0, 30_000)} GROBNIKS"),
        (401, None),
        (None, ""),
        (1, make_text(1)),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)]
    return frame("doc_id long, text string", *rows), frame(
        "doc_id long, toxic int", *labels
    )


@pytest.mark.parametrize("levels", [2, 1000], ids=["many_ties", "few_ties"])
def test_block_max_search_matches_brute_force(levels):
    rng = np.random.default_rng(levels)
    matrix = (
        rng.integers(1, levels + 1, (3000, 40))
        / levels
        * (rng.random((3000, 40)) < 0.1)
    )
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix > 0], block=8)
    for query in matrix[:100]:
        scores = (matrix @ query).round(12)
        top_rows = np.argsort(-scores, kind="stable")[
            : min(7, np.count_nonzero(scores))
        ]
        rows, actual_scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert rows.tolist() == top_rows.tolist() and actual_scores == pytest.approx(
            scores[top_rows]
        )


def test_unlabeled_documents_are_flagged_by_toxic_neighbors(forum):
    docs_df, labels_df = forum
    flagged = score_toxicity(docs_df, labels_df).filter("score >= 0.5").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(0, 401, 8))
    unlabeled_row = next(row for row in flagged if row.doc_id == 312)
    assert [neighbor.doc_id for neighbor in unlabeled_row.neighbors] == list(
        range(0, 240, 24)
    )
    assert_same_rows(
        drop_toxic(docs_df, labels_df), docs_df.filter("NOT doc_id % 8 <=> 0").collect()
    )


def test_index_respects_max_postings_and_all_documents_are_scored(forum):
    docs_df, labels_df = forum
    scored = score_toxicity(docs_df, labels_df, max_postings=100).collect()
    assert len(scored) == docs_df.count()
    assert (
        0 < len({neighbor.doc_id for row in scored for neighbor in row.neighbors}) <= 25
    )


@pytest.mark.parametrize("only", [0, 1])
def test_single_class_labels_produce_constant_score(forum, only):
    docs_df, labels_df = forum
    scores_df = (
        score_toxicity(docs_df, labels_df.filter(f"toxic = {only}"))
        .select("score")
        .distinct()
    )
    assert_same_rows(scores_df, [(only,)])


def test_every_row_gets_a_score(spark, corpus_dir):
    scored = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:1] for row in scored], read_table_rows(corpus_dir, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    evidence_ids = {doc_id for row in scored for doc_id in row.evidence.split(",")}
    assert not evidence_ids & {str(row.doc_id) for row in scored if row.held_out}


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scored_df = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = scored_df.join(jobs.read_table(spark, large_dir, "labels"), "doc_id")
    score, toxic = np.array(labeled_df.select("score", "toxic").collect()).T
    assert (score[toxic == 1] >= 0.5).mean() > 0.85 and (
        score[toxic == 0] >= 0.5
    ).mean() < 0.01
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)
