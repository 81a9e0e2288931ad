"""Tests for the run-length index and the removal of repeated byte strings."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, read_table_rows
from tillmark.llm import jobs
from tillmark.llm.passages import WindowConfig, search_shards
from tillmark.llm.repeated_bytes import remove_repeated_bytes
from tillmark.llm.run_length_index import RunLengthIndex

# Every text contains the same passage, surrounded by partially matching context.
SKEWED_DOCUMENTS = [
    (
        n,
        f"{generate_text(n, 6, ['a', 'b'])} {generate_text(0, 5)} {generate_text(-n - 1, 6, ['a', 'b'])}",
    )
    for n in range(900)
]


def reference_removal_masks(documents, window_size: int):
    """Yield each document's id, its bytes and a boolean mask of the bytes to remove."""
    texts = [(text or "").encode() for _, text in documents]
    hashes = [
        [
            hash(text[pos : pos + window_size])
            for pos in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    hash_counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    for (doc_id, _), text, doc_hashes in zip(documents, texts, hashes):
        mask = np.zeros(len(text), bool)
        for start in (
            start for start, value in enumerate(doc_hashes) if hash_counts[value] > 1
        ):
            mask[start : start + window_size] = True
        yield doc_id, np.frombuffer(text, np.uint8), mask


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"abaababa" * 3, b"a" * 19]), max_size=12
    )
)
def test_index_matches_naive_suffix_sort(parts):
    text = b"".join(parts) + b"\xff"
    data = np.frombuffer(text, np.uint8)
    starts = range(len(text))
    index = RunLengthIndex.build(data)
    bwt = [text[start - 1] for start in sorted(starts, key=lambda start: text[start:])]
    match_lengths = [
        max(len(os.path.commonprefix([text[i:], text[j:]])) * (i != j) for j in starts)
        for i in starts
    ]
    assert index.symbols.repeat(index.lengths).tolist() == bwt
    assert index.matching_statistics(data).tolist() == match_lengths


def test_removal_matches_brute_force(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text),
            int(mask.sum()),
            int((np.diff(mask, prepend=False) & mask).sum()),
            sha256(text[~mask]).hexdigest(),
        )
        for doc_id, text, mask in reference_removal_masks(documents, 200)
    ]
    assert_same_rows(jobs.repeated_bytes(spark, corpus_dir), expected)


def test_skewed_group_is_split_without_losing_matches(frame):
    actual = remove_repeated_bytes(
        frame("doc_id long, text string", *SKEWED_DOCUMENTS), 40, shard_bytes=100
    )
    expected = [
        (doc_id, text[~mask].tobytes())
        for doc_id, text, mask in reference_removal_masks(SKEWED_DOCUMENTS, 40)
    ]
    assert_same_rows(actual.select("doc_id", "kept"), expected)


def test_shard_size_is_bounded_when_all_documents_share_a_passage(frame):
    def measure_shard(shard):
        return {"row": [0], "start": [0], "end": [0], "load": [shard["text"].nbytes]}

    docs = frame("doc_id long, text string", *SKEWED_DOCUMENTS)
    sizes_df = search_shards(
        docs, WindowConfig(40), measure_shard, "load int", shard_bytes=1000
    )
    assert sizes_df.selectExpr("max(load)").first()[0] < 40 * len(SKEWED_DOCUMENTS) / 3


def test_skewed_periodic_texts_are_not_split_into_single_windows(frame):
    def emit_full_spans(shard):
        rows = np.arange(len(shard))
        return {
            "row": rows,
            "start": 0 * rows,
            "end": shard["size"],
            "copies": shard["copies"],
        }

    texts = (
        f"{generate_text(n, 9)} {'word pair ' * (50 + n)}{generate_text(-n - 1, 9)}"
        for n in range(150)
    )
    documents = list(enumerate(texts))
    docs = frame("doc_id long, text string", *documents)
    spans_df = search_shards(
        docs, WindowConfig(200), emit_full_spans, "copies long", shard_bytes=5000
    )
    assert spans_df.count() < sum(len(text) for _, text in documents) / 25
    expected = [
        (n, text[~mask].tobytes())
        for n, text, mask in reference_removal_masks(documents, 200)
    ]
    actual = remove_repeated_bytes(docs, shard_bytes=5000)
    assert_same_rows(actual.select("doc_id", "kept"), expected)


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # The texts intentionally contain invalid UTF-8.
    docs = spark.range(2).selectExpr("id AS doc_id", "string(X'61FFFE62') AS text")
    actual = remove_repeated_bytes(docs, 3).selectExpr("string(bytes)", "length(kept)")
    assert_same_rows(actual, [("a��b", 0)] * 2)
