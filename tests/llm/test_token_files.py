"""Tests for Stream VByte encoding and token file round trips."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, read_table_rows
from tillmark.llm import jobs, stream_vbyte, tokenizing
from tillmark.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def word_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(word_file):
    tokenizer = Tokenizer.from_file(str(word_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word(word_file):
    return tokenizing.Encoder(word_file.read_text(), by_word=True)


def test_stream_vbyte_encodes_known_values():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 255, 0, 0, 0]


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


TEXT_FRAGMENTS = st.text(max_size=3) | st.sampled_from(
    [*"aZs1'.,!#< \n\x0b\x1c\x85 ̸́Σİ", "<|endoftext|>", "'ll"]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(library, by_word, texts):
    offsets, token_ids = by_word.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(library, texts)
    )


def test_full_word_cache_does_not_affect_encoding(library, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    for text in (generate_text(seed, 80) for seed in range(4)):
        assert by_word.encode(pa.array([text]))[1].tolist() == library(text)


def test_stored_token_ids_match_reference_in_document_order(spark, corpus_dir, library):
    rows = sorted(
        jobs.token_files(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    documents = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    encoded = [
        (doc_id, np.array([*library(text), 2], "<u4")) for doc_id, text in documents
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [
            (doc_id, len(token_ids), zlib.crc32(token_ids))
            for doc_id, token_ids in encoded
        ],
    )
    doc_ids = [-np.inf if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_token_files_round_trip_and_detect_corruption(
    spark, frame, tmp_path, word_file
):
    bpe_file = str(word_file.with_name("byte_bpe_50k.json"))
    output_dir = str(tmp_path / "a b")
    texts = [f" {generate_text(seed, seed)}\n\t🙂" for seed in range(60)]
    docs_df = frame("doc_id long, text string", *enumerate(texts))
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(docs_df, output_dir, bpe_file, 50256, by_word=True)
    write_token_files(docs_df, output_dir, bpe_file, 50256, frame_tokens=200)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, bpe_file, 50256)

    shard = min(Path(output_dir, "shards").iterdir())
    shard.with_name("0-left-by-a-lost-task.bin").write_bytes(shard.read_bytes()[:30])
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert Tokenizer.from_file(bpe_file).decode_batch(token_ids) == texts
    token_counts = Counter(token for doc_tokens in token_ids for token in doc_tokens)
    ranked_tokens = json.loads(Path(output_dir, "ranks.json").read_text())
    assert ranked_tokens == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )

    shard.write_bytes(shard.read_bytes()[:-3] + b"bad")
    with pytest.raises(PythonException, match="intact"):
        read_token_files(spark, output_dir).collect()
