"""Tests for the suffix automaton and for chaining its matches into license spans."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.conftest import write_corpus
from tests.llm.corpora import tokenize, generate_text, read_table_rows
from tillmark.llm import jobs
from tillmark.llm.license_templates import NOTICES, LicenseTemplate
from tillmark.llm.licenses import scan_licenses
from tillmark.llm.suffix_automaton import SuffixAutomaton

LICENSE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def reference_license_mentions(text: str | None) -> tuple:
    words = tokenize(text)
    mentions = [
        (start, label)
        for label, name in LICENSE_NAMES.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(mentions), first, last, ",".join(labels)


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    expected = [
        max(
            size
            for size in range(end + 1)
            if text[end - size : end] in "|".join(sequences)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_statistics(text.encode())
    ] == expected


def test_license_mentions_match_reference(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    actual = jobs.license_scan(spark, corpus_dir).drop("labels", "score")
    assert_same_rows(
        actual,
        [(doc_id, *reference_license_mentions(text)) for doc_id, text in documents],
    )


def test_labels_license_names_and_modified_notices(spark, tmp_path):
    mit_notice = NOTICES[0].text
    cases = [
        ("MIT-License mit LICENSE; the mit", "mit"),
        ("license and general public", ""),
        (
            "Under the GNU Lesser General Public License or Apache\nLicense.",
            "apache,gpl,lgpl",
        ),
        (
            "Licensed under CC BY-NC-SA 4.0. All rights reserved",
            "all-rights-reserved,cc-by-nc-sa",
        ),
        (
            mit_notice.replace("any person", "anybody at all").replace("\n", "\n# "),
            "mit",
        ),
        (mit_notice[:80], ""),
        (
            f"{generate_text(1, 50_000)} {NOTICES[1].text} {NOTICES[2].text}",
            "apache,gpl",
        ),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(n, text) for n, (text, _) in enumerate(cases)]
    )
    expected = [
        (n, *reference_license_mentions(text), labels)
        for n, (text, labels) in enumerate(cases)
    ]
    assert_same_rows(jobs.license_scan(spark, data_dir).drop("score"), expected)


def test_matches_are_chained_only_in_order_and_within_max_gap(frame):
    templates = [LicenseTemplate("own", "a b c d e f g h i j")]
    texts = ["x a b c d y y g h i j", "g h i j a b c d", "a b c d y y y y g h i j"]
    docs = frame("doc_id long, text string", *enumerate(texts))
    actual = scan_licenses(docs, templates, max_gap=3).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(actual, [(0, 0, "own", 1, 11, 0, 10, 8, 0.8, False)])
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, [LicenseTemplate("short", "word")])
