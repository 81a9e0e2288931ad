"""Detect license names and notices, including reflowed, truncated or customized copies.

All templates are tokenized into a single suffix automaton. One pass over each text finds the
longest template match ending at each word. Sufficiently long matches that appear in the same order
in the text and a template are chained, and chains that meet the coverage threshold are reported as
spans. The scan requires no shuffle.

Words are ASCII-lowercased runs of letters, digits and non-ASCII characters. Word positions are
zero-based. Texts with no words produce no spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm import arrays
from tillmark.llm.corpus import Columns, map_chunks, broadcast_per_worker, select_texts
from tillmark.llm.license_templates import TEMPLATES, LicenseTemplate
from tillmark.llm.suffix_automaton import SuffixAutomaton
from tillmark.llm.words import ALPHANUMERIC, Words

_SCHEMA = """doc_id bigint, n_words bigint, spans array<struct<
    template: int, label: string, start: bigint, end: bigint, template_start: int,
    template_end: int, covered: int, coverage: double, superseded: boolean>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return (doc_id, n_words, spans), with one span per template occurrence in text order.

    A match must have at least ``min_match`` words, or cover a shorter template entirely. Matches
    in a span may be up to ``max_gap`` words apart in both the text and the template. Each span
    records its template's index and ``label``, its word ranges in the text and the template, and
    the matched template words as a count (``covered``) and a fraction (``coverage``). A span is
    ``superseded`` if it is contained in a span with a different label and more matched words, such
    as "CC BY-NC" within "CC BY-NC-SA".
    """
    get_scanner = broadcast_per_worker(
        docs.sparkSession, _LicenseScanner(templates, min_match, max_gap, min_coverage)
    )
    return map_chunks(
        select_texts(docs), lambda batch: get_scanner().scan(batch), _SCHEMA
    )


class _Match(NamedTuple):
    template: int
    template_end: int
    end: int
    length: int


@dataclass
class _Span:
    template: int
    label: str
    start: int
    end: int
    template_start: int
    template_end: int
    covered: int = 0
    coverage: float = 0.0
    superseded: bool = False


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        words = Words(template_texts, ALPHANUMERIC, lower=True)
        if not templates or words.counts.min() < 2 or min_match < 2:
            raise ValueError("Templates and matches need at least two words each")
        tokens, self.vocabulary = arrays.factorize(words.strings())
        self.labels = [template.label for template in templates]
        self.sequences = [
            part.tolist() for part in np.split(tokens, words.offsets[1:-1])
        ]
        self.pairs = pa.array(np.unique(tokens[:-1] << 32 | tokens[1:]))
        self.max_gap = max_gap
        self.min_coverage = min_coverage

        # Map each state to the template positions where a sufficiently long match can end.
        self.automaton = SuffixAutomaton(self.sequences)
        self.needed = [min(min_match, len(sequence)) for sequence in self.sequences]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for template, states in enumerate(self.automaton.prefix_states):
            for end, prefix_state in enumerate(states, 1):
                for state in self.automaton.suffix_states(prefix_state):
                    if self.automaton.depth[state] >= self.needed[template]:
                        self.places.setdefault(state, []).append((template, end))

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], ALPHANUMERIC, lower=True)
        tokens = arrays.lookup_indices(words.strings(), self.vocabulary).astype(
            np.int64
        )
        rows = words.rows()

        # A match cannot contain a bigram that is in no template, so scan only runs of known ones.
        bigram_starts = np.flatnonzero(
            (tokens[:-1] >= 0) & (tokens[1:] >= 0) & (rows[:-1] == rows[1:])
        )
        bigram_starts = bigram_starts[
            arrays.lookup_indices(
                tokens[bigram_starts] << 32 | tokens[bigram_starts + 1], self.pairs
            )
            >= 0
        ]
        runs = arrays.run_offsets(bigram_starts - np.arange(len(bigram_starts)))
        matches_by_row = defaultdict(list)
        for start, stop in zip(
            bigram_starts[runs[:-1]].tolist(),
            (bigram_starts[runs[1:] - 1] + 2).tolist(),
        ):
            for match in self._maximal_matches(tokens[start:stop].tolist()):
                offset_in_doc = start - int(words.offsets[rows[start]])
                matches_by_row[rows[start]].append(
                    match._replace(end=offset_in_doc + match.end)
                )

        spans = [
            list(map(vars, self._spans(matches_by_row[row])))
            for row in range(len(batch))
        ]
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "spans": spans}

    def _maximal_matches(self, tokens: list[int]) -> Iterator[_Match]:
        """Yield maximal exact matches that meet the minimum length, ordered by end position."""
        for end, (match_state, max_length) in enumerate(
            self.automaton.matching_statistics(tokens), 1
        ):
            lengths: dict[tuple[int, int], int] = {}
            for state in self.automaton.suffix_states(match_state):
                for position in self.places.get(state, ()):
                    lengths.setdefault(
                        position, min(max_length, self.automaton.depth[state])
                    )
            for (template, template_end), length in lengths.items():
                lookahead = self.sequences[template][template_end : template_end + 1]
                can_extend = lookahead and lookahead == tokens[end : end + 1]
                if length >= self.needed[template] and not can_extend:
                    yield _Match(template, template_end, end, length)

    def _spans(self, matches: list[_Match]) -> list[_Span]:
        spans = [
            span for span in self._chains(matches) if span.coverage >= self.min_coverage
        ]
        spans.sort(
            key=lambda span: (span.start, -span.end, -span.covered, span.template)
        )
        active_spans: list[_Span] = []
        for span in spans:
            active_spans = [other for other in active_spans if other.end > span.start]
            span.superseded = any(
                other.end >= span.end
                and other.covered > span.covered
                and other.label != span.label
                for other in active_spans
            )
            active_spans.append(span)
        return spans

    def _chains(self, matches: list[_Match]) -> list[_Span]:
        """Add each match to the compatible chain with the highest coverage, or start a new one."""
        chains: list[_Span] = []
        active: dict[int, list[_Span]] = defaultdict(list)
        for template, template_end, end, length in matches:
            size, template_start = len(self.sequences[template]), template_end - length
            start = end - length
            active[template] = [
                c for c in active[template] if end - c.end <= size + self.max_gap
            ]
            candidates = [
                chain
                for chain in active[template]
                if start - self.max_gap <= chain.end < end
                and template_start - self.max_gap <= chain.template_end < template_end
                and chain.template_start < template_start
            ]
            chain = max(candidates, key=lambda chain: chain.covered, default=None)
            if chain is None:
                label = self.labels[template]
                chain = _Span(
                    template, label, start, start, template_start, template_start
                )
                chains.append(chain)
                active[template].append(chain)
            chain.covered += min(
                length, end - chain.end, template_end - chain.template_end
            )
            chain.end, chain.template_end, chain.coverage = (
                end,
                template_end,
                chain.covered / size,
            )
        return chains
