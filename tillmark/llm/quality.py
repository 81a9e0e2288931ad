"""Learn interpretable quality rules from labelled documents.

Each text is summarized by twelve counts. Sequential covering (Cohen's IREP*, 1995) then learns
conjunctions of thresholds that identify bad documents, one rule at a time. The rule list is applied
as a single ``CASE WHEN`` that reports the first matching rule.

Words are delimited by ASCII whitespace. A text without words has counts of zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when, xxhash64

from tillmark.llm import arrays
from tillmark.llm.corpus import Columns, map_chunks, sample_labels, select_texts
from tillmark.llm.words import Words, byte_class, in_class

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Statistics that count the characters of one class.
_CHARACTER_CLASSES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.!?]"),
}
_UTF8_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")
_NON_NEWLINE_BYTES = byte_class(rb"[^\n]")

STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_short_words",
    *_CHARACTER_CLASSES,
)

# Features available to rules, each defined as (numerator, denominator).
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", "1"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns for every text.

    ``word_chars`` counts code points in words. Blank lines are ignored, and ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts words in an eight-word window that
    occurs more than once in the text. ``n_doubled_words`` counts words equal to the previous word.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *STATISTICS))
    return map_chunks(select_texts(docs), _compute_chunk_statistics, schema)


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    lines = Words(chunk["text"], _NON_NEWLINE_BYTES)

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(chunk))

    def count_bytes(table: bytes) -> np.ndarray:
        positions = np.flatnonzero(in_class(words.data, table))
        return np.diff(np.searchsorted(positions, words.text_offsets))

    def factorize_per_text(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return arrays.factorize(hashes + rows.view(np.uint64))[0]

    hashes, rows = words.hashes(), words.rows()
    word_ids = factorize_per_text(hashes, rows)

    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_rows = lines.rows()[has_words]
    is_first_seen = arrays.first_occurrence_mask(
        factorize_per_text(lines.hashes()[has_words], line_rows)
    )

    window_rows, starts = arrays.window_starts(words.offsets, REPEAT_WINDOW)
    windows = factorize_per_text(
        arrays.window_hashes(hashes, REPEAT_WINDOW)[starts], window_rows
    )
    repeated = np.zeros(len(rows), bool)
    repeated[
        starts[np.bincount(windows)[windows] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True

    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "word_chars": arrays.row_sums(words.lengths, words.offsets)
        - count_bytes(_UTF8_CONTINUATION_BYTES),
        "n_lines": count_per_text(line_rows),
        "n_dup_lines": count_per_text(line_rows[~is_first_seen]),
        "n_repeat_words": count_per_text(rows[repeated]),
        "n_distinct_words": count_per_text(
            rows[arrays.first_occurrence_mask(word_ids)]
        ),
        "n_doubled_words": count_per_text(rows[1:][word_ids[1:] == word_ids[:-1]]),
        "n_short_words": count_per_text(rows[words.lengths <= SHORT_WORD_BYTES]),
        **{name: count_bytes(table) for name, table in _CHARACTER_CLASSES.items()},
    }


def feature(name: str) -> Column:
    """Compute one of the ``FEATURES`` from the ``text_statistics`` columns."""
    numerator, denominator = FEATURES[name]
    return expr(f"{numerator} / greatest({denominator}, 1)")


def fails_heuristic_filters(
    min_words: int = 20, max_repeat_percent: int = 30
) -> Column:
    """Flag texts that are too short or too repetitive, regardless of labels."""
    return expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above``, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the description of the first rule that rejects a ``text_statistics`` row, or null."""
    reason = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        matches = reduce(
            Column.__and__, (cond.holds(feature(cond.feature)) for cond in rule)
        )
        reason = reason.when(matches, " and ".join(map(str, rule)))
    return reason


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 100_000,
    max_rules: int = 20,
    max_conditions: int = 4,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents like those whose ``label`` is 0.

    Trains on at most ``max_examples`` labelled rows, deduplicated and sampled by hash. A rule needs
    more true positives than false positives, and at least ``min_support`` true positives. Without
    bad examples the list is empty and rejects nothing.
    """
    features = [feature(name).alias(name) for name in FEATURES]
    table = (
        statistics.join(broadcast(sample_labels(labels, label, max_examples)), "doc_id")
        .select("doc_id", (~col("positive")).alias("bad"), *features)
        .distinct()
        .orderBy(xxhash64("doc_id", *FEATURES))
        .limit(max_examples)
        .toArrow()
    )
    labelled = np.rec.fromarrays(
        [np.asarray(column) for column in table], names=table.column_names
    )

    rules, examples = [], labelled
    while len(rules) < max_rules:
        # Stratified split: hold out every third example of each class for pruning.
        examples = examples[np.argsort(examples["bad"], kind="stable")]
        holdout = np.arange(len(examples)) % 3 == 2
        rule = _prune_rule(
            _grow_and_revise_rule(examples[~holdout], max_conditions), examples[holdout]
        )
        true_positives, false_positives = _coverage_counts(rule, examples)
        if (
            not rule
            or true_positives < min_support
            or true_positives <= false_positives
        ):
            break
        rules.append(rule)
        examples = examples[~_coverage_mask(rule, examples)]
    return _drop_redundant_rules(rules, labelled)


def _coverage_mask(rule: Rule, examples: np.recarray) -> np.ndarray:
    masks = (cond.holds(examples[cond.feature]) for cond in rule)
    return reduce(np.logical_and, masks, np.ones(len(examples), bool))


def _coverage_counts(rule: Rule, examples: np.recarray) -> tuple[int, int]:
    """Count the bad (true positive) and good (false positive) examples that a rule rejects."""
    is_bad = examples["bad"][_coverage_mask(rule, examples)]
    return int(is_bad.sum()), int((~is_bad).sum())


def _rule_score(rule: Rule, examples: np.recarray) -> int:
    true_positives, false_positives = _coverage_counts(rule, examples)
    return true_positives - false_positives


def _grow_and_revise_rule(examples: np.recarray, max_conditions: int) -> Rule:
    """Grow a rule, and regrow it without each condition in turn, as an early one may be a proxy."""
    rule = _grow_rule((), examples, max_conditions)
    subrules = (rule[:i] + rule[i + 1 :] for i in range(len(rule)))
    candidates = [
        rule,
        *(
            _grow_rule(subrule, examples, max_conditions)
            for subrule in subrules
            if subrule
        ),
    ]
    return max(
        candidates,
        key=lambda candidate: (_rule_score(candidate, examples), -len(candidate)),
    )


def _grow_rule(rule: Rule, examples: np.recarray, max_conditions: int) -> Rule:
    """Greedily add the best condition until no good example is covered or there is no gain."""
    examples = examples[_coverage_mask(rule, examples)]
    while len(rule) < max_conditions and 0 < examples["bad"].sum() < len(examples):
        splits = [
            split for name in FEATURES for split in _find_best_splits(examples, name)
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        rule += (condition,)
        examples = examples[_coverage_mask(rule, examples)]
    return rule


def _find_best_splits(
    examples: np.recarray, name: str
) -> list[tuple[float, Condition]]:
    """Return the best lower and upper bound on one feature, each with its FOIL gain."""
    order = np.argsort(examples[name])
    values = examples[name][order]
    is_bad = examples["bad"][order]
    splits = arrays.run_offsets(values)[1:-1]
    if not len(splits):
        return []
    bad_below = arrays.lengths_to_offsets(is_bad)[splits]
    sides = (
        (True, is_bad.sum() - bad_below, len(is_bad) - splits),
        (False, bad_below, splits),
    )
    best = []
    for above, true_positives, coverage in sides:
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / coverage / is_bad.mean()
        )
        split = splits[gains.argmax()]
        best.append(
            (
                gains.max(),
                Condition(name, above, float(values[split - 1 : split + 1].mean())),
            )
        )
    return best


def _prune_rule(rule: Rule, examples: np.recarray) -> Rule:
    """Return the shortest prefix with the best holdout score, or ``()`` if all score below zero."""
    prefixes = (rule[: size + 1] for size in range(len(rule)))
    best = max(prefixes, key=lambda prefix: _rule_score(prefix, examples), default=())
    return best if _rule_score(best, examples) >= 0 else ()


def _drop_redundant_rules(rules: list[Rule], examples: np.recarray) -> list[Rule]:
    """Drop each rule whose removal does not increase the number of misclassified examples."""

    def count_errors(rule_list: list[Rule]) -> int:
        rejected = reduce(
            np.logical_or, (_coverage_mask(rule, examples) for rule in rule_list), False
        )
        return int((rejected != examples["bad"]).sum())

    for rule in list(rules):
        remaining = [other for other in rules if other != rule]
        if count_errors(remaining) <= count_errors(rules):
            rules = remaining
    return rules
