"""Temperature sampling: mix sources with weights between proportional and uniform.

A source with token share p gets a weight proportional to ``p ** exponent``. An exponent of 1
preserves the corpus distribution, and 0 weights all sources equally. Each source is hashed into
blocks of similar size, which are read in a different order each epoch until the source's token
budget is exhausted. Sorting operates on block totals, so sources can be arbitrarily large.

Null sources form their own group. Documents with no tokens are never sampled. Duplicate rows (same
source, ID and text) are sampled together, and all their tokens count toward the budget.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from tillmark.llm.corpus import broadcast_if_small, stage, sanitize_text
from tillmark.plans.grouping import aggregate
from tillmark.plans.ranking import running_sum
from tillmark.plans.scratch import release

_BLOCK_KEY = ["source_key", "block"]


def word_count() -> Column:
    """Count words separated by ASCII whitespace, the default approximation of token count."""
    return regexp_count(sanitize_text(), lit(r"\S+"))


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Choose the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    Returns the highest exponent that reaches ``target_entropy``, expressed as a fraction of the
    entropy of uniform weights. If the smallest source would then be read more than ``max_epochs``
    times, returns the lowest exponent within that limit instead. Both the entropy and the epoch
    count decrease as the exponent increases.
    """
    if budget > max_epochs * (sizes @ counts):
        raise ValueError(f"{budget} tokens cannot be drawn within {max_epochs} epochs")

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target_entropy * np.log(counts.sum()) - 1e-15

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs

    return max(_bisect(is_below_target_entropy), _bisect(is_within_epoch_limit))


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where a monotonic predicate turns true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


@dataclass(frozen=True)
class Mixture:
    """A block-level sampling plan for a corpus, created by ``plan_mixture``.

    ``sources`` has one row per source with its ``source_tokens``, ``weight`` and ``budget``.
    """

    docs: DataFrame
    tokens: Column
    seed: int
    exponent: float
    sources: DataFrame
    schedule: DataFrame

    def draws(self) -> DataFrame:
        """Return (doc_id, source, n_tokens, weight, epoch, block, position) for each sample.

        ``position`` ranges from 0 to 1 within each source. Reading blocks in ``position`` order
        maintains the source weights throughout the token stream.
        """
        return self._drawn().select(
            "row.doc_id",
            "row.source",
            "n_tokens",
            "weight",
            "epoch",
            "block",
            "position",
        )

    def documents(self) -> DataFrame:
        """Return the sampled corpus rows, repeated once for each time they are sampled."""
        return self._drawn().select("row.*")

    def _drawn(self) -> DataFrame:
        rows_df = self.docs.select(
            struct("*").alias("row"), *_sampling_columns(self.tokens, self.seed)
        )
        scheduled_df = _assign_blocks(rows_df, self.sources).join(
            broadcast_if_small(self.schedule), _BLOCK_KEY
        )
        # A single expression prevents predicate pushdown, which would compute token counts twice.
        return scheduled_df.filter("IF(ticket <= last_ticket, n_tokens, 0) > 0")


def plan_mixture(
    docs: DataFrame,
    *,
    target_entropy: float = 0.999,
    max_epochs: float = 1.25,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 1 << 18,
    seed: int = 0,
) -> Mixture:
    """Plan a sample of ``budget`` tokens (default: the total in ``docs``), weighted by ``source``.

    ``tokens`` is the per-document token count and defaults to ``word_count``. Documents are never
    split: sampling from a source stops before the first document that would exceed its budget.
    """
    tokens = word_count() if tokens is None else tokens
    sampling_df = stage(docs.select(*_sampling_columns(tokens, seed)))
    totals_df = aggregate(
        sampling_df.filter("n_tokens > 0"),
        ["source_key"],
        source_tokens="sum(n_tokens)",
    )

    # Safe to collect: distinct sizes sum to at most the corpus size n, so there are under sqrt(2n).
    histogram = (
        totals_df.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (np.asarray(column, float) for column in histogram)
    budget = int(sizes @ counts) if budget is None else budget
    exponent = 1.0
    if len(sizes):
        exponent = choose_exponent(sizes, counts, budget, target_entropy, max_epochs)

    weight = F.pow("source_tokens", exponent) / (float(counts @ sizes**exponent) or 1.0)
    sources_df = stage(
        totals_df.withColumns(
            {
                "source": col("source_key.source"),
                "weight": weight,
                "budget": F.round(weight * budget).cast("bigint"),
                "blocks": ceil(col("source_tokens") / block_tokens),
            }
        )
    )
    schedule_df = stage(
        _build_schedule(
            _assign_blocks(sampling_df.filter("n_tokens > 0"), sources_df), seed
        )
    )
    release(sampling_df)
    return Mixture(docs, tokens, seed, exponent, sources_df, schedule_df)


def _sampling_columns(tokens: Column, seed: int) -> list[Column]:
    """Return a document's source key, token count and the hash that sets its block and order."""
    return [
        struct(col("source").cast("string").alias("source")).alias("source_key"),
        coalesce(tokens.cast("bigint"), lit(0)).alias("n_tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("ticket"),
    ]


def _assign_blocks(sampling_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    row_bytes_sql = "200 + 3 * length(nvl(source, ''))"
    joined_df = sampling_df.join(
        broadcast_if_small(sources_df, row_bytes_sql), "source_key"
    )
    return joined_df.withColumn("block", pmod("ticket", "blocks"))


def _build_schedule(sampling_df: DataFrame, seed: int) -> DataFrame:
    """Return (source_key, block, epoch, position, last_ticket) for each scheduled block read.

    ``last_ticket`` is the inclusive upper bound on the document hashes sampled from the block.
    """
    blocks_df = aggregate(
        sampling_df, [*_BLOCK_KEY, "budget", "source_tokens"], size="sum(n_tokens)"
    )
    epochs_sql = "explode(sequence(0, int((budget - 1) DIV source_tokens)))"
    reads_df = blocks_df.filter("budget > 0").withColumn("epoch", expr(epochs_sql))
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", *_BLOCK_KEY), "block"]
    reads_df = (
        running_sum(reads_df, "spent", col("size"), sort_keys, ["source_key"])
        .withColumn("room", expr("budget - (spent - size)"))
        .filter("room > 0")
        .withColumn("position", expr("(spent - size + least(size, room) / 2) / budget"))
    )
    read_key = [*_BLOCK_KEY, "epoch", "position"]
    full_blocks_df = reads_df.filter("room >= size").select(
        *read_key, lit(2**63 - 1).alias("last_ticket")
    )

    # Each source has at most one partially read block. Only that block's documents are sorted.
    partial_df = sampling_df.join(
        reads_df.filter("room < size").select(*read_key, "room"), _BLOCK_KEY
    )
    hash_totals_df = aggregate(
        partial_df, [*read_key, "room", "ticket"], size="sum(n_tokens)"
    )
    cumulative_tokens = F.sum("size").over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("ticket")
    )
    within_budget_df = hash_totals_df.withColumn("spent", cumulative_tokens).filter(
        "spent <= room"
    )
    return full_blocks_df.unionByName(
        aggregate(within_budget_df, read_key, last_ticket="max(ticket)")
    )
