"""Exact cosine similarity between items, each seen as the set of baskets that hold it.

All operators take ``edges``, distinct (basket, item) rows. They read them several times, so pass a
stored or materialized frame. An item's *size* is its number of baskets.

A giant basket, such as that of the anonymous counter customer, pairs nearly every item with every
other. Where not all pairs are wanted, the giants are therefore not multiplied out. Each item notes
its giants in a bit *mask* instead, and two masks tell how many more baskets a pair shares.
A search for nearest neighbors opens any further wide baskets only where they could change a list.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, expr, lit, struct

from tillmark.functions.numbers import cosine_similarity
from tillmark.functions.windows import over
from tillmark.operators.overlap import (
    Pairs,
    PairFilter,
    as_neighbors,
    ascending_overlaps,
    measure_workload,
    overlaps,
    unordered_overlaps,
)
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key, splittable
from tillmark.plans.ranking import top_k
from tillmark.plans.scratch import materialize

# Baskets with more items than this may count as giants, as far as a mask has bits for them.
GIANT_WIDTH = 1_000
MASK_BITS = 63

# Bounds on scores are compared as whole *grades*, so many to each doubling.
_GRADES = 4
_BELOW_ALL_GRADES = -1_000


def item_sizes(edges: DataFrame) -> DataFrame:
    """(item, item_size)."""
    return count_by_key(edges, "item", "item_size")


def _with_similarity(pairs: DataFrame) -> DataFrame:
    counts = "shared", "item_size", "neighbor_size"
    return pairs.selectExpr(
        "item", "neighbor", *counts, f"{cosine_similarity(*counts)} AS similarity"
    )


def shared_counts(edges: DataFrame) -> DataFrame:
    """(item, neighbor, shared): each pair with a shared basket once, the lower id first."""
    return ascending_overlaps(edges, as_neighbors(edges), measure_workload(edges))


def item_similarity(edges: DataFrame) -> DataFrame:
    """The whole sparse matrix: ``shared_counts`` with both sizes and the ``similarity``."""
    sized = edges.join(item_sizes(edges), "item")
    return _with_similarity(unordered_overlaps(sized, measure_workload(edges)))


def similarity_to(edges: DataFrame, target: int | None) -> DataFrame:
    """One row of the matrix, zeros included, in time linear in the edges.

    It is empty if the target is in no basket.
    """
    is_target = col("item") == target
    own = edges.filter(is_target).selectExpr("basket", "true AS is_shared")
    others = aggregate(
        edges.filter(~is_target).join(own, "basket", "left"),
        ["item AS neighbor"],
        shared="count(is_shared)",
        neighbor_size="count(*)",
    )
    size = own.selectExpr("count(*)").scalar()
    pairs = others.withColumns({"item": lit(target).cast("bigint"), "item_size": size})
    return _with_similarity(pairs.filter("item_size > 0"))


def rank_neighbors(similarity: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` most similar neighbors with their ``rank``; ties go to the lower id."""
    return top_k(similarity, k, [desc("similarity"), "neighbor"], ["item"])


class _MaskedEdges:
    """Edges with up to ``most`` giants; ``items`` has their sizes and, if there are giants, masks.

    The caller will leave ``spared`` items of each distinct mask unmasked. Each further giant can
    double those, so only as many are taken as pay off.
    """

    def __init__(
        self,
        edges: DataFrame,
        most: int,
        spared: int = 0,
        sizes: DataFrame | None = None,
    ):
        self.edges = edges
        self.load = measure_workload(edges)
        self.wide = edges.groupBy("basket").count().filter(f"count > {GIANT_WIDTH}")
        by_width = self.wide.orderBy(desc("count"), "basket")
        widest = by_width.take(MASK_BITS + 1) if self.load.widest > GIANT_WIDTH else []
        self.giants = self._choose_giants(widest[: min(most, MASK_BITS)], spared)
        self.masks_all = len(self.giants) == len(widest)
        bits = [
            f"IF(basket = {giant}, {1 << at}L, 0L)"
            for at, giant in enumerate(self.giants)
        ]
        mask = {"item_mask": f"bit_or({' | '.join(bits)})"} if bits else {}
        if mask or sizes is None:
            sizes = materialize(
                aggregate(edges, ["item"], item_size="count(*)", **mask)
            )
        self.items = sizes

    @staticmethod
    def _choose_giants(widest: list[Row], spared: int) -> list[int]:
        def saving(giants: int) -> int:
            widths = [width for _, width in widest[:giants]]
            unmasked = spared * min(2**giants // 2, 1 + sum(widths[1:]))
            return sum(width * max(width - unmasked, 0) for width in widths)

        return [
            basket for basket, _ in widest[: max(range(len(widest) + 1), key=saving)]
        ]

    def sides(
        self, items: DataFrame, neighbors: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """The edges of both ends, without those that a neighbor's mask stands for."""
        seeking, met = (self.edges.join(end, "item") for end in (items, neighbors))
        if self.giants:
            met = met.filter((col("item_mask") == 0) | ~col("basket").isin(self.giants))
        return seeking, as_neighbors(met)

    def overlaps(
        self, seeking: DataFrame, met: DataFrame | None, sieve: PairFilter
    ) -> DataFrame:
        """The pairs that meet in two ``sides``, with their shared giants counted in."""
        is_whole = self.masks_all and not self.giants
        pairs = overlaps(seeking, met, sieve, self.load if is_whole else None)
        if not self.giants:
            return pairs
        return pairs.withColumn(
            "shared", expr("shared + bit_count(item_mask & neighbor_mask)")
        )


def _total_shared_count(pairs: Pairs) -> np.ndarray:
    in_giants = np.bitwise_count(
        pairs.get("item_mask", 0) & pairs.get("neighbor_mask", 0)
    )
    return pairs["shared"] + in_giants


def _make_top_k_filter(k: int, must_differ: tuple[str, str]) -> PairFilter:
    def sieve(pairs: Pairs) -> np.ndarray:
        # Among one item's neighbors this orders as the cosine does.
        score = (
            _total_shared_count(pairs).astype(np.float64) ** 2 / pairs["neighbor_size"]
        )
        score[pairs[must_differ[0]] == pairs[must_differ[1]]] = 0
        starts = np.flatnonzero(np.r_[True, pairs["item"][1:] != pairs["item"][:-1]])
        lengths = np.diff(starts, append=len(score))
        chosen = []
        for _ in range(k):
            tops = np.flatnonzero(
                score == np.repeat(np.maximum.reduceat(score, starts), lengths)
            )
            first_tops = tops[np.searchsorted(tops, starts)]
            chosen.append(first_tops[score[first_tops] > 0])
            score[first_tops] = 0
        return np.concatenate(chosen)

    return sieve


def nearest_neighbors(
    edges: DataFrame,
    k: int,
    sources: DataFrame | None = None,
    candidates: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """(item, neighbor, similarity, rank): the ``k`` highest positive similarities of each item.

    ``sources`` and ``candidates`` narrow the two ends without changing any score. Both have an
    ``item`` column and may both have an ``item_family``: items of one family are never neighbors.
    A caller that has stored the ``item_sizes`` of the edges passes them as ``sizes``.

    Neighbors with the same giants differ, as far as those giants go, only in size. So only the
    ``k + 1`` smallest of them can rank through giants alone, and only they are left unmasked.
    """
    masked = _MaskedEdges(edges, MASK_BITS, k + 1, sizes)
    items, neighbors = (
        (
            masked.items
            if chosen is None
            else splittable(masked.items.join(chosen, "item"), "item")
        )
        for chosen in (sources, candidates)
    )
    has_families = "item_family" in neighbors.columns
    if masked.giants:
        alike = ["item_mask", "item_family"] if has_families else ["item_mask"]
        leaders = top_k(neighbors, k + 1, ["item_size", "item"], alike).select(
            "item", "rank"
        )
        neighbors = materialize(
            neighbors.join(leaders, "item", "left")
            .withColumn("item_mask", expr("IF(rank IS NULL, item_mask, 0)"))
            .drop("rank")
        )
    must_differ = (
        ("item_family", "neighbor_family") if has_families else ("item", "neighbor")
    )
    if masked.masks_all:
        seeking, met = masked.sides(items, neighbors)
        best = _make_top_k_filter(k, must_differ)
        pairs = masked.overlaps(seeking, None if items is neighbors else met, best)
    else:
        pairs = _probe_wide_baskets(masked, items, neighbors, k, must_differ)
    scored = _with_similarity(pairs.filter(" != ".join(must_differ)))
    return rank_neighbors(scored.select("item", "neighbor", "similarity"), k)


def _probe_wide_baskets(
    masked: _MaskedEdges,
    items: DataFrame,
    neighbors: DataFrame,
    k: int,
    must_differ: tuple[str, str],
) -> DataFrame:
    """Fully counted pairs that include each item's best ``k``, where some wide baskets lack a bit.

    The other baskets give each item a *floor*, which its k-th score is sure to reach. A neighbor's
    *reach* is the most that it can score through wide baskets alone. In a wide basket, an item
    meets only the neighbors whose reach is not below its floor. For the few other pairs that could
    still get there, the wide baskets are looked up.
    """
    best = _make_top_k_filter(k, must_differ)
    baskets = materialize(
        masked.wide.filter(~col("basket").isin(masked.giants)).select("basket")
    )
    wide_edges = materialize(masked.edges.join(baskets, "basket"))

    narrow = (
        side.join(baskets, "basket", "left_anti")
        for side in masked.sides(items, neighbors)
    )
    sure = _with_similarity(
        masked.overlaps(*narrow, best).filter(" != ".join(must_differ))
    )
    floor = (
        f"floor({_GRADES} * log2(pow(shared, 2) / neighbor_size) - 1e-9) AS item_floor"
    )
    floors = rank_neighbors(sure, k).filter(f"rank = {k}").selectExpr("item", floor)
    giants = "bit_count(item_mask)" if masked.giants else "0"
    bounds = materialize(
        masked.items.join(count_by_key(wide_edges, "item", "wide"), "item", "left")
        .join(floors, "item", "left")
        .selectExpr(
            "item",
            "coalesce(wide, 0) AS item_wide",
            "item_floor",
            f"floor({_GRADES} * log2(pow(wide + {giants}, 2) / item_size)) AS item_reach",
        )
        .fillna(_BELOW_ALL_GRADES)
    )

    # A wide basket falls into one basket for each reach in it.
    seeking, met = masked.sides(
        items.join(bounds.drop("item_reach"), "item"),
        neighbors.join(bounds.drop("item_floor"), "item"),
    )
    grades = (
        wide_edges.join(bounds, "item")
        .selectExpr("basket", "item_reach AS grade")
        .distinct()
    )
    seeking = seeking.join(materialize(grades), "basket", "left")
    met = met.join(baskets.withColumn("is_wide", lit(True)), "basket", "left")
    graded = (
        side.withColumn("basket", struct("basket", "grade")).drop("grade", "is_wide")
        for side in (
            seeking.filter("grade IS NULL OR grade >= item_floor"),
            met.withColumn("grade", expr("IF(is_wide, neighbor_reach, NULL)")),
        )
    )

    def sieve(pairs: Pairs) -> np.ndarray:
        uncounted = np.minimum(
            pairs["item_wide"], pairs["neighbor_wide"]
        ) * _is_unprobed(pairs)
        at_most = (_total_shared_count(pairs) + uncounted) ** 2.0 / pairs[
            "neighbor_size"
        ]
        wanted = (uncounted > 0) & (at_most >= 2 ** (pairs["item_floor"] / _GRADES))
        wanted[best(pairs)] = True
        return wanted

    candidates = materialize(masked.overlaps(*graded, sieve))
    looked_up = (
        candidates.filter(_is_unprobed(candidates))
        .join(wide_edges, "item")
        .join(as_neighbors(wide_edges), ["basket", "neighbor"], "left_semi")
        .withColumn("shared", lit(1))
        .drop("basket")
    )
    pair = sorted({"item", "neighbor", "item_size", "neighbor_size", *must_differ})
    return aggregate(candidates.unionByName(looked_up), pair, shared="sum(shared)")


def _is_unprobed(pairs: Pairs | DataFrame) -> np.ndarray | Column:
    return pairs["neighbor_reach"] < pairs["item_floor"]


def _smaller_first(pairs: Pairs | DataFrame) -> np.ndarray | Column:
    own = pairs["item_size"]
    other = pairs["neighbor_size"]
    return (own < other) | ((own == other) & (pairs["item"] < pairs["neighbor"]))


def frequent_pairs(edges: DataFrame, min_shared: int) -> DataFrame:
    """Each pair that shares at least ``min_shared`` baskets once, the smaller item first.

    Fewer than ``min_shared`` giants are masked, so each such pair also meets in another basket.
    """

    def sieve(pairs: Pairs) -> np.ndarray:
        return _smaller_first(pairs) & (_total_shared_count(pairs) >= min_shared)

    masked = _MaskedEdges(edges, min_shared - 1)
    frequent = masked.items.filter(f"item_size >= {min_shared}")
    # The best seller comes first in no pair, so its many baskets need not be searched for it.
    largest = frequent.orderBy(desc("item_size"), desc("item")).take(1)
    others = frequent.filter(~col("item").isin([row.item for row in largest]))
    pairs = masked.overlaps(*masked.sides(others, frequent), sieve)
    return _with_similarity(
        pairs.filter(_smaller_first(pairs)).filter(f"shared >= {min_shared}")
    )


def strong_pairs(edges: DataFrame, min_similarity: float, min_size: int) -> DataFrame:
    """The rows of ``item_similarity`` that reach a threshold, found without scoring the others.

    This is prefix filtering (Bayardo, Ma and Srikant, 2007). The smaller item of a strong pair
    shares at least ``min_similarity`` of its baskets with the other, so the pair still meets if
    fewer than that many are skipped. Each item skips its widest baskets, which hold most of the
    work, and they are looked up afterwards for the few pairs that could still qualify.
    """

    def promising(pairs: Pairs | DataFrame) -> np.ndarray | Column:
        at_most = (pairs["shared"] + pairs["item_skips"]) * 1.0
        bar = (min_similarity**2 - 1e-12) * pairs["item_size"] * pairs["neighbor_size"]
        return _smaller_first(pairs) & (at_most * at_most >= bar)

    planned = _plan_prefix_filter(edges, min_similarity).filter(
        f"item_size >= {min_size}"
    )
    probes = planned.filter("NOT skipped").drop("skipped")
    met = overlaps(
        probes, as_neighbors(planned.select("basket", "item", "item_size")), promising
    )
    candidates = materialize(met.filter(promising(met)))

    in_skipped = (
        candidates.join(planned.filter("skipped").select("basket", "item"), "item")
        .join(as_neighbors(edges), ["basket", "neighbor"], "left_semi")
        .withColumn("shared", lit(1))
        .drop("basket")
    )
    lower_id_first = [
        "least(item, neighbor) AS item",
        "greatest(item, neighbor) AS neighbor",
        "IF(item < neighbor, item_size, neighbor_size) AS item_size",
        "IF(item < neighbor, neighbor_size, item_size) AS neighbor_size",
    ]
    pairs = aggregate(
        candidates.unionByName(in_skipped), lower_id_first, shared="sum(shared)"
    )
    return _with_similarity(pairs).filter(col("similarity") >= min_similarity)


def _plan_prefix_filter(edges: DataFrame, min_similarity: float) -> DataFrame:
    """Add ``item_size``, whether an edge is ``skipped``, and the item's count ``item_skips``.

    Baskets are skipped by classes of similar width, so no item's baskets have to be sorted. Where
    possible one more is kept than necessary, which rules out all pairs that met only once.
    """
    classes = count_by_key(edges, "basket", "width").selectExpr(
        "basket", "floor(8 * log2(width)) AS width_class"
    )
    classed = edges.join(classes, "basket")
    needed = f"ceil(item_size * {min_similarity!r}D - 1e-9)"
    can_skip = f"skips <= IF({needed} > 2, {needed} - 2, {needed} - 1)"
    per_class = aggregate(
        classed, ["item", "width_class"], baskets="count(*)"
    ).selectExpr(
        "*",
        f"sum(baskets) {over(['item'], 'width_class DESC')} AS skips",
        f"sum(baskets) {over(['item'])} AS item_size",
    )
    cuts = aggregate(
        per_class,
        ["item", "item_size"],
        cut=f"min(IF({can_skip}, width_class, NULL))",
        item_skips=f"max(IF({can_skip}, skips, 0))",
    )
    return materialize(
        classed.join(splittable(cuts, "item"), "item").selectExpr(
            "basket",
            "item",
            "item_size",
            "item_skips",
            "(width_class >= cut) IS TRUE AS skipped",
        )
    )
