"""Exact near-duplicate detection using a Jaccard similarity join on word n-grams.

Multiplying the sparse incidence matrix by its transpose gives the overlap of every pair of texts.
Pairs that meet the similarity threshold become edges, and only tiles that can contain an edge are
computed. Rows that share a rare n-gram are grouped around their most central member, the pivot.
Each group is split into blocks of bounded size. A task multiplies two blocks and discards pairs
whose overlap is below the minimum required for their sizes.

Texts are tokenized on ASCII whitespace, and only A-Z are lowercased. A text with fewer than n words
has a single n-gram containing all of them. A text with no words has no n-grams and matches nothing,
not even an identical text. N-grams are compared by 64-bit hash. Exact duplicates share one node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillmark.llm import arrays
from tillmark.llm.corpus import (
    Columns,
    make_batch_builder,
    broadcast_if_small,
    pack_keyed_rows,
    select_keyed_texts,
    stage,
    exclude_by_key,
)
from tillmark.llm.incidence import build_incidence_rows
from tillmark.operators.graphs import connected_components
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import splittable
from tillmark.plans.parallel import get_shuffle_partitions, repartition_by_keys
from tillmark.plans.scratch import release

# Texts with more copies than this are deduplicated before being shuffled to their row block.
FEW_COPIES = 64

# Approximate n-gram budget per row, used to size the blocks of a tile.
_GRAMS_PER_ROW = 1024
_MAX_PRODUCTS_PER_BATCH = 1 << 20
_EDGES_SCHEMA = (
    "group bigint, node binary, other binary, overlap bigint, similarity double"
)


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a Jaccard similarity self-join.

    ``members`` holds (key, node) for every document, ``rows`` holds the incidence matrix row of
    every node, and ``grouped`` repeats each row for every group in which it may have a match.
    """

    members: DataFrame
    rows: DataFrame
    grouped: DataFrame
    threshold: Fraction
    tile_rows: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        n: int = 5,
        threshold: float = 0.75,
        *,
        block_bytes: int = 4 << 20,
        tile_rows: int = 256,
    ) -> JaccardJoin:
        """Prepare a join of documents with ``n``-gram Jaccard similarity >= ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        min_similarity = Fraction(threshold).limit_denominator(10_000)
        texts = select_keyed_texts(docs).withColumn(
            "node", expr("unhex(left(sha2(text, 256), 32))")
        )
        members = stage(texts.selectExpr("key", "node", "octet_length(text) AS bytes"))

        nodes = aggregate(members, ["node", "bytes"], copies="count(*)")
        total_bytes = (
            nodes.selectExpr(
                f"sum((bytes + 32) * least(copies, {FEW_COPIES}))"
            ).first()[0]
            or 0
        )
        skewed_nodes = broadcast_if_small(
            stage(nodes.filter(f"copies > {FEW_COPIES}").select("node"))
        )
        texts = texts.drop("key")
        reduced_texts = texts.join(skewed_nodes, "node", "left_anti").unionByName(
            texts.join(skewed_nodes, "node", "left_semi").distinct()
        )
        num_blocks = max(
            total_bytes // block_bytes + 1, get_shuffle_partitions(docs.sparkSession)
        )
        rows = stage(build_incidence_rows(reduced_texts, num_blocks, n, min_similarity))
        return cls(
            members.drop("bytes"),
            rows,
            _group_by_pivot(rows, min_similarity),
            min_similarity,
            tile_rows,
        )

    def pairs(self) -> DataFrame:
        """Return (node, other, overlap, similarity) once per matching pair of distinct texts.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` needs far
        fewer pairs.
        """
        rows = self._with_earlier_groups()
        return (
            self._multiply(rows, rows, spanning=False)
            .filter("node < other")
            .drop("group")
        )

    def link_counts(self) -> DataFrame:
        """Return (doc_id, n_links), counting other matching documents including exact duplicates.

        Matches are counted within each tile, so pairs are never written or shuffled.
        """
        copy_counts = aggregate(self.members, ["node"], copies="count(*)")
        rows = self._with_earlier_groups().join(copy_counts, "node")
        neighbor_counts = self._map_tiles(
            rows, rows, _count_neighbors, "node binary, copies bigint"
        )
        self_counts = copy_counts.join(
            self.rows.filter("size > 0"), "node", "left_semi"
        )
        node_counts = aggregate(
            neighbor_counts.unionByName(self_counts),
            ["node"],
            n_links="sum(copies) - 1",
        )
        doc_counts = self.members.join(splittable(node_counts, "node"), "node", "left")
        return doc_counts.selectExpr(
            "key.doc_id AS doc_id", "coalesce(n_links, 0) AS n_links"
        )

    def components(self) -> DataFrame:
        """Return (key, doc_id, n_shingles, component_id, component_size, is_first) per document.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are
        null. ``is_first`` marks the key with that id, with ties broken by text hash.

        Rows that match their pivot are already connected through it, so they are not compared with
        each other. A large near-duplicate cluster therefore takes linear time, except for outliers.
        """
        pivots = self.grouped.filter("rank = group")
        pivot_edges = stage(
            self._multiply(self.grouped.filter("rank != group"), pivots, spanning=False)
        )
        outliers = self.grouped.filter("rank != group").join(
            pivot_edges, ["group", "node"], "left_anti"
        )
        outlier_edges = self._multiply(stage(outliers), self.grouped, spanning=True)
        edges = stage(
            _symmetrize_edges(pivot_edges.unionByName(outlier_edges)).distinct()
        )

        nodes = self.rows.select("node", "size").join(
            connected_components(edges), "node", "left"
        )
        doc_components = stage(
            self.members.join(splittable(nodes, "node"), "node").selectExpr(
                "key", "size", "coalesce(component, node) AS component"
            )
        )
        release(pivot_edges, edges)
        nonempty_docs = doc_components.filter("size > 0")
        representatives = aggregate(
            nonempty_docs,
            ["component"],
            first="min(struct(key.doc_id IS NULL AS unnamed, key)).key",
            component_size="count(*)",
        )
        empty_docs = doc_components.filter("size = 0").selectExpr(
            "*", "key AS first", "1L AS component_size"
        )
        return (
            nonempty_docs.join(splittable(representatives, "component"), "component")
            .unionByName(empty_docs)
            .selectExpr(
                "key",
                "key.doc_id AS doc_id",
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "component_size",
                "key = first AS is_first",
            )
        )

    def _with_earlier_groups(self) -> DataFrame:
        """Return ``grouped`` with an ``earlier`` column of the node's lower-numbered groups.

        The length of that list is bounded by the row's n-gram count.
        """
        node_groups = aggregate(self.grouped, ["node"], earlier="collect_list(group)")
        earlier_groups = expr("filter(earlier, other -> other < group)")
        return stage(
            self.grouped.join(node_groups, "node").withColumn("earlier", earlier_groups)
        )

    def _multiply(self, left: DataFrame, right: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges from rows of ``left`` to rows of ``right`` in the same group.

        With ``spanning``, each tile emits only a spanning forest of its edges.
        """
        return self._map_tiles(
            left, right, partial(_build_edges, spanning=spanning), _EDGES_SCHEMA
        )

    def _map_tiles(
        self,
        left: DataFrame,
        right: DataFrame,
        func: Callable[[pa.RecordBatch, Iterator[np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Tile each group and apply ``func`` to the rows and their ``_find_tile_edges`` output."""
        weight_expr = f"greatest(1, shared / {_GRAMS_PER_ROW})"
        num_blocks_expr = f"int(ceil(sum(ceil({weight_expr})) / {self.tile_rows}))"
        block_counts = aggregate(left, ["group"], lefts=num_blocks_expr).join(
            aggregate(right, ["group"], rights=num_blocks_expr), "group"
        )
        combined = left.withColumn("is_left", lit(True)).unionByName(
            right.withColumn("is_left", lit(False))
        )
        block_expr = "pmod(xxhash64(node), IF(is_left, lefts, rights))"
        tiles = (
            combined.join(splittable(block_counts, "group"), "group")
            .withColumn(
                "across", expr("explode(sequence(0L, IF(is_left, rights, lefts) - 1))")
            )
            .selectExpr(
                f"IF(is_left, {block_expr} * rights + across, across * rights + {block_expr}) AS tile",
                *combined.drop("rank", "shared").columns,
            )
        )
        sorted_tiles = repartition_by_keys(tiles, "group", "tile").sortWithinPartitions(
            "group", "tile", "is_left"
        )
        build_batch = make_batch_builder(schema)
        threshold = self.threshold

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, offsets in _rebatch_by_tile(batches):
                yield build_batch(
                    func(rows, _find_tile_edges(rows, offsets, threshold))
                )

        return sorted_tiles.mapInArrow(process_tiles, schema)


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate cluster.

    Ties between rows with the same id and text are broken by a hash of the full row.
    """
    duplicates = (
        JaccardJoin.of(docs, n, threshold).components().filter("component_size > 1")
    )
    key_counts = stage(aggregate(duplicates, ["key", "is_first"], copies="count(*)"))
    unique_docs = exclude_by_key(docs, key_counts.filter("NOT is_first OR copies > 1"))
    tied_keys = key_counts.filter("is_first AND copies > 1").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = pack_keyed_rows(docs).join(
        broadcast_if_small(tied_keys), "key", "left_semi"
    )
    return unique_docs.union(
        aggregate(tied_rows, ["key"], row="min_by(row, xxhash64(string(row)))").select(
            "row.*"
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _group_by_pivot(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign rows to candidate groups and return (group, node, rank, size, shared, grams).

    An n-gram's pivot is the highest-ranked row with that n-gram in its prefix, and the pivot's rank
    is the group id. Each row is assigned to the groups of all its prefix n-grams, so any two
    matching rows share at least one group.
    """
    prefixes = rows.selectExpr("node", "size", "rank", "explode(prefix) AS gram")
    ngram_groups = (
        aggregate(
            prefixes,
            ["gram"],
            group="max(rank)",
            smallest="min(size)",
            holders="count(*)",
        )
        .filter("holders > 1")
        .drop("holders")
    )
    node_groups = aggregate(
        prefixes.select("node", "gram").join(splittable(ngram_groups, "gram"), "gram"),
        ["node", "group"],
        smallest="min(smallest)",
    )
    matrix = rows.selectExpr(
        "node", "rank", "size", "length(grams) DIV 8 AS shared", "grams"
    )
    can_match = _meets_threshold(
        col("shared"), col("size") + col("smallest"), threshold
    )
    return stage(
        node_groups.join(matrix.filter("shared > 0"), "node")
        .filter(can_match)
        .drop("smallest")
    )


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows and yield each batch with the offsets of its complete tiles."""
    remainder = None
    for rows in arrays.iter_chunks(batches, 8 << 20, "grams"):
        rows = rows if remainder is None else pa.concat_batches([remainder, rows])
        offsets = arrays.run_offsets(rows["group"].to_numpy(), rows["tile"].to_numpy())
        yield rows, offsets[:-1]
        remainder = rows[offsets[-2] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _find_tile_edges(
    rows: pa.RecordBatch, tiles: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield each tile's edges as stacked left row indices, right row indices and overlaps.

    If the ``earlier`` column is present, a pair is emitted only in the first group its rows share.
    """
    offsets, ngrams = arrays.unpack(rows["grams"], "<i8")
    sizes = rows["size"].to_numpy()
    is_left = np.asarray(rows["is_left"])
    node_codes, _ = arrays.factorize(rows["node"])
    earlier_groups = rows["earlier"] if "earlier" in rows.column_names else None

    for start, stop in zip(tiles[:-1], tiles[1:]):
        split = stop - np.count_nonzero(is_left[start:stop])
        left_slice = slice(split, stop + 1)
        right_slice = slice(start, split + 1)
        overlap = _sparse_matmul(ngrams, offsets[left_slice], offsets[right_slice])
        is_match = _meets_threshold(
            overlap, sizes[split:stop, None] + sizes[start:split], threshold
        )
        if earlier_groups is not None:
            group_offsets = earlier_groups.offsets.to_numpy()
            is_match &= (
                _sparse_matmul(
                    earlier_groups.values.to_numpy(),
                    group_offsets[left_slice],
                    group_offsets[right_slice],
                )
                == 0
            )
        left, right = np.nonzero(
            is_match & (node_codes[split:stop, None] != node_codes[start:split])
        )
        yield np.stack([split + left, start + right, overlap[left, right]])


def _count_neighbors(rows: pa.RecordBatch, tiles: Iterator[np.ndarray]) -> Columns:
    copy_counts = rows["copies"].to_numpy()
    neighbor_counts = np.zeros(len(rows), np.int64)
    for left, right, _ in tiles:
        np.add.at(neighbor_counts, left, copy_counts[right])
    return {
        "node": rows["node"].filter(neighbor_counts > 0),
        "copies": neighbor_counts[neighbor_counts > 0],
    }


def _build_edges(
    rows: pa.RecordBatch, tiles: Iterator[np.ndarray], spanning: bool
) -> Columns:
    sizes = rows["size"].to_numpy()
    edge_arrays = [np.zeros((3, 0), np.int64)]
    for edges in filter(np.size, tiles):
        edge_arrays.append(
            edges[:, _find_spanning_forest(*(edges[:2] - edges[:2].min()))]
            if spanning
            else edges
        )
    left, right, overlap = np.hstack(edge_arrays)
    return {
        "group": rows["group"].take(left),
        "node": rows["node"].take(left),
        "other": rows["node"].take(right),
        "overlap": overlap,
        "similarity": overlap / (sizes[left] + sizes[right] - overlap),
    }


def _sparse_matmul(
    ngrams: np.ndarray, left_offsets: np.ndarray, right_offsets: np.ndarray
) -> np.ndarray:
    """Compute pairwise overlaps between two row blocks with Gustavson's sparse matrix product."""
    order = np.argsort(ngrams[right_offsets[0] : right_offsets[-1]])
    right_ngrams = ngrams[right_offsets[0] + order]
    right_rows = arrays.lengths_to_row_indices(np.diff(right_offsets))[order]
    left_ngrams = ngrams[left_offsets[0] : left_offsets[-1]]
    width = len(right_offsets) - 1
    match_starts = right_ngrams.searchsorted(left_ngrams)
    match_counts = right_ngrams.searchsorted(left_ngrams, "right") - match_starts
    row_starts = arrays.lengths_to_row_indices(np.diff(left_offsets)) * width

    overlap = np.zeros((len(left_offsets) - 1) * width, np.int64)
    for batch in arrays.slices(match_counts, _MAX_PRODUCTS_PER_BATCH):
        matched_rows = right_rows[
            arrays.concat_ranges(match_starts[batch], match_counts[batch])
        ]
        overlap += np.bincount(
            row_starts[batch].repeat(match_counts[batch]) + matched_rows,
            minlength=len(overlap),
        )
    return overlap.reshape(-1, width)


def _find_spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the edge indices of a spanning forest using Boruvka's algorithm.

    In each round, every component selects its lowest-indexed edge to another component.
    """
    components = np.arange(max(src.max(initial=0), dst.max(initial=0)) + 1)
    in_forest = np.zeros(len(src), bool)
    cross_edges = np.arange(len(src))
    while len(cross_edges):
        min_edges = np.full(len(components), len(src))
        for endpoints in (src, dst):
            np.minimum.at(min_edges, components[endpoints[cross_edges]], cross_edges)
        for edge in np.unique(min_edges[min_edges < len(src)]):
            in_forest[edge] = True
            components[components == components[src[edge]]] = components[dst[edge]]
        cross_edges = cross_edges[
            components[src[cross_edges]] != components[dst[cross_edges]]
        ]
    return np.flatnonzero(in_forest)
