"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from tillmark.llm.arrays import concat_ranges, lengths_to_row_indices, run_offsets

# Round scores to this many decimals so that floating-point error does not affect tie-breaking.
_DECIMALS = 12


class BlockMaxIndex:
    """An inverted index of non-negative weights, with posting lists segmented by row block.

    Each segment (the ``piece_*`` arrays) stores its maximum weight. These maxima give an upper
    bound on the score of any row in a block, so a search scores blocks in descending order of
    their bounds and terminates early once no remaining block can improve the result.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, block: int = 64
    ):
        order = np.lexsort((rows, terms))
        rows = rows[order]
        terms = terms[order]
        self.weights = weights[order]
        self.block = block
        self.slots = (rows % block).astype(np.int16)
        self.piece_offsets = run_offsets(terms, rows // block)
        segment_starts = self.piece_offsets[:-1]
        self.piece_terms = terms[segment_starts]
        self.piece_blocks = rows[segment_starts] // block
        self.piece_maxima = np.maximum.reduceat(self.weights, segment_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (rows, scores) for the top ``k`` positive dot products.

        Ties are broken by the lowest row index.
        """
        starts = self.piece_terms.searchsorted(terms)
        counts = self.piece_terms.searchsorted(terms, "right") - starts
        segments = concat_ranges(starts, counts)
        query_weights = weights.repeat(counts)
        blocks = self.piece_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.piece_maxima[segments]
        ).round(_DECIMALS)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        best_rows = np.zeros(0, np.int64)
        best_scores = np.zeros(0)
        batch_size = 16
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_indices = np.full(len(upper_bounds), -1)
            batch_indices[batch] = np.arange(len(batch))
            in_batch = batch_indices[blocks] >= 0
            scores = self._scores(
                segments[in_batch],
                query_weights[in_batch],
                batch_indices[blocks[in_batch]],
            )
            nonzero_indices = np.flatnonzero(scores)
            batch_index, row_in_block = np.divmod(nonzero_indices, self.block)
            rows = np.append(best_rows, batch[batch_index] * self.block + row_in_block)
            scores = np.append(best_scores, scores[nonzero_indices])
            top_k = np.lexsort((rows, -scores))[:k]
            best_rows = rows[top_k]
            best_scores = scores[top_k]
            batch_size = 2 * batch_size
            if len(top_k) == k:
                margin = upper_bounds[pending] - best_scores[-1]
                can_win_tie = (margin == 0) & (pending * self.block < best_rows[-1])
                pending = pending[(margin > 0) | can_win_tie]
        return best_rows, best_scores

    def _scores(
        self, segments: np.ndarray, query_weights: np.ndarray, batch_indices: np.ndarray
    ) -> np.ndarray:
        """Score a batch of blocks into a flat array, with blocks placed by ``batch_indices``."""
        sizes = self.piece_offsets[segments + 1] - self.piece_offsets[segments]
        postings = concat_ranges(self.piece_offsets[segments], sizes)
        segment_indices = lengths_to_row_indices(sizes)
        flat_indices = (
            batch_indices[segment_indices] * self.block + self.slots[postings]
        )
        return np.bincount(
            flat_indices, query_weights[segment_indices] * self.weights[postings]
        ).round(_DECIMALS)
