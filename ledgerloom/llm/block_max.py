"""Exact top-k inner product search with a block-max inverted index (Ding and Suel, 2011).

A full-document query has hundreds of terms, and nearly all their postings belong to a few common
ones. Short posting lists are therefore scanned in full, while long lists are split into blocks that
store their maximum weight. A block is skipped unless its score upper bound could reach the top k.
"""

from collections.abc import Iterator

import numpy as np

from ledgerloom.llm import arrays
from ledgerloom.llm.sparse import SparseRows

# A posting list is long if its term occurs in more than this fraction of the vectors.
_LONG_LIST_FRACTION = 1 / 16

_MAX_SCORES_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """An inverted index over non-negative vectors, with single-precision weights.

    The blocks of all long posting lists cover the same ranges of vectors, so their maxima sum to an
    upper bound for each range. Bounds are tightest when similar vectors are adjacent.
    """

    def __init__(
        self, vectors: SparseRows, n_terms: int, block_size: int = 256
    ) -> None:
        self.block_size = block_size
        self.n_blocks = len(vectors) // block_size + 1
        lengths = vectors.column_sums(np.ones(len(vectors)), n_terms).astype(np.int32)
        is_long = lengths > _LONG_LIST_FRACTION * len(vectors)
        self.long_number = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(
            np.int32
        )

        self.starts = arrays.lengths_to_offsets(lengths * ~is_long).astype(np.int32)
        self.postings = np.empty(self.starts[-1], np.min_scalar_type(len(vectors)))
        self.weights, write_offsets = (
            np.empty(self.starts[-1], np.float32),
            self.starts[:-1].copy(),
        )
        for row_offset, chunk in vectors.portions():
            short_postings = chunk.where(~is_long[chunk.columns])
            terms, sizes = arrays.count_values(short_postings.columns)
            term_order = np.argsort(short_postings.columns, kind="stable")
            posting_indices = arrays.concat_ranges(write_offsets[terms], sizes)
            self.postings[posting_indices] = (
                row_offset + short_postings.rows()[term_order]
            )
            self.weights[posting_indices] = short_postings.values[term_order]
            write_offsets[terms] += sizes

        self.maxima = np.zeros((np.count_nonzero(is_long), self.n_blocks))
        self.blocks = []
        for block in range(self.n_blocks):
            weights = self._long_terms(
                vectors.slice(block * block_size, block_size), block_size
            ).T
            weights = weights.astype(np.float32)
            self.maxima[:, block] = weights.max(axis=1)
            block_terms = np.flatnonzero(self.maxima[:, block])
            self.blocks.append((block_terms, weights[block_terms]))

    def nearest(
        self, queries: SparseRows, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and scores of the top `k` positive-scoring vectors for each query.

        Results are sorted by descending score, with ties broken by lowest index.
        """
        batch_size = max(_MAX_SCORES_PER_BATCH // (self.n_blocks * self.block_size), 1)
        for start in range(0, len(queries), batch_size):
            scores, _ = self.scores(queries.slice(start, batch_size), k)
            for row, lower_bound in zip(scores, _kth_score_lower_bound(scores, k)):
                candidates = np.flatnonzero(
                    row > max(lower_bound - _ROUNDING_TOLERANCE, 0)
                )
                top_k = candidates[
                    np.argsort(-row[candidates].round(12), kind="stable")[:k]
                ]
                yield top_k, row[top_k]

    def scores(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the score matrix and a mask of the blocks evaluated for each query.

        Scores are exact for all top-k candidates, but may be partial in skipped blocks.
        """
        scores = np.empty((len(queries), self.n_blocks * self.block_size))
        for row, (terms, weights) in zip(scores, queries):
            starts = self.starts[terms]
            sizes = self.starts[terms + 1] - starts
            posting_indices = arrays.concat_ranges(starts, sizes)
            products = weights.repeat(sizes) * self.weights.take(posting_indices)
            row[:] = np.bincount(
                self.postings.take(posting_indices), products, len(row)
            )

        long_term_weights = self._long_terms(queries, len(queries))
        block_scores = scores.reshape(len(queries), self.n_blocks, self.block_size)
        long_term_bounds = long_term_weights @ self.maxima
        upper_bounds = block_scores.max(axis=2) + long_term_bounds
        is_top_block = np.arange(self.n_blocks) == upper_bounds.argmax(axis=1)[:, None]
        self._open(is_top_block, long_term_weights, block_scores)
        is_candidate = (
            upper_bounds
            >= _kth_score_lower_bound(scores, k)[:, None] - _ROUNDING_TOLERANCE
        ) & (long_term_bounds > 0)
        self._open(is_candidate & ~is_top_block, long_term_weights, block_scores)
        return scores, is_top_block | is_candidate

    def _open(
        self,
        block_mask: np.ndarray,
        long_term_weights: np.ndarray,
        block_scores: np.ndarray,
    ) -> None:
        for block in np.flatnonzero(block_mask.any(axis=0)):
            query_rows, (block_terms, weights) = (
                np.flatnonzero(block_mask[:, block]),
                self.blocks[block],
            )
            block_scores[query_rows, block] += (
                long_term_weights[query_rows].take(block_terms, axis=1) @ weights
            )

    def _long_terms(self, vectors: SparseRows, n_rows: int) -> np.ndarray:
        long_postings = vectors.where(self.long_number[vectors.columns] >= 0)
        dense = np.zeros((n_rows, len(self.maxima)))
        dense[long_postings.rows(), self.long_number[long_postings.columns]] = (
            long_postings.values
        )
        return dense


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th highest score, from the maxima of disjoint groups."""
    group_size = np.gcd(scores.shape[1], 8)
    group_maxima = scores.reshape(len(scores), group_size, -1).max(axis=1)
    return (
        np.partition(group_maxima, -k)[:, -k]
        if group_maxima.shape[1] >= k
        else np.zeros(len(scores))
    )
