"""Exact top-k search by sparse dot product in a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

import numpy as np

from weeklymart.llm.grams import expand_ranges

BLOCK_SIZE = 64
# Scores are rounded to this many decimal places so that ties do not depend on floating-point error.
_DIGITS = 12


class BlockMaxIndex:
    """Inverted index of sparse vectors with positive weights: vector `vector_ids[i]` has `weights[i]` for `terms[i]`.

    Every posting list is split into blocks at the same vector ID boundaries, and each block stores its maximum weight.
    Summing these over the query terms gives an upper bound on every score in a block. Assigning adjacent IDs to
    similar vectors tightens the bounds.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> None:
        order = np.lexsort([vector_ids, terms])
        self.vectors = vector_ids[order]
        self.weights = weights[order]
        terms = terms[order]
        blocks = self.vectors // BLOCK_SIZE
        # A run is one term's postings in one block.
        run_offsets = np.flatnonzero(np.diff([terms, blocks], prepend=-1).any(axis=0))
        self.run_starts = np.append(run_offsets, len(order))
        self.run_blocks = blocks[run_offsets]
        self.run_maxima = np.maximum.reduceat(self.weights, run_offsets)
        self.term_runs = np.searchsorted(terms[run_offsets], np.arange(term_count + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` vectors with a positive dot product, breaking ties by lowest ID."""
        runs, range_indices = expand_ranges(
            self.term_runs[terms], self.term_runs[terms + 1]
        )
        blocks = self.run_blocks[runs]
        query_weights = weights[range_indices]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            run_mask = block_mask[blocks]
            postings, range_indices = expand_ranges(
                self.run_starts[runs[run_mask]], self.run_starts[runs[run_mask] + 1]
            )
            scores = np.bincount(
                self.vectors[postings],
                query_weights[run_mask][range_indices] * self.weights[postings],
            )
            candidates = np.flatnonzero(scores)

            top_ids = np.append(top_ids, candidates)
            top_scores = np.append(top_scores, scores[candidates].round(_DIGITS))
            order = np.lexsort([top_ids, -top_scores])[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] >= top_scores[-1] - 10.0**-_DIGITS
                ]
        return top_ids, top_scores
