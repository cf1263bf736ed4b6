"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

The search is vectorized across all queries in a batch, so each step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablecraft.llm.arrays import find, ranges, run_starts

# Weights are stored as fixed-point integers at this scale, so bounds and scores sum exactly.
WEIGHT_SCALE = 2**30

PRESENCE_BITS = 22


class InvertedIndex:
    """Weighted posting lists over 0-based item ids, with the maximum weight per term and block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ) -> None:
        self._end = int(items.max()) + 1
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._present = np.zeros(2**PRESENCE_BITS, bool)
        self._present[self._terms >> (64 - PRESENCE_BITS)] = True

        # Each posting list ends with the sentinel item ``_end``, where exhausted cursors stop.
        all_term_ids = np.arange(len(self._terms))
        keys = np.concatenate(
            [self._key(term_ids, items), self._key(all_term_ids, self._end)]
        )
        quantized = np.concatenate(
            [np.ceil(weights * WEIGHT_SCALE), np.zeros(len(all_term_ids))]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = quantized[order].astype(np.int64)
        self._term_ids, self._items = np.divmod(self._keys, self._end + 1)

        self._firsts = run_starts(self._term_ids)
        self._term_max = np.maximum.reduceat(self._weights, self._firsts)
        is_block_start = (
            ranges(0, np.diff(self._firsts, append=len(keys))) % block_size == 0
        )
        block_starts = np.flatnonzero(is_block_start)
        self._blocks = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last = np.maximum.reduceat(self._items, block_starts)

    def known(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the term hashes found in the index."""
        candidates = np.flatnonzero(self._present[terms >> (64 - PRESENCE_BITS)])
        term_ids, is_indexed = find(self._terms, terms[candidates])
        return candidates[is_indexed], term_ids[is_indexed]

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, item, score) whose score is positive and at least ``threshold``.

        Query ``queries[i]`` contains the term ``term_ids[i]``; duplicate terms count once.
        """
        min_score = max(int(threshold * WEIGHT_SCALE), 1)
        pairs = np.sort(queries * len(self._terms) + term_ids)
        queries, term_ids = np.divmod(pairs[run_starts(pairs)], len(self._terms))
        cursors = self._firsts[term_ids]
        while True:
            queries, cursors, pivots = self._choose_pivots(queries, cursors, min_score)
            if not len(cursors):
                return
            starts = run_starts(queries)
            cursors, scores = self._step(starts, cursors, pivots, min_score)
            hits = scores >= min_score
            matches = (
                queries[starts[hits]],
                pivots[starts[hits]],
                scores[hits] / WEIGHT_SCALE,
            )
            yield from zip(*(column.tolist() for column in matches))

    def _choose_pivots(
        self, queries: np.ndarray, cursors: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's pivot: the first item whose score upper bound reaches ``min_score``.

        Queries without a pivot are finished, and their cursors are dropped.
        """
        order = np.lexsort((self._items[cursors], queries))
        order = order[self._items[cursors[order]] < self._end]
        queries, cursors = queries[order], cursors[order]
        starts = run_starts(queries)
        sizes = np.diff(starts, append=len(queries))
        bounds = self._term_max[self._term_ids[cursors]]
        cum_bounds = np.cumsum(bounds)
        pivot_indices = np.searchsorted(
            cum_bounds, cum_bounds[starts] - bounds[starts] + min_score
        )
        has_pivot = pivot_indices < starts + sizes
        pivots = np.repeat(
            self._items[cursors[pivot_indices[has_pivot]]], sizes[has_pivot]
        )
        is_active = np.repeat(has_pivot, sizes)
        return queries[is_active], cursors[is_active], pivots

    def _step(
        self,
        starts: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        min_score: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score each pivot if its block-max bound reaches ``min_score``, else skip its blocks."""
        sizes = np.diff(starts, append=len(cursors))
        current_items = self._items[cursors]
        is_leading = current_items <= pivots
        at_pivot = self._seek(cursors, pivots)
        blocks = self._blocks[at_pivot]
        can_match = (
            np.add.reduceat(self._block_max[blocks] * is_leading, starts) >= min_score
        )

        should_score = np.repeat(can_match, sizes) & (self._items[at_pivot] == pivots)
        scores = np.add.reduceat(self._weights[at_pivot] * should_score, starts)
        skip_to = np.where(is_leading, self._block_last[blocks] + 1, current_items)
        targets = np.where(
            can_match, pivots[starts] + 1, np.minimum.reduceat(skip_to, starts)
        )
        return (
            self._seek(cursors, np.repeat(np.minimum(targets, self._end), sizes)),
            scores,
        )

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting in its list at or after its target item."""
        positions = np.searchsorted(
            self._keys, self._key(self._term_ids[cursors], targets)
        )
        return np.maximum(cursors, positions)

    def _key(self, term_ids: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return term_ids * (self._end + 1) + items
