"""Word shingle sets and prefix filtering for Jaccard similarity joins.

Two sets with Jaccard similarity ``t`` share a token within the first ``1 - t`` fraction of each,
under any global token ordering. Each ordering defines one filter, and a candidate pair must pass
all of them. The choice of orderings affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.llm.arrays import RaggedArray, mix64
from tablecraft.llm.words import (
    Words,
    sliding_window_hashes,
    split_on_whitespace,
    slice_by_bytes,
)

# Token bit layout, high to low: 3 reserved for ordering, 6 for inverted length, then the hash.
ORDER_SHIFT, SHORTNESS_SHIFT = 61, 55

# Number of low-order token bits used to index the frequent-token table.
SLOT_BITS = 24

# A prefix grows by one for every this many tokens in the set, as does the required overlap.
TOKENS_PER_EXTRA = 32

# Approximate total bitset size, in 64-bit words, of each batch of pairs to verify.
VERIFY_BATCH_SIZE = 2**18


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 61-bit tokens, with long shingles first.

    A text with fewer than ``shingle_size`` words produces a single shingle of all its words.
    """
    return RaggedArray.stacked(
        [
            _hash_shingles(split_on_whitespace(texts[span]), shingle_size)
            for span in slice_by_bytes(texts)
        ]
    )


def token_slots(tokens: np.ndarray) -> np.ndarray:
    """Return each token's slot in the frequent-token table."""
    return (tokens & 2**SLOT_BITS - 1).view(np.int64)


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filters for similarity threshold ``percent``, given frequent-token slots and counts.

    Every ordering puts frequent tokens last, by increasing frequency. For the remaining tokens,
    ordering 0 puts long shingles first, since unrelated texts rarely share them. All other
    orderings are pseudorandom.
    """

    percent: int
    n_orders: int
    slots: np.ndarray
    counts: np.ndarray

    def prefixes(self, sets: RaggedArray, order: int) -> RaggedArray:
        """Return the prefix tokens of each set under the given ordering."""
        ranks = mix64(sets.values, order) >> 64 - ORDER_SHIFT if order else sets.values
        frequency_tiers = self._commonness.take(token_slots(sets.values)).astype(
            np.uint64
        )
        sorted_sets = sets._replace(
            values=ranks | frequency_tiers << ORDER_SHIFT
        ).sorted()
        sizes = sets.sizes()
        max_mismatches = sizes * (100 - self.percent) // 100
        return sorted_sets.heads(max_mismatches + 1 + sizes // TOKENS_PER_EXTRA)

    def candidates(self, sets: RaggedArray) -> np.ndarray:
        """Return a boolean matrix of the pairs that pass the size filter and all prefix filters."""
        sizes = sets.sizes()
        size_mask = 100 * sizes[:, None] >= self.percent * sizes
        prefix_mask = overlap_matrix(
            self.prefixes(sets, order) for order in range(self.n_orders)
        )
        return size_mask & size_mask.T & prefix_mask

    def verify(
        self, sets: RaggedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
        overlap = intersection_sizes(sets, left, right)
        sizes = sets.sizes()
        return 100 * overlap >= self.percent * (sizes[left] + sizes[right] - overlap)

    @cached_property
    def _commonness(self) -> np.ndarray:
        table = np.zeros(2**SLOT_BITS, np.uint8)
        table[self.slots] = np.clip(np.log2(self.counts) // 3 + 1, 1, 7)
        return table


def min_prefix_overlap(size_col: str, percent: int) -> Column:
    """Return the minimum number of prefix tokens a set must share with any similar set."""
    min_match_size = F.ceil(F.col(size_col) * percent / 100)
    return 1 + F.floor(min_match_size / TOKENS_PER_EXTRA)


def overlap_matrix(views: Iterable[RaggedArray]) -> np.ndarray:
    """Return a boolean matrix of row pairs sharing a value in every view, using bitmap indexes."""
    overlaps_by_view = []
    for view in views:
        n_rows = len(view.sizes())
        non_empty = view.sizes() > 0
        values, inverse = np.unique(view.values, return_inverse=True)
        bitmap_index = _build_bitsets(len(values), n_rows, inverse, view.owners())
        overlaps = np.zeros((n_rows, bitmap_index.shape[1]), np.uint64)
        overlaps[non_empty] = np.bitwise_or.reduceat(
            bitmap_index[inverse], view.bounds[:-1][non_empty]
        )
        overlaps_by_view.append(overlaps)
    packed = np.bitwise_and.reduce(overlaps_by_view).view(np.uint8)
    return np.unpackbits(packed, axis=1, count=len(packed), bitorder="little").view(
        bool
    )


def intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size for each pair of sets."""
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    columns = (np.cumsum(is_shared) - 1)[inverse]
    shared_mask = is_shared[inverse]
    bitsets = _build_bitsets(
        len(sets.sizes()),
        is_shared.sum(),
        sets.owners()[shared_mask],
        columns[shared_mask],
    )
    sizes = np.zeros(len(left), np.int64)
    batch_size = VERIFY_BATCH_SIZE // bitsets.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return sizes


def _build_bitsets(
    n_rows: int, n_columns: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    bitsets = np.zeros((n_rows, n_columns // 64 + 1), np.uint64)
    word_indices, bit_offsets = np.divmod(columns, 64)
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + word_indices,
        1 << bit_offsets.view(np.uint64),
    )
    return bitsets


def _hash_shingles(words: Words, shingle_size: int) -> RaggedArray:
    """Hash each text's shingles, padding short texts to ``shingle_size`` with empty words."""
    n_words = np.diff(words.bounds)
    pad_indices = np.repeat(words.bounds[1:], np.maximum(shingle_size - n_words, 0))
    hashes = np.insert(words.hashes, pad_indices, 0)
    lengths = np.insert(words.lengths, pad_indices, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    inverted_lengths = np.maximum(
        63 - (offsets[shingle_size:] - offsets[:-shingle_size]) // 2, 0
    ).view(np.uint64)
    tokens = (
        inverted_lengths << SHORTNESS_SHIFT
        | mix64(sliding_window_hashes(hashes, shingle_size)) >> 64 - SHORTNESS_SHIFT
    )
    padded = RaggedArray.of_sizes(tokens, np.maximum(n_words, shingle_size))
    return padded.heads((padded.sizes() - shingle_size + 1) * (n_words > 0)).distinct()
