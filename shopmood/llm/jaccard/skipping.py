"""Set similarity join within a single tile, using index-level and answer-level skipping.

Each posting list is divided into blocks of equal-sized sets, sorted by the shingle's position in the set. A block scan
stops at the first entry whose position is too high to reach the required overlap.

Only pivots probe the index. If a set is very similar to a pivot, all its matches are also near that pivot, because
Jaccard distance obeys the triangle inequality. Its overlaps are derived from the pivot's by adjusting for the few
shingles that differ.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from shopmood.llm.ragged import Ragged, concat_ranges


def compute_min_overlap(
    size: int, other_sizes: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return the minimum number of shingles that sets of these sizes must share to reach ``similarity``."""
    return -(
        -similarity.numerator
        * (size + other_sizes)
        // (similarity.numerator + similarity.denominator)
    )


def find_similar_sets(
    sets: Ragged, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of all other sets whose similarity to it is at least ``threshold``.

    Each set must be sorted and non-empty.
    """
    index, sizes = SkippingIndex(sets), sets.lengths
    reuse_threshold = max(threshold, 1 - threshold / 2)
    search_threshold = threshold + reuse_threshold - 1
    processed = np.zeros(len(sets), bool)
    for pivot in range(len(sets)):
        if processed[pivot]:
            continue
        candidates, pivot_overlaps = index.search(pivot, search_threshold)
        pivot_group = candidates[
            (
                pivot_overlaps
                >= compute_min_overlap(sizes[pivot], sizes[candidates], reuse_threshold)
            )
            & ~processed[candidates]
        ]
        processed[pivot_group] = True
        for set_idx in pivot_group:
            overlaps = (
                pivot_overlaps
                if set_idx == pivot
                else pivot_overlaps + index.overlap_change(pivot, set_idx)[candidates]
            )
            yield set_idx, candidates[
                (
                    overlaps
                    >= compute_min_overlap(sizes[set_idx], sizes[candidates], threshold)
                )
                & (candidates != set_idx)
            ]


class SkippingIndex:
    """Inverted index whose postings are sorted by shingle, set size and position."""

    def __init__(self, sets: Ragged):
        _, shingle_ids, list_lengths = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._sets = Ragged(shingle_ids, sets.offsets)
        self._sizes = sets.lengths
        # Pack two integers into one composite sort key: high * stride + low, where low < stride.
        self._stride = int(self._sizes.max()) + 1
        set_indices = sets.owners()
        positions = sets.positions()
        block_keys = shingle_ids * self._stride + self._sizes[set_indices]
        order = np.lexsort((positions, block_keys))
        is_block_start = np.diff(block_keys[order], prepend=-1) > 0
        self._lists = Ragged.from_lengths(set_indices[order], list_lengths)
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = block_keys[order[self._block_starts]]
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._stride + positions[
            order
        ]

    def search(
        self, set_idx: int, similarity: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets that reach ``similarity`` with the given set, including itself, and their exact overlaps."""
        candidates = self.candidates(set_idx, similarity)
        in_query = np.zeros(len(self._lists), bool)
        in_query[self._sets[set_idx]] = True
        candidate_sets = self._sets.take(candidates)
        overlaps = np.add.reduceat(
            in_query[candidate_sets.values], candidate_sets.offsets[:-1], dtype=np.int64
        )
        is_match = overlaps >= compute_min_overlap(
            self._sizes[set_idx], self._sizes[candidates], similarity
        )
        return candidates[is_match], overlaps[is_match]

    def candidates(self, set_idx: int, similarity: Fraction) -> np.ndarray:
        """Return the sets that pass the size, prefix and positional filters for the given set."""
        size = int(self._sizes[set_idx])
        min_size = math.ceil(size * similarity)
        max_size = min(math.floor(size / similarity), self._stride - 1)
        prefix_keys = self._sets[set_idx][: size - min_size + 1] * self._stride
        first_blocks = np.searchsorted(self._block_keys, prefix_keys + min_size)
        counts = (
            np.searchsorted(self._block_keys, prefix_keys + max_size, "right")
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, counts)
        query_positions = np.repeat(np.arange(len(prefix_keys)), counts)
        other_sizes = self._block_keys[blocks] % self._stride
        min_overlap = compute_min_overlap(size, other_sizes, similarity)
        in_prefix = query_positions <= size - min_overlap
        blocks = blocks[in_prefix]
        max_positions = (other_sizes - min_overlap)[in_prefix]
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + max_positions, "right"
        )
        return np.unique(self._lists.values[concat_ranges(starts, ends - starts)])

    def overlap_change(self, pivot: int, set_idx: int) -> np.ndarray:
        """Return every set's overlap with ``set_idx`` minus its overlap with ``pivot``.

        Only the posting lists of shingles in the two sets' symmetric difference are read.
        """

        def count_difference_overlaps(left: int, right: int) -> np.ndarray:
            left_only = np.setdiff1d(
                self._sets[left], self._sets[right], assume_unique=True
            )
            return np.bincount(
                self._lists.take(left_only).values, minlength=len(self._sets)
            )

        return count_difference_overlaps(set_idx, pivot) - count_difference_overlaps(
            pivot, set_idx
        )
