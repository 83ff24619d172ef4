"""All-pairs Jaccard comparison of a small batch of sets, returning connected components rather than pairs."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from effortbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)

# Block sizes (sets, elements) for computing the intersection matrix.
_ROWS, _COLUMNS = 512, 1024


def _find_shared_elements(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index of elements that occur in multiple sets, as flattened posting lists, offsets and weights.

    Elements with identical posting lists, such as those of a duplicated passage, share one entry weighted by their count.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = run_starts(elements[order])
    counts = np.diff(starts, append=len(order))
    posting_hashes = np.add.reduceat(mix64(set_ids), starts)
    shared = np.flatnonzero(counts > 1)
    _, unique_idx, weights = np.unique(
        posting_hashes[shared], return_index=True, return_counts=True
    )
    starts = starts[shared[unique_idx]]
    counts = counts[shared[unique_idx]]
    return set_ids[concat_ranges(starts, counts)], lengths_to_offsets(counts), weights


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are linked if their Jaccard similarity is at least `threshold`. All `sets` must be non-empty.
    """
    sizes = np.array([len(members) for members in sets])
    labels = np.arange(len(sets))
    set_ids, offsets, weights = _find_shared_elements(sets, sizes)
    column_idx = offsets_to_row_indices(offsets)
    for row_start in range(0, len(sets), _ROWS):
        rows = slice(row_start, row_start + _ROWS)
        candidates = slice(row_start + _ROWS)
        intersections = np.zeros((len(sizes[rows]), len(sizes[candidates])))
        for col_start, col_end in pairwise(
            [*range(0, len(weights), _COLUMNS), len(weights)]
        ):
            incidence = np.zeros((len(sets), col_end - col_start))
            entries = slice(offsets[col_start], offsets[col_end])
            incidence[set_ids[entries], column_idx[entries] - col_start] = 1
            intersections += (incidence[rows] * weights[col_start:col_end]) @ incidence[
                candidates
            ].T
        unions = sizes[rows, None] + sizes[candidates] - intersections
        for is_similar in (
            intersections * threshold.denominator >= unions * threshold.numerator
        ):
            merge_mask = np.zeros(len(sets), bool)
            merge_mask[labels[candidates][is_similar]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return labels
