"""Word shingle sets and their exact Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoptrail.llm import arrays
from shoptrail.llm.words import CASELESS, WordBatch

_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the set offsets."""
    words = WordBatch(texts, CASELESS)
    starts, widths = words.shingles(width)
    hashes = words.hashes(starts, widths)
    offsets = np.searchsorted(starts, words.offsets)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = arrays.run_offsets(
        hashes, arrays.offsets_to_row_indices(offsets)
    )[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def find_similar_pairs(
    sets: pa.Array, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with Jaccard similarity >= `threshold` among a few binary-encoded sets."""
    data, offsets = arrays.to_bytes_and_offsets(sets)
    elements = data.view(np.uint64)
    offsets = offsets // 8
    intersection = _intersection_sizes(elements, offsets)
    union = np.add.outer(np.diff(offsets), np.diff(offsets)) - intersection
    return np.nonzero(
        np.triu(threshold.denominator * intersection >= threshold.numerator * union, 1)
    )


def set_differences(sets: pa.Array, base_index: int) -> pa.Array:
    """For each binary-encoded set, list its elements that are not in the set at `base_index`."""
    data, offsets = arrays.to_bytes_and_offsets(sets)
    elements = data.view(np.int64)
    offsets = offsets // 8
    diff_indices = np.flatnonzero(
        ~np.isin(elements, elements[offsets[base_index] : offsets[base_index + 1]])
    )
    return arrays.list_array(
        elements[diff_indices], np.searchsorted(diff_indices, offsets)
    )


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes. Only off-diagonal entries are valid.

    Multiplies the incidence matrix of the shared elements by its transpose.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(elements)
    frequencies = np.diff(arrays.run_offsets(elements[order]))
    row_indices = arrays.offsets_to_row_indices(offsets)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    shared_offsets = arrays.sizes_to_offsets(frequencies[frequencies > 1])

    intersection = np.zeros((num_sets, num_sets), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // num_sets
    for start in range(0, len(shared_offsets) - 1, chunk_size):
        chunk_offsets = shared_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((num_sets, len(chunk_offsets) - 1), np.float32)
        incidence[
            row_indices[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.offsets_to_row_indices(chunk_offsets),
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
