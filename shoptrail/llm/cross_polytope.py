"""Multiprobe cross-polytope LSH for angular distance.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015). Each hash rotates a unit vector and returns the nearest signed axis. Three rounds
of random sign flips and a fast Hadamard transform approximate a random rotation.
"""

from __future__ import annotations

import numpy as np

_ROUNDS = 3
_MAX_SCORES_PER_BATCH = 1 << 21


class CrossPolytopeHash:
    """Independent hash tables with at least `buckets` buckets each.

    Each table concatenates enough hashes to reach that count. The last may use a subset of the axes.
    """

    def __init__(self, dimensions: int, buckets: int, tables: int, seed: int):
        self.tables = tables
        self._padded = 1 << (dimensions - 1).bit_length()
        self._axes = [self._padded]
        self.buckets = 2 * self._padded
        while self.buckets < buckets:
            axes_needed = -(-buckets // (2 * self.buckets))
            self._axes.append(min(self._padded, 1 << (axes_needed - 1).bit_length()))
            self.buckets *= 2 * self._axes[-1]
        shape = tables, len(self._axes), _ROUNDS, self._padded, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest buckets for each vector and table, nearest first.

        The first is the bucket the vector hashes to. Bucket ids are unique across tables.
        """
        batch_size = max(1, _MAX_SCORES_PER_BATCH // (n_probes * 2 * self._padded))
        bucket_ids = np.empty((len(vectors), self.tables, n_probes), np.int64)
        for start in range(0, len(vectors), batch_size):
            unit_vectors = self._unit_columns(vectors[start : start + batch_size])
            for table in range(self.tables):
                nearest = self._nearest_buckets(unit_vectors, table, n_probes)
                bucket_ids[start : start + batch_size, table] = (
                    table * self.buckets + nearest
                )
        return bucket_ids

    def _unit_columns(self, vectors: np.ndarray) -> np.ndarray:
        # Scaling by the largest component first keeps the norm from overflowing.
        scaled = vectors / np.maximum(
            np.abs(vectors).max(axis=1, keepdims=True), 1e-300
        )
        result = np.zeros((self._padded, len(vectors)), np.float32)
        result[: vectors.shape[1]] = scaled.T / np.maximum(
            np.linalg.norm(scaled, axis=1), 1e-300
        )
        return result

    def _nearest_buckets(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        """Find the top buckets by beam search, which is exact as scores sum signed coordinates."""
        n_rows = unit_vectors.shape[1]
        buckets = np.zeros((n_rows, 1), np.int64)
        scores = np.zeros((n_rows, 1), np.float32)
        for n_axes, round_signs in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            vertex_scores = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
            total_scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                n_rows, -1
            )
            top_indices = _top_k_indices(total_scores, n_probes)
            scores = np.take_along_axis(total_scores, top_indices, axis=1)
            beam_indices, vertices = np.divmod(top_indices, 2 * n_axes)
            buckets = (
                np.take_along_axis(buckets, beam_indices, axis=1) * 2 * n_axes
                + vertices
            )
        return buckets


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform per column, in log2(rows) butterfly passes."""
    n_rows, n_cols = matrix.shape
    result = matrix / matrix.dtype.type(n_rows**0.5)
    for level in range(n_rows.bit_length() - 1):
        pairs = result.reshape(-1, 2, n_cols << level)
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return result.reshape(n_rows, n_cols)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return scores.argmax(axis=1)[:, None]
    top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    order = np.argsort(
        -np.take_along_axis(scores, top_indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(top_indices, order, axis=1)
