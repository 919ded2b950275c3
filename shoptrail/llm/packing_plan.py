"""Bin packing on a length histogram: exact fits first, then best-fit decreasing for the rest.

Running time and plan size depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with `pieces[length]` pieces of each length, repeated `sequences` times."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack every piece in `histogram` once without exceeding `capacity`.

    Each sequence starts with the longest remaining piece. If one, two or three other pieces fill
    the gap exactly, that pattern is repeated until its pieces run out. Otherwise the best-fitting
    piece is added and the search repeats on the smaller gap. Pieces whose sequence cannot be
    filled this way are packed last, using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    residuals = Counter()
    while longest := inventory.longest(capacity, Counter()):
        if pieces := _find_exact_fit(inventory, longest, capacity):
            num_sequences = min(
                inventory.counts[length] // n for length, n in pieces.items()
            )
            patterns.append(PackingPattern(pieces, num_sequences))
        else:
            pieces, num_sequences = Counter([longest]), inventory.counts[longest]
            residuals[longest] = num_sequences
        for length, n in pieces.items():
            inventory.take(length, n * num_sequences)
    return patterns + _best_fit_decreasing(residuals, capacity)


def _find_exact_fit(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> Counter[int] | None:
    pieces = Counter([first_length])
    gap = capacity - first_length
    while gap:
        for complement in inventory.complements(gap):
            if inventory.has(candidate := pieces + Counter(complement)):
                return candidate
        if not (best_fit := inventory.longest(gap, pieces)):
            return None
        pieces[best_fit] += 1
        gap -= best_fit
    return pieces


class _PieceInventory:
    """Counts of the remaining pieces, with indexes of the sums of one, two and three lengths.

    Each index maps a sum to the number of ordered ways to reach it. The indexes are powers of one
    polynomial, so an exhausted length can be removed from them with a few array shifts.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = +Counter(histogram)
        self._singles = np.zeros(capacity + 1, np.int64)
        self._singles[list(self.counts)] = 1
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def has(self, pieces: Counter[int]) -> bool:
        return all(self.counts[length] >= n for length, n in pieces.items())

    def longest(self, max_length: int, reserved: Counter[int]) -> int:
        """Return the largest length up to `max_length` that has an unreserved piece, or 0."""
        lengths = map(int, np.flatnonzero(self._singles[: max_length + 1])[::-1])
        return next(
            (length for length in lengths if self.counts[length] > reserved[length]), 0
        )

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to three lengths that sum to `gap`.

        Those with fewer, more evenly sized pieces come first, which conserves short pieces.
        """
        if self._singles[gap]:
            yield (gap,)
        yield from self._pairs_for(gap, 1)
        if self._triples[gap]:
            shortest = np.arange(gap // 3, 0, -1)
            for length in shortest[
                self._singles[shortest] * self._pairs[gap - shortest] > 0
            ]:
                yield from (
                    (*pair, int(length))
                    for pair in self._pairs_for(gap - length, length)
                )

    def _pairs_for(self, total: int, min_length: int) -> Iterator[tuple[int, int]]:
        if self._pairs[total]:
            shorter = np.arange(total // 2, min_length - 1, -1)
            for length in shorter[
                self._singles[shorter] * self._singles[total - shorter] > 0
            ]:
                yield int(total - length), int(length)

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if self.counts[length]:
            return

        def shift_right(coefficients: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(length, np.int64), coefficients[:-length]])

        old_singles = self._singles.copy()
        old_pairs = self._pairs.copy()
        self._singles[length] = 0
        self._pairs -= shift_right(old_singles + self._singles)
        self._triples -= shift_right(
            2 * old_pairs - shift_right(old_singles) + self._pairs
        )


def _best_fit_decreasing(
    histogram: Counter[int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first into the tightest gap, updating identical sequences in bulk."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            per_sequence = min(gap // length, remaining)
            current = (
                by_gap[gap].pop()
                if gap < capacity
                else PackingPattern(Counter(), remaining // per_sequence)
            )
            num_sequences = min(current.sequences, remaining // per_sequence)
            if num_sequences < current.sequences:
                by_gap[gap].append(
                    PackingPattern(current.pieces, current.sequences - num_sequences)
                )
            updated = PackingPattern(
                current.pieces + Counter({length: per_sequence}), num_sequences
            )
            by_gap[gap - per_sequence * length].append(updated)
            remaining -= per_sequence * num_sequences
    return [pattern for patterns in by_gap.values() for pattern in patterns]
