"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

A plan is a list of patterns, each shared by many sequences. Its size depends on the capacity, not on the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout of ordered (length, piece count) ``runs``, and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.runs)


class _PieceInventory:
    """Track unassigned pieces and index the sums reachable with one, two or three of their lengths.

    ``_ways[n][total]`` counts the ordered tuples of ``n`` available lengths that sum to ``total``.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = +Counter(counts)
        available = np.zeros(capacity + 1, np.int64)
        available[list(self.counts)] = 1
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self._ways.append(np.convolve(self._ways[-1], available)[: capacity + 1])

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if self.counts[length]:
            return
        del self.counts[length]
        # Use the binomial theorem to subtract the tuples that contain the exhausted length one, two or three times.
        for num_parts, coefficients in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                affected_ways = self._ways[num_parts][multiplicity * length :]
                affected_ways -= (
                    coefficient
                    * self._ways[num_parts - multiplicity][: len(affected_ways)]
                )

    def sums_to(self, total: int, num_parts: int) -> Iterator[tuple[int, ...]]:
        """Yield available lengths that sum to ``total``, most balanced first to save short pieces for small gaps."""
        if not self._ways[num_parts][total]:
            return
        if num_parts == 0:
            yield ()
            return
        shortest = np.arange(total // num_parts, 0, -1)
        for length in shortest[
            self._ways[1][shortest] * self._ways[num_parts - 1][total - shortest] > 0
        ].tolist():
            for rest in self.sums_to(total - length, num_parts - 1):
                if rest and rest[-1] < length:
                    break
                yield (*rest, length)

    def exact_pattern(
        self, length: int, gap: int, max_parts: int
    ) -> PackingPattern | None:
        """Return a pattern with one piece of ``length`` and the fewest pieces that exactly fill ``gap``, or None.

        The pattern covers as many sequences as the inventory allows.
        """
        for num_parts in range(max_parts + 1):
            for complement in self.sums_to(gap, num_parts):
                required = Counter((length, *complement))
                if num_sequences := min(
                    self.counts[size] // count for size, count in required.items()
                ):
                    return PackingPattern(tuple(required.items()), num_sequences)
        return None


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack with best-fit decreasing, assigning equal-length pieces to identical sequences in bulk."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, pattern = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, PackingPattern((), remaining))
            )
            count = min(free_space // length, remaining)
            num_sequences = min(pattern.sequences, remaining // count)
            insort(
                bins,
                (
                    free_space - count * length,
                    PackingPattern((*pattern.runs, (length, count)), num_sequences),
                ),
            )
            if pattern.runs and num_sequences < pattern.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.runs, pattern.sequences - num_sequences),
                    ),
                )
            remaining -= count * num_sequences
    return [pattern for _, pattern in bins]


def _exact_then_best_fit(
    counts: Mapping[int, int], capacity: int, max_parts: int
) -> list[PackingPattern]:
    inventory = _PieceInventory(counts, capacity)
    exact_patterns = []
    residual = {}
    for length in sorted(inventory.counts, reverse=True):
        while length in inventory.counts:
            if pattern := inventory.exact_pattern(length, capacity - length, max_parts):
                exact_patterns.append(pattern)
                for size, count in pattern.runs:
                    inventory.take(size, count * pattern.sequences)
            else:
                residual[length] = inventory.counts[length]
                inventory.take(length, residual[length])
    return exact_patterns + _best_fit_decreasing(residual, capacity)


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that hold exactly the given number of pieces of each length.

    Pieces are processed longest first, filling each gap exactly with up to three other available pieces. Pieces with
    no exact fit are then packed with best-fit decreasing. When short pieces are scarce, triples or pairs can exhaust
    those that best fit needs, so plans are also built without them and the one with the fewest sequences is returned.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must be from 1 to {capacity} long")
    plans = (
        _exact_then_best_fit(counts, capacity, max_parts) for max_parts in (3, 2, 1)
    )
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )
