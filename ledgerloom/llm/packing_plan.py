"""Plan the bin packing of chunks into sequences, using only a histogram of chunk lengths.

Each sequence starts with the longest remaining chunk. A subset-sum index over one, two and three
available lengths shows in constant time whether the remaining space can be filled exactly, and
each combination found is repeated as often as the counts allow. Chunks with no exact fit go into
residual bins, which are then filled with shorter chunks by best fit. Each step processes identical
sequences together, so time and memory depend only on the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with `pieces[length]` chunks of each length, repeated `sequences` times."""

    pieces: Counter[int]
    sequences: int


class PackingStrategy(NamedTuple):
    """Heuristics for choosing among exact fits. No single strategy is best for every length distribution.

    `even` prefers chunks of similar length over one long chunk plus short ones. `thrifty` saves short chunks
    for last: two-chunk sequences are built first, and a gap under half the capacity takes only one chunk.
    """

    even: bool
    thrifty: bool


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together contain exactly `counts[length]` chunks of each length from 1 to `capacity`.

    Planning takes a fraction of a second, so every strategy is tried and the plan with the fewest sequences is returned.
    """
    plans = (
        _build_plan(counts, capacity, PackingStrategy(*flags))
        for flags in product((True, False), repeat=2)
    )
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )


def _build_plan(
    counts: Mapping[int, int], capacity: int, strategy: PackingStrategy
) -> list[PackingPattern]:
    inventory = ChunkInventory(counts, capacity, strategy.even)
    full_patterns = []
    residual_bins = ResidualBins(capacity)

    def pack_exact_fits(length: int, max_chunks: int) -> None:
        while chunks := inventory.completion(length, max_chunks):
            full_patterns.append(
                PackingPattern(
                    chunks,
                    min(
                        inventory.left(chunk_length) // n
                        for chunk_length, n in chunks.items()
                    ),
                )
            )
            for chunk_length, n in chunks.items():
                inventory.take(chunk_length, n * full_patterns[-1].sequences)

    lengths = sorted(counts, reverse=True)
    pair_only_lengths = [
        length for length in lengths if strategy.thrifty and 2 * length > capacity
    ]
    for length in pair_only_lengths:
        pack_exact_fits(length, max_chunks=1)
    for index, length in enumerate(lengths):
        inventory.take(length, residual_bins.fit(length, inventory.left(length)))
        if index >= len(pair_only_lengths):
            pack_exact_fits(length, max_chunks=3)
        residual_bins.open(-(-inventory.left(length) // (capacity // length)))
        inventory.take(length, residual_bins.fit(length, inventory.left(length)))
    return full_patterns + residual_bins.patterns


class ChunkInventory:
    """Tracks unassigned chunks. The subset-sum index `ways[n][s]` counts the ordered n-tuples of available lengths that sum to s."""

    def __init__(self, counts: Mapping[int, int], capacity: int, even: bool = True):
        self.capacity, self.even = capacity, even
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        is_available = np.sign(self.counts)
        self.ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self.ways.append(np.convolve(self.ways[-1], is_available)[: capacity + 1])

    def left(self, length: int) -> int:
        """Return the number of remaining chunks of this length."""
        return int(self.counts[length])

    def completion(self, length: int, max_chunks: int = 3) -> Counter[int] | None:
        """Return a chunk of `length` plus the fewest others (up to `max_chunks`) that fill a sequence exactly, or None.

        If four chunks of this length would not fill the sequence, it starts with several of them instead of one.
        """
        initial_chunks = Counter({length: max(1, -(-self.capacity // length) - 3)})
        if initial_chunks[length] > self.counts[length]:
            return None
        gap = self.capacity - length * initial_chunks[length]
        return next(
            filter(
                None,
                (
                    self._fill(initial_chunks, gap, num_chunks)
                    for num_chunks in range(max_chunks + 1)
                ),
            ),
            None,
        )

    def take(self, length: int, count: int) -> None:
        """Remove `count` chunks of `length`. If none remain, remove the combinations that use this length from the index."""
        self.counts[length] -= count
        if self.counts[length] or not count:
            return
        for num_chunks, binomial_coefficients in (
            (1, [1]),
            (2, [2, 1]),
            (3, [3, 3, 1]),
        ):
            for multiplicity, coefficient in enumerate(binomial_coefficients, start=1):
                affected = self.ways[num_chunks][multiplicity * length :]
                affected -= (
                    coefficient * self.ways[num_chunks - multiplicity][: len(affected)]
                )

    def _fill(
        self, selected: Counter[int], gap: int, num_chunks: int
    ) -> Counter[int] | None:
        """Return `selected` plus `num_chunks` available chunks whose lengths sum to `gap`, or None if that is impossible."""
        if not self.ways[num_chunks][gap]:
            return None
        if not num_chunks:
            return selected
        candidate_lengths = np.arange(1, gap // num_chunks + 1)[
            :: -1 if self.even else 1
        ]
        for length in candidate_lengths[
            (self.counts[candidate_lengths] > 0)
            & (self.ways[num_chunks - 1][gap - candidate_lengths] > 0)
        ].tolist():
            if self.counts[length] > selected[length]:
                if solution := self._fill(
                    selected + Counter([length]), gap - length, num_chunks - 1
                ):
                    return solution
        return None


class ResidualBins:
    """Sequences for which no exact fit was found, sorted by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.patterns: list[PackingPattern] = []

    def open(self, num_sequences: int) -> None:
        """Add empty sequences."""
        self._add(Counter(), num_sequences)

    def fit(self, length: int, count: int) -> int:
        """Place up to `count` chunks of `length` by best fit, and return the number placed."""
        remaining = count
        while remaining and (
            index := bisect_left(self.patterns, length, key=self._room)
        ) < len(self.patterns):
            best_fit = self.patterns.pop(index)
            per_sequence = min(self._room(best_fit) // length, remaining)
            num_filled = min(best_fit.sequences, remaining // per_sequence)
            self._add(best_fit.pieces + Counter({length: per_sequence}), num_filled)
            self._add(best_fit.pieces, best_fit.sequences - num_filled)
            remaining -= per_sequence * num_filled
        return count - remaining

    def _add(self, chunks: Counter[int], num_sequences: int) -> None:
        if num_sequences:
            insort(self.patterns, PackingPattern(chunks, num_sequences), key=self._room)

    def _room(self, pattern: PackingPattern) -> int:
        return self.capacity - sum(length * n for length, n in pattern.pieces.items())
