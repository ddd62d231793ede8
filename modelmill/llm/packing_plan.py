"""Sequence packing planner. Plans are built from a length histogram, so their size does not grow with the corpus."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """An ordered tuple of chunk lengths and the number of sequences packed with that layout."""

    lengths: tuple[int, ...]
    sequences: int


class _ChunkInventory:
    """Tracks unpacked chunks, indexed by the sums of one, two and three available lengths.

    Each index maps a sum directly to its number of ordered combinations, and is updated when a length is exhausted.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._singles = (self.counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def longest(self, max_length: int, reserved: Counter) -> int | None:
        """Return the longest available chunk length up to ``max_length``, excluding ``reserved`` chunks."""
        lengths = np.flatnonzero(self.counts[: max_length + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved[length]
            ),
            None,
        )

    def complement(self, free_space: int, reserved: Counter) -> Counter | None:
        """Find up to three available chunks that fill ``free_space`` exactly, or return None."""
        combinations = map(Counter, self._combinations(free_space))
        return next(
            (
                candidate
                for candidate in combinations
                if self.times(reserved + candidate)
            ),
            None,
        )

    def times(self, chunks: Counter) -> int:
        """Return how many times the inventory can supply this combination of chunks."""
        return int(
            min(self.counts[length] // required for length, required in chunks.items())
        )

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` chunks of the given length."""
        self.counts[length] -= count
        if not self.counts[length]:
            self._singles[length] = 0
            impulse = np.arange(len(self.counts)) == 0
            self._pairs -= 2 * _shift_right(self._singles, length) + _shift_right(
                impulse, 2 * length
            )
            self._triples -= 3 * _shift_right(self._pairs, length) + 3 * _shift_right(
                self._singles, 2 * length
            )
            self._triples -= _shift_right(impulse, 3 * length)

    def _combinations(self, total: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to three lengths that sum to ``total``.

        Fewer and more evenly sized chunks come first, which saves short chunks for small gaps.
        """
        if not total:
            yield ()
        if self._singles[total]:
            yield (total,)
        if self._pairs[total]:
            yield from (
                (total - shortest, shortest)
                for shortest in self._parts(total, self._singles, total // 2)
            )
        if self._triples[total]:
            for shortest in self._parts(total, self._pairs, total // 3):
                remainder = total - shortest
                middle_lengths = self._parts(remainder, self._singles, remainder // 2)
                yield from (
                    (remainder - middle, middle, shortest)
                    for middle in middle_lengths
                    if middle >= shortest
                )

    def _parts(self, total: int, index: np.ndarray, max_length: int) -> list[int]:
        """Return available lengths up to ``max_length``, longest first, where ``total - length`` is in ``index``."""
        lengths = np.flatnonzero(self._singles[: max_length + 1])[::-1]
        return lengths[index[total - lengths] > 0].tolist()


def _shift_right(index: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.zeros(offset, np.int64), index])[: len(index)]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack all chunks in a histogram (length: count), preferring exact fits and falling back to best-fit decreasing.

    Each sequence starts with the longest chunk and greedily adds the longest one that fits, until at most three more
    can fill it exactly. An exact-fit pattern is repeated as often as the counts allow. If none is found, all chunks
    of the starting length are deferred to the best-fit pass.
    """
    inventory = _ChunkInventory(histogram, capacity)
    patterns = []
    deferred = {}
    while (first_length := inventory.longest(capacity, Counter())) is not None:
        reserved = Counter([first_length])
        free_space = capacity - first_length
        while (complement := inventory.complement(free_space, reserved)) is None and (
            length := inventory.longest(free_space, reserved)
        ):
            reserved[length] += 1
            free_space -= length
        if complement is None:
            deferred[first_length] = int(inventory.counts[first_length])
            inventory.take(first_length, deferred[first_length])
            continue
        chunks = reserved + complement
        num_sequences = inventory.times(chunks)
        patterns.append(
            PackingPattern(
                tuple(sorted(chunks.elements(), reverse=True)), num_sequences
            )
        )
        for length, per_sequence in chunks.items():
            inventory.take(length, per_sequence * num_sequences)
    return patterns + best_fit_decreasing(deferred, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing sequences that share a pattern in a single step."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            free_space, (lengths, available) = (
                bins.pop(idx) if idx < len(bins) else (capacity, ((), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, used),
                ),
            )
            if lengths and used < available:
                insort(bins, (free_space, PackingPattern(lengths, available - used)))
            remaining -= per_sequence * used
    return [pattern for _, pattern in bins]
