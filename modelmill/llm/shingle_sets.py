"""Build word shingle sets, bound the distance between similar sets, and find similar pairs within a tile."""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.llm.batches import (
    hash_strings,
    mix_hashes,
    sorted_unique,
    split_words,
    rolling_hashes,
)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Texts under ``width`` words form one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    shingles = rolling_hashes(hashes, width)
    return [
        (
            sorted_unique(shingles[start : end - width + 1])
            if end - start >= width
            else _hash_as_single_shingle(hashes[start:end])
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def _hash_as_single_shingle(hashes: np.ndarray) -> np.ndarray:
    return rolling_hashes(hashes, max(1, len(hashes)))


@dataclass(frozen=True)
class SizeBands:
    """Geometric bands of set sizes for a Jaccard threshold. A pair belongs to the band of its smaller set."""

    threshold: Fraction

    @cached_property
    def edges(self) -> list[int]:
        """The minimum set size of each band."""
        edges = [1]
        while edges[-1] < 1 << 32:
            edges.append(math.ceil(edges[-1] * max(Fraction(8, 5), 1 / self.threshold)))
        return edges

    def tolerance(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any similar set in the band."""
        num, denom = self.threshold.as_integer_ratio()
        max_band_size = self.edges[band + 1] - 1
        max_match_size = size * denom // num if size <= max_band_size else max_band_size
        return (size + max_match_size) * (denom - num) // (denom + num)

    def bands_of(self, size: int) -> range:
        """Return the bands in which a set of this size can have matches, ending with its own band."""
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        return range(
            bisect_right(self.edges, min_match_size) - 1, bisect_right(self.edges, size)
        )

    def parts(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Partition a set into more parts than the band's tolerance and hash each, so similar sets share a hash.

        Using 25% extra parts allows callers to skip high-frequency hashes.
        """
        num_parts = self.tolerance(self.edges[band + 1] - 1, band) * 5 // 4 + 1
        part_hashes = mix_hashes(
            np.arange(num_parts, dtype=np.uint64) + np.uint64((band + 1) << 40)
        )
        np.add.at(part_hashes, (shingles >> 32) * np.uint64(num_parts) >> 32, shingles)
        return part_hashes.view(np.int64)

    def bitmap(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Build an XOR signature with about four bits per unit of band tolerance. Each element flips one bit."""
        signature = np.zeros(
            self.tolerance(self.edges[band + 1] - 1, band) // 16 + 1, np.uint64
        )
        np.bitwise_xor.at(
            signature,
            (shingles >> 6) % np.uint64(len(signature)),
            np.uint64(1) << (shingles & np.uint64(63)),
        )
        return signature

    def possible_partners(
        self,
        sizes: np.ndarray,
        bitmaps: np.ndarray,
        band: int,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left index with the greater right indices that pass the band, size and bitmap filters."""
        num, denom = self.threshold.as_integer_ratio()
        for left_idx in left[left < right.max(initial=0)].tolist():
            candidates = right[right > left_idx]
            size_sums = sizes[left_idx] + sizes[candidates]
            min_sizes = np.minimum(sizes[left_idx], sizes[candidates])
            # The Hamming distance between bitmaps is a lower bound on the size of the symmetric difference.
            max_overlap = (
                size_sums
                - np.bitwise_count(bitmaps[candidates] ^ bitmaps[left_idx]).sum(
                    axis=1, dtype=np.int64
                )
            ) // 2
            passes_filters = (
                np.minimum(max_overlap, min_sizes) * (num + denom) >= size_sums * num
            ) & (min_sizes < self.edges[band + 1])
            if passes_filters.any():
                yield left_idx, candidates[passes_filters]

    def similar_pairs(
        self, sets: list[np.ndarray], band: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs (left < right) in the band that meet the Jaccard threshold."""
        num, denom = self.threshold.as_integer_ratio()
        sizes = np.array(list(map(len, sets)))
        bitmaps = np.stack([self.bitmap(shingles, band) for shingles in sets])
        encoded_sets = _DeltaEncodedSets(sets)
        pairs = [np.empty((2, 0), np.int64)]
        for left_idx, candidates in self.possible_partners(
            sizes, bitmaps, band, left, right
        ):
            is_similar = encoded_sets.distances(left_idx, candidates) * (
                denom + num
            ) <= (sizes[left_idx] + sizes[candidates]) * (denom - num)
            pairs.append(
                np.stack([np.full(is_similar.sum(), left_idx), candidates[is_similar]])
            )
        return tuple(np.concatenate(pairs, axis=1))


class _DeltaEncodedSets:
    """Sets stored as sorted deltas against the elements that occur in a majority of them.

    The encoding preserves pairwise symmetric differences, and the deltas are small for near-duplicates.
    """

    def __init__(self, sets: list[np.ndarray]):
        elements, counts = np.unique(np.concatenate(sets), return_counts=True)
        majority = elements[2 * counts > len(sets)]
        self._arrays = [
            np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets
        ]
        self._sizes = np.array([len(delta) for delta in self._arrays])

    def distances(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the size of the symmetric difference between the query set and each candidate."""
        query_delta = self._arrays[query_idx]
        sizes = self._sizes[candidates]
        if not len(query_delta):
            return sizes
        candidate_deltas = np.concatenate(
            [self._arrays[idx] for idx in candidates.tolist()]
        )
        common = np.flatnonzero(
            query_delta.take(
                np.searchsorted(query_delta, candidate_deltas), mode="clip"
            )
            == candidate_deltas
        )
        return (
            len(query_delta)
            + sizes
            - 2 * np.diff(np.searchsorted(common, np.cumsum(sizes)), prepend=0)
        )
