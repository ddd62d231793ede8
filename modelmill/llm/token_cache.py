"""Cache token ids so each distinct word is tokenised once instead of on every occurrence."""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.llm.batches import unflatten_bytes, flatten_bytes, iter_slices

# The standard pre-tokenisation pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are packed contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
# Target input size per call, to amortise the full cache scan that every call performs.
CACHED_SLICE_BYTES = 2 << 20
_ENCODE_BATCH_BYTES = 32 << 10

_LETTERS = ascii_letters.encode()
_SPACES = b" \t\n\v\f\r"
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = _SPACES + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs at which ``SPLIT_PATTERN`` always splits, regardless of context.

    1 means split between the two bytes (a letter followed by a non-letter). 2 means split before the pair, whose
    first byte is the last of a whitespace run.
    """
    table = np.zeros((256, 256), np.uint8)
    table[
        np.ix_(list(_LETTERS), [byte for byte in range(128) if byte not in _LETTERS])
    ] = 1
    table[
        np.ix_(
            list(_SPACES),
            [byte for byte in range(256) if byte not in _WHITESPACE_LEAD_BYTES],
        )
    ] = 2
    return table.ravel()


class CachedEncoder:
    """A caching wrapper that speeds up an encoder based on ``SPLIT_PATTERN`` without changing its output.

    Texts are split into fragments at boundaries the pattern guarantees, and only cache misses are encoded.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._cuts = _build_safe_split_table()
        self._fragments = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        data, offsets = flatten_bytes(texts)
        split_types = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        # Ignore byte pairs that span two texts.
        split_types[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_types == 1
        is_boundary[:-2] |= split_types == 2
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        return unflatten_bytes(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        # Build the hash table on the batch and probe it with the cache to keep the table small.
        batch_indices = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(len(misses))
        texts = misses.cast(pa.large_string())
        encoded = (
            self._encode(texts[rows].to_pylist())
            for rows in iter_slices(misses, _ENCODE_BATCH_BYTES)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(pa.array(batch, pa.large_binary()) for batch in encoded)]
        )
        self._fragments = pa.concat_arrays([self._fragments, misses])
        token_ids = self._ids.take(cache_indices)
        # Evict the newest entries first, since frequent fragments tend to be cached early.
        while self._fragments.nbytes + self._ids.nbytes > CACHE_BYTES:
            num_retained = len(self._ids) * 3 // 4
            self._fragments, self._ids = (
                self._fragments[:num_retained],
                self._ids[:num_retained],
            )
        return token_ids
