"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap priority queue."""

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from modelmill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    cache_per_worker,
    with_computed_columns,
)
from modelmill.llm.token_cache import (
    CACHED_SLICE_BYTES,
    ID_TYPE,
    SPLIT_PATTERN,
    CachedEncoder,
)

# Log2 of the number of ranks per word in the lower-level bitmap.
_WORD_BITS = 8
_BIT_INDEX_MASK = (1 << _WORD_BITS) - 1


class RankQueue:
    """Priority queue of positions, bucketed by merge rank.

    A bitmap marks the non-empty buckets, and a summary bitmap marks its non-zero words. Finding the lowest rank takes
    two find-first-set operations, regardless of queue size.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * ((num_ranks >> _WORD_BITS) + 1)
        self._summary = 0
        self._unsorted: set[int] = set()

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. Safe to call while the queue is being drained."""
        if rank in self._buckets:
            self._buckets[rank].append(position)
            self._unsorted.add(rank)
        else:
            self._buckets[rank] = [position]
            self._words[rank >> _WORD_BITS] |= 1 << (rank & _BIT_INDEX_MASK)
            self._summary |= 1 << (rank >> _WORD_BITS)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Remove and yield (rank, position), lowest rank first and from left to right within a rank."""
        buckets = self._buckets
        words = self._words
        unsorted = self._unsorted
        while summary := self._summary:
            word_idx = (summary & -summary).bit_length() - 1
            word = words[word_idx]
            rank = (word_idx << _WORD_BITS) + (word & -word).bit_length() - 1
            bucket = buckets[rank]
            if rank in unsorted:
                unsorted.remove(rank)
                bucket.sort(reverse=True)
            position = bucket.pop()
            if not bucket:
                del buckets[rank]
                words[word_idx] = word = word & (word - 1)
                if not word:
                    self._summary = summary & (summary - 1)
            yield rank, position


class ByteBpe:
    """Byte-level BPE tokeniser in which a token's rank is both its merge priority and its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary holds every single byte")
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a rank file with one base64 token and its rank per line. Executors do not need access to the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids. Each match of the split pattern is merged independently."""
        queue = RankQueue(len(self._tokens))
        packed_ids = []
        for text in texts:
            ids = [
                token_id
                for piece in self.pattern.findall(text)
                for token_id in self._merge(piece.encode(), queue)
            ]
            packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed_ids

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        ids, offsets = flatten_bytes(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"packed ids take {ID_TYPE.itemsize} bytes each")
        ids = ids.view(ID_TYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return unflatten_bytes(data, token_offsets[offsets // ID_TYPE.itemsize])

    def _merge(self, piece: bytes, queue: RankQueue) -> list[int]:
        """Apply BPE merges to a piece in near-linear time, tracking its tokens in a linked list of byte positions."""
        get_rank = self.ranks.get
        push = queue.push
        size = len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size - 1))
        # Merge rank of the token pair starting at each position. A queue entry with a different rank is stale.
        pair_ranks = [
            get_rank(piece[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)

        for rank, start in queue.drain():
            if pair_ranks[start] != rank:
                continue
            right_start = next_pos[start]
            end = next_pos[start] = next_pos[right_start]
            pair_ranks[start] = pair_ranks[right_start] = None
            if end < size:
                prev_pos[end] = start
                pair_ranks[start] = rank = get_rank(piece[start : next_pos[end]])
                if rank is not None:
                    push(rank, start)
            if (prev_start := prev_pos[start]) >= 0:
                pair_ranks[prev_start] = rank = get_rank(piece[prev_start:end])
                if rank is not None:
                    push(rank, prev_start)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids


def encode_documents(
    df: DataFrame, bpe: ByteBpe, round_trip: bool = False, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens`` without a shuffle.

    With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass, for comparison with the text.
    There are no special tokens. Null or empty text produces no tokens, and texts and words are never truncated.
    Pairs of equal rank merge leftmost first. Duplicate rows are preserved and empty input gives an empty result. Other
    columns pass through unless an output column of the same name replaces them.
    """
    get_codec = cache_per_worker(
        df.sparkSession, lambda: (_make_batch_encoder(bpe), bpe.decode)
    )

    def encode_batch(texts: pa.Array) -> dict:
        encode, decode = get_codec()
        ids = encode(texts)
        columns = {
            "token_ids": ids,
            "n_tokens": np.diff(flatten_bytes(ids)[1]) // ID_TYPE.itemsize,
        }
        return columns | ({"decoded": decode(ids)} if round_trip else {})

    schema = "token_ids binary, n_tokens long" + ", decoded binary" * round_trip
    return with_computed_columns(df, text_col, encode_batch, schema, CACHED_SLICE_BYTES)


def decode_documents(
    df: DataFrame, bpe: ByteBpe, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a ``decoded`` column. Null decodes to empty bytes; an unknown id raises an error."""
    get_decoder = cache_per_worker(df.sparkSession, lambda: bpe.decode)
    return with_computed_columns(
        df, token_ids_col, lambda ids: {"decoded": get_decoder()(ids)}, "decoded binary"
    )


def _make_batch_encoder(bpe: ByteBpe) -> Callable[[pa.Array], pa.Array]:
    if bpe.pattern.pattern == SPLIT_PATTERN:
        return CachedEncoder(bpe.encode)
    return lambda texts: pa.array(bpe.encode(texts.to_pylist()), pa.large_binary())
