"""Partition training examples into shards, one per model replica, and aggregate over them.

A row's shard and its position within it are determined by hashing its keys. Shards are therefore balanced, each is an
unbiased sample, and the trained model does not depend on the cluster size or the input's storage layout.

Rows are shuffled, sorted and encoded once, on all cores, into *chunks*: compressed ranges of a shard's examples.
Chunks are checkpointed to shared storage, so losing an executor only requires rereading them, and are cached in two
layouts. Evaluation keeps the partitioning used for encoding, with two tasks per core. Training partitions by shard,
and a task holds a few blocks of its shard in memory, or the whole shard if it is *resident*. Large shards are split
into block-aligned *segments*, and a pass over them into *segment scans* of one Spark job each. This bounds a training
task's input size and memory use regardless of the number of rows and epochs.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from modelmill.functions.matrices import (
    Shape,
    aligned_zeros,
    split_into_views,
    to_matrix,
)
from modelmill.functions.sql import aggregate, format_column_list, with_columns
from modelmill.models.network import Network
from modelmill.operators.partials import aggregate_arrays
from modelmill.workspace import Scratch, cached, checkpoint, checkpoint_to_parquet

# Number of input values per block. Every epoch shuffles the rows within each block.
BLOCK_VALUES = 1 << 22
TASKS_PER_CORE = 2
# Maximum bytes of examples a training task reads across all its scans, unless a single block is larger.
TASK_BYTES = 256 << 20
# Shards with at most this many blocks stay in task memory between iterations.
HELD_BLOCKS = 4

_CHUNK_SCHEMA = "shard_no bigint, piece_no bigint, row_count bigint, examples binary"
_CODEC = "zstd"
# Parquet is read thousands of rows at a time, so keep the chunks of stored segments small.
_STORED_PIECE_BYTES = 16 << 10


class Block(NamedTuple):
    """Consecutive examples from a shard. ``reading`` is the zero-based index of the iteration over that shard.

    ``labelled``, once populated, holds each example's target followed by its inputs, in single precision.
    """

    inputs: np.ndarray
    targets: np.ndarray
    is_train: np.ndarray
    shard_no: int = 0
    block_no: int = 0
    reading: int = 0
    labelled: np.ndarray | None = None

    @classmethod
    def of(cls, examples: np.ndarray, *place: int) -> "Block":
        """Build a block from a structured array of examples."""
        return cls(*(examples[field].copy() for field in examples.dtype.names), *place)

    def for_steps(self) -> "Block":
        """Return the block with ``labelled`` set, so a random row takes one memory fetch. Images are left as is."""
        if self.labelled is not None or self.inputs.dtype == np.uint8:
            return self
        labelled = aligned_zeros(
            (len(self.inputs), 1 + self.inputs.shape[1]), np.dtype(np.float32)
        )
        labelled[:, 0], labelled[:, 1:] = self.targets, self.inputs
        return self._replace(inputs=labelled[:, 1:], labelled=labelled)


def to_training_examples(
    df: DataFrame, keys: Sequence[str], inputs: str, target: str, is_train: str = "true"
) -> DataFrame:
    """Project rows to training examples, given unique key columns and three non-null SQL expressions."""
    return df.selectExpr(
        f"xxhash64('shard', {format_column_list(keys)}) AS shard_hash",
        f"xxhash64('place', {format_column_list(keys)}) AS place_hash",
        f"{inputs} AS inputs",
        f"double({target}) AS target",
        f"{is_train} AS is_train",
    )


class SegmentScan(NamedTuple):
    """One Spark job in a pass: ``readings`` iterations over a segment of each shard, starting at ``first_reading``."""

    segment_no: int
    first_reading: int
    readings: int
    ends_reading: bool


@dataclass(frozen=True)
class ShardedDataset:
    """Example chunks in two layouts: ``by_shard`` (``count`` partitions) and cached ``spread`` (``lanes`` partitions).

    The cached ``segments`` are consecutive ranges of ``by_shard``, or ``by_shard`` itself if it is not split.
    ``longest`` is the row count of the largest shard. ``resident`` shards stay in task memory across iterations,
    provided they consist of a single segment.
    """

    by_shard: DataFrame
    count: int
    spread: DataFrame
    lanes: int
    network: Network
    segments: Sequence[DataFrame]
    longest: int
    resident: bool = False

    @property
    def are_long(self) -> bool:
        """Whether any shard has more than ``HELD_BLOCKS`` blocks."""
        return self.longest > HELD_BLOCKS * _block_rows(self.network)

    def legs(self, readings: int) -> list[SegmentScan]:
        """Split ``readings`` iterations into segment scans so that no task reads more than ``TASK_BYTES``."""
        num_segments, iterations_per_job = len(self.segments), 1
        if num_segments == 1:
            shard_bytes = self.longest * _example_dtype(self.network).itemsize
            iterations_per_job = (
                readings if self._are_held else max(1, TASK_BYTES // shard_bytes)
            )
        return [
            SegmentScan(
                segment_no,
                start,
                min(iterations_per_job, readings - start),
                segment_no + 1 == num_segments,
            )
            for start in range(0, readings, iterations_per_job)
            for segment_no in range(num_segments)
        ]

    def sum(
        self,
        compute: Callable[[Iterator[Block]], Sequence[np.ndarray]],
        shapes: Sequence[Shape],
        readings: int = 1,
        segment_no: int | None = None,
    ) -> list[np.ndarray]:
        """Stream each shard, or one segment of it, through ``compute`` ``readings`` times and sum the results.

        Iterations do not store extra copies. Small or resident shards stay in task memory; others are rescanned.
        """
        dtype = _example_dtype(self.network)
        block_rows = _block_rows(self.network)
        num_scans = 1 if self._are_held else readings

        def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            blocks = _iter_blocks(batches, dtype, block_rows, num_scans)
            if num_scans < readings:
                cached_blocks = list(blocks)
                blocks = (
                    block._replace(reading=iteration)
                    for iteration in range(readings)
                    for block in cached_blocks
                )
            return np.concatenate(compute(blocks), axis=None)

        size = sum(map(math.prod, shapes))
        chunks_df = self.scanned(num_scans, segment_no)
        return split_into_views(
            aggregate_arrays(chunks_df, aggregate_shard, (size,), tasks=self.count),
            shapes,
        )

    def sum_on_all_cores(
        self, compute: Callable[[Block], np.ndarray], shape: Shape
    ) -> np.ndarray:
        """Sum ``compute`` over all examples. It must not depend on shard assignment or row order."""
        dtype = _example_dtype(self.network)

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                compute(Block.of(rows)) for _, rows in _decode_chunks(batches, dtype)
            )

        return aggregate_arrays(
            self.spread, aggregate_partition, shape, tasks=self.lanes
        )

    def scanned(self, num_scans: int, segment_no: int | None = None) -> DataFrame:
        """Repeat each shard ``num_scans`` times. Spark runs a co-partitioned union as one task per partition."""
        chunks_df = self.by_shard if segment_no is None else self.segments[segment_no]
        return reduce(lambda acc, df: acc.union(df), [chunks_df] * num_scans)

    @property
    def _are_held(self) -> bool:
        return not self.are_long or (self.resident and len(self.segments) == 1)


@contextmanager
def sharded(
    examples: DataFrame, network: Network, replicas: int, resident: bool = False
) -> Iterator[ShardedDataset]:
    """Shard the output of ``to_training_examples`` in a single scan and cache it for the ``with`` block.

    With ``resident``, a task uses up to ``TASK_BYTES`` of memory so it reads its shard once for all local epochs.
    """
    spark = examples.sparkSession
    dtype = _example_dtype(network)
    block_rows = _block_rows(network)
    partitions_per_shard = math.ceil(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism / replicas
    )

    def to_structured_array(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.empty(len(batch), dtype)
        rows["inputs"] = to_matrix(batch["inputs"], rows["inputs"].shape[1])
        rows["target"], rows["is_train"] = batch["target"], batch["is_train"]
        return rows

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_no, chunk in enumerate(
            _rebatch(block_rows, map(to_structured_array, batches)),
            start=partition_id << 32,
        ):
            yield pa.record_batch(
                {
                    "shard_no": [partition_id // partitions_per_shard],
                    "piece_no": [chunk_no],
                    **_compress_chunks([chunk]),
                }
            )

    # Range-partition each shard on the high bits of place_hash.
    partition_expr = f"int(pmod(shard_hash, {replicas}) * {partitions_per_shard} + ((place_hash >> 40) + {1 << 23}) * {partitions_per_shard} DIV {1 << 24})"
    partitioned_df = with_columns(examples, lane=partition_expr).repartitionById(
        replicas * partitions_per_shard, "lane"
    )
    sorted_df = partitioned_df.sortWithinPartitions("place_hash", "shard_hash").select(
        *dtype.names
    )
    encoded_df = sorted_df.mapInArrow(encode_chunks, _CHUNK_SCHEMA)
    with Scratch(spark), cached(
        checkpoint(encoded_df)
    ) as chunks_df, ExitStack() as cache_stack:
        partition_sizes = np.zeros((replicas, partitions_per_shard), np.int64)
        chunk_sizes_df = chunks_df.selectExpr("piece_no >> 32 AS lane", "row_count")
        for partition_id, row_count in aggregate(
            chunk_sizes_df, ["lane"], "sum(row_count)"
        ).collect():
            partition_sizes.flat[partition_id] = row_count
        max_shard_rows = int(partition_sizes.sum(axis=1).max())
        num_segments = math.ceil(
            max_shard_rows
            / (block_rows * max(1, TASK_BYTES // (block_rows * dtype.itemsize)))
        )
        by_shard_df = _partition_by_shard(
            with_columns(chunks_df, first_block="0L"), replicas
        )
        segments = (
            _split_into_segments(chunks_df, network, partition_sizes, num_segments)
            if num_segments > 1
            else [by_shard_df]
        )
        segments = [cache_stack.enter_context(cached(segment)) for segment in segments]
        yield ShardedDataset(
            by_shard_df,
            replicas,
            chunks_df,
            replicas * partitions_per_shard,
            network,
            segments,
            max_shard_rows,
            resident,
        )


def _partition_by_shard(chunks_df: DataFrame, replicas: int) -> DataFrame:
    """Repartition the chunks into one sorted partition per shard."""
    # A union only preserves hash partitioning, so each shard needs a key that hashes to its own partition.
    key_expr = f"array_position(transform(sequence(1L, {64 * replicas}), key -> pmod(hash(key), {replicas})), shard_no)"
    return (
        with_columns(chunks_df, route=key_expr)
        .repartition(replicas, "route")
        .sortWithinPartitions("piece_no")
    )


def _split_into_segments(
    chunks_df: DataFrame, network: Network, partition_sizes: np.ndarray, parts: int
) -> list[DataFrame]:
    """Split every shard into ``parts`` block-aligned segments in one scan, given the row count of each partition."""
    dtype = _example_dtype(network)
    block_rows = _block_rows(network)
    partition_offsets = partition_sizes.cumsum(axis=1) - partition_sizes
    blocks_per_shard = -(-partition_sizes.sum(axis=1) // block_rows)

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, rows in _decode_chunks(batches, dtype):
            shard_no, (partition_id, chunk_index) = metadata["shard_no"], divmod(
                metadata["piece_no"], 1 << 32
            )
            start = partition_offsets.flat[partition_id] + chunk_index * block_rows
            end = start + len(rows)
            first_blocks = np.arange(parts) * blocks_per_shard[shard_no] // parts
            segment_offsets = first_blocks * block_rows
            chunk_offsets = np.append(
                np.arange(start, end, max(1, _STORED_PIECE_BYTES // dtype.itemsize)),
                end,
            )
            boundaries = np.union1d(chunk_offsets, segment_offsets.clip(start, end))
            segment_nos = (
                np.searchsorted(segment_offsets, boundaries[:-1], side="right") - 1
            )
            yield pa.record_batch(
                {
                    "shard_no": np.full(len(segment_nos), shard_no),
                    "piece_no": boundaries[:-1],
                    **_compress_chunks(np.split(rows, boundaries[1:-1] - start)),
                    "first_block": first_blocks[segment_nos],
                    "segment_no": segment_nos,
                }
            )

    schema = f"{_CHUNK_SCHEMA}, first_block bigint, segment_no bigint"
    segments_df = checkpoint_to_parquet(
        chunks_df.mapInArrow(split_chunks, schema), partition_by=["segment_no"]
    )
    return [
        _partition_by_shard(
            segments_df.filter(f"segment_no = {segment_no}"), len(partition_sizes)
        )
        for segment_no in range(parts)
    ]


def _example_dtype(network: Network) -> np.dtype:
    """Return an example's dtype. Float32 inputs halve the work, and mini-batch noise far exceeds the rounding error."""
    input_dtype = np.uint8 if network.takes_images else np.float32
    return np.dtype(
        [
            ("inputs", input_dtype, (network.input_size,)),
            ("target", float),
            ("is_train", bool),
        ]
    )


def _block_rows(network: Network) -> int:
    return max(1, BLOCK_VALUES // network.input_size)


def _compress_chunks(chunks: Sequence[np.ndarray]) -> dict[str, list]:
    """Encode chunks as ``row_count`` and ``examples`` columns, keeping the raw bytes if compression saves no space."""
    raw_bytes = (chunk.tobytes() for chunk in chunks)
    payloads = [
        min(data, pa.compress(data, _CODEC, asbytes=True), key=len)
        for data in raw_bytes
    ]
    return {"row_count": [len(chunk) for chunk in chunks], "examples": payloads}


def _decode_chunks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[dict[str, int], np.ndarray]]:
    """Yield each chunk's metadata and decoded examples."""
    for batch in batches:
        for metadata, payload in zip(
            batch.drop_columns("examples").to_pylist(), batch["examples"]
        ):
            data = payload.as_buffer()
            raw_size = metadata["row_count"] * dtype.itemsize
            yield metadata, np.frombuffer(
                (
                    data
                    if data.size == raw_size
                    else pa.decompress(data, raw_size, _CODEC)
                ),
                dtype,
            )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, size: int, num_scans: int
) -> Iterator[Block]:
    """Rebatch one shard's chunks, repeated ``num_scans`` times, into blocks that are independent of partitioning."""

    def iter_keyed_chunks() -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
        scan_no, prev_chunk_no = 0, -1
        for metadata, rows in _decode_chunks(batches, dtype):
            scan_no = scan_no + (metadata["piece_no"] <= prev_chunk_no)
            prev_chunk_no = metadata["piece_no"]
            yield (metadata["shard_no"], metadata["first_block"], scan_no), rows
        if scan_no + 1 != num_scans:
            raise RuntimeError(
                "a shard's scans went to several tasks; spark.sql.unionOutputPartitioning must be on"
            )

    for (shard_no, first_block, scan_no), chunks in groupby(
        iter_keyed_chunks(), key=lambda pair: pair[0]
    ):
        for block_no, examples in enumerate(
            _rebatch(size, (chunk for _, chunk in chunks)), first_block
        ):
            yield Block.of(examples, shard_no, block_no, scan_no).for_steps()


def _rebatch(size: int, arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup arrays of any length into batches of ``size`` rows. The last batch may be smaller."""
    buffered, rows_needed = [], size
    for rows in arrays:
        while len(rows) >= rows_needed:
            yield np.frombuffer(
                b"".join([*buffered, rows[:rows_needed].view(np.uint8)]), rows.dtype
            )
            buffered, rows_needed, rows = [], size, rows[rows_needed:]
        buffered.append(rows.view(np.uint8))
        rows_needed -= len(rows)
    if rows_needed < size:
        yield np.frombuffer(b"".join(buffered), rows.dtype)
