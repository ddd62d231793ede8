"""Aggregation into a single dense array, such as a gradient, moment matrix or wide histogram.

Spark has no element-wise array aggregate, and a row per element would cost far more than computing the elements.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.workspace import partition_count

# Maximum number and total size of the partial results combined in a single merge.
FAN_IN = 32
FAN_IN_BYTES = 256 << 20

_PARTIALS_SCHEMA = "part_no int, entries binary"


def aggregate_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    tasks: int | None = None,
) -> np.ndarray:
    """Reduce each non-empty partition to a fixed-shape array, then merge the arrays, starting from zeros.

    With many tasks, the executors run a tree aggregation first. Arrays are merged in partition order, so identical
    partitions give bitwise-identical results.
    """
    array_nbytes = 8 * math.prod(shape)

    def serialize_partial(partition_id: int, array: np.ndarray) -> pa.RecordBatch:
        compressed = pa.compress(
            np.asarray(array, float).tobytes(), "lz4", asbytes=True
        )
        return pa.record_batch(
            {"part_no": pa.array([partition_id], pa.int32()), "entries": [compressed]}
        )

    def merge_partials(table: pa.Table) -> np.ndarray:
        sorted_blobs = (
            table["entries"][i] for i in np.argsort(table["part_no"]).tolist()
        )
        arrays = (
            np.frombuffer(pa.decompress(blob.as_buffer(), array_nbytes, "lz4")).reshape(
                shape
            )
            for blob in sorted_blobs
        )
        return reduce(merge_fn, arrays, np.zeros(shape))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield serialize_partial(
                TaskContext.get().partitionId(),
                partition_fn(chain([first_batch], batches)),
            )

    def merge_group(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [serialize_partial(key[0].as_py(), merge_partials(table))]
        )

    fan_in = max(2, min(FAN_IN, FAN_IN_BYTES // array_nbytes))
    partials = df.mapInArrow(aggregate_partition, _PARTIALS_SCHEMA)
    num_partials = tasks or partition_count(partials)
    while num_partials > fan_in:
        partials = partials.groupBy(F.expr(f"int(part_no DIV {fan_in})")).applyInArrow(
            merge_group, _PARTIALS_SCHEMA
        )
        num_partials = math.ceil(num_partials / fan_in)
    return merge_partials(partials.toArrow())
