"""Conversions between array or binary columns and NumPy matrices, one Arrow batch at a time."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Shape = tuple[int, ...]

# Maximum input elements converted at once; bounds task memory regardless of row width.
_MAX_SLICE_ELEMENTS = 1 << 18
_CACHE_LINE_BYTES = 64


def aligned_zeros(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that SIMD accesses do not cross cache lines."""
    buffer = np.zeros(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def split_into_views(vector: np.ndarray, shapes: Collection[Shape]) -> list[np.ndarray]:
    """Split a flat vector into consecutive views with the given shapes."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        segment.reshape(shape)
        for segment, shape in zip(np.split(vector, end_offsets), shapes)
    ]


def flatten_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of an array or binary column without nulls."""
    if pa.types.is_list(column.type):
        offsets = column.offsets.to_numpy()
        return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
    column = column.cast(pa.binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(column) + 1, 4 * column.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an array or binary column without nulls to a matrix with one row per entry."""
    values, offsets = flatten_column(column)
    if (np.diff(offsets) != width).any():
        raise ValueError(f"every row must hold exactly {width} values")
    return values.reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_rows(
    func: Callable[[np.ndarray], np.ndarray], column: Column | str, width: int
) -> Column:
    """Apply a matrix function to fixed-width rows, returning an ``array<double>`` column. Null rows stay null."""
    rows_per_slice = max(1, _MAX_SLICE_ELEMENTS // width)

    @F.arrow_udf("array<double>")
    def map_rows_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                result = to_list_array(func(to_matrix(rows.drop_null(), width)))
                if rows.null_count:
                    valid_mask = rows.is_valid().to_numpy(zero_copy_only=False)
                    result = result.take(
                        pa.array(valid_mask.cumsum() - 1, mask=~valid_mask)
                    )
                yield result

    return map_rows_udf(column)
