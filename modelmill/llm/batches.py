"""Utilities for processing text inside Spark tasks in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.functions.sql import quoted
from modelmill.llm.expressions import expand_struct
from modelmill.llm.memory import release_python_memory

# Temporary arrays can be 40 times larger than their input, so Spark batches are processed in slices of about this size.
SLICE_BYTES = 512 << 10


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering about ``slice_bytes`` bytes each of a string or binary array. Values are never split.

    Workers are long-lived and share memory with the JVM, so unused memory is released to the OS: Arrow's after each
    slice, and that of NumPy and other native code after the last slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    total_bytes = end_offsets.max(initial=0) + 1
    slice_ids = end_offsets * max(1, round(total_bytes / slice_bytes)) // total_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    for row_slice in map(slice, boundaries, boundaries[1:]):
        yield row_slice
        pa.default_memory_pool().release_unused()
    release_python_memory()


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from slices of ``input_col``. Nulls are passed as empty values.

    Only the input column is sent to Python. The new columns replace existing columns of the same name.
    """

    def process_batch(values: pa.Array) -> pa.Array:
        filled = values.fill_null("")
        results = (
            pa.record_batch(compute(filled[row_slice]))
            for row_slice in iter_slices(filled, slice_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF non-deterministic so that Spark does not re-evaluate it for each filter on its result.
    return expand_struct(
        df,
        F.arrow_udf(process_batch, schema).asNondeterministic()(
            F.col(quoted(input_col))
        ),
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker. The factory's captured state must be bounded."""
    cache = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["build"])()
        return cache.value["built"]

    return get_or_create


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and each value's start offset followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat array of all words, and the offset of each text's first word followed by the total word count."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    return words.dictionary_encode().filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``window_size`` values."""
    num_windows = max(0, len(hashes) - window_size + 1)
    combined = hashes[:num_windows]
    for offset in range(1, window_size):
        combined = mix_hashes(combined) + hashes[offset : offset + num_windows]
    return combined


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
