"""Expressions for images stored in row-major order as raw bytes or pixel arrays."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelmill.functions.matrices import flatten_column, to_list_array
from modelmill.functions.numeric import clamp
from modelmill.functions.sql import literal

# Maximum pixel intensity, and the usual MNIST mean and standard deviation on a [0, 1] scale.
MAX_PIXEL_VALUE = 255
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081

_IMAGES_PER_SLICE = 512


def is_valid_image(pixels: str, num_pixels: int) -> str:
    """Check that an array contains exactly ``num_pixels`` in-range pixel values; never null."""
    # For an absent value, array_contains returns null instead of false if and only if the array contains a null.
    has_no_nulls = f"NOT array_contains({pixels}, -1Y)"
    in_range = f"array_min({pixels}) >= 0 AND array_max({pixels}) <= {MAX_PIXEL_VALUE}"
    return f"coalesce(size({pixels}) = {num_pixels} AND {in_range} AND {has_no_nulls}, false)"


def normalise_pixels(pixels: str) -> str:
    """Convert an array of raw pixel values to floats normalised by mean and standard deviation."""
    scaled = (
        f"(pixel / {MAX_PIXEL_VALUE}D - {literal(PIXEL_MEAN)}) / {literal(PIXEL_STD)}"
    )
    return f"transform({pixels}, pixel -> float({scaled}))"


def restored(pixels: str, decimals: int = 4) -> str:
    """Denormalise pixels to the [0, 1] range for display."""
    intensity = clamp(
        f"(double(pixel) * {literal(PIXEL_STD)} + {literal(PIXEL_MEAN)})", 0, 1
    )
    return f"transform({pixels}, pixel -> round({intensity}, {decimals}))"


def normalised_levels() -> np.ndarray:
    """Return a lookup table mapping each of the 256 raw pixel values to its normalised value."""
    return (np.arange(MAX_PIXEL_VALUE + 1) / MAX_PIXEL_VALUE - PIXEL_MEAN) / PIXEL_STD


def _translate_bytes(
    image_bytes: str, lookup_table: np.ndarray, element_type: str
) -> Column:
    @F.arrow_udf(f"array<{element_type}>")
    def translate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _IMAGES_PER_SLICE):
                values, offsets = flatten_column(batch.slice(start, _IMAGES_PER_SLICE))
                yield pa.ListArray.from_arrays(offsets, lookup_table.take(values))

    return translate_udf(image_bytes)


def bytes_to_pixels(image_bytes: str) -> Column:
    """Convert a binary column to an array of integers from 0 to 255."""
    return _translate_bytes(
        image_bytes, np.arange(MAX_PIXEL_VALUE + 1, dtype=np.int32), "int"
    )


def pixels_to_bytes(pixels: str) -> Column:
    """Invert ``bytes_to_pixels`` for valid images. Bytes are much cheaper to cache, shuffle and transfer."""

    @F.arrow_udf("binary")
    def pack_udf(images: pa.Array) -> pa.Array:
        values, offsets = flatten_column(images)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint8))]
        return pa.Array.from_buffers(pa.binary(), len(images), buffers)

    return pack_udf(pixels)


def normalise_bytes(image_bytes: str) -> Column:
    """Convert a binary column to an array of floats normalised by mean and standard deviation."""
    return _translate_bytes(
        image_bytes, normalised_levels().astype(np.float32), "float"
    )


def average_pool_bytes(image_bytes: str, height: str, width: str) -> Column:
    """Apply 2x2 average pooling to raw images of any size. A trailing odd row or column is dropped."""

    @F.arrow_udf("array<float>")
    def average_pool_udf(
        images: pa.Array, heights: pa.Array, widths: pa.Array
    ) -> pa.Array:
        chunks, start = [], 0
        for (num_rows, num_cols), size_group in groupby(
            zip(heights.to_pylist(), widths.to_pylist())
        ):
            count = len(list(size_group))
            batch = flatten_column(images.slice(start, count))[0].reshape(
                count, num_rows, num_cols
            )
            batch = batch[:, : num_rows // 2 * 2, : num_cols // 2 * 2].astype(
                np.float32
            )
            row_pair_sums = batch[:, ::2] + batch[:, 1::2]
            means = (row_pair_sums[:, :, ::2] + row_pair_sums[:, :, 1::2]) / 4
            chunks.append(to_list_array(means.reshape(count, -1)))
            start += count
        return pa.concat_arrays(chunks)

    return average_pool_udf(image_bytes, height, width)
