"""PCA whitening of quantised embeddings using an exact scatter matrix.

For each chunk of rows, a task shifts every dimension to a minimum of zero and packs its bit planes across rows into
64-bit words. The dot product of two dimensions is then a weighted sum of popcounts of ANDed bit planes. Spark
aggregates the partial sums as decimals, and centring uses integer arithmetic, so nothing is rounded before the
eigendecomposition. The result is independent of both row order and the data's offset from the origin.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.matrices import to_list_array, to_matrix
from modelmill.functions.sql import aggregate, quoted
from modelmill.llm.expressions import expand_struct
from modelmill.llm.integer_vectors import is_valid_vector, to_padded_matrix, quantise
from modelmill.operators.partials import aggregate_arrays

# Memory limits: the width of the few matrices held on the driver, and the number of values per task chunk.
MAX_WIDTH = 4096
MAX_CHUNK_VALUES = 1 << 19

_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """PCA statistics fitted on ``count`` vectors quantised with ``scale`` and ``zero_point``.

    ``sums`` holds the exact per-dimension sums. ``variances`` holds all covariance eigenvalues in descending order,
    with those within rounding error set to 0. The columns of ``axes`` are the corresponding unit eigenvectors, signed
    so that the largest-magnitude entry is positive.
    """

    scale: float
    zero_point: int
    count: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component; all zeros if the total variance is zero."""
        return self.variances / (self.variances.sum() or 1)


def fit_whitening(
    df: DataFrame,
    scale: float = 1024,
    zero_point: int = 0,
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit PCA on all vectors, quantising each element x as floor(scale * x) + zero_point.

    Uses the population covariance (divisor n). Input rows are not shuffled; each task emits one upper triangle of
    partial sums. Vectors that are null or contain a null or non-finite value are skipped, short and empty vectors are
    zero-padded, and duplicates are all counted. Other columns are ignored. Empty input yields no components.
    """
    valid_df = df.filter(is_valid_vector(quoted(vector_col)))
    width = valid_df.selectExpr(
        f"coalesce(max(size({quoted(vector_col)})), 0)"
    ).first()[0]
    if width > MAX_WIDTH:
        raise ValueError(
            f"a vector has {width} dimensions, and at most {MAX_WIDTH} can be decomposed"
        )
    # Append a constant 1 to each vector so the last column of the Gram matrix holds the sums and the count.
    augmented_width = width + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            rows
            for batch in batches
            for rows in _iter_matrix_chunks(batch.column(0), width, zero_point)
        )
        products = (
            cross_products(np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
            for rows in matrices
        )
        totals = np.triu(
            sum(products, np.zeros((augmented_width, augmented_width), object))
        ).ravel()
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "cell": nonzero_indices,
                "total": pa.array(totals[nonzero_indices], _EXACT_DECIMAL_TYPE),
            }
        )

    quantised_df = valid_df.selectExpr(
        f"{quantise(quoted(vector_col), scale, zero_point)} AS vector"
    )
    partials_df = quantised_df.mapInArrow(
        compute_partial_sums, "cell bigint, total decimal(38, 0)"
    )
    cell_totals = aggregate(partials_df, ["cell"], "sum(total) AS total").toArrow()
    totals = np.zeros((augmented_width, augmented_width), object)
    totals.flat[cell_totals["cell"].to_numpy()] = [
        int(total) for total in cell_totals["total"].to_pylist()
    ]
    totals += np.triu(totals, 1).T

    count, sums = totals[-1, -1], totals[-1, :-1]
    scatter = count * totals[:-1, :-1] - np.outer(sums, sums)
    return WhiteningModel(
        scale,
        zero_point,
        count,
        sums,
        *_compute_principal_axes((scatter / max(1, count) ** 2).astype(float)),
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    num_components: int | None = None,
    vector_col: str = "embedding",
) -> DataFrame:
    """Add ``whitened`` (the top ``num_components`` principal components at unit variance) and ``deviation``.

    Requires no shuffle. Zero-variance components cannot be whitened and are dropped. ``deviation`` is the squared
    distance from the mean times the squared count, as an exact integer, or null if it exceeds 38 digits. Both columns
    are null for vectors that ``fit_whitening`` skips, and dimensions beyond the fitted width are ignored. All rows and
    columns are preserved, except that existing columns with these two names are overwritten.
    """
    component_indices = np.flatnonzero(model.variances[:num_components])
    projection = model.axes[:, component_indices] / np.sqrt(
        model.variances[component_indices]
    )
    count = model.count
    zero_point = model.zero_point
    mean_floors = (model.sums // max(1, count)).astype(np.int64)
    remainders = (model.sums % max(1, count)).astype(np.int64)

    def whiten_chunk(rows: np.ndarray) -> pa.StructArray:
        offsets = rows - mean_floors
        fits_int64 = (
            len(mean_floors) * (count * (int(abs(offsets).max(initial=0)) + 1)) ** 2
            < 1 << 63
        )
        deviations = (
            (offsets.astype(np.int64 if fits_int64 else object) * count - remainders)
            ** 2
        ).sum(axis=1)
        decimal_deviations = pa.array(
            [value if value < 10**38 else None for value in deviations.tolist()],
            _EXACT_DECIMAL_TYPE,
        )
        whitened = to_list_array((offsets - remainders / max(1, count)) @ projection)
        return pa.StructArray.from_arrays(
            [whitened, decimal_deviations], ["whitened", "deviation"]
        )

    def whiten_batch(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                whiten_chunk(rows)
                for rows in _iter_matrix_chunks(
                    batch.drop_null(), len(mean_floors), zero_point
                )
            ]
        )
        valid_mask = batch.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))

    quantised = F.expr(
        f"IF({is_valid_vector(quoted(vector_col))}, {quantise(quoted(vector_col), model.scale, zero_point)}, NULL)"
    )
    whiten_udf = F.arrow_udf(
        whiten_batch, "whitened array<double>, deviation decimal(38, 0)"
    ).asNondeterministic()
    return expand_struct(df, whiten_udf(quantised))


def covariance_identity_error(whitened_df: DataFrame, width: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` column's covariance and the identity matrix."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = (to_matrix(batch.column(0).drop_null(), width) for batch in batches)
        return sum(
            rows.T @ rows
            for rows in (
                np.pad(rows, ((0, 0), (0, 1)), constant_values=1) for rows in matrices
            )
        )

    sums = aggregate_arrays(
        whitened_df.select("whitened"), compute_moments, (width + 1, width + 1)
    )
    means = sums / max(1, sums[-1, -1])
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return float(abs(covariance - np.eye(width)).max(initial=0))


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Compute the exact Gram matrix ``rows.T @ rows`` as Python integers, using bit-plane popcounts."""
    mins = rows.min(axis=0)
    shifted = (rows - mins).T
    planes = _to_bit_planes(shifted)
    width = len(mins)
    # The plane pair (p, q) has weight 2^(p + q). By symmetry, pairs with q > p also cover (q, p).
    counts_by_exponent = np.zeros((2 * len(planes), width, width), np.int64)
    for p, plane in enumerate(planes):
        for dimension in np.flatnonzero(plane.any(axis=1)):
            counts = np.bitwise_count(plane[dimension] & planes[p:]).sum(
                axis=2, dtype=np.int64
            )
            counts_by_exponent[2 * p : p + len(planes), dimension] += counts
            counts_by_exponent[2 * p + 1 : p + len(planes), :, dimension] += counts[1:]
    products = sum(
        counts.astype(object) << exponent
        for exponent, counts in enumerate(counts_by_exponent)
    )
    mins = mins.astype(object)
    sums = shifted.sum(axis=1).astype(object)
    return (
        products
        + np.outer(mins, sums)
        + np.outer(sums, mins)
        + len(rows) * np.outer(mins, mins)
    )


def _to_bit_planes(columns: np.ndarray) -> np.ndarray:
    """Pack non-negative values of shape [dimension, row] into 64-bit words of shape [bit, dimension, 64-row block]."""
    padded = np.zeros((len(columns), -(-columns.shape[1] // 64) * 64), np.int64)
    padded[:, : columns.shape[1]] = columns
    bits = range(max(1, int(columns.max()).bit_length()))
    return np.stack(
        [np.packbits(padded >> bit & 1, axis=1).view(np.uint64) for bit in bits]
    )


def _iter_matrix_chunks(
    vectors: pa.Array, width: int, zero_point: int
) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of bounded size, or a single zero-row matrix if the input is empty."""
    chunk_rows = max(1024, MAX_CHUNK_VALUES // max(1, width))
    return (
        to_padded_matrix(vectors[start : start + chunk_rows], width, zero_point)
        for start in range(0, max(1, len(vectors)), chunk_rows)
    )


def _compute_principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(covariance):
        return np.zeros(0), covariance
    eigenvalues, axes = np.linalg.eigh(covariance)
    variances, axes = eigenvalues[::-1], axes[:, ::-1]
    tolerance = variances[0] * len(variances) * np.finfo(float).eps
    signs = np.sign(axes[abs(axes).argmax(axis=0), np.arange(len(axes))])
    return np.where(variances > tolerance, variances, 0), axes * signs
