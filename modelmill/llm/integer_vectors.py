"""Quantise embeddings to integers so that inner products and sums of products are exact and order-independent."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.functions.sql import literal

# With components bounded by this value, sums of products fit in 38 digits for up to 10^13 rows.
MAX_COMPONENT = 1 << 40


def is_valid_vector(vector_expr: str) -> str:
    """Return a non-nullable SQL predicate that checks a vector is not null and has no null or non-finite components."""
    return (
        f"coalesce(forall({vector_expr}, x -> abs(double(x)) < double('inf')), false)"
    )


def quantise(vector_expr: str, scale: float, zero_point: int = 0) -> str:
    """Return SQL that maps each x in a valid vector to floor(scale * x) + zero_point, failing if it is out of range."""
    quantised_expr = f"floor({literal(float(scale))} * double(x)) + {zero_point}"
    error_message = literal(
        f"a component exceeds {MAX_COMPONENT} when multiplied by {scale}; choose a smaller scale"
    )
    limit = literal((MAX_COMPONENT - abs(zero_point)) / scale)
    return f"transform({vector_expr}, x -> IF(abs(double(x)) < {limit}, {quantised_expr}, raise_error({error_message})))"


def to_padded_matrix(vectors: pa.Array, dim: int, fill_value: int = 0) -> np.ndarray:
    """Stack integer vectors as matrix rows, padding or truncating each to ``dim`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths > dim).any():
        vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.full((len(vectors), dim), fill_value, np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
