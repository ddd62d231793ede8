"""Forward pass and gradients of a second-order factorization machine (Rendle 2010) on a batch of sparse rows.

The parameters form a matrix with one row per feature: its linear weight followed by its latent factors. Two features
interact through the inner product of their factors, and a row's pairwise interactions are summed in time linear in
its number of features.
"""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """CSR-style rows: row offsets (``starts``), feature indices (``inputs``) and ``values``. Rows must be non-empty."""

    starts: np.ndarray
    inputs: np.ndarray
    values: np.ndarray

    def batches(self, batch_size: int) -> list["SparseRows"]:
        """Split into consecutive batches of at most ``batch_size`` rows."""
        boundaries = self.starts[batch_size::batch_size]
        starts_by_batch = np.split(
            self.starts, range(batch_size, len(self.starts), batch_size)
        )
        chunks = zip(
            starts_by_batch,
            np.split(self.inputs, boundaries),
            np.split(self.values, boundaries),
        )
        return [
            SparseRows(starts - starts[0], inputs, values)
            for starts, inputs, values in chunks
        ]


def init_parameters(num_features: int, num_factors: int, seed: int) -> np.ndarray:
    """Initialise weights to zero and factors to small random values, as all-zero factors would have zero gradient."""
    parameters = (
        np.random.default_rng(seed)
        .normal(0, 0.1, (num_features, 1 + num_factors))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    return parameters


def probabilities(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return each row's predicted probability: the sigmoid of its summed linear and pairwise interaction terms."""
    return _forward(parameters, rows)[0]


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the gradient of the summed cross-entropy with respect to their parameters."""
    probs, scaled, row_sums = _forward(parameters, rows)
    row_lengths = np.diff(rows.starts, append=len(rows.inputs))
    gradients = row_sums.repeat(row_lengths, axis=0) - scaled
    gradients[:, 0] = 1
    gradients *= ((probs - targets).repeat(row_lengths) * rows.values)[:, None]
    order = np.argsort(rows.inputs, kind="stable")
    group_starts = np.flatnonzero(np.diff(rows.inputs[order], prepend=-1))
    return rows.inputs[order[group_starts]], np.add.reduceat(
        gradients.take(order, axis=0), group_starts
    )


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scaled = parameters.take(rows.inputs, axis=0) * rows.values[:, None]
    row_sums = np.add.reduceat(scaled, rows.starts)
    sum_of_squares = np.add.reduceat(scaled * scaled, rows.starts)
    logits = (
        row_sums[:, 0] + (row_sums * row_sums - sum_of_squares)[:, 1:].sum(axis=1) / 2
    )
    return (1 + np.tanh(logits.astype(float) / 2)) / 2, scaled, row_sums
