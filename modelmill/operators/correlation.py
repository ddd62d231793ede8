"""Single-scan pairwise Pearson correlations and correlation-based feature pruning.

Each task reduces its rows to *moments* using matrix products, so its output size depends on the number of
columns and not on the number of rows. The moments are four square matrices: count, mean, sum of squared deviations and
co-moment. Entry (a, b) describes column a over the rows where column b is also non-missing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.matrices import to_matrix
from modelmill.operators.features import Features, feature_vector_expr
from modelmill.operators.partials import aggregate_arrays
from modelmill.workspace import create_local_df


def _batch_moments(rows: np.ndarray) -> np.ndarray:
    """Compute moments, shifting each pair by one of its complete rows so constant columns get exactly zero variance."""
    num_features = rows.shape[1]
    present = np.isfinite(rows)
    mask = None if present.all() else present.astype(float)

    def sum_pairwise(values: np.ndarray) -> np.ndarray:
        return (
            values.sum(axis=0)[:, None].repeat(num_features, axis=1)
            if mask is None
            else values.T @ mask
        )

    count, mean, sum_sq_dev, comoment = moments = np.zeros(
        (4, num_features, num_features)
    )
    count += sum_pairwise(present)
    pending = count > 0
    while pending.any():
        a, b = np.unravel_index(pending.argmax(), pending.shape)
        ref_idx = np.where(
            present[:, a] & present[:, b], present.sum(axis=1), 0
        ).argmax()
        covered = pending & np.outer(present[ref_idx], present[ref_idx])
        ref_row = rows[ref_idx].astype(float)
        offsets = np.subtract(
            rows, ref_row, out=np.zeros(rows.shape), where=present & present[ref_idx]
        )
        sums = sum_pairwise(offsets)
        mean_offset = sums / np.maximum(count, 1)
        np.copyto(mean, ref_row[:, None] + mean_offset, where=covered)
        np.copyto(comoment, offsets.T @ offsets - sums * mean_offset.T, where=covered)
        np.copyto(
            sum_sq_dev,
            sum_pairwise(np.square(offsets, out=offsets)) - sums * mean_offset,
            where=covered,
        )
        pending &= ~covered
    return moments


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    count, _, sum_sq_dev, comoment = first + second
    weight = second[0] / np.maximum(count, 1)
    delta = second[1] - first[1]
    weighted_delta = first[0] * weight * delta
    return np.stack(
        [
            count,
            first[1] + weight * delta,
            sum_sq_dev + weighted_delta * delta,
            comoment + weighted_delta * delta.T,
        ]
    )


@dataclass(frozen=True, eq=False)
class Correlations:
    """A correlation matrix with the number of complete rows per column pair. Undefined correlations are NaN."""

    spark: SparkSession
    names: list[str]
    pair_counts: np.ndarray
    values: np.ndarray

    def table(self) -> DataFrame:
        """Return one row per ordered pair of columns. Undefined correlations are null."""
        a, b = np.indices(self.values.shape).reshape(2, -1)
        names = pa.array(self.names)
        columns = {
            "feature_a": names.take(a),
            "feature_b": names.take(b),
            "pair_count": self.pair_counts.ravel(),
            "correlation": pa.array(self.values.ravel(), from_pandas=True),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def without(self, names: Sequence[str]) -> "Correlations":
        """Return the correlations with the given columns excluded."""
        indices = [i for i, name in enumerate(self.names) if name not in names]
        subset = np.ix_(indices, indices)
        return Correlations(
            self.spark,
            [self.names[i] for i in indices],
            self.pair_counts[subset],
            self.values[subset],
        )

    def prune(self, threshold: float, protect: Sequence[str] = ()) -> "Pruning":
        """Drop columns whose absolute correlation with any earlier column, even a dropped one, exceeds ``threshold``.

        Columns in ``protect``, such as a target, are always retained but can still cause later ones to be dropped.
        """
        lower_triangle = np.where(
            np.tri(len(self.names), k=-1, dtype=bool), abs(self.values), np.nan
        )
        max_corrs = [
            None if np.isnan(value) else value
            for value in np.fmax.reduce(lower_triangle, axis=1).tolist()
        ]
        redundant = [
            name
            for name, value in zip(self.names, max_corrs)
            if value is not None and value > threshold
        ]
        return Pruning(
            self, max_corrs, [name for name in redundant if name not in protect]
        )


@dataclass(frozen=True)
class Pruning:
    """The result of pruning: the dropped columns and the correlations used to select them."""

    before: Correlations
    strongest: list[float | None]
    dropped: list[str]

    @property
    def after(self) -> Correlations:
        """The correlations among the retained columns."""
        return self.before.without(self.dropped)

    def kept(self, features: Sequence[str]) -> list[str]:
        """Return the features that were not dropped, preserving their order."""
        return [name for name in features if name not in self.dropped]

    def verdicts(self) -> DataFrame:
        """Return each column's absolute ``max_correlation`` with any earlier column, and whether it is ``dropped``."""
        columns = enumerate(zip(self.before.names, self.strongest))
        rows = [
            (feature_no, name, value, name in self.dropped)
            for feature_no, (name, value) in columns
        ]
        schema = (
            "feature_no int, feature string, max_correlation double, dropped boolean"
        )
        return create_local_df(self.before.spark, rows, schema)


def compute_correlations(df: DataFrame, features: Features) -> Correlations:
    """Compute the Pearson correlation of every feature pair over the rows where neither is missing.

    A correlation is undefined if either feature is constant on those rows.
    """
    num_features = len(features)

    def compute_partition_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return reduce(
            _merge_moments,
            (
                _batch_moments(to_matrix(batch.column(0), num_features))
                for batch in batches
            ),
        )

    vectors_df = df.selectExpr(f"{feature_vector_expr(features)} AS vector").where(
        "vector IS NOT NULL"
    )
    count, _, sum_sq_dev, comoment = aggregate_arrays(
        vectors_df,
        compute_partition_moments,
        (4, num_features, num_features),
        _merge_moments,
    )
    norms = np.sqrt(np.where(sum_sq_dev > 0, sum_sq_dev, np.nan))
    corr_matrix = ((comoment + comoment.T) / 2 / (norms * norms.T)).clip(-1, 1)
    np.fill_diagonal(corr_matrix, corr_matrix.diagonal().round())
    return Correlations(
        df.sparkSession, list(features), count.astype(np.int64), corr_matrix
    )
