"""Exact inner-product similarity join with per-probe thresholds, based on L2AP (Anastasiu, Karypis 2014).

The corpus is never shuffled. Probes are broadcast in size-bounded waves, and each task indexes one block of corpus
rows at a time. Tasks retain only the top-k hits per probe, so the full set of matching pairs is never materialized.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelmill.functions.sql import with_columns
from modelmill.llm.integer_vectors import to_padded_matrix
from modelmill.workspace import checkpoint

# Probe bytes per broadcast, corpus rows per index, and probes per scoring batch.
WAVE_BYTES = 16 << 20
INDEX_ROWS = 2048
PROBE_BATCH_SIZE = 128

# Bounds are computed in floating point and widened by this fraction of the maximum possible score.
_FLOAT_TOLERANCE = 1e-9


class PartialIndex:
    """An inverted index over vector prefixes.

    The longest suffix of each vector with a norm below ``min_score`` is not indexed, since it cannot by itself score
    ``min_score`` against a unit-norm probe. Dimensions with large-magnitude entries come first. Long posting lists
    are stored as rows of a dense matrix, so a single matrix multiplication scores them all.
    """

    def __init__(self, vectors: np.ndarray, min_score: float):
        values = vectors.astype(float)
        self.order = np.argsort(
            -(values**2).sum(axis=0) / np.maximum(1, np.count_nonzero(values, axis=0))
        )
        values = values[:, self.order]
        norms = _suffix_norms(values)
        self.cuts = (norms[:, :-1] >= min_score).sum(axis=1)
        self.longest = norms[:, 0].max()
        self.omitted = norms[np.arange(len(values)), self.cuts]
        postings = np.where(
            np.arange(values.shape[1]) < self.cuts[:, None], values, 0
        ).T
        posting_counts = np.count_nonzero(postings, axis=1)
        self.is_long = 32 * posting_counts > len(values)
        self.long_lists = postings[self.is_long]
        short_postings = (
            (dimension, np.flatnonzero(postings[dimension]))
            for dimension in np.flatnonzero(~self.is_long)
        )
        self.short_lists = [
            (dimension, rows, postings[dimension, rows])
            for dimension, rows in short_postings
            if len(rows)
        ]

    def candidates(
        self, probes: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (probe, vector) pairs whose score may fall within the probe's bounds."""
        values = probes[:, self.order].astype(float)
        prefix_scores = values[:, self.is_long] @ self.long_lists
        for dimension, rows, weights in self.short_lists:
            active_probes = np.flatnonzero(values[:, dimension])
            prefix_scores[np.ix_(active_probes, rows)] += np.outer(
                values[active_probes, dimension], weights
            )
        norms = _suffix_norms(values)
        suffix_bounds = norms[:, self.cuts] * self.omitted
        slack = _FLOAT_TOLERANCE * norms[:, 0] * self.longest
        return (prefix_scores + suffix_bounds >= (lower_bounds - slack)[:, None]) & (
            prefix_scores - suffix_bounds <= (upper_bounds + slack)[:, None]
        )


def find_top_k_hits(
    corpus: DataFrame, windows: DataFrame, k: int, same_label: bool
) -> DataFrame | None:
    """Return the top ``k`` corpus rows for each score window, or ``None`` if there are no windows.

    Both inputs must be materialized. The corpus has ``id``, ``label`` and an integer ``vector``. Each window has the
    same columns for its probe, plus ``probe_no``, a unique ``window_no`` and an inclusive score range from
    ``threshold`` to ``high``. With ``same_label``, probes are compared with other ids that share their label;
    otherwise, with all rows that have a different label. The result has ``window_no``, a 1-based ``rank``,
    ``hit_id`` and ``score``. Ties are broken by ascending id.
    """
    estimated_bytes = windows.selectExpr(
        "sum(64 + 8 * size(vector) + octet_length(string(label)))"
    ).first()[0]
    if not estimated_bytes:
        return None
    num_waves = math.ceil(estimated_bytes / WAVE_BYTES)
    wave_tables = (
        windows.filter(f"pmod(xxhash64(probe_no), {num_waves}) = {wave}").toArrow()
        for wave in range(num_waves)
    )
    hit_dfs = (
        _search_wave(corpus, table, k, same_label)
        for table in wave_tables
        if len(table)
    )
    return reduce(lambda acc, df: acc.union(df), hit_dfs)


def _search_wave(
    corpus: DataFrame, windows: pa.Table, k: int, same_label: bool
) -> DataFrame:
    broadcast_windows = corpus.sparkSession.sparkContext.broadcast(
        windows.sort_by("probe_no")
    )
    index_rows = INDEX_ROWS

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _TopKSearch(broadcast_windows.value, k, same_label)
        for batch in batches:
            for start in range(0, len(batch), index_rows):
                search.take_in(batch[start : start + index_rows])
        yield search.hits()

    hits_df = corpus.mapInArrow(
        search_partition, "window_no long, hit_id long, score long"
    )
    ranked_df = with_columns(
        hits_df,
        rank="row_number() OVER (PARTITION BY window_no ORDER BY score DESC, hit_id)",
    )
    try:
        return checkpoint(ranked_df.filter(f"rank <= {k}"))
    finally:
        broadcast_windows.destroy()


class _TopKSearch:
    """Running top-k hits for one task. Once a window has k hits, its threshold is raised to the k-th best score."""

    def __init__(self, windows: pa.Table, k: int, same_label: bool):
        _, self.firsts, self.sizes = np.unique(
            windows["probe_no"], return_index=True, return_counts=True
        )
        probes = windows.take(self.firsts).combine_chunks()
        self.width = max(1, pc.max(pc.list_value_length(probes["vector"])).as_py())
        self.ids, self.vectors = probes["id"].to_numpy(), to_padded_matrix(
            probes["vector"], self.width
        )
        self.lengths = np.maximum(1, np.linalg.norm(self.vectors.astype(float), axis=1))
        self.labels = probes["label"].chunk(0).dictionary_encode()
        self.same_label = same_label
        self.numbers = windows["window_no"].to_numpy()
        self.highs = windows["high"].to_numpy()
        self.thresholds = windows["threshold"].to_numpy().copy()
        self.filled = np.zeros((len(windows), k), bool)
        self.best_ids, self.best_scores = np.zeros((2, len(windows), k), np.int64)

    def take_in(self, block: pa.RecordBatch) -> None:
        """Index a corpus block, probe it, and verify the candidates with exact integer arithmetic."""
        ids = block["id"].to_numpy()
        vectors = to_padded_matrix(block["vector"], self.width)
        labels = (
            pc.index_in(block["label"], self.labels.dictionary).fill_null(-1).to_numpy()
        )
        probe_labels = self.labels.indices.to_numpy()
        active_probes = (
            np.flatnonzero(np.isin(probe_labels, labels))
            if self.same_label
            else np.arange(len(probe_labels))
        )
        if not len(active_probes):
            return
        lower_bounds = np.minimum.reduceat(self.thresholds, self.firsts)
        upper_bounds = np.maximum.reduceat(self.highs, self.firsts)
        index = PartialIndex(
            vectors, (lower_bounds / self.lengths)[active_probes].min()
        )
        for probes in np.array_split(
            active_probes, math.ceil(len(active_probes) / PROBE_BATCH_SIZE)
        ):
            is_candidate = index.candidates(
                self.vectors[probes], lower_bounds[probes], upper_bounds[probes]
            )
            is_candidate &= (probe_labels[probes, None] == labels) == self.same_label
            if self.same_label:
                is_candidate &= self.ids[probes, None] != ids
            for idx in np.flatnonzero(is_candidate.any(axis=1)):
                rows = np.flatnonzero(is_candidate[idx])
                self._offer(
                    probes[idx], ids[rows], vectors[rows] @ self.vectors[probes[idx]]
                )

    def _offer(self, probe_idx: int, ids: np.ndarray, scores: np.ndarray) -> None:
        probe_windows = slice(
            self.firsts[probe_idx], self.firsts[probe_idx] + self.sizes[probe_idx]
        )
        in_range = (scores >= self.thresholds[probe_windows, None]) & (
            scores <= self.highs[probe_windows, None]
        )
        for offset in np.flatnonzero(in_range.any(axis=1)):
            window = probe_windows.start + offset
            is_hit = in_range[offset]
            all_ids = np.concatenate(
                [self.best_ids[window, self.filled[window]], ids[is_hit]]
            )
            all_scores = np.concatenate(
                [self.best_scores[window, self.filled[window]], scores[is_hit]]
            )
            top_k = np.lexsort((all_ids, -all_scores))[: self.filled.shape[1]]
            slots = window, slice(len(top_k))
            self.best_ids[slots], self.best_scores[slots], self.filled[slots] = (
                all_ids[top_k],
                all_scores[top_k],
                True,
            )
            if self.filled[window, -1]:
                self.thresholds[window] = self.best_scores[window, -1]

    def hits(self) -> pa.RecordBatch:
        """Return the current top-k hits for all windows."""
        window_nos = self.numbers[np.nonzero(self.filled)[0]]
        is_filled = self.filled
        return pa.record_batch(
            {
                "window_no": window_nos,
                "hit_id": self.best_ids[is_filled],
                "score": self.best_scores[is_filled],
            }
        )


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each vector, with a trailing column of zeros."""
    return np.sqrt(
        np.pad(np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1], ((0, 0), (0, 1)))
    )
