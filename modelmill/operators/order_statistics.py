"""Exact order statistics per feature, computed in a few scans without a global sort.

Rows are ordered by value, then by key. Randomly sampled *pivot* rows split this ordering into blocks of similar
size, even when many values are tied. One scan counts the rows per block to locate the block containing each
rank, and a second sorts only those blocks. A block that is still too large for one task is first narrowed by
sampling more pivots from it. The pivots only affect how the work is partitioned, never the result.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.matrices import to_matrix
from modelmill.functions.sql import (
    aggregate,
    tuple_greater_than,
    format_column_list,
    over_clause,
    quoted,
    with_columns,
)
from modelmill.operators.features import (
    ArrayFeatures,
    Features,
    unpivot_features,
    feature_vector_expr,
)
from modelmill.operators.joins import Lookup
from modelmill.operators.partials import aggregate_arrays
from modelmill.workspace import create_local_df

# Maximum number of pivot values, across all features, to collect on the driver and send to the tasks.
MAX_PIVOT_VALUES = 1 << 20
# Maximum number of rows that one task sorts for a block between two pivots.
BLOCK_ROWS = 1 << 20


def rows_at_places(
    rows: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    searches: Lookup,
    max_rows: int,
) -> DataFrame:
    """Return the ``series``, ``rank_no`` and ``order`` columns of each search's target row.

    A search selects the row at the 1-based position ``place`` among the ``size`` rows of a series in the range
    (``low``, ``high``]. Bounds are structs of the ``order`` columns, or null if unbounded. While a search covers more
    than ``max_rows``, it is narrowed by two sampled rows that very likely bracket its target (Floyd and Rivest 1975).
    """
    search_keys = [*series, "rank_no"]
    order_cols = [quoted(name) for name in order]

    def exceeds_bound(bound: str) -> str:
        return tuple_greater_than(
            order_cols, [f"{bound}.{name}" for name in order_cols]
        )

    def build_pivot_expr(margin: float) -> str:
        max_row_no = f"greatest(1, place / size * drawn + {margin} * sqrt(drawn))"
        return f"max(IF(row_no <= {max_row_no}, struct({format_column_list(order)}), NULL))"

    def get_rows_in_bounds(lookup: Lookup) -> DataFrame:
        in_bounds = f"(low IS NULL OR {exceeds_bound('low')}) AND (high IS NULL OR NOT {exceeds_bound('high')})"
        return lookup.attach(
            rows.select(*map(quoted, series), *order_cols), series
        ).filter(in_bounds)

    row_number_expr = (
        f"row_number() {over_clause(search_keys, format_column_list(order))}"
    )
    for iteration in itertools.count():
        oversized = searches.narrowed(searches.table.filter(f"size > {max_rows}"))
        if oversized.table.isEmpty():
            break
        # A sample of s rows narrows a search to 3 / sqrt(s) of its rows.
        sample_size = f"least({max_rows}, 200 + 14 * pow(size / {max_rows}, 2))"
        sample_df = get_rows_in_bounds(oversized).filter(
            f"pmod(xxhash64({iteration}, {format_column_list(order)}), size) < {sample_size}"
        )
        sample_df = with_columns(
            sample_df,
            row_no=row_number_expr,
            drawn=f"count(*) {over_clause(search_keys)}",
        )
        pivot_exprs = (
            f"{build_pivot_expr(-1.5)} AS lower",
            f"{build_pivot_expr(1.5)} AS upper",
        )
        pivot_lookup = Lookup.of(
            aggregate(sample_df, oversized.table.columns, *pivot_exprs),
            likely_small=True,
        )
        count_exprs = (
            f"count_if(NOT {exceeds_bound(name)}) AS to_{name}"
            for name in ("lower", "upper")
        )
        subrange_expr = """CASE WHEN place <= to_lower THEN (low AS low, lower AS high, place AS place, to_lower AS size)
                       WHEN place <= to_upper
                       THEN (lower AS low, upper AS high, place - to_lower AS place, to_upper - to_lower AS size)
                       ELSE (upper AS low, high AS high, place - to_upper AS place, size - to_upper AS size) END"""
        counts = aggregate(
            get_rows_in_bounds(pivot_lookup), pivot_lookup.table.columns, *count_exprs
        )
        candidate_ranges = counts.selectExpr(
            *map(quoted, search_keys), f"inline(array({subrange_expr}))"
        ).unionByName(searches.table)
        smallest_ranges = aggregate(
            candidate_ranges,
            search_keys,
            "min_by(struct(low, high, place, size), size) AS part",
        )
        searches = Lookup.of(
            smallest_ranges.select(*map(quoted, search_keys), "part.*"),
            likely_small=True,
        )
    return (
        with_columns(get_rows_in_bounds(searches), row_no=row_number_expr)
        .filter("row_no = place")
        .select(*map(quoted, search_keys), *order_cols)
    )


def _filter_to_search_bounds(
    values: DataFrame, order: Sequence[str], searches: Sequence[tuple]
) -> DataFrame:
    """Drop values outside all of their feature's search ranges, which removes nearly all rows.

    Each feature's bounds are flattened into one row, so a value is joined once instead of once per search.
    """
    if not searches:
        return values
    bounds = defaultdict(list)
    unbounded = [None] * len(order)
    for feature_no, *_, low, high in searches:
        bounds[feature_no] += [*(low or unbounded), *(high or unbounded)]
    dtypes, fields, predicates = dict(values.dtypes), [], []
    for rank_no in range(1 + max(rank_no for _, rank_no, *_ in searches)):
        low, high = (
            [f"{side}_{rank_no}_{name}" for name in order] for side in ("low", "high")
        )
        fields += [
            f"{field} {dtypes[name]}"
            for bound in (low, high)
            for field, name in zip(bound, order)
        ]
        exceeds_low = tuple_greater_than(order, low)
        exceeds_high = tuple_greater_than(order, high)
        predicates.append(
            f"({low[0]} IS NULL OR {exceeds_low}) AND ({high[0]} IS NULL OR NOT {exceeds_high})"
        )
    # Pad features that have fewer searches by repeating their bounds.
    rows = [
        (feature_no, *itertools.islice(itertools.cycle(row), len(fields)))
        for feature_no, row in bounds.items()
    ]
    bounds_df = create_local_df(
        values.sparkSession, rows, ", ".join(["feature_no int", *fields])
    )
    return (
        values.join(F.broadcast(bounds_df), "feature_no")
        .filter(" OR ".join(predicates))
        .select(values.columns)
    )


class _PivotIndex:
    """Binary search index over one pivot column, with ties broken by a row's pivot rank on the later columns.

    Spark has no built-in binary search, and one built from expressions is up to ten times slower.
    """

    def __init__(
        self, pivots: np.ndarray, tiebreakers: np.ndarray | int, tie_range: int
    ) -> None:
        self.rising = np.sort(pivots)
        self.tie_range = tie_range
        self.marks = np.sort(self._marks(pivots, tiebreakers))

    def _marks(self, values: np.ndarray, tiebreakers: np.ndarray | int) -> np.ndarray:
        """Encode each row as an integer sort key that preserves its order relative to the pivots."""
        num_smaller = self.rising.searchsorted(values)
        is_tied = (
            self.rising.take(num_smaller, mode="clip") == values
            if len(self.rising)
            else False
        )
        return num_smaller * self.tie_range + tiebreakers * is_tied

    def pivots_before(
        self, values: np.ndarray, tiebreakers: np.ndarray | int
    ) -> np.ndarray:
        """Count the pivots that sort strictly before each row."""
        return self.marks.searchsorted(self._marks(values, tiebreakers))


def _search_key_pivots(
    key_indexes: Sequence[_PivotIndex], keys: Sequence[pa.Array]
) -> np.ndarray | int:
    """Count the pivots before each row by its trailing keys. ``key_indexes`` has one index per key, last key first."""
    key_ranks = 0
    for index, key in zip(key_indexes, reversed(keys)):
        key_ranks = index.pivots_before(key.to_numpy(zero_copy_only=False), key_ranks)
    return key_ranks


def _smallest_distinct_values(values: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` smallest distinct finite values, padded with NaN if there are fewer."""
    smallest = np.unique(values[np.isfinite(values)].astype(float))[:count]
    return np.append(smallest, np.full(count - len(smallest), np.nan))


@dataclass(frozen=True, eq=False)
class BlockHistogram:
    """Per-feature ``block_sizes``, plus the ``_smallest_distinct_values`` of tracked features by feature number."""

    block_sizes: np.ndarray
    lowest: dict[int, np.ndarray]


@dataclass(frozen=True, eq=False)
class Pivots:
    """Input rows (``vector``, ``label`` and key columns) and their pivots' ``values`` and ``keys``, sorted by key."""

    rows: DataFrame
    values: np.ndarray
    keys: pa.Table

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        features: Features,
        keys: Sequence[str],
        label: str = "",
        num_pivots: int | None = None,
    ) -> "Pivots":
        """Sample about ``num_pivots`` pivots, by default a small multiple of the square root of the row count.

        ``keys`` must be non-null and uniquely identify a row. ``label`` is only required for ``label_counts``.
        """
        key_names = [f"key_{i}" for i in range(len(keys))]
        rows = df.selectExpr(
            f"{feature_vector_expr(features)} AS vector",
            f"{quoted(label) if label else 'true'} AS label",
            *(f"{quoted(key)} AS {name}" for key, name in zip(keys, key_names)),
        ).filter("vector IS NOT NULL")
        row_count = max(1, rows.count())
        sample_size = min(
            num_pivots or 4 * math.sqrt(row_count),
            MAX_PIVOT_VALUES / len(features),
            row_count,
        )
        sample = (
            rows.sample(sample_size / row_count, seed=0)
            .toArrow()
            .sort_by([(name, "ascending") for name in key_names])
        )
        return cls(
            rows,
            to_matrix(sample["vector"].combine_chunks(), len(features)).T,
            sample.select(key_names),
        )

    def distinct_seen(self, feature_no: int) -> int:
        """Count a feature's distinct finite pivot values, a lower bound on its cardinality."""
        values = self.values[feature_no]
        return len(np.unique(values[np.isfinite(values)]))

    def tally(self, num_distinct: int = 0) -> BlockHistogram:
        """Count the rows per block.

        The same scan collects the ``num_distinct`` smallest distinct values of each feature whose pivots have fewer.
        """
        count_blocks = self._block_counter()
        num_features = len(self.values)
        num_blocks = len(self.keys) + 1
        tracked_features = [
            feature_no
            for feature_no in range(num_features)
            if self.distinct_seen(feature_no) < num_distinct
        ]

        # These arrays have one row per feature: its block sizes, followed by its smallest distinct values.
        def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
            summary = np.hstack(
                [count_blocks(batch), np.zeros((num_features, num_distinct))]
            )
            values = to_matrix(batch["vector"], num_features)
            for feature_no in tracked_features:
                summary[feature_no, num_blocks:] = _smallest_distinct_values(
                    values[:, feature_no], num_distinct
                )
            return summary

        def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            if not left[:, :num_blocks].any():
                return right
            summary = left + right
            for feature_no in tracked_features:
                candidates = np.append(
                    left[feature_no, num_blocks:], right[feature_no, num_blocks:]
                )
                summary[feature_no, num_blocks:] = _smallest_distinct_values(
                    candidates, num_distinct
                )
            return summary

        shape = (num_features, num_blocks + num_distinct)
        merged = aggregate_arrays(
            self.rows,
            lambda batches: reduce(merge, map(summarize_batch, batches)),
            shape,
            merge,
        )
        return BlockHistogram(
            merged[:, :num_blocks].astype(np.int64),
            dict(zip(tracked_features, merged[tracked_features, num_blocks:])),
        )

    def rows_at(
        self, histogram: BlockHistogram, choose_ranks: Callable[[int], Sequence[int]]
    ) -> list[list[tuple]]:
        """Return each feature's value and keys at the 1-based ranks that ``choose_ranks`` gives for its value count."""
        order = ["value", *self.keys.column_names]
        values = unpivot_features(
            self.rows, ArrayFeatures("vector", len(self.values)), self.keys.column_names
        )
        bound_type = values.select(*order).schema.simpleString()
        search_rows = list(self._searches(histogram, choose_ranks))
        schema = f"feature_no int, rank_no int, place bigint, size bigint, low {bound_type}, high {bound_type}"
        # Safe to broadcast: there are only a few searches per feature.
        searches = Lookup(
            create_local_df(self.rows.sparkSession, search_rows, schema),
            len(search_rows),
            fits_broadcast=True,
        )
        candidates_df = _filter_to_search_bounds(
            values.filter("value IS NOT NULL"), order, search_rows
        )
        matched_df = rows_at_places(
            candidates_df, ["feature_no"], order, searches, BLOCK_ROWS
        )
        rows_by_feature = [[] for _ in self.values]
        for feature_no, _, *row in sorted(matched_df.collect()):
            rows_by_feature[feature_no].append(tuple(row))
        return rows_by_feature

    def label_counts(self) -> DataFrame:
        """Compute the row count ``label_rows`` per ``feature_no``, ``block`` and non-null ``label`` in one scan."""
        count_blocks = self._block_counter()

        def count_by_label(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes_by_label = defaultdict(int)
            for batch in batches:
                for label in batch["label"].unique():
                    sizes_by_label[label] += count_blocks(
                        batch.filter(pc.equal(batch["label"], label))
                    )
            for label, sizes in sizes_by_label.items():
                feature_nos, blocks = (
                    indices.astype(np.int32) for indices in sizes.nonzero()
                )
                columns = [
                    feature_nos,
                    blocks,
                    pa.repeat(label, len(blocks)),
                    sizes[feature_nos, blocks],
                ]
                yield pa.record_batch(columns, ["feature_no", "block", "label", "size"])

        schema = f"feature_no int, block int, label {dict(self.rows.dtypes)['label']}, size bigint"
        partial_counts = self.rows.mapInArrow(count_by_label, schema)
        return aggregate(
            partial_counts, ["feature_no", "block", "label"], "sum(size) AS label_rows"
        )

    def _searches(
        self, histogram: BlockHistogram, choose_ranks: Callable[[int], Sequence[int]]
    ) -> Iterator[tuple]:
        """Yield (feature number, rank number, position in block, block size, low pivot, high pivot) per chosen rank."""
        keys = list(zip(*self.keys.to_pydict().values()))
        for feature_no, (values, sizes) in enumerate(
            zip(self.values, histogram.block_sizes)
        ):
            sort_order = values.argsort(kind="stable")
            sort_order, block_ends = (
                sort_order[np.isfinite(values[sort_order])],
                sizes.cumsum(),
            )
            for rank_no, rank in enumerate(
                choose_ranks(int(block_ends[-1])) if block_ends[-1] else []
            ):
                block = block_ends.searchsorted(rank)
                low, high = (
                    (
                        (float(values[sort_order[i]]), *keys[sort_order[i]])
                        if 0 <= i < len(sort_order)
                        else None
                    )
                    for i in (block - 1, block)
                )
                yield feature_no, rank_no, int(
                    rank - block_ends[block] + sizes[block]
                ), int(sizes[block]), low, high

    def _block_counter(self) -> Callable[[pa.RecordBatch], np.ndarray]:
        """Build an executor-side function that counts each feature's values by block (number of preceding pivots)."""
        num_blocks, key_indexes = len(self.keys) + 1, []
        for key in reversed(self.keys.columns):
            key_indexes.append(
                _PivotIndex(
                    key.to_numpy(),
                    _search_key_pivots(key_indexes, self.keys.columns),
                    num_blocks,
                )
            )
        finite_positions = [
            np.flatnonzero(np.isfinite(values)) for values in self.values
        ]
        feature_indexes = [
            _PivotIndex(values[positions], positions, num_blocks)
            for values, positions in zip(self.values, finite_positions)
        ]

        def count_blocks(batch: pa.RecordBatch) -> np.ndarray:
            key_ranks = _search_key_pivots(key_indexes, batch.columns)
            sizes = [
                np.bincount(
                    index.pivots_before(values, key_ranks),
                    np.isfinite(values),
                    num_blocks,
                )
                for index, values in zip(
                    feature_indexes,
                    to_matrix(batch["vector"], len(feature_indexes)).T.copy(),
                )
            ]
            return np.array(sizes, np.int64)

        return count_blocks
