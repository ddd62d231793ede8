"""Equal-frequency (quantile) binning.

Given n sorted values, with ties broken by the row keys, rank r maps to bin ``max(0, ceil(q(r-1)/(n-1)) - 1)`` of q.
This equals the number of *cut points*, the rows at ranks ``floor(j(n-1)/q) + 1``, that precede it. Only q-1 rows per
feature therefore need to be found; after that, binning is a per-row comparison and needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.numeric import is_finite
from modelmill.functions.sql import (
    aggregate,
    tuple_greater_than,
    format_column_list,
    literal,
    over_clause,
    quoted,
    with_columns,
)
from modelmill.operators.features import (
    Features,
    unpivot_features,
    feature_vector_expr,
    fill_absent_features,
)
from modelmill.operators.joins import Lookup
from modelmill.operators.order_statistics import Pivots, BlockHistogram, rows_at_places
from modelmill.workspace import run_in_parallel, create_local_df


@dataclass(frozen=True)
class QuantileBins:
    """Per-feature cut points as ``(value, *keys)`` tuples, with the indices of categorical features in ``codes``."""

    features: Features
    keys: Sequence[str]
    count: int
    cuts: list[list[tuple]]
    codes: list[int] | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Features,
        keys: Sequence[str],
        num_bins: int,
        keep_codes: bool = False,
    ) -> "QuantileBins":
        """Compute exact cut points. ``keys`` must uniquely identify each row.

        With ``keep_codes``, a feature with at most ``num_bins`` distinct values is treated as categorical: its
        bin is its value, truncated toward zero.
        """
        if num_bins < 2:
            raise ValueError(f"at least two bins are needed, not {num_bins}")
        pivots = Pivots.draw(df, features, keys)
        histogram = pivots.tally(num_bins + 1 if keep_codes else 0)
        cuts, categorical_indices = run_in_parallel(
            df.sparkSession,
            lambda: pivots.rows_at(
                histogram,
                lambda n: [i * (n - 1) // num_bins + 1 for i in range(1, num_bins)],
            ),
            lambda: (
                _low_cardinality_features(histogram, num_bins) if keep_codes else None
            ),
        )
        return cls(features, keys, num_bins, cuts, categorical_indices)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``bins``, an array with each feature's bin, or null where its value is missing."""
        schema, rows = self._rules(df)
        rules_expr = f"CAST({literal(rows)} AS ARRAY<STRUCT<{schema}>>)"
        bin_expr = self._bin("_rule.")
        if self.codes is not None:
            bin_expr = f"IF(_rule.is_code, try_cast(value AS BIGINT), {bin_expr})"
        bin_expr = f"IF({is_finite('value')}, {bin_expr}, NULL)"
        array_expr = f"zip_with({feature_vector_expr(self.features)}, {rules_expr}, (value, _rule) -> {bin_expr})"
        return with_columns(df, bins=array_expr)

    def binned_values(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Like ``transform``, but in long format: one row with ``feature_no`` and ``bin`` per non-missing value."""
        schema, rows = self._rules(df)
        indexed_rows = [(feature_no, *row) for feature_no, row in enumerate(rows)]
        rules_df = create_local_df(
            df.sparkSession, indexed_rows, f"feature_no int, {schema}"
        )
        long_df = unpivot_features(
            df, self.features, sorted({*id_columns, *self.keys})
        ).filter("value IS NOT NULL")
        bin_expr = f"IF(is_code, try_cast(value AS BIGINT), {self._bin('')}) AS bin"
        return long_df.join(F.broadcast(rules_df), "feature_no").selectExpr(
            *map(quoted, id_columns), "feature_no", bin_expr
        )

    def _cut_names(self) -> list[list[str]]:
        return [
            [f"cut_{cut_no}_{i}" for i in range(1 + len(self.keys))]
            for cut_no in range(self.count - 1)
        ]

    def _rules(self, df: DataFrame) -> tuple[str, list[tuple]]:
        """Return a DDL schema and one flat row per feature, holding its categorical flag and cut points."""
        dtypes = ["double", *(dict(df.dtypes)[key] for key in self.keys)]
        fields = [
            f"{name} {dtype}"
            for cut in self._cut_names()
            for name, dtype in zip(cut, dtypes)
        ]
        rows = [
            (feature_no in (self.codes or []), *(sum(cuts, ()) or [None] * len(fields)))
            for feature_no, cuts in enumerate(self.cuts)
        ]
        return ", ".join(["is_code boolean", *fields]), rows

    def _bin(self, prefix: str) -> str:
        sort_key = ["value", *map(quoted, self.keys)]
        conditions = [
            tuple_greater_than(sort_key, [prefix + name for name in cut])
            for cut in self._cut_names()
        ]
        return f"CASE {' '.join(f'WHEN NOT {cond} THEN {i}' for i, cond in enumerate(conditions))} ELSE {len(conditions)} END"


def _low_cardinality_features(
    histogram: BlockHistogram, max_distinct: int
) -> list[int]:
    """Return indices of features with at most ``max_distinct`` distinct values. The histogram must track one more."""
    return [
        feature_no
        for feature_no, lowest in histogram.lowest.items()
        if math.isnan(lowest[max_distinct])
    ]


def bin_small_series(
    long_df: DataFrame,
    series_columns: Sequence[str],
    keys: Sequence[str],
    num_bins: int,
) -> DataFrame:
    """Add a per-series ``bin`` to non-null values in long format. Each series must fit in a single task."""
    order_by = format_column_list(["value", *keys])
    series_window = over_clause(
        series_columns,
        f"{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    rank_expr = f"bigint(row_number() {over_clause(series_columns, order_by)})"
    ranked_df = with_columns(
        long_df, rank_no=rank_expr, series_rows=f"count(*) {series_window}"
    )
    return with_columns(
        ranked_df,
        bin=f"int(IF(rank_no = 1, 0, ({num_bins} * (rank_no - 1) - 1) DIV (series_rows - 1)))",
    )


def bin_large_series(
    long_df: DataFrame,
    series_columns: Sequence[str],
    keys: Sequence[str],
    num_bins: int,
    max_rows: int,
) -> DataFrame:
    """Bin series of any size without shuffling the input. At most ``max_rows`` rows around each cut are sorted."""
    sort_columns = ["value", *keys]
    null_bound = f"IF(false, first(struct({format_column_list(sort_columns)})), NULL)"
    sizes_df = aggregate(
        long_df,
        series_columns,
        "count(*) AS size",
        f"{null_bound} AS low",
        f"{null_bound} AS high",
    )
    cut_indices_df = with_columns(
        sizes_df, rank_no=f"explode(sequence(1, {num_bins - 1}))"
    )
    target_ranks = Lookup.of(
        with_columns(cut_indices_df, place=f"rank_no * (size - 1) DIV {num_bins} + 1"),
        likely_small=True,
    )
    cuts_df = rows_at_places(
        long_df, series_columns, sort_columns, target_ranks, max_rows
    )
    pivot_exprs = (
        f"max(IF(rank_no = {i}, struct({format_column_list(sort_columns)}), NULL)) AS _cut_{i}"
        for i in range(1, num_bins)
    )
    cut_lookup = Lookup.of(
        aggregate(cuts_df, series_columns, *pivot_exprs), likely_small=True
    )
    sort_key = [quoted(name) for name in sort_columns]
    above_cut_exprs = (
        f"int({tuple_greater_than(sort_key, [f'_cut_{i}.{name}' for name in sort_key])})"
        for i in range(1, num_bins)
    )
    return with_columns(
        cut_lookup.attach(long_df, series_columns), bin=" + ".join(above_cut_exprs)
    )


def approximate_quantile_cuts(
    df: DataFrame, features: Features, num_bins: int, accuracy: int = 2000
) -> DataFrame:
    """Compute ``value_count`` and a ``cuts`` array per feature in one pass, using a mergeable quantile sketch.

    Each cut point is an observed feature value with a rank error of at most ``value_count / accuracy``.
    """
    probabilities = literal([cut_no / num_bins for cut_no in range(1, num_bins)])
    quantiles_df = aggregate(
        unpivot_features(df, features),
        ["feature_no"],
        "count(value) AS value_count",
        f"percentile_approx(value, {probabilities}, {accuracy}) AS cuts",
    )
    return fill_absent_features(quantiles_df, features, value_count=0)
