"""Feature ranking against a class label using entropy, information gain and gain ratio."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelmill.functions.numeric import EPSILON
from modelmill.functions.sql import (
    aggregate,
    format_column_list,
    literal,
    over_clause,
    quoted,
    with_columns,
)
from modelmill.operators.binning import QuantileBins, bin_large_series, bin_small_series
from modelmill.operators.features import (
    Features,
    feature_name_expr,
    unpivot_features,
    fill_absent_features,
)
from modelmill.operators.joins import group_sizes, split_by_group_size
from modelmill.operators.order_statistics import Pivots
from modelmill.workspace import checkpoint

# Round scores before comparing them so that floating-point noise does not break ties.
DECIMALS = 12
# Groups with more rows than this are distributed across the cluster instead of processed in one task.
TASK_ROWS = 20_000
# Smaller groups share tasks, each of which sorts about this many feature values.
TASK_VALUES = 1 << 20
# Histogram resolution of the approximate ranking.
BLOCKS_PER_BIN = 100

_EMPTY_SCORE_DEFAULTS = {
    "row_count": 0,
    "label_entropy": 0.0,
    "split_info": 0.0,
    "info_gain": 0.0,
    "gain_ratio": 0.0,
}


def information_scores(counts: DataFrame, series: Sequence[str]) -> DataFrame:
    """Score each series from a contingency table of ``cell_rows`` per series, ``bin`` and ``label``.

    Returns ``row_count``, ``label_entropy``, ``split_info`` (the entropy of the bins), ``info_gain`` and
    ``gain_ratio`` (``info_gain / split_info``, or 0 for a single bin). Entropies are in bits.
    """
    cells = with_columns(
        counts, bin_rows=f"sum(cell_rows) {over_clause([*series, 'bin'])}"
    )
    # Cells with equal counts contribute equally. Merging them keeps a series small even if it has very many bins.
    merged_cells = aggregate(
        cells, [*series, "label", "cell_rows", "bin_rows"], "sum(cell_rows) AS weight"
    )
    marginals = with_columns(
        merged_cells,
        total=f"sum(weight) {over_clause(series)}",
        label_rows=f"sum(weight) {over_clause([*series, 'label'])}",
    )
    p_label = f"(label_rows / total + {literal(EPSILON)})"
    p_bin = f"(bin_rows / total + {literal(EPSILON)})"
    p_label_given_bin = f"(cell_rows / bin_rows + {literal(EPSILON)})"
    entropies = aggregate(
        marginals,
        series,
        "sum(weight) AS row_count",
        "bool_or(bin_rows < total) AS divides",
        f"-{_weighted_mean_log2_expr(p_label)} AS of_label",
        f"-{_weighted_mean_log2_expr(p_bin)} AS of_bins",
        f"{_weighted_mean_log2_expr(f'{p_label_given_bin} / {p_label}')} AS gain",
    )
    return entropies.selectExpr(
        *map(quoted, series),
        "row_count",
        f"round(of_label, {DECIMALS}) AS label_entropy",
        f"round(of_bins, {DECIMALS}) AS split_info",
        f"round(gain, {DECIMALS}) AS info_gain",
        f"IF(divides, round(try_divide(gain, of_bins), {DECIMALS}), 0D) AS gain_ratio",
    )


def _weighted_mean_log2_expr(value_expr: str) -> str:
    """Build a row-weighted mean of log2. The fixed-point sum is order-independent, so equal counts always tie."""
    resolution = literal(2.0**-56)
    return f"(sum(bigint(rint(weight / total * log2({value_expr}) / {resolution}))) * {resolution})"


def with_feature_rank(
    scores: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each feature's 1-based rank in its group as ``rating_no``, by descending score and then feature order."""
    entry_expr = f"struct(-{quoted(score)}, feature_no, struct({format_column_list(scores.columns)}) AS scored)"
    rankings = aggregate(
        scores, by, f"sort_array(collect_list({entry_expr})) AS rating"
    )
    exploded_df = rankings.selectExpr("posexplode(rating.scored) AS (place, scored)")
    return exploded_df.selectExpr("scored.*", "place + 1 AS rating_no")


def _filter_labelled_rows(df: DataFrame, label: str) -> DataFrame:
    """Keep rows with a non-null label, copying it to ``_label`` to avoid name collisions when unpivoting."""
    return with_columns(df, _label=quoted(label)).filter("_label IS NOT NULL")


def _unpivot_labelled_features(
    df: DataFrame, features: Features, label: str, keep: Sequence[str] = ()
) -> DataFrame:
    return unpivot_features(
        _filter_labelled_rows(df, label), features, ["_label", *keep]
    ).filter("value IS NOT NULL")


def _contingency_counts(binned_df: DataFrame, series: Sequence[str]) -> DataFrame:
    return aggregate(
        binned_df, [*series, "bin", "_label"], "count(*) AS cell_rows"
    ).withColumnRenamed("_label", "label")


def score_categorical_features(
    df: DataFrame, features: Features, label: str
) -> DataFrame:
    """Score and rank numerically encoded categorical features, treating each distinct value as a bin."""
    categories = _unpivot_labelled_features(df, features, label).withColumnRenamed(
        "value", "bin"
    )
    scores = information_scores(
        _contingency_counts(categories, ["feature_no"]), ["feature_no"]
    )
    return with_feature_rank(
        fill_absent_features(scores, features, **_EMPTY_SCORE_DEFAULTS), "gain_ratio"
    )


def rank_features(
    df: DataFrame,
    features: Features,
    label: str,
    keys: Sequence[str],
    bins: int,
    keep_codes: bool = False,
) -> DataFrame:
    """Discretize the features with ``QuantileBins``, then score them and rank them by gain ratio.

    The input is scanned several times but never shuffled, so cache or persist it if it is expensive to compute.
    """
    labelled_df = _filter_labelled_rows(df, label)
    binned_df = QuantileBins.fit(
        labelled_df, features, keys, bins, keep_codes
    ).binned_values(labelled_df, ["_label"])
    # Each feature has only a few cells, so a single shuffle by feature covers every scoring step.
    counts = _contingency_counts(binned_df, ["feature_no"]).repartition("feature_no")
    scores = information_scores(counts, ["feature_no"])
    return with_feature_rank(
        fill_absent_features(scores, features, **_EMPTY_SCORE_DEFAULTS), "gain_ratio"
    )


def rank_features_by_group(
    df: DataFrame,
    features: Features,
    label: str,
    keys: Sequence[str],
    bins: int,
    by: Sequence[str],
) -> DataFrame:
    """Rank the features independently within each group. Small groups share tasks; large groups span many tasks."""
    series, keep = [*by, "feature_no"], [*by, *keys]
    sizes = checkpoint(group_sizes(df, by))
    small_groups, large_groups = split_by_group_size(df, by, TASK_ROWS, sizes)
    num_tasks = _estimate_task_count(sizes, features)
    values = _unpivot_labelled_features(
        small_groups.repartition(num_tasks, *map(quoted, by)), features, label, keep
    )
    counts = _contingency_counts(bin_small_series(values, series, keys, bins), series)
    if large_groups is not None:
        binned_df = bin_large_series(
            _unpivot_labelled_features(large_groups, features, label, keep),
            series,
            keys,
            bins,
            TASK_ROWS,
        )
        counts = counts.unionByName(_contingency_counts(binned_df, series)).repartition(
            num_tasks, *map(quoted, by)
        )
    scores = with_columns(
        information_scores(counts, series), feature=feature_name_expr(features)
    )
    return with_feature_rank(scores, "gain_ratio", by)


def _estimate_task_count(sizes: DataFrame, features: Features) -> int:
    """Estimate the number of tasks needed to sort and score whole groups.

    Large groups are only scored in these tasks, so each counts as ``TASK_ROWS`` rows. Spark would size the
    partitions by shuffled rows, but each row is unpivoted into one row per feature before the sort.
    """
    row_count = sizes.selectExpr(
        f"coalesce(sum(least(_rows, {TASK_ROWS})), 0)"
    ).first()[0]
    return max(
        sizes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count * len(features) / TASK_VALUES),
    )


def rank_features_approx(
    df: DataFrame, features: Features, label: str, keys: Sequence[str], bins: int
) -> DataFrame:
    """Approximate ``rank_features`` with one counting pass over the values instead of three passes.

    Labels are counted in small blocks of each feature's sort order. Only blocks that span a bin boundary introduce
    error; their counts are split proportionally between the bins.
    """
    pivots = Pivots.draw(
        _filter_labelled_rows(df, label), features, keys, label, bins * BLOCKS_PER_BIN
    )
    blocks = with_columns(
        pivots.label_counts().repartition("feature_no"),
        block_rows=f"sum(label_rows) {over_clause(['feature_no', 'block'])}",
        block_end=f"sum(label_rows) {over_clause(['feature_no'], 'block')}",
        total=f"sum(label_rows) {over_clause(['feature_no'])}",
    )
    bin_start = f"IF(bin = 0, 0, bin * (total - 1) DIV {bins} + 1)"
    bin_end = f"(bin + 1) * (total - 1) DIV {bins} + 1"
    overlap_expr = (
        f"least(block_end, {bin_end}) - greatest(block_end - block_rows, {bin_start})"
    )
    overlaps = with_columns(
        with_columns(blocks, bin=f"explode(sequence(0, {bins - 1}))"),
        overlap=overlap_expr,
    )
    prorated_count_expr = "sum(overlap / block_rows * label_rows) AS cell_rows"
    counts = aggregate(
        overlaps.filter("overlap > 0"),
        ["feature_no", "bin", "label"],
        prorated_count_expr,
    )
    scores = with_columns(
        information_scores(counts, ["feature_no"]), row_count="bigint(rint(row_count))"
    )
    return with_feature_rank(
        fill_absent_features(scores, features, **_EMPTY_SCORE_DEFAULTS), "gain_ratio"
    )
