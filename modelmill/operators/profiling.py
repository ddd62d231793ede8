"""Column profiling. Each profile takes one scan, with partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.numeric import finite_or_null, is_finite
from modelmill.functions.sql import aggregate, over_clause, quoted
from modelmill.operators.features import (
    Features,
    feature_name_expr,
    unpivot_features,
    fill_absent_features,
)


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``missing_count`` along with the total ``row_count``."""
    finite_count_exprs = ", ".join(
        f"count_if({is_finite(quoted(name))})" for name in columns
    )
    totals = df.selectExpr(
        "count(*) AS row_count", f"array({finite_count_exprs}) AS present"
    )
    return totals.selectExpr(
        "row_count", "posexplode(present) AS (column_no, value_count)"
    ).selectExpr(
        f"{feature_name_expr(columns, 'column_no')} AS column_name",
        "column_no",
        "row_count",
        "row_count - value_count AS missing_count",
    )


def class_shares(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each class's ``row_count`` and its ``share`` of the group's labelled rows."""
    counts = aggregate(
        df.filter(f"{quoted(label)} IS NOT NULL"), [*by, label], "count(*) AS row_count"
    )
    total = (
        F.expr(f"sum(row_count) {over_clause(by)}")
        if by
        else counts.selectExpr("sum(row_count)").scalar()
    )
    return counts.withColumn("share", F.col("row_count") / total)


def distinct_counts(df: DataFrame, features: Features) -> DataFrame:
    """Return each feature's exact ``distinct_count``, excluding missing values."""
    counts = aggregate(
        unpivot_features(df, features),
        ["feature_no"],
        "count(DISTINCT value) AS distinct_count",
    )
    return fill_absent_features(counts, features, distinct_count=0)


def approximate_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], log_size: int = 13
) -> DataFrame:
    """Return a ``distinct_estimate`` per group and column from a theta sketch of the ``2 ** log_size`` smallest hashes.

    The count is exact up to that many values; beyond that, the standard error is 1.1% at the default size. The
    estimate depends only on the set of values, not on row order or duplicates.
    """
    value_exprs = [finite_or_null(quoted(name)) for name in columns]
    estimate_exprs = ", ".join(
        f"theta_sketch_estimate(theta_sketch_agg({value}, {log_size}))"
        for value in value_exprs
    )
    estimates = aggregate(df, by, f"array({estimate_exprs}) AS estimates")
    exploded_df = estimates.selectExpr(
        *map(quoted, by), "posexplode(estimates) AS (feature_no, distinct_estimate)"
    )
    return exploded_df.selectExpr(
        *map(quoted, by),
        f"{feature_name_expr(columns)} AS feature",
        "distinct_estimate",
    )


def compute_modes(df: DataFrame, features: Features) -> DataFrame:
    """Return each feature's most frequent value ``mode_value`` and its ``mode_count``. Ties go to the smallest."""
    values = unpivot_features(df, features).filter("value IS NOT NULL")
    counts = aggregate(values, ["feature_no", "value"], "count(*) AS copies")
    top_values = aggregate(
        counts, ["feature_no"], "min(struct(-copies AS rarity, value)) AS best"
    )
    modes = top_values.selectExpr(
        "feature_no", "best.value AS mode_value", "-best.rarity AS mode_count"
    )
    return fill_absent_features(modes, features, mode_count=0)
