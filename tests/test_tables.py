"""Tests for cleaning, profiling and scaling on small DataFrames with known expected results."""

import math

import pytest

from modelmill.datasets import wine
from modelmill.operators.cleaning import (
    CodeDomain,
    deduplicate_rows,
    repair_codes,
    union_sources,
)
from modelmill.operators.profiling import (
    distinct_counts,
    approximate_distinct_counts,
    missing_counts,
    compute_modes,
)
from modelmill.operators.scaling import SCALER_SCHEMA, Scaler
from modelmill.workspace import create_local_df


def column(spark, values, data_type="double"):
    return create_local_df(spark, enumerate(values), f"key bigint, x {data_type}")


def test_sources_are_unioned_by_name_and_deduplicated_separately(spark):
    red_df = create_local_df(spark, [(1, 2.0, None)], "key bigint, a double, b double")
    white_df = create_local_df(spark, [(2.0, 2), (2.0, 3)], "a double, key bigint")
    deduplicated_df = deduplicate_rows(
        union_sources({0: red_df, 1: white_df}, "color"), ["a", "b", "color"], "key"
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, 2.0, None, 0, 1),
        (2, 2.0, None, 1, 2),
    ]


def test_deduplication_treats_missing_values_as_equal(spark):
    df = column(spark, [math.nan, None, -math.inf, -0.0, 0.0]).selectExpr(
        "*", "nullif(key, 0) AS note"
    )
    assert sorted(deduplicate_rows(df, ["x"], "key", carry=["note"]).collect()) == [
        (0, None, None, 3),
        (3, 3, 0.0, 2),
    ]


@pytest.mark.parametrize(
    ("codes", "expected"),
    [
        ([2, 2, 1, 1, 9], [2, 2, 1, 1, 1]),
        ([0, 0, 0, 1, None], [0, 0, 0, 1, 0]),
        ([None, None], [None, None]),
    ],
)
def test_invalid_codes_are_imputed_with_mode(spark, codes, expected):
    repaired = repair_codes(
        column(spark, codes, "int"),
        [CodeDomain("x", [1, 2]), CodeDomain("absent", [1], 1)],
    )
    assert sorted(repaired.collect()) == [
        (key, new, new != old) for key, (old, new) in enumerate(zip(codes, expected))
    ]


def test_quality_scores_are_binned_into_classes(spark):
    scores_df = column(spark, [4, 4.5, 6, 6.5, None, math.nan]).withColumnRenamed(
        "x", "quality"
    )
    assert [
        row.quality_class for row in wine.with_quality_class(scores_df).collect()
    ] == [0, 1, 1, 2, None, None]


@pytest.mark.parametrize("values", [[], [None, math.nan]])
def test_profiles_include_empty_and_all_missing_columns(spark, values):
    df = column(spark, values)
    assert missing_counts(df, ["x"]).collect() == [("x", 0, len(values), len(values))]
    assert distinct_counts(df, ["x"]).collect() == [(0, "x", 0)]
    assert compute_modes(df, ["x"]).collect() == [(0, "x", None, 0)]


def test_approximate_distinct_counts_ignore_order_and_duplicates(spark):
    def estimate_distinct(num_rows, num_partitions):
        df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "id % 100000 AS x"
        )
        return approximate_distinct_counts(df, ["x"], by=[]).first().distinct_estimate

    assert (
        estimate_distinct(100_000, 1)
        == estimate_distinct(300_000, 7)
        == pytest.approx(100_000, rel=0.04)
    )


@pytest.mark.parametrize(
    ("train", "expected"), [([1, 3, None], 5.0), ([5, 5], 2.0), ([0.1] * 7, 6.9)]
)
def test_scaler_uses_population_stddev_or_one_for_constant_column(
    spark, train, expected
):
    scaler_df = Scaler.fit(column(spark, train), ["x"]).table(spark, "model")
    scaler = Scaler.load(scaler_df, "model")
    scaled_expr = scaler.scaled("x")
    assert column(spark, [7]).selectExpr(
        scaled_expr, scaler.restored(scaled_expr, "x")
    ).first() == (expected, 7.0)


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([("other", "x", 0, 0.0, 1.0)], "no scaler is stored"),
        ([("model", "x", 0, 0.0, 1.0)], "no row for the target 'y'"),
        (
            [("model", "x", 0, 0.0, 0.0), ("model", "y", None, 0.0, 1.0)],
            "no usable mean and deviation for 'x'",
        ),
        ([("model", "x", 0, 0.0, 1.0), ("model", "x", 1, 0.0, 1.0)], "twice"),
    ],
)
def test_load_rejects_invalid_scaler(spark, rows, message):
    with pytest.raises(ValueError, match=message):
        Scaler.load(create_local_df(spark, rows, SCALER_SCHEMA), "model", target="y")


def test_input_number_ties_are_broken_by_name_unless_disallowed(spark):
    df = create_local_df(
        spark,
        [("model", name, i, 0.0, 1.0) for name, i in zip("cba", [0, 5, 5])],
        SCALER_SCHEMA,
    )
    assert Scaler.load(df, "model").inputs == ["c", "a", "b"]
    with pytest.raises(ValueError, match="twice"):
        Scaler.load(df, "model", allow_ties=False)
