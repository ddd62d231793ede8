"""Tests for ranking, binning, correlation and feature scoring on small tables with known results."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.datasets import credit, wine
from modelmill.operators import order_statistics, partials, rating
from modelmill.operators.binning import QuantileBins
from modelmill.operators.correlation import compute_correlations
from modelmill.plans import features, profiles
from modelmill.plans.sql import load_statement
from modelmill.workspace import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas, load, run_sql, write_rows


def compute_bins(spark, values, num_bins, keep_codes=False):
    df = create_local_df(spark, enumerate(values), "key bigint, `a b.c` double")
    binned_df = QuantileBins.fit(
        df, ["a b.c"], ["key"], num_bins, keep_codes
    ).transform(df)
    return [row.bins[0] for row in binned_df.orderBy("key").collect()]


@pytest.mark.parametrize(
    ("values", "count", "keep_codes", "expected"),
    [
        ([1, 2, 3, 4, 5, 6], 4, False, [0, 0, 1, 2, 3, 3]),
        ([5] * 10, 4, False, [0, 0, 0, 1, 1, 2, 2, 3, 3, 3]),
        ([7, 6, 5, 4, 3, 2, 1], 5, True, [4, 4, 3, 2, 1, 0, 0]),
        ([-1.9, 0.1, 0.9, None], 5, True, [-1, 0, 0, None]),
        ([0.0, -0.0, math.nan, math.inf], 2, False, [0, 1, None, None]),
        ([3], 4, False, [0]),
        ([None, math.nan], 4, True, [None, None]),
        ([], 4, False, []),
    ],
)
def test_assigns_expected_bins(spark, values, count, keep_codes, expected):
    assert compute_bins(spark, values, count, keep_codes) == expected


def test_categorical_detection_counts_rare_values(spark):
    assert compute_bins(spark, [0] * 3000 + [1, 2, 3, 9], 5, keep_codes=True)[-1] == 9
    assert (
        compute_bins(spark, [0] * 3000 + [1, 2, 3, 4, 9], 5, keep_codes=True)[-1] == 4
    )


def test_categorical_detection_needs_no_extra_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_local_df(
        spark,
        [(key, key % 3, key / 7) for key in range(500)],
        "key bigint, code int, measure double",
    )
    bins = QuantileBins.fit(
        df.mapInArrow(count_rows, df.schema),
        ["code", "measure"],
        ["key"],
        4,
        keep_codes=True,
    )
    assert bins.codes == [0]
    # One scan each for the row count, the pivots, the blocks and the rows at the cut points.
    assert rows_read.value == 4 * 500


def test_categorical_detection_spans_partitions_and_ignores_missing_values(
    spark, monkeypatch, session_setting
):
    monkeypatch.setattr(partials, "FAN_IN", 2)
    monkeypatch.setattr(order_statistics, "MAX_PIVOT_VALUES", 20)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rare_values = {
        "three": {100: 2.0, 900: 3.0},
        "four": {100: 2.0, 500: -3.0, 900: 4.0},
        "with_gaps": {
            0: None,
            100: math.nan,
            300: math.inf,
            400: -math.inf,
            500: 0.0,
            700: -0.0,
            900: 2.0,
        },
    }
    rows = [
        (key, *(values.get(key, 1.0) for values in rare_values.values()), None)
        for key in range(1000)
    ]
    df = create_local_df(
        spark,
        rows * 2,
        "key bigint, three double, four double, with_gaps double, absent double",
    )
    assert QuantileBins.fit(
        df.repartition(9), [*rare_values, "absent"], ["key"], 3, keep_codes=True
    ).codes == [0, 2, 3]
    assert (
        QuantileBins.fit(df.limit(0), [*rare_values], ["key"], 3, keep_codes=True).codes
        == []
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.none(), st.floats(), st.sampled_from([0.0, 1.0])), max_size=60
    ),
    st.integers(2, 7),
)
def test_bins_match_full_sort_reference(spark, values, num_bins):
    assert compute_bins(spark, values, num_bins) == brute_force.quantile_bins(
        values, range(len(values)), num_bins
    )


def test_breaks_ties_by_mixed_type_composite_key(spark):
    rng = np.random.default_rng(1)
    rows = [
        ("abc"[n % 3], 2**62 - 3 * n, float(rng.integers(3)), rng.lognormal(0, 9))
        for n in range(5000)
    ]
    df = create_local_df(
        spark, rows, "source string, key bigint, tied double, long_tail double"
    )
    binned_df = QuantileBins.fit(
        df, ["tied", "long_tail"], ["source", "key"], 5
    ).transform(df)
    expected = [
        brute_force.quantile_bins(
            [row[i] for row in rows], [row[:2] for row in rows], 5
        )
        for i in (2, 3)
    ]
    assert [
        tuple(row.bins) for row in binned_df.orderBy("key", ascending=False).collect()
    ] == list(zip(*expected))


def test_rank_lookup_joins_only_blocks_around_cut_points(spark, monkeypatch):
    join_input_counts = []
    original_rows_at_places = order_statistics.rows_at_places

    def spy_rows_at_places(values_df, *args):
        join_input_counts.append(values_df.count())
        return original_rows_at_places(values_df, *args)

    monkeypatch.setattr(order_statistics, "rows_at_places", spy_rows_at_places)
    df = create_local_df(
        spark,
        [(key, -key, 0) for key in range(20_001)],
        "key bigint, falling int, constant int",
    )
    bins = QuantileBins.fit(df, ["falling", "constant"], ["key"], 4)
    quartiles = [5_000, 10_000, 15_000]
    assert bins.cuts == [
        [(-key, key) for key in reversed(quartiles)],
        [(0, key) for key in quartiles],
    ]
    assert join_input_counts[0] < 2_000


def test_cut_points_handle_null_key_duplicate_rows_and_all_null_feature(spark):
    rows = [
        (None, -1.0, None),
        (9, None, None),
        *[(key, float(key), None) for key in range(4)] * 2,
    ]
    bins = QuantileBins.fit(
        create_local_df(spark, rows, "key int, a double, absent double"),
        ["a", "absent"],
        ["key"],
        4,
    )
    assert bins.cuts == [[(0, 0), (1, 1), (2, 2)], []]


def test_gain_ratio_ranges_from_zero_to_one(spark):
    df = spark.range(60).selectExpr(
        "id % 3 AS label", "id % 3 * 7 AS same", "1 AS constant", "int(NULL) AS absent"
    )
    scores_df = rating.score_categorical_features(
        df, ["absent", "constant", "same"], "label"
    )
    scores = {row.feature: row for row in scores_df.collect()}
    assert scores["same"].gain_ratio == pytest.approx(1, abs=1e-9)
    assert scores["same"].label_entropy == pytest.approx(math.log2(3), abs=1e-9)
    assert (
        scores["constant"].gain_ratio,
        scores["absent"].gain_ratio,
        scores["absent"].row_count,
    ) == (0, 0, 0)
    assert [scores[name].rating_no for name in ("same", "absent", "constant")] == [
        1,
        2,
        3,
    ]


def test_feature_ranking_for_large_groups_matches_sql_reference(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(rating, "TASK_ROWS", 300)
    expected = run_sql(load_statement("winery_feature_rating"), awkward_dir)
    assert_same_rows(
        features.winery_feature_rating(spark, awkward_dir).toArrow(), expected
    )


@pytest.mark.parametrize("growth", [2, 4])
def test_feature_ranking_scales_partitions_with_group_count(
    spark, monkeypatch, capsys, growth
):
    monkeypatch.setattr(rating, "TASK_ROWS", 10)
    monkeypatch.setattr(rating, "TASK_VALUES", 200)
    num_tasks = growth * spark.sparkContext.defaultParallelism
    # Ten groups per task, each with ten rows and two features. One extra row pushes the first group over TASK_ROWS.
    rows = [
        (key, max(0, key) // 10, key % 2, key, -key)
        for key in range(-1, 100 * num_tasks)
    ]
    df = create_local_df(spark, rows, "key int, site int, label int, a int, b int")
    rating.rank_features_by_group(
        df, ["a", "b"], "label", ["key"], 2, ["site"]
    ).explain()
    assert (
        re.findall(r"hashpartitioning\(site#\w+, (\d+)\)", capsys.readouterr().out)
        == [str(num_tasks)] * 2
    )


def test_feature_ranking_by_group_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, 1, 0, 1.0),
        (None, 2, 1, 2.0),
        (1, 3, None, 1.0),
        (1, 4, 0, None),
        (2, None, 0, 1.0),
    ]
    duplicate_rows = [(3, 5, 0, 1.0), (3, 6, 1, 1.0)] * 2
    df = create_local_df(
        spark, rows + duplicate_rows, "site int, key int, label int, a double"
    )

    def collect_scores_by_site(input_df):
        scores = rating.rank_features_by_group(
            input_df, ["a"], "label", ["key"], 2, ["site"]
        ).collect()
        return {row.site: (row.row_count, round(row.gain_ratio, 9)) for row in scores}

    assert collect_scores_by_site(df) == {None: (2, 1), 2: (1, 0), 3: (4, 1)}
    assert collect_scores_by_site(df.limit(0)) == {}


def test_refining_oversized_blocks_preserves_bins(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(order_statistics, "MAX_PIVOT_VALUES", 60)
    monkeypatch.setattr(order_statistics, "BLOCK_ROWS", 400)
    expected = run_sql(load_statement("quantile_bins"), awkward_dir)
    assert_same_rows(features.quantile_bins(spark, awkward_dir).toArrow(), expected)


def test_pruning_considers_correlations_with_already_dropped_columns(spark):
    a, noise = np.random.default_rng(2).normal(size=(2, 500))
    pdf = pd.DataFrame(
        {"a": a, "b": a + 0.45 * noise, "c": -a - 1.1 * noise, "constant": 0.1}
    )
    correlations = compute_correlations(spark.createDataFrame(pdf), list(pdf))
    assert abs(pdf.a.corr(pdf.c)) < 0.85
    assert correlations.prune(0.85).dropped == ["b", "c"]
    assert correlations.prune(0.85, protect=["b"]).after.names == ["a", "b", "constant"]


def test_correlation_is_numerically_stable_and_detects_pairwise_constants(
    spark, monkeypatch, session_setting
):
    monkeypatch.setattr(partials, "FAN_IN", 2)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    x, y = np.random.default_rng(3).normal(size=(2, 300))
    is_even = np.arange(300) % 2 == 0
    pdf = pd.DataFrame(
        {"far": 1e9 + x, "near": x + y, "flat_on_even": np.where(is_even, 0.1, y)}
    )
    pdf["on_even"], pdf["on_odd"] = np.where(is_even, y, np.nan), np.where(
        is_even, np.inf, y
    )
    correlations = compute_correlations(
        spark.createDataFrame(pdf).repartition(9), list(pdf)
    )
    expected = pdf.assign(far=pdf.far - 1e9).replace(np.inf, np.nan).corr()
    np.testing.assert_allclose(correlations.values, expected, atol=1e-6)
    assert np.isnan(correlations.values[2, 3]) and correlations.pair_counts[3, 4] == 0


def test_pixel_pruning(spark, tables):
    abs_correlations = (
        pd.DataFrame(np.stack(brute_force.read_flat_images(tables).pixels)).corr().abs()
    )
    expected = abs_correlations.where(np.tri(784, k=-1, dtype=bool)).max(axis=1)
    actual = to_sorted_pandas(
        features.pixel_correlation_prune(spark, tables), "pixel_no"
    )
    np.testing.assert_allclose(actual.max_correlation, expected, atol=1e-11)
    assert actual.dropped.tolist() == (expected > 0.85).tolist()


def test_held_out_rows_do_not_leak_into_feature_selection(
    spark, data_dir, tmp_path, results
):
    expected = features.train_only_feature_selection(
        spark, data_dir, results.folder
    ).toArrow()
    split_pdf = to_sorted_pandas(results.read("split"), "line_id")
    is_test = split_pdf.split_name == "test"
    split_pdf.loc[is_test, "age"] = (
        1000 * split_pdf[credit.TARGET] + split_pdf.line_id / 1e6
    )
    split_pdf.loc[is_test, "sex"] = 1
    csv_lines = [
        ",".join(map(repr, values))
        for values in split_pdf[credit.COLUMNS].values.tolist()
    ]
    numbered_lines = [
        (0, ",".join(credit.COLUMNS).upper()),
        *zip(split_pdf.line_id, csv_lines),
    ]
    export_rows = [
        {"line_id": line_id, "file_name": "all.csv", "line_text": text}
        for line_id, text in numbered_lines
    ]
    write_rows(tmp_path, "credit_lines", export_rows)
    assert_same_rows(
        features.train_only_feature_selection(spark, str(tmp_path)).toArrow(), expected
    )


def load_table_with_inf_as_nan(data_dir, name):
    return load(data_dir, name).to_pandas().replace([np.inf, -np.inf], np.nan)


def test_approximate_quantiles_are_within_rank_error_bound(spark, tables):
    samples = load_table_with_inf_as_nan(tables, "wine_samples")
    cut_points = features.approx_quantile_cuts(spark, tables).collect()
    assert len(cut_points) == 3 * len(wine.MEASUREMENT_COLUMNS)
    for feature, cut_no, count, cut_point in cut_points:
        values = samples[feature].dropna()
        target_rank = count * cut_no / 4
        tolerance = count / 1000 + 1
        assert count == len(values) and (values == cut_point).any()
        assert (values < cut_point).sum() <= target_rank + tolerance and (
            values <= cut_point
        ).sum() >= target_rank - tolerance


def test_approximate_gain_ratio_is_close_to_exact(spark, tables):
    samples = load_table_with_inf_as_nan(tables, "wine_samples").dropna(
        subset=wine.COLUMNS
    )
    labels = np.digitize(samples.quality, [4.5, 6.5]).tolist()
    for row in features.approx_feature_rating(spark, tables).collect():
        exact = brute_force.gain_ratio(
            brute_force.quantile_bins(samples[row.feature], samples.sample_id, 4),
            labels,
        )
        assert row.row_count == len(samples)
        assert row.gain_ratio == pytest.approx(exact, abs=0.001, rel=0.02)


def test_approximate_distinct_counts_match_exact_counts(spark, tables):
    exact = (
        load_table_with_inf_as_nan(tables, "credit_accounts")
        .fillna({"branch_id": -1})
        .groupby("branch_id")
        .nunique()
    )
    estimates = (
        profiles.approx_distinct_counts(spark, tables)
        .fillna(-1, ["branch_id"])
        .collect()
    )
    assert len(estimates) == len(exact) * len(credit.FEATURES)
    assert all(
        estimate == exact.loc[branch, feature]
        for branch, feature, estimate in estimates
    )
