"""Tests that splits, samples and batches have exact sizes, are unbiased and do not depend on data layout."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from modelmill.datasets import credit
from modelmill.operators import joins, sampling
from modelmill.operators.scaling import Scaler
from modelmill.plans import splits
from tests.support import to_sorted_pandas, load


def classes(spark, class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(labels)), "key bigint, label string")


def held_out(df):
    return Counter(row.label for row in df.where("split_name = 'test'").collect())


@pytest.mark.parametrize(
    ("rows", "fraction", "rounding", "expected"),
    [
        (11, 0.2, "down", 2),
        (11, 0.2, "up", 3),
        (100, 0.07, "up", 7),
        (4, 0.2, "down", 0),
        (3, 1, "down", 3),
        (0, 0.5, "up", 0),
    ],
)
def test_random_split_sizes(spark, rows, fraction, rounding, expected):
    split_df = sampling.random_split(
        classes(spark, {"a": rows}), ["key"], fraction, rounding=rounding
    )
    assert (split_df.count(), held_out(split_df)["a"]) == (rows, expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_stratified_split_sizes(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    split_df = sampling.stratified_split(
        classes(spark, {"a": 4, "b": 11, None: 5000}), ["key"], "label"
    )
    assert (split_df.count(), held_out(split_df)) == (5015, {"b": 2, None: 1000})


def test_subdividing_oversized_blocks_preserves_sampling_results(spark, monkeypatch):
    df = classes(spark, {"a": 4, "b": 11, None: 3000})

    def run_sampling():
        split_df = sampling.stratified_split(df, ["key"], "label")
        batches_df = sampling.assign_batches(df, ["key"], 9, 2)
        return [
            set(out_df.collect())
            for out_df in (split_df, batches_df, sampling.sample_exact(df, ["key"], 77))
        ]

    expected = run_sampling()
    monkeypatch.setattr(sampling, "BLOCK_ROWS", 2)
    assert run_sampling() == expected


def test_proportional_split_uses_largest_remainder_method(spark):
    df = classes(spark, {"a": 3, "b": 5, "c": 5, "d": 9})
    assert held_out(
        sampling.proportional_split(df, ["key"], "label", Fraction(1, 11))
    ) == {"b": 1, "d": 1}


def test_sample_depends_only_on_keys_and_seed(spark, session_setting):
    def collect_sample(df, seed):
        return sorted(sampling.sample_exact(df, ["label", "key"], 100, seed).collect())

    df = classes(spark, {"a": 700, "b": 300})
    expected = collect_sample(df, 1)
    session_setting("spark.sql.shuffle.partitions", "3")
    assert len(set(expected)) == 100
    assert (
        expected
        == collect_sample(
            df.repartition(5).sortWithinPartitions("key", ascending=False), 1
        )
        != collect_sample(df, 2)
    )


def test_sampling_reports_insufficient_rows(spark, caplog):
    df = classes(spark, {"a": 5, "b": 9, "c": 2})
    sample_df = sampling.sample_exact_by(df, ["key"], "label", {"a": 7, "b": 4})
    assert Counter(row.label for row in sample_df.collect()) == {"a": 5, "b": 4}
    assert "7 rows were asked for, but label 'a' has only 5" in caplog.text
    with pytest.raises(ValueError, match="the table has only 16"):
        sampling.sample_exact(df, ["key"], 17, strict=True)


@pytest.mark.parametrize(
    ("query", "key"),
    [(splits.random_split, "sample_id"), (splits.stratified_split, "account_id")],
)
def test_splits_are_independent_of_id_order(spark, tables, query, key):
    is_test = (
        to_sorted_pandas(query(spark, tables), key).split_name == "test"
    ).to_numpy()
    assert len(is_test) // 5 - 1 <= is_test.sum() <= len(is_test) // 5
    assert all(0.13 < decile.mean() < 0.27 for decile in np.array_split(is_test, 10))


def test_exact_sample_is_uniformly_distributed(spark, tables):
    ids = np.sort(load(tables, "wine_samples")["sample_id"])
    is_sampled = np.isin(ids, splits.exact_sample(spark, tables).toArrow()["sample_id"])
    assert is_sampled.sum() == 2500
    assert all(175 <= decile.sum() <= 325 for decile in np.array_split(is_sampled, 10))


def test_proportional_split_of_digits(spark, tables):
    rows = to_sorted_pandas(splits.proportional_split(spark, tables), "image_id")
    test_size = math.ceil(len(rows) / 7)
    quotas = {
        digit: divmod(test_size * size, len(rows))
        for digit, size in Counter(rows.digit).items()
    }
    rounded_up = sorted(quotas, key=lambda d: (-quotas[d][1], d))[
        : test_size - sum(q for q, _ in quotas.values())
    ]
    assert Counter(rows.digit[rows.split_name == "test"]) == {
        d: q + (d in rounded_up) for d, (q, _) in quotas.items()
    }


def test_rows_are_reshuffled_every_epoch(spark, tables):
    rows = to_sorted_pandas(splits.epoch_batches(spark, tables), "epoch_no", "image_id")
    permutations = rows.order_no.to_numpy().reshape(5, -1)
    positions = np.arange(load(tables, "digit_rows").num_rows)
    assert (np.sort(permutations) == positions).all() and (
        rows.batch_no == rows.order_no // 32
    ).all()
    assert abs(np.corrcoef([positions, *permutations]) - np.eye(6)).max() < 0.15


def test_both_splits_are_scaled_with_training_statistics(spark, tables, results):
    actual = to_sorted_pandas(
        splits.split_and_scale(spark, tables, results.folder), "account_id"
    )
    accounts = load(tables, "credit_accounts").to_pandas().sort_values("account_id")
    raw = accounts[np.isfinite(accounts[credit.COLUMNS]).all(axis=1)][
        credit.FEATURES
    ].to_numpy()
    train = raw[actual.split_name == "train"]
    stddevs = np.where(np.ptp(train, axis=0) == 0, 1, train.std(axis=0))
    np.testing.assert_allclose(
        np.stack(actual.features), (raw - train.mean(axis=0)) / stddevs, atol=1e-9
    )
    assert (
        Scaler.load(results.read("model_scalers"), "credit_features").inputs
        == credit.FEATURES
    )
