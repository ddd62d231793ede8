"""Tests that each training task reads a bounded amount of its shard without affecting the results."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from modelmill.datasets import credit, wine
from modelmill.models import shards as sharding
from modelmill.models.network import Convolution, Dense, Network
from modelmill.models.recipes import TrainingConfig
from modelmill.models.resuming import TrainingStates, train_resumably
from modelmill.models.shards import ShardedDataset, to_training_examples, sharded
from modelmill.models.table_model import TableModel
from modelmill.models.training import train
from modelmill.operators import partials

NETWORK = Network.dense(2, [5, 4], "tanh", "squared")
RECIPE = TrainingConfig("adam", 0.01, 16, epochs=3, replicas=2, local_epochs=3)
BLOCK_ROWS, ROW_BYTES = 40, 17


@pytest.fixture(autouse=True)
def short_blocks(monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_VALUES", BLOCK_ROWS * NETWORK.input_size)


@pytest.fixture
def points(spark):
    return spark.range(600).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "sin(id) * cos(3 * id) AS y"
    )


@pytest.fixture
def examples(points):
    return to_training_examples(points, ["id"], "array(a, b)", "y", "id % 6 > 0")


def fail_tasks_above_bytes(monkeypatch, max_bytes):
    """Patch aggregate_arrays to fail any task that receives more than max_bytes of examples."""

    def aggregate_with_limit(table, per_task, *args, **kwargs):
        def run_with_size_check(batches):
            batches = list(batches)
            if (
                sum(
                    chunk.as_buffer().size
                    for batch in batches
                    for chunk in batch["examples"]
                )
                > max_bytes
            ):
                raise RuntimeError("a task has read too much")
            return per_task(iter(batches))

        return partials.aggregate_arrays(table, run_with_size_check, *args, **kwargs)

    monkeypatch.setattr(sharding, "aggregate_arrays", aggregate_with_limit)


def set_task_byte_limit(monkeypatch, max_bytes):
    monkeypatch.setattr(sharding, "TASK_BYTES", max_bytes)
    fail_tasks_above_bytes(monkeypatch, max_bytes)


def run_training(examples, recipe, network=NETWORK):
    with sharded(examples, network, recipe.replicas) as shards:
        progress = train(shards, recipe.new_model(network), recipe)
    return progress.model.weights.tolist(), progress.moments.tolist(), progress.history


@pytest.mark.parametrize(
    "rows_per_task", [700, 160], ids=["two_readings", "part_of_a_reading"]
)
def test_local_epochs_produce_same_model_under_task_byte_limit(
    examples, monkeypatch, rows_per_task
):
    config = replace(RECIPE, stretches=(1, 2))
    expected = run_training(examples, config)
    set_task_byte_limit(monkeypatch, rows_per_task * ROW_BYTES)
    monkeypatch.setattr(sharding, "_STORED_PIECE_BYTES", 7 * ROW_BYTES)
    assert run_training(examples, config) == expected


def test_training_resumes_mid_averaging_round_under_task_byte_limit(
    spark, points, monkeypatch, tmp_path
):
    def run(checkpoints, **kwargs):
        return train_resumably(
            points, ["id"], ["a", "b"], "y", NETWORK, RECIPE, checkpoints, **kwargs
        )

    (expected, scaler), checkpoints = run(None), TrainingStates.at(spark, str(tmp_path))
    set_task_byte_limit(monkeypatch, 200 * ROW_BYTES)
    run(checkpoints, scaler=scaler, stop_after=2)
    resumed, _ = run(checkpoints)
    assert (
        resumed.history == expected.history
        and (resumed.model.weights == expected.model.weights).all()
    )


@pytest.mark.parametrize("features", [7, 15, 20])
def test_segments_cover_every_pass_within_byte_limit_for_any_feature_count(features):
    num_rows = 2_000_000
    segments = ShardedDataset(
        None, 8, None, 16, NETWORK.with_inputs(features), [None], num_rows
    ).legs(10)
    assert [
        segment.first_reading + i
        for segment in segments
        for i in range(segment.readings)
    ] == list(range(10))
    assert (
        max(segment.readings for segment in segments) * num_rows * (4 * features + 9)
        <= sharding.TASK_BYTES
    )


def test_skewed_image_shards_produce_same_model_under_task_byte_limit(
    spark, monkeypatch
):
    network = Network((1, 4, 4), (Convolution(2, 3, "relu"), Dense(3)), "softmax")
    config = TrainingConfig("sgd", 0.1, 2, epochs=1, replicas=2, averagings_per_epoch=2)
    images_df = to_training_examples(
        spark.range(60), ["id"], "unhex(md5(string(id)))", "id % 3"
    )
    skewed_df = images_df.selectExpr(
        "* EXCEPT (shard_hash)", "bigint(pmod(shard_hash, 12) = 0) AS shard_hash"
    )
    expected = run_training(skewed_df, config, network)
    set_task_byte_limit(monkeypatch, 20 * (network.input_size + 9))
    assert run_training(skewed_df, config, network) == expected


@pytest.mark.parametrize(
    "recipe",
    [credit.ADAM_TRAINING_CONFIG, credit.SGD_TRAINING_CONFIG],
    ids=["adam", "sgd"],
)
def test_small_shard_is_read_once_for_all_local_epochs(examples, monkeypatch, recipe):
    fail_tasks_above_bytes(monkeypatch, 3 * BLOCK_ROWS * ROW_BYTES)
    *_, history = run_training(examples, replace(recipe, epochs=recipe.local_epochs))
    assert [entry.row_count for entry in history] == [500, 100] * recipe.local_epochs


@pytest.fixture
def accounts(spark):
    """Return synthetic accounts whose features are all low-cardinality categorical codes."""
    exprs = [
        f"double(pmod(hash(id, '{name}'), 3)) AS {name}" for name in credit.FEATURES
    ]
    return spark.range(1600).selectExpr(
        "id", *exprs, "id % 2 AS y", "IF(id % 5 > 0, 'train', 'test') AS split_name"
    )


def test_resumed_run_reads_compressed_examples(spark, accounts, monkeypatch, tmp_path):
    network = credit.CLASSIFIER.with_inputs(len(credit.FEATURES))
    checkpoints = TrainingStates.at(spark, str(tmp_path))
    run = partial(
        train_resumably,
        accounts,
        ["id"],
        credit.FEATURES,
        "y",
        network,
        replace(RECIPE, epochs=2),
    )
    monkeypatch.setattr(sharding, "BLOCK_VALUES", 400 * network.input_size)
    fail_tasks_above_bytes(monkeypatch, 400 * (4 * network.input_size + 9))
    expected, scaler = run(None)
    run(checkpoints, scaler=scaler, stop_after=1)
    assert (
        run(checkpoints)[0].history == expected.history
        and expected.final("train").row_count == 1600
    )


def fit_reading_each_shard_once(
    accounts, monkeypatch, num_features, recipe, network=credit.CLASSIFIER
):
    """Train for one averaging round with task input capped just above the shard size; return the history row counts."""
    recipe = replace(recipe, epochs=recipe.local_epochs)
    fail_tasks_above_bytes(
        monkeypatch, 1.3 * 1600 / recipe.replicas * (4 * num_features + 9)
    )
    _, progress = TableModel.fit(
        accounts, ["id"], credit.FEATURES[:num_features], "y", network, recipe
    )
    return [entry.row_count for entry in progress.history]


@pytest.mark.parametrize(
    "settings", credit.TRIAL_SETTINGS, ids=["fewer_features", "more_features"]
)
def test_every_trial_reads_large_shard_once_per_averaging_round(
    accounts, monkeypatch, settings
):
    config = settings.applied_to(credit.SGD_TRAINING_CONFIG)
    assert (
        fit_reading_each_shard_once(accounts, monkeypatch, settings.top, config)
        == [1280, 320] * 10
    )


@pytest.mark.parametrize("rows_per_task", [400, 200], ids=["fits", "too_long"])
def test_resident_shards_produce_same_model_under_task_byte_limit(
    examples, monkeypatch, rows_per_task
):
    weights, _, history = run_training(examples, RECIPE)
    set_task_byte_limit(monkeypatch, rows_per_task * ROW_BYTES)
    with sharded(examples, NETWORK, RECIPE.replicas, resident=True) as shards:
        progress = train(shards, RECIPE.new_model(NETWORK), RECIPE)
    assert progress.model.weights.tolist() == weights and progress.history == history


def test_adam_reads_large_shard_once_per_averaging_round(accounts, monkeypatch):
    assert (
        fit_reading_each_shard_once(
            accounts, monkeypatch, 15, credit.ADAM_TRAINING_CONFIG
        )
        == [1280, 320] * 10
    )


def test_sgd_reads_large_shard_once_per_averaging_round(accounts, monkeypatch):
    assert (
        fit_reading_each_shard_once(
            accounts, monkeypatch, 15, credit.SGD_TRAINING_CONFIG
        )
        == [1280, 320] * 10
    )


@pytest.mark.parametrize(
    "regressor", [wine.SGD_REGRESSOR, wine.ADAM_REGRESSOR], ids=["sgd", "adam"]
)
def test_regressor_reads_large_shard_once_for_fifty_epochs(
    accounts, monkeypatch, regressor
):
    row_counts = fit_reading_each_shard_once(
        accounts, monkeypatch, 7, regressor.recipe, regressor.network
    )
    assert row_counts == [1280, 320] * 50
