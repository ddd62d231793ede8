"""Tests for how training is split into Spark jobs: shard scans, evaluation passes, and restarts between them."""

import math
import re
import time
from dataclasses import replace

import numpy as np
import pytest

from modelmill.models import shards as sharding
from modelmill.models import training
from modelmill.models.network import Network
from modelmill.models.recipes import TrainingPass, TrainingState, TrainingConfig
from modelmill.models.resuming import TrainingStates, train_resumably
from modelmill.models.shards import ShardedDataset, to_training_examples, sharded
from modelmill.models.training import iter_epochs, train, train_models
from modelmill.operators import partials
from modelmill.workspace import partition_count
from tests import brute_force

NETWORK = Network.dense(2, [5, 4], "tanh", "squared")
BLOCK_ROWS = 40


@pytest.fixture
def points(spark):
    return spark.range(600).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "sin(id) * cos(3 * id) AS y"
    )


@pytest.fixture
def examples(points):
    return to_training_examples(points, ["id"], "array(a, b)", "y", "id % 6 > 0")


@pytest.fixture
def short_blocks(monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_VALUES", BLOCK_ROWS * NETWORK.input_size)


@pytest.fixture
def summed_tables(monkeypatch):
    """Record the DataFrame aggregated by each pass, in call order."""
    recorded_dfs = []

    def spy(df, *args, **kwargs):
        recorded_dfs.append(df)
        return partials.aggregate_arrays(df, *args, **kwargs)

    monkeypatch.setattr(sharding, "aggregate_arrays", spy)
    return recorded_dfs


def train_reference_adam(shard, shard_no: int, recipe: TrainingConfig) -> np.ndarray:
    """Train on one shard with double-precision Adam and return the flattened final weights."""
    params = {
        name: tensor.copy()
        for name, tensor in recipe.new_model(NETWORK).named_tensors().items()
    }
    m = dict.fromkeys(params, 0)
    v = dict.fromkeys(params, 0)
    step = 0
    x = np.stack(shard.inputs)
    y = shard.target.to_numpy()
    is_train = shard.is_train.to_numpy()
    for epoch_no in range(1, recipe.epochs + 1):
        for block_no, start in enumerate(range(0, len(shard), BLOCK_ROWS)):
            rng = np.random.default_rng([recipe.seed, epoch_no, shard_no, block_no])
            order = start + rng.permutation(
                np.flatnonzero(is_train[start : start + BLOCK_ROWS])
            )
            for batch_idx in (
                order[i : i + recipe.batch_size]
                for i in range(0, len(order), recipe.batch_size)
            ):
                activations = brute_force.mlp_forward(params, x[batch_idx], "tanh")
                step = step + 1
                output_grads = 2 * (activations[-1][:, 0] - y[batch_idx])
                for name, g in brute_force.mlp_gradient(
                    params, activations, output_grads, "tanh"
                ).items():
                    m[name], v[name] = (
                        0.9 * m[name] + 0.1 * g,
                        0.999 * v[name] + 0.001 * g * g,
                    )
                    divisor = (1 - 0.9**step) * (
                        np.sqrt(v[name] / (1 - 0.999**step)) + 1e-8
                    )
                    params[name] = (
                        params[name] - recipe.learning_rate * m[name] / divisor
                    )
    return np.concatenate([tensor.ravel() for tensor in params.values()])


def test_multi_block_local_epochs_preserve_adam_moments_without_copying_data(
    examples, short_blocks, summed_tables
):
    config = TrainingConfig("adam", 0.001, 25, epochs=50, replicas=3, local_epochs=50)
    with sharded(examples, NETWORK, config.replicas) as shards:
        weights = train(shards, config.new_model(NETWORK), config).model.weights
        scans_df, _ = summed_tables
        plan = scans_df._jdf.queryExecution().sparkPlan()
        scans = [plan.children().apply(i) for i in range(plan.children().size())]
        assert (
            plan.nodeName() == "Union"
            and [scan.nodeName() for scan in scans] == ["InMemoryTableScan"] * 50
        )
        assert (
            not re.search(r"\bGenerate\b", plan.toString())
            and partition_count(scans_df) == config.replicas
        )

    examples_pdf = examples.toPandas().sort_values("place_hash")
    by_shard = dict(
        list(examples_pdf.groupby(examples_pdf.shard_hash % config.replicas))
    )
    replica_weights = [
        train_reference_adam(shard, shard_no, config)
        for shard_no, shard in by_shard.items()
    ]
    expected = np.average(
        replica_weights,
        axis=0,
        weights=[shard.is_train.sum() for shard in by_shard.values()],
    )
    np.testing.assert_allclose(weights, expected, atol=2e-5)


def test_single_block_shard_is_scanned_once_per_pass(examples, summed_tables):
    with sharded(examples, NETWORK, 2) as shards:
        (row_counts,) = shards.sum(
            lambda blocks: [np.array([len(block.targets) for block in blocks])],
            [(7,)],
            readings=7,
        )
        assert summed_tables == [shards.by_shard] and row_counts.tolist() == [600] * 7


def test_repeated_scans_require_union_output_partitioning(
    examples, short_blocks, session_setting
):
    session_setting("spark.sql.unionOutputPartitioning", "false")
    with sharded(examples, NETWORK, 2) as shards, pytest.raises(
        Exception, match="unionOutputPartitioning must be on"
    ):
        shards.sum(lambda blocks: [np.array([len(list(blocks))])], [(1,)], readings=2)


def test_evaluation_scales_with_cores_without_changing_results(
    spark, examples, short_blocks, monkeypatch, summed_tables
):
    config = TrainingConfig(
        "sgd", 0.05, 16, epochs=4, replicas=2, local_epochs=2, stretches=(1, 2)
    )
    runs = []
    for tasks_per_core in (1, 3):
        monkeypatch.setattr(sharding, "TASKS_PER_CORE", tasks_per_core)
        with sharded(examples, NETWORK, config.replicas) as shards:
            runs.append(train(shards, config.new_model(NETWORK), config))
            assert (
                partition_count(summed_tables[-1])
                >= tasks_per_core * spark.sparkContext.defaultParallelism
            )
    baseline, scaled_out = runs
    assert (baseline.model.weights == scaled_out.model.weights).all()
    assert [entry.loss for entry in baseline.history] == pytest.approx(
        [entry.loss for entry in scaled_out.history], rel=1e-12
    )

    examples_pdf = examples.toPandas()
    predictions = brute_force.mlp_forward(
        baseline.model.named_tensors(), np.stack(examples_pdf.inputs), "tanh"
    )[-1][:, 0]
    squared_errors = (predictions - examples_pdf.target) ** 2
    expected = [
        squared_errors[examples_pdf.is_train].mean(),
        squared_errors[~examples_pdf.is_train].mean(),
    ]
    assert [baseline.final(split).loss for split in ("train", "test")] == pytest.approx(
        expected, rel=1e-5
    )


def test_jointly_trained_models_share_one_evaluation_pass_per_averaging(
    examples, monkeypatch
):
    base = TrainingConfig("sgd", 0.01, 16, epochs=3, replicas=4, stretches=(1, 2, 4))
    configs = [
        base,
        replace(base, learning_rate=0.2),
        replace(base, optimizer="adam", stretches=(1,)),
    ]
    initial_model = base.new_model(NETWORK)
    model_counts = []
    original_sum = ShardedDataset.sum_on_all_cores

    def spy(shards, compute, shape):
        model_counts.append(shape[0])
        return original_sum(shards, compute, shape)

    with sharded(examples, NETWORK, base.replicas) as shards:
        separate_runs = [train(shards, initial_model, config) for config in configs]
        monkeypatch.setattr(ShardedDataset, "sum_on_all_cores", spy)
        *joint_runs, diverged = train_models(
            shards, [initial_model] * 4, [*configs, replace(base, learning_rate=1e30)]
        )
        with pytest.raises(ValueError, match="same epochs"):
            train_models(shards, [initial_model] * 2, [base, replace(base, epochs=2)])
    assert model_counts == [3 + 3 + 1] * base.epochs and diverged is None
    for expected, actual in zip(separate_runs, joint_runs):
        assert (
            expected.history == actual.history
            and (expected.model.weights == actual.model.weights).all()
        )


def test_epoch_evaluations_are_batched_up_to_buffer_limit(
    examples, monkeypatch, summed_tables
):
    config = TrainingConfig("sgd", 0.1, 16, epochs=6, replicas=2, local_epochs=2)
    histories = []
    with sharded(examples, NETWORK, config.replicas) as shards:
        for max_pending_models, expected_passes in ((6, 1), (3, 2)):
            monkeypatch.setattr(
                training, "WAITING_WEIGHTS", max_pending_models * NETWORK.weight_count
            )
            summed_tables.clear()
            histories.append(train(shards, config.new_model(NETWORK), config).history)
            assert summed_tables.count(shards.spread) == expected_passes
    assert histories[0] == histories[1] and len(histories[0]) == 2 * config.epochs


def test_rejected_stretch_factors_are_pruned_when_retry_is_disabled(examples):
    config = TrainingConfig(
        "sgd",
        0.1,
        16,
        epochs=4,
        replicas=4,
        stretches=(1, 1.5, 30),
        retry_stretches=False,
    )
    with sharded(examples, NETWORK, config.replicas) as shards:
        factors = [
            state.stretch
            for state in iter_epochs(
                shards, TrainingState(config.new_model(NETWORK)), config
            )
        ]
    assert (
        len(factors) == 4
        and factors == sorted(factors, reverse=True)
        and factors[0] < 30
    )
    assert [config.stretches_after(last) for last in (math.inf, 1.5, 1)] == [
        [1, 1.5, 30],
        [1, 1.5],
        [1],
    ]


def test_evaluation_deferred_to_next_epoch_line_search_keeps_test_metrics(examples):
    config = TrainingConfig(
        "sgd", 0.01, 16, epochs=1, replicas=2, averagings_per_epoch=2, stretches=(1, 2)
    )
    with sharded(examples, NETWORK, config.replicas) as shards:
        history = train(
            shards, config.new_model(NETWORK), config, measure_start=True
        ).history
    splits = ("train", 500), ("test", 100)
    assert [entry[:3] for entry in history] == [
        (epoch_no, *split) for epoch_no in (0, 1) for split in splits
    ]


def test_averaging_schedule_is_independent_of_pass_boundaries():
    config = TrainingConfig("sgd", 0.1, 1, epochs=5, local_epochs=3)
    assert config.passes() == [
        TrainingPass(3, 0, True, True),
        TrainingPass(2, 0, True, True),
    ]
    assert config.passes(1, until=4) == [
        TrainingPass(2, 0, True, True),
        TrainingPass(1, 0, True, False),
    ]
    assert [training_pass.averages for training_pass in config.passes(longest=1)] == [
        False,
        False,
        True,
        False,
        True,
    ]


def test_resume_between_local_epochs_matches_uninterrupted_run(
    spark, points, short_blocks, tmp_path
):
    config = TrainingConfig(
        "adam",
        0.01,
        8,
        epochs=5,
        replicas=3,
        local_epochs=3,
        stretches=(1, 2, 9),
        retry_stretches=False,
    )
    checkpoints = TrainingStates.at(spark, str(tmp_path))

    def run(checkpoints, **options):
        return train_resumably(
            points,
            ["id"],
            ["a", "b"],
            "y",
            NETWORK,
            config,
            checkpoints,
            "id % 6 > 0",
            **options
        )

    baseline, scaler = run(None)
    for stop_epoch in (2, 4):
        run(checkpoints, scaler=scaler, stop_after=stop_epoch)
        saved_state, _ = checkpoints.latest(NETWORK)
        assert (
            saved_state.epoch_no == stop_epoch
            and len(np.unique(saved_state.unaveraged.states, axis=0)) == config.replicas
        )
    resumed, _ = run(checkpoints)
    assert (
        resumed.history == baseline.history
        and (resumed.model.weights == baseline.model.weights).all()
    )


def test_line_search_evaluates_only_viable_candidates_on_large_shards(
    examples, short_blocks, monkeypatch
):
    base = TrainingConfig("sgd", 0.0001, 16, epochs=1, replicas=2, stretches=(1, 2, 4))
    configs = [base, replace(base, stretches=(1, 1e5, 1e6))]
    model_counts = []
    original_sum = ShardedDataset.sum_on_all_cores

    def spy(shards, compute, shape):
        model_counts.append(shape[0])
        return original_sum(shards, compute, shape)

    monkeypatch.setattr(ShardedDataset, "sum_on_all_cores", spy)
    with sharded(examples, NETWORK, base.replicas) as shards:
        incremental_runs = train_models(shards, [base.new_model(NETWORK)] * 2, configs)
        monkeypatch.setattr(sharding, "HELD_BLOCKS", 100)
        exhaustive_runs = train_models(shards, [base.new_model(NETWORK)] * 2, configs)
    assert model_counts == [2 + 2, 1, 3 + 3] and [
        run.stretch for run in incremental_runs
    ] == [4, 1]
    for actual, expected in zip(incremental_runs, exhaustive_runs):
        assert (
            actual.history == expected.history
            and (actual.model.weights == expected.model.weights).all()
        )


def test_replica_training_starts_before_concurrent_evaluation(examples, monkeypatch):
    config = TrainingConfig("sgd", 0.1, 16, epochs=2, replicas=2)
    start_order = []

    def aggregate_with_training_delay(df, *args, **kwargs):
        is_evaluation = df is shards.spread
        time.sleep(0 if is_evaluation else 0.2)
        start_order.append("measuring" if is_evaluation else "training")
        return partials.aggregate_arrays(df, *args, **kwargs)

    monkeypatch.setattr(sharding, "aggregate_arrays", aggregate_with_training_delay)
    monkeypatch.setattr(training, "WAITING_WEIGHTS", 0)
    with sharded(examples, NETWORK, config.replicas) as shards:
        history = train(shards, config.new_model(NETWORK), config).history
    assert start_order == ["training", "training", "measuring", "measuring"]
    assert [entry.row_count for entry in history] == [500, 100] * config.epochs
