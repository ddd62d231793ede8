"""Distributed training of neural networks.

``train`` is local SGD with periodic averaging (McDonald, Hall and Mann 2010; McMahan et al. 2017): in each pass
every replica takes mini-batch steps on its shard, and the results are averaged, weighted by row count. The schedule
depends only on the training config. Replicas only train; losses are computed in separate evaluation passes that use all
cores and cover all pending models. Unless it is needed to select an extrapolation factor (``stretch``), evaluation is
deferred and then runs concurrently with a training pass.

``train_full_batch`` is exact full-batch gradient descent, with one pass per step.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelmill.functions.matrices import Shape, to_matrix
from modelmill.models import steps
from modelmill.models.network import Model, Network
from modelmill.models.recipes import (
    EpochMetrics,
    Optimizer,
    TrainingPass,
    TrainingState,
    TrainingConfig,
    ReplicaStates,
)
from modelmill.models.shards import Block, SegmentScan, ShardedDataset
from modelmill.operators.partials import aggregate_arrays
from modelmill.workspace import cached, run_in_parallel, partition_count, spread

# Evaluation of completed epochs is deferred until roughly this delay or this number of pending weights is exceeded.
MAX_EVAL_DELAY_SECONDS = 60
WAITING_WEIGHTS = 1 << 23
# Spark schedules jobs FIFO. Submit the few long-running replica tasks first so that evaluation uses the idle cores.
HEAD_START_SECONDS = 1

_logger = logging.getLogger(__name__)


def train(
    shards: ShardedDataset,
    model: Model,
    recipe: TrainingConfig,
    measure_start: bool = False,
) -> TrainingState:
    """Train on the train split and evaluate on both splits after every epoch, and optionally before training."""
    run = _TrainingRun(shards, TrainingState(model), recipe, measure_start)
    _train_to_completion(shards, [run])
    return run.result()


def train_models(
    shards: ShardedDataset, models: Sequence[Model], configs: Sequence[TrainingConfig]
) -> list[TrainingState | None]:
    """Train several models on the same schedule, sharing evaluation passes. A diverged run's result is ``None``."""
    if len({tuple(config.passes()) for config in configs}) != 1:
        raise ValueError(
            "recipes that train together need the same epochs and the same averagings"
        )
    runs = [
        _TrainingRun(shards, TrainingState(model), config)
        for model, config in zip(models, configs, strict=True)
    ]
    _train_to_completion(shards, runs)
    return [None if run.diverged else run.progress for run in runs]


def iter_epochs(
    shards: ShardedDataset,
    start: TrainingState,
    recipe: TrainingConfig,
    measure_start: bool = False,
    passes: Sequence[TrainingPass] | None = None,
) -> Iterator[TrainingState]:
    """Run ``passes`` (default: all remaining), yielding the evaluated state after each pass that ends an epoch."""
    run = _TrainingRun(shards, start, recipe, measure_start)
    for _ in _train_in_lockstep(
        shards,
        [run],
        recipe.passes(start.epoch_no) if passes is None else passes,
        patience=0,
    ):
        yield run.progress
    run.result()


class _PassResult(NamedTuple):
    """Averaged weights after each epoch of a pass, averaged optimizer moments and, if retained, per-replica state."""

    snapshots: np.ndarray
    moments: np.ndarray
    states: np.ndarray


class _TrainingRun:
    """Mutable state of one model's training run.

    ``unmeasured`` holds the models of recent epochs that are pending evaluation. ``trials`` holds the line search
    candidates extrapolated from the latest average, in ascending factor order, until one is selected.
    """

    def __init__(
        self,
        shards: ShardedDataset,
        start: TrainingState,
        recipe: TrainingConfig,
        measure_start: bool = False,
    ):
        if shards.count != recipe.replicas:
            raise ValueError(
                f"{recipe.replicas} replicas cannot train on {shards.count} shards"
            )
        if start.moments is None:
            start = replace(
                start, moments=steps.init_optimizer_state(recipe.optimizer, start.model)
            )
        self.recipe = recipe
        self.progress = start
        self.diverged = False
        self.unmeasured = [start.model] if measure_start else []
        self.trials: dict[float, Model] = {}

    def result(self) -> TrainingState:
        """Return the current training state, or raise ``FloatingPointError`` if training diverged."""
        if self.diverged:
            raise FloatingPointError(
                f"training diverged after epoch {self.progress.epoch_no}; lower the learning rate"
            )
        return self.progress

    def advance(self, training_pass: TrainingPass, pass_result: _PassResult) -> None:
        """Update the state with the result of a training pass.

        For small steps, summing the replica updates is equivalent to sequential training; for large steps, only
        averaging is safe (see Ma et al. 2015). The line search candidates cover the range between the two.
        """
        if not np.isfinite(pass_result.snapshots).all():
            _logger.warning(
                "training at rate %s has diverged", self.recipe.learning_rate
            )
            self.diverged = True
            return
        previous = self.progress
        network = self.progress.model.network
        origin = (
            previous.unaveraged.origin
            if previous.unaveraged
            else previous.model.weights
        )
        *earlier, latest = (
            Model(network, weights) for weights in pass_result.snapshots
        )
        if training_pass.averages:
            factors = self.recipe.stretches_after(previous.stretch)
            candidates = {
                factor: Model(network, origin + factor * (latest.weights - origin))
                for factor in factors
            }
            latest, self.trials = candidates[factors[0]], (
                candidates if len(factors) > 1 else {}
            )
        self.unmeasured += (
            [*earlier, latest]
            if training_pass.ends_epoch and not self.trials
            else earlier
        )
        self.progress = replace(
            previous,
            model=latest,
            epoch_no=previous.epoch_no
            + training_pass.epochs * training_pass.ends_epoch,
            moments=pass_result.moments,
            unaveraged=(
                None
                if training_pass.averages
                else ReplicaStates(origin, pass_result.states)
            ),
        )

    def wanted(
        self, metric_sums: np.ndarray, max_initial_candidates: int | None
    ) -> list[Model]:
        """Return the next models to evaluate. The line search stops once a candidate fails to reduce the train loss."""
        candidates = list(self.trials.values())
        if not len(metric_sums):
            return [*self.unmeasured, *candidates[:max_initial_candidates]]
        losses = metric_sums[len(self.unmeasured) :, 0, 1]
        return candidates[len(losses) :][:1] if (np.diff(losses) < 0).all() else []

    def record(self, metric_sums: np.ndarray, ends_epoch: bool) -> None:
        """Record metrics for ``unmeasured`` and ``trials``, increasing the factor while the train loss decreases."""
        epoch_sums, candidate_sums = np.split(metric_sums, [len(self.unmeasured)])
        if self.trials:
            best_idx = np.cumprod(np.diff(candidate_sums[:, 0, 1]) < 0).sum()
            factor, model = list(self.trials.items())[best_idx]
            self.progress = replace(self.progress, model=model, stretch=factor)
            epoch_sums = np.concatenate(
                [epoch_sums, candidate_sums[best_idx : best_idx + ends_epoch]]
            )
        self.progress, self.unmeasured, self.trials = (
            _append_history(self.progress, epoch_sums),
            [],
            {},
        )


def _train_to_completion(shards: ShardedDataset, runs: Sequence[_TrainingRun]) -> None:
    for epoch_no in _train_in_lockstep(
        shards, runs, runs[0].recipe.passes(), MAX_EVAL_DELAY_SECONDS
    ):
        for run in runs:
            losses = run.progress.final("train").loss, run.progress.final("test").loss
            _logger.info(
                "epoch %d of %d: train loss %s, test loss %s",
                epoch_no,
                run.recipe.epochs,
                *losses,
            )


def _train_in_lockstep(
    shards: ShardedDataset,
    runs: Sequence[_TrainingRun],
    passes: Sequence[TrainingPass],
    patience: float,
) -> Iterator[int]:
    """Advance all runs through the same passes, yielding the epoch number whenever their metrics are up to date."""
    spark = shards.spread.sparkSession
    eval_deadline = time.monotonic() + patience

    def evaluate_after_delay(runs_to_evaluate: Sequence[_TrainingRun]) -> bool:
        if runs_to_evaluate:
            time.sleep(min(patience, HEAD_START_SECONDS))
        return _evaluate_pending_models(shards, runs_to_evaluate)

    for training_pass in passes:
        training_jobs = [
            partial(_train_replicas, shards, run.progress, run.recipe, training_pass)
            for run in runs
        ]
        pending_weights = (
            sum(len(run.unmeasured) for run in runs) * shards.network.weight_count
        )
        due_runs = (
            runs
            if pending_weights > WAITING_WEIGHTS or time.monotonic() >= eval_deadline
            else []
        )
        evaluated, *pass_results = run_in_parallel(
            spark, partial(evaluate_after_delay, due_runs), *training_jobs
        )
        if evaluated:
            eval_deadline = time.monotonic() + patience
            yield runs[0].progress.epoch_no
        for run, pass_result in zip(runs, pass_results):
            run.advance(training_pass, pass_result)
        if not (runs := [run for run in runs if not run.diverged]):
            return
        if any(run.trials for run in runs):
            _evaluate_pending_models(shards, runs, training_pass.ends_epoch)
            if training_pass.ends_epoch:
                yield runs[0].progress.epoch_no
    if _evaluate_pending_models(shards, runs):
        yield runs[0].progress.epoch_no


def _evaluate_pending_models(
    shards: ShardedDataset, runs: Sequence[_TrainingRun], ends_epoch: bool = True
) -> bool:
    """Evaluate pending models in a shared pass and return whether there were any. Mid-epoch candidates skip test rows.

    On large shards an extra model costs more than an extra pass, so candidates after the second are evaluated lazily.
    """
    with_test = ends_epoch or any(run.unmeasured for run in runs)
    max_initial_candidates = 2 if shards.are_long else None
    sums_by_run = [np.zeros((0, 2, 3))] * len(runs)
    while any(
        pending := [
            run.wanted(sums, max_initial_candidates)
            for run, sums in zip(runs, sums_by_run)
        ]
    ):
        models = [
            Model(model.network, model.weights.astype(np.float32))
            for run_models in pending
            for model in run_models
        ]
        sums = shards.sum_on_all_cores(
            partial(steps.measure, models=models, with_test=with_test),
            (len(models), 2, 3),
        )
        sums_by_run = list(
            map(
                np.concatenate,
                zip(
                    sums_by_run,
                    np.split(
                        sums, np.cumsum([len(run_models) for run_models in pending])
                    ),
                ),
            )
        )
    for run, sums in zip(runs, sums_by_run):
        run.record(sums, ends_epoch)
    return any(map(len, sums_by_run))


def _train_replicas(
    shards: ShardedDataset,
    start: TrainingState,
    recipe: TrainingConfig,
    one: TrainingPass,
) -> _PassResult:
    """Train every replica for one pass (whole epochs or part of one), preserving optimizer moments across shard reads.

    Each replica resumes from its own state between segment scans, so segmentation does not affect the result.
    """
    network = start.model.network
    first_epoch = start.epoch_no + 1
    scans = shards.legs(one.epochs)
    initial_state = np.concatenate(
        [start.model.weights, start.moments], dtype=np.float32
    )
    state_by_shard = (
        dict(enumerate(start.unaveraged.states)) if start.unaveraged else {}
    )
    shard_rows, epoch_snapshots = np.zeros(recipe.replicas), []

    def train_shard(
        blocks: Iterator[Block], scan: SegmentScan, shapes: Sequence[Shape]
    ) -> list[np.ndarray]:
        (has_state, row_counts, snapshots, _, states), replica = (
            map(np.zeros, shapes),
            None,
        )
        for block in blocks:
            shard_no = block.shard_no
            epoch_offset = scan.first_reading + block.reading
            replica = replica or steps.Replica(
                network, state_by_shard.get(shard_no, initial_state), recipe
            )
            row_counts[shard_no] += 0 if epoch_offset else block.is_train.sum()
            replica.train_on(block, first_epoch + epoch_offset, one.part)
            snapshots[block.reading] = replica.weights
        if len(states):
            has_state[shard_no], states[shard_no] = 1, replica.state
        num_rows = shard_rows[shard_no] + row_counts[shard_no]
        return [
            has_state,
            row_counts,
            num_rows * snapshots,
            num_rows * replica.moments.astype(float),
            states,
        ]

    for scan in scans:
        num_states = 0 if one.averages and scan is scans[-1] else recipe.replicas
        per_shard_shape = shard_rows.shape
        snapshots_shape = (scan.readings, network.weight_count)
        shapes = [
            per_shard_shape,
            per_shard_shape,
            snapshots_shape,
            start.moments.shape,
            (num_states, len(initial_state)),
        ]
        train_fn = partial(train_shard, scan=scan, shapes=shapes)
        has_state, row_counts, snapshots, moments, states = shards.sum(
            train_fn, shapes, scan.readings, scan.segment_no
        )
        state_by_shard.update(
            (shard_no, states[shard_no])
            for shard_no in np.flatnonzero(has_state).tolist()
        )
        shard_rows += row_counts
        if scan.ends_reading:
            epoch_snapshots.append(snapshots)
    if not (train_rows := shard_rows.sum()):
        return _PassResult(
            np.tile(start.model.weights, (one.epochs, 1)), start.moments, states
        )
    return _PassResult(
        np.concatenate(epoch_snapshots) / train_rows, moments / train_rows, states
    )


def _append_history(state: TrainingState, metric_sums: np.ndarray) -> TrainingState:
    """Append the metrics of the most recent epochs to the training history."""
    metrics = tuple(
        _metrics_from_sums(epoch_no, split_name, split_sums, state.model.network)
        for epoch_no, epoch_sums in enumerate(
            metric_sums, state.epoch_no - len(metric_sums) + 1
        )
        for split_name, split_sums in zip(("train", "test"), epoch_sums)
        if split_sums[0]
    )
    return replace(state, history=state.history + metrics)


def train_full_batch(
    examples: DataFrame, model: Model, optimizer: Optimizer, rate: float, num_steps: int
) -> TrainingState:
    """Run full-batch gradient descent on the train split. The history records each step as an epoch, starting at 0.

    Gradient sums are order-independent, so the rows are cached without repartitioning unless cores would sit idle.
    """
    moments = steps.init_optimizer_state(optimizer, model)
    history = []
    input_size = model.network.input_size

    def sum_partition_gradients(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        batch_arrays = (
            (to_matrix(batch["inputs"], input_size), batch["target"].to_numpy())
            for batch in batches
        )
        return sum(
            steps.compute_gradient_sums(model, *arrays) for arrays in batch_arrays
        )

    with cached(
        spread(examples.filter("is_train"), "shard_hash").select("inputs", "target")
    ) as train_df:
        num_partitions = partition_count(train_df)
        for step_no in range(num_steps + 1):
            sums = aggregate_arrays(
                train_df,
                sum_partition_gradients,
                (3 + len(model.weights),),
                tasks=num_partitions,
            )
            history.append(
                _metrics_from_sums(step_no, "train", sums[:3], model.network)
            )
            if step_no < num_steps and sums[0]:
                model = Model(model.network, model.weights.copy())
                steps.apply_optimizer_step(
                    model.weights, sums[3:] / sums[0], moments, rate
                )
    return TrainingState(model, num_steps, moments, tuple(history))


def _metrics_from_sums(
    epoch_no: int, split_name: str, metric_sums: np.ndarray, network: Network
) -> EpochMetrics:
    num_rows, loss_sum, num_correct = metric_sums.tolist()
    if not num_rows:
        return EpochMetrics(epoch_no, split_name, 0)
    accuracy = None if network.objective == "squared" else num_correct / num_rows
    return EpochMetrics(
        epoch_no, split_name, int(num_rows), loss_sum / num_rows, accuracy
    )
