"""Resumable training with a checkpoint after each epoch."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import quoted
from modelmill.models.network import Network
from modelmill.models.recipes import (
    EpochMetrics,
    TrainingState,
    TrainingConfig,
    ReplicaStates,
)
from modelmill.models.shards import to_training_examples, sharded
from modelmill.models.storage import (
    WEIGHTS_SCHEMA,
    model_from_tensors,
    read_tensors,
    tensors_to_df,
)
from modelmill.models.training import iter_epochs
from modelmill.operators.scaling import Scaler
from modelmill.sources.versions import VersionedTable

_STATE_NAME = "training_state"


@dataclass(frozen=True)
class TrainingStates:
    """A run's checkpoint store, with one version per epoch. Partially written checkpoints are never read."""

    table: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, checkpoint_dir: str) -> "TrainingStates":
        """Open the checkpoint store in the given directory."""
        return cls(VersionedTable(spark, checkpoint_dir, WEIGHTS_SCHEMA))

    def save(self, state: TrainingState, scaler: Scaler) -> None:
        """Save weights, optimizer state, any unaveraged replicas, scaler and history together, as named tensors."""
        history_rows = [
            (entry.epoch_no, entry.split_name == "train", *entry[2:])
            for entry in state.history
        ]
        tensors = {
            **{
                f"weights/{name}": tensor
                for name, tensor in state.model.named_tensors().items()
            },
            **{
                f"scaler/{name}": np.array([index, *scaler.moments[name]])
                for index, name in enumerate(scaler.inputs)
            },
            **{
                f"unaveraged/{name}": tensor
                for name, tensor in zip(ReplicaStates._fields, state.unaveraged or ())
            },
            "moments": state.moments,
            "stretch": np.array([state.stretch]),
            "history": np.array(history_rows, float),
        }
        self.table.write(
            state.epoch_no,
            tensors_to_df(self.table.spark, _STATE_NAME, tensors, state.model.network),
        )

    def latest(self, network: Network) -> tuple[TrainingState, Scaler] | None:
        """Load the latest complete checkpoint, or return None if there is none."""
        if not (epochs := self.table.versions()):
            return None
        tensors, _ = read_tensors(self.table.read(epochs[-1:]), _STATE_NAME, network)

        def select_by_prefix(prefix: str) -> dict[str, np.ndarray]:
            return {
                name.removeprefix(prefix): tensor
                for name, tensor in tensors.items()
                if name.startswith(prefix)
            }

        history = tuple(
            EpochMetrics(
                int(epoch),
                "train" if is_train else "test",
                int(row_count),
                loss,
                None if np.isnan(accuracy) else accuracy,
            )
            for epoch, is_train, row_count, loss, accuracy in tensors[
                "history"
            ].tolist()
        )
        model = model_from_tensors(select_by_prefix("weights/"), _STATE_NAME, network)
        sorted_stats = sorted(
            (*values.tolist(), name)
            for name, values in select_by_prefix("scaler/").items()
        )
        moments = {name: (mean, stddev) for _, mean, stddev, name in sorted_stats}
        unaveraged = (
            ReplicaStates(**replica_tensors)
            if (replica_tensors := select_by_prefix("unaveraged/"))
            else None
        )
        state = TrainingState(
            model,
            epochs[-1],
            tensors["moments"],
            history,
            tensors["stretch"].item(),
            unaveraged,
        )
        return state, Scaler(list(moments), moments)


def train_resumably(
    frame: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    target: str,
    network: Network,
    recipe: TrainingConfig,
    states: TrainingStates | None,
    is_train: str = "true",
    scaler: Scaler | None = None,
    stop_after: int | None = None,
) -> tuple[TrainingState, Scaler]:
    """Standardise a DataFrame and train on it, resuming from the latest checkpoint in ``states`` if there is one.

    A checkpoint is saved after every epoch, including per-replica weights and moments if it falls between averaging
    rounds. A run can therefore stop after any epoch, through failure or ``stop_after``, and still produce the same
    model as an uninterrupted run. Each checkpoint is written asynchronously during the next epoch. A new run fits its
    own ``scaler`` unless one is provided.
    """
    spark = frame.sparkSession
    checkpoint = states.latest(network) if states else None
    state, scaler = checkpoint or (
        TrainingState(recipe.new_model(network)),
        scaler or Scaler.fit(frame.filter(is_train), inputs),
    )
    if list(scaler.inputs) != list(inputs):
        raise ValueError(
            f"the stored run has the inputs {scaler.inputs}, not {list(inputs)}"
        )
    examples_df = to_training_examples(
        frame, keys, scaler.scaled_inputs(), quoted(target), is_train
    )
    with sharded(
        examples_df, network, recipe.replicas, resident=True
    ) as shards, ThreadPoolExecutor(1) as writer:
        save_future, passes = None, recipe.passes(
            state.epoch_no, stop_after, longest=1 if states else None
        )
        for state in iter_epochs(shards, state, recipe, passes=passes):
            if save_future:
                save_future.result()
            if states:
                save_future = writer.submit(
                    inheritable_thread_target(spark)(states.save), state, scaler
                )
        if save_future:
            save_future.result()
    return state, scaler
