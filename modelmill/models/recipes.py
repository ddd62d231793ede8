"""Training configuration and the state of a training run."""

import math
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelmill.models.network import Model, Network
from modelmill.operators.sampling import DEFAULT_SEED
from modelmill.workspace import create_local_df

Optimizer = Literal["sgd", "adam"]

HISTORY_SCHEMA = (
    "epoch_no int, split_name string, row_count bigint, loss double, accuracy double"
)


class TrainingPass(NamedTuple):
    """A unit of training: whole ``epochs`` or one ``part`` of an epoch, optionally followed by replica averaging."""

    epochs: int
    part: int
    ends_epoch: bool
    averages: bool


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and parallelism settings for a training run.

    ``l2`` adds ``l2 / 2`` times the squared weights, excluding biases, to each batch's summed loss. ``start`` names an
    initialisation scheme of ``Model.random``. ``reset_adam`` resets the Adam state at the start of every epoch.

    The remaining settings control data parallelism and are independent of the input table and the cluster. ``replicas``
    copies of the model train in parallel, one task each, so use more on a large cluster. They are averaged after every
    ``local_epochs`` epochs, or ``averagings_per_epoch`` times per epoch. Averaging n replicas makes about 1/n of the
    progress of sequential steps. To compensate, a line search scales the averaged update by increasing extrapolation
    factors (``stretches``) while the loss over all training rows keeps decreasing. Evaluating a factor costs about a
    third of an epoch. If ``retry_stretches`` is false, a factor outperformed by a smaller one is dropped permanently,
    and the last remaining factor is applied without evaluation.
    """

    optimizer: Optimizer
    learning_rate: float
    batch_size: int
    epochs: int
    l2: float = 0.0
    start: str = "glorot_uniform"
    reset_adam: bool = False
    replicas: int = 8
    local_epochs: int = 1
    averagings_per_epoch: int = 1
    stretches: tuple[float, ...] = (1,)
    retry_stretches: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.optimizer not in ("sgd", "adam"):
            raise ValueError(
                f"the optimizer is 'sgd' or 'adam', not {self.optimizer!r}"
            )
        sizes = (
            self.batch_size,
            self.epochs,
            self.replicas,
            self.local_epochs,
            min(self.stretches, default=0),
        )
        if min(self.learning_rate, self.averagings_per_epoch, *sizes) <= 0:
            raise ValueError(f"the rate and all sizes must be positive in {self}")
        if min(self.local_epochs, self.averagings_per_epoch) > 1:
            raise ValueError(
                "only one of local_epochs and averagings_per_epoch can exceed 1"
            )

    def new_model(self, network: Network) -> Model:
        """Create a model with randomly initialised weights."""
        return Model.random(network, self.start, self.seed)

    def passes(
        self, start_epoch: int = 0, until: int | None = None, longest: int | None = None
    ) -> list[TrainingPass]:
        """Plan the passes from the end of ``start_epoch`` through epoch ``until``, each at most ``longest`` epochs.

        Replicas are averaged at the same points regardless of how the epoch range is split.
        """
        until = self.epochs if until is None else min(until, self.epochs)
        num_parts = self.averagings_per_epoch
        passes = []
        while start_epoch < until:
            epochs = min(
                self.local_epochs - start_epoch % self.local_epochs,
                until - start_epoch,
                longest or self.epochs,
            )
            start_epoch += epochs
            should_average = (
                start_epoch % self.local_epochs == 0 or start_epoch == self.epochs
            )
            passes += [
                TrainingPass(epochs, part, part + 1 == num_parts, should_average)
                for part in range(num_parts)
            ]
        return passes

    def stretches_after(self, last_factor: float) -> list[float]:
        """Return the candidate extrapolation factors in ascending order, given the last one selected."""
        max_factor = (
            math.inf if self.retry_stretches else max(last_factor, min(self.stretches))
        )
        return sorted(factor for factor in set(self.stretches) if factor <= max_factor)


class EpochMetrics(NamedTuple):
    """A model's mean loss and, for classifiers, its accuracy on one split."""

    epoch_no: int
    split_name: str
    row_count: int
    loss: float | None = None
    accuracy: float | None = None


class ReplicaStates(NamedTuple):
    """State between averaging rounds: the shared starting weights, and each replica's weights and moments."""

    origin: np.ndarray
    states: np.ndarray


@dataclass(frozen=True, eq=False)
class TrainingState:
    """The state needed to resume training after ``epoch_no``.

    ``moments`` is the optimizer state and ``stretch`` is the last selected extrapolation factor. Between averaging
    rounds, ``model`` is the model that averaging would produce, and the replicas resume from ``unaveraged``.
    """

    model: Model
    epoch_no: int = 0
    moments: np.ndarray | None = None
    history: tuple[EpochMetrics, ...] = ()
    stretch: float = math.inf
    unaveraged: ReplicaStates | None = None

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return the metrics history as a DataFrame."""
        return create_local_df(spark, self.history, HISTORY_SCHEMA)

    def after(self, epoch_no: int, split_name: str) -> EpochMetrics:
        """Return a split's metrics after the given epoch. Loss and accuracy are None if the split is empty."""
        matches = (
            entry for entry in self.history if entry[:2] == (epoch_no, split_name)
        )
        return next(matches, EpochMetrics(epoch_no, split_name, 0))

    def final(self, split_name: str) -> EpochMetrics:
        """Return a split's metrics after the last epoch."""
        return self.after(self.epoch_no, split_name)
