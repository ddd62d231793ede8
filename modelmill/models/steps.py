"""Executor-side routines for model evaluation, mini-batch optimizer steps and gradient accumulation."""

from collections.abc import Callable, Sequence
from functools import cache, lru_cache, partial

import numpy as np

from modelmill.models.network import BatchBuffers, Operations, Model, Network, with_short_buffers
from modelmill.models.recipes import Optimizer, TrainingConfig
from modelmill.models.shards import Block

# Adam's decay rates and the term that keeps its denominator positive (Kingma and Ba 2015).
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
# After this many steps, both of Adam's bias corrections round to 1 in single precision.
ADAM_SETTLED_STEPS = 20_000
# Number of rows whose outputs are buffered for all models at once.
EVAL_BATCH_SIZE = 8192
# Number of input values gathered in shuffled order at once, so they are still in the CPU cache for their steps.
MAX_GATHER_VALUES = 1 << 16


def init_optimizer_state(optimizer: Optimizer, model: Model) -> np.ndarray:
    """Return the initial optimizer state: a step count and two moments per weight for Adam, otherwise empty."""
    return np.zeros(1 + 2 * len(model.weights) if optimizer == "adam" else 0)


def apply_optimizer_step(weights: np.ndarray, gradient: np.ndarray, moments: np.ndarray, rate: float) -> None:
    """Update the weights in place, using Adam if ``moments`` is non-empty and plain gradient descent otherwise."""
    for op in _step_calls(weights, gradient.copy(), moments, rate):
        op()


def _step_calls(
    weights: np.ndarray, gradient: np.ndarray, moments: np.ndarray, rate: float, rows: int = 1, settled: bool = False
) -> Operations:
    """Build the operations of ``apply_optimizer_step`` for a gradient summed over ``rows`` examples.

    The operations read the gradient buffer when they run and overwrite it. With ``settled``, Adam skips bias
    correction and does not increment its step count.
    """
    # Dividing by a power of two is exact, so SGD can fold the division into the learning rate.
    if not len(moments) and rows.bit_count() == 1:
        rate, rows = rate / rows, 1
    step_size, bias_correction, epsilon, divisor = (np.array(value, weights.dtype) for value in (rate, 1, ADAM_EPSILON, rows))
    update_ops = [partial(np.multiply, step_size, gradient, gradient), partial(np.subtract, weights, gradient, weights)]
    if not len(moments):
        return update_ops if rows == 1 else [partial(np.divide, gradient, divisor, gradient), *update_ops]
    (beta1, beta2), moving_averages, deltas = ADAM_BETAS, moments[1:], np.empty_like(moments[1:])
    (first_moment, second_moment), (first_delta, second_delta) = moving_averages.reshape(2, -1), deltas.reshape(2, -1)
    one_minus_betas = np.array([1 - beta1, 1 - beta2], weights.dtype).repeat(len(weights))

    def advance_step() -> None:
        moments[0] = step_count = moments.item(0) + 1
        step_size[()], bias_correction[()] = rate / (1 - beta1**step_count), 1 - beta2**step_count

    corrected_sqrt_ops = [advance_step, partial(np.divide, second_moment, bias_correction, gradient), partial(np.sqrt, gradient, gradient)]
    return [
        partial(np.divide, gradient, divisor, first_delta),
        partial(np.square, first_delta, second_delta),
        partial(np.subtract, deltas, moving_averages, deltas),
        partial(np.multiply, one_minus_betas, deltas, deltas),
        partial(np.add, moving_averages, deltas, moving_averages),
        *([partial(np.sqrt, second_moment, gradient)] if settled else corrected_sqrt_ops),
        partial(np.add, gradient, epsilon, gradient),
        partial(np.divide, first_moment, gradient, gradient),
        *update_ops,
    ]


@with_short_buffers
def measure(block: Block, models: Sequence[Model], with_test: bool) -> np.ndarray:
    """Return the row count, summed loss and number of correct predictions per model and split (train, then test).

    The models must share one network. Each batch is loaded once and stays in the CPU cache while all are evaluated.
    """
    network, weights, sums = models[0].network, models[0].weights.copy(), np.zeros((len(models), 2, 3))
    buffers = BatchBuffers(network, network.tensors(weights), batch_size := network.block_rows)
    for split_no, split_mask in enumerate((block.is_train, ~block.is_train & with_test)):
        for indices in _split_into_chunks(np.flatnonzero(split_mask), EVAL_BATCH_SIZE):
            outputs = np.empty((len(models), len(buffers.outputs), -(-len(indices) // batch_size), batch_size), weights.dtype)
            for batch_no, inputs in enumerate(network.batches(block.inputs.take(indices, axis=0), weights.dtype)):
                buffers.load(inputs)
                for model_outputs, model in zip(outputs[:, :, batch_no], models):
                    weights[...] = model.weights
                    model_outputs[...] = buffers.compute()
            targets, outputs = block.targets[indices], outputs.reshape(*outputs.shape[:2], -1)[..., : len(indices)]
            sums[:, split_no, 0] += len(indices)
            sums[:, split_no, 1:] += [network.losses_and_hits(model_outputs, targets).sum(axis=1) for model_outputs in outputs]
    return sums


class Replica:
    """A task-local copy of a model and its optimizer, in single precision. ``state`` holds weights, then moments."""

    def __init__(self, network: Network, state: np.ndarray, recipe: TrainingConfig):
        self.network, self.state, self.recipe = network, state.astype(np.float32), recipe
        self.weights, self.moments = np.split(self.state, [network.weight_count])
        self._gradient, self._penalty = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for weight_penalty in network.tensors(self._penalty)[::2]:
            weight_penalty[...] = recipe.l2
        tensors, gradients = network.tensors(self.weights), network.tensors(self._gradient)
        self._batch_of = partial(BatchBuffers, network, tensors, into=gradients)
        self._full_steps, self._last_step_on = self._steps_on(recipe.batch_size), lru_cache(1)(self._steps_on)

    @with_short_buffers
    def train_on(self, block: Block, epoch_no: int, part: int) -> None:
        """Shuffle the block's training rows and run one step per mini-batch assigned to this ``part`` of the epoch."""
        config, batch_size = self.recipe, self.recipe.batch_size
        if config.reset_adam and not block.block_no:
            self.moments[:] = 0
        # Flush subnormals to zero. Dead units decay to these values, which are negligible but slow down multiplication.
        self.state[np.abs(self.state) < np.finfo(np.float32).tiny] = 0

        rng = np.random.default_rng([config.seed, epoch_no, block.shard_no, block.block_no])
        # Shuffling a large block is memory-bound, and int32 indices halve the memory traffic.
        rng.shuffle(indices := np.flatnonzero(block.is_train).astype(np.int32))
        block, (num_full_batches, remainder) = block.for_steps(), divmod(len(indices), batch_size)
        batches = indices[: num_full_batches * batch_size].reshape(num_full_batches, batch_size)[part :: config.averagings_per_epoch]
        for batch_indices in _split_into_chunks(batches, max(1, MAX_GATHER_VALUES // (batch_size * self.network.input_size))):
            self._full_steps(block, batch_indices)
        if remainder and num_full_batches % config.averagings_per_epoch == part:
            self._last_step_on(remainder)(block, indices[None, -remainder:])

    def _steps_on(self, size: int) -> Callable[[Block, np.ndarray], None]:
        """Build a function that runs one step per mini-batch, each given as ``size`` row indices into a block."""
        weights, gradient, config, network = self.weights, self._gradient, self.recipe, self.network
        gradient_sum, get_buffers, step_count = np.zeros_like(weights), cache(self._batch_of), self.moments[:1]
        compute_l2_gradient, accumulate = partial(np.multiply, self._penalty, weights, gradient_sum), partial(np.add, gradient_sum, gradient, gradient_sum)
        if size <= network.block_rows:
            inputs, targets, ops = get_buffers(size).rows, get_buffers(size).targets, get_buffers(size).calls
            labelled = get_buffers(size).labelled
            gradient_sum, ops = (gradient_sum, [*ops, compute_l2_gradient, accumulate]) if config.l2 else (gradient, ops)
        else:
            labelled, ops = np.zeros((size, 1 + network.input_size), weights.dtype), [compute_l2_gradient]
            inputs, targets = labelled[:, 1:], labelled[:, 0]
            inputs = np.zeros(inputs.shape, np.uint8) if network.takes_images else inputs
            for input_chunk, target_chunk in zip(_split_into_chunks(inputs, network.block_rows), _split_into_chunks(targets, network.block_rows)):
                ops += [partial(get_buffers(len(input_chunk)).backward, input_chunk, target_chunk), accumulate]
        build_step_ops = partial(_step_calls, weights, gradient_sum, self.moments, config.learning_rate, size)
        bias_corrected_ops, uncorrected_ops = ops + build_step_ops(), ops + build_step_ops(settled=True)

        def run_steps(block: Block, batch_indices: np.ndarray) -> None:
            step_ops = bias_corrected_ops
            if len(step_count) and step_count[0] >= ADAM_SETTLED_STEPS:
                step_ops, step_count[0] = uncorrected_ops, step_count[0] + len(batch_indices)
            if network.takes_images:
                for batch in zip(block.inputs.take(batch_indices, axis=0), block.targets.take(batch_indices)):
                    inputs[...], targets[...] = batch
                    for op in step_ops:
                        op()
            else:
                # Indices are always in range, and clipping is cheaper than bounds checking.
                for batch in block.labelled.take(batch_indices, axis=0, mode="clip"):
                    labelled[...] = batch
                    for op in step_ops:
                        op()

        return run_steps


def compute_gradient_sums(model: Model, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the row count, summed loss and number of correct predictions, followed by the gradient of that loss."""
    network = model.network
    sums, gradient = np.zeros(3 + len(model.weights)), np.zeros_like(model.weights)
    get_buffers = cache(partial(BatchBuffers, network, network.tensors(model.weights), into=network.tensors(gradient)))
    for input_chunk, target_chunk in zip(_split_into_chunks(inputs, network.block_rows), _split_into_chunks(targets, network.block_rows)):
        outputs = get_buffers(len(input_chunk)).backward(input_chunk, target_chunk)
        sums[:3] += len(input_chunk), *network.losses_and_hits(outputs, target_chunk).sum(axis=1)
        sums[3:] += gradient
    return sums


def _split_into_chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]
