"""Tests that training steps and evaluation reuse buffers instead of allocating per batch. Inputs are random."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest

from modelmill.datasets import digits, wine
from modelmill.functions.pixels import normalised_levels
from modelmill.models import steps
from modelmill.models.network import BatchBuffers, Convolution, Dense, Model, Network
from modelmill.models.shards import Block


def make_random_block(network, num_rows):
    rng = np.random.default_rng(num_rows)
    shape = (num_rows, network.input_size)
    inputs = (
        rng.integers(0, 256, shape, np.uint8)
        if network.takes_images
        else rng.random(shape, np.float32)
    )
    return Block(
        inputs, rng.integers(0, 2, num_rows).astype(float), np.ones(num_rows, bool)
    )


def make_replica(preset):
    model = preset.recipe.new_model(preset.network)
    state = np.concatenate(
        [model.weights, steps.init_optimizer_state(preset.recipe.optimizer, model)]
    )
    return steps.Replica(preset.network, state, preset.recipe)


def test_cnn_steps_allocate_no_large_arrays_after_warmup():
    replica = make_replica(digits.LENET5)
    block = make_random_block(digits.LENET5.network, 128)
    replica.train_on(block, 1, 0)
    tracemalloc.start()
    replica.train_on(block, 1, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 << 20


def test_models_evaluated_together_share_normalised_images():
    network = digits.SMALL_CNN.network
    block = make_random_block(digits.SMALL_CNN.network, 100)
    models = [Model.random(network, "small", seed) for seed in range(9)]
    with patch(
        "modelmill.models.network.normalised_levels", wraps=normalised_levels
    ) as normalise_spy:
        batched_sums = steps.measure(block, models, with_test=True)
    assert normalise_spy.call_count <= 2
    assert batched_sums.tolist() == [
        steps.measure(block, [model], with_test=True)[0].tolist() for model in models
    ]


def test_layer_buffers_are_built_once_for_full_batches_and_once_for_remainder():
    network = wine.SGD_REGRESSOR.network
    with patch.object(
        Dense, "forward", autospec=True, side_effect=Dense.forward
    ) as forward_spy:
        make_replica(wine.SGD_REGRESSOR).train_on(
            make_random_block(network, 1000), 1, 0
        )
    assert forward_spy.call_count == 2 * len(network.layers)


def test_reused_buffers_do_not_leak_state_between_batches():
    network = digits.LENET5.network
    tensors = network.tensors(Model.random(network, "lecun", 0).weights)
    reused_grad, fresh_grad = np.zeros((2, network.weight_count))
    (images, labels, *_), buffers = make_random_block(network, 8), BatchBuffers(
        network, tensors, 4, network.tensors(reused_grad)
    )
    buffers.backward(images[:4], labels[:4])
    buffers.backward(images[4:], labels[4:])
    network.backward(tensors, images[4:], labels[4:], network.tensors(fresh_grad))
    assert fresh_grad.any() and (reused_grad == fresh_grad).all()


def test_evaluation_reuses_buffers_across_models():
    network = wine.ADAM_REGRESSOR.network
    models = [Model.random(network, "glorot", seed) for seed in range(20)]
    with patch.object(
        Dense, "forward", autospec=True, side_effect=Dense.forward
    ) as forward_spy:
        steps.measure(make_random_block(network, 3000), models, with_test=True)
    assert forward_spy.call_count == len(network.layers)


def test_subnormal_weights_of_dead_unit_are_flushed_to_zero():
    network = wine.ADAM_REGRESSOR.network
    replica = make_replica(wine.ADAM_REGRESSOR)
    weights, biases, *_ = network.tensors(replica.weights)
    weights[:, 0], biases[0] = 1e-40, -100
    replica.train_on(make_random_block(network, 400), 1, 0)
    assert not weights[:, 0].any()


def test_hidden_layers_fuse_biases_into_matmul():
    network = wine.SGD_REGRESSOR.network
    w, b, *_ = network.tensors(
        np.random.default_rng(0).normal(size=network.weight_count)
    )
    inputs = make_random_block(network, 64).inputs
    fused_calls = []
    unfused_calls = []
    augmented_inputs = np.vstack([inputs.T, np.ones(len(inputs))])
    fused_outputs, _ = network.layers[0].forward(augmented_inputs, w, b, fused_calls)
    unfused_outputs, _ = network.layers[0].forward(
        augmented_inputs, w, b.copy(), unfused_calls
    )
    for call in fused_calls + unfused_calls:
        call()
    assert len(fused_calls) == 2
    for outputs in (fused_outputs, unfused_outputs):
        np.testing.assert_allclose(
            outputs,
            np.vstack([np.tanh(inputs @ w + b).T, np.ones(len(inputs))]),
            atol=1e-12,
        )


@pytest.mark.parametrize("padding", [0, 2])
def test_convolution_accumulates_input_gradient_from_contiguous_arrays(padding):
    layer = Convolution(3, 5, "linear", padding)
    rng = np.random.default_rng(0)
    forward_calls = []
    backward_calls = []
    x = rng.normal(size=(2, 9, 12, 4))
    w = rng.normal(size=(3, 2, 5, 5))
    b = np.zeros(3)
    y, cache = layer.forward(layer.arrange(x, forward_calls), w, b, forward_calls)
    grad_output = rng.normal(size=y.shape)
    grad_input = layer.backward(
        grad_output.copy(), cache, w, [w.copy(), b.copy()], True, backward_calls
    )
    for call in forward_calls + backward_calls:
        call()
    assert (grad_input * x).sum() == pytest.approx((grad_output * y).sum(), rel=1e-12)
    assert all(
        array.flags.c_contiguous
        for call in backward_calls
        if call.func is np.add
        for array in call.args
    )


def test_evaluating_large_block_allocates_no_block_sized_arrays():
    network = wine.ADAM_REGRESSOR.network
    block = make_random_block(network, 200_000)._replace(
        is_train=np.arange(200_000) % 5 > 0
    )
    model = Model.random(network, "glorot", 0)
    tracemalloc.start()
    (metric_sums,) = steps.measure(block, [model], with_test=True)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    squared_errors = (model.outputs(block.inputs)[:, 0] - block.targets) ** 2
    expected = [
        [mask.sum(), squared_errors[mask].sum(), 0]
        for mask in (block.is_train, ~block.is_train)
    ]
    np.testing.assert_allclose(metric_sums, expected, rtol=1e-12)
    assert peak_bytes < 4 << 20


@pytest.mark.parametrize(
    "regressor", [wine.SGD_REGRESSOR, wine.ADAM_REGRESSOR], ids=["tanh", "relu"]
)
def test_dense_layers_share_one_activation_derivative_and_one_bias_reduction(regressor):
    network = regressor.network
    weights, gradient = map(
        network.tensors, np.zeros((2, network.weight_count), np.float32)
    )
    ops = [
        call.func
        for call in BatchBuffers(
            network, weights, regressor.recipe.batch_size, gradient
        ).calls
    ]
    assert (
        ops.count(np.add.reduce) == 1
        and ops.count(np.square) + ops.count(np.greater) == 1
    )


@pytest.mark.parametrize("size", [1, 37])
def test_gradient_with_mixed_activations_matches_finite_differences(size):
    layers = (
        Dense(4, "relu"),
        Dense(3, "relu"),
        Dense(5, "tanh"),
        Dense(2),
        Dense(3, "tanh"),
        Dense(1, "tanh"),
    )
    network = Network((3,), layers, "squared")
    weights = np.random.default_rng(1).normal(0.1, 0.5, network.weight_count)
    block = make_random_block(network, size)

    def compute_sums(weights):
        return steps.compute_gradient_sums(
            Model(network, weights), block.inputs, block.targets
        )

    perturbations = 1e-6 * np.eye(len(weights))
    expected = [
        (compute_sums(weights + delta)[1] - compute_sums(weights - delta)[1]) / 2e-6
        for delta in perturbations
    ]
    assert all(tensor.any() for tensor in network.tensors(compute_sums(weights)[3:]))
    np.testing.assert_allclose(compute_sums(weights)[3:], expected, atol=1e-7)


def test_block_training_layout_is_reused_across_scans():
    block = make_random_block(wine.SGD_REGRESSOR.network, 300)
    prepared = block.for_steps()
    assert (prepared.labelled == np.column_stack([block.targets, block.inputs])).all()
    assert (prepared.inputs == block.inputs).all() and np.shares_memory(
        prepared.inputs, prepared.labelled
    )
    assert prepared._replace(reading=1).for_steps().labelled is prepared.labelled


def test_skipping_bias_correction_in_late_adam_steps_is_bitwise_identical(monkeypatch):
    block = make_random_block(wine.ADAM_REGRESSOR.network, 20_050)
    original_step_calls = steps._step_calls
    skip_flags = []

    def step_calls_spy(*args, settled=False):
        return [
            *original_step_calls(*args, settled=settled),
            lambda: skip_flags.append(settled),
        ]

    def train_one_epoch():
        replica = make_replica(wine.ADAM_REGRESSOR)
        replica.moments[0] = 19_990
        replica.train_on(block, 1, 0)
        return replica.state.tobytes()

    monkeypatch.setattr(steps, "_step_calls", step_calls_spy)
    fast_path_state = train_one_epoch()
    assert skip_flags == [False] * 46 + [True] * 55
    monkeypatch.setattr(steps, "ADAM_SETTLED_STEPS", np.inf)
    assert train_one_epoch() == fast_path_state
