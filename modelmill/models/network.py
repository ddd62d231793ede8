"""Per-batch forward and backward passes of a small feed-forward network, run within a task.

The batch dimension is the last axis, so convolution and pooling windows are contiguous in memory.
All model weights are stored in one flat vector, which tasks exchange and average.

Batches are so small that allocating arrays and views for each would cost more than the computation. Each layer
therefore preallocates its buffers and appends the NumPy calls that fill them to ``ops``; ``BatchBuffers`` replays
those operations for every batch.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, wraps
from itertools import accumulate, groupby, pairwise
from operator import setitem
from typing import Literal

import numpy as np

from modelmill.functions.matrices import Shape, aligned_zeros, split_into_views
from modelmill.functions.numeric import EPSILON
from modelmill.functions.pixels import normalised_levels
from modelmill.functions.scores import LOGIT_LIMIT

Activation = Literal["relu", "tanh", "linear"]
Objective = Literal["binary", "softmax", "squared"]
Operations = list[Callable[[], object]]

_BUFFER_SIZE = 2048


@dataclass(frozen=True)
class Dense:
    """A fully connected layer computing ``x * w + b``, with ``w`` of shape [inputs, units].

    Feature maps are flattened in channel, row, column order. If the input ends with an extra row of ones, so does the
    output, and the bias is folded into the matrix multiplication.
    """

    units: int
    activation: Activation = "linear"

    def shapes(self, input_shape: Shape) -> tuple[Shape, Shape]:
        """Return the weight and output shapes."""
        return (math.prod(input_shape), self.units), (self.units,)

    def arrange(self, x: np.ndarray, ops: Operations) -> np.ndarray:
        """Prepare the input for ``forward``. This weight-independent step is a no-op for dense layers."""
        return x

    def forward(
        self,
        x: np.ndarray,
        w: np.ndarray,
        b: np.ndarray,
        ops: Operations,
        output: np.ndarray | None = None,
    ) -> tuple[np.ndarray, tuple]:
        """Record the forward pass. Return the output buffer (allocated if omitted) and the cache for ``backward``."""
        flat = x.reshape(-1, x.shape[-1])
        has_bias_row = len(flat) > len(w)
        if output is None:
            output = aligned_zeros((self.units + has_bias_row, x.shape[-1]), x.dtype)
        y, output[self.units :] = output[: self.units], 1
        if (
            has_bias_row
            and self.units > 1
            and (augmented_w := _augmented_weights_view(w, b)) is not None
        ):
            ops.append(partial(augmented_w.T.dot, flat, y))
        else:
            bias = b[:, None] if self.units > 1 else b.reshape(())
            ops += [partial(w.T.dot, flat[: len(w)], y), partial(np.add, y, bias, y)]
        ops += _activation_forward_ops(y, self.activation)
        return output, (x[:-1] if has_bias_row else x, y)

    def backward(
        self,
        grad: np.ndarray,
        cache: tuple,
        w: np.ndarray,
        into: Sequence[np.ndarray],
        needs_input_grad: bool,
        ops: Operations,
    ) -> np.ndarray | None:
        """Record ops that write the ``w`` and ``b`` gradients to ``into``. Return the input gradient if requested."""
        x, y = cache
        ops += _activation_backward_ops(grad, y, self.activation, grad)
        ops += [
            partial(x.reshape(len(w), -1).dot, grad.T, into[0]),
            partial(np.add.reduce, grad, 1, None, into[1]),
        ]
        if not needs_input_grad:
            return None
        input_grad = aligned_zeros(x.shape, x.dtype)
        ops.append(partial(w.dot, grad, input_grad.reshape(len(w), -1)))
        return input_grad


@dataclass(frozen=True)
class Convolution:
    """A stride-1 convolution (cross-correlation) layer with optional 2x2 average pooling.

    Weights have shape [filters, channels, size, size]. Pooling drops the last row or column of an odd-sized map.
    """

    filters: int
    size: int
    activation: Activation
    padding: int = 0
    pool: bool = True

    def shapes(self, input_shape: Shape) -> tuple[Shape, Shape]:
        """Return the weight and output shapes."""
        conv_dims = [dim + 2 * self.padding - self.size + 1 for dim in input_shape[1:]]
        if min(conv_dims) < (2 if self.pool else 1):
            raise ValueError(f"{self} does not fit inputs of shape {input_shape}")
        output_dims = [dim // 2 if self.pool else dim for dim in conv_dims]
        return (self.filters, input_shape[0], self.size, self.size), (
            self.filters,
            *output_dims,
        )

    def arrange(self, x: np.ndarray, ops: Operations) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded input and its sliding windows, with columns grouped by offset in the pooling window."""
        padded, pool_size = x, 2 if self.pool else 1
        if pad := self.padding:
            padded = aligned_zeros(np.add(x.shape, (0, 2 * pad, 2 * pad, 0)), x.dtype)
            ops.append(partial(np.copyto, padded[:, pad:-pad, pad:-pad], x))
        columns = np.arange((padded.shape[2] - self.size + 1) // pool_size * pool_size)
        return padded, self._windows(padded, columns.reshape(-1, pool_size).T, ops)

    def forward(
        self, x: tuple, w: np.ndarray, b: np.ndarray, ops: Operations
    ) -> tuple[np.ndarray, tuple]:
        """Record the forward pass. Return the output buffer and the cache for ``backward``."""
        padded, windows = x
        pool_size = windows.shape[1]
        num_positions = windows.shape[-1]
        batch_size = padded.shape[3]
        # Keep separate feature maps for each pooling offset, so pooling only needs whole-array additions.
        y = aligned_zeros(
            (
                pool_size,
                pool_size,
                self.filters,
                len(windows) // pool_size,
                num_positions,
            ),
            padded.dtype,
        )
        y_by_row = y.transpose(3, 0, 1, 2, 4)
        filters = w.reshape(self.filters, -1)
        windows = windows[: len(y_by_row) * pool_size].reshape(
            -1, pool_size, *windows.shape[1:]
        )
        # One matmul per output row keeps the operands in CPU cache and is several times faster than one large matmul.
        for row_index, patches in _iter_patches(windows, ops):
            ops.append(partial(np.matmul, filters, patches, y_by_row[row_index]))
        feature_maps = y.reshape(pool_size**2, self.filters, -1)
        ops += [
            partial(np.add, feature_maps, b[:, None], feature_maps),
            *_activation_forward_ops(feature_maps, self.activation),
        ]
        pooled = y[0, 0]
        if self.pool:
            row_pair_sums = aligned_zeros(y.shape[1:], y.dtype)
            pooled = aligned_zeros(pooled.shape, y.dtype)
            ops += [
                partial(np.add, *y, row_pair_sums),
                partial(np.add, *row_pair_sums, pooled),
                partial(np.multiply, pooled, np.array(0.25, y.dtype), pooled),
            ]
        return pooled.reshape(self.filters, len(y_by_row), -1, batch_size), (padded, y)

    def backward(
        self,
        grad: np.ndarray,
        cache: tuple,
        w: np.ndarray,
        into: Sequence[np.ndarray],
        needs_input_grad: bool,
        ops: Operations,
    ) -> np.ndarray | None:
        """Record ops that write the ``w`` and ``b`` gradients to ``into``. Return the input gradient if requested."""
        padded, y = cache
        num_rows, num_cols = (dim - self.size + 1 for dim in padded.shape[1:3])
        if self.pool:
            grad = self._unpooled(grad, y, num_rows, num_cols, ops)
        else:
            ops += _activation_backward_ops(
                grad, y.reshape(grad.shape), self.activation, grad
            )
        w_grad_by_row = aligned_zeros((num_rows, self.filters, w[0].size), y.dtype)
        for row_index, patches in _iter_patches(
            self._windows(padded, np.arange(num_cols)[None], ops)[:, 0], ops
        ):
            ops.append(
                partial(
                    np.matmul,
                    _as_row_matrices(grad)[row_index],
                    patches.mT,
                    w_grad_by_row[row_index],
                )
            )
        ops += [
            partial(
                np.add.reduce, w_grad_by_row, 0, None, into[0].reshape(self.filters, -1)
            ),
            partial(np.add.reduce, grad.reshape(self.filters, -1), 1, None, into[1]),
        ]
        return self._spread(grad, w, ops) if needs_input_grad else None

    def _spread(self, grad: np.ndarray, w: np.ndarray, ops: Operations) -> np.ndarray:
        """Record ops that compute the input gradient from the pre-activation gradient, and return its buffer.

        The gradient is accumulated in [row, channel, column, example] layout, with each product zero-padded to the
        full row width. Each pair of output row and filter column then updates one contiguous block of memory.
        """
        (num_rows, num_cols, batch_size), channels, size, pad = (
            grad.shape[1:],
            w.shape[1],
            self.size,
            self.padding,
        )
        height = num_rows + size - 1
        width = num_cols + size - 1
        padded_grad = aligned_zeros((height + 1, channels, width, batch_size), w.dtype)
        filters = aligned_zeros((size, size, channels, self.filters), w.dtype)
        products = aligned_zeros((w[0].size, width * batch_size), w.dtype)
        ops += [partial(padded_grad.fill, 0), partial(np.copyto, filters, w.T)]
        filters = filters.reshape(-1, self.filters)
        unpadded_products = products[:, : num_cols * batch_size]
        for row in reversed(range(num_rows)):
            ops.append(
                partial(
                    np.matmul, filters, _as_row_matrices(grad)[row], unpadded_products
                )
            )
            for col_offset, col_products in enumerate(products.reshape(size, -1)):
                grad_slice = padded_grad[row:].reshape(-1)[col_offset * batch_size :][
                    : len(col_products)
                ]
                ops.append(partial(np.add, grad_slice, col_products, grad_slice))
        cropped_grad = padded_grad[pad : height - pad, :, pad : width - pad].swapaxes(
            0, 1
        )
        input_grad = aligned_zeros(cropped_grad.shape, w.dtype)
        ops.append(partial(np.copyto, input_grad, cropped_grad))
        return input_grad

    def _windows(
        self, padded: np.ndarray, columns: np.ndarray, ops: Operations
    ) -> np.ndarray:
        """Return sliding windows for groups of output columns, as [row, group, channel, filter weight, position]."""
        channels, height, width, batch_size = padded.shape
        starts = (
            width * np.arange(channels * height).reshape(channels, height, 1, 1)
            + np.arange(self.size)[:, None]
        )
        # Windows of consecutive output rows overlap in one buffer, so it only needs to be filled once.
        shifted = _gather_rows(
            padded.reshape(-1, batch_size), starts + columns[:, None, None, None], ops
        )
        group_stride, channel_stride, row_stride, col_stride, _, example_stride = (
            shifted.strides
        )
        shape = (
            height - self.size + 1,
            len(columns),
            channels,
            self.size**2,
            columns.shape[1] * batch_size,
        )
        return np.ndarray(
            shape,
            shifted.dtype,
            shifted,
            strides=(
                row_stride,
                group_stride,
                channel_stride,
                col_stride,
                example_stride,
            ),
        )

    def _unpooled(
        self,
        grad: np.ndarray,
        y: np.ndarray,
        num_rows: int,
        num_cols: int,
        ops: Operations,
    ) -> np.ndarray:
        """Record backpropagation through pooling and activation, and return the pre-activation gradient buffer.

        The layout is [filter, row, column, example]. A row or column dropped by pooling gets a zero gradient.
        """
        (num_filters, pooled_height, pooled_width, batch_size), y_by_offset = (
            grad.shape,
            y.reshape(4, -1),
        )
        grad_by_offset = aligned_zeros((y.size // batch_size + 1, batch_size), y.dtype)
        scaled_grad = grad.reshape(-1)
        ops.append(
            partial(np.multiply, scaled_grad, np.array(0.25, y.dtype), scaled_grad)
        )
        ops += _activation_backward_ops(
            scaled_grad,
            y_by_offset,
            self.activation,
            grad_by_offset[:-1].reshape(y_by_offset.shape),
        )
        indices = np.full((num_filters, num_rows, num_cols), len(grad_by_offset) - 1)
        pooled_indices = np.arange(len(grad_by_offset) - 1).reshape(
            2, 2, num_filters, pooled_height, pooled_width
        )
        indices[:, : 2 * pooled_height, : 2 * pooled_width] = pooled_indices.transpose(
            2, 3, 0, 4, 1
        ).reshape(num_filters, 2 * pooled_height, 2 * pooled_width)
        return _gather_rows(grad_by_offset, indices, ops)


def _iter_patches(
    windows: np.ndarray, ops: Operations
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield output row indices and their patches as [filter weight, position] matrices.

    The patch buffer is reused, so consume each item before advancing to the next.
    """
    if windows.shape[-3] == 1:
        yield (), windows[..., 0, :, :]
        return
    patch_buffer = aligned_zeros(windows.shape[-3:], windows.dtype)
    for row_index in np.ndindex(windows.shape[:-3]):
        ops.append(partial(np.copyto, patch_buffer, windows[row_index]))
        yield row_index, patch_buffer.reshape(-1, windows.shape[-1])


def _gather_rows(
    matrix: np.ndarray, indices: np.ndarray, ops: Operations
) -> np.ndarray:
    """Record an op that gathers the matrix rows at ``indices``, and return its output buffer."""
    rows = aligned_zeros((*indices.shape, matrix.shape[1]), matrix.dtype)
    # Indices are always in range. Use "clip" because bounds checking makes NumPy write through a temporary copy.
    ops.append(partial(matrix.take, np.ascontiguousarray(indices), 0, rows, "clip"))
    return rows


def with_short_buffers(function: Callable) -> Callable:
    """Wrap ``function`` to run with a smaller NumPy ufunc buffer.

    NumPy then processes rows of a few thousand values in place instead of first copying them into a larger buffer.
    """

    @wraps(function)
    def wrapper(*args: object, **kwargs: object) -> object:
        with np.errstate():
            np.setbufsize(_BUFFER_SIZE)
            return function(*args, **kwargs)

    return wrapper


def _as_row_matrices(feature_maps: np.ndarray) -> np.ndarray:
    """View a [filter, row, column, example] array as one [filter, position] matrix per row."""
    return feature_maps.reshape(*feature_maps.shape[:2], -1).swapaxes(0, 1)


def _augmented_weights_view(w: np.ndarray, b: np.ndarray) -> np.ndarray | None:
    """Return a view of ``w`` with ``b`` as an extra row, or None unless ``b`` directly follows it in one buffer."""
    if w.base is not b.base or not (
        w.flags.c_contiguous and b.ctypes.data == w.ctypes.data + w.nbytes
    ):
        return None
    return np.lib.stride_tricks.as_strided(
        w, (len(w) + 1, len(b)), (b.nbytes, b.itemsize), writeable=False
    )


def _activation_forward_ops(x: np.ndarray, activation: Activation) -> Operations:
    if activation == "relu":
        return [partial(np.maximum, x, aligned_zeros(x.shape[-2:], x.dtype), out=x)]
    return [partial(np.tanh, x, x)] if activation == "tanh" else []


def _activation_derivative(
    output: np.ndarray, activation: Activation, ops: Operations
) -> np.ndarray:
    """Record ops that compute the ReLU (boolean mask) or tanh derivative from ``output``, and return its buffer."""
    if activation == "relu":
        derivative = np.empty(output.shape, bool)
        ops.append(partial(np.greater, output, np.zeros((), output.dtype), derivative))
    else:
        derivative = aligned_zeros(output.shape, output.dtype)
        ops += [
            partial(np.square, output, derivative),
            partial(np.subtract, np.ones((), output.dtype), derivative, derivative),
        ]
    return derivative


def _activation_backward_ops(
    grad: np.ndarray, output: np.ndarray, activation: Activation, into: np.ndarray
) -> Operations:
    if activation == "linear":
        return [] if into is grad else [partial(np.copyto, into, grad)]
    derivative = _activation_derivative(output, activation, ops := [])
    return [*ops, partial(np.multiply, grad, derivative, into)]


def _make_copy_op(source: np.ndarray, into: np.ndarray) -> Callable[[], None]:
    """Return an op that copies by assignment, which is twice as fast as ``np.copyto`` for small arrays."""
    return partial(setitem, into, ..., source)


def _lengths_to_slices(lengths: Iterable[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]


@dataclass(frozen=True)
class Network:
    """A network architecture. An ``input_shape`` of (channels, height, width) denotes raw pixels, which it normalises.

    The ``objective`` determines the last layer's output: a single logit, one logit per class, or a regression value.
    """

    input_shape: Shape
    layers: tuple[Dense | Convolution, ...]
    objective: Objective

    @classmethod
    def dense(
        cls,
        num_inputs: int,
        hidden_sizes: Sequence[int],
        activation: Activation,
        objective: Objective,
    ) -> "Network":
        """Build a multilayer perceptron with one output."""
        return cls(
            (num_inputs,),
            (*(Dense(units, activation) for units in hidden_sizes), Dense(1)),
            objective,
        )

    def with_inputs(self, num_inputs: int) -> "Network":
        """Return a copy with the same layers and ``num_inputs`` input features."""
        return replace(self, input_shape=(num_inputs,))

    @property
    def input_size(self) -> int:
        """The number of values in one example."""
        return math.prod(self.input_shape)

    @property
    def weight_count(self) -> int:
        """The number of weights and biases."""
        return sum(map(math.prod, self.tensor_shapes().values()))

    @property
    def takes_images(self) -> bool:
        """Whether the inputs are raw pixels."""
        return len(self.input_shape) == 3

    @property
    def block_rows(self) -> int:
        """The preferred number of examples to process at once."""
        return 32 if self.takes_images else 1024

    def tensor_shapes(self) -> dict[str, Shape]:
        """Return parameter shapes by name: ``wk`` for the weights and ``bk`` for the biases of layer k."""
        shapes, shape = {}, self.input_shape
        for layer_number, layer in enumerate(self.layers, start=1):
            shapes[f"w{layer_number}"], shape = layer.shapes(shape)
            shapes[f"b{layer_number}"] = shape[:1]
        return shapes

    def tensors(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views with the order and shapes of ``tensor_shapes``."""
        return split_into_views(vector, self.tensor_shapes().values())

    def batches(self, rows: np.ndarray, dtype: np.dtype) -> Iterator[np.ndarray]:
        """Yield batches in the layout of ``BatchBuffers.inputs``.

        Batches are padded to a fixed size so that identical examples produce bitwise-identical outputs.
        """
        size = self.block_rows
        pixel_lookup = normalised_levels().astype(dtype)
        for start in range(0, max(1, len(rows)), size):
            batch = rows[start : start + size]
            batch = (
                batch
                if len(batch) == size
                else np.pad(batch, [(0, size - len(batch)), (0, 0)])
            )
            yield pixel_lookup.take(batch.T) if self.takes_images else batch.T

    def backward(
        self,
        tensors: Sequence[np.ndarray],
        rows: np.ndarray,
        targets: np.ndarray,
        into: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Write the gradients of the batch's summed loss to ``into`` and return the outputs."""
        return BatchBuffers(self, tensors, len(rows), into).backward(rows, targets)

    def losses_and_hits(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return two rows: each example's loss, and whether it was classified correctly (always 0 for regression)."""
        outputs = outputs.astype(float)
        if self.objective == "squared":
            return np.stack([(outputs[0] - targets) ** 2, np.zeros(len(targets))])
        if self.objective == "binary":
            probs = _sigmoid(outputs[0]).clip(EPSILON, 1 - EPSILON)
            return np.stack(
                [
                    -np.log(np.where(targets == 1, probs, 1 - probs)),
                    (probs >= 0.5) == targets,
                ]
            )
        probs = _softmax(outputs)[targets.astype(int), np.arange(len(targets))]
        return np.stack([-np.log(probs + EPSILON), outputs.argmax(axis=0) == targets])


class BatchBuffers:
    """Preallocated network buffers for ``size`` examples. Each pass reads the current values of ``tensors``.

    If gradient tensors are passed as ``into``, running ``calls`` fills them from ``rows`` and ``targets``. For
    non-image inputs, ``labelled`` is a combined view of both, with each example's target before its features.
    """

    def __init__(
        self,
        network: Network,
        tensors: Sequence[np.ndarray],
        size: int,
        into: Sequence[np.ndarray] = (),
    ):
        self.calls = []
        self._loading = []
        self._forward = []
        self.labelled = None
        allocate_buffers = (
            self._lay_out_by_layer if network.takes_images else self._lay_out_stacked
        )
        allocate_buffers(network, tensors, size, into)

    def _lay_out_by_layer(
        self,
        network: Network,
        tensors: Sequence[np.ndarray],
        size: int,
        into: Sequence[np.ndarray],
    ) -> None:
        """Allocate separate buffers and record the ops for each layer of an image network."""
        dtype, caches = tensors[0].dtype, []
        self.inputs, self.targets = aligned_zeros(
            (network.input_size, size), dtype
        ), aligned_zeros((size,), dtype)
        x, self.rows = self.inputs.reshape(*network.input_shape, size), np.zeros_like(
            self.inputs.T, np.intp
        )
        self.calls.append(
            partial(
                normalised_levels().astype(dtype).take, self.rows.T, None, self.inputs
            )
        )
        for layer, w, b in zip(network.layers, tensors[::2], tensors[1::2]):
            layer_input = layer.arrange(x, self._forward if caches else self._loading)
            x, cache = layer.forward(layer_input, w, b, self._forward)
            caches.append(cache)
        self.outputs = x.reshape(-1, size)
        if into:
            self.calls += self._loading + self._forward
            self._slope_of_loss(
                network.objective, grad := aligned_zeros(self.outputs.shape, dtype)
            )
            for index, layer in reversed(list(enumerate(network.layers))):
                offset = 2 * index
                grad = layer.backward(
                    grad,
                    caches[index],
                    tensors[offset],
                    into[offset : offset + 2],
                    index > 0,
                    self.calls,
                )

    def _lay_out_stacked(
        self,
        network: Network,
        tensors: Sequence[np.ndarray],
        size: int,
        into: Sequence[np.ndarray],
    ) -> None:
        """Stack dense layer activations in one buffer and gradients in another, so one op can cover all layers."""
        dtype, layers = tensors[0].dtype, network.layers
        input_slice, *layer_slices = _lengths_to_slices(
            [network.input_size + 2, *(layer.units + 1 for layer in layers)]
        )
        activations = aligned_zeros((layer_slices[-1].stop, size), dtype)
        layer_inputs = []
        self.targets, x, self.labelled = (
            activations[0],
            activations[input_slice][1:],
            activations[input_slice][:-1].T,
        )
        self.inputs, self.rows, x[-1] = x[:-1], x[:-1].T, 1
        for layer, w, b, layer_slice in zip(
            layers, tensors[::2], tensors[1::2], layer_slices
        ):
            layer_inputs.append(x[:-1])
            x, _ = layer.forward(x, w, b, self._forward, activations[layer_slice])
        self.outputs = x[:-1]
        if not into:
            return

        grad_slices = _lengths_to_slices(layer.units for layer in layers)
        grads = aligned_zeros((grad_slices[-1].stop, size), dtype)
        bias_grads = aligned_zeros((grad_slices[-1].stop,), dtype)
        self.calls += self._forward
        self._slope_of_loss(network.objective, grads[grad_slices[-1]])
        derivatives = self._derivatives(layers, activations, layer_slices)
        for index in reversed(range(len(layers))):
            grad = grads[grad_slices[index]]
            if index in derivatives:
                self.calls.append(partial(np.multiply, grad, derivatives[index], grad))
            self.calls.append(partial(layer_inputs[index].dot, grad.T, into[2 * index]))
            if index:
                self.calls.append(
                    partial(tensors[2 * index].dot, grad, grads[grad_slices[index - 1]])
                )
        self.calls.append(partial(np.add.reduce, grads, 1, None, bias_grads))
        self.calls += [
            _make_copy_op(bias_grads[grad_slice], dest)
            for grad_slice, dest in zip(grad_slices, into[1::2])
        ]

    def _derivatives(
        self,
        layers: Sequence[Dense],
        activations: np.ndarray,
        layer_slices: Sequence[slice],
    ) -> dict[int, np.ndarray]:
        """Return the activation derivative buffers of the stacked nonlinear layers, keyed by layer index.

        Consecutive layers with the same activation share ops.
        """
        derivatives = {}
        for activation, group in groupby(
            range(len(layers)), key=lambda index: layers[index].activation
        ):
            if activation == "linear":
                continue
            indices = list(group)
            start, end = (
                layer_slices[indices[0]].start,
                layer_slices[indices[-1]].stop - 1,
            )
            group_derivative = raw_derivative = _activation_derivative(
                activations[start:end], activation, self.calls
            )
            if raw_derivative.dtype != activations.dtype:
                self.calls.append(
                    _make_copy_op(
                        raw_derivative,
                        group_derivative := aligned_zeros(
                            raw_derivative.shape, activations.dtype
                        ),
                    )
                )
            derivatives |= {
                index: group_derivative[layer_slices[index].start - start :][
                    : layers[index].units
                ]
                for index in indices
            }
        return derivatives

    def load(self, inputs: np.ndarray) -> None:
        """Load one batch from ``Network.batches`` and run the weight-independent preprocessing."""
        self.inputs[...] = inputs
        for op in self._loading:
            op()

    def compute(self) -> np.ndarray:
        """Run the forward pass on the loaded inputs. Outputs (one column per example) are valid until the next call."""
        for op in self._forward:
            op()
        return self.outputs

    @with_short_buffers
    def forward(self, batches: Iterable[np.ndarray]) -> np.ndarray:
        """Run the forward pass over ``Network.batches`` and return one row of outputs per example."""
        outputs = []
        for inputs in batches:
            self.load(inputs)
            outputs.append(self.compute().copy().T)
        return np.concatenate(outputs)

    def backward(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Write the gradients of the summed loss. Outputs (one column per example) are valid until the next call."""
        self.rows[...], self.targets[...] = rows, targets
        for op in self.calls:
            op()
        return self.outputs

    def _slope_of_loss(self, objective: Objective, grad: np.ndarray) -> None:
        outputs = self.outputs
        targets = self.targets[None]
        dtype = self.outputs.dtype
        one = np.ones((), dtype)
        if objective == "squared":
            self.calls += [
                partial(np.subtract, outputs, targets, grad),
                partial(np.add, grad, grad, grad),
            ]
        elif objective == "binary":
            self.calls += [
                partial(np.negative, outputs, grad),
                partial(np.minimum, grad, np.full_like(grad, LOGIT_LIMIT), out=grad),
                partial(np.exp, grad, grad),
                partial(np.add, one, grad, grad),
                partial(np.divide, one, grad, grad),
                partial(np.subtract, grad, targets, grad),
            ]
        else:
            reduce_buffer = np.empty_like(targets[0])
            one_hot = np.eye(len(outputs), dtype=dtype)
            self.calls += [
                partial(np.maximum.reduce, outputs, 0, None, reduce_buffer),
                partial(np.subtract, outputs, reduce_buffer, grad),
                partial(np.exp, grad, grad),
                partial(np.add.reduce, grad, 0, None, reduce_buffer),
                partial(np.divide, grad, reduce_buffer, grad),
                lambda: np.subtract(
                    grad, one_hot.take(targets[0].astype(int), 1), grad
                ),
            ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, LOGIT_LIMIT)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True, eq=False)
class Model:
    """A network architecture and its weights."""

    network: Network
    weights: np.ndarray

    @classmethod
    def random(cls, network: Network, init_scheme: str, seed: int) -> "Model":
        """Initialise a model with random weights and zero biases.

        ``init_scheme`` is 'he', 'glorot', 'lecun' or 'small' and sets the variance. Weights are drawn from a normal
        distribution, or from a uniform one if the scheme has the '_uniform' suffix.
        """
        rng = np.random.default_rng(seed)
        weights = np.zeros(network.weight_count)
        tensors = network.tensors(weights)
        for w, b in zip(tensors[::2], tensors[1::2]):
            fan_in, fan_out = w.size // b.size, b.size
            variance = {
                "he": 2 / fan_in,
                "glorot": 2 / (fan_in + fan_out),
                "lecun": 1 / fan_in,
                "small": 0.05**2,
            }[init_scheme.removesuffix("_uniform")]
            is_uniform = init_scheme.endswith("_uniform")
            samples = (
                rng.uniform(-(3**0.5), 3**0.5, w.shape)
                if is_uniform
                else rng.standard_normal(w.shape)
            )
            w[...] = samples * math.sqrt(variance)
        return cls(network, weights)

    def named_tensors(self) -> dict[str, np.ndarray]:
        """Return the weights and biases by name."""
        return dict(
            zip(self.network.tensor_shapes(), self.network.tensors(self.weights))
        )

    def front(self, num_layers: int, pool_last: bool = True) -> "Model":
        """Return the first ``num_layers`` layers as a feature extractor, optionally without the last one's pooling."""
        *leading_layers, last_layer = self.network.layers[:num_layers]
        network = replace(
            self.network,
            layers=(
                *leading_layers,
                last_layer if pool_last else replace(last_layer, pool=False),
            ),
        )
        return Model(network, self.weights[: network.weight_count])

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        """Run inference and return one row of outputs per example.

        Batches are padded to a fixed size so that identical examples produce bitwise-identical outputs.
        """
        network = self.network
        buffers = BatchBuffers(
            network, network.tensors(self.weights), network.block_rows
        )
        return buffers.forward(network.batches(rows, self.weights.dtype))[: len(rows)]
