"""Brute-force, single-machine reference implementations that share no code with the library."""

import gzip
import math
import re
import struct
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd

from tests.support import load


def quantile_bins(values, keys, n_bins: int) -> list:
    """Assign each value to an equal-frequency bin using a full sort."""
    ranked = sorted(
        (value, key, i)
        for i, (value, key) in enumerate(zip(values, keys))
        if is_finite_number(value)
    )
    result = [None] * len(values)
    for rank, (_, _, i) in enumerate(ranked):
        result[i] = max(
            0, math.ceil(Fraction(n_bins * rank, max(1, len(ranked) - 1))) - 1
        )
    return result


def is_finite_number(value) -> bool:
    """Return whether a value is non-null and finite."""
    return value is not None and math.isfinite(value)


def entropy(labels, epsilon: float = 0.0) -> float:
    """Compute the entropy of a list of labels, in bits."""
    return -sum(
        n / len(labels) * math.log2(n / len(labels) + epsilon)
        for n in Counter(labels).values()
    )


def gain_ratio(bins, labels) -> float:
    """Compute the information gain from splitting the labels by bin, divided by the entropy of the bins."""
    groups = [
        [label for row_bin, label in zip(bins, labels) if row_bin == bin_id]
        for bin_id in set(bins)
    ]
    conditional_entropy = sum(
        len(group) / len(labels) * entropy(group, 1e-12) for group in groups
    )
    return (
        (entropy(labels, 1e-12) - conditional_entropy) / entropy(bins, 1e-12)
        if len(groups) > 1
        else 0.0
    )


def grow_tree(
    df: pd.DataFrame,
    features,
    n_classes: int = 3,
    max_depth: int = 5,
    min_rows: int = 50,
    path="T",
) -> dict:
    """Fit a decision tree by evaluating every midpoint. Return feature, threshold and class counts by node path."""
    labels = df["label"].to_numpy()
    counts = np.bincount(labels, minlength=n_classes)

    def total_entropy(class_counts):
        return -sum(
            n * math.log2(n / sum(class_counts)) for n in class_counts.tolist() if n
        )

    best_split = None
    if max_depth and len(df) >= min_rows and max(counts) < len(df):
        for feature in features:
            values = df[feature].to_numpy(float)
            distinct = np.unique(values)
            for threshold in (distinct[:-1] + distinct[1:]) / 2:
                left = np.bincount(labels[values <= threshold], minlength=n_classes)
                gain = round(
                    (
                        total_entropy(counts)
                        - total_entropy(left)
                        - total_entropy(counts - left)
                    )
                    / len(df),
                    12,
                )
                if best_split is None or gain > best_split[0]:
                    best_split = (gain, feature, threshold)
    if best_split is None:
        return {path: (None, None, counts.tolist())}
    _, feature, threshold = best_split
    children = {"L": df[df[feature] <= threshold], "R": df[df[feature] > threshold]}
    nodes = {path: (feature, threshold, counts.tolist())}
    for side, child_df in children.items():
        nodes |= grow_tree(
            child_df, features, n_classes, max_depth - 1, min_rows, path + side
        )
    return nodes


def audit_file(path: str, data: bytes) -> tuple:
    """Validate an IDX file and return its kind, its status and, if valid, its decoded array."""
    name_match = re.search(r"-(images-idx3|labels-idx1)-ubyte(\.gz)?\Z", path)
    if not name_match:
        return None, "bad_name", None
    kind = name_match[1][:6]
    try:
        data = gzip.decompress(data) if name_match[2] else data
    except (OSError, EOFError, zlib.error):
        return kind, "bad_gzip", None
    n_header_fields, expected_magic = (4, 2051) if kind == "images" else (2, 2049)
    if len(data) < 4 * n_header_fields:
        return kind, "short_header", None
    magic, *shape = struct.unpack_from(f">{n_header_fields}I", data)
    if magic != expected_magic:
        return kind, "bad_magic", None
    if len(data) != 4 * n_header_fields + math.prod(shape):
        return kind, "bad_length", None
    return (
        kind,
        "ok",
        np.frombuffer(data[4 * n_header_fields :], np.uint8).reshape(shape),
    )


def read_valid_files(folder, kind: str) -> dict[str, np.ndarray]:
    """Decode the valid, non-superseded IDX files of one kind into arrays keyed by shard."""
    files = {
        row["file_path"]: row["file_bytes"]
        for row in load(folder, "idx_files").to_pylist()
    }
    deduplicated = {
        path: data
        for path, data in files.items()
        if not (path.endswith(".gz") and path[:-3] in files)
    }
    audits = {path: audit_file(path, data) for path, data in deduplicated.items()}
    return {
        path.rsplit(f"-{kind}-", 1)[0]: audit[2]
        for path, audit in audits.items()
        if audit[:2] == (kind, "ok")
    }


def read_paired_images(folder) -> pd.DataFrame:
    """Read the labelled images from a folder's IDX files, sorted by key."""
    labels = read_valid_files(folder, "labels")
    rows = [
        (
            shard,
            ordinal,
            "test" if shard.endswith("t10k") else "train",
            int(digit),
            image.ravel(),
        )
        for shard, images in sorted(read_valid_files(folder, "images").items())
        if shard in labels
        and images.shape == (len(labels[shard]), 28, 28)
        and (labels[shard] <= 9).all()
        for ordinal, (image, digit) in enumerate(zip(images, labels[shard]))
    ]
    return pd.DataFrame(
        rows, columns=["shard", "ordinal", "split_name", "digit", "pixels"]
    )


def read_flat_images(folder) -> pd.DataFrame:
    """Read the valid images from ``digit_rows``, sorted by key. ``digit`` is -1 if the label is missing or invalid."""
    rows = [
        {
            **row,
            "digit": (
                int(row["digit_text"])
                if re.fullmatch(" *[0-9] *", row["digit_text"] or "")
                else -1
            ),
        }
        for row in load(folder, "digit_rows").to_pylist()
        if len(row["pixels"] or []) == 784
        and all(p is not None and 0 <= p <= 255 for p in row["pixels"])
    ]
    return pd.DataFrame(rows).sort_values("image_id", ignore_index=True)


def read_stored_tensors(weights_table, model_name: str) -> dict[str, np.ndarray]:
    """Read one model's tensors from an Arrow table of weights."""
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"])
        for row in weights_table.to_pylist()
        if row["model_name"] == model_name
    }


def normalise_images(pixels) -> np.ndarray:
    """Normalise raw images and reshape them to NCHW (batch, channel, height, width)."""
    return (np.stack(pixels).reshape(-1, 1, 28, 28) / 255 - 0.1307) / 0.3081


def convolve(
    feature_maps: np.ndarray, filters: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Compute a 2D convolution by summing the contribution of each kernel offset."""
    kernel_size = filters.shape[-1]
    output_size = feature_maps.shape[-1] - kernel_size + 1
    contributions = (
        np.einsum(
            "nchw,fc->nfhw",
            feature_maps[:, :, u : u + output_size, v : v + output_size],
            filters[:, :, u, v],
        )
        for u, v in np.ndindex(kernel_size, kernel_size)
    )
    return sum(contributions) + biases[:, None, None]


def average_pool(x: np.ndarray) -> np.ndarray:
    """Apply 2x2 average pooling over the last two axes."""
    rows, columns = x.shape[-2] // 2, x.shape[-1] // 2
    return (
        x[..., : 2 * rows, : 2 * columns]
        .reshape(*x.shape[:-2], rows, 2, columns, 2)
        .sum(axis=(-3, -1))
        / 4
    )


def small_cnn_logits(params: dict, pixels) -> np.ndarray:
    """Compute the small CNN's logits."""
    x = average_pool(
        convolve(normalise_images(pixels), params["w1"], params["b1"]).clip(0)
    ).reshape(len(pixels), -1)
    return (x @ params["w2"] + params["b2"]).clip(0) @ params["w3"] + params["b3"]


def lenet5_features(params: dict, pixels) -> np.ndarray:
    """Compute the flattened output of LeNet-5's convolutional layers."""
    x = average_pool(
        np.tanh(
            convolve(
                np.pad(normalise_images(pixels), [(0, 0), (0, 0), (2, 2), (2, 2)]),
                params["w1"],
                params["b1"],
            )
        )
    )
    return average_pool(np.tanh(convolve(x, params["w2"], params["b2"]))).reshape(
        len(pixels), -1
    )


def lenet5_logits(params: dict, pixels) -> np.ndarray:
    """Compute LeNet-5's logits."""
    return (
        np.tanh(
            np.tanh(lenet5_features(params, pixels) @ params["w3"] + params["b3"])
            @ params["w4"]
            + params["b4"]
        )
        @ params["w5"]
        + params["b5"]
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def softmax_losses(probabilities, labels) -> np.ndarray:
    """Compute the cross-entropy loss for each row."""
    return -np.log(np.stack(probabilities)[np.arange(len(labels)), labels] + 1e-12)


def binary_loss(probabilities, labels) -> float:
    """Compute the mean binary cross-entropy."""
    clipped = np.clip(probabilities, 1e-12, 1 - 1e-12)
    return -np.log(np.where(labels == 1, clipped, 1 - clipped)).mean()


def mlp_forward(params: dict, x: np.ndarray, activation: str) -> list[np.ndarray]:
    """Run an MLP forward pass and return the input, both hidden activations and the output."""
    activations = [x]
    for layer in (1, 2, 3):
        z = activations[-1] @ params[f"w{layer}"] + params[f"b{layer}"]
        activations.append(
            z if layer == 3 else np.tanh(z) if activation == "tanh" else z.clip(0)
        )
    return activations


def mlp_gradient(
    params: dict, activations: list, output_grad: np.ndarray, activation: str
) -> dict:
    """Backpropagate per-row output gradients through an MLP and return the mean parameter gradients."""
    gradients = {}
    delta = output_grad[:, None] / len(output_grad)
    for layer in (3, 2, 1):
        layer_input = activations[layer - 1]
        gradients[f"w{layer}"], gradients[f"b{layer}"] = (
            layer_input.T @ delta,
            delta.sum(axis=0),
        )
        delta = (
            delta
            @ params[f"w{layer}"].T
            * (1 - layer_input**2 if activation == "tanh" else layer_input > 0)
        )
    return gradients
