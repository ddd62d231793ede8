"""Serialise models as tables of named tensors. Each row also records the model's ``architecture``."""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import literal
from modelmill.models.network import Convolution, Dense, Model, Network
from modelmill.sources.tables import SCHEMAS
from modelmill.workspace import create_local_df

WEIGHTS_SCHEMA = SCHEMAS["net_weights"]

_MAX_TENSORS = 10_000


def tensors_to_df(
    spark: SparkSession,
    model_name: str,
    tensors: Mapping[str, np.ndarray],
    network: Network,
) -> DataFrame:
    """Build a DataFrame with one row per tensor, flattening its values in row-major order."""
    architecture = json.dumps(asdict(network))
    rows = [
        (model_name, name, t.shape, t.astype(float).ravel(), architecture)
        for name, t in tensors.items()
    ]
    return create_local_df(spark, rows, WEIGHTS_SCHEMA)


def read_tensors(
    weights_df: DataFrame, model_name: str, expected: Network | None
) -> tuple[dict[str, np.ndarray], Network]:
    """Read a model's tensors and network, validating each tensor against its declared shape.

    The stored network must match ``expected``, if given. If no architecture is stored, ``expected`` is used.
    """
    rows = (
        weights_df.filter(f"model_name = {literal(model_name)}")
        .limit(_MAX_TENSORS + 1)
        .toArrow()
    )
    if len(rows) > _MAX_TENSORS:
        raise ValueError(f"model {model_name!r} has more than {_MAX_TENSORS} tensors")
    architectures = (
        rows["architecture"].drop_null().unique().to_pylist()
        if "architecture" in rows.column_names
        else []
    )
    networks = {*map(_parse_network, architectures), expected} - {None}
    if len(networks) != 1:
        raise ValueError(
            f"model {model_name!r} needs one architecture; stored: {architectures}, expected: {expected}"
        )
    return _parse_and_validate_tensors(rows, model_name), networks.pop()


def _parse_network(architecture: str) -> Network:
    fields = json.loads(architecture)
    layers = tuple(
        (Dense if "units" in layer else Convolution)(**layer)
        for layer in fields["layers"]
    )
    return Network(tuple(fields["input_shape"]), layers, fields["objective"])


def _parse_and_validate_tensors(
    rows: pa.Table, model_name: str
) -> dict[str, np.ndarray]:
    tensors = {}
    for name, shape, weights in zip(
        rows["tensor_name"].to_pylist(), rows["shape"].to_pylist(), rows["weights"]
    ):
        if name in tensors:
            raise ValueError(f"model {model_name!r} has two tensors named {name!r}")
        if (
            not weights.is_valid
            or shape is None
            or None in shape
            or len(weights) != math.prod(shape)
        ):
            raise ValueError(
                f"the values of tensor {name!r} of model {model_name!r} do not fill its shape {shape}"
            )
        tensors[name] = weights.values.to_numpy(zero_copy_only=False).reshape(shape)
    return tensors


def model_to_weights_df(
    spark: SparkSession, model: Model, model_name: str
) -> DataFrame:
    """Serialise a model losslessly to the DataFrame format that ``load_model`` reads."""
    return tensors_to_df(spark, model_name, model.named_tensors(), model.network)


def model_from_tensors(
    tensors: Mapping[str, np.ndarray], model_name: str, network: Network
) -> Model:
    """Build a model, raising ValueError unless the tensors are finite and match the network's names and shapes."""
    shapes = network.tensor_shapes()
    if missing := [name for name in shapes if name not in tensors]:
        raise ValueError(f"model {model_name!r} lacks the tensors {missing}")
    if unexpected := [name for name in tensors if name not in shapes]:
        raise ValueError(
            f"model {model_name!r} has the unexpected tensors {unexpected}"
        )
    for name, shape in shapes.items():
        if tensors[name].shape != shape:
            raise ValueError(
                f"tensor {name!r} of model {model_name!r} has shape {tensors[name].shape}, not {shape}"
            )
        if not np.isfinite(tensors[name]).all():
            raise ValueError(
                f"tensor {name!r} of model {model_name!r} has values that are not finite"
            )
    return Model(network, np.concatenate([tensors[name].ravel() for name in shapes]))


def load_model(
    weights_df: DataFrame, model_name: str, network: Network | None = None
) -> Model:
    """Load a model from a weights table, validating its tensor names, shapes and, if given, its ``network``."""
    tensors, network = read_tensors(weights_df, model_name, network)
    return model_from_tensors(tensors, model_name, network)
