"""Column standardisation using the mean and population standard deviation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import aggregate, literal, quoted
from modelmill.operators.features import (
    Features,
    unpivot_features,
    fill_absent_features,
)
from modelmill.workspace import create_local_df

SCALER_SCHEMA = "model_name string, feature string, input_no int, mean_value double, std_value double"

_MAX_STORED_FEATURES = 100_000


def running_moments(df: DataFrame, features: Features) -> DataFrame:
    """Compute ``missing_count``, ``value_count``, ``mean_value`` and ``std_value`` per ``feature_no``.

    Constant features get a standard deviation of 1 to avoid division by zero. Supports streaming DataFrames.
    """
    is_constant = "min(value) = max(value)"
    return aggregate(
        unpivot_features(df, features),
        ["feature_no"],
        "count(*) - count(value) AS missing_count",
        "count(value) AS value_count",
        f"IF({is_constant}, min(value), avg(value)) AS mean_value",
        f"IF({is_constant}, 1D, stddev_pop(value)) AS std_value",
    )


def column_moments(df: DataFrame, features: Features) -> DataFrame:
    """Compute ``running_moments`` for a batch DataFrame, with a named row for every feature."""
    return fill_absent_features(
        running_moments(df, features), features, missing_count=0, value_count=0
    )


@dataclass(frozen=True)
class Scaler:
    """The mean and standard deviation of a model's ordered ``inputs`` and, optionally, its target."""

    inputs: Sequence[str]
    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, inputs: Sequence[str], target: str | None = None
    ) -> "Scaler":
        """Fit a scaler on ``df``, which should contain only training rows."""
        return cls.from_moments(
            column_moments(df, [*inputs, target] if target else inputs), inputs
        )

    @classmethod
    def from_moments(cls, moments: DataFrame, inputs: Sequence[str]) -> "Scaler":
        """Build a scaler from the result of ``column_moments``."""
        return cls(
            list(inputs),
            {row.feature: (row.mean_value, row.std_value) for row in moments.collect()},
        )

    @classmethod
    def load(
        cls,
        scalers_df: DataFrame,
        model_name: str,
        target: str | None = None,
        allow_ties: bool = True,
    ) -> "Scaler":
        """Load a model's scaler from a ``SCALER_SCHEMA`` table, raising if it is missing or invalid.

        With ``allow_ties``, inputs that share an ``input_no`` are ordered by name, which is unsafe for network inputs.
        """
        rows = scalers_df.filter(f"model_name = {literal(model_name)}").take(
            _MAX_STORED_FEATURES + 1
        )
        moments = {row.feature: (row.mean_value, row.std_value) for row in rows}
        indexed_inputs = sorted(
            (row.input_no, row.feature) for row in rows if row.input_no is not None
        )
        if not indexed_inputs:
            raise ValueError(f"no scaler is stored for model {model_name!r}")
        if len(rows) > _MAX_STORED_FEATURES:
            raise ValueError(
                f"the scaler of {model_name!r} has more than {_MAX_STORED_FEATURES} rows"
            )
        if len(moments) < len(rows) or (
            not allow_ties and len(dict(indexed_inputs)) < len(indexed_inputs)
        ):
            raise ValueError(
                f"the scaler of {model_name!r} lists a feature or an input number twice"
            )
        if target is not None and target not in moments:
            raise ValueError(
                f"the scaler of {model_name!r} has no row for the target {target!r}"
            )
        for feature, (mean, std) in moments.items():
            if (
                mean is None
                or std is None
                or not (math.isfinite(mean) and 0 < std < math.inf)
            ):
                raise ValueError(
                    f"the scaler of {model_name!r} has no usable mean and deviation for {feature!r}"
                )
        return cls([feature for _, feature in indexed_inputs], moments)

    def table(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Serialise the scaler to a DataFrame that ``load`` can read."""
        input_indices = {name: index for index, name in enumerate(self.inputs)}
        rows = [
            (model_name, name, input_indices.get(name), *moments)
            for name, moments in self.moments.items()
        ]
        return create_local_df(spark, rows, SCALER_SCHEMA)

    def scaled(self, column: str) -> str:
        """Return a SQL expression that standardises a column, preserving missing values."""
        mean, std = map(literal, self.moments[column])
        return f"({quoted(column)} - {mean}) / {std}"

    def scaled_inputs(self) -> str:
        """Return a SQL array expression of all standardised inputs."""
        return f"array({', '.join(map(self.scaled, self.inputs))})"

    def restored(self, value_expr: str, column: str) -> str:
        """Return a SQL expression that converts a standardised value back to the column's original scale."""
        mean, std = map(literal, self.moments[column])
        return f"({value_expr}) * {std} + {mean}"
