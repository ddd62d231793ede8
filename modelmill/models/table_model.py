"""Fit, load and score dense networks on tabular data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.numeric import all_finite
from modelmill.functions.scores import predict_binary_class, sigmoid
from modelmill.functions.sql import quoted, with_columns
from modelmill.models.network import Model, Network
from modelmill.models.recipes import TrainingState, TrainingConfig
from modelmill.models.scoring import network_outputs
from modelmill.models.shards import to_training_examples, sharded
from modelmill.models.storage import load_model, model_to_weights_df
from modelmill.models.training import train
from modelmill.operators.scaling import Scaler


@dataclass(frozen=True)
class TableModel:
    """A dense network and the scaler that defines and standardises its input columns.

    ``scaled_target`` names the target column if the network predicts it in standardised units.
    """

    model: Model
    scaler: Scaler
    scaled_target: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        input_cols: Sequence[str],
        target_col: str,
        network: Network,
        recipe: TrainingConfig,
        scale_target: bool = False,
    ) -> tuple["TableModel", TrainingState]:
        """Fit the scaler and model on rows where ``split_name`` is 'train'. The input must have no missing values."""
        is_train = "split_name = 'train'"
        scaled_target = target_col if scale_target else None
        scaler = Scaler.fit(df.filter(is_train), input_cols, scaled_target)
        network = network.with_inputs(len(input_cols))
        target_expr = scaler.scaled(target_col) if scale_target else quoted(target_col)
        examples_df = to_training_examples(
            df, key_cols, scaler.scaled_inputs(), target_expr, is_train
        )
        with sharded(examples_df, network, recipe.replicas, resident=True) as shards:
            state = train(shards, recipe.new_model(network), recipe)
        return cls(state.model, scaler, scaled_target), state

    @classmethod
    def load(
        cls,
        weights_df: DataFrame,
        scalers_df: DataFrame,
        model_name: str,
        network: Network | None = None,
        scaled_target: str | None = None,
    ) -> "TableModel":
        """Load a stored model and its scaler, failing if either is incomplete or they are incompatible.

        ``network`` and ``scaled_target`` are optional for models saved by ``tables``, and are validated if given.
        """
        scaler = Scaler.load(scalers_df, model_name, scaled_target, allow_ties=False)
        model = load_model(weights_df, model_name, network)
        if len(scaler.inputs) != model.network.input_size:
            raise ValueError(
                f"model {model_name!r} takes {model.network.input_size} inputs, but its scaler gives an input_no to"
                f" {len(scaler.inputs)} features: {scaler.inputs}"
            )
        target_candidates = [
            name for name in scaler.moments if name not in scaler.inputs
        ]
        if (
            scaled_target is None
            and model.network.objective == "squared"
            and target_candidates
        ):
            if len(target_candidates) > 1:
                raise ValueError(
                    f"the scaler of {model_name!r} does not say which of {target_candidates} is the target"
                )
            scaled_target = target_candidates[0]
        return cls(model, scaler, scaled_target)

    def tables(self, spark: SparkSession, model_name: str) -> dict[str, DataFrame]:
        """Return the weights and scaler DataFrames that ``load`` reads, keyed by table name."""
        weights_df = model_to_weights_df(spark, self.model, model_name)
        scaler_df = self.scaler.table(spark, model_name)
        return {"net_weights": weights_df, "model_scalers": scaler_df}

    def can_score(self) -> str:
        """Return a SQL predicate that checks that all input columns are non-null and finite."""
        return all_finite(self.scaler.inputs)

    def examples(
        self, df: DataFrame, key_cols: Sequence[str], target_col: str
    ) -> DataFrame:
        """Convert rows with finite inputs and target to examples for further training."""
        valid_df = df.filter(all_finite([*self.scaler.inputs, target_col]))
        target_expr = (
            self.scaler.scaled(target_col)
            if target_col == self.scaled_target
            else quoted(target_col)
        )
        return to_training_examples(
            valid_df, key_cols, self.scaler.scaled_inputs(), target_expr
        )

    def classify(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``prediction``; both are null if an input is missing."""
        scored_df = with_columns(
            self._with_output(df), probability=sigmoid("_output[0]")
        ).drop("_output")
        return with_columns(
            scored_df, prediction=predict_binary_class("probability", threshold)
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add the ``estimate`` in the target's original units; it is null if an input is missing."""
        estimate_expr = (
            self.scaler.restored("_output[0]", self.scaled_target)
            if self.scaled_target
            else "_output[0]"
        )
        return with_columns(self._with_output(df), estimate=estimate_expr).drop(
            "_output"
        )

    def _with_output(self, df: DataFrame) -> DataFrame:
        if missing_cols := sorted(set(self.scaler.inputs) - set(df.columns)):
            raise ValueError(
                f"the scaler names inputs that the table lacks: {missing_cols}"
            )
        input_expr = f"IF({self.can_score()}, {self.scaler.scaled_inputs()}, NULL)"
        return df.withColumn("_output", network_outputs(self.model, input_expr))
