"""Data and model loaders shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits, wine
from modelmill.models.network import Model
from modelmill.models.storage import load_model
from modelmill.models.table_model import TableModel
from modelmill.operators.cleaning import drop_incomplete
from modelmill.sources.tables import read_table
from modelmill.workspace import spread


def load_wines_with_quality_class(
    spark: SparkSession, data_dir: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Load wine samples with no missing values in ``quality`` or ``required_cols``, and add ``quality_class``."""
    samples = read_table(spark, data_dir, "wine_samples")
    return wine.with_quality_class(
        drop_incomplete(samples, [*required_cols, "quality"])
    )


def load_flat_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid images from ``digit_rows``, with their ``digit`` label if present."""
    return digits.filter_valid_images(
        spread(read_table(spark, data_dir, "digit_rows"), "image_id")
    )


def load_labelled_flat_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, labelled images from ``digit_rows``."""
    return load_flat_images(spark, data_dir).filter("digit IS NOT NULL")


def load_stored_image_model(
    spark: SparkSession, data_dir: str, classifier: digits.ClassifierSpec
) -> Model:
    """Load a digit classifier from its stored weights."""
    return load_model(
        read_table(spark, data_dir, "net_weights"), classifier.name, classifier.network
    )


def load_stored_credit_model(spark: SparkSession, data_dir: str) -> TableModel:
    """Load the stored credit default classifier and its scaler."""
    weights, scalers = (
        read_table(spark, data_dir, name) for name in ("net_weights", "model_scalers")
    )
    return TableModel.load(weights, scalers, "credit_mlp", credit.CLASSIFIER)


def load_stored_wine_model(spark: SparkSession, data_dir: str) -> TableModel:
    """Load the stored wine quality regressor and its scaler."""
    weights, scalers = (
        read_table(spark, data_dir, name) for name in ("net_weights", "model_scalers")
    )
    return TableModel.load(
        weights,
        scalers,
        "wine_mlp",
        wine.SGD_REGRESSOR.network,
        scaled_target="quality",
    )
