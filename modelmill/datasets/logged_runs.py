"""Prediction log in which training runs record one output per example, with a validity filter per task type."""

from pyspark.sql import DataFrame

from modelmill.datasets.digits import NUM_CLASSES
from modelmill.functions.numeric import is_finite
from modelmill.functions.scores import is_valid_logits, argmax
from modelmill.functions.sql import with_columns

# Grouping keys that identify one point on a learning curve.
LEARNING_CURVE_KEYS = ["run_id", "epoch_no", "split_name"]


def filter_binary_entries(log_df: DataFrame) -> DataFrame:
    """Return the entries with a binary label and a probability in [0, 1]."""
    return log_df.filter("actual IN (0, 1) AND probability >= 0 AND probability <= 1")


def filter_digit_entries(log_df: DataFrame) -> DataFrame:
    """Return the entries with a valid digit label and logits, adding the argmax as ``prediction``."""
    valid_df = log_df.filter(
        f"actual >= 0 AND actual < {NUM_CLASSES} AND {is_valid_logits('logits', NUM_CLASSES)}"
    )
    return with_columns(valid_df, prediction=argmax("logits"))


def filter_regression_entries(log_df: DataFrame) -> DataFrame:
    """Return the entries with a non-null target and a finite estimate."""
    return log_df.filter(f"actual IS NOT NULL AND {is_finite('estimate')}")
