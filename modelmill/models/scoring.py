"""Batch and streaming inference, implemented as a map over Arrow batches with no shuffle.

The weights are serialised in the task closure; their size is fixed by the architecture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.matrices import map_rows
from modelmill.functions.scores import argmax, softmax
from modelmill.functions.sql import with_columns
from modelmill.models.network import Model


def network_outputs(model: Model, input_expr: str) -> Column:
    """Compute the output layer for a SQL expression yielding an array or raw pixels. Null inputs return null."""
    return map_rows(model.outputs, F.expr(input_expr), model.network.input_size)


def classify_images(
    images_df: DataFrame, model: Model, pixels_expr: str = "pixels"
) -> DataFrame:
    """Add ``logits``, softmax ``probabilities`` and ``prediction`` columns."""
    scored_df = images_df.withColumn("logits", network_outputs(model, pixels_expr))
    return with_columns(
        scored_df, probabilities=softmax("logits"), prediction=argmax("logits")
    )
