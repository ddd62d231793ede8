"""Streaming inference and incremental training for neural networks."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from modelmill.functions.sql import with_columns
from modelmill.models.network import Model
from modelmill.models.recipes import TrainingConfig
from modelmill.models.shards import sharded
from modelmill.models.storage import WEIGHTS_SCHEMA, load_model, model_to_weights_df
from modelmill.models.table_model import TableModel
from modelmill.models.training import train
from modelmill.operators.cleaning import CodeDomain, repair_codes
from modelmill.sources.results import Results
from modelmill.sources.versions import VersionedTable
from modelmill.streaming.sinks import append_to_table, for_each_batch
from modelmill.workspace import run_in_parallel


def classify_stream(
    stream: DataFrame,
    keys: Sequence[str],
    classifier: TableModel,
    domains: Sequence[CodeDomain],
    results: Results,
) -> DataFrame:
    """Repair codes, append predictions to ``scores`` and return it. Rows with missing features go to ``incomplete``."""
    scored = classifier.classify(
        repair_codes(stream.filter(classifier.can_score()), domains)
    )
    scores, _ = run_in_parallel(
        results.spark,
        lambda: append_to_table(
            scored.select(*keys, "probability", "prediction"), results, "scores"
        ),
        lambda: append_to_table(
            stream.filter(f"NOT {classifier.can_score()}"), results, "incomplete"
        ),
    )
    return scores


def train_on_stream(
    examples: DataFrame,
    start: Model,
    model_name: str,
    recipe: TrainingConfig,
    results: Results,
) -> tuple[Model, int]:
    """Train for one epoch per micro-batch and return the latest model and its cumulative training row count.

    The weights are checkpointed after each micro-batch as a version of ``net_weights``. A replayed micro-batch
    restarts from the previous version, so no row is trained on twice.
    """
    checkpoints = VersionedTable(
        results.spark,
        results.path("net_weights"),
        f"{WEIGHTS_SCHEMA}, rows_trained bigint",
    )

    def load_latest_model(versions: Sequence[int]) -> tuple[Model, int]:
        if not versions:
            return start, 0
        weights_df = checkpoints.read(versions[-1:])
        return (
            load_model(weights_df, model_name, start.network),
            weights_df.select("rows_trained").first()[0],
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        model, rows_trained = load_latest_model(
            [version for version in checkpoints.versions() if version < batch_id]
        )
        with sharded(batch_df, model.network, recipe.replicas) as shards:
            progress = train(
                shards, model, replace(recipe, epochs=1, seed=recipe.seed + batch_id)
            )
        weights_df = model_to_weights_df(results.spark, progress.model, model_name)
        rows_trained += progress.final("train").row_count
        checkpoints.write(
            batch_id, with_columns(weights_df, rows_trained=f"{rows_trained}L")
        )

    for_each_batch(examples, train_on_batch, results, "net_weights")
    return load_latest_model(checkpoints.versions())
