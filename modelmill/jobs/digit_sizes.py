"""Train and save one convolutional network per image size from binary digit files."""

from functools import partial

from pyspark.sql import DataFrame

from modelmill.datasets import digits
from modelmill.functions.sql import aggregate, with_columns
from modelmill.jobs.digits import IDX_KEYS, validate_idx_files, build_image_examples
from modelmill.models.folders import SavedModel
from modelmill.models.recipes import HISTORY_SCHEMA, EpochMetrics
from modelmill.models.scoring import classify_images
from modelmill.models.shards import sharded
from modelmill.models.training import train
from modelmill.operators.metrics import class_metrics, confusion_counts
from modelmill.operators.reports import build_run_report
from modelmill.sources.idx import AtLeast
from modelmill.sources.results import Results, whole_run
from modelmill.workspace import (
    CONCURRENT_WRITERS_CONF,
    run_in_parallel,
    create_local_df,
    using_settings,
    checkpoint_to_parquet,
)

SIZE_COLUMNS = ["height", "width"]

_OUTPUT_TYPES = {
    "parameter_count": "bigint",
    "probabilities": "array<double>",
    "prediction": "int",
}
_SETTINGS_SCHEMA = """height int, width int, filters int, hidden_units int, learning_rate double, batch_size int,
    epochs int, seed int, train_size bigint, test_size bigint"""


def get_model_path(run_results: Results, height: int, width: int) -> str:
    """Return the path of the model that a ``fit_every_size`` run saved for an image size."""
    return run_results.path(f"models/{height}x{width}")


@whole_run
def fit_every_size(
    files: DataFrame, results: Results, design: digits.CnnTemplate = digits.ANY_SIZE_CNN
) -> DataFrame:
    """Train a network for each image size with training data, and classify each image with the network for its size.

    Images are never resized, padded or dropped, and outputs are null for sizes without a network. Files are decoded
    once into a table partitioned by size, so each size reads only its own partition. Sizes train in parallel.
    Writes ``predictions``, plus ``history`` and ``report`` per size.
    """
    spark = results.spark
    config = design.recipe
    allowed_sizes = AtLeast(design.smallest_side)
    decoded_df = validate_idx_files(files, results, allowed_sizes).labelled_images(
        allowed_sizes, digits.NUM_CLASSES
    )
    with using_settings(spark, CONCURRENT_WRITERS_CONF):
        images_df = checkpoint_to_parquet(
            decoded_df.withColumnRenamed("label", "digit"), partition_by=SIZE_COLUMNS
        )
    size_counts = aggregate(
        images_df,
        SIZE_COLUMNS,
        "count_if(split_name = 'train')",
        "count_if(split_name = 'test')",
    ).collect()
    unscored_df = with_columns(
        images_df,
        **{name: f"CAST(NULL AS {dtype})" for name, dtype in _OUTPUT_TYPES.items()},
    )

    def fit_and_score(
        height: int, width: int, train_count: int
    ) -> tuple[EpochMetrics, ...]:
        size_filter = f"height = {height} AND width = {width}"
        network = design.network(height, width)
        history = ()
        scored_df = unscored_df.filter(size_filter)
        if train_count:
            with sharded(
                build_image_examples(images_df.filter(size_filter), IDX_KEYS),
                network,
                config.replicas,
            ) as shards:
                state = train(shards, config.new_model(network), config)
            SavedModel(design.name, state.model, ["pixels"]).save(
                spark, get_model_path(results, height, width)
            )
            scored_df = with_columns(
                classify_images(scored_df, state.model),
                parameter_count=f"{network.weight_count}L",
            )
            history = state.history
        results.write(
            f"predictions/height={height}/width={width}",
            scored_df.drop(*SIZE_COLUMNS, "pixels", "logits"),
        )
        return history

    histories = run_in_parallel(
        spark, *(partial(fit_and_score, *row[:3]) for row in size_counts)
    )
    predictions_df = (
        results.read("predictions")
        if size_counts
        else results.write("predictions", unscored_df.drop("pixels"))
    )
    scored_df = predictions_df.filter("prediction IS NOT NULL")
    history_rows = [
        (*row[:2], *entry)
        for row, history in zip(size_counts, histories)
        for entry in history
    ]
    hyperparams = (
        design.filters,
        design.hidden_units,
        config.learning_rate,
        config.batch_size,
        config.epochs,
        config.seed,
    )
    settings_rows = [
        (height, width, *hyperparams, *counts)
        for height, width, *counts in size_counts
        if counts[0]
    ]
    report_df = build_run_report(
        create_local_df(spark, settings_rows, _SETTINGS_SCHEMA),
        class_metrics(scored_df, [*SIZE_COLUMNS, "split_name"], actual="digit"),
        confusion_counts(
            scored_df.filter("split_name = 'test'"), SIZE_COLUMNS, actual="digit"
        ),
        range(digits.NUM_CLASSES),
        by=SIZE_COLUMNS,
    )
    results.write_all(
        history=create_local_df(
            spark, history_rows, f"height int, width int, {HISTORY_SCHEMA}"
        ),
        report=report_df,
    )
    return predictions_df.select(
        *IDX_KEYS, "split_name", "digit", *SIZE_COLUMNS, *_OUTPUT_TYPES
    )
