"""Train, evaluate and save convolutional networks on digit images from binary IDX files or flat rows."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import digits
from modelmill.functions.pixels import pixels_to_bytes
from modelmill.functions.sql import with_columns
from modelmill.models.network import Model
from modelmill.models.recipes import TrainingState, TrainingConfig
from modelmill.models.scoring import classify_images
from modelmill.models.shards import to_training_examples, sharded
from modelmill.models.storage import load_model, model_to_weights_df
from modelmill.models.training import train, train_models
from modelmill.operators.images import normalise_images, restore_images
from modelmill.operators.joins import Lookup
from modelmill.operators.metrics import class_metrics, confusion_counts
from modelmill.operators.reports import build_run_report
from modelmill.operators.sampling import proportional_split, sample_exact_by
from modelmill.sources.idx import IdxFiles, Sizes
from modelmill.sources.results import Results, whole_run
from modelmill.workspace import cached, create_local_df, spread

IDX_KEYS = ["shard", "ordinal"]
NUM_PREVIEW_IMAGES = 16

_SETTINGS_SCHEMA = (
    "optimizer string, learning_rate double, batch_size int, epochs int, seed int"
)
_SWEEP_SCHEMA = """learning_rate double, train_count bigint, test_count bigint, train_loss double, test_loss double,
    test_accuracy double, best boolean"""


def validate_idx_files(
    files: DataFrame, results: Results, allowed_sizes: Sizes = digits.IMAGE_SIZE
) -> IdxFiles:
    """Validate a DataFrame of IDX files. Writes ``rejected_files`` and ``rejected_shards``."""
    idx_files = IdxFiles.scan(files)
    rejected_shards_df = idx_files.rejected_shards(allowed_sizes, digits.NUM_CLASSES)
    results.write_all(
        rejected_files=idx_files.rejected_files(), rejected_shards=rejected_shards_df
    )
    return idx_files


def read_paired_images(files: DataFrame, results: Results) -> DataFrame:
    """Read labelled raw images from IDX files. Writes ``rejected_files`` and ``rejected_shards``."""
    return digits.join_images_with_labels(validate_idx_files(files, results))


def sample_paired_images(
    files: DataFrame, results: Results, sample_sizes: Mapping[str, int], seed: int
) -> DataFrame:
    """Take an exact-size sample of each split of ``read_paired_images``, decoding only files with sampled images."""
    idx_files = validate_idx_files(files, results)
    keys_df = idx_files.image_keys(digits.IMAGE_SIZE, digits.NUM_CLASSES)
    sampled_keys = Lookup.of(
        sample_exact_by(keys_df, IDX_KEYS, "split_name", sample_sizes, seed).select(
            *IDX_KEYS
        )
    )
    return sampled_keys.attach(
        digits.join_images_with_labels(idx_files.only_shards(sampled_keys.table)),
        IDX_KEYS,
    )


def read_flat_images(rows: DataFrame, results: Results) -> DataFrame:
    """Read raw images from a flat table, with their digit label where present. Writes ``rejected_rows``."""
    results.write("rejected_rows", digits.rejected_rows(rows))
    return digits.filter_valid_images(spread(rows, "image_id"))


def preview_predictions(
    images_df: DataFrame,
    keys: Sequence[str],
    model: Model,
    num_images: int = NUM_PREVIEW_IMAGES,
) -> DataFrame:
    """Return the first test images in key order, with digit, prediction and pixels ready for display."""
    sample_df = images_df.filter("split_name = 'test'").orderBy(*keys).limit(num_images)
    preview_df = restore_images(normalise_images(classify_images(sample_df, model)))
    return preview_df.select(*keys, "digit", "prediction", "pixels")


def preview_file_predictions(
    files: DataFrame, model: Model, num_images: int = NUM_PREVIEW_IMAGES
) -> DataFrame:
    """Run ``preview_predictions`` on IDX files, decoding only the shards that can contain the first images."""
    idx_files = IdxFiles.scan(files, split="test")
    valid_shards_df = idx_files.shards(digits.IMAGE_SIZE, digits.NUM_CLASSES).filter(
        "reason IS NULL AND item_count > 0"
    )
    first_shards_df = valid_shards_df.select("shard").orderBy("shard").limit(num_images)
    return preview_predictions(
        digits.join_images_with_labels(idx_files.only_shards(first_shards_df)),
        IDX_KEYS,
        model,
        num_images,
    )


def build_image_examples(images_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert raw images with ``digit`` and ``split_name`` columns to training examples."""
    return to_training_examples(
        images_df, keys, "pixels", "digit", "split_name = 'train'"
    )


def _build_settings_table(spark: SparkSession, recipe: TrainingConfig) -> DataFrame:
    settings = (
        recipe.optimizer,
        recipe.learning_rate,
        recipe.batch_size,
        recipe.epochs,
        recipe.seed,
    )
    return create_local_df(spark, [settings], _SETTINGS_SCHEMA)


def fit_classifier(
    images_df: DataFrame,
    keys: Sequence[str],
    classifier: digits.ClassifierSpec,
    results: Results,
) -> DataFrame:
    """Train on raw images with ``digit`` and ``split_name`` columns, then classify every image.

    Writes ``predictions``, ``history``, ``settings``, ``report``, ``sample_predictions`` and ``net_weights``.
    ``images_df`` is read three times, so cache it if it is expensive to compute.
    """
    spark = results.spark
    network = classifier.network
    recipe = classifier.recipe
    with sharded(
        build_image_examples(images_df, keys), network, recipe.replicas
    ) as shards:
        state = train(shards, recipe.new_model(network), recipe)

    scored_df = classify_images(images_df, state.model).select(
        *keys, "split_name", "digit", "probabilities", "prediction"
    )
    settings_df = _build_settings_table(spark, recipe)
    predictions_df = results.write_all(
        predictions=scored_df,
        history=state.history_table(spark),
        settings=settings_df,
        sample_predictions=preview_predictions(images_df, keys, state.model),
        net_weights=model_to_weights_df(spark, state.model, classifier.name),
    )["predictions"]
    split_sizes = {
        f"{split}_size": str(state.final(split).row_count)
        for split in ("train", "test")
    }
    report_df = build_run_report(
        with_columns(settings_df.drop("optimizer"), **split_sizes),
        class_metrics(predictions_df, ["split_name"], actual="digit"),
        confusion_counts(predictions_df.filter("split_name = 'test'"), actual="digit"),
        range(digits.NUM_CLASSES),
    )
    results.write("report", report_df)
    return predictions_df


@whole_run
def fit_from_files(
    files: DataFrame,
    results: Results,
    classifier: digits.ClassifierSpec,
    sample: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run ``fit_classifier`` on IDX files, deriving splits from the file names and optionally sampling each split.

    The files are decoded once and cached for both training and scoring.
    """
    if sample:
        images_df = sample_paired_images(files, results, sample, classifier.recipe.seed)
    else:
        images_df = read_paired_images(files, results)
    with cached(images_df):
        return fit_classifier(images_df, IDX_KEYS, classifier, results)


@whole_run
def fit_from_rows(
    rows: DataFrame,
    results: Results,
    classifier: digits.ClassifierSpec,
    test_share: float | Fraction = digits.FLAT_TEST_FRACTION,
) -> DataFrame:
    """Run ``fit_classifier`` on the labelled images of a flat table, with a train/test split stratified by digit."""
    labelled_df = read_flat_images(rows, results).filter("digit IS NOT NULL")
    with cached(
        labelled_df.select(
            "image_id", "digit", pixels_to_bytes("pixels").alias("pixels")
        )
    ) as images_df:
        split_df = proportional_split(
            images_df, ["image_id"], "digit", test_share, classifier.recipe.seed
        )
        return fit_classifier(split_df, ["image_id"], classifier, results)


@whole_run
def fine_tune(
    files: DataFrame, results: Results, classifier: digits.ClassifierSpec, model: Model
) -> DataFrame:
    """Fine-tune a model on IDX files, save its weights and return its learning curves from epoch 0."""
    recipe = classifier.recipe
    examples_df = build_image_examples(read_paired_images(files, results), IDX_KEYS)
    with sharded(examples_df, model.network, recipe.replicas) as shards:
        state = train(shards, model, recipe, measure_start=True)
    return results.write_all(
        history=state.history_table(results.spark),
        net_weights=model_to_weights_df(results.spark, state.model, classifier.name),
    )["history"]


@whole_run
def sweep_rates(
    files: DataFrame,
    results: Results,
    classifier: digits.ClassifierSpec,
    rates: Sequence[float],
) -> DataFrame:
    """Sweep learning rates in parallel, using the same initial weights and shards, and save the best model.

    After each weight averaging step, a single pass evaluates all rates and all their training intervals. The best
    model has the highest test accuracy, with ties going to the lower rate. Rates that diverge have no metrics.
    """
    spark, recipe = results.spark, classifier.recipe
    initial_model = recipe.new_model(classifier.network)
    recipes = [replace(recipe, learning_rate=rate) for rate in sorted(rates)]
    examples_df = build_image_examples(read_paired_images(files, results), IDX_KEYS)
    with sharded(examples_df, classifier.network, recipe.replicas) as shards:
        states = [
            state or TrainingState(initial_model)
            for state in train_models(shards, [initial_model] * len(recipes), recipes)
        ]
    best_index = max(
        range(len(states)),
        key=lambda index: states[index].final("test").accuracy or 0.0,
    )
    sweep_rows = []
    for index, (candidate, state) in enumerate(zip(recipes, states)):
        train_metrics = state.final("train")
        test_metrics = state.final("test")
        counts_and_losses = (
            train_metrics.row_count,
            test_metrics.row_count,
            train_metrics.loss,
            test_metrics.loss,
        )
        sweep_rows.append(
            (
                candidate.learning_rate,
                *counts_and_losses,
                test_metrics.accuracy,
                index == best_index,
            )
        )
    return results.write_all(
        sweep=create_local_df(spark, sweep_rows, _SWEEP_SCHEMA),
        settings=_build_settings_table(spark, recipes[best_index]),
        net_weights=model_to_weights_df(
            spark, states[best_index].model, classifier.name
        ),
    )["sweep"]


def save_model_and_predict(
    files: DataFrame, results: Results, model: Model, model_name: str
) -> DataFrame:
    """Save and reload a model, then use it to classify every image of its input size, with or without a label file."""
    weights_df = results.write(
        "net_weights", model_to_weights_df(results.spark, model, model_name)
    )
    loaded_model = load_model(weights_df, model_name, model.network)
    image_size = model.network.input_shape[1:]
    idx_files = IdxFiles.scan(files, kind="images")
    scored_df = classify_images(idx_files.images(image_size), loaded_model)
    return results.write_all(
        predictions=scored_df.selectExpr(
            *IDX_KEYS, "prediction", "array_max(probabilities) AS confidence"
        ),
        rejected_files=idx_files.rejected_files(image_size),
    )["predictions"]
