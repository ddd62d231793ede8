"""Structured Streaming queries. Rerunning with the same ``results_dir`` processes only new files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits, wine
from modelmill.datasets.logged_runs import (
    LEARNING_CURVE_KEYS,
    filter_digit_entries,
    filter_regression_entries,
)
from modelmill.functions.scores import binary_cross_entropy
from modelmill.plans.inputs import load_stored_credit_model
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table, stream_table
from modelmill.streaming import networks, statistics
from modelmill.streaming.idx_pairing import PairedImages


def stream_wine_dedup(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Deduplicate the wine measurements, regardless of how late duplicates arrive."""
    results = Results.at(spark, results_dir, "stream_wine_dedup")
    return statistics.deduplicate_stream(
        stream_table(spark, data_dir, "wine_samples"), wine.COLUMNS, results
    )


def stream_scaler_state(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Track the running missing count, mean and standard deviation of each credit feature."""
    results = Results.at(spark, results_dir, "stream_scaler_state")
    accounts_stream = stream_table(spark, data_dir, "credit_accounts")
    return statistics.track_moments(accounts_stream, credit.FEATURES, results).drop(
        "feature_no"
    )


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Track running confusion matrix counts for the digit runs, ignoring duplicate deliveries of an entry."""
    results = Results.at(spark, results_dir, "stream_confusion_matrix")
    counts = statistics.track_confusion(
        filter_digit_entries(stream_table(spark, data_dir, "eval_log")),
        LEARNING_CURVE_KEYS,
        results,
    )
    return counts.withColumnRenamed("row_count", "entry_count")


def stream_daily_regression_error(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Track MSE and MAE per regression run, split and day. Late entries update the day of their event time."""
    results = Results.at(spark, results_dir, "stream_daily_regression_error")
    entries = filter_regression_entries(stream_table(spark, data_dir, "eval_log"))
    daily_errors = statistics.track_daily_errors(
        entries, ["run_id", "split_name"], results
    )
    return daily_errors.selectExpr(
        "run_id", "split_name", "log_day", "row_count AS entry_count", "mse", "mae"
    )


def stream_credit_scoring(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Repair the codes of incoming accounts and score their default risk. Incomplete accounts are quarantined."""
    results = Results.at(spark, results_dir, "stream_credit_scoring")
    accounts_stream = stream_table(spark, data_dir, "credit_accounts")
    model = load_stored_credit_model(spark, data_dir)
    return networks.classify_stream(
        accounts_stream, ["account_id"], model, credit.FIXED_REPAIR_RULES, results
    )


def stream_warm_start(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Fine-tune the saved credit classifier in one pass over incoming accounts and report the loss before and after."""
    results = Results.at(spark, results_dir, "stream_warm_start")
    baseline = load_stored_credit_model(spark, data_dir)
    accounts_stream = stream_table(spark, data_dir, "credit_accounts").filter(
        credit.HAS_BINARY_TARGET
    )
    examples = baseline.examples(accounts_stream, ["account_id"], credit.TARGET)
    updated_model, rows_trained = networks.train_on_stream(
        examples, baseline.model, "credit_mlp", credit.SGD_TRAINING_CONFIG, results
    )

    accounts = (
        read_table(spark, data_dir, "credit_accounts")
        .filter(credit.HAS_BINARY_TARGET)
        .filter(baseline.can_score())
    )
    baseline_scores = baseline.classify(accounts).withColumnRenamed(
        "probability", "probability_before"
    )
    return (
        replace(baseline, model=updated_model)
        .classify(baseline_scores)
        .selectExpr(
            f"{rows_trained}L AS rows_trained",
            f"avg({binary_cross_entropy('probability_before', credit.TARGET)}) AS loss_before",
            f"avg({binary_cross_entropy('probability', credit.TARGET)}) AS loss_after",
        )
    )


def stream_idx_pairing(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return each image's label and pixel sum for shards whose image and label files have both arrived."""
    results = Results.at(spark, results_dir, "stream_idx_pairing")
    paired_images = PairedImages(results, digits.IMAGE_SIZE, digits.NUM_CLASSES)
    paired_images.take_in(stream_table(spark, data_dir, "idx_files"))
    results.write("unloaded_shards", paired_images.unloaded_shards())
    return paired_images.images().selectExpr(
        "shard", "ordinal", "split_name", "label AS digit", "pixel_sum"
    )
