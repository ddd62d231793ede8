"""Queries that compute metrics from the evaluation log of past training runs. Entries are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import digits
from modelmill.datasets.logged_runs import (
    LEARNING_CURVE_KEYS,
    filter_binary_entries,
    filter_digit_entries,
    filter_regression_entries,
)
from modelmill.functions.sql import over_clause, with_columns
from modelmill.jobs.run_reports import LOSS_DECIMALS, write_digit_reports
from modelmill.operators import metrics
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table


def _digit_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        filter_digit_entries(read_table(spark, data_dir, "eval_log")),
        LEARNING_CURVE_KEYS,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 10 x 10 digit confusion matrix per run, epoch and split."""
    return metrics.confusion_matrix(
        _digit_confusion_counts(spark, data_dir),
        range(digits.NUM_CLASSES),
        LEARNING_CURVE_KEYS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per digit, with their averages and the overall accuracy."""
    return metrics.classification_report(
        _digit_confusion_counts(spark, data_dir), LEARNING_CURVE_KEYS
    )


def softmax_loss_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the digit classifiers' loss and accuracy curves from their logits."""
    entries = filter_digit_entries(read_table(spark, data_dir, "eval_log"))
    scores = metrics.class_metrics(entries, LEARNING_CURVE_KEYS, logits="logits")
    return scores.selectExpr(
        *LEARNING_CURVE_KEYS,
        "row_count",
        "accuracy",
        f"round(loss, {LOSS_DECIMALS}) AS loss",
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binary classifiers' confusion counts, accuracy, precision, recall and F1 per epoch and split."""
    scores = metrics.binary_metrics(
        filter_binary_entries(read_table(spark, data_dir, "eval_log")),
        LEARNING_CURVE_KEYS,
    )
    return scores.drop("row_count", "log_loss")


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binary classifiers' cross-entropy curves."""
    scores = metrics.binary_metrics(
        filter_binary_entries(read_table(spark, data_dir, "eval_log")),
        LEARNING_CURVE_KEYS,
    )
    return scores.select(*LEARNING_CURVE_KEYS, "row_count", "log_loss")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binary classifiers' test precision, recall and F1 at thresholds from 0% to 100% in 5% steps."""
    test_df = filter_binary_entries(read_table(spark, data_dir, "eval_log")).filter(
        "split_name = 'test'"
    )
    return metrics.threshold_sweep(test_df, ["run_id", "epoch_no"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regressors' MSE, RMSE, MAE and R2 per epoch and split."""
    return metrics.regression_metrics(
        filter_regression_entries(read_table(spark, data_dir, "eval_log")),
        LEARNING_CURVE_KEYS,
    )


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regressor's final-epoch test predictions with the actual scores, in quarter-point bins."""
    test_df = filter_regression_entries(read_table(spark, data_dir, "eval_log")).filter(
        "split_name = 'test'"
    )
    binned_df = metrics.predicted_vs_actual(test_df, ["run_id", "epoch_no"])
    last_epoch_df = with_columns(
        binned_df, is_last=f"epoch_no = max(epoch_no) {over_clause(['run_id'])}"
    ).filter("is_last")
    return last_epoch_df.drop("epoch_no", "is_last")


def run_report_write(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Write each digit run's settings, final metrics, per-class metrics and confusion matrix, and read them back."""
    log, runs = (
        read_table(spark, data_dir, name) for name in ("eval_log", "eval_runs")
    )
    return write_digit_reports(
        log, runs, Results.at(spark, results_dir, "run_report_write")
    )
