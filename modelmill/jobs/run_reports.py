"""Reports on logged training runs."""

from pyspark.sql import DataFrame

from modelmill.datasets import digits, logged_runs
from modelmill.functions.scores import softmax_cross_entropy
from modelmill.functions.sql import aggregate, over_clause, with_columns
from modelmill.operators.reports import build_run_report
from modelmill.sources.results import Results
from modelmill.workspace import checkpoint

# Number of decimal places in reported losses.
LOSS_DECIMALS = 9


def write_digit_reports(
    log_df: DataFrame, runs_df: DataFrame, results: Results
) -> DataFrame:
    """Write a report for each digit run at its last logged epoch, and return all stored reports.

    The ``reports`` table is partitioned by ``run_id``. Partitions for runs not in ``runs_df`` are left unchanged.
    """
    settings_df = runs_df.filter("task_kind = 'digits'").select(
        "run_id", "batch_size", "epochs", "learning_rate"
    )
    confusion_df = aggregate(
        logged_runs.filter_digit_entries(log_df),
        [*logged_runs.LEARNING_CURVE_KEYS, "actual", "prediction"],
        "count(*) AS row_count",
        f"sum({softmax_cross_entropy('logits', 'actual')}) AS loss_sum",
    )
    confusion_df = with_columns(
        confusion_df, is_last=f"epoch_no = max(epoch_no) {over_clause(['run_id'])}"
    )
    last_epoch_df = checkpoint(
        confusion_df.filter("is_last").join(settings_df, "run_id", "left_semi")
    )
    metrics_df = aggregate(
        last_epoch_df,
        ["run_id", "split_name"],
        f"round(sum(loss_sum) / sum(row_count), {LOSS_DECIMALS}) AS loss",
        "sum(IF(actual = prediction, row_count, 0)) / sum(row_count) AS accuracy",
    )
    report_df = build_run_report(
        settings_df,
        metrics_df,
        last_epoch_df.filter("split_name = 'test'"),
        range(digits.NUM_CLASSES),
        ["run_id"],
    )
    return results.write_partitions(
        "reports", report_df.repartition("run_id"), ["run_id"]
    )
