"""Tests for evaluation metrics on small DataFrames with hand-computed expected values."""

import math

import pytest

from modelmill.jobs.run_reports import write_digit_reports
from modelmill.operators import metrics
from modelmill.sources.tables import read_table
from modelmill.workspace import create_local_df


@pytest.fixture
def answers(spark):
    """Return predictions where class 1 is never predicted and class 3 is predicted but never the true label."""
    pairs = [(0, 0)] * 3 + [(0, 2), (1, 0), (1, 3)] + [(2, 2)] * 2
    return create_local_df(spark, pairs, "actual int, prediction int")


def test_classification_report(answers):
    report = {
        row[0]: row[1:]
        for row in metrics.classification_report(
            metrics.confusion_counts(answers)
        ).collect()
    }
    assert report == {
        "0": (0.75, 0.75, 0.75, 4),
        "1": (0, 0, 0, 2),
        "2": pytest.approx((2 / 3, 1, 0.8, 2)),
        "3": (0, 0, 0, 0),
        "accuracy": (None, None, 5 / 8, 8),
        "macro avg": pytest.approx((17 / 48, 7 / 16, 31 / 80, 8)),
        "weighted avg": pytest.approx((13 / 24, 5 / 8, 23 / 40, 8)),
    }
    assert metrics.accuracy(answers).first() == (8, 5, 5 / 8)
    assert metrics.classification_report(
        metrics.confusion_counts(answers.limit(0))
    ).isEmpty()


def test_confusion_matrix_covers_exactly_the_listed_labels(answers):
    matrix_df = metrics.confusion_matrix(metrics.confusion_counts(answers), [2, 0])
    assert matrix_df.collect() == [(2, 2, 2), (2, 0, 0), (0, 2, 1), (0, 0, 3)]


def test_binary_metrics_handle_boundary_probabilities(spark):
    rows = [("edge", 1, 0.5), ("edge", 0, 1.0), ("never", 1, 0.0), ("never", 0, 0.0)]
    df = create_local_df(spark, rows, "run string, actual int, probability double")
    boundary, all_negative = (
        metrics.binary_metrics(df, ["run"]).orderBy("run").collect()
    )
    assert (
        boundary.tp,
        boundary.fp,
        boundary.precision_score,
        boundary.recall_score,
    ) == (1, 1, 0.5, 1)
    assert (
        all_negative.precision_score,
        all_negative.recall_score,
        all_negative.f1_score,
    ) == (0, 0, 0)
    assert all_negative.log_loss == pytest.approx(-math.log(1e-12) / 2)


def test_threshold_sweep_is_exact_at_boundaries(spark):
    thresholds = [percent / 100 for percent in range(0, 101, 5)]
    probabilities = [
        *thresholds,
        *(math.nextafter(threshold, 0.5) for threshold in thresholds),
        0.025,
        0.975,
    ]
    df = create_local_df(
        spark, [(1, prob) for prob in probabilities], "actual int, probability double"
    )
    positives = [
        row.positives
        for row in metrics.threshold_sweep(df).orderBy("threshold_pct").collect()
    ]
    assert positives == [
        sum(prob >= threshold for prob in probabilities) for threshold in thresholds
    ]


def test_class_metrics_handle_large_and_tied_logits(spark):
    rows = [(1, [1.0, 3000.0, 3000.0]), (0, [-5000.0, 5000.0, 0.0])]
    df = create_local_df(spark, rows, "actual int, logits array<float>")
    scores = metrics.class_metrics(df, logits="logits").first()
    assert (scores.correct_count, scores.loss) == (
        1,
        pytest.approx((math.log(2) - math.log(1e-12)) / 2),
    )


def test_r2_is_null_for_constant_target(spark):
    df = create_local_df(spark, [(5, 4.0), (5, 8.0)], "actual int, estimate double")
    assert metrics.regression_metrics(df).first() == (2, 5.0, math.sqrt(5), 2.0, None)


def test_scatter_bins_round_down_and_span_both_axes(spark):
    df = create_local_df(
        spark, [(3, -0.1), (3, -0.25), (9, 1e300)], "actual int, estimate double"
    )
    bins = sorted(metrics.predicted_vs_actual(df).collect())
    assert bins == [(3, -0.25, 2, -0.25, 1e300), (9, 1e300, 1, -0.25, 1e300)]


def test_rewriting_run_overwrites_only_its_report(spark, data_dir, results):
    log_df = read_table(spark, data_dir, "eval_log")
    runs_df = read_table(spark, data_dir, "eval_runs")
    before = write_digit_reports(log_df, runs_df, results).collect()
    run_id = next(row.run_id for row in before if row.section_name == "confusion")
    after = write_digit_reports(
        log_df.limit(0), runs_df.filter(f"run_id = {run_id}"), results
    ).collect()
    assert sorted(after) == sorted(
        row for row in before if row.run_id != run_id or row.section_name == "settings"
    )
