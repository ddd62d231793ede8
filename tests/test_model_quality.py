"""Tests that multi-replica training meets quality thresholds on large datasets and at the minimum useful size."""

import math

import pytest

from modelmill.datasets import credit, digits, wine
from modelmill.models.shards import to_training_examples, sharded
from modelmill.models.table_model import TableModel
from modelmill.models.training import train
from modelmill.operators.cleaning import drop_incomplete
from modelmill.operators.sampling import random_split, sample_exact
from modelmill.plans import networks, workflows
from modelmill.plans.inputs import load_labelled_flat_images
from modelmill.sources.tables import read_table
from tests import brute_force
from tests.support import to_sorted_pandas


def held_out(df):
    return df.where("split_name = 'test'").toPandas()


def test_every_preset_uses_multiple_replicas():
    presets = (wine.SGD_REGRESSOR, wine.ADAM_REGRESSOR, digits.SMALL_CNN, digits.LENET5)
    configs = [
        credit.SGD_TRAINING_CONFIG,
        credit.ADAM_TRAINING_CONFIG,
        *(preset.recipe for preset in presets),
    ]
    assert min(config.replicas for config in configs) > 1


@pytest.mark.parametrize(
    "job", [workflows.credit_default_sgd_job, workflows.credit_default_adam_job]
)
def test_credit_default_classifiers_beat_constant_baseline(spark, large_dir, job):
    test_pdf = held_out(job(spark, large_dir))
    baseline_loss = brute_force.binary_loss(test_pdf.actual.mean(), test_pdf.actual)
    assert (
        brute_force.binary_loss(test_pdf.probability, test_pdf.actual)
        <= 0.9 * baseline_loss
    )


@pytest.mark.parametrize(
    "job", [workflows.wine_regression_sgd_job, workflows.wine_regression_adam_job]
)
def test_regressors_explain_at_least_half_of_variance(spark, large_dir, job):
    test_pdf = held_out(job(spark, large_dir))
    assert (
        (test_pdf.estimate - test_pdf.quality) ** 2
    ).mean() <= 0.5 * test_pdf.quality.var(ddof=0)


def test_decision_tree_beats_majority_class_baseline(spark, large_dir):
    test_pdf = held_out(workflows.wine_quality_tree_job(spark, large_dir))
    baseline_accuracy = test_pdf.quality_class.value_counts(normalize=True).max()
    assert (
        test_pdf.prediction == test_pdf.quality_class
    ).mean() >= baseline_accuracy + 0.015


@pytest.mark.parametrize(
    "job", [workflows.digit_lenet5_job, workflows.digit_lenet5_flat_job]
)
def test_lenet5_meets_accuracy_threshold(spark, large_dir, job):
    test_pdf = held_out(job(spark, large_dir))
    assert (test_pdf.prediction == test_pdf.digit).mean() >= 0.93


def test_small_cnn_training_loss_decreases(spark, large_dir, results):
    workflows.digit_small_cnn_job(spark, large_dir, results.folder)
    history = to_sorted_pandas(
        results.read("history").where("split_name = 'train'"), "epoch_no"
    )
    assert history.row_count[0] == 15_000 and history.loss[4] < min(
        history.loss[0], math.log(10)
    )


def test_fine_tuning_reduces_test_loss(spark, large_dir):
    history = to_sorted_pandas(
        networks.lenet5_fine_tune(spark, large_dir).where("split_name = 'test'"),
        "epoch_no",
    )
    assert history.loss[5] <= 0.8 * history.loss[0]


def test_lenet5_learns_from_800_images(spark, large_dir):
    images_df = sample_exact(
        load_labelled_flat_images(spark, large_dir), ["image_id"], 1600
    )
    split_df = random_split(images_df, ["image_id"], 0.5)
    examples_df = to_training_examples(
        split_df, ["image_id"], "pixels", "digit", "split_name = 'train'"
    )
    network = digits.LENET5.network
    config = digits.LENET5.recipe
    with sharded(examples_df, network, config.replicas) as shards:
        progress = train(shards, config.new_model(network), config)
    assert (
        progress.final("train").row_count == 800
        and progress.final("test").accuracy >= 0.75
    )


@pytest.mark.parametrize(
    "recipe", [credit.SGD_TRAINING_CONFIG, credit.ADAM_TRAINING_CONFIG]
)
def test_credit_default_classifiers_learn_from_2000_rows(spark, large_dir, recipe):
    accounts_df = drop_incomplete(
        read_table(spark, large_dir, "credit_accounts"), credit.COLUMNS
    )
    train_df = sample_exact(accounts_df, ["account_id"], 2000).selectExpr(
        "*", "'train' AS split_name"
    )
    _, progress = TableModel.fit(
        train_df,
        ["account_id"],
        credit.FEATURES,
        credit.TARGET,
        credit.CLASSIFIER,
        recipe,
    )
    target = train_df.toPandas()[credit.TARGET]
    assert progress.final("train").loss <= 0.9 * brute_force.binary_loss(
        target.mean(), target
    )
