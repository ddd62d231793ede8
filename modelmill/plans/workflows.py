"""End-to-end workflows that read raw input and write a results directory."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits, wine
from modelmill.jobs import credit as credit_jobs
from modelmill.jobs import (
    credit_studies,
    digit_sizes,
    digit_volumes,
    unknown_layouts,
    wine_models,
)
from modelmill.jobs import digits as digit_jobs
from modelmill.jobs import wine as wine_jobs
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table


def wine_feature_rating_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Merge the wine files, drop correlated features and rank the rest by relevance to the quality class."""
    results = Results.at(spark, results_dir, "wine_feature_rating_job")
    return wine_jobs.rate_features(read_table(spark, data_dir, "wine_lines"), results)


def wine_quality_tree_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and explain a decision tree for the quality class. Return each wine's leaf and prediction."""
    results = Results.at(spark, results_dir, "wine_quality_tree_job")
    return wine_jobs.fit_quality_tree(
        read_table(spark, data_dir, "wine_lines"), results
    )


def wine_regression_sgd_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train a tanh network on the standardised quality with SGD. Return each wine's prediction."""
    results = Results.at(spark, results_dir, "wine_regression_sgd_job")
    return wine_jobs.fit_regressor(
        read_table(spark, data_dir, "wine_lines"), results, wine.SGD_REGRESSOR
    )


def wine_regression_adam_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train a ReLU network on the raw quality with Adam. Return each wine's prediction."""
    results = Results.at(spark, results_dir, "wine_regression_adam_job")
    return wine_jobs.fit_regressor(
        read_table(spark, data_dir, "wine_lines"), results, wine.ADAM_REGRESSOR
    )


def credit_default_sgd_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Clean the credit exports and train a credit default classifier with SGD. Return its predictions."""
    results = Results.at(spark, results_dir, "credit_default_sgd_job")
    return credit_jobs.fit_classifier(
        read_table(spark, data_dir, "credit_lines"), results, credit.SGD_TRAINING_CONFIG
    )


def credit_default_adam_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Clean the credit exports and train a credit default classifier with Adam. Return its predictions."""
    results = Results.at(spark, results_dir, "credit_default_adam_job")
    return credit_jobs.fit_classifier(
        read_table(spark, data_dir, "credit_lines"),
        results,
        credit.ADAM_TRAINING_CONFIG,
    )


def digit_small_cnn_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train the small CNN on a fixed-size sample of images from the IDX files. Return its predictions."""
    results = Results.at(spark, results_dir, "digit_small_cnn_job")
    idx_files = read_table(spark, data_dir, "idx_files")
    return digit_jobs.fit_from_files(
        idx_files, results, digits.SMALL_CNN, digits.SMALL_CNN_SAMPLE_SIZES
    )


def digit_lenet5_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train LeNet-5 on all images in the IDX files and save it. Return its predictions."""
    results = Results.at(spark, results_dir, "digit_lenet5_job")
    return digit_jobs.fit_from_files(
        read_table(spark, data_dir, "idx_files"), results, digits.LENET5
    )


def digit_lenet5_flat_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train LeNet-5 on 6/7 of the flat pixel table and save it. Return its predictions."""
    results = Results.at(spark, results_dir, "digit_lenet5_flat_job")
    predictions = digit_jobs.fit_from_rows(
        read_table(spark, data_dir, "digit_rows"), results, digits.LENET5
    )
    return predictions.select(
        "image_id", "digit", "split_name", "probabilities", "prediction"
    )


def unknown_layout_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Read the wine and credit files with schema inference, given only their separators. Return the column profile."""
    separators = {"wine": wine.LAYOUT.separator, "credit": credit.LAYOUT.separator}
    sources = {
        name: (read_table(spark, data_dir, f"{name}_lines"), sep)
        for name, sep in separators.items()
    }
    results = Results.at(spark, results_dir, "unknown_layout_job")
    return unknown_layouts.unite_sources(sources, results).drop("stored_as")


def wine_saved_models_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train and save the three wine models. Return predictions for every line using only the saved artifacts."""
    results = Results.at(spark, results_dir, "wine_saved_models_job")
    return wine_models.fit_and_score(read_table(spark, data_dir, "wine_lines"), results)


def credit_settings_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train the credit classifier with the baseline config and two alternatives. Return their features and curves."""
    lines = read_table(spark, data_dir, "credit_lines")
    results = Results.at(spark, results_dir, "credit_settings_job")
    return credit_studies.compare_settings(lines, results, others=credit.TRIAL_SETTINGS)


def credit_tree_tuning_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Tune a credit default tree with five-fold cross-validation and save the best model. Return per-fold metrics."""
    results = Results.at(spark, results_dir, "credit_tree_tuning_job")
    return credit_studies.tune_default_tree(
        read_table(spark, data_dir, "credit_accounts"), results
    )


def credit_monthly_backtest_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Backtest the full credit pipeline by month, fitting on earlier months only. Return each account's prediction."""
    results = Results.at(spark, results_dir, "credit_monthly_backtest_job")
    return credit_studies.backtest_by_month(
        read_table(spark, data_dir, "credit_accounts"), results
    )


def digit_any_size_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train and save one CNN per image size in the IDX files. Return their predictions."""
    results = Results.at(spark, results_dir, "digit_any_size_job")
    return digit_sizes.fit_every_size(read_table(spark, data_dir, "idx_files"), results)


def digit_files_pack_job(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compact all labelled digits into large binary files, then read the files back and report their contents."""
    idx_files, digit_rows = (
        read_table(spark, data_dir, name) for name in ("idx_files", "digit_rows")
    )
    return digit_volumes.pack_volumes(
        idx_files, Results.at(spark, results_dir, "digit_files_pack_job"), digit_rows
    )
