"""Queries that split, sample, batch and standardise rows."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits, wine
from modelmill.operators import sampling
from modelmill.operators.cleaning import drop_incomplete, normalize_missing_values
from modelmill.operators.scaling import Scaler, column_moments
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table
from modelmill.workspace import (
    CONCURRENT_WRITERS_CONF,
    collect_to_local_df,
    using_settings,
)


def random_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.2,
    seed: int = sampling.DEFAULT_SEED,
    rounding: sampling.Rounding = "down",
) -> DataFrame:
    """Randomly split the wine samples, holding out an exact fraction."""
    samples = read_table(spark, data_dir, "wine_samples").select("sample_id")
    return sampling.random_split(samples, ["sample_id"], fraction, seed, rounding)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the accounts in each target class."""
    accounts = read_table(spark, data_dir, "credit_accounts").filter(
        f"{credit.TARGET} IS NOT NULL"
    )
    return sampling.stratified_split(
        accounts.select("account_id", credit.TARGET), ["account_id"], credit.TARGET
    )


def proportional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 1/7 of the labelled digit rows, allocated in proportion to class size."""
    labelled_df = digits.with_digit(read_table(spark, data_dir, "digit_rows")).filter(
        "digit IS NOT NULL"
    )
    labels_df = labelled_df.select("image_id", "digit")
    return sampling.proportional_split(
        labels_df, ["image_id"], "digit", digits.FLAT_TEST_FRACTION
    )


def exact_sample(spark: SparkSession, data_dir: str, size: int = 2500) -> DataFrame:
    """Sample exactly ``size`` wine rows without replacement, warning if fewer are available."""
    samples = read_table(spark, data_dir, "wine_samples").select(
        "sample_id", "winery_id", "quality", "color"
    )
    return sampling.sample_exact(samples, ["sample_id"], size)


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the digit rows to mini-batches using the small CNN's training config, reshuffling every epoch."""
    image_ids = read_table(spark, data_dir, "digit_rows").select("image_id")
    config = digits.SMALL_CNN.recipe
    return sampling.assign_batches(
        image_ids, ["image_id"], config.batch_size, config.epochs, config.seed
    )


def scaler_fit(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute each wine feature's mean and standard deviation and save them to ``model_scalers`` as 'wine_features'."""
    moments = collect_to_local_df(
        column_moments(read_table(spark, data_dir, "wine_samples"), wine.FEATURES)
    )
    scaler_df = Scaler.from_moments(moments, wine.FEATURES).table(
        spark, "wine_features"
    )
    Results.at(spark, results_dir, "scaler_fit").write("model_scalers", scaler_df)
    return moments.select("feature", "value_count", "mean_value", "std_value")


def split_and_scale(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Apply a stratified split to the complete accounts and standardise both splits with training set statistics."""
    accounts = drop_incomplete(
        read_table(spark, data_dir, "credit_accounts"), credit.COLUMNS
    )
    split_df = sampling.stratified_split(accounts, ["account_id"], credit.TARGET)
    scaler = Scaler.fit(split_df.filter("split_name = 'train'"), credit.FEATURES)
    scaled_df = split_df.selectExpr(
        "account_id",
        credit.TARGET,
        "split_name",
        f"{scaler.scaled_inputs()} AS features",
    )
    results = Results.at(spark, results_dir, "split_and_scale")
    results.write("model_scalers", scaler.table(spark, "credit_features"))
    with using_settings(spark, CONCURRENT_WRITERS_CONF):
        return results.write("examples", scaled_df, partition_by=["split_name"])


def stored_scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the wine inputs and quality with the saved scaler, then inverse-transform the quality."""
    scaler = Scaler.load(
        read_table(spark, data_dir, "model_scalers"), "wine_mlp", target="quality"
    )
    return normalize_missing_values(
        read_table(spark, data_dir, "wine_samples"), scaler.inputs
    ).selectExpr(
        "sample_id",
        f"{scaler.scaled_inputs()} AS inputs",
        f"{scaler.scaled('quality')} AS scaled_quality",
        f"{scaler.restored(scaler.scaled('quality'), 'quality')} AS restored_quality",
    )
