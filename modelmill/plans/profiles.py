"""Queries that profile and clean typed tables."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits, wine
from modelmill.operators import cleaning, correlation, images, profiling
from modelmill.plans.ingest import idx_labels_read
from modelmill.plans.inputs import load_wines_with_quality_class, load_flat_images
from modelmill.sources.tables import read_table


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts and the missing values in each column."""
    return profiling.missing_counts(
        read_table(spark, data_dir, "credit_accounts"), credit.COLUMNS
    )


def duplicate_rows_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate wine samples by value, returning the first sample of each group and its occurrence count."""
    samples = read_table(spark, data_dir, "wine_samples")
    deduplicated_df = cleaning.deduplicate_rows(
        samples, wine.COLUMNS, "sample_id", carry=["winery_id", "measured_at"]
    )
    return deduplicated_df.drop(*wine.COLUMNS)


def category_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace unknown sex, education and marriage codes, and flag the accounts that changed."""
    repaired_df = cleaning.repair_codes(
        read_table(spark, data_dir, "credit_accounts"), credit.REPAIR_RULES
    )
    return repaired_df.select("account_id", "sex", "education", "marriage", "repaired")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of wine samples in each quality class."""
    return profiling.class_shares(
        load_wines_with_quality_class(spark, data_dir), "quality_class"
    )


def idx_label_balance(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute the label distribution of the IDX label files per train/test split."""
    distribution = profiling.class_shares(
        idx_labels_read(spark, data_dir, results_dir), "label_value", by=["split_name"]
    )
    return distribution.withColumnRenamed("row_count", "label_count")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per account column, flagging low-cardinality columns that may be categorical."""
    counts = profiling.distinct_counts(
        read_table(spark, data_dir, "credit_accounts"), credit.COLUMNS
    )
    low_cardinality_expr = (
        f"distinct_count <= {credit.SELECTION_RULE.bins} AS few_values"
    )
    return counts.selectExpr(
        "feature AS column_name", "distinct_count", low_cardinality_expr
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each feature per branch."""
    return profiling.approximate_distinct_counts(
        read_table(spark, data_dir, "credit_accounts"), credit.FEATURES, ["branch_id"]
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each account column and its frequency."""
    modes = profiling.compute_modes(
        read_table(spark, data_dir, "credit_accounts"), credit.COLUMNS
    )
    return modes.selectExpr("feature AS column_name", "mode_value", "mode_count")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the wine columns using pairwise-complete rows."""
    return correlation.compute_correlations(
        read_table(spark, data_dir, "wine_samples"), wine.COLUMNS
    ).table()


def pixel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global pixel mean and standard deviation of the valid images, for use in normalisation."""
    return images.pixel_statistics(load_flat_images(spark, data_dir), digits.NUM_PIXELS)
