"""Queries that rank, bin, prune, score and select features."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits, wine
from modelmill.jobs import credit as credit_jobs
from modelmill.jobs import wine as wine_jobs
from modelmill.operators import binning, correlation, ranking, rating
from modelmill.operators.features import ArrayFeatures
from modelmill.plans.inputs import (
    load_wines_with_quality_class,
    load_flat_images,
    load_labelled_flat_images,
)
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table
from modelmill.workspace import cached, collect_to_local_df

_PIXEL_FEATURES = ArrayFeatures("pixels", digits.NUM_PIXELS)
_PIXEL_MAX_CORRELATION = 0.85
_PIXEL_BINS = 5


def feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wine sample's global rank per feature, breaking ties by sample id."""
    return ranking.rank_features(
        read_table(spark, data_dir, "wine_samples"), wine.FEATURES, ["sample_id"]
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wine sample to its exact quartile for each feature."""
    samples = read_table(spark, data_dir, "wine_samples")
    bins = binning.QuantileBins.fit(
        samples, wine.FEATURES, ["sample_id"], wine.RATING_RULE.bins
    )
    return bins.transform(samples).select("sample_id", "bins")


def adaptive_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin continuous account features into exact quintiles, keeping the codes of low-cardinality features."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    config = credit.SELECTION_RULE
    bins = binning.QuantileBins.fit(
        accounts, credit.FEATURES, ["account_id"], config.bins, config.keep_codes
    )
    return bins.transform(accounts).select("account_id", "bins")


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartile cut points for each wine measurement."""
    num_bins = wine.RATING_RULE.bins
    cuts = binning.approximate_quantile_cuts(
        read_table(spark, data_dir, "wine_samples"), wine.MEASUREMENT_COLUMNS, num_bins
    )
    exploded_df = cuts.selectExpr(
        "*", f"explode(sequence(1, {num_bins - 1})) AS cut_no"
    )
    return exploded_df.selectExpr(
        "feature", "cut_no", "value_count", "get(cuts, cut_no - 1) AS cut_value"
    )


def correlated_features_prune(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Flag credit features highly correlated with an earlier one, and write ``pruned_accounts`` without them."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    pruning = correlation.compute_correlations(accounts, credit.FEATURES).prune(
        credit.SELECTION_RULE.max_correlation
    )
    pruning_report = pruning.verdicts().drop("feature_no")
    results = Results.at(spark, results_dir, "correlated_features_prune")
    return results.write_all(
        pruned_accounts=accounts.drop(*pruning.dropped), verdicts=pruning_report
    )["verdicts"]


def pixel_correlation_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the 784 pixels are highly correlated with a lower-indexed pixel."""
    pruning_report = (
        correlation.compute_correlations(
            load_flat_images(spark, data_dir), _PIXEL_FEATURES
        )
        .prune(_PIXEL_MAX_CORRELATION)
        .verdicts()
    )
    return pruning_report.selectExpr(
        "feature_no AS pixel_no", "max_correlation", "dropped"
    )


def code_gain_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical account column's gain ratio for predicting default, with one category per value."""
    scores = rating.score_categorical_features(
        read_table(spark, data_dir, "credit_accounts"),
        credit.CODE_FEATURES,
        credit.TARGET,
    )
    return scores.select(
        "feature", "row_count", "label_entropy", "split_info", "info_gain", "gain_ratio"
    )


def winery_feature_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wine measurements by gain ratio against the quality class within each winery."""
    wines = load_wines_with_quality_class(
        spark, data_dir, wine.MEASUREMENT_COLUMNS
    ).filter("winery_id IS NOT NULL")
    scores = rating.rank_features_by_group(
        wines,
        wine.MEASUREMENT_COLUMNS,
        "quality_class",
        ["sample_id"],
        wine.RATING_RULE.bins,
        by=["winery_id"],
    )
    return scores.select("winery_id", "feature", "row_count", "gain_ratio", "rating_no")


def approx_feature_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wine measurements across all wineries by a cheap estimate of gain ratio against the quality class."""
    wines = load_wines_with_quality_class(spark, data_dir, wine.MEASUREMENT_COLUMNS)
    num_bins = wine.RATING_RULE.bins
    scores = rating.rank_features_approx(
        wines, wine.MEASUREMENT_COLUMNS, "quality_class", ["sample_id"], num_bins
    )
    return scores.select("feature", "row_count", "gain_ratio", "rating_no")


def pixel_feature_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 784 pixel positions by gain ratio against the digit label."""
    with cached(
        load_labelled_flat_images(spark, data_dir).select("image_id", "digit", "pixels")
    ) as images:
        scores = rating.rank_features(
            images, _PIXEL_FEATURES, "digit", ["image_id"], _PIXEL_BINS, keep_codes=True
        )
        return collect_to_local_df(
            scores.selectExpr("feature_no AS pixel_no", "gain_ratio", "rating_no")
        )


def credit_feature_selection(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Prune and rank the features of the cleaned credit exports, and select the top 15."""
    results = Results.at(spark, results_dir, "credit_feature_selection")
    return credit_jobs.choose_features(
        read_table(spark, data_dir, "credit_lines"), results
    )


def train_only_feature_selection(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Select credit features on the training split only, to avoid selection bias in test metrics."""
    results = Results.at(spark, results_dir, "train_only_feature_selection")
    return credit_jobs.choose_features(
        read_table(spark, data_dir, "credit_lines"), results, select_on_train=True
    )


def wine_model_table(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Build the regression feature table: the top seven features, their names and quality per complete wine record."""
    results = Results.at(spark, results_dir, "wine_model_table")
    return wine_jobs.build_feature_table(
        read_table(spark, data_dir, "wine_lines"), results
    )
