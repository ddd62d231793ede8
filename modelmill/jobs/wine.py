"""Jobs that rank features and train a decision tree or regression network on red and white wine files."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from modelmill.datasets import wine
from modelmill.functions.sql import literal, with_columns
from modelmill.models.tree import Tree
from modelmill.models.tree_growth import TreeLimits, grow_trees
from modelmill.operators import metrics
from modelmill.operators.cleaning import drop_incomplete, deduplicate_rows
from modelmill.operators.features import feature_vector_expr
from modelmill.operators.profiling import missing_counts
from modelmill.operators.sampling import DEFAULT_SEED, proportional_split
from modelmill.operators.selection import (
    SelectionConfig,
    prune_features,
    select_features,
)
from modelmill.sources.delimited import (
    DelimitedFiles,
    get_accepted_rows,
    get_rejected_rows,
)
from modelmill.sources.results import Results, whole_run
from modelmill.workspace import run_in_parallel


def _parse_lines(
    lines: DataFrame, results: Results, needs_quality: bool = False
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Parse the lines and return the accepted rows and the rejection tables. Writes ``parsed_lines``."""
    files = DelimitedFiles.scan(lines, wine.LAYOUT)
    if needs_quality:
        files.require("quality")
    parsed_df = results.write("parsed_lines", files.parse())
    file_errors = {
        "rejected_files": files.rejected_files(),
        "damaged_headers": files.damaged_headers(),
    }
    return get_accepted_rows(parsed_df), {
        **file_errors,
        "rejected_lines": get_rejected_rows(parsed_df),
    }


def read_files(lines: DataFrame, results: Results) -> DataFrame:
    """Parse valid lines into typed rows. Writes ``rejected_files``, ``damaged_headers`` and ``rejected_lines``."""
    accepted_df, rejections = _parse_lines(lines, results)
    results.write_all(**rejections)
    return accepted_df.drop("file_name")


def merge_files(
    lines: DataFrame, results: Results, needs_quality: bool = False
) -> DataFrame:
    """Deduplicate wines across files and add their quality class. Writes ``merged`` and the rejection tables."""
    accepted_df, rejections = _parse_lines(lines, results, needs_quality)
    deduped_df = deduplicate_rows(accepted_df, wine.COLUMNS, "line_id").drop("copies")
    return results.write_all(merged=wine.with_quality_class(deduped_df), **rejections)[
        "merged"
    ]


@whole_run
def rate_features(
    lines: DataFrame, results: Results, rule: SelectionConfig = wine.RATING_RULE
) -> DataFrame:
    """Prune redundant features and rank the rest by how well they explain the quality class."""
    merged_df = merge_files(lines, results)
    selection = select_features(drop_incomplete(merged_df, wine.COLUMNS), rule)
    return results.write_all(
        missing_counts=missing_counts(merged_df, [*wine.COLUMNS, "quality_class"]),
        correlations_before=with_columns(
            selection.pruning.before.table(), correlation="abs(correlation)"
        ),
        correlations_after=with_columns(
            selection.pruning.after.table(), correlation="abs(correlation)"
        ),
        rating=selection.rating,
    )["rating"]


def build_feature_table(lines: DataFrame, results: Results) -> DataFrame:
    """Build a rank-ordered vector of selected features per complete row, with feature names and raw quality score."""
    wines_df = drop_incomplete(
        merge_files(lines, results, needs_quality=True), wine.COLUMNS
    )
    selection = select_features(wines_df, wine.REGRESSION_RULE)
    features_df = wines_df.selectExpr(
        "line_id",
        f"{literal(selection.selected)} AS feature_names",
        f"{feature_vector_expr(selection.selected)} AS features",
        "quality",
    )
    return results.write_all(model_table=features_df, rating=selection.rating)[
        "model_table"
    ]


def stratified_split(wines_df: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Assign a fraction of the merged wines to the test split, sampling each quality class proportionally."""
    return proportional_split(wines_df, ["line_id"], "quality_class", test_share, seed)


def grow_quality_tree(
    split_df: DataFrame, features: Sequence[str], limits: TreeLimits
) -> DataFrame:
    """Fit a decision tree for the quality class on the training split and return its nodes."""
    return grow_trees(
        split_df.filter("split_name = 'train'"),
        features,
        "quality_class",
        wine.NUM_CLASSES,
        limits=limits,
    )


@whole_run
def fit_quality_tree(
    lines: DataFrame,
    results: Results,
    max_correlation: float = wine.RATING_RULE.max_correlation,
    limits: TreeLimits = TreeLimits(),
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a decision tree for the quality class and write its test metrics, rules and feature importances."""
    wines_df = drop_incomplete(
        merge_files(lines, results, needs_quality=True), wine.COLUMNS
    )
    pruning, split_df = run_in_parallel(
        results.spark,
        lambda: prune_features(
            wines_df, replace(wine.RATING_RULE, max_correlation=max_correlation)
        ),
        lambda: stratified_split(wines_df, test_share, seed),
    )
    features = pruning.kept(wine.FEATURES)
    train_df = split_df.filter("split_name = 'train'")
    tree = Tree.load(
        results.write("tree_nodes", grow_quality_tree(split_df, features, limits))
    )

    scored_df = tree.predict(split_df).select(
        "line_id", "quality_class", "split_name", "leaf_id", "prediction"
    )
    predictions_df, rules_df, importances_df = run_in_parallel(
        results.spark,
        lambda: results.write("predictions", scored_df),
        lambda: tree.rules(train_df, "quality_class"),
        lambda: tree.importances(train_df, features, "quality_class"),
    )
    test_df = predictions_df.filter("split_name = 'test'")
    results.write_all(
        dropped_features=pruning.verdicts().filter("dropped"),
        correlations_after=pruning.after.table(),
        test_accuracy=metrics.accuracy(test_df, actual="quality_class"),
        class_report=metrics.classification_report(
            metrics.confusion_counts(test_df, actual="quality_class")
        ),
        rules=rules_df,
        importances=importances_df.orderBy("rating_no"),
    )
    return predictions_df


@whole_run
def fit_regressor(
    lines: DataFrame,
    results: Results,
    regressor: wine.RegressorSpec,
    select_on_train: bool = False,
    rule: SelectionConfig = wine.REGRESSION_RULE,
    test_share: float = 0.2,
) -> DataFrame:
    """Train a network on the selected features to predict the quality score, and evaluate it on a test split.

    Feature selection uses all rows unless ``select_on_train`` restricts it to the training split.
    """
    spark = results.spark
    merged_df = merge_files(lines, results, needs_quality=True)
    wines_df = drop_incomplete(merged_df, wine.COLUMNS)
    split_train_test = partial(regressor.hold_out, wines_df, test_share)
    if select_on_train:
        split_df = split_train_test()
        selection = select_features(split_df.filter("split_name = 'train'"), rule)
    else:
        split_df, selection = run_in_parallel(
            spark, split_train_test, lambda: select_features(wines_df, rule)
        )
    model, state = regressor.fit(split_df, selection.selected)

    scored_df = model.estimate(split_df).select(
        "line_id", "quality", "split_name", "estimate"
    )
    predictions_df = results.write("predictions", scored_df)
    test_df = predictions_df.filter("split_name = 'test'")
    loss_name = "standardised_mse" if regressor.scales_target else "mse"
    results.write_all(
        missing_counts=missing_counts(merged_df, wine.COLUMNS),
        dropped_features=selection.pruning.verdicts().filter("dropped"),
        correlations_after=selection.pruning.after.table(),
        rating=selection.rating,
        history=state.history_table(spark)
        .drop("accuracy")
        .withColumnRenamed("loss", loss_name),
        test_metrics=metrics.regression_metrics(test_df, actual="quality"),
        predicted_vs_actual=metrics.predicted_vs_actual(test_df, actual="quality"),
        **model.tables(spark, regressor.name),
    )
    return predictions_df
