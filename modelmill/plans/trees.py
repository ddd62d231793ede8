"""Queries that train, apply and explain decision trees for the wine quality class."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import wine
from modelmill.models.tree import Tree
from modelmill.models.tree_growth import grow_trees, summarise_trees
from modelmill.operators.metrics import accuracy
from modelmill.plans.inputs import load_wines_with_quality_class
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table


def tree_grow(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Fit an exact entropy-based tree on all complete samples, save it to ``tree_nodes`` and return its nodes."""
    nodes = grow_trees(
        load_wines_with_quality_class(spark, data_dir, wine.FEATURES),
        wine.FEATURES,
        "quality_class",
        wine.NUM_CLASSES,
    )
    saved_nodes = Results.at(spark, results_dir, "tree_grow").write("tree_nodes", nodes)
    return saved_nodes.select(
        "node_path", "feature", "threshold", "class_counts", "prediction"
    )


def winery_trees(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Fit an exact tree per winery, save the trees to ``tree_nodes`` keyed by winery and return their summaries."""
    wines = load_wines_with_quality_class(spark, data_dir, wine.FEATURES).filter(
        "winery_id IS NOT NULL"
    )
    nodes = grow_trees(
        wines, wine.FEATURES, "quality_class", wine.NUM_CLASSES, by=["winery_id"]
    )
    return summarise_trees(
        Results.at(spark, results_dir, "winery_trees").write("tree_nodes", nodes),
        ["winery_id"],
    )


def _load_stored_tree(spark: SparkSession, data_dir: str) -> Tree:
    return Tree.load(read_table(spark, data_dir, "tree_nodes"))


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree's leaf ID and predicted class for each wine sample."""
    predictions = _load_stored_tree(spark, data_dir).predict(
        read_table(spark, data_dir, "wine_samples")
    )
    return predictions.select("sample_id", "leaf_id", "prediction")


def winery_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree's accuracy per winery over the labelled samples that reach a leaf."""
    predictions = _load_stored_tree(spark, data_dir).predict(
        load_wines_with_quality_class(spark, data_dir)
    )
    return accuracy(predictions, ["winery_id"], actual="quality_class").filter(
        "row_count > 0"
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision rule per leaf of the saved tree, with counts of covered and correctly classified samples."""
    return _load_stored_tree(spark, data_dir).rules(
        load_wines_with_quality_class(spark, data_dir), "quality_class"
    )


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree's feature importances on the current samples."""
    wines = load_wines_with_quality_class(spark, data_dir, wine.FEATURES)
    return _load_stored_tree(spark, data_dir).importances(
        wines, wine.FEATURES, "quality_class"
    )
