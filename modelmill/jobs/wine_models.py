"""Train and save the three wine models, and score wine files using only the saved models."""

from functools import partial

from pyspark.sql import DataFrame

from modelmill.datasets import wine
from modelmill.jobs.wine import (
    grow_quality_tree,
    stratified_split,
    merge_files,
    read_files,
)
from modelmill.models.folders import SavedModel
from modelmill.models.tree import Tree
from modelmill.models.tree_growth import TreeLimits
from modelmill.operators.cleaning import drop_incomplete
from modelmill.operators.sampling import DEFAULT_SEED
from modelmill.operators.selection import SelectionConfig, select_features
from modelmill.sources.delimited import get_accepted_rows
from modelmill.sources.results import Results, whole_run
from modelmill.workspace import run_in_parallel

TREE_MODEL_NAME = "wine_tree"

# Model name -> (expected model kind, model output column, column name in the predictions table).
_MODEL_OUTPUTS = {
    TREE_MODEL_NAME: ("tree", "prediction", "tree_class"),
    wine.SGD_REGRESSOR.name: ("regressor", "estimate", "sgd_estimate"),
    wine.ADAM_REGRESSOR.name: ("regressor", "estimate", "adam_estimate"),
}


@whole_run
def fit_and_score(
    lines: DataFrame,
    results: Results,
    sgd: wine.RegressorSpec = wine.SGD_REGRESSOR,
    adam: wine.RegressorSpec = wine.ADAM_REGRESSOR,
    limits: TreeLimits = TreeLimits(),
    rule: SelectionConfig = wine.REGRESSION_RULE,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the quality tree and both regressors, save them under ``models``, then score as ``score_files`` does.

    The models match those of the standalone workflows. They share one merged DataFrame and one feature selection.
    """
    spark = results.spark
    wines_df = drop_incomplete(
        merge_files(lines, results, needs_quality=True), wine.COLUMNS
    )
    selection = select_features(wines_df, rule)

    def fit_and_save_tree() -> None:
        features = selection.pruning.kept(wine.FEATURES)
        tree = Tree.load(
            grow_quality_tree(
                stratified_split(wines_df, test_share, seed), features, limits
            )
        )
        SavedModel(TREE_MODEL_NAME, tree, features).save(
            spark, results.path(f"models/{TREE_MODEL_NAME}")
        )

    def fit_and_save_regressor(regressor: wine.RegressorSpec) -> None:
        model, _ = regressor.fit(
            regressor.hold_out(wines_df, test_share), selection.selected
        )
        SavedModel(regressor.name, model, selection.selected).save(
            spark, results.path(f"models/{regressor.name}")
        )

    run_in_parallel(
        spark,
        fit_and_save_tree,
        partial(fit_and_save_regressor, sgd),
        partial(fit_and_save_regressor, adam),
    )
    return results.write(
        "predictions",
        _score_rows(get_accepted_rows(results.read("parsed_lines")), results),
    )


@whole_run
def score_files(
    lines: DataFrame, results: Results, trained: str | None = None
) -> DataFrame:
    """Score every parseable line, labelled or not, with the models that ``fit_and_score`` saved under ``trained``."""
    if trained is None:
        raise ValueError("name the results folder in which the models were saved")
    training_results = Results(results.spark, trained).latest()
    return results.write(
        "predictions", _score_rows(read_files(lines, results), training_results)
    )


def _score_rows(df: DataFrame, trained: Results) -> DataFrame:
    """Return ``line_id``, ``quality`` and each model's prediction, which is null if a required feature is null."""
    spark = trained.spark
    models = run_in_parallel(
        spark,
        *(
            partial(SavedModel.load, spark, trained.path(f"models/{name}"))
            for name in _MODEL_OUTPUTS
        ),
    )
    for model, (expected_kind, output_col, prediction_col) in zip(
        models, _MODEL_OUTPUTS.values()
    ):
        if model.kind != expected_kind:
            raise ValueError(
                f"{prediction_col} needs a {expected_kind}, but {model.name!r} is a {model.kind}"
            )
        df = model.predict(df).withColumnRenamed(output_col, prediction_col)
    return df.select(
        "line_id",
        "quality",
        *(prediction_col for _, _, prediction_col in _MODEL_OUTPUTS.values()),
    )
