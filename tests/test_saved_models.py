"""Tests that saved model directories are self-contained and reproduce training-time predictions."""

from pathlib import Path

import numpy as np
import pytest

from modelmill import cli
from modelmill.datasets import wine
from modelmill.models.network import Model, Network
from modelmill.operators.scaling import Scaler
from modelmill.plans import workflows
from modelmill.sources.results import Results
from tests.support import to_sorted_pandas

NETWORK = Model.random(Network.dense(2, [3], "tanh", "binary"), "he", 1)
SCALER = Scaler(["y", "x"], {"x": (0.0, 1.0), "y": (2.0, 3.0)})


@pytest.fixture(scope="module")
def trained(spark, tiny_dir, tmp_path_factory):
    results = Results(spark, str(tmp_path_factory.mktemp("wine-models")))
    workflows.wine_saved_models_job(spark, tiny_dir, results.folder)
    return results


@pytest.mark.parametrize(
    ("job", "output", "answer"),
    [
        (workflows.wine_quality_tree_job, "prediction", "tree_class"),
        (workflows.wine_regression_sgd_job, "estimate", "sgd_estimate"),
        (workflows.wine_regression_adam_job, "estimate", "adam_estimate"),
    ],
)
def test_saved_model_predictions_match_training_workflows(
    spark, tiny_dir, trained, job, output, answer
):
    expected = to_sorted_pandas(job(spark, tiny_dir), "line_id")
    actual = (
        trained.read("predictions")
        .toPandas()
        .set_index("line_id")
        .loc[expected.line_id]
    )
    np.testing.assert_allclose(actual[answer], expected[output], rtol=1e-9)


def test_standalone_scoring_accepts_files_without_quality_column(
    spark, trained, tmp_path, results
):
    row = (
        trained.read("merged")
        .dropna()
        .where("color = 0")
        .join(trained.read("predictions"), "line_id")
        .first()
    )
    columns = [
        (wine.LAYOUT.columns[name][0], str(row[name]))
        for name in reversed(wine.MEASUREMENT_COLUMNS)
    ]
    Path(tmp_path, "new-red.csv").write_text("\n".join(map(";".join, zip(*columns))))
    cli.main(
        [
            "wine-score",
            "--files",
            f"{tmp_path}/*.csv",
            "--trained",
            trained.folder,
            "--results",
            results.folder,
        ]
    )
    expected = row.tree_class, row.sgd_estimate, row.adam_estimate
    assert results.read("predictions").collect() == [(2, None, *expected)]
