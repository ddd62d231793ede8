"""End-to-end workflow tests: models learn, and the tables written are consistent with the returned results."""

import math
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from modelmill import cli
from modelmill.datasets import credit, digits, wine
from modelmill.jobs import digits as digit_jobs
from modelmill.jobs.credit import choose_features
from modelmill.jobs.wine import fit_regressor
from modelmill.models.network import Network
from modelmill.models.storage import load_model
from modelmill.models.table_model import TableModel
from modelmill.plans import features, splits, workflows
from modelmill.plans.sql import load_statement
from modelmill.sources.pixel_rows import read_pixel_rows
from modelmill.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas, load, run_sql


@pytest.fixture(scope="module")
def wines(data_dir):
    merged_pdf = run_sql(load_statement("wine_sources_merge"), data_dir).to_pandas()
    return merged_pdf.dropna().sort_values("line_id", ignore_index=True)


def test_rating_job_writes_correlation_matrices_before_and_after_pruning(
    spark, data_dir, results, wines
):
    rating_df = workflows.wine_feature_rating_job(spark, data_dir, results.folder)
    dropped_features = [row.feature for row in rating_df.collect() if row.dropped]
    assert dropped_features
    for name, excluded in (
        ("correlations_before", []),
        ("correlations_after", dropped_features),
    ):
        matrix = (
            results.read(name)
            .toPandas()
            .pivot(index="feature_a", columns="feature_b", values="correlation")
        )
        np.testing.assert_allclose(
            matrix,
            wines[sorted(set(wine.COLUMNS) - set(excluded))].corr().abs(),
            atol=1e-12,
        )


def test_tree_job(spark, data_dir, results, wines):
    predictions = to_sorted_pandas(
        workflows.wine_quality_tree_job(spark, data_dir, results.folder), "line_id"
    )
    is_test = predictions.split_name == "test"
    assert predictions.line_id.equals(wines.line_id) and is_test.sum() == math.ceil(
        len(predictions) / 5
    )
    dropped_features = results.read("dropped_features").toPandas().feature.tolist()
    selected_features = [name for name in wine.FEATURES if name not in dropped_features]
    expected = brute_force.grow_tree(
        wines.assign(label=wines.quality_class.astype(int))[~is_test], selected_features
    )
    nodes = results.read("tree_nodes").collect()
    assert {
        node.node_path: (node.feature, node.threshold, node.class_counts)
        for node in nodes
    } == expected

    accuracy = (predictions.prediction == predictions.quality_class)[is_test].mean()
    assert (
        accuracy > predictions.quality_class[is_test].value_counts(normalize=True).max()
    )
    assert results.read("test_accuracy").first().accuracy == pytest.approx(accuracy)
    assert results.read("class_report").where(
        "line_name = 'accuracy'"
    ).first().f1_score == pytest.approx(accuracy)
    assert results.read("rules").toPandas().row_count.sum() == (~is_test).sum()
    assert results.read("importances").toPandas().importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("job", "rounded", "error_column", "model_name"),
    [
        (workflows.wine_regression_sgd_job, math.floor, "standardised_mse", "wine_mlp"),
        (workflows.wine_regression_adam_job, math.ceil, "mse", "wine_relu_mlp"),
    ],
)
def test_regression_jobs(
    spark, data_dir, results, wines, job, rounded, error_column, model_name
):
    predictions = to_sorted_pandas(job(spark, data_dir, results.folder), "line_id")
    test_pdf, train_pdf = (group for _, group in predictions.groupby("split_name"))
    assert predictions.line_id.equals(wines.line_id) and len(test_pdf) == rounded(
        len(predictions) / 5
    )
    mse = ((test_pdf.estimate - test_pdf.quality) ** 2).mean()
    assert results.read("test_metrics").first().r2 == pytest.approx(
        1 - mse / test_pdf.quality.var(ddof=0)
    )
    assert mse <= 0.6 * test_pdf.quality.var(ddof=0)
    history = to_sorted_pandas(
        results.read("history").where("split_name = 'test'"), "epoch_no"
    )
    mse_scale = (
        train_pdf.quality.var(ddof=0) if error_column == "standardised_mse" else 1
    )
    assert history.epoch_no.tolist() == list(range(1, 501))
    assert history[error_column].iloc[-1] == pytest.approx(mse / mse_scale, rel=1e-5)

    scatter = to_sorted_pandas(
        results.read("predicted_vs_actual"), "actual", "bin_start"
    )
    bin_counts = test_pdf.groupby(
        ["quality", np.floor(test_pdf.estimate * 4) / 4]
    ).size()
    assert (
        scatter.set_index(["actual", "bin_start"]).row_count.to_dict()
        == bin_counts.to_dict()
    )
    axis_values = test_pdf[["quality", "estimate"]].values
    assert (scatter.axis_min == axis_values.min()).all() and (
        scatter.axis_max == axis_values.max()
    ).all()
    model = TableModel.load(
        results.read("net_weights"), results.read("model_scalers"), model_name
    )
    assert to_sorted_pandas(
        model.estimate(spark.createDataFrame(wines)), "line_id"
    ).estimate.equals(predictions.estimate)


@pytest.mark.parametrize(
    "job", [workflows.credit_default_sgd_job, workflows.credit_default_adam_job]
)
def test_credit_jobs(spark, data_dir, results, job):
    predictions = to_sorted_pandas(job(spark, data_dir, results.folder), "line_id")
    test_pdf, train_pdf = (group for _, group in predictions.groupby("split_name"))
    assert test_pdf.actual.value_counts().equals(predictions.actual.value_counts() // 5)
    loss = brute_force.binary_loss(train_pdf.probability, train_pdf.actual)
    assert loss < 0.9 * brute_force.binary_loss(
        train_pdf.actual.mean(), train_pdf.actual
    )
    last_epoch = (
        results.read("history").where("epoch_no = 50 AND split_name = 'train'").first()
    )
    assert last_epoch.loss == pytest.approx(loss, 1e-5)
    assert (
        results.read("test_metrics").first().tp
        == (test_pdf.actual & test_pdf.prediction).sum()
    )
    distribution = [
        (label, count, count / len(predictions))
        for label, count in predictions.groupby("actual").size().items()
    ]
    assert sorted(results.read("class_distribution").collect()) == distribution
    confusion_matrix = {
        (row[0], row[1]): row[2] for row in results.read("confusion_matrix").collect()
    }
    assert (
        confusion_matrix == test_pdf.groupby(["actual", "prediction"]).size().to_dict()
    )

    with pytest.raises(ValueError, match="one architecture"):
        load_model(
            results.read("net_weights"),
            "credit_mlp",
            Network.dense(15, [32, 16], "tanh", "binary"),
        )
    model = TableModel.load(
        results.read("net_weights"), results.read("model_scalers"), "credit_mlp"
    )
    clean_df = spark.createDataFrame(
        run_sql(load_statement("credit_export_clean"), data_dir)
    ).where(credit.HAS_BINARY_TARGET)
    assert to_sorted_pandas(model.classify(clean_df), "line_id").probability.equals(
        predictions.probability
    )


def test_classifier_supports_feature_selection_on_train_split(spark, tiny_dir, results):
    cli.main(
        [
            "credit-default-sgd",
            "--tables",
            tiny_dir,
            "--results",
            results.folder,
            "--select-on-train",
        ]
    )
    expected_df = features.train_only_feature_selection(spark, tiny_dir)
    assert_same_rows(results.read("rating").toArrow(), expected_df.toArrow())


def test_regressor_supports_feature_selection_on_train_split(
    spark, data_dir, results, wines
):
    preset = replace(
        wine.ADAM_REGRESSOR,
        recipe=replace(wine.ADAM_REGRESSOR.recipe, epochs=2, reset_adam=True),
    )
    predictions_df = fit_regressor(
        read_table(spark, data_dir, "wine_lines"), results, preset, select_on_train=True
    )
    train_pdf = wines[to_sorted_pandas(predictions_df, "line_id").split_name == "train"]
    bins = brute_force.quantile_bins(
        train_pdf.alcohol, list(zip(train_pdf.color, train_pdf.line_id)), 4
    )
    expected = brute_force.gain_ratio(bins, train_pdf.quality_class.tolist())
    assert results.read("rating").where(
        "feature = 'alcohol'"
    ).first().gain_ratio == pytest.approx(expected, 1e-9)


def test_small_cnn_trains_on_sampled_images(spark, data_dir, results):
    files_df = read_table(spark, data_dir, "idx_files")
    sample_sizes = {"train": 1000, "test": 100}
    predictions = digit_jobs.fit_from_files(
        files_df, results, digits.SMALL_CNN, sample_sizes
    ).toPandas()
    assert (
        predictions.drop_duplicates(["shard", "ordinal"])
        .split_name.value_counts()
        .to_dict()
        == sample_sizes
    )
    sampled = predictions.merge(
        brute_force.read_paired_images(data_dir),
        on=["shard", "ordinal", "split_name", "digit"],
    )
    saved_tensors = brute_force.read_stored_tensors(
        results.read("net_weights").toArrow(), "small_cnn"
    )
    expected = brute_force.softmax(
        brute_force.small_cnn_logits(saved_tensors, sampled.pixels)
    )
    np.testing.assert_allclose(np.stack(predictions.probabilities), expected, rtol=1e-9)
    assert to_sorted_pandas(
        results.read("history").where("split_name = 'train'"), "epoch_no"
    ).loss.is_monotonic_decreasing
    assert workflows.digit_small_cnn_job(spark, data_dir).count() == len(
        brute_force.read_paired_images(data_dir)
    )


def test_results_reflect_last_successful_run(spark, tiny_dir, results):
    lines_df = read_table(spark, tiny_dir, "credit_lines")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    train_ratings = set(
        choose_features(lines_df, results, select_on_train=True).collect()
    )
    with pytest.raises(ValueError, match="two bins"):
        choose_features(
            lines_df.where("line_id < 50"),
            results,
            rule=replace(credit.SELECTION_RULE, bins=1),
        )
    assert (
        set(results.read("rating").collect()) == train_ratings
        and results.read("split").count() > 50
    )
    assert (
        set(choose_features(lines_df, results).collect())
        == set(results.read("rating").collect())
        != train_ratings
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        results.read("split")
    assert set(checkpoint_dir.rglob("part-*")) == files_before


def test_cli_options_override_defaults(spark, tiny_dir, results):
    common_args = ["--tables", tiny_dir, "--results", results.folder]
    overrides = "--epochs 3 --replicas 2 --top-features 4 --test-share 0.5 --max-correlation 1".split()
    cli.main(["wine-regression-adam", *common_args, *overrides])
    history = to_sorted_pandas(results.read("history"), "epoch_no", "split_name")
    assert history.epoch_no.max() == 3 and history.row_count[0] - history.row_count[
        1
    ] in (0, 1)
    assert (
        results.read("model_scalers").count(),
        results.read("dropped_features").count(),
    ) == (4, 0)
    cli.main(["wine-tree", *common_args, "--max-depth", "1"])
    assert results.read("tree_nodes").count() == 3
    with pytest.raises(SystemExit):
        cli.main(["wine-tree", *common_args, "--epochs", "3"])


def test_writes_auxiliary_tables(spark, data_dir, results):
    accounts = load(data_dir, "credit_accounts")
    is_highly_correlated = accounts.to_pandas()[credit.FEATURES].corr().abs() > 0.9
    redundant_features = is_highly_correlated.columns[
        np.triu(is_highly_correlated, 1).any(axis=0)
    ].tolist()
    features.correlated_features_prune(spark, data_dir, results.folder)
    assert redundant_features
    assert_same_rows(
        results.read("pruned_accounts").toArrow(),
        accounts.drop_columns(redundant_features),
    )

    splits.scaler_fit(spark, data_dir, results.folder)
    scaler = to_sorted_pandas(results.read("model_scalers"), "input_no")
    samples = load(data_dir, "wine_samples").to_pandas()
    assert scaler.feature.tolist() == wine.FEATURES
    np.testing.assert_allclose(scaler.mean_value, samples[wine.FEATURES].mean())
    np.testing.assert_allclose(scaler.std_value, samples[wine.FEATURES].std(ddof=0))


def test_cli_reads_binary_files(spark, tiny_dir, tmp_path, results):
    for file in load(tiny_dir, "idx_files").to_pylist():
        path = tmp_path / "raw" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    cli.main(
        ["digits-lenet5", "--files", str(tmp_path / "raw"), "--results", results.folder]
    )
    assert results.read("predictions").count() == len(
        brute_force.read_paired_images(tiny_dir)
    )


def test_reads_pixel_rows_from_csv(spark, tmp_path):
    (tmp_path / "digits.csv").write_text(
        '"pixel1","pixel2","class"\n0,255,"5"\n\n1,x,?\n'
    )
    assert sorted(read_pixel_rows(spark, str(tmp_path)).collect()) == [
        (2, [0, 255], "5"),
        (4, [1, None], "?"),
    ]


def test_readme_examples_run(spark, tiny_dir, tmp_path):
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    code = "\n".join(example for example in examples if "modelmill.llm" not in example)
    namespace = {"spark": spark}
    exec(
        code.replace("hdfs:///data/tables", tiny_dir).replace(
            "hdfs:///results", str(tmp_path)
        ),
        namespace,
    )
    assert namespace["scores"].first().row_count > 0
