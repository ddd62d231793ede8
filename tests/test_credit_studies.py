"""Test settings comparison, decision tree tuning and monthly backtesting against case-by-case reference results."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from modelmill import cli
from modelmill.datasets import credit
from modelmill.operators.cleaning import deduplicate_by_period
from modelmill.plans import workflows
from modelmill.plans.sql import load_statement
from modelmill.sources.tables import read_table
from modelmill.workspace import create_local_df
from tests import brute_force
from tests.support import to_sorted_pandas, load, run_sql


def select_features_reference(
    pdf: pd.DataFrame, key: str, threshold: float, top_k: int
) -> tuple[list, list]:
    """Given cleaned data, return the features dropped as correlated and the `top_k` remaining ones by gain ratio."""
    correlated_mask = np.triu(pdf[credit.FEATURES].corr().abs() > threshold, 1).any(
        axis=0
    )
    dropped = [
        name for name, redundant in zip(credit.FEATURES, correlated_mask) if redundant
    ]

    def score_feature(name: str) -> float:
        values = pdf[name]
        bins = (
            values.astype(int)
            if values.nunique() <= 5
            else brute_force.quantile_bins(values, pdf[key], 5)
        )
        return round(
            brute_force.gain_ratio(list(bins), pdf[credit.TARGET].astype(int).tolist()),
            12,
        )

    return (
        dropped,
        sorted(
            (name for name in credit.FEATURES if name not in dropped),
            key=score_feature,
            reverse=True,
        )[:top_k],
    )


def test_compares_settings_and_overwrites_results_on_rerun(
    spark, data_dir, tiny_dir, results
):
    curves = to_sorted_pandas(
        workflows.credit_settings_job(spark, data_dir, results.folder),
        "setting_no",
        "epoch_no",
    )
    clean_pdf = run_sql(load_statement("credit_export_clean"), data_dir).to_pandas()
    class_counts = clean_pdf[credit.TARGET].value_counts()[[0, 1]]
    test_metrics = to_sorted_pandas(results.read("test_metrics"), "setting_no")
    for setting_no, settings in enumerate(
        [credit.Settings(), *credit.TRIAL_SETTINGS], start=1
    ):
        curve = curves[curves.setting_no == setting_no]
        last_epoch = curve.iloc[-1]
        test_counts = class_counts.map(lambda count: int(count * settings.test_share))
        expected_features = select_features_reference(
            clean_pdf, "line_id", settings.max_correlation, settings.top
        )
        assert curve.epoch_no.tolist() == list(range(1, settings.epochs + 1))
        assert (
            list(last_epoch.dropped_features),
            list(last_epoch.selected_features),
        ) == expected_features
        assert (last_epoch.train_count, last_epoch.test_count) == (
            (class_counts - test_counts).sum(),
            test_counts.sum(),
        )
        targets = np.repeat([0, 1], class_counts - test_counts)
        assert last_epoch.train_loss <= 0.9 * brute_force.binary_loss(
            targets.mean(), targets
        )
        saved_metrics = test_metrics.loc[
            setting_no - 1, ["log_loss", "accuracy"]
        ].tolist()
        assert [last_epoch.test_loss, last_epoch.test_accuracy] == pytest.approx(
            saved_metrics, rel=1e-6
        )
    assert results.read("confusion_matrix").count() == 12

    standalone_df = workflows.credit_default_sgd_job(spark, data_dir).where(
        "split_name = 'test'"
    )
    first_setting_df = results.read("test_predictions").where("setting_no = 1")
    np.testing.assert_allclose(
        *(
            to_sorted_pandas(df, "line_id").probability
            for df in (first_setting_df, standalone_df)
        ),
        rtol=1e-9
    )

    cli_args = [
        "--tables",
        tiny_dir,
        "--results",
        results.folder,
        "--epochs",
        "2",
        "--against",
        "1,3,0,1,8,0.1",
    ]
    cli.main(["credit-settings", *cli_args])
    rerun_df = results.read("comparison").selectExpr(
        "setting_no", "epoch_no", "test_count > 0", "test_loss IS NULL"
    )
    assert sorted(rerun_df.collect()) == [
        (1, 1, True, False),
        (1, 2, True, False),
        (2, 1, False, True),
    ]
    for name in ("settings", "rating", "history"):
        assert {row.setting_no for row in results.read(name).collect()} == {1, 2}


def test_parses_and_validates_settings():
    assert credit.Settings.parse("0.7,7,1/7,20,64,0.05").test_share == Fraction(1, 7)
    for text in ("0.7,0,1/7,20,64,0.05", "0.7,7,2,20,64,0.05", "0.7,7"):
        with pytest.raises(ValueError):
            credit.Settings.parse(text)


def cross_validate_reference(
    pdf: pd.DataFrame, features: list, param_grid: list, num_folds: int
) -> tuple[list, dict]:
    """Fit a new tree per fold and parameter pair; return the metrics and the refitted best tree. `pdf` must be sorted by key."""
    fold_ids = pdf.groupby("label").cumcount() % num_folds
    metrics = []
    for (max_depth, min_rows), fold_id in (
        (params, fold_id) for params in param_grid for fold_id in range(num_folds)
    ):
        nodes = brute_force.grow_tree(
            pdf[fold_ids != fold_id], features, 2, max_depth, min_rows
        )
        num_correct = 0
        for _, row in pdf[fold_ids == fold_id].iterrows():
            path = "T"
            while nodes[path][0]:
                path += "L" if row[nodes[path][0]] <= nodes[path][1] else "R"
            num_correct += np.argmax(nodes[path][2]) == row.label
        metrics.append(
            (
                max_depth,
                min_rows,
                fold_id,
                (len(nodes) + 1) // 2,
                (fold_ids == fold_id).sum(),
                num_correct,
            )
        )
    best_params = max(
        param_grid,
        key=lambda params: (
            sum(row[5] for row in metrics if row[:2] == params),
            -params[0],
            params[1],
        ),
    )
    return sorted(
        (*row, row[:2] == best_params) for row in metrics
    ), brute_force.grow_tree(pdf, features, 2, *best_params)


def collect_nodes_by_path(nodes_df) -> dict:
    return {
        node.node_path: (node.feature, node.threshold, node.class_counts)
        for node in nodes_df.collect()
    }


def test_deduplicate_by_period_matches_deduplication_as_of_each_period(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.integers([25, 6], size=(200, 2)), columns=["value", "period"]
    ).reset_index(names="key")
    df = create_local_df(
        spark, pdf.values.tolist(), "key long, value long, period long"
    )
    deduplicated_pdf = deduplicate_by_period(df, ["value"], "key", "period").toPandas()
    for period in range(6):
        snapshot_pdf = deduplicated_pdf[
            (deduplicated_pdf.period <= period)
            & ~(deduplicated_pdf.replaced_in <= period)
        ]
        assert sorted(snapshot_pdf.key) == sorted(
            pdf[pdf.period <= period].groupby("value").key.min()
        )
