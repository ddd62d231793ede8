"""Command-line interface: run a workflow end to end and write its results to a directory."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial
from inspect import signature
from typing import NamedTuple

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
from modelmill.session import build_session
from modelmill.sources.delimited import read_lines
from modelmill.sources.large_files import read_files
from modelmill.sources.pixel_rows import read_pixel_rows
from modelmill.sources.results import Results
from modelmill.sources.tables import SCHEMAS, read_table
from modelmill.workspace import Scratch, create_local_df


class Workflow(NamedTuple):
    """A job and its input tables. The job is called with ``table``, a ``Results``, then any ``further_tables``."""

    table: str
    run: Callable[..., DataFrame]
    further_tables: Sequence[str] = ()


WORKFLOWS = {
    "unknown-layout": Workflow("lines", unknown_layouts.unite_files),
    "wine-rating": Workflow("wine_lines", wine_jobs.rate_features),
    "wine-tree": Workflow("wine_lines", wine_jobs.fit_quality_tree),
    "wine-regression-sgd": Workflow(
        "wine_lines", partial(wine_jobs.fit_regressor, regressor=wine.SGD_REGRESSOR)
    ),
    "wine-regression-adam": Workflow(
        "wine_lines", partial(wine_jobs.fit_regressor, regressor=wine.ADAM_REGRESSOR)
    ),
    "wine-models": Workflow("wine_lines", wine_models.fit_and_score),
    "wine-score": Workflow("wine_lines", wine_models.score_files),
    "credit-clean": Workflow("credit_lines", credit_jobs.clean_exports),
    "credit-selection": Workflow("credit_lines", credit_jobs.choose_features),
    "credit-default-sgd": Workflow(
        "credit_lines",
        partial(credit_jobs.fit_classifier, recipe=credit.SGD_TRAINING_CONFIG),
    ),
    "credit-default-adam": Workflow(
        "credit_lines",
        partial(credit_jobs.fit_classifier, recipe=credit.ADAM_TRAINING_CONFIG),
    ),
    "credit-settings": Workflow("credit_lines", credit_studies.compare_settings),
    "credit-tree-tuning": Workflow("credit_accounts", credit_studies.tune_default_tree),
    "credit-backtest": Workflow("credit_accounts", credit_studies.backtest_by_month),
    "digits-small-cnn": Workflow(
        "idx_files",
        partial(
            digit_jobs.fit_from_files,
            classifier=digits.SMALL_CNN,
            sample=digits.SMALL_CNN_SAMPLE_SIZES,
        ),
    ),
    "digits-lenet5": Workflow(
        "idx_files", partial(digit_jobs.fit_from_files, classifier=digits.LENET5)
    ),
    "digits-lenet5-flat": Workflow(
        "digit_rows", partial(digit_jobs.fit_from_rows, classifier=digits.LENET5)
    ),
    "digits-any-size": Workflow("idx_files", digit_sizes.fit_every_size),
    "digits-pack": Workflow("idx_files", digit_volumes.pack_volumes, ["digit_rows"]),
}

_FILE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "lines": read_lines,
    "wine_lines": read_lines,
    "credit_lines": read_lines,
    "credit_accounts": lambda spark, path: spark.read.schema(
        SCHEMAS["credit_accounts"]
    ).parquet(path),
    "idx_files": read_files,
    "digit_rows": read_pixel_rows,
}

# Maps each overridable job parameter or nested dataclass field to its (flag, type, help text).
_SETTING_OPTIONS = {
    "max_correlation": (
        "--max-correlation",
        float,
        "drop a feature that correlates more with an earlier one",
    ),
    "top": ("--top-features", int, "how many features to select"),
    "test_share": ("--test-share", float, "the share of rows to hold out"),
    "max_depth": ("--max-depth", int, "the depth of a tree"),
    "min_rows": ("--min-rows", int, "the fewest rows with which a tree node is split"),
    "epochs": ("--epochs", int, "passes over the train rows"),
    "batch_size": ("--batch-size", int, "rows per training step"),
    "learning_rate": ("--learning-rate", float, "the size of a training step"),
    "replicas": (
        "--replicas",
        int,
        "copies of a network that train side by side, one task each",
    ),
    "local_epochs": (
        "--local-epochs",
        int,
        "epochs between two averagings of the replicas",
    ),
    "averagings_per_epoch": (
        "--averagings-per-epoch",
        int,
        "how often in an epoch the replicas are averaged",
    ),
    "seed": ("--seed", int, "decides splits, samples, batches and starting weights"),
    "separator": (
        "--separator",
        str,
        "the character between the cells of files of unknown layout",
    ),
    "trained": (
        "--trained",
        str,
        "the results folder in which wine-models has saved its models",
    ),
    "others": (
        "--against",
        credit.Settings.parse,
        "further settings to compare, each like 0.7,7,1/7,20,64,0.05",
    ),
    "depths": ("--depths", int, "the tree depths to try"),
    "node_sizes": ("--node-sizes", int, "the values of --min-rows to try"),
    "folds": ("--folds", int, "the folds of a cross-validation"),
    "filters": ("--filters", int, "the filters of the network for any image size"),
    "hidden_units": ("--hidden-units", int, "the hidden units of that network"),
    "volume_size": ("--volume-size", int, "the images in one packed file"),
}
_LIST_SETTINGS = ("others", "depths", "node_sizes")


def bind_settings(job: Callable, settings: Mapping[str, object]) -> Callable:
    """Return the job with its defaults overridden by ``settings``. Raise ``ValueError`` for unsupported settings."""
    unused_settings = set(settings)

    def apply_overrides(name: str, value: object) -> object:
        if name in settings:
            unused_settings.discard(name)
            return settings[name]
        if not is_dataclass(value):
            return value
        return replace(
            value,
            **{
                field.name: apply_overrides(field.name, getattr(value, field.name))
                for field in fields(value)
            },
        )

    optional_params = (
        param
        for param in signature(job).parameters.values()
        if param.default is not param.empty
    )
    kwargs = {
        param.name: apply_overrides(param.name, param.default)
        for param in optional_params
    }
    if unused_settings:
        raise ValueError(
            f"this workflow has no setting {', '.join(sorted(unused_settings))}"
        )
    return partial(job, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected workflow."""
    parser = argparse.ArgumentParser(prog="modelmill", description=__doc__)
    parser.add_argument("workflow", choices=WORKFLOWS)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files",
        help="a folder or pattern of raw CSV or IDX files, or of accounts in Parquet",
    )
    source_group.add_argument("--tables", help="a folder of Parquet input tables")
    parser.add_argument(
        "--results",
        required=True,
        help="the folder for the result tables; a rerun replaces them",
    )
    parser.add_argument(
        "--select-on-train",
        action="store_true",
        default=None,
        help="keep held-out rows out of feature selection (workflows that select features)",
    )
    for name, (flag, arg_type, help_text) in _SETTING_OPTIONS.items():
        parser.add_argument(
            flag,
            dest=name,
            type=arg_type,
            nargs="+" if name in _LIST_SETTINGS else None,
            help=help_text,
        )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    table_name, job, extra_tables = WORKFLOWS[args.workflow]
    if args.tables and table_name not in SCHEMAS:
        parser.error(f"{args.workflow} reads --files")
    overrides = {
        name: value
        for name in [*_SETTING_OPTIONS, "select_on_train"]
        if (value := getattr(args, name)) is not None
    }
    try:
        job = bind_settings(job, overrides)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("modelmill").setLevel(logging.INFO)
    spark = build_session(args.master)
    with Scratch(spark):
        if args.files:
            input_df = _FILE_READERS[table_name](spark, args.files)
            extra_dfs = [
                create_local_df(spark, [], SCHEMAS[name]) for name in extra_tables
            ]
        else:
            input_df, *extra_dfs = (
                read_table(spark, args.tables, name)
                for name in (table_name, *extra_tables)
            )
        job(input_df, Results(spark, args.results), *extra_dfs).show()
    print(f"The results are in the last run of {args.results}")
