"""Jobs that clean raw credit exports, select features and train a credit default classifier."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from modelmill.datasets import credit
from modelmill.functions.numeric import all_finite
from modelmill.functions.sql import aggregate, with_columns
from modelmill.models.recipes import TrainingConfig
from modelmill.models.table_model import TableModel
from modelmill.operators import metrics
from modelmill.operators.cleaning import drop_incomplete, deduplicate_rows, repair_codes
from modelmill.operators.profiling import class_shares, missing_counts
from modelmill.operators.sampling import DEFAULT_SEED, stratified_split
from modelmill.operators.selection import (
    SelectionResult,
    SelectionConfig,
    select_features_for_configs,
)
from modelmill.sources.delimited import (
    DelimitedFiles,
    get_accepted_rows,
    get_rejected_rows,
)
from modelmill.sources.results import Results, whole_run
from modelmill.workspace import run_in_parallel, checkpoint_to_parquet

_IS_TRAIN = "split_name = 'train'"


def read_exports(lines: DataFrame, results: Results) -> DataFrame:
    """Parse each valid line into a row of numeric columns. Writes ``rejected_lines`` and ``damaged_headers``."""
    files = DelimitedFiles.scan(lines, credit.LAYOUT)
    parsed_df = results.write("parsed_lines", files.parse())
    results.write_all(
        rejected_lines=get_rejected_rows(parsed_df),
        damaged_headers=files.damaged_headers(),
    )
    return get_accepted_rows(parsed_df).drop("file_name")


def _get_complete_rows(lines: DataFrame, results: Results) -> DataFrame:
    """Return deduplicated rows with no missing values. Writes the rejection tables and missing-value counts."""
    files = DelimitedFiles.scan(lines, credit.LAYOUT)
    files.require(credit.TARGET)
    parsed_df = results.write("parsed_lines", files.parse())
    complete_df = drop_incomplete(get_accepted_rows(parsed_df), credit.COLUMNS)
    return results.write_all(
        unrepaired=deduplicate_rows(complete_df, credit.COLUMNS, "line_id").drop(
            "copies"
        ),
        rejected_lines=get_rejected_rows(parsed_df),
        damaged_headers=files.damaged_headers(),
        files_without_target=files.files_lacking(credit.TARGET),
        missing_counts=missing_counts(get_accepted_rows(parsed_df), credit.COLUMNS),
    )["unrepaired"]


def _apply_repairs(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    return repair_codes(df, credit.REPAIR_RULES, counted).drop("repaired")


def clean_rows(lines: DataFrame, results: Results) -> DataFrame:
    """Drop duplicate and incomplete rows and repair invalid codes. Writes rejections and missing-value counts."""
    return _apply_repairs(_get_complete_rows(lines, results))


def hold_out(df: DataFrame, test_share: float | Fraction, seed: int) -> DataFrame:
    """Keep rows with a target of 0 or 1 and assign a train/test split stratified by target."""
    return stratified_split(
        df.filter(credit.HAS_BINARY_TARGET),
        ["line_id"],
        credit.TARGET,
        test_share,
        seed,
    )


def select_features_by_rules(
    df: DataFrame, configs: Sequence[SelectionConfig]
) -> list[SelectionResult]:
    """Run feature selection on clean rows for each config, with the target truncated to an integer class."""
    return select_features_for_configs(
        with_columns(df, **{credit.TARGET: f"{credit.TARGET} - {credit.TARGET} % 1"}),
        configs,
    )


def _select_features(df: DataFrame, rule: SelectionConfig) -> SelectionResult:
    return select_features_by_rules(df, [rule])[0]


def _build_selection_tables(selection: SelectionResult) -> dict[str, DataFrame]:
    return {
        "rating": selection.rating,
        "dropped_features": selection.pruning.verdicts().filter("dropped"),
        "correlations_after": selection.pruning.after.table(),
    }


@whole_run
def clean_exports(lines: DataFrame, results: Results) -> DataFrame:
    """Write the output of ``clean_rows`` to ``clean`` and return it. Fails if no file has the target column."""
    return results.write("clean", clean_rows(lines, results))


def audit_cleaning(lines: DataFrame) -> DataFrame:
    """Count the rows per file that ``clean_exports`` reads, drops as duplicate or incomplete, keeps and repairs."""
    files = DelimitedFiles.scan(lines, credit.LAYOUT)
    accepted_df = get_accepted_rows(checkpoint_to_parquet(files.parse()))
    deduped_df = deduplicate_rows(
        accepted_df, credit.COLUMNS, "line_id", carry=["file_name"]
    )
    code_columns = [rule.column for rule in credit.REPAIR_RULES]
    deduped_df = checkpoint_to_parquet(
        deduped_df.selectExpr(
            "file_name", *code_columns, f"{all_finite(credit.COLUMNS)} AS complete"
        )
    )
    event_expr = "CASE WHEN NOT complete THEN 'incomplete' WHEN repaired THEN 'repaired' ELSE 'intact' END AS event"
    events_df = (
        repair_codes(
            deduped_df, credit.REPAIR_RULES, counted=deduped_df.filter("complete")
        )
        .selectExpr("file_name", event_expr)
        .unionByName(accepted_df.selectExpr("file_name", "'read' AS event"))
        .unionByName(files.files.table.selectExpr("file_name", "'seen' AS event"))
    )
    return aggregate(
        events_df,
        ["file_name"],
        "count_if(event = 'read') AS rows_read",
        "count_if(event = 'read') - count_if(event IN ('incomplete', 'repaired', 'intact')) AS repeated_rows",
        "count_if(event = 'incomplete') AS incomplete_rows",
        "count_if(event IN ('repaired', 'intact')) AS kept_rows",
        "count_if(event = 'repaired') AS repaired_rows",
    )


@whole_run
def choose_features(
    lines: DataFrame,
    results: Results,
    select_on_train: bool = False,
    rule: SelectionConfig = credit.SELECTION_RULE,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prune, rank and select features from the cleaned rows.

    With ``select_on_train``, the test rows that ``fit_classifier`` holds out are excluded first, so they cannot leak
    into feature selection or the mode used to impute invalid codes.
    """
    df = _get_complete_rows(lines, results)
    if select_on_train:
        df = results.write(
            "split", hold_out(df, test_share, seed), partition_by=["split_name"]
        ).filter(_IS_TRAIN)
    return results.write_all(
        **_build_selection_tables(_select_features(_apply_repairs(df), rule))
    )["rating"]


@whole_run
def fit_classifier(
    lines: DataFrame,
    results: Results,
    recipe: TrainingConfig,
    select_on_train: bool = False,
    rule: SelectionConfig = credit.SELECTION_RULE,
    test_share: float = 0.2,
) -> DataFrame:
    """Train a network on the selected features to predict default, and evaluate it on a stratified test split.

    Feature selection uses all rows unless ``select_on_train`` restricts it to the training split.
    """
    spark = results.spark
    complete_df = _get_complete_rows(lines, results)
    if select_on_train:
        split_df = hold_out(complete_df, test_share, recipe.seed)
        split_df = _apply_repairs(split_df, counted=split_df.filter(_IS_TRAIN))
        selection = _select_features(split_df.filter(_IS_TRAIN), rule)
    else:
        clean_df = _apply_repairs(complete_df)
        split_df, selection = run_in_parallel(
            spark,
            lambda: hold_out(clean_df, test_share, recipe.seed),
            lambda: _select_features(clean_df, rule),
        )
    model, state = TableModel.fit(
        split_df,
        ["line_id"],
        selection.selected,
        credit.TARGET,
        credit.CLASSIFIER,
        recipe,
    )

    scored_df = model.classify(split_df)
    predictions_df = results.write(
        "predictions",
        scored_df.selectExpr(
            "line_id",
            f"int({credit.TARGET}) AS actual",
            "split_name",
            "probability",
            "prediction",
        ),
    )
    test_df = predictions_df.filter("split_name = 'test'")
    results.write_all(
        **_build_selection_tables(selection),
        class_distribution=class_shares(predictions_df, "actual"),
        history=state.history_table(spark),
        test_metrics=metrics.binary_metrics(test_df),
        confusion_matrix=metrics.confusion_matrix(
            metrics.confusion_counts(test_df), [0, 1]
        ),
        **model.tables(spark, "credit_mlp"),
    )
    return predictions_df
