"""Model evaluation metrics, computed from labels and model outputs for any number of groups at once.

Every metric uses partial aggregation within each task, so one huge group costs no more than many small
ones. ``actual``, ``prediction``, ``probability`` and similar arguments are non-null columns or SQL expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.numeric import ratio_or_zero
from modelmill.functions.scores import (
    argmax,
    binary_cross_entropy,
    categorical_cross_entropy,
    predict_binary_class,
    softmax_cross_entropy,
)
from modelmill.functions.sql import aggregate, literal, quoted, with_columns
from modelmill.operators.joins import with_group_totals

_SCORE_COLUMNS = ["precision_score", "recall_score", "f1_score"]


def _class_score_exprs(
    true_positives: str, predicted_count: str, support: str
) -> list[str]:
    """Build SQL expressions for one class's precision, recall and F1. Each is 0 if its denominator is 0."""
    return [
        f"{ratio_or_zero(true_positives, predicted_count)} AS precision_score",
        f"{ratio_or_zero(true_positives, support)} AS recall_score",
        f"{ratio_or_zero(f'2 * {true_positives}', f'{predicted_count} + {support}')} AS f1_score",
    ]


def accuracy(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``row_count``, ``correct_count`` and ``accuracy``, ignoring rows with a null prediction."""
    flagged_df = df.selectExpr(*map(quoted, by), f"{actual} = {prediction} AS is_right")
    counts = aggregate(
        flagged_df,
        by,
        "count(is_right) AS row_count",
        "count_if(is_right) AS correct_count",
    )
    return with_columns(counts, accuracy="try_divide(correct_count, row_count)")


def confusion_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Return the ``row_count`` of each observed (``actual``, ``prediction``) pair. Supports streaming DataFrames."""
    pairs = df.selectExpr(
        *map(quoted, by), f"{actual} AS actual", f"{prediction} AS prediction"
    )
    return aggregate(pairs, [*by, "actual", "prediction"], "count(*) AS row_count")


def confusion_matrix(
    counts: DataFrame, labels: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Expand ``confusion_counts`` to a dense matrix over ``labels``, filling missing cells with 0."""
    num_labels = len(labels)
    labels_expr = literal(list(labels))
    indexed_df = with_columns(
        counts,
        line=f"array_position({labels_expr}, actual) - 1",
        place=f"array_position({labels_expr}, prediction) - 1",
    )
    entry_expr = f"IF(least(line, place) >= 0, struct(int(line * {num_labels} + place), row_count), NULL)"
    cell_maps = aggregate(
        indexed_df, by, f"map_from_entries(collect_list({entry_expr})) AS cells"
    )
    return with_columns(
        cell_maps, cell=f"explode(sequence(0, {num_labels * num_labels - 1}))"
    ).selectExpr(
        *map(quoted, by),
        f"{labels_expr}[int(cell DIV {num_labels})] AS actual",
        f"{labels_expr}[cell % {num_labels}] AS prediction",
        "coalesce(try_element_at(cells, cell), 0) AS row_count",
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and ``support`` per ``line_name`` from ``confusion_counts``.

    Returns one row for each class that occurs as a label or prediction, plus 'macro avg', 'weighted avg'
    and 'accuracy' rows. The 'accuracy' row stores its value in ``f1_score``.
    """
    group_keys = [quoted(name) for name in by]
    actual_fields = "actual, row_count, 0L, IF(actual = prediction, row_count, 0L)"
    prediction_fields = "prediction, 0L, row_count, 0L"
    stacked_df = counts.selectExpr(
        *group_keys,
        f"stack(2, {actual_fields}, {prediction_fields}) AS (class, support, predicted, hits)",
    )
    class_totals = aggregate(
        stacked_df,
        [*by, "class"],
        *(f"sum({name}) AS {name}" for name in ("support", "predicted", "hits")),
    )
    class_scores = class_totals.selectExpr(
        "*", *_class_score_exprs("hits", "predicted", "support")
    )

    def build_row_expr(name: str, scores: Sequence[str], support: str) -> str:
        fields = ", ".join(
            f"double({score}) AS {column}"
            for score, column in zip(scores, _SCORE_COLUMNS)
        )
        return f"struct({name} AS line_name, {fields}, {support} AS support)"

    total_support = "sum(support)"
    summary_exprs = [
        build_row_expr(
            "'accuracy'",
            ["NULL", "NULL", f"sum(hits) / {total_support}"],
            total_support,
        ),
        build_row_expr(
            "'macro avg'", [f"avg({score})" for score in _SCORE_COLUMNS], total_support
        ),
        build_row_expr(
            "'weighted avg'",
            [f"sum({score} * support) / {total_support}" for score in _SCORE_COLUMNS],
            total_support,
        ),
    ]
    class_row_expr = build_row_expr(
        "string(class)", [f"max({score})" for score in _SCORE_COLUMNS], total_support
    )
    rows_expr = f"IF(grouping(class) = 0, array({class_row_expr}), array({', '.join(summary_exprs)})) AS lines"
    reports = class_scores.groupingSets(
        [[*group_keys, "class"], group_keys], *group_keys, "class"
    ).agg(F.expr(rows_expr))
    return reports.selectExpr(*group_keys, "inline(lines)").filter(
        "support IS NOT NULL"
    )


def binary_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    probability: str = "probability",
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ``row_count``, ``log_loss``, confusion counts, ``accuracy`` and class 1 precision, recall and F1."""
    prediction_expr = predict_binary_class(probability, threshold)
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = aggregate(
        df,
        by,
        "count(*) AS row_count",
        f"avg({binary_cross_entropy(probability, actual)}) AS log_loss",
        *(
            f"count_if({actual} = {y_true} AND {prediction_expr} = {y_pred}) AS {name}"
            for name, (y_true, y_pred) in cells.items()
        ),
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, row_count) AS accuracy",
        *_class_score_exprs("tp", "(tp + fp)", "(tp + fn)"),
    )


def threshold_sweep(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    probability: str = "probability",
    step_pct: int = 5,
) -> DataFrame:
    """Compute ``positives``, ``tp`` and class 1 precision, recall and F1 at each ``threshold_pct`` from 0 to 100.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded across thresholds.
    """
    nearest_threshold = f"int(rint({probability} * 100 / {step_pct})) * {step_pct}"
    binned_df = with_columns(
        df,
        _reached=f"{nearest_threshold} - IF({probability} < {nearest_threshold} / 100D, {step_pct}, 0)",
    )
    bin_counts = aggregate(
        binned_df,
        [*by, "_reached"],
        "count(*) AS level_rows",
        f"count_if({actual} = 1) AS level_ones",
    )
    counts = aggregate(
        with_columns(
            bin_counts, threshold_pct=f"explode(sequence(0, 100, {step_pct}))"
        ),
        [*by, "threshold_pct"],
        "sum(IF(_reached >= threshold_pct, level_rows, 0)) AS positives",
        "sum(IF(_reached >= threshold_pct, level_ones, 0)) AS tp",
        "sum(level_ones) AS ones",
    )
    return counts.selectExpr("*", *_class_score_exprs("tp", "positives", "ones")).drop(
        "ones"
    )


def class_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    logits: str | None = None,
) -> DataFrame:
    """Compute multiclass ``row_count``, ``correct_count``, ``accuracy`` and mean cross-entropy ``loss``.

    Uses ``logits`` if given, otherwise the ``probabilities`` and ``prediction`` columns.
    """
    loss_expr = (
        softmax_cross_entropy(logits, actual)
        if logits
        else categorical_cross_entropy(f"get(probabilities, {actual})")
    )
    correct_count_expr = f"count_if({argmax(logits) if logits else 'prediction'} = {actual}) AS correct_count"
    stats = aggregate(
        df, by, "count(*) AS row_count", correct_count_expr, f"avg({loss_expr}) AS loss"
    )
    return with_columns(stats, accuracy="try_divide(correct_count, row_count)")


def compare_classifiers(
    df: DataFrame, by: Sequence[str], actual: str, first_col: str, second_col: str
) -> DataFrame:
    """Count the rows where both, only one or neither of two prediction columns is correct, and where they agree."""
    first_correct = f"{quoted(first_col)} = {actual}"
    second_correct = f"{quoted(second_col)} = {actual}"
    return aggregate(
        df,
        by,
        f"count_if({first_correct} AND {second_correct}) AS both_right",
        f"count_if({first_correct} AND NOT {second_correct}) AS {quoted(f'only_{first_col}')}",
        f"count_if(NOT {first_correct} AND {second_correct}) AS {quoted(f'only_{second_col}')}",
        f"count_if(NOT {first_correct} AND NOT {second_correct}) AS both_wrong",
        f"count_if({quoted(first_col)} = {quoted(second_col)}) AS same_prediction",
    )


def regression_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    estimate: str = "estimate",
) -> DataFrame:
    """Compute ``row_count``, ``mse``, ``rmse``, ``mae`` and ``r2``. ``r2`` is null for a constant target.

    Supports streaming DataFrames.
    """
    error_expr = f"(double({estimate}) - {actual})"
    stats = aggregate(
        df,
        by,
        "count(*) AS row_count",
        f"avg({error_expr} * {error_expr}) AS mse",
        f"avg(abs{error_expr}) AS mae",
        f"var_pop({actual}) AS variance",
    )
    return stats.selectExpr(
        *map(quoted, by),
        "row_count",
        "mse",
        "sqrt(mse) AS rmse",
        "mae",
        "1 - try_divide(mse, variance) AS r2",
    )


def predicted_vs_actual(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    estimate: str = "estimate",
    bins_per_unit: int = 4,
) -> DataFrame:
    """Build scatter plot data for a discrete target: ``row_count`` per ``actual`` and estimate bin ``bin_start``.

    ``axis_min`` and ``axis_max`` cover both the actual and the estimated values of each group.
    """
    pairs = df.selectExpr(
        *map(quoted, by), f"{actual} AS actual", f"double({estimate}) AS estimate"
    )
    # Skip floor for very large doubles: they are already integral, and it would overflow.
    bin_start_expr = f"IF(abs(estimate * {bins_per_unit}) < 1e18, floor(estimate * {bins_per_unit}) / {bins_per_unit}, estimate)"
    bin_counts = aggregate(
        with_columns(pairs, bin_start=bin_start_expr),
        [*by, "actual", "bin_start"],
        "count(*) AS row_count",
        "least(min(estimate), actual) AS low",
        "greatest(max(estimate), actual) AS high",
    )
    return with_group_totals(
        bin_counts, by, axis_min="min(low)", axis_max="max(high)"
    ).drop("low", "high")
