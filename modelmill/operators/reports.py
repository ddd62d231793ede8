"""Classifier training run reports in long format: one row per section, entry and numeric value."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from modelmill.functions.sql import literal, quoted
from modelmill.operators.metrics import classification_report, confusion_matrix

_CLASS_METRIC_COLUMNS = {
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1_score",
    "support": "support",
}


def _build_section(
    df: DataFrame,
    by: Sequence[str],
    section_name: str,
    entries: Sequence[tuple[str, str]],
) -> DataFrame:
    """Unpivot each input row into one report row per (name, value) expression pair in ``entries``."""
    stack_args = ", ".join(
        f"{name_expr}, double({value_expr})" for name_expr, value_expr in entries
    )
    return df.selectExpr(
        *map(quoted, by),
        f"{literal(section_name)} AS section_name",
        f"stack({len(entries)}, {stack_args}) AS (entry_name, entry_value)",
    )


def build_run_report(
    settings: DataFrame,
    final_metrics: DataFrame,
    test_counts: DataFrame,
    labels: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the 'settings', 'final', 'classes' and 'confusion' sections for each run identified by ``by``.

    ``settings`` has one numeric column per setting, ``final_metrics`` has the final ``loss`` and ``accuracy`` per
    ``split_name``, and ``test_counts`` has the confusion counts for the test set.
    """
    setting_entries = [
        (literal(name), quoted(name)) for name in settings.columns if name not in by
    ]
    final_entries = [
        (f"split_name || '_{metric}'", metric) for metric in ("loss", "accuracy")
    ]
    class_report = classification_report(test_counts, by).filter(
        "line_name <> 'accuracy'"
    )
    class_entries = [
        (f"'{name}_' || replace(line_name, ' avg')", column)
        for name, column in _CLASS_METRIC_COLUMNS.items()
    ]
    confusion_entries = [
        ("concat_ws('_', string(actual), string(prediction))", "row_count")
    ]
    sections = [
        _build_section(settings, by, "settings", setting_entries),
        _build_section(final_metrics, by, "final", final_entries),
        _build_section(class_report, by, "classes", class_entries),
        _build_section(
            confusion_matrix(test_counts, labels, by),
            by,
            "confusion",
            confusion_entries,
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
