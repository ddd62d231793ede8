"""Streaming deduplication, column statistics and model metrics.

No watermark is set, so duplicates are detected and rows are counted however late they arrive. The trade-off is state
that grows with the distinct row count. It is hash-partitioned evenly; ``session.build_session`` keeps it on disk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelmill.functions.numeric import utc_date
from modelmill.functions.sql import quoted, with_columns
from modelmill.operators.cleaning import normalize_missing_values
from modelmill.operators.features import fill_absent_features
from modelmill.operators.metrics import confusion_counts, regression_metrics
from modelmill.operators.scaling import running_moments
from modelmill.sources.results import Results
from modelmill.streaming.sinks import append_to_table, upsert_into_table


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str], results: Results
) -> DataFrame:
    """Append the first occurrence of each combination of column values to ``distinct_rows``."""
    normalized = normalize_missing_values(
        stream.selectExpr(*map(quoted, columns)), columns
    )
    return append_to_table(normalized.dropDuplicates(), results, "distinct_rows")


def track_moments(
    stream: DataFrame, columns: Sequence[str], results: Results
) -> DataFrame:
    """Upsert each column's counts, mean and standard deviation into ``moments``. The state is one row per column."""
    moments = upsert_into_table(
        running_moments(stream, columns), ["feature_no"], results, "moments"
    )
    return fill_absent_features(moments, columns, missing_count=0, value_count=0)


def track_confusion(
    entries: DataFrame, by: Sequence[str], results: Results
) -> DataFrame:
    """Deduplicate on ``entry_id`` and upsert counts by ``actual`` and ``prediction`` into ``confusion``."""
    deduplicated = entries.select(
        "entry_id", *by, "actual", "prediction"
    ).dropDuplicates(["entry_id"])
    return upsert_into_table(
        confusion_counts(deduplicated, by),
        [*by, "actual", "prediction"],
        results,
        "confusion",
    )


def track_daily_errors(
    entries: DataFrame, by: Sequence[str], results: Results
) -> DataFrame:
    """Deduplicate on ``entry_id`` and upsert regression metrics per UTC ``log_day`` into ``daily_errors``."""
    dated_entries = with_columns(entries, log_day=utc_date("logged_at"))
    group_keys = [*by, "log_day"]
    deduplicated = dated_entries.select(
        "entry_id", *group_keys, "actual", "estimate"
    ).dropDuplicates(["entry_id"])
    return upsert_into_table(
        regression_metrics(deduplicated, group_keys),
        group_keys,
        results,
        "daily_errors",
    )
