"""Schema inference for delimited files where only the separator is known.

Types are inferred from all cells rather than a sample. Each task computes partial aggregates per column, which are
merged by sum, min and max, so only one row per task and column is shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from modelmill.functions.sql import aggregate
from modelmill.functions.text import NULL_MARKERS
from modelmill.sources.delimited import DelimitedFiles, FileLayout, get_accepted_rows
from modelmill.workspace import run_in_parallel, create_local_df

PROFILE_SCHEMA = """column_name string, column_no int, column_type string, file_count bigint, missing_count bigint,
    number_count bigint, text_count bigint, min_value double, max_value double, stored_as string"""


class ColumnStats(NamedTuple):
    """Summary statistics for one column."""

    missing_count: int = 0
    number_count: int = 0
    text_count: int = 0
    min_value: float | None = None
    max_value: float | None = None

    @property
    def column_type(self) -> str:
        """The narrowest type that can represent every value."""
        return "string" if self.text_count else "double"


@dataclass(frozen=True)
class InferredTable:
    """Schema inference result: ``files`` that parse all columns with the inferred types, and a column ``profile``."""

    files: DelimitedFiles
    profile: DataFrame


def infer_table(
    lines: DataFrame, separator: str, null_markers: Sequence[str] = NULL_MARKERS
) -> InferredTable:
    """Infer a schema over the union of all header columns, typing each as double unless it has non-numeric values.

    A cell is missing if it is absent or matches ``null_markers`` after trimming spaces. No other cell becomes null:
    string columns keep numbers in their original format. The profile has one row per column, with the output column
    name in ``stored_as``.
    """
    layout = replace(
        FileLayout.discover(lines, separator, ignore=()), missing_marks=null_markers
    )
    files = DelimitedFiles.scan(lines, layout)
    stats_by_column, file_counts = run_in_parallel(
        lines.sparkSession,
        lambda: {
            column_no: stats for column_no, *stats in profile_cells(files).collect()
        },
        lambda: dict(
            aggregate(files.header_cells(), ["column_name"], "count(*)").collect()
        ),
    )
    profile_rows, text_columns = [], []
    for column_no, (output_name, (header_name,)) in enumerate(layout.columns.items()):
        stats = ColumnStats(*stats_by_column.get(column_no, ()))
        text_columns += [output_name] if stats.text_count else []
        profile_rows.append(
            (
                header_name,
                column_no,
                stats.column_type,
                file_counts[output_name],
                *stats,
                output_name,
            )
        )
    typed_files = replace(files, layout=replace(layout, text_columns=text_columns))
    return InferredTable(
        typed_files, create_local_df(lines.sparkSession, profile_rows, PROFILE_SCHEMA)
    )


def parse_with_common_types(
    sources: Mapping[str, DelimitedFiles],
) -> dict[str, DataFrame]:
    """Parse sources with union-compatible types: a column that is a string in any source is a string in all."""
    all_text_columns = {
        name.lower() for files in sources.values() for name in files.layout.text_columns
    }

    def parse_source(files: DelimitedFiles) -> DataFrame:
        text_columns = [
            name for name in files.layout.columns if name.lower() in all_text_columns
        ]
        return replace(
            files, layout=replace(files.layout, text_columns=text_columns)
        ).parse()

    return {name: parse_source(files) for name, files in sources.items()}


def profile_cells(files: DelimitedFiles) -> DataFrame:
    """Compute missing, numeric and text counts and the numeric min and max per ``column_no`` over accepted lines."""
    cells = get_accepted_rows(files.split()).selectExpr(
        "posexplode(arrays_zip(texts, numbers)) AS (column_no, cell)"
    )
    return aggregate(
        cells.selectExpr(
            "column_no", "cell.texts AS text", "cell.numbers + 0D AS number"
        ),
        ["column_no"],
        "count(*) - count(text) AS missing_count",
        "count(number) AS number_count",
        "count(text) - count(number) AS text_count",
        "min(number) AS min_value",
        "max(number) AS max_value",
    )
