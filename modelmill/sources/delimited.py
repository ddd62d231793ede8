"""Read multiple delimited text files into one DataFrame, resolving columns from each file's header.

The input is a DataFrame of lines: ``line_id``, ``file_name``, ``received_at`` and ``line_text``. The line with the
lowest ``line_id`` in a file is its header. Headers are parsed once per file and joined to the lines, so a single file
can be parsed in parallel across partitions.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import aggregate, literal, quoted, with_columns
from modelmill.functions.text import (
    has_unbalanced_quotes,
    parse_numbers,
    split_fields,
    null_if_missing,
)
from modelmill.operators.joins import Lookup
from modelmill.operators.ranking import rank_rows
from modelmill.workspace import spread

# Maximum number of columns that can be discovered from headers.
MAX_COLUMNS = 10_000

_RESERVED_COLUMNS = ("line_id", "file_name", "rejection")


@dataclass(frozen=True)
class FileLayout:
    """Column mapping and parsing options for one type of delimited file.

    ``columns`` maps each output column to its header aliases; the first match in a file is used.
    A line is skipped as a repeated header if it equals the header (``skip_header_copies``) or if any of its cells
    matches ``header_cells``, ignoring case. If ``tags`` is set, the file name suffix determines the value of
    ``tag_column``, and files with other suffixes are rejected. Columns are numeric unless listed in ``text_columns``.
    In both numeric and text columns, cells that match ``missing_marks`` after trimming spaces become null.
    """

    separator: str
    columns: Mapping[str, Sequence[str]]
    skip_header_copies: bool = False
    header_cells: Sequence[str] = ()
    tag_column: str = "source"
    tags: Mapping[str, int] = field(default_factory=dict)
    text_columns: Sequence[str] = ()
    missing_marks: Sequence[str] = ()

    @classmethod
    def discover(
        cls,
        lines: DataFrame,
        separator: str,
        renames: Mapping[str, str] | None = None,
        ignore: Sequence[str] = ("ID",),
    ) -> "FileLayout":
        """Infer a layout from the union of all header columns, in order of appearance, applying ``renames``.

        Columns in ``ignore`` and export artifacts (blank or 'Unnamed...' headers) are excluded. Header names are
        matched exactly, but Spark is case-insensitive, so colliding names get a suffix: 'ID', 'id_2', 'line_id_2'.
        """
        cells = _extract_headers(lines, separator).selectExpr(
            "header_id", "posexplode(names) AS (place, name)"
        )
        named_cells = cells.filter(
            "trim(name) <> '' AND NOT startswith(name, 'Unnamed')"
        )
        first_seen = aggregate(
            named_cells, ["name"], "min(struct(header_id, place)) AS first"
        ).take(MAX_COLUMNS + 1)
        if len(first_seen) > MAX_COLUMNS:
            raise ValueError(
                f"the headers name more than {MAX_COLUMNS} columns; do the files have headers?"
            )
        columns = {}
        for name, _ in sorted(first_seen, key=lambda row: row.first):
            if name not in ignore:
                columns.setdefault((renames or {}).get(name, name), []).append(name)
        return cls(
            separator,
            dict(zip(_deduplicate_names(columns), columns.values())),
            skip_header_copies=True,
        )


def _deduplicate_names(names: Iterable[str]) -> Iterator[str]:
    used_names = set(_RESERVED_COLUMNS)
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        yield unique_name


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path or glob into a DataFrame of lines, numbered in file name order."""
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS received_at",
        "value AS line_text",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_no",
    )
    ranked_df = rank_rows(
        lines,
        [],
        ["file_name", "split_start", "read_no"],
        ["file_name", "received_at", "line_text"],
    )
    return ranked_df.selectExpr(
        "rank_no AS line_id", "file_name", "received_at", "line_text"
    )


def _header_names_expr(header_expr: str, separator: str) -> str:
    """Build a SQL expression that splits a header, tolerating stray quotes so that well-formed names still resolve."""
    return split_fields(header_expr, separator, stray_quotes=True)


def _extract_headers(lines: DataFrame, separator: str) -> DataFrame:
    return aggregate(
        lines, ["file_name"], "min(struct(line_id, line_text)) AS header"
    ).selectExpr(
        "file_name",
        "header.line_id AS header_id",
        "header.line_text AS header_text",
        f"{_header_names_expr('header.line_text', separator)} AS names",
    )


def _describe_files(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's header, 1-based output column ``positions`` (0 if absent) and ``file_fault``."""
    aliases_expr = f"CAST({literal(list(map(list, layout.columns.values())))} AS ARRAY<ARRAY<STRING>>)"
    first_match_expr = "array_min(array_remove(transform(wanted, name -> int(array_position(names, name))), 0))"
    tag_exprs = [
        f"IF(endswith(file_name, {literal(suffix)}), {tag}, NULL)"
        for suffix, tag in layout.tags.items()
    ]
    metadata_df = with_columns(
        _extract_headers(lines, layout.separator),
        header_width="size(names)",
        positions=f"transform({aliases_expr}, wanted -> coalesce({first_match_expr}, 0))",
        file_tag=f"coalesce({', '.join(tag_exprs or ['0'])})",
    )
    return with_columns(
        metadata_df, file_fault="IF(file_tag IS NULL, 'bad_file_name', NULL)"
    ).drop("names")


@dataclass(frozen=True)
class DelimitedFiles:
    """A DataFrame of lines with its layout and per-file header metadata."""

    lines: DataFrame
    layout: FileLayout
    files: Lookup

    @classmethod
    def scan(cls, lines: DataFrame, layout: FileLayout) -> "DelimitedFiles":
        """Extract and parse the header of every file."""
        return cls(lines, layout, Lookup.of(_describe_files(lines, layout)))

    def parse(self) -> DataFrame:
        """Parse all lines except blank lines and headers.

        Materialise the result before passing it to ``get_accepted_rows`` and ``get_rejected_rows``.
        A value is null if its cell is missing or, in a numeric column, is not a finite decimal number.
        """
        layout = self.layout
        column_exprs = (
            f"{'texts' if name in layout.text_columns else 'numbers'}[{index}] AS {quoted(name)}"
            for index, name in enumerate(layout.columns)
        )
        tag_exprs = [f"file_tag AS {quoted(layout.tag_column)}"] if layout.tags else []
        return self.split().selectExpr(
            "line_id", "file_name", *column_exprs, *tag_exprs, "rejection"
        )

    def split(self) -> DataFrame:
        """Like ``parse``, but return the layout's columns as two arrays, ``texts`` and ``numbers``."""
        layout = self.layout
        lines = spread(
            self.lines.select("line_id", "file_name", "line_text"), "line_id"
        )
        lines = self.files.attach(lines, ["file_name"]).filter(
            "line_id <> header_id AND trim(line_text) <> ''"
        )
        cells_expr = split_fields("line_text", layout.separator)
        if layout.skip_header_copies:
            lines = lines.filter("line_text <> header_text")
        if layout.header_cells:
            names_regex = "|".join(map(re.escape, layout.header_cells))
            line_regex = literal(f"(?i){names_regex}")
            cell_regex = literal(rf"(?i)\A(?:{names_regex})\z")
            is_header = f"IF(line_text RLIKE {line_regex}, exists({cells_expr}, cell -> cell RLIKE {cell_regex}), false)"
            lines = lines.filter(f"NOT {is_header}")
        reason_expr = f"""CASE WHEN file_fault IS NOT NULL THEN file_fault
                          WHEN {has_unbalanced_quotes("line_text")} THEN 'open_quote'
                          WHEN size(cells) > header_width THEN 'too_many_cells' END"""
        texts_expr = f"transform(positions, position -> {null_if_missing('get(cells, position - 1)', layout.missing_marks)})"
        return with_columns(
            with_columns(lines, cells=cells_expr), reason=reason_expr, texts=texts_expr
        ).selectExpr(
            "line_id",
            "file_name",
            "texts",
            f"{parse_numbers('texts', 'line_text', layout.separator)} AS numbers",
            "file_tag",
            "IF(reason IS NULL, NULL, struct(line_text, reason)) AS rejection",
        )

    def rejected_files(self) -> DataFrame:
        """Return the files that were rejected entirely, with a ``reason``."""
        return self.files.table.filter("file_fault IS NOT NULL").selectExpr(
            "file_name", "file_fault AS reason"
        )

    def damaged_headers(self) -> DataFrame:
        """Return the files that are read despite unbalanced quotes in their ``header_text``."""
        readable_files = self.files.table.filter("file_fault IS NULL")
        return readable_files.filter(has_unbalanced_quotes("header_text")).select(
            "file_name", "header_text"
        )

    def header_cells(self) -> DataFrame:
        """Return each file's ``header_name`` per 0-based ``cell_no``, and the ``column_name`` it maps to, if any."""
        names_expr = f"posexplode({_header_names_expr('header_text', self.layout.separator)}) AS (cell_no, header_name)"
        column_expr = f"string(get({literal(list(self.layout.columns))}, int(array_position(positions, cell_no + 1)) - 1))"
        cells = self.files.table.filter("file_fault IS NULL").selectExpr(
            "file_name", "positions", names_expr
        )
        return with_columns(cells, column_name=column_expr).drop("positions")

    def files_lacking(self, column: str) -> DataFrame:
        """Return the readable files whose header is missing ``column``."""
        return self._readable_files(column).filter("position = 0").select("file_name")

    def require(self, column: str) -> None:
        """Raise ``ValueError`` if no readable file contains ``column``."""
        if self._readable_files(column).filter("position > 0").isEmpty():
            raise ValueError(
                f"no file has the column {column!r}; its headers are {list(self.layout.columns[column])}"
            )

    def _readable_files(self, column: str) -> DataFrame:
        index = list(self.layout.columns).index(column)
        return self.files.table.filter("file_fault IS NULL").selectExpr(
            "file_name", f"positions[{index}] AS position"
        )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_id``, ``file_name`` and the layout's columns for successfully parsed lines."""
    return parsed_df.filter("rejection.reason IS NULL").drop("rejection")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_text`` and ``reason`` for rejected lines."""
    return parsed_df.filter("rejection.reason IS NOT NULL").selectExpr(
        "line_id", "file_name", "rejection.*"
    )
