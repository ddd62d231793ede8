"""Incrementally update the merged wine table as new files arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from modelmill.datasets import wine
from modelmill.functions.numeric import utc_date
from modelmill.functions.sql import aggregate, format_column_list, literal, with_columns
from modelmill.operators.joins import Lookup
from modelmill.sources.delimited import DelimitedFiles, get_accepted_rows
from modelmill.sources.results import Results
from modelmill.sources.versions import VersionedTable
from modelmill.workspace import Scratch

# Maximum number of file names to push down to the scan as an IN filter.
MAX_LISTED_FILES = 1000

_ROW_SCHEMA = f"line_id bigint, {', '.join(f'{name} double' for name in wine.LAYOUT.columns)}, color int, copies bigint"


@dataclass(frozen=True)
class MergedWineTable:
    """A versioned table with one row per distinct wine, plus a ledger of ingested files.

    Each delivery adds a version containing its upserted rows. A version is committed only once it also appears in
    the ledger, so an interrupted run can be safely retried.
    """

    results: Results

    @property
    def rows(self) -> VersionedTable:
        """The rows upserted by each delivery."""
        return VersionedTable(
            self.results.spark, self.results.path("merged"), _ROW_SCHEMA
        )

    @property
    def ledger(self) -> VersionedTable:
        """The commit log, recording the month and file names of each delivery."""
        return VersionedTable(
            self.results.spark,
            self.results.path("deliveries"),
            "delivery string, file_name string",
        )

    def read(self) -> DataFrame:
        """Return each distinct wine with its lowest ``line_id`` and the number of ``copies`` ingested so far."""
        return self.rows.current(wine.COLUMNS, self.ledger.versions())

    def merge_new_files(self, lines: DataFrame) -> list[str]:
        """Merge files not yet in the ledger, one delivery per UTC month of arrival, and return those months.

        Only the names of previously ingested files are read. Each delivery's file name, timestamp and line id filters
        are pushed down to the scan.
        """
        with Scratch(self.results.spark):
            file_names_df = lines.select("file_name").distinct()
            unprocessed_df = file_names_df.join(
                self.ledger.read().select("file_name"), "file_name", "left_anti"
            )
            file_stats_df = aggregate(
                _filter_lines_by_files(lines, unprocessed_df),
                ["file_name"],
                f"left(string({utc_date('min_by(received_at, line_id)')}), 7) AS delivery",
                "min(line_id) AS first_id",
                "max(line_id) AS last_id",
                "unix_micros(min(received_at)) AS earliest",
                "unix_micros(max(received_at)) AS latest",
            )
            new_files_df = Lookup.of(file_stats_df, likely_small=True).table
            deliveries = aggregate(
                new_files_df,
                ["delivery"],
                "min(first_id)",
                "max(last_id)",
                "min(earliest)",
                "max(latest)",
            ).collect()
            for delivery, min_id, max_id, min_micros, max_micros in sorted(deliveries):
                delivery_files_df = new_files_df.filter(
                    f"delivery = {literal(delivery)}"
                ).select("delivery", "file_name")
                in_range_df = lines.filter(
                    f"line_id >= {min_id} AND line_id <= {max_id}"
                    f" AND received_at >= timestamp_micros({min_micros}) AND received_at <= timestamp_micros({max_micros})"
                )
                self._merge(
                    _filter_lines_by_files(in_range_df, delivery_files_df),
                    delivery_files_df,
                )
        return sorted(row.delivery for row in deliveries)

    def touched_by(self, incoming_df: DataFrame, versions: list[int]) -> DataFrame:
        """Return the stored rows that ``incoming_df`` may update. Other rows are filtered out before any shuffle."""
        hash_expr = f"xxhash64({format_column_list(wine.COLUMNS)})"
        incoming_hashes = Lookup.of(
            incoming_df.selectExpr(f"{hash_expr} AS wine").distinct(), likely_small=True
        )
        stored_df = with_columns(self.rows.recent(versions), wine=hash_expr)
        return incoming_hashes.attach(stored_df, ["wine"], even=True).drop(
            "wine", "version"
        )

    def _merge(self, lines: DataFrame, names: DataFrame) -> None:
        committed_versions = self.ledger.versions()
        version = committed_versions[-1] + 1 if committed_versions else 0
        parsed_df = self.results.write(
            f"parsed_lines/version={version}",
            DelimitedFiles.scan(lines, wine.LAYOUT).parse(),
        )
        incoming_df = with_columns(
            get_accepted_rows(parsed_df).drop("file_name"), copies="bigint(NULL)"
        )
        # A wine's line_id only decreases and its copies only increase, so older versions need no deduplication first.
        merged_df = aggregate(
            incoming_df.unionByName(self.touched_by(incoming_df, committed_versions)),
            wine.COLUMNS,
            "min(line_id) AS line_id",
            "coalesce(max(copies), 0) AS known",
            "count_if(copies IS NULL) AS added",
        )
        changed_df = merged_df.filter("added > 0").selectExpr(
            "line_id", *wine.COLUMNS, "known + added AS copies"
        )
        self.rows.upsert(version, changed_df, wine.COLUMNS)
        self.ledger.write(version, names)


def _filter_lines_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines whose ``file_name`` appears in ``files``."""
    file_names = Lookup.of(files.select("file_name"), likely_small=True)
    if file_names.row_count > MAX_LISTED_FILES:
        return file_names.attach(lines, ["file_name"])
    return lines.filter(
        lines.file_name.isin([name for (name,) in file_names.table.collect()])
    )
