"""Versioned Parquet tables for jobs that must resume correctly after an interruption."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import aggregate, quoted, with_columns
from modelmill.workspace import (
    exists,
    resolve_hadoop_path,
    create_local_df,
    write_parquet,
)

# Number of upserts between full snapshots. A snapshot lets readers skip all earlier versions.
FULL_EVERY = 32

_COMMIT_MARKER = "_COMMITTED"


def commit(spark: SparkSession, folder: str) -> None:
    """Create the commit marker that flags a folder as fully written."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{_COMMIT_MARKER}")
    fs.createNewFile(marker_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a commit marker."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_folder_numbers(
    spark: SparkSession, prefix: str, committed: bool = True
) -> list[int]:
    """Return the sorted numeric suffixes of folders matching a path prefix, by default only committed ones."""
    fs, pattern = resolve_hadoop_path(
        spark, f"{prefix}[0-9]*" + f"/{_COMMIT_MARKER}" * committed
    )
    paths = (
        status.getPath().toString().removesuffix(f"/{_COMMIT_MARKER}")
        for status in fs.globStatus(pattern) or []
    )
    return sorted(int(path.rpartition("=")[2]) for path in paths)


@dataclass(frozen=True)
class VersionedTable:
    """A table of ``version=N`` partitions, each of which becomes visible only once its commit marker exists.

    Rewriting a version overwrites it, so retrying an interrupted write is idempotent.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list_folder_numbers(self.spark, f"{self.folder}/version=")

    def write(self, version: int, df: DataFrame) -> None:
        """Write and commit one version."""
        write_parquet(df, self._part(version), self.partition_by)
        commit(self.spark, self._part(version))

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (default: all committed), including the ``version`` column."""
        paths = [
            self._part(version)
            for version in (self.versions() if versions is None else versions)
        ]
        schema = f"{self.schema}, version bigint"
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def upsert(self, version: int, changes: DataFrame, keys: Sequence[str]) -> None:
        """Write inserted and updated rows, one per key, as the next version. Versions must be consecutive."""
        if version and version % FULL_EVERY == 0:
            history = self.read(range(version - FULL_EVERY, version))
            changes = _get_latest_records(
                history.unionByName(with_columns(changes, version=f"{version}L")), keys
            )
        self.write(version, changes)

    def current(
        self, keys: Sequence[str], versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the latest row per key of a table written by ``upsert``, across the given versions (default: all)."""
        return _get_latest_records(self.recent(versions), keys)

    def recent(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the last full snapshot and later changes. Unlike ``current``, this does not deduplicate or shuffle."""
        versions = self.versions() if versions is None else versions
        snapshot_version = max(versions, default=0) // FULL_EVERY * FULL_EVERY
        return self.read(
            [version for version in versions if version >= snapshot_version]
        )

    def _part(self, version: int) -> str:
        return f"{self.folder}/version={version}"


def _get_latest_records(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = [name for name in changes.columns if name != "version"]
    agg_exprs = [
        f"max_by({quoted(name)}, version) AS {quoted(name)}"
        for name in columns
        if name not in keys
    ]
    return aggregate(changes, keys, *agg_exprs).selectExpr(*map(quoted, columns))
