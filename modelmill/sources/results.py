"""Read and write the Parquet tables in a job's output directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import quoted
from modelmill.sources.versions import commit, list_folder_numbers
from modelmill.workspace import (
    Scratch,
    run_in_parallel,
    new_scratch_path,
    write_parquet,
)


@dataclass(frozen=True)
class Results:
    """Named tables in one directory. Writing to an existing name overwrites only that table."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(
        cls, spark: SparkSession, results_dir: str | None, job_name: str
    ) -> "Results":
        """Use ``results_dir`` if given, otherwise a new directory for the job in the cluster's shared scratch space."""
        return cls(spark, results_dir or new_scratch_path(spark, job_name))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Results":
        """Return a ``Results`` scoped to a subdirectory."""
        return Results(self.spark, self.path(name))

    def latest(self) -> "Results":
        """Return the results of the latest committed ``whole_run``, or ``self`` if there is none."""
        run_numbers = list_folder_numbers(self.spark, self.path("run="))
        return self.within(f"run={run_numbers[-1]}") if run_numbers else self

    def read(self, name: str) -> DataFrame:
        """Read a table from the ``latest`` results."""
        return self.spark.read.parquet(self.latest().path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back, which also truncates its lineage."""
        write_parquet(df, self.path(name), partition_by)
        return self._read_like(name, df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent tables in parallel and read them back."""
        saved_dfs = run_in_parallel(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, saved_dfs))

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return the full table."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self._read_like(name, df)

    def _read_like(self, name: str, df: DataFrame) -> DataFrame:
        saved_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return (
            saved_df
            if saved_df.columns == df.columns
            else saved_df.selectExpr(*map(quoted, df.columns))
        )


def whole_run(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that takes an input and a ``Results`` so that its outputs are published atomically.

    Each run writes to a new ``run=N`` directory, which is committed last. Readers therefore never see a mix of two
    runs or a stale table that the latest run did not write, and a failed run leaves the previous results in place.
    Intermediate tables are deleted when the job ends, so it must return one of its saved results.
    """

    @wraps(job)
    def wrapper(source: object, results: Results, *args, **kwargs) -> DataFrame:
        spark = results.spark
        run_number = (
            max(
                list_folder_numbers(spark, results.path("run="), committed=False),
                default=0,
            )
            + 1
        )
        run_results = results.within(f"run={run_number}")
        with Scratch(spark):
            output_df = job(source, run_results, *args, **kwargs)
        commit(spark, run_results.folder)
        return output_df

    return wrapper
