"""Load delimited files with unknown schemas into typed tables and profile their columns."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from modelmill.operators.cleaning import union_sources
from modelmill.sources.delimited import get_accepted_rows, get_rejected_rows
from modelmill.sources.inference import infer_table
from modelmill.sources.results import Results, whole_run
from modelmill.workspace import run_in_parallel, checkpoint_to_parquet


@whole_run
def unite_sources(
    sources: Mapping[str, tuple[DataFrame, str]], results: Results
) -> DataFrame:
    """Load each named ``(lines, separator)`` source into one table with the union of its files' columns.

    Writes ``<source>/rows``, ``<source>/rejected_lines`` and ``<source>/damaged_headers``, and returns the ``profile``
    of all sources' columns.
    """

    def ingest_source(source_name: str, lines: DataFrame, separator: str) -> DataFrame:
        table = infer_table(lines, separator)
        parsed_df = checkpoint_to_parquet(table.files.parse())
        results.within(source_name).write_all(
            rows=get_accepted_rows(parsed_df),
            rejected_lines=get_rejected_rows(parsed_df),
            damaged_headers=table.files.damaged_headers(),
        )
        return table.profile

    profile_dfs = run_in_parallel(
        results.spark,
        *(partial(ingest_source, name, *source) for name, source in sources.items())
    )
    profile_df = union_sources(dict(zip(sources, profile_dfs)), "source_name")
    return results.write(
        "profile", profile_df.select("source_name", *profile_dfs[0].columns)
    )


def unite_files(lines: DataFrame, results: Results, separator: str = ",") -> DataFrame:
    """Run ``unite_sources`` on a single source named 'files'."""
    return unite_sources({"files": (lines, separator)}, results)
