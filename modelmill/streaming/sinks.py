"""Exactly-once streaming sinks. Offsets and state are checkpointed alongside the tables in the results folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from modelmill.sources.results import Results
from modelmill.sources.versions import VersionedTable


def _run_available_now(writer: DataStreamWriter, results: Results, name: str) -> None:
    """Process all input that has arrived since the last run."""
    query = (
        writer.option("checkpointLocation", results.path(f"_progress/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(stream: DataFrame, results: Results, name: str) -> DataFrame:
    """Append a stream's rows to a Parquet table, and return that table."""
    _run_available_now(
        stream.writeStream.format("parquet").option("path", results.path(name)),
        results,
        name,
    )
    return results.spark.read.schema(stream.schema).parquet(results.path(name))


def upsert_into_table(
    aggregates: DataFrame, keys: Sequence[str], results: Results, name: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a versioned table, and return its current state."""
    table = VersionedTable(
        results.spark, results.path(name), aggregates.schema.toNullable().toDDL()
    )
    writer = aggregates.writeStream.outputMode("update")
    _run_available_now(
        writer.foreachBatch(lambda df, batch_id: table.upsert(batch_id, df, keys)),
        results,
        name,
    )
    return table.current(keys)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    results: Results,
    name: str,
) -> None:
    """Call ``handler`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    _run_available_now(stream.writeStream.foreachBatch(handler), results, name)
