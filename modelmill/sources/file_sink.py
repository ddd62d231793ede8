"""Write binary files of any size from a DataFrame of parts, on the executors and via the session's Hadoop client.

Spark has no binary sink, but its text sink writes bytes unchanged and appends a configurable line separator to each
row. Each file is therefore split into rows at selected occurrences of its last byte, which is used as the separator.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from modelmill.functions.matrices import flatten_column
from modelmill.functions.sql import aggregate
from modelmill.operators.joins import Lookup
from modelmill.workspace import (
    Scratch,
    resolve_hadoop_path,
    run_in_parallel,
    create_local_df,
    checkpoint_to_parquet,
)

# Buffer size at which a task tries to flush a file's buffered bytes as a row.
ROW_BYTES = 1 << 20


def last_byte_expr(binary_expr: str) -> str:
    """Build a SQL expression for the last byte of a binary value, as an integer from 0 to 255."""
    return f"int(conv(hex(substr({binary_expr}, -1)), 16, 10))"


def write_files(
    parts: DataFrame, folder: str, last_bytes: DataFrame | None = None
) -> None:
    """Write one new file per ``file_name`` (relative to ``folder``), concatenating ``content`` in ``part_no`` order.

    Parts must not be empty. They are scanned once if ``last_bytes`` provides the ``last_byte`` of every
    ``file_name``, and twice otherwise. Each file is written by a single task and becomes visible only when complete.
    """
    spark = parts.sparkSession
    fs, target_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(target_path)
    if last_bytes is None:
        last_bytes = aggregate(
            parts,
            ["file_name"],
            f"max_by({last_byte_expr('content')}, part_no) AS last_byte",
        )
    names_by_last_byte: dict[int, list[str]] = {}
    for name, last_byte in last_bytes.select("file_name", "last_byte").collect():
        names_by_last_byte.setdefault(last_byte, []).append(name)
    file_rows = [
        (name, last_byte, file_no)
        for last_byte, names in names_by_last_byte.items()
        for file_no, name in enumerate(names)
    ]
    with Scratch(spark):
        files_df = create_local_df(
            spark, file_rows, "file_name string, last_byte int, file_no int"
        )
        indexed_parts = (
            Lookup.of(files_df, likely_small=True)
            .attach(parts, ["file_name"])
            .drop("file_name")
        )
        if len(names_by_last_byte) > 1:
            # Each distinct last byte needs a separate write; partition pruning lets it scan only its own parts.
            indexed_parts = checkpoint_to_parquet(
                indexed_parts, partition_by=["last_byte"]
            )
        run_in_parallel(
            spark,
            *(
                partial(_write_files_with_last_byte, indexed_parts, *group, folder)
                for group in names_by_last_byte.items()
            ),
        )


def _write_files_with_last_byte(
    parts: DataFrame, last_byte: int, names: Sequence[str], folder: str
) -> None:
    """Write the files ending in ``last_byte``, one partition per file, and rename each to ``names[file_no]``."""
    spark = parts.sparkSession
    separator = bytes([last_byte])
    flush_threshold = ROW_BYTES

    def split_into_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in batches:
            content = flatten_column(batch["content"])[0].data
            buffer += content
            if (
                len(buffer) >= flush_threshold
                and (end := buffer.rfind(separator, -len(content))) >= 0
            ):
                yield pa.record_batch({"row": [bytes(buffer[:end])]})
                del buffer[: end + 1]
        if buffer:
            yield pa.record_batch({"row": [bytes(buffer[:-1])]})

    matching_parts = parts.filter(f"last_byte = {last_byte}")
    partitioned_df = matching_parts.repartitionById(
        len(names), "file_no"
    ).sortWithinPartitions("part_no")
    rows_df = partitioned_df.select("content").mapInArrow(split_into_rows, "row binary")
    staging_dir = f"{folder}/_unnamed-{uuid.uuid4().hex}"
    writer = rows_df.selectExpr("string(row)").write.options(
        encoding="ISO-8859-1", maxRecordsPerFile=0
    )
    writer.text(staging_dir, compression="none", lineSep=chr(last_byte))

    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    for path in (status.getPath() for status in fs.listStatus(staging_path)):
        if path.getName().startswith("part-"):
            target_path = staging_path.getParent().suffix(
                f"/{names[int(path.getName().split('-')[1])]}"
            )
            if fs.exists(target_path) or not (
                fs.mkdirs(target_path.getParent()) and fs.rename(path, target_path)
            ):
                raise OSError(
                    f"cannot create {target_path.toString()}; does it exist already?"
                )
    fs.delete(staging_path, True)
