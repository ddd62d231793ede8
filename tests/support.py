"""Helpers for reading, building and comparing tables in tests."""

import gzip
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.sources.tables import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2025, 1, 15, tzinfo=UTC)


def load(data_dir, name: str) -> pa.Table:
    """Read an input table with PyArrow, without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_rows(data_dir, name: str, rows, part: str = "part") -> None:
    """Write rows, given as dictionaries or an Arrow table, to a Parquet part file of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = (
        rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(list(rows), schema)
    )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{part}.parquet")


def make_line_rows(
    files: dict[str, list[str]],
    first_id: int = 1,
    received_at: datetime = DEFAULT_TIMESTAMP,
) -> list[dict]:
    """Build one row per line of the given text files, with sequential line IDs."""
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    return [
        {
            "line_id": line_id,
            "file_name": name,
            "received_at": received_at,
            "line_text": text,
        }
        for line_id, (name, text) in enumerate(lines, start=first_id)
    ]


def make_file_rows(files: dict[str, bytes]) -> list[dict]:
    """Build one row per binary file."""
    return [
        {"file_path": path, "received_at": DEFAULT_TIMESTAMP, "file_bytes": data}
        for path, data in files.items()
    ]


def make_idx_image_file(images, packed: bool = False) -> bytes:
    """Encode images in IDX format, gzip-compressed if `packed` is true."""
    images = np.asarray(images, np.uint8)
    data = struct.pack(">4I", 2051, *images.shape) + images.tobytes()
    return gzip.compress(data) if packed else data


def make_idx_label_file(labels, packed: bool = False) -> bytes:
    """Encode labels in IDX format, gzip-compressed if `packed` is true."""
    data = struct.pack(">2I", 2049, len(labels)) + bytes(labels)
    return gzip.compress(data) if packed else data


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.register(name, load(data_dir, name))
        return connection.sql(sql).to_arrow_table()


def to_sorted_pandas(df, *keys: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas and sort it by `keys`."""
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def shuffled_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the DataFrame's physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables match, ignoring row order. Floats are compared within `tolerance`, other values exactly."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), name
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        values = [
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        ]
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance / 100, err_msg=name
        )
    else:
        assert (
            not pa.types.is_integer(actual.type) or actual.type == expected.type
        ), name
        differences = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert not differences[:5], name
