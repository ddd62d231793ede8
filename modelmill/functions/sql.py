"""Small helpers for using SQL expressions with the DataFrame API."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that spaces, dots and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats keep full precision; lists become arrays and tuples structs."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case list():
            return f"array({', '.join(map(literal, value))})"
        case tuple():
            return f"struct({', '.join(map(literal, value))})"
        case dict():
            return f"map_from_arrays({literal(list(value))}, {literal(list(value.values()))})"
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def over_clause(partition_cols: Sequence[str] = (), order_expr: str = "") -> str:
    """Build the OVER clause of a window function."""
    partition_by = (
        f"PARTITION BY {format_column_list(partition_cols)}" if partition_cols else ""
    )
    order_by = f"ORDER BY {order_expr}" if order_expr else ""
    return f"OVER ({partition_by} {order_by})"


def tuple_greater_than(left: Sequence[str], right: Sequence[str]) -> str:
    """Check whether one tuple of expressions is lexicographically greater than another."""
    first_is_greater = f"{left[0]} > {right[0]}"
    if len(left) == 1:
        return f"({first_is_greater})"
    return f"({first_is_greater} OR {left[0]} = {right[0]} AND {tuple_greater_than(left[1:], right[1:])})"


def aggregate(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Compute SQL aggregate expressions per group, or globally if ``group_cols`` is empty."""
    return df.groupBy(*map(quoted, group_cols)).agg(*map(F.expr, agg_exprs))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
