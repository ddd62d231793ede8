"""SQL expression helpers for text processing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.sql import literal

# ASCII whitespace other than space and line feed.
_OTHER_WHITESPACE = "\t\v\f\r"


def normalise_whitespace(text_expr: str) -> str:
    """Return SQL that replaces ASCII whitespace, except line feeds, with spaces. Most texts take the fast path."""
    needs_translation = " OR ".join(
        f"contains({text_expr}, {literal(char)})" for char in _OTHER_WHITESPACE
    )
    return f"IF({needs_translation}, translate({text_expr}, {literal(_OTHER_WHITESPACE)}, '    '), {text_expr})"


def split_on_whitespace(text_expr: str) -> str:
    """Return SQL that splits on ASCII whitespace into non-empty words. A fixed delimiter is far faster than a regex."""
    return f"array_remove(split(replace({normalise_whitespace(text_expr)}, '\\n', ' '), ' '), '')"


def ascii_lower(text_expr: str) -> str:
    """Return SQL that lowercases A to Z and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    An intermediate column is not enough: the optimiser may inline it into a lambda and recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name`` with one or more leading underscores so that it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
