"""Unpivot features to long format, one row per feature value, so that a single aggregation covers all features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.numeric import finite_or_null
from modelmill.functions.sql import literal, quoted
from modelmill.workspace import create_local_df


@dataclass(frozen=True)
class ArrayFeatures:
    """Features stored as elements of an array column, for tables too wide for one column per feature."""

    column: str
    width: int

    def __len__(self) -> int:
        return self.width

    def __iter__(self) -> Iterator[str]:
        return (f"{self.column}[{i}]" for i in range(self.width))


Features = Sequence[str] | ArrayFeatures


def feature_vector_expr(features: Features) -> str:
    """Return a SQL array expression holding a row's features in order."""
    if isinstance(features, ArrayFeatures):
        return quoted(features.column)
    return f"array({', '.join(f'double({quoted(name)})' for name in features)})"


def feature_name_expr(features: Features, index_expr: str = "feature_no") -> str:
    """Return a SQL expression that looks up a feature's name by its index."""
    return f"get({literal(list(features))}, {index_expr})"


def unpivot_features(
    df: DataFrame, features: Features, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row of ``feature_no`` and ``value`` per input row and feature. Non-finite values become null."""
    quoted_ids = [quoted(name) for name in id_columns]
    exploded_df = df.selectExpr(
        *quoted_ids,
        f"posexplode({feature_vector_expr(features)}) AS (feature_no, value)",
    )
    return exploded_df.selectExpr(
        *quoted_ids, "feature_no", f"{finite_or_null('value')} AS value"
    )


def fill_absent_features(
    stats_df: DataFrame, features: Features, **defaults: float
) -> DataFrame:
    """Add feature names and rows for absent features. ``stats_df`` must have at most one row per ``feature_no``."""
    names_df = create_local_df(
        stats_df.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    joined_df = names_df.join(F.broadcast(stats_df), "feature_no", "left")
    return joined_df.fillna(defaults) if defaults else joined_df
