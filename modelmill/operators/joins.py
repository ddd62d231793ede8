"""Join a large table to a lookup table, regardless of key cardinality or skew."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from modelmill.functions.sql import (
    aggregate,
    format_column_list,
    literal,
    over_clause,
    quoted,
    with_columns,
)
from modelmill.workspace import checkpoint

# Maximum size of a broadcast table.
BROADCAST_BYTES = 64 << 20
# Maximum number of rows to embed in a query plan instead of checkpointing.
MAX_LOCAL_ROWS = 20_000
# In a shuffle join, a key with more rows than this is salted across several tasks.
SALT_ROWS = 1_000_000
# Maximum number of hot keys to salt, largest first. Any key beyond this limit holds under 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, with its row count and whether it is small enough to broadcast."""

    table: DataFrame
    row_count: int
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, likely_small: bool = False) -> "Lookup":
        """Materialize a DataFrame and estimate its size.

        With ``likely_small``, collect it to the driver, and recompute it for a checkpoint only if it is too large.
        """
        if likely_small:
            head = df.limit(MAX_LOCAL_ROWS + 1).toArrow()
            if len(head) <= MAX_LOCAL_ROWS and head.nbytes <= BROADCAST_BYTES:
                return cls(
                    df.sparkSession.createDataFrame(head.combine_chunks(), df.schema),
                    len(head),
                    True,
                )
        return cls.of_stored(checkpoint(df))

    @classmethod
    def of_stored(cls, table: DataFrame) -> "Lookup":
        """Wrap an already materialized table and estimate its size, without checkpointing it again."""
        row_size_expr = " + ".join(
            _byte_size_expr(quoted(field.name), field.dataType)
            for field in table.schema
        )
        row_count, total_bytes = table.selectExpr(
            "count(*)", f"coalesce(sum({row_size_expr}), 0)"
        ).first()
        return cls(table, row_count, total_bytes <= BROADCAST_BYTES)

    def narrowed(self, table: DataFrame) -> "Lookup":
        """Return a lookup on a filter or projection of this table, reusing the existing size statistics."""
        return replace(self, table=table)

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        even: bool = False,
    ) -> DataFrame:
        """Add the lookup columns to ``rows`` with a null-safe inner or left join.

        A small lookup is broadcast to avoid a shuffle. A large one uses a sort-merge join with hot keys salted,
        unless ``even`` indicates that the join keys are not skewed.
        """
        if not keys:
            return self._as_constants(rows, how)
        if self.fits_broadcast:
            return _join_with_hint(rows, self.table, keys, how, "broadcast")
        if even:
            return _join_with_hint(rows, self.table, keys, how, "merge")
        # The limit only determines which keys are salted. All other keys are still joined in full, unsalted.
        salt_counts_df = aggregate(
            rows, keys, f"int(ceil(count(*) / {SALT_ROWS})) AS _ways"
        )
        hot_keys_df = checkpoint(
            salt_counts_df.filter("_ways > 1")
            .orderBy(F.desc("_ways"))
            .limit(MAX_SALTED_KEYS)
        )
        salt_expr = f"IF(_ways IS NULL, 0, int(pmod(xxhash64({format_column_list(rows.columns)}), _ways)))"
        all_salts_expr = "explode(sequence(0, coalesce(_ways, 1) - 1))"
        salted_df = with_columns(
            _join_with_hint(rows, hot_keys_df, keys, "left", "broadcast"),
            _salt=salt_expr,
        )
        replicated_df = with_columns(
            _join_with_hint(self.table, hot_keys_df, keys, "left", "broadcast"),
            _salt=all_salts_expr,
        )
        return _join_with_hint(
            salted_df.drop("_ways"),
            replicated_df.drop("_ways"),
            [*keys, "_salt"],
            how,
            "merge",
        ).drop("_salt")

    def _as_constants(self, rows: DataFrame, how: str) -> DataFrame:
        """Add the lookup values as literal columns, since table-level values have no join key."""
        if self.row_count > 1:
            raise ValueError("a lookup without keys has at most one row")
        lookup_literal = literal([tuple(row) for row in self.table.collect()])
        struct_array = F.expr(lookup_literal).cast(
            ArrayType(self.table.schema.toNullable())
        )
        return rows.select(
            "*",
            F.inline(struct_array) if how == "inner" else F.inline_outer(struct_array),
        )


def _join_with_hint(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases).hint(strategy), F.expr(condition), how
    ).drop(*aliases.values())


def _byte_size_expr(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    match kind:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({value}), 0)"
        case ArrayType():
            sum_expr = f"aggregate({value}, 0L, (used, entry) -> used + {_byte_size_expr('entry', kind.elementType)})"
            return f"24L + coalesce({sum_expr}, 0)"
        case StructType():
            return " + ".join(
                [
                    "16L",
                    *(
                        _byte_size_expr(f"{value}.{quoted(field.name)}", field.dataType)
                        for field in kind
                    ),
                ]
            )
    return "8L"


def with_group_totals(
    summary_df: DataFrame, by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Add group-level aggregates to each row of a summary table, or global aggregates if ``by`` is empty."""
    if by:
        return with_columns(
            summary_df,
            **{name: f"{expr} {over_clause(by)}" for name, expr in agg_exprs.items()},
        )
    materialized_df = Lookup.of(summary_df, likely_small=True).table
    totals_df = materialized_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in agg_exprs.items())
    )
    return Lookup(totals_df, row_count=1, fits_broadcast=True).attach(
        materialized_df, []
    )


def group_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count of each group as ``_rows``."""
    return aggregate(df, by, "count(*) AS _rows")


def split_by_group_size(
    df: DataFrame, by: Sequence[str], max_rows: int, sizes_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Separate groups that fit in a single task from those that need distributed processing.

    Returns the rows of groups with at most ``max_rows`` rows, and the rows of larger groups (``None`` if none exist).
    Passing materialized ``group_sizes`` output as ``sizes_df`` saves a scan.
    """
    sizes_df = with_columns(
        group_sizes(df, by) if sizes_df is None else sizes_df,
        _large=f"_rows > {max_rows}",
    )
    large_groups = Lookup.of(sizes_df.filter("_large").drop("_rows"), likely_small=True)
    if not large_groups.row_count:
        return df, None
    flagged_df = large_groups.attach(df, by, "left")
    return flagged_df.filter("_large IS NULL").drop("_large"), flagged_df.filter(
        "_large"
    ).drop("_large")
