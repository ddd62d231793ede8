"""Deduplicate rows, drop incomplete rows, and impute invalid category codes."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from modelmill.functions.numeric import all_finite, finite_or_null
from modelmill.functions.sql import (
    aggregate,
    literal,
    over_clause,
    quoted,
    with_columns,
)
from modelmill.operators.profiling import compute_modes


def union_sources(sources: Mapping[object, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its source key. Missing columns are filled with null."""
    tagged_dfs = [
        with_columns(df, **{tag_column: literal(tag)}) for tag, df in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def normalize_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize floating-point columns: non-finite values become null, and -0 becomes 0."""
    dtypes = dict(df.dtypes)
    float_columns = [name for name in columns if dtypes[name] in ("double", "float")]
    return with_columns(
        df,
        **{
            name: f"{dtypes[name]}({finite_or_null(quoted(name))})"
            for name in float_columns
        },
    )


def deduplicate_rows(
    df: DataFrame, columns: Sequence[str], key: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the row with the lowest ``key`` and adding the group size as ``copies``.

    Missing values compare equal. The ``carry`` columns come from the retained row. Map-side aggregation means that
    even a heavily duplicated row is shuffled only once per task.
    """
    quoted_key = quoted(key)
    carry_exprs = [
        f"min_by({name}, {quoted_key}) AS {name}" for name in map(quoted, carry)
    ]
    deduped_df = aggregate(
        normalize_missing_values(df, columns),
        columns,
        f"min({quoted_key}) AS {quoted_key}",
        *carry_exprs,
        "count(*) AS copies",
    )
    return deduped_df.select(quoted_key, *map(quoted, [*carry, *columns]), "copies")


def deduplicate_by_period(
    df: DataFrame, columns: Sequence[str], key: str, period: str
) -> DataFrame:
    """Return the rows that ``deduplicate_rows`` would retain as of each ``period``, for all periods at once.

    A row is valid from its own period until ``replaced_in``, the period in which a duplicate with a lower key arrives
    (null if none does). Duplicates are reduced to one row per period first, which keeps window partitions small.
    """
    period_window = over_clause(columns, quoted(period))
    quoted_key = quoted(key)
    per_period_df = deduplicate_rows(df, [*columns, period], key).drop("copies")
    retained_df = (
        with_columns(per_period_df, _lowest=f"min({quoted_key}) {period_window}")
        .filter(f"{quoted_key} = _lowest")
        .drop("_lowest")
    )
    return with_columns(
        retained_df, replaced_in=f"lead({quoted(period)}) {period_window}"
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.filter(all_finite(columns))


@dataclass(frozen=True)
class CodeDomain:
    """A column's valid codes and the fallback for invalid values: a fixed code or, if unset, the column's mode."""

    column: str
    valid: Sequence[int]
    fallback: float | None = None

    def repaired(self, column_type: str) -> str:
        """Return a SQL expression that replaces invalid codes with the fallback."""
        quoted_column = quoted(self.column)
        valid_codes = ", ".join(map(literal, self.valid))
        return f"IF({quoted_column} IN ({valid_codes}), {quoted_column}, CAST({literal(self.fallback)} AS {column_type}))"


def resolve_fallback_codes(
    counted: DataFrame, domains: Sequence[CodeDomain]
) -> list[CodeDomain]:
    """Fill unset fallbacks with the column's mode in ``counted``, so that other data can be imputed consistently."""
    if not (
        mode_columns := [domain.column for domain in domains if domain.fallback is None]
    ):
        return list(domains)
    mode_rows = compute_modes(counted, mode_columns).filter("mode_count > 0").collect()
    fallbacks = {row.feature: float(math.trunc(row.mode_value)) for row in mode_rows}
    return [
        replace(domain, fallback=fallbacks.get(domain.column, domain.fallback))
        for domain in domains
    ]


def repair_codes(
    df: DataFrame, domains: Sequence[CodeDomain], counted: DataFrame | None = None
) -> DataFrame:
    """Impute null and out-of-domain codes, and flag the changed rows as ``repaired``.

    Modes are computed over ``counted`` (default: ``df``), including invalid codes, and are truncated to
    integers. Domains for columns not in ``df`` are skipped. If all fallbacks are fixed, this is a plain
    projection and supports streaming DataFrames.
    """
    dtypes = dict(df.dtypes)
    applicable_domains = [domain for domain in domains if domain.column in dtypes]
    resolved_domains = resolve_fallback_codes(
        df if counted is None else counted, applicable_domains
    )
    repair_exprs = {
        domain.column: domain.repaired(dtypes[domain.column])
        for domain in resolved_domains
    }
    is_unchanged = " AND ".join(
        ["true", *(f"{quoted(name)} <=> {expr}" for name, expr in repair_exprs.items())]
    )
    return with_columns(df, repaired=f"NOT ({is_unchanged})", **repair_exprs)


def repair_non_null_codes(df: DataFrame, domains: Sequence[CodeDomain]) -> DataFrame:
    """Replace invalid codes with already resolved fallbacks at scoring time. Missing codes are not imputed."""
    dtypes = dict(df.dtypes)
    domain_by_column = {
        domain.column: domain for domain in domains if domain.column in dtypes
    }
    repair_exprs = {
        name: f"IF({all_finite([name])}, {domain.repaired(dtypes[name])}, NULL)"
        for name, domain in domain_by_column.items()
    }
    return with_columns(df, **repair_exprs)
