"""Deterministic splits, samples and batches of exact sizes.

Each row gets a *sampling hash*: a 128-bit hash of a seed, a per-operation salt and the row's unique keys. The k rows
with the lowest hashes form a uniform sample that is independent of the table's physical layout. The leading hash bits
divide any group into evenly sized blocks, so the k-th hash is found by counting rows per block and sorting only one
block. Splitting and sampling therefore scan the key columns twice and avoid shuffling the full rows.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame

from modelmill.functions.sql import (
    aggregate,
    tuple_greater_than,
    format_column_list,
    literal,
    over_clause,
    quoted,
    with_columns,
)
from modelmill.operators.joins import Lookup

DEFAULT_SEED = 42
# With more block bits than this, partial aggregation of the block counts would no longer reduce a task's output.
MAX_BLOCK_BITS = 16
# Maximum rows per block for a single task to sort. Larger blocks are subdivided using more hash bits.
BLOCK_ROWS = 1 << 20
# Maximum number of classes to allocate test rows across.
MAX_CLASSES = 100_000

Rounding = Literal["down", "up"]

_HASH_COLUMNS = ["_lot_high", "_lot_low"]
_logger = logging.getLogger(__name__)


def _with_sampling_hashes(
    df: DataFrame, keys: Sequence[str], seed: int, salt: str
) -> DataFrame:
    hash_exprs = {
        name: f"xxhash64({literal(f'{seed}:{salt}:{name}')}, {format_column_list(keys)})"
        for name in _HASH_COLUMNS
    }
    return with_columns(df, **hash_exprs)


def _block_bits(df: DataFrame) -> int:
    """Return a hash prefix length, in bits, that yields many more blocks than shuffle partitions."""
    return min(
        MAX_BLOCK_BITS,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 4,
    )


def _with_hash_block(hashed_df: DataFrame, bits: int) -> DataFrame:
    return with_columns(
        hashed_df, _block=f"shiftright({_HASH_COLUMNS[0]}, {max(0, 64 - bits)})"
    )


def _mark_sampled_rows(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    quota_expr: str,
    seed: int,
    salt: str,
) -> tuple[DataFrame, DataFrame]:
    """Flag ``quota_expr`` rows per group as ``_drawn``, and also return each group's ``_total`` row count.

    ``quota_expr`` is a SQL expression over the ``by`` columns and ``_total``.
    """
    hashed_df = _with_sampling_hashes(df, keys, seed, salt)
    group_cols = [quoted(name) for name in by]
    block_keys = [*by, "_block"]
    bits = bit_step = _block_bits(df)
    candidates_df = _with_hash_block(hashed_df, bits)
    boundaries = Lookup.of(
        _find_boundary_blocks(candidates_df, by, quota_expr), likely_small=True
    )
    totals_df = boundaries.table.select(*group_cols, "_total")
    while (
        bits < 64
        and not boundaries.table.filter(f"_block_rows > {BLOCK_ROWS}").isEmpty()
    ):
        bits += bit_step
        candidates_df = _with_hash_block(
            boundaries.attach(candidates_df, block_keys).selectExpr(
                *group_cols, *_HASH_COLUMNS, "_wanted AS _quota"
            ),
            bits,
        )
        boundaries = Lookup.of(
            _find_boundary_blocks(candidates_df, [*by, "_quota"], "_quota").drop(
                "_quota"
            ),
            likely_small=True,
        )
    ranked_df = with_columns(
        boundaries.attach(candidates_df, block_keys),
        _place=f"row_number() {over_clause(block_keys, format_column_list(_HASH_COLUMNS))}",
    )
    cutoffs_df = ranked_df.filter("_place = _wanted").selectExpr(
        *group_cols, f"struct({format_column_list(_HASH_COLUMNS)}) AS _last"
    )
    joined_df = Lookup.of(cutoffs_df, likely_small=True).attach(hashed_df, by, "left")
    is_sampled_expr = f"coalesce(NOT {tuple_greater_than(_HASH_COLUMNS, [f'_last.{name}' for name in _HASH_COLUMNS])}, false)"
    return (
        with_columns(joined_df, _drawn=is_sampled_expr).drop("_last", *_HASH_COLUMNS),
        totals_df,
    )


def _find_boundary_blocks(
    hashed_df: DataFrame, by: Sequence[str], quota_expr: str
) -> DataFrame:
    """Return each group's row count (``_total``), the ``_block`` that fills its quota, and the rows to take from it (``_wanted``)."""
    block_sizes_df = aggregate(hashed_df, [*by, "_block"], "count(*) AS _size")
    sorted_blocks_expr = "sort_array(collect_list(struct(_block, _size))) AS _blocks"
    groups_df = aggregate(
        block_sizes_df, by, "coalesce(sum(_size), 0) AS _total", sorted_blocks_expr
    )
    initial_expr = f"named_struct('block', bigint(NULL), 'size', 0L, 'wanted', 0L, 'unmet', bigint({quota_expr}))"
    merge_expr = "struct(one._block AS block, one._size AS size, edge.unmet AS wanted, edge.unmet - one._size AS unmet)"
    boundary_expr = f"aggregate(_blocks, {initial_expr}, (edge, one) -> IF(edge.unmet > 0, {merge_expr}, edge))"
    boundary_cols = (
        "_edge.block AS _block",
        "_edge.size AS _block_rows",
        "_edge.wanted AS _wanted",
    )
    return with_columns(groups_df, _edge=boundary_expr).selectExpr(
        *map(quoted, by), "_total", *boundary_cols
    )


def _split_by_quota(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], quota_expr: str, seed: int
) -> DataFrame:
    marked_df, _ = _mark_sampled_rows(df, keys, by, quota_expr, seed, "split")
    return with_columns(marked_df, split_name="IF(_drawn, 'test', 'train')").drop(
        "_drawn"
    )


def _to_exact_fraction(fraction: float | Fraction) -> Fraction:
    """Validate the test fraction and convert it to an exact ratio, e.g. 0.2 to 1/5."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the test fraction must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10**12)


def _fraction_of_count_expr(
    rows: str, fraction: float | Fraction, rounding: Rounding
) -> str:
    """Build a SQL expression that computes a fraction of the row count ``rows`` using integer arithmetic."""
    if rounding not in ("down", "up"):
        raise ValueError(f"rounding is 'down' or 'up', not {rounding!r}")
    numerator, denominator = _to_exact_fraction(fraction).as_integer_ratio()
    return f"(CAST({rows} AS DECIMAL(19)) * {numerator} + {denominator - 1 if rounding == 'up' else 0}) DIV {denominator}"


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float | Fraction = 0.2,
    seed: int = DEFAULT_SEED,
    rounding: Rounding = "down",
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``fraction`` of the rows, rounded per ``rounding``, else 'train'."""
    quota_expr = _fraction_of_count_expr("_total", fraction, rounding)
    return _split_by_quota(df, keys, [], quota_expr, seed)


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    fraction: float | Fraction = 0.2,
    seed: int = DEFAULT_SEED,
    rounding: Rounding = "down",
) -> DataFrame:
    """Add ``split_name``, holding out exactly ``fraction`` of each class."""
    quota_expr = _fraction_of_count_expr("_total", fraction, rounding)
    return _split_by_quota(df, keys, [label], quota_expr, seed)


def proportional_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    fraction: float | Fraction = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``, holding out ``fraction`` of all rows, rounded up and allocated in proportion to class size.

    Class quotas use the largest remainder method, with ties going to the smaller label.
    """
    class_counts = dict(aggregate(df, [label], "count(*)").take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES or None in class_counts:
        raise ValueError(
            f"{label!r} is no class label: it has nulls or more than {MAX_CLASSES} different values"
        )
    row_count = sum(class_counts.values())
    test_size = math.ceil(row_count * _to_exact_fraction(fraction))
    quotas = {
        name: test_size * size // row_count for name, size in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda name: (-(test_size * class_counts[name] % row_count), name),
    )
    for name in by_remainder[: test_size - sum(quotas.values())]:
        quotas[name] += 1
    return _split_by_quota(
        df,
        keys,
        [label],
        f"{literal(quotas)}[{quoted(label)}]" if quotas else "0",
        seed,
    )


def _check_sample_size(
    source: str, requested: int, available: int, strict: bool
) -> None:
    if available < requested:
        message = f"{requested} rows were asked for, but {source} has only {available}"
        if strict:
            raise ValueError(message)
        _logger.warning("%s; all of them are taken", message)


def sample_exact(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Sample exactly ``size`` rows. If there are fewer, warn and return them all, or raise if ``strict``."""
    quota_expr = f"least(_total, {size})"
    marked_df, totals_df = _mark_sampled_rows(df, keys, [], quota_expr, seed, "sample")
    _check_sample_size("the table", size, totals_df.first()[0], strict)
    return marked_df.filter("_drawn").drop("_drawn")


def sample_exact_by(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    sizes: Mapping[object, int],
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Like ``sample_exact``, with a sample size per value of ``column``. Values not in ``sizes`` are excluded."""
    quota_expr = f"least(_total, {literal(dict(sizes))}[{quoted(column)}])"
    filtered_df = df.filter(f"array_contains({literal(list(sizes))}, {quoted(column)})")
    marked_df, totals_df = _mark_sampled_rows(
        filtered_df, keys, [column], quota_expr, seed, "sample"
    )
    row_counts = dict(totals_df.collect())
    for value, size in sizes.items():
        _check_sample_size(
            f"{column} {value!r}", size, row_counts.get(value, 0), strict
        )
    return marked_df.filter("_drawn").drop("_drawn")


def assign_batches(
    df: DataFrame,
    keys: Sequence[str],
    batch_size: int,
    epochs: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat each row per ``epoch_no``, adding its position in that epoch's shuffle (``order_no``) and its ``batch_no``."""
    if batch_size < 1 or epochs < 1:
        raise ValueError("the batch size and the number of epochs must be positive")
    exploded_df = with_columns(df, epoch_no=f"explode(sequence(1, {epochs}))")
    bits = max(_block_bits(df), (df.count() // BLOCK_ROWS).bit_length())
    hashed_df = _with_hash_block(
        _with_sampling_hashes(exploded_df, ["epoch_no", *keys], seed, "batches"), bits
    )
    block_keys = ["epoch_no", "_block"]
    offsets_df = aggregate(hashed_df, block_keys, "count(*) AS size").selectExpr(
        *block_keys, f"sum(size) {over_clause(['epoch_no'], '_block')} - size AS _start"
    )
    ranked_df = with_columns(
        hashed_df,
        _place=f"row_number() {over_clause(block_keys, format_column_list(_HASH_COLUMNS))} - 1",
    )
    joined_df = Lookup.of(offsets_df, likely_small=True).attach(ranked_df, block_keys)
    batches_df = with_columns(
        joined_df,
        order_no="_start + _place",
        batch_no=f"(_start + _place) DIV {batch_size}",
    )
    return batches_df.drop("_block", "_start", "_place", *_HASH_COLUMNS)
