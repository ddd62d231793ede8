"""Build a deliberately corrupted copy of the input tables that covers every expected data quality issue.

The copy has nulls, infinities, negative zeros, constant columns, shuffled ids exceeding 32 bits, a skewed group and
a duplicated record that each account for a third of the rows, and several shuffled files per table.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.sources.tables import SCHEMAS
from tests.support import load, write_rows

_TYPED_TABLES = {
    "wine_samples": ("sample_id", "winery_id"),
    "credit_accounts": ("account_id", "branch_id"),
    "digit_rows": ("image_id", "writer_id"),
}
_KEY_COLUMNS = {"sample_id", "account_id", "image_id", "entry_id", "run_id"}
_NON_NULL_COLUMNS = {*_KEY_COLUMNS, "color", "epoch_no", "split_name", "logged_at"}
_CONSTANT_COLUMN_VALUES = {"citric_acid": 0.1, "pay_amt6": 1234.56}


def _replace_column(table: pa.Table, name: str, values) -> pa.Table:
    index = table.column_names.index(name)
    return table.set_column(
        index, table.field(index), [pa.array(values, table.field(index).type)]
    )


def _inject_missing_values(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    for field in table.schema:
        if field.name in _NON_NULL_COLUMNS:
            continue
        values = table[field.name].combine_chunks()
        if field.name in _CONSTANT_COLUMN_VALUES:
            values = pa.repeat(_CONSTANT_COLUMN_VALUES[field.name], len(table))
        for special_value in [
            None,
            *(
                [np.nan, np.inf, -np.inf, -0.0, 0.0]
                if field.type == pa.float64()
                else []
            ),
        ]:
            mask = rng.random(len(table)) < (0.01 if special_value is None else 0.001)
            values = pc.if_else(mask, pa.scalar(special_value, field.type), values)
        table = _replace_column(table, field.name, values)
    return table


def _corrupt_table(name: str, table: pa.Table, rng: np.random.Generator) -> pa.Table:
    n_rows = len(table)
    if name in _TYPED_TABLES:
        key_col, group_col = _TYPED_TABLES[name]
        table = table.take(np.where(rng.random(n_rows) < 1 / 3, 5, np.arange(n_rows)))
        table = _replace_column(
            table, key_col, (rng.permutation(n_rows) - n_rows // 4) * (2**40 + 7)
        )
        table = _replace_column(
            table,
            group_col,
            np.where(rng.random(n_rows) < 1 / 3, 2**35, rng.zipf(1.5, n_rows) % 60),
        )
        return _inject_missing_values(table, rng)
    if name == "eval_log":
        deduplicated = table.take(
            np.unique(table["entry_id"].to_numpy(), return_index=True)[1]
        )
        return _inject_missing_values(deduplicated, rng).take(
            rng.integers(0, len(deduplicated), n_rows)
        )
    if name.endswith("_lines"):
        return _replace_column(
            table, "line_id", table["line_id"].to_numpy() * (2**40 + 7) - 2**50
        )
    return table


def write_corrupted_copy(source_dir: str, target_dir: str) -> None:
    """Write a corrupted copy of the tables in ``source_dir`` to ``target_dir``."""
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = _corrupt_table(name, load(source_dir, name), rng)
        for file_index, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            write_rows(target_dir, name, table.take(row_indices), f"part-{file_index}")
