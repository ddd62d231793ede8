"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements are written for clarity rather than scale, and unlike the queries they assume that the input has valid
rows. The tests compare each query against its reference statement.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``name.sql``, recursively expanding each ``{{other}}`` placeholder into that statement as a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])})", template
    )
