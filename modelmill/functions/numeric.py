"""SQL expressions for numeric scalars. A value is *missing* when it is null, NaN or infinite."""

from collections.abc import Iterable, Sequence

from modelmill.functions.sql import literal, quoted

# Avoids log(0) in entropy and loss calculations.
EPSILON = 1e-12


def is_finite(value: str) -> str:
    """Check whether a value is finite; null for null. Spark sorts NaN above infinity, so one comparison covers both."""
    return f"abs(double({value})) < double('inf')"


def finite_or_null(value: str) -> str:
    """Cast a value to double, returning null if it is missing. Adding zero normalises -0 to 0."""
    return f"IF({is_finite(value)}, double({value}) + 0D, NULL)"


def all_finite(columns: Iterable[str]) -> str:
    """Check that no column is missing; never null. In a filter, the null checks are pushed down to the scan."""
    conditions = [
        f"{name} IS NOT NULL AND {is_finite(name)}" for name in map(quoted, columns)
    ]
    return f"({' AND '.join(conditions) or 'true'})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two values, returning 0 if the denominator is 0 or either value is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to ``[low, high]``; null stays null."""
    lower = literal(float(low))
    upper = literal(float(high))
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def bucketize_score(score: str, upper_bounds: Sequence[float]) -> str:
    """Return a score's zero-based bucket index, given inclusive upper bounds; null if the score is missing."""
    bucket_index = " + ".join(
        f"int({score} > {literal(bound)})" for bound in upper_bounds
    )
    return f"IF({is_finite(score)}, {bucket_index}, NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
