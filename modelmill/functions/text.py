"""SQL expressions for parsing delimited text."""

from collections.abc import Sequence

from modelmill.functions.numeric import finite_or_null
from modelmill.functions.sql import literal

# Placeholders that exporters write for missing values.
NULL_MARKERS = ("", "NA", "NaN", "n/a", "null")

# An ASCII decimal number with optional surrounding spaces. A plain cast would also accept 'NaN', '1d' and '0x1p3'.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator == '"':
        raise ValueError(
            f"a separator is one character other than a letter, digit or quote, not {separator!r}"
        )
    return "\\" + separator


def parse_numbers(fields: str, line: str, separator: str) -> str:
    """Parse an array of fields from a line as doubles, with null for anything that is not a finite number.

    Most lines are short and contain only digits, decimal points and minus signs. These take a fast path, since a
    plain cast is correct for all their fields.
    """
    fast_path_pattern = literal(
        r"\A[-0-9." + _escape_separator(separator) + r"]{0,300}+\z"
    )
    validated_cast = f"transform({fields}, cell -> IF(cell RLIKE {literal(_NUMBER_PATTERN)}, try_cast(cell AS DOUBLE), NULL))"
    fast_cast = f"transform({fields}, cell -> try_cast(cell AS DOUBLE))"
    return f"IF({line} RLIKE {fast_path_pattern}, {fast_cast}, transform({validated_cast}, number -> {finite_or_null('number')}))"


def null_if_missing(field: str, null_markers: Sequence[str]) -> str:
    """Return null if the trimmed field is one of ``null_markers``, otherwise the field unchanged."""
    return (
        f"IF(trim({field}) IN ({', '.join(map(literal, null_markers))}), NULL, {field})"
        if null_markers
        else field
    )


def has_unbalanced_quotes(line: str) -> str:
    """Check whether a line contains an odd number of double quotes."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""


def split_fields(line: str, separator: str, stray_quotes: bool = False) -> str:
    """Split a line into fields. A double-quoted field may contain the separator, and escapes quotes by doubling them.

    With ``stray_quotes``, a quote that is not part of a well-formed quoted field is treated as a literal character.
    """
    escaped_sep = _escape_separator(separator)
    # Possessive quantifiers keep the match iterative, so very long fields cannot overflow the stack.
    field_pattern = f'((?:"[^"]*+"|[^"{escaped_sep}]++)*+){escaped_sep}'
    is_quoted = """raw LIKE '"%"'"""
    if stray_quotes:
        quoted_pattern = '"(?:[^"]++|"")*+"'
        field_pattern = f"({quoted_pattern}|[^{escaped_sep}]*+){escaped_sep}"
        is_quoted = f"raw RLIKE {literal(rf'\A{quoted_pattern}\z')}"
    raw_fields = f"regexp_extract_all({line} || {literal(separator)}, {literal(field_pattern)}, 1)"
    unquoted = (
        f"""IF({is_quoted}, replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    )
    return f"""IF(contains({line}, '"'), transform({raw_fields}, raw -> {unquoted}), split({line}, {literal(escaped_sep)}))"""


def parse_single_digit(text: str) -> str:
    """Parse a single ASCII digit, ignoring surrounding spaces; null for any other text."""
    trimmed = f"trim({text})"
    return f"IF(length({trimmed}) = 1 AND {trimmed} BETWEEN '0' AND '9', try_cast({trimmed} AS INT), NULL)"
