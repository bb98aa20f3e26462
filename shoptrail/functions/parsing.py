"""Strict validators and parsers for string columns. None of them raises on malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, get, size, when

# Eighteen digits always fit in a bigint. Patterns are anchored with \z because $ also matches before a line break.
ID_PATTERN = "[0-9]{1,18}"
DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = DAY_PATTERN + r" \d\d?+:\d\d:\d\d"


def matches_pattern(column: str, pattern: str) -> Column:
    """Check whether ``column`` fully matches ``pattern``; null for null input."""
    return expr(rf"{column} RLIKE r'^(?:{pattern})\z'")


def is_valid_date(column: str) -> Column:
    """Check whether ``column`` is a valid date in strict yyyy-MM-dd format. Never null."""
    return expr(f"try_cast({column} AS date) IS NOT NULL") & matches_pattern(
        column, DAY_PATTERN
    )


def is_valid_timestamp(column: str) -> Column:
    """Check for a valid timestamp in strict yyyy-MM-dd H:mm:ss format (one- or two-digit hour). Never null."""
    return expr(f"try_cast({column} AS timestamp_ntz) IS NOT NULL") & matches_pattern(
        column, TIME_PATTERN
    )


def parse_utc_timestamp(column: str) -> Column:
    """Parse a string that passed `is_valid_timestamp` as a UTC timestamp."""
    since_epoch = (
        f"try_cast({column} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return expr(f"timestamp_seconds(bigint({since_epoch}))")


def parse_ids(column: str) -> Column:
    """Parse comma-separated ids into an array, preserving order and duplicates; empty if there are none.

    Spaces around an id are allowed. Malformed elements are skipped.
    """
    matches_sql = (
        rf"regexp_extract_all({column}, r'(?:^|,) *({ID_PATTERN}) *(?=,|\z)', 1)"
    )
    return expr(f"coalesce(cast({matches_sql} AS array<bigint>), array())")


def parse_json_fields(
    column: str, field_names: Sequence[str], lenient: bool = False
) -> Column:
    """Extract the named top-level fields of a JSON object as a struct of strings; null for any other input.

    ``lenient`` also accepts unquoted keys and single quotes, as found in hand-written config files.
    """
    options = {
        "allowSingleQuotes": str(lenient),
        "allowUnquotedFieldNames": str(lenient),
        "allowNonNumericNumbers": "false",
    }
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    # Spark stops parsing after the first JSON value. Wrapping it in an array makes trailing content a parse error.
    parsed = from_json(
        expr(f"concat('[', {column}, ', null]')"),
        f"array<struct<{fields_ddl}>>",
        options,
    )
    return when(size(parsed) == 2, get(parsed, 0))
