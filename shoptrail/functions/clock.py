"""Reporting keys derived from a timestamp column.

All keys are computed from epoch seconds, so they are in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _period_index_sql(ts_col: str, period_seconds: int) -> str:
    return f"floor(unix_seconds({ts_col}) / {period_seconds})"


def _date_sql(ts_col: str) -> str:
    return f"date_from_unix_date(int({_period_index_sql(ts_col, DAY)}))"


def _two_digit_field_sql(ts_col: str, period_seconds: int, modulus: int) -> str:
    return f"lpad(string(pmod({_period_index_sql(ts_col, period_seconds)}, {modulus})), 2, '0')"


def tick(ts_col: str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``ts_col``."""
    return expr(_period_index_sql(ts_col, period_seconds))


def period_start(ts_col: str, period_seconds: int) -> Column:
    """Truncate ``ts_col`` to the start of its period of ``period_seconds``."""
    return expr(
        f"timestamp_seconds({_period_index_sql(ts_col, period_seconds)} * {period_seconds})"
    )


def day(ts_col: str) -> Column:
    """Return the calendar day as a date."""
    return expr(_date_sql(ts_col))


def week(ts_col: str) -> Column:
    """Return the Monday of the week as a date."""
    return expr(f"trunc({_date_sql(ts_col)}, 'week')")


def hour(ts_col: str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return expr(f"int(pmod({_period_index_sql(ts_col, HOUR)}, 24))")


def day_key(ts_col: str) -> Column:
    """Format the timestamp as yyyyMMdd."""
    return expr(f"replace(string({_date_sql(ts_col)}), '-')")


def format_hour(ts_col: str) -> Column:
    """Format the hour of the day as two digits."""
    return expr(_two_digit_field_sql(ts_col, HOUR, 24))


def format_minute(ts_col: str) -> Column:
    """Format the minute of the hour as two digits."""
    return expr(_two_digit_field_sql(ts_col, MINUTE, 60))


def hour_key(ts_col: str) -> Column:
    """Format the timestamp as yyyy-MM-dd_HH."""
    return expr(
        f"concat(string({_date_sql(ts_col)}), '_', {_two_digit_field_sql(ts_col, HOUR, 24)})"
    )


def minute_key(ts_col: str) -> Column:
    """Format the timestamp as yyyyMMddHHmm."""
    return concat(day_key(ts_col), format_hour(ts_col), format_minute(ts_col))


def format_timestamp(ts_col: str) -> Column:
    """Format the timestamp as yyyy-MM-dd HH:mm:ss."""
    fields_sql = ", ".join(
        _two_digit_field_sql(ts_col, *unit)
        for unit in ((HOUR, 24), (MINUTE, 60), (1, 60))
    )
    return expr(
        f"concat(string({_date_sql(ts_col)}), ' ', concat_ws(':', {fields_sql}))"
    )
