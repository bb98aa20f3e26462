"""Ad log parsing for batch and streaming input.

A line has five fields separated by single spaces: epoch milliseconds, province, city, user id and ad id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from shoptrail.functions import clock
from shoptrail.functions.parsing import ID_PATTERN, matches_pattern

# One (required pattern, reject reason) pair per field, in field order.
FIELD_RULES = (
    ("[0-9]{1,13}", "bad_time"),
    ("[^ ]+", "empty_place"),
    ("[^ ]+", "empty_place"),
    (ID_PATTERN, "bad_user"),
    (ID_PATTERN, "bad_ad"),
)
LINE_PATTERN = " ".join(pattern for pattern, _ in FIELD_RULES)


def _is_valid_click() -> Column:
    return matches_pattern("log_line", LINE_PATTERN)


def _with_click_fields(records: DataFrame) -> DataFrame:
    # Spark may push a downstream filter on these columns ahead of line validation, so they must not raise.
    parsed = records.selectExpr("*", "split(log_line, ' ') AS fields").selectExpr(
        "* EXCEPT (fields)",
        "timestamp_millis(try_cast(if(octet_length(fields[0]) <= 13, fields[0], NULL) AS bigint)) AS ts",
        "get(fields, 1) AS province",
        "get(fields, 2) AS city",
        "try_cast(get(fields, 3) AS bigint) AS userid",
        "try_cast(get(fields, 4) AS bigint) AS adid",
    )
    return parsed.withColumn("date", clock.day_key("ts"))


def _with_reject_reason(records: DataFrame) -> DataFrame:
    reason = when(_is_valid_click(), None).when(
        expr("coalesce(log_line, '') = ''"), "empty"
    )
    reason = reason.when(expr("size(split(log_line, ' ')) != 5"), "field_count")
    for position, (pattern, reason_code) in enumerate(FIELD_RULES, 1):
        reason = reason.when(
            ~matches_pattern(f"split_part(log_line, ' ', {position})", pattern),
            reason_code,
        )
    return records.withColumn("reason", reason)


def parse_valid_clicks(records: DataFrame) -> DataFrame:
    """Keep the well-formed records and add ts, province, city, userid, adid and date (the event day as yyyyMMdd)."""
    return _with_click_fields(records.where(_is_valid_click()))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the malformed records, unparsed, with the first failed check as ``reason``."""
    return _with_reject_reason(records).where("reason IS NOT NULL")


def validate_records(records: DataFrame) -> DataFrame:
    """Parse and validate in one pass. Valid clicks have a null ``reason``, and only rejects keep ``log_line``."""
    validated = _with_click_fields(_with_reject_reason(records))
    return validated.withColumn("log_line", expr("if(reason IS NULL, NULL, log_line)"))


def with_time_keys(events: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add the time keys that reports group by: day, hour and minute, both separate and combined."""
    return events.withColumns(
        {
            "date": clock.day_key(time_col),
            "hour": clock.format_hour(time_col),
            "minute": clock.format_minute(time_col),
            "date_hour": clock.hour_key(time_col),
            "minute_key": clock.minute_key(time_col),
        }
    )
