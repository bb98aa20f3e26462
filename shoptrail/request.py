"""Report requests: the JSON parameters that select the date range, cohort and page path."""

import json
from dataclasses import astuple, dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit, when

from shoptrail.functions.parsing import (
    ID_PATTERN,
    is_valid_date,
    parse_json_fields,
    matches_pattern,
)

REQUEST_KEYS = (
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)
VALIDATION_ERRORS = {
    "bad_json": "the parameters are not a JSON object",
    "bad_dates": "startDate and endDate must be real yyyy-MM-dd days, the start not after the end",
    "bad_age": "startAge and endAge must be 1 to 9 digits",
    "bad_ids": "categoryIds and targetPageFlow must be numeric ids joined by single commas",
}


class InvalidRequestError(ValueError):
    """Raised when a report's parameters fail validation."""


@dataclass(frozen=True)
class DateRange:
    """A date range for filtering actions by their date column."""

    start: date
    end: date
    inclusive: bool = True

    def holds(self, date_column: str = "date") -> Column:
        """Return a range predicate for a date or yyyy-MM-dd string column. On strings it is pushed down to the scan."""
        op = "<=" if self.inclusive else "<"
        return F.expr(
            f"'{self.start.isoformat()}' {op} {date_column} AND {date_column} {op} '{self.end.isoformat()}'"
        )


@dataclass(frozen=True)
class Cohort:
    """Six optional session-level filters. Empty filters are ignored, and the age filter requires both bounds."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: str | None = None
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()

    def admits(self) -> Column:
        """Return a predicate for session summaries with user attributes. Strings match exactly; nulls never match."""
        conditions = []
        if self.start_age is not None and self.end_age is not None:
            conditions.append(col("age").between(self.start_age, self.end_age))
        if self.professionals:
            conditions.append(col("professional").isin(*self.professionals))
        if self.cities:
            conditions.append(col("city").isin(*self.cities))
        if self.sex:
            conditions.append(col("sex") == self.sex)
        if self.keywords:
            conditions.append(
                arrays_overlap("search_keywords", lit(list(self.keywords)))
            )
        if self.category_ids:
            conditions.append(
                arrays_overlap("click_category_ids", lit(list(self.category_ids)))
            )
        return reduce(and_, conditions, lit(True))


@dataclass(frozen=True)
class ReportRequest:
    """The validated parameters of one report."""

    start: date
    end: date
    cohort: Cohort = Cohort()
    page_path: tuple[int, ...] = ()

    @property
    def days(self) -> DateRange:
        """The date range for page and area reports, with both bounds inclusive."""
        return DateRange(self.start, self.end)

    @property
    def session_days(self) -> DateRange:
        """The date range for session reports, with both bounds exclusive."""
        return DateRange(self.start, self.end, inclusive=False)

    def to_json(self) -> str:
        """Serialize the request to the JSON parameters that the jobs accept."""
        values = (self.start, self.end, *astuple(self.cohort), self.page_path)
        json_values = (
            ",".join(map(str, value)) if isinstance(value, tuple) else value
            for value in values
        )
        return json.dumps(
            dict(zip(REQUEST_KEYS, json_values, strict=True)), default=str
        )

    @classmethod
    def from_row(cls, row: Row) -> "ReportRequest":
        """Build a request from a `validate_requests` row, raising `InvalidRequestError` if it is invalid."""
        if row.status != "ok":
            raise InvalidRequestError(f"{row.status}: {VALIDATION_ERRORS[row.status]}")
        cohort = Cohort(
            start_age=int(row.startAge) if row.startAge else None,
            end_age=int(row.endAge) if row.endAge else None,
            professionals=_split_csv(row.professionals),
            cities=_split_csv(row.cities),
            sex=row.sex,
            keywords=_split_csv(row.keywords),
            category_ids=tuple(map(int, _split_csv(row.categoryIds))),
        )
        page_path = tuple(map(int, _split_csv(row.targetPageFlow)))
        return cls(
            date.fromisoformat(row.startDate),
            date.fromisoformat(row.endDate),
            cohort,
            page_path,
        )


def _split_csv(text: str | None) -> tuple[str, ...]:
    return tuple(text.split(",")) if text else ()


def validate_requests(tasks_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse (taskid, task_params) rows into string columns, null if unset, with a status of 'ok' or the first error."""
    parsed_df = tasks_df.select(
        "taskid",
        parse_json_fields("task_params", REQUEST_KEYS, lenient).alias("params"),
    )
    params_df = parsed_df.selectExpr(
        "taskid",
        "params IS NULL AS unreadable",
        *(f"nullif(params.{key}, '') AS {key}" for key in REQUEST_KEYS),
    )
    age_pattern = "[0-9]{1,9}"
    ids_pattern = f"{ID_PATTERN}(?:,{ID_PATTERN})*+"
    status = (
        when(col("unreadable"), "bad_json")
        .when(
            ~is_valid_date("startDate")
            | ~is_valid_date("endDate")
            | F.expr("startDate > endDate"),
            "bad_dates",
        )
        .when(
            ~matches_pattern("startAge", age_pattern)
            | ~matches_pattern("endAge", age_pattern),
            "bad_age",
        )
        .when(
            ~matches_pattern("categoryIds", ids_pattern)
            | ~matches_pattern("targetPageFlow", ids_pattern),
            "bad_ids",
        )
        .otherwise("ok")
    )
    return params_df.withColumn("status", status).drop("unreadable")


def describe_requests(tasks_df: DataFrame) -> DataFrame:
    """Return each request's status and, if valid, its date range, path length and number of active filters."""
    filter_exprs = [
        "startAge || endAge",
        "professionals",
        "cities",
        "sex",
        "keywords",
        "categoryIds",
    ]
    summary_exprs = {
        "start_date": "try_cast(startDate AS date)",
        "end_date": "try_cast(endDate AS date)",
        "path_pages": "coalesce(array_size(split(targetPageFlow, ',')), 0)",
        "active_filters": " + ".join(
            f"int({expr} IS NOT NULL)" for expr in filter_exprs
        ),
    }
    return validate_requests(tasks_df).selectExpr(
        "taskid",
        "status",
        *(
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in summary_exprs.items()
        ),
    )


def parse_request(spark: SparkSession, params: str) -> ReportRequest:
    """Parse and validate one request using the same rules as stored requests, but allowing unquoted JSON keys."""
    task_df = spark.sql(
        "VALUES ('', string(:params)) AS task(taskid, task_params)", {"params": params}
    )
    return ReportRequest.from_row(validate_requests(task_df, lenient=True).first())
