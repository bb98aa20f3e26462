"""Jobs that process every request in the task table. Invalid requests are quarantined and skipped."""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame

from shoptrail.operators import many_requests
from shoptrail.plans import result_tables
from shoptrail.plans.workspace import Workspace
from shoptrail.request import ReportRequest, validate_requests
from shoptrail.runtime import run_concurrently, tasks_sized_for
from shoptrail.sinks.results import ResultSpec

# Each request adds expressions to a shared query plan, so requests are batched to limit the plan size.
REQUESTS_PER_PASS = 50


def _run_for_all_requests(
    workspace: Workspace,
    spec: ResultSpec,
    build_report: Callable[..., DataFrame],
    *lookup_tables: str,
    applies: str = "true",
) -> None:
    """Write ``build_report(actions, *lookup_dfs, requests)`` for valid requests matching the ``applies`` predicate."""
    tables = workspace.tables
    tables.verify("analysis_task", "user_visit_action", *lookup_tables)
    validated = validate_requests(tables.read("analysis_task"))

    def write_results() -> None:
        for batch in batched(
            validated.where(f"status = 'ok' AND {applies}").toLocalIterator(),
            REQUESTS_PER_PASS,
        ):
            requests = {row.taskid: ReportRequest.from_row(row) for row in batch}
            actions = tables.actions(*(request.days for request in requests.values()))
            with tasks_sized_for(actions):
                results = build_report(
                    actions, *map(tables.read, lookup_tables), requests
                )
                workspace.results.store_tasks(spec, results, list(requests))

    def quarantine_invalid_requests() -> None:
        workspace.quarantine.store(
            result_tables.REJECTED_TASKS, validated.where("status != 'ok'"), spec.name
        )

    run_concurrently(workspace.spark, write_results, quarantine_invalid_requests)


def run_all_session_ratios(workspace: Workspace) -> None:
    """Write the session count and session length ratios for each request."""
    _run_for_all_requests(
        workspace,
        result_tables.SESSION_STAT_RATIO,
        many_requests.length_shares,
        "user_info",
    )


def run_all_category_rankings(workspace: Workspace) -> None:
    """Write the top categories for each request's cohort."""
    _run_for_all_requests(
        workspace,
        result_tables.CATEGORY_RANKING,
        many_requests.top_categories,
        "user_info",
    )


def run_all_page_conversions(workspace: Workspace) -> None:
    """Write the page conversion rates for each request whose path has at least two pages."""
    has_multiple_pages = "contains(targetPageFlow, ',')"
    _run_for_all_requests(
        workspace,
        result_tables.PAGE_CONVERSION,
        many_requests.page_conversion,
        applies=has_multiple_pages,
    )
