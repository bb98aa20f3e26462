"""Session, page and area report jobs.

Each job takes a request's JSON parameters and an optional task id, and returns the task id under which
the results were written. Parameters and inputs are validated before anything is written.
``inclusive`` controls whether the start and end dates are included; session jobs exclude them by default.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptrail.functions.labels import AREA_LEVELS
from shoptrail.operators import areas, categories, pages, sampling, sessions
from shoptrail.plans import result_tables
from shoptrail.plans.workspace import Workspace
from shoptrail.request import (
    DateRange,
    InvalidRequestError,
    ReportRequest,
    parse_request,
)
from shoptrail.runtime import checkpoint, run_concurrently, materialize_to_parquet

SESSION_REPORT_COLUMNS = (
    "session_id",
    "user_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "order_category_ids",
    "pay_category_ids",
)


def _validate_request(
    workspace: Workspace, params: str, task_id: str | None, *lookup_tables: str
) -> tuple[ReportRequest, str]:
    request = parse_request(workspace.spark, params)
    workspace.tables.verify("user_visit_action", *lookup_tables)
    return request, task_id or str(uuid.uuid4())


def run_session_report(
    workspace: Workspace,
    params: str,
    task_id: str | None = None,
    *,
    inclusive: bool = False,
    sample_size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
    top_categories: int = categories.TOP_CATEGORIES,
    top_sessions: int = categories.TOP_SESSIONS,
) -> str:
    """Write a cohort's session length ratios, session sample, top categories and top sessions per category."""
    request, task_id = _validate_request(workspace, params, task_id, "user_info")
    date_range = DateRange(request.start, request.end, inclusive)
    spark = workspace.spark
    results = workspace.results
    # The report scans the actions three times, so validate and parse them once and materialize the needed columns.
    actions = materialize_to_parquet(
        workspace.tables.actions(date_range).select(*SESSION_REPORT_COLUMNS),
        "report-actions",
    )
    cohort_sessions = sessions.select_cohort(
        actions, workspace.tables.read("user_info"), request.cohort
    )
    cohort_sessions = checkpoint(
        cohort_sessions.select(
            "session_id", "start_time", "visit_length", "step_length"
        )
    )

    def write_sample() -> None:
        sample = sampling.extract_sample(cohort_sessions, actions, sample_size, seed)
        results.store(result_tables.SESSION_RANDOM_EXTRACT, sample, task_id)

    def write_rankings() -> None:
        counts = checkpoint(
            categories.count_by_session_and_category(actions, cohort_sessions)
        )
        ranked_categories = checkpoint(
            categories.top_categories(
                categories.sum_category_counts(counts), top_categories
            )
        )
        ranked_sessions = categories.top_sessions(
            counts, ranked_categories, top_categories, top_sessions
        )
        run_concurrently(
            spark,
            lambda: results.store(
                result_tables.TOP10_CATEGORY, ranked_categories, task_id
            ),
            lambda: results.store(
                result_tables.TOP10_SESSION, ranked_sessions, task_id
            ),
        )

    run_concurrently(
        spark,
        write_rankings,
        write_sample,
        lambda: results.store(
            result_tables.SESSION_STAT_RATIO,
            sessions.length_ratios(cohort_sessions),
            task_id,
        ),
        lambda: workspace.quarantine_actions(task_id, date_range),
    )
    return task_id


def run_session_shares(
    workspace: Workspace,
    params: str,
    task_id: str | None = None,
    *,
    inclusive: bool = False,
) -> str:
    """Write only a cohort's session length ratios, computed by merging daily partial session summaries."""
    request, task_id = _validate_request(workspace, params, task_id, "user_info")
    date_range = DateRange(request.start, request.end, inclusive)
    daily_summaries = sessions.summarize_sessions(
        workspace.tables.actions(date_range), by=["date"]
    )
    merged_summaries = sessions.merge_summaries(daily_summaries)
    cohort_sessions = sessions.filter_sessions(
        merged_summaries, workspace.tables.read("user_info"), request.cohort
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.results.store(
            result_tables.SESSION_STAT_RATIO,
            sessions.length_ratios(cohort_sessions),
            task_id,
        ),
        lambda: workspace.quarantine_actions(task_id, date_range),
    )
    return task_id


def run_page_report(
    workspace: Workspace,
    params: str,
    task_id: str | None = None,
    *,
    inclusive: bool = True,
) -> str:
    """Write the conversion rate for each step of the request's page path. Cohort filters do not apply."""
    request, task_id = _validate_request(workspace, params, task_id)
    date_range = DateRange(request.start, request.end, inclusive)
    if len(request.page_path) < 2:
        raise InvalidRequestError("targetPageFlow must name at least two pages")
    transitions = pages.build_page_transitions(
        pages.page_views(workspace.tables.actions(date_range))
    )
    conversion = pages.path_conversion(transitions, request.page_path)
    run_concurrently(
        workspace.spark,
        lambda: workspace.results.store(
            result_tables.PAGE_SPLIT_RATIO, conversion, task_id
        ),
        lambda: workspace.quarantine_actions(task_id, date_range),
    )
    return task_id


def run_area_report(
    workspace: Workspace,
    params: str,
    task_id: str | None = None,
    *,
    inclusive: bool = True,
    cities: DataFrame | None = None,
    levels: Mapping[str, str] = AREA_LEVELS,
    top_products: int = areas.TOP_PRODUCTS,
) -> str:
    """Write each area's most clicked products. If provided, ``cities`` overrides the ``city_info`` table."""
    request, task_id = _validate_request(workspace, params, task_id, "product_info")
    date_range = DateRange(request.start, request.end, inclusive)
    tables = workspace.tables
    if cities is None:
        tables.verify("city_info")
        cities = tables.read("city_info")
    details = areas.build_area_product_details(
        tables.actions(date_range), cities, tables.read("product_info"), levels
    )
    ranked_products = areas.get_top_products(details, top_products)
    run_concurrently(
        workspace.spark,
        lambda: workspace.results.store(
            result_tables.AREA_TOP3_PRODUCT, ranked_products, task_id
        ),
        lambda: workspace.quarantine_actions(task_id, date_range),
    )
    return task_id
