"""Process a batch of report requests with roughly the scans and shuffles of a single request.

Requests with the same date range share a ``period``. The log is aggregated before it is replicated per period,
so each additional request adds work on summaries rather than on raw actions.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    explode,
    expr,
    lit,
    struct,
    when,
)

from shoptrail.operators import categories, pages, sessions
from shoptrail.operators.actions import ACTION_SALT_EXPR
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.request import DateRange, ReportRequest
from shoptrail.runtime import checkpoint

Requests = Mapping[str, ReportRequest]


def _index_date_ranges(date_ranges: Iterable[DateRange]) -> dict[DateRange, int]:
    return {
        date_range: period
        for period, date_range in enumerate(dict.fromkeys(date_ranges))
    }


def _matching_values(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return an array of the values whose condition is true."""
    return array_compact(array(*(when(condition, value) for condition, value in cases)))


def _literal_rows(spark: SparkSession, rows: Iterable[Column]) -> DataFrame:
    return spark.tvf.inline(array(*rows))


def _select_cohort_sessions(
    actions: DataFrame, users: DataFrame, requests: Requests
) -> DataFrame:
    """Return each request's cohort sessions, summarized over its date range and tagged with its ``taskid``."""
    periods = _index_date_ranges(request.session_days for request in requests.values())
    masked_actions = sessions.mask_unused_filter_values(
        actions, (request.cohort for request in requests.values())
    )
    matching_periods = _matching_values(
        (date_range.holds(), period) for date_range, period in periods.items()
    )
    daily_summaries = sessions.summarize_sessions(
        masked_actions, by=["date"]
    ).withColumn("period", explode(matching_periods))
    matching_task_ids = _matching_values(
        (
            expr(f"period = {periods[request.session_days]}") & request.cohort.admits(),
            task_id,
        )
        for task_id, request in requests.items()
    )
    summaries = sessions.join_user_attributes(
        sessions.merge_summaries(daily_summaries, by=["period"]), users
    )
    return summaries.withColumn("taskid", explode(matching_task_ids))


def length_shares(
    actions: DataFrame, users: DataFrame, requests: Requests
) -> DataFrame:
    """Compute each request's session count and session length ratios, with zeros for an empty cohort."""
    counts = (
        _select_cohort_sessions(actions, users, requests)
        .groupBy("taskid")
        .agg(*sessions.bucket_count_exprs())
    )
    tasks = _literal_rows(
        actions.sparkSession,
        (struct(lit(task_id).alias("taskid")) for task_id in requests),
    )
    return sessions.counts_to_ratios(
        tasks.join(counts, "taskid", "left"), by=["taskid"]
    )


def top_categories(
    actions: DataFrame, users: DataFrame, requests: Requests
) -> DataFrame:
    """Return the top categories for each request's cohort."""
    session_tasks = (
        _select_cohort_sessions(actions, users, requests)
        .groupBy("session_id")
        .agg(expr("collect_list(taskid) AS tasks"))
    )
    counts = categories.count_by_category(actions, ["session_id", "date"]).join(
        session_tasks, "session_id"
    )
    matching_task_ids = _matching_values(
        (request.session_days.holds(), task_id) for task_id, request in requests.items()
    )
    task_counts = counts.withColumn(
        "taskid", explode(array_intersect("tasks", matching_task_ids))
    )
    return categories.top_categories_per_group(
        categories.sum_category_counts(task_counts, by=["taskid"]), ["taskid"]
    )


def page_conversion(actions: DataFrame, requests: Requests) -> DataFrame:
    """Compute conversion along each request's path, including steps with no data. Paths need at least two pages."""
    periods = _index_date_ranges(request.days for request in requests.values())
    paths = (
        struct(
            lit(task_id).alias("taskid"),
            lit(periods[request.days]).alias("period"),
            lit(list(request.page_path)).cast("array<bigint>").alias("path"),
        )
        for task_id, request in requests.items()
    )
    # Step 0 counts all transitions from the path's first page and is the denominator for step 1.
    counts = (
        _literal_rows(actions.sparkSession, paths)
        .selectExpr("*", "posexplode(path) AS (step, target)")
        .selectExpr("*", "path[greatest(step - 1, 0)] AS from_page")
        .join(
            _count_transitions_per_period(actions, periods),
            ["period", "from_page"],
            "left",
        )
        .groupBy("taskid", "step", "from_page", "target")
        .agg(
            expr(
                "coalesce(sum(if(step = 0 OR target = to_page, moves, 0)), 0) AS transitions"
            )
        )
    )
    return counts.selectExpr(
        "taskid",
        "step",
        "concat_ws('_', from_page, target) AS pageSplit",
        "transitions",
        "try_divide(transitions, lag(transitions) OVER (PARTITION BY taskid ORDER BY step)) AS ratio",
    ).where("step > 0")


def _count_transitions_per_period(
    actions: DataFrame, periods: Mapping[DateRange, int]
) -> DataFrame:
    """Compute `pages.sum_transitions` for each period. Period bounds are inclusive.

    Which actions are adjacent depends on the date filter. Most periods cover a session entirely, however, so
    each session is sorted once per distinct overlap with its own date range rather than once per period.
    """
    session_ranges = checkpoint(
        actions.groupBy("session_id").agg(
            expr("min(date) AS first_day"),
            expr("max(date) AS last_day"),
            expr("count(*) AS size"),
        )
    )
    stack_args = ", ".join(
        f"{period}, greatest(first_day, DATE '{date_range.start}'), least(last_day, DATE '{date_range.end}')"
        for date_range, period in periods.items()
    )
    overlaps = (
        session_ranges.selectExpr(
            "session_id",
            f"stack({len(periods)}, {stack_args}) AS (period, cut_start, cut_end)",
        )
        .where("cut_start <= cut_end")
        .groupBy("session_id", "cut_start", "cut_end")
        .agg(
            expr("array_join(sort_array(collect_list(string(period))), ',') AS periods")
        )
    )
    actions_with_overlaps = salted_join(
        actions,
        overlaps,
        "session_id",
        find_hot_keys(session_ranges, "session_id", "size"),
        ACTION_SALT_EXPR,
    )
    views = pages.page_views(
        actions_with_overlaps.where("date BETWEEN cut_start AND cut_end"),
        by=["periods"],
    )
    totals = pages.sum_transitions(
        pages.build_page_transitions(views, by=["periods"]), by=["periods"]
    )
    return totals.selectExpr(
        "*", "explode(cast(split(periods, ',') AS array<int>)) AS period"
    )
