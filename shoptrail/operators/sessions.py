"""Session summaries, cohort filtering, and visit length and step length distributions.

A session consists of all actions with the same session id, regardless of date, user or idle time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, when

from shoptrail.functions.labels import join_with_commas
from shoptrail.operators.actions import ACTION_SALT_EXPR
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.request import Cohort
from shoptrail.runtime import materialize_to_parquet

SUMMARY_LIST_COLUMNS = ("search_keywords", "click_category_ids")
SUMMARY_COLUMNS = (
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
    *SUMMARY_LIST_COLUMNS,
)
USER_ATTRIBUTES = ("age", "professional", "city", "sex")

# Bucket labels mapped to inclusive (min, max) bounds: seconds for visit_length, actions for step_length.
# Zero-second visits do not fall into any visit_length bucket.
BUCKETS = {
    "visit_length": {
        "1s_3s": (1, 3),
        "4s_6s": (4, 6),
        "7s_9s": (7, 9),
        "10s_30s": (10, 29),
        "30s_60s": (30, 59),
        "1m_3m": (60, 179),
        "3m_10m": (180, 599),
        "10m_30m": (600, 1799),
        "30m": (1800, None),
    },
    "step_length": {
        "1_3": (1, 3),
        "4_6": (4, 6),
        "7_9": (7, 9),
        "10_30": (10, 29),
        "30_60": (30, 60),
        "60": (61, None),
    },
}
BUCKET_COLUMNS = tuple(
    f"{measure}_{label}" for measure, buckets in BUCKETS.items() for label in buckets
)


def summarize_sessions(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate actions into one row of `SUMMARY_COLUMNS` per session and ``by`` group.

    ``user_id`` is the minimum in the group, and the list columns are sorted and deduplicated. Spark prunes
    the list aggregates if they are not used downstream.
    """
    return actions.groupBy("session_id", *by).agg(
        expr("min(user_id) AS user_id"),
        expr("min(action_time) AS start_time"),
        expr("max(action_time) AS end_time"),
        expr(
            "unix_seconds(max(action_time)) - unix_seconds(min(action_time)) AS visit_length"
        ),
        expr("count(*) AS step_length"),
        expr("sort_array(collect_set(search_keyword)) AS search_keywords"),
        expr("sort_array(collect_set(click_category_id)) AS click_category_ids"),
    )


def merge_summaries(partial_summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial summaries, which must cover disjoint actions, into one row per session and ``by`` group."""
    return partial_summaries.groupBy("session_id", *by).agg(
        expr("min(user_id) AS user_id"),
        expr("min(start_time) AS start_time"),
        expr("max(end_time) AS end_time"),
        expr(
            "unix_seconds(max(end_time)) - unix_seconds(min(start_time)) AS visit_length"
        ),
        expr("sum(step_length) AS step_length"),
        *(
            expr(f"sort_array(array_distinct(flatten(collect_list({name})))) AS {name}")
            for name in SUMMARY_LIST_COLUMNS
        ),
    )


def format_lists_as_text(summaries: DataFrame) -> DataFrame:
    """Convert the list columns of session summaries to comma-separated strings for export."""
    return summaries.withColumns(
        {name: join_with_commas(name) for name in SUMMARY_LIST_COLUMNS}
    )


def join_user_attributes(summaries: DataFrame, users: DataFrame) -> DataFrame:
    """Add `USER_ATTRIBUTES` with an inner join, dropping sessions of guests and unknown users."""
    return summaries.join(users.select("user_id", *USER_ATTRIBUTES), "user_id")


def filter_sessions(
    summaries: DataFrame, users: DataFrame, cohort: Cohort
) -> DataFrame:
    """Return the summaries that match all active cohort filters, joined with user attributes."""
    return join_user_attributes(summaries, users).where(cohort.admits())


def mask_unused_filter_values(
    actions: DataFrame, cohorts: Iterable[Cohort]
) -> DataFrame:
    """Set keywords and category ids to null unless a cohort filters on them.

    Filter results are unchanged, but each session's lists are bounded by the number of requested values.
    """
    filter_values = {"search_keyword": set(), "click_category_id": set()}
    for cohort in cohorts:
        filter_values["search_keyword"].update(cohort.keywords)
        filter_values["click_category_id"].update(cohort.category_ids)
    return actions.withColumns(
        {
            name: when(col(name).isin(sorted(values)), col(name))
            for name, values in filter_values.items()
        }
    )


def select_cohort(actions: DataFrame, users: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the cohort's sessions with user attributes, start time, visit length and step length."""
    summaries = summarize_sessions(mask_unused_filter_values(actions, [cohort]))
    return filter_sessions(summaries, users, cohort).select(
        "session_id",
        "user_id",
        *USER_ATTRIBUTES,
        "start_time",
        "visit_length",
        "step_length",
    )


def cohort_actions(actions: DataFrame, users: DataFrame, cohort: Cohort) -> DataFrame:
    """Return all actions in the cohort's sessions, including those made as a guest or under another account."""
    summaries = materialize_to_parquet(
        summarize_sessions(mask_unused_filter_values(actions, [cohort])), "sessions"
    )
    session_ids = filter_sessions(summaries, users, cohort).select("session_id")
    hot_keys = find_hot_keys(summaries, "session_id", "step_length")
    return salted_join(
        actions, session_ids, "session_id", hot_keys, ACTION_SALT_EXPR, "left_semi"
    ).select(*actions.columns)


def bucket_count_exprs() -> list[Column]:
    """Build aggregate expressions for ``session_count`` and the session count of each of `BUCKET_COLUMNS`."""
    count_exprs = [expr("count(*) AS session_count")]
    for measure, buckets in BUCKETS.items():
        for label, (low, high) in buckets.items():
            condition = f">= {low}" if high is None else f"BETWEEN {low} AND {high}"
            count_exprs.append(
                expr(f"count(if({measure} {condition}, 1, NULL)) AS {measure}_{label}")
            )
    return count_exprs


def observe_buckets(sessions: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `bucket_count_exprs` on the returned DataFrame's first Spark action."""
    observation = Observation()
    return sessions.observe(observation, *bucket_count_exprs()), observation


def length_histograms(sessions: DataFrame) -> DataFrame:
    """Return (measure, bucket, sessions) rows for the total and for every bucket, including empty ones."""
    stack_rows = ["'total', 'all', session_count"]
    stack_rows += [
        f"'{name}', '{label}', {name}_{label}"
        for name, buckets in BUCKETS.items()
        for label in buckets
    ]
    counts = sessions.agg(*bucket_count_exprs())
    return counts.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, bucket, sessions)"
    )


def counts_to_ratios(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert `bucket_count_exprs` results to ratios, rounded half up to two decimals. Zero or null counts give 0."""
    # Use integer arithmetic so that floating-point error cannot round a ratio such as 29/200 (0.145) down.
    ratio_exprs = (
        f"coalesce((200 * {name} + session_count) div nullif(2 * session_count, 0), 0) / 100 AS {name}_ratio"
        for name in BUCKET_COLUMNS
    )
    return counts.selectExpr(
        *by, "coalesce(session_count, 0) AS session_count", *ratio_exprs
    )


def length_ratios(sessions: DataFrame) -> DataFrame:
    """Return a single row with the session count and the fraction of sessions in each bucket."""
    return counts_to_ratios(sessions.agg(*bucket_count_exprs()))
