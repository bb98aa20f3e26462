"""Hourly traffic, segment statistics, purchase funnels, sessionization and crawler detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.functions import clock
from shoptrail.functions.labels import age_band
from shoptrail.operators.actions import IS_PAYMENT, ACTION_TYPES, action_type_counts
from shoptrail.operators.sessions import join_user_attributes
from shoptrail.operators.timelines import count_funnel_steps, with_rolling_sums
from shoptrail.runtime import materialize_to_parquet

IDLE_GAP_SECONDS = 1800
FUNNEL_STAGES = ("searched", "clicked", "ordered", "paid")


def hourly_traffic(actions: DataFrame) -> DataFrame:
    """Count actions by type, active sessions, active users and session starts per hour of action time."""
    actions_with_hour = actions.withColumn(
        "hour", clock.period_start("action_time", clock.HOUR)
    )
    activity = (
        actions_with_hour.groupBy("hour", "session_id", "user_id")
        .agg(expr("count(*) AS actions"), *action_type_counts())
        .groupBy("hour")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in ("actions", *ACTION_TYPES)),
            expr("count(DISTINCT session_id) AS sessions"),
            expr("count(DISTINCT user_id) AS users"),
        )
    )
    session_starts = actions_with_hour.groupBy("session_id").agg(
        expr("min(hour) AS hour")
    )
    start_counts = session_starts.groupBy("hour").agg(
        expr("count(*) AS started_sessions")
    )
    hourly_stats = activity.join(start_counts, "hour", "left").fillna(0)
    return hourly_stats.withColumn("hour", clock.hour_key("hour")).withColumnRenamed(
        "hour", "date_hour"
    )


def stats_by_segment(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute known users' average visit length, step length and payment rate by sex, profession, city and age band."""
    sessions = actions.groupBy("session_id").agg(
        expr("min(user_id) AS user_id"),
        expr(
            "unix_seconds(max(action_time)) - unix_seconds(min(action_time)) AS seconds"
        ),
        expr("count(*) AS steps"),
        expr(f"max(int({IS_PAYMENT})) AS paid"),
    )
    user_totals = sessions.groupBy("user_id").agg(
        expr("count(*) AS visits"),
        *(expr(f"sum({name}) AS {name}") for name in ("seconds", "steps", "paid")),
    )
    dimensions = ("sex", "professional", "city", "age_band")
    stack_args = ", ".join(
        f"'{name}', coalesce(nullif({name}, ''), 'unknown')" for name in dimensions
    )
    return (
        join_user_attributes(user_totals, users)
        .withColumn("age_band", age_band("age"))
        .selectExpr(
            "*",
            f"stack({len(dimensions) + 1}, {stack_args}, 'all', 'all') AS (dimension, segment)",
        )
        .groupBy("dimension", "segment")
        .agg(
            expr("sum(visits) AS sessions"),
            expr("count(*) AS users"),
            expr("sum(double(seconds)) / sum(visits) AS avg_visit_length"),
            expr("sum(steps) / sum(visits) AS avg_step_length"),
            expr("sum(paid) / sum(visits) AS paid_share"),
        )
    )


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel stage (search, click, order, pay) by session start date.

    Events within the same second are processed in funnel order, so one action can complete multiple stages.
    """
    stage_exprs = ", ".join(
        f"if({condition}, {stage}, NULL)"
        for stage, condition in enumerate(ACTION_TYPES.values())
    )
    # Include plain page views as stage -1, because they can determine the session's start time.
    page_view_expr = f"if({' OR '.join(ACTION_TYPES.values())}, NULL, -1)"
    events = actions.selectExpr(
        "session_id",
        "action_time",
        f"explode(array({stage_exprs}, {page_view_expr})) AS stage",
    )
    events = events.where("stage IS NOT NULL")
    progress = count_funnel_steps(
        events, "session_id", "action_time", "stage", range(len(ACTION_TYPES))
    )
    return progress.groupBy(clock.day("start_time").alias("day")).agg(
        expr("count(*) AS sessions"),
        *(
            expr(f"count_if(reached > {stage}) AS {name}")
            for stage, name in enumerate(FUNNEL_STAGES)
        ),
    )


def split_by_idle_gap(
    actions: DataFrame, gap_seconds: int = IDLE_GAP_SECONDS
) -> DataFrame:
    """Split each session into numbered visits wherever inactivity exceeds ``gap_seconds``.

    A split cannot occur within a time slice of ``gap_seconds``, so actions are pre-aggregated per slice
    and only the slices' first and last timestamps need sorting.
    """
    slices = actions.groupBy(
        "session_id", clock.tick("action_time", gap_seconds).alias("slice")
    ).agg(
        expr("min(action_time) AS earliest"),
        expr("max(action_time) AS latest"),
        expr("count(*) AS steps"),
    )
    window = "OVER (PARTITION BY session_id ORDER BY earliest)"
    return (
        slices.selectExpr(
            "*", f"unix_seconds(earliest) - unix_seconds(lag(latest) {window}) AS idle"
        )
        .selectExpr("*", f"1 + count_if(idle > {gap_seconds}) {window} AS visit_no")
        .groupBy("session_id", "visit_no")
        .agg(
            expr("min(earliest) AS start_time"),
            expr("max(latest) AS end_time"),
            expr(
                "unix_seconds(max(latest)) - unix_seconds(min(earliest)) AS visit_length"
            ),
            expr("sum(steps) AS step_length"),
        )
    )


def peak_actions(actions: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each session's maximum action count in any sliding window of ``window_seconds``."""
    counts_per_second = actions.groupBy(
        "session_id", expr("unix_seconds(action_time) AS second")
    ).count()
    rolling_counts = with_rolling_sums(
        counts_per_second, ["session_id"], "second", window_seconds, {"recent": "count"}
    )
    return rolling_counts.groupBy("session_id").agg(expr("max(recent) AS peak_actions"))


def detect_crawler_sessions(
    actions: DataFrame, max_actions: int = 300, max_per_minute: int = 30
) -> DataFrame:
    """Return sessions that exceed the total or per-minute action threshold, with their share of all actions."""
    actions = materialize_to_parquet(
        actions.select("session_id", "user_id", "page_id", "action_time"), "views"
    )
    session_stats = actions.groupBy("session_id").agg(
        expr("min(user_id) AS user_id"),
        expr("count(*) AS actions"),
        expr("count(DISTINCT page_id) AS pages"),
    )
    flagged = session_stats.join(peak_actions(actions), "session_id").where(
        f"actions > {max_actions} OR peak_actions > {max_per_minute}"
    )
    share = col("actions") / actions.selectExpr("count(*)").scalar()
    return flagged.select(
        "session_id",
        "user_id",
        "actions",
        "peak_actions",
        "pages",
        share.alias("action_share"),
    )
