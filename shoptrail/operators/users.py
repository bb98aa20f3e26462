"""Activity and retention of signed-in users. Actions are attributed by their own user id, not the session's."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators.actions import IS_PAYMENT, ACTION_TYPES, action_type_counts


def user_activity(actions: DataFrame) -> DataFrame:
    """Compute each active user's sessions, active days, actions by type, and first, last and last payment times."""
    daily_sessions = (
        actions.where("user_id IS NOT NULL")
        .groupBy("user_id", "session_id", "date")
        .agg(
            *action_type_counts(),
            expr("min(action_time) AS first_seen"),
            expr("max(action_time) AS last_seen"),
            expr(f"max(if({IS_PAYMENT}, action_time, NULL)) AS last_payment"),
        )
    )
    return daily_sessions.groupBy("user_id").agg(
        expr("count(DISTINCT session_id) AS sessions"),
        expr("count(DISTINCT date) AS active_days"),
        *(expr(f"sum({action_type}) AS {action_type}") for action_type in ACTION_TYPES),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
        expr("max(last_payment) AS last_payment"),
    )


def activity_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return `user_activity` metrics and the most clicked category for every user, including inactive users."""
    top_categories = (
        actions.where("user_id IS NOT NULL AND click_category_id IS NOT NULL")
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(
            expr(
                "min_by(click_category_id, struct(-count, click_category_id)) AS top_category"
            )
        )
    )
    profiles = users.select("user_id").join(user_activity(actions), "user_id", "left")
    return profiles.fillna(0, ["sessions", "active_days", *ACTION_TYPES]).join(
        top_categories, "user_id", "left"
    )


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week (Monday to Sunday)."""
    user_weeks = (
        actions.where("user_id IS NOT NULL")
        .selectExpr("user_id", "trunc(date, 'week') AS week")
        .distinct()
    )
    retained_counts = (
        user_weeks.selectExpr(
            "week", "min(week) OVER (PARTITION BY user_id) AS first_week"
        )
        .groupBy(
            "first_week", expr("int(datediff(week, first_week) div 7) AS weeks_later")
        )
        .agg(expr("count(*) AS users"))
    )
    cohorts = retained_counts.selectExpr(
        "*", "max(users) OVER (PARTITION BY first_week) AS cohort_users"
    )
    return cohorts.selectExpr("*", "users / cohort_users AS retention")


def rolling_active_users(
    actions: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct users over each trailing window, for every date with activity.

    To avoid double counting, a user is counted only through their most recent active date. Each active date
    becomes an interval that lasts until the user's next one, capped at the longest window. User counts are
    pre-aggregated by interval before being exploded into dates.
    """
    window = "OVER (PARTITION BY user_id ORDER BY date)"
    user_days = (
        actions.where("user_id IS NOT NULL").select("user_id", "date").distinct()
    )
    intervals = user_days.selectExpr(
        "date",
        f"least(datediff(lead(date) {window}, date), {max(window_days)}) AS latest_for",
        f"lag(date) {window} IS NULL AS is_new",
    )
    return (
        intervals.groupBy("date", "latest_for", "is_new")
        .agg(expr("count(*) AS users"))
        .selectExpr("*", "explode(sequence(0, latest_for - 1)) AS age")
        .groupBy(expr("date_add(date, age) AS date"))
        .agg(
            *(
                expr(f"sum(if(age < {num_days}, users, 0)) AS users_{num_days}d")
                for num_days in window_days
            ),
            expr("sum(if(age = 0 AND is_new, users, 0)) AS new_users"),
            expr("min(age) = 0 AS active"),
        )
        .where("active")
        .drop("active")
    )
