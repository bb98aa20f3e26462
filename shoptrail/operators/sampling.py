"""Stratified sampling of sessions for review, allocated equally across days and proportionally across a day's hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, xxhash64

from shoptrail.functions import clock
from shoptrail.functions.labels import join_with_commas
from shoptrail.operators.actions import ACTION_SALT_EXPR
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.operators.skew import lookup_join, top_n_per_group
from shoptrail.runtime import checkpoint

SAMPLE_SIZE = 100
SAMPLE_SEED = 42
STRATUM_COLUMNS = ["day", "hour"]


def _with_stratum(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {"day": clock.day("start_time"), "hour": clock.hour("start_time")}
    )


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions by start day and hour."""
    return (
        _with_stratum(sessions)
        .groupBy(*STRATUM_COLUMNS)
        .agg(expr("count(*) AS hour_sessions"))
    )


def sample_quotas(
    sessions: DataFrame, sizes: Sequence[int] = (SAMPLE_SIZE,)
) -> DataFrame:
    """Compute the number of sessions to sample from each hour, for each sample size.

    An hour's quota is its share of the daily allocation, rounded down, plus one, capped at its session count.
    Every hour with a session is therefore represented, and the sample can exceed its nominal size.
    """
    hourly_counts = sessions_per_hour(sessions)
    day_count = hourly_counts.agg(expr("count(DISTINCT day)")).scalar()
    return (
        hourly_counts.withColumn("days", day_count)
        .selectExpr("*", "sum(hour_sessions) OVER (PARTITION BY day) AS day_sessions")
        .withColumn("sample_size", explode(lit(list(sizes))))
        .selectExpr(
            "sample_size",
            *STRATUM_COLUMNS,
            "hour_sessions",
            "day_sessions",
            "sample_size div days AS per_day"
        )
        .selectExpr(
            "*",
            "least(hour_sessions, floor(hour_sessions / day_sessions * per_day) + 1) AS quota",
        )
    )


def sample_sessions(
    sessions: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each hour's quota without replacement, returning (session_id, draw) with ``draw`` numbered per hour.

    Sessions are ordered by a seeded hash of their id, so the sample is unaffected by row order or task retries.
    """
    hashed_sessions = _with_stratum(sessions).select(
        *STRATUM_COLUMNS,
        "session_id",
        xxhash64(lit(seed), "session_id").alias("ticket")
    )
    # No quota exceeds size + 1, and a constant limit lets each map task prune rows before the shuffle.
    candidates = top_n_per_group(
        hashed_sessions, STRATUM_COLUMNS, ["ticket", "session_id"], size + 1, "draw"
    )
    return (
        candidates.join(sample_quotas(sessions, [size]), STRATUM_COLUMNS)
        .where("draw <= quota")
        .select("session_id", "draw")
    )


def extract_sample(
    sessions: DataFrame,
    actions: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample ``sessions`` and return each sampled session's start time, search keywords and clicked categories.

    The lists are aggregated after sampling, so only the actions of sampled sessions are shuffled.
    """
    sampled_sessions = checkpoint(sample_sessions(sessions, size, seed))
    summaries = summarize_sessions(
        lookup_join(actions, sampled_sessions, "session_id", ACTION_SALT_EXPR),
        by=["draw"],
    )
    return summaries.select(
        clock.hour_key("start_time").alias("date_hour"),
        "draw",
        expr("session_id AS sessionid"),
        clock.format_timestamp("start_time").alias("startTime"),
        join_with_commas("search_keywords").alias("searchKeywords"),
        join_with_commas("click_category_ids").alias("clickCategoryIds"),
    )
