"""Queries that filter sessions by user attributes, search keywords and clicked categories."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sessions
from shoptrail.operators.actions import serialize_id_lists
from shoptrail.queries.defaults import (
    NARROW_COHORT,
    DEFAULT_REQUEST,
    load_cohort_and_actions,
)
from shoptrail.request import Cohort
from shoptrail.sources.tables import FolderTables


def _load_cohort_sessions(
    spark: SparkSession, data_dir: str, cohort: Cohort
) -> DataFrame:
    sessions_df, _ = load_cohort_and_actions(spark, data_dir, cohort)
    return sessions_df


def sessions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions of known users joined with their user attributes, before any cohort filter."""
    return _load_cohort_sessions(spark, data_dir, Cohort())


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sessions by an inclusive user age range."""
    return _load_cohort_sessions(
        spark, data_dir, Cohort(NARROW_COHORT.start_age, NARROW_COHORT.end_age)
    )


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose user has both a listed profession and a listed home city."""
    return _load_cohort_sessions(
        spark,
        data_dir,
        Cohort(professionals=NARROW_COHORT.professionals, cities=NARROW_COHORT.cities),
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sessions by the user's sex."""
    return _load_cohort_sessions(spark, data_dir, Cohort(sex=NARROW_COHORT.sex))


def filter_any_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that searched for any listed keyword and clicked any listed category."""
    return _load_cohort_sessions(
        spark,
        data_dir,
        Cohort(
            keywords=NARROW_COHORT.keywords, category_ids=NARROW_COHORT.category_ids
        ),
    )


def cohort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that match all six filters."""
    return _load_cohort_sessions(spark, data_dir, NARROW_COHORT)


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all actions of the cohort's sessions for downstream analysis."""
    tables = FolderTables(spark, data_dir)
    actions = tables.actions(DEFAULT_REQUEST.session_days)
    return serialize_id_lists(
        sessions.cohort_actions(
            actions, tables.read("user_info"), DEFAULT_REQUEST.cohort
        )
    )
