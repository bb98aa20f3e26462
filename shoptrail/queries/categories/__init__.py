"""Click, order and payment metrics by category."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import categories
from shoptrail.plans import result_tables, stored_requests
from shoptrail.queries.defaults import (
    load_cohort_and_actions,
    create_workspace,
    with_task_id,
)
from shoptrail.runtime import checkpoint
from shoptrail.sources.tables import FolderTables


def _session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort_sessions, actions = load_cohort_and_actions(spark, data_dir)
    return categories.count_by_session_and_category(actions, cohort_sessions)


def _cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.sum_category_counts(_session_counts(spark, data_dir))


def top10_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's top ten categories, ranked by clicks, then orders, then payments."""
    return with_task_id(categories.top_categories(_cohort_totals(spark, data_dir)))


def top10_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by clicks for each of the cohort's top ten categories."""
    counts = checkpoint(_session_counts(spark, data_dir))
    return with_task_id(
        categories.top_sessions(counts, categories.sum_category_counts(counts))
    )


def top_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per cohort session for each of the top ten categories."""
    counts = checkpoint(_session_counts(spark, data_dir))
    return categories.top_category_clicks(
        counts, categories.sum_category_counts(counts)
    )


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's clicks, orders, payments and payments per click for each category with activity."""
    return _cohort_totals(spark, data_dir).selectExpr(
        "*", "try_divide(payCount, clickCount) AS pay_per_click"
    )


def active_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that the cohort clicked, ordered or paid for."""
    return _cohort_totals(spark, data_dir).select("categoryid")


def category_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's click count for each category with at least one click."""
    return (
        _cohort_totals(spark, data_dir)
        .select("categoryid", "clickCount")
        .where("clickCount > 0")
    )


def category_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's ordered units for each category with at least one order."""
    return (
        _cohort_totals(spark, data_dir)
        .select("categoryid", "orderCount")
        .where("orderCount > 0")
    )


def category_pay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's paid units for each category with at least one payment."""
    return (
        _cohort_totals(spark, data_dir)
        .select("categoryid", "payCount")
        .where("payCount > 0")
    )


def top_categories_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten categories for each valid stored request."""
    workspace = create_workspace(spark, data_dir)
    stored_requests.run_all_category_rankings(workspace)
    return workspace.results.read(result_tables.CATEGORY_RANKING)


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten categories across all visitors, with their previous-day rank."""
    return categories.daily_top_categories(FolderTables(spark, data_dir).actions())
