"""The session report and its components: summaries, duration and depth distributions, and the review sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from shoptrail.operators import sampling, sessions
from shoptrail.plans import reports, result_tables, stored_requests
from shoptrail.queries.defaults import (
    DEFAULT_REQUEST,
    TASK_ID,
    load_cohort_and_actions,
    create_workspace,
    with_task_id,
)
from shoptrail.runtime import new_work_folder
from shoptrail.sources.tables import FolderTables


def session_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full session report and return its top sessions, enriched with metrics from its other three tables."""
    workspace = create_workspace(spark, data_dir)
    task_id = reports.run_session_report(workspace, DEFAULT_REQUEST.to_json(), TASK_ID)
    results = workspace.results
    top_categories = results.read(
        result_tables.TOP10_CATEGORY, task_id
    ).withColumnsRenamed(
        {
            "clickCount": "category_clicks",
            "orderCount": "category_orders",
            "payCount": "category_pays",
        }
    )
    cohort_size = (
        results.read(result_tables.SESSION_STAT_RATIO, task_id)
        .select("session_count")
        .scalar()
    )
    sample_row_count = (
        results.read(result_tables.SESSION_RANDOM_EXTRACT, task_id)
        .selectExpr("count(*)")
        .scalar()
    )
    return (
        results.read(result_tables.TOP10_SESSION, task_id)
        .join(top_categories, ["taskid", "categoryid"])
        .withColumns({"session_count": cohort_size, "sample_rows": sample_row_count})
    )


def session_ratio_from_partials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that computes bucket ratios from partial session summaries and return its stored result."""
    workspace = create_workspace(spark, data_dir)
    task_id = reports.run_session_shares(workspace, DEFAULT_REQUEST.to_json(), "task-2")
    return workspace.results.read(result_tables.SESSION_STAT_RATIO, task_id)


def session_ratio_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the session count and bucket ratios for each valid stored request."""
    workspace = create_workspace(spark, data_dir)
    stored_requests.run_all_session_ratios(workspace)
    return workspace.results.read(result_tables.SESSION_STAT_RATIO)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, start and end time, duration, depth, keywords and clicked categories."""
    return sessions.format_lists_as_text(
        sessions.summarize_sessions(FolderTables(spark, data_dir).actions())
    )


def session_stat_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of the cohort's sessions in each of the fifteen duration and depth buckets."""
    cohort_sessions, _ = load_cohort_and_actions(spark, data_dir)
    return with_task_id(sessions.length_ratios(cohort_sessions))


def session_length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's exact session counts, in total and per duration and depth bucket."""
    cohort_sessions, _ = load_cohort_and_actions(spark, data_dir)
    return sessions.length_histograms(cohort_sessions)


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's sessions in each of the nine duration buckets."""
    return (
        session_length_histograms(spark, data_dir)
        .where("measure = 'visit_length'")
        .drop("measure")
    )


def step_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's sessions in each of the six depth buckets."""
    return (
        session_length_histograms(spark, data_dir)
        .where("measure = 'step_length'")
        .drop("measure")
    )


def session_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort to Parquet and return the bucket counts observed during the write."""
    cohort_sessions, _ = load_cohort_and_actions(spark, data_dir)
    observed_df, observation = sessions.observe_buckets(cohort_sessions)
    observed_df.write.parquet(new_work_folder(spark, "cohort"))
    counts_map = create_map(
        *(lit(item) for metric in observation.get.items() for item in metric)
    )
    return spark.tvf.explode(counts_map).selectExpr(
        "key AS counter", "bigint(value) AS sessions"
    )


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's sessions by start date and hour."""
    cohort_sessions, _ = load_cohort_and_actions(spark, data_dir)
    return sampling.sessions_per_hour(cohort_sessions)


def sample_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly sampling quotas for a small and a large sample of the cohort's sessions."""
    cohort_sessions, _ = load_cohort_and_actions(spark, data_dir)
    return sampling.sample_quotas(cohort_sessions, sizes=(100, 5000))


def session_random_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the cohort's sessions, stratified by day and hour."""
    return with_task_id(
        sampling.extract_sample(*load_cohort_and_actions(spark, data_dir))
    )
