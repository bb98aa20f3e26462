"""Page navigation and conversion queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import graphs, pages
from shoptrail.plans import reports, result_tables, stored_requests
from shoptrail.queries.defaults import DEFAULT_REQUEST, TASK_ID, create_workspace
from shoptrail.sources.tables import FolderTables


def _load_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.build_page_transitions(
        pages.page_views(FolderTables(spark, data_dir).actions(DEFAULT_REQUEST.days))
    )


def page_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page report for the checkout path and return its stored results."""
    workspace = create_workspace(spark, data_dir)
    task_id = reports.run_page_report(workspace, DEFAULT_REQUEST.to_json(), TASK_ID)
    return workspace.results.read(result_tables.PAGE_SPLIT_RATIO, task_id)


def page_conversion_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return conversion rates for each valid stored request, using its own date range and page path."""
    workspace = create_workspace(spark, data_dir)
    stored_requests.run_all_page_conversions(workspace)
    return workspace.results.read(result_tables.PAGE_CONVERSION)


def page_split_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition count and conversion rate for each step of the checkout path."""
    return pages.path_conversion(
        _load_page_transitions(spark, data_dir), DEFAULT_REQUEST.page_path
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's page-to-page transitions with their start times."""
    return _load_page_transitions(spark, data_dir).where("to_page IS NOT NULL")


def flow_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions that match a step of the checkout path."""
    return pages.filter_path_transitions(
        _load_page_transitions(spark, data_dir), DEFAULT_REQUEST.page_path
    )


def entry_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions on the first page of the checkout path."""
    return pages.count_entry_page_views(
        FolderTables(spark, data_dir).actions(DEFAULT_REQUEST.days),
        DEFAULT_REQUEST.page_path,
    )


def ordered_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each page of the checkout path in order, allowing other pages in between."""
    return pages.ordered_funnel(
        FolderTables(spark, data_dir).actions(DEFAULT_REQUEST.days),
        DEFAULT_REQUEST.page_path,
    )


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct transitions between each pair of pages across the whole site."""
    return pages.transition_counts(FolderTables(spark, data_dir).actions())


def page_entry_exit_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits, bounces and dwell time for each page."""
    return pages.page_engagement_stats(FolderTables(spark, data_dir).actions())


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent four-page paths, as candidates for funnel analysis."""
    return pages.top_paths(FolderTables(spark, data_dir).actions())


def page_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of eventually reaching a payment from each page, based on observed transitions."""
    return graphs.payment_probability(FolderTables(spark, data_dir).actions())
