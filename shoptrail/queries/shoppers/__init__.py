"""Shopper analytics queries over the full action log: traffic, search, purchases and retention."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import attribution, graphs, products, traffic, users
from shoptrail.sources.tables import FolderTables


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type, sessions and users for each hour."""
    return traffic.hourly_traffic(FolderTables(spark, data_dir).actions())


def session_stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit length, depth and payment rate across sex, age band, profession and home city."""
    tables = FolderTables(spark, data_dir)
    return traffic.stats_by_segment(tables.actions(), tables.read("user_info"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's sessions at each funnel stage: search, click, order and payment."""
    return traffic.purchase_funnel(FolderTables(spark, data_dir).actions())


def split_sessions_by_idle_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits on a 30-minute inactivity gap, so open tabs do not inflate visit length."""
    return traffic.split_by_idle_gap(FolderTables(spark, data_dir).actions())


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions with over 300 actions, or over 30 in a minute, which distort the rankings."""
    return traffic.detect_crawler_sessions(FolderTables(spark, data_dir).actions())


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure keyword performance by attributing each click to its session's last search within 30 minutes."""
    return attribution.attribute_clicks_to_searches(
        FolderTables(spark, data_dir).actions()
    )


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered products that were not paid for within 30 minutes, for reminders and loss reports."""
    return attribution.find_unpaid_orders(FolderTables(spark, data_dir).actions())


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, ordered units and paid units per product, including inactive and uncatalogued products."""
    tables = FolderTables(spark, data_dir)
    return products.product_conversion(tables.actions(), tables.read("product_info"))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products that most often appear in the same order."""
    return products.ordered_together(FolderTables(spark, data_dir).actions())


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, of any size, of categories that are ordered together."""
    return products.frequent_category_sets(FolderTables(spark, data_dir).actions())


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the graph of click-to-click transitions."""
    return graphs.product_click_rank(FolderTables(spark, data_dir).actions())


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity profile per account, for use in cohort and audience selection."""
    tables = FolderTables(spark, data_dir)
    return users.activity_profiles(tables.actions(), tables.read("user_info"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who return in each week after they were first seen."""
    return users.weekly_retention(FolderTables(spark, data_dir).actions())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return users.rolling_active_users(FolderTables(spark, data_dir).actions())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared sessions to find other accounts of users blacklisted for ad clicks."""
    tables = FolderTables(spark, data_dir)
    return graphs.find_linked_accounts(tables.actions(), tables.read("prior_blacklist"))
