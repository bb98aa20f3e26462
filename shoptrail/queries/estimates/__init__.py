"""Approximate aggregations using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.runtime import materialize_to_parquet
from shoptrail.sources.tables import FolderTables


def approx_visitors_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist sketches per area and day, then estimate distinct users and sessions by day, week and overall."""
    tables = FolderTables(spark, data_dir)
    daily_sketches = sketches.daily_visitor_sketches(
        tables.actions(), tables.read("city_info")
    )
    return sketches.roll_up_visitors(
        materialize_to_parquet(daily_sketches, "daily-visitors")
    )


def approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct users who clicked each ad."""
    return sketches.ad_reach(FolderTables(spark, data_dir).clicks())


def approx_ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users who clicked both ads for each pair of the top twenty ads."""
    return sketches.audience_overlap(FolderTables(spark, data_dir).clicks())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of session duration and depth."""
    return sketches.session_quantiles(
        summarize_sessions(FolderTables(spark, data_dir).actions())
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.1% of all clicks."""
    return sketches.frequent_products(FolderTables(spark, data_dir).actions())
