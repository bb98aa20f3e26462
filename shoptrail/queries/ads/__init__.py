"""Queries on the ad job's output tables after replaying the stored log, and batch analyses of that log."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.operators import attribution, bans
from shoptrail.queries.defaults import (
    REPLAY_SLICES,
    read_live_ad_log,
    get_live_folder,
    get_live_seconds,
    open_database,
)
from shoptrail.runtime import new_work_folder
from shoptrail.sinks.layout import TableLayout
from shoptrail.sources.tables import FolderTables
from shoptrail.streaming import ad_tables
from shoptrail.streaming.ad_feeds import AcceptedTotalsJob
from shoptrail.streaming.drill import simulate_crash_recovery
from shoptrail.streaming.job import run_for


def ad_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the ad job between two table writes, restart it, and count each table's rows and clicks by day."""
    job = simulate_crash_recovery(
        FolderTables(spark, data_dir), new_work_folder(spark, "ad-job")
    )
    dfs_by_spec = {
        ad_tables.AD_USER_CLICK_COUNT: job.user_counts.read(),
        ad_tables.AD_STAT: job.city_totals.read(),
        ad_tables.AD_PROVINCE_TOP3: job.province_leaders.read(),
        ad_tables.AD_CLICK_TREND: job.trend.read(),
    }
    labeled_dfs = (
        df.selectExpr(f"'{spec.name}' AS table_name", "date", "clickCount")
        for spec, df in dfs_by_spec.items()
    )
    grouped = reduce(DataFrame.union, labeled_dfs).groupBy("table_name", "date")
    blacklist_count = job.blacklist.read().selectExpr(
        f"'{ad_tables.AD_BLACKLIST.name}'", "'all'", "count(*)", "NULL"
    )
    return grouped.agg(
        expr("count(*) AS row_count"), expr("sum(clickCount) AS clicks")
    ).union(blacklist_count)


def ad_ban_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and clicks that the ban rule would block at each of six thresholds."""
    tables = FolderTables(spark, data_dir)
    prior_blacklist = tables.read("prior_blacklist")
    prior_counts = tables.read("prior_user_click_count")
    return bans.sweep_thresholds(
        tables.clicks(), prior_blacklist, prior_counts, (5, 10, 25, 50, 100, 200)
    )


def ad_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the user's last ad click within a one-hour lookback window."""
    tables = FolderTables(spark, data_dir)
    return attribution.attribute_payments_to_ads(tables.clicks(), tables.actions())
