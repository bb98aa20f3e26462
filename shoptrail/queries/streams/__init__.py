"""Queries that run the additional streaming jobs until they catch up with the logs and return their output."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries.defaults import (
    REPLAY_SLICES,
    DEFAULT_REQUEST,
    read_live_ad_log,
    get_live_folder,
    get_live_seconds,
)
from shoptrail.runtime import new_work_folder
from shoptrail.sources.tables import FolderTables
from shoptrail.streaming import action_feeds, ad_feeds
from shoptrail.streaming.job import StreamJob, run_for

Job = TypeVar("Job", bound=StreamJob)

INGEST_INTERVAL = "1 second"


def _run_until_caught_up(
    job_class: type[Job], spark: SparkSession, data_dir: str
) -> Job:
    job = job_class(spark, new_work_folder(spark, job_class.__name__))
    job.follow(data_dir).awaitTermination()
    return job


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw ad log records exactly once for a set duration and return all records received so far."""
    job = ad_feeds.RawIngestJob(spark, get_live_folder(spark, "landing"))
    run_for(
        job.start(read_live_ad_log(spark, data_dir), interval=INGEST_INTERVAL),
        get_live_seconds(spark),
    )
    return job.read()


def parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of parsed, typed clicks with their reporting keys."""
    return _run_until_caught_up(ad_feeds.ClickArchive, spark, data_dir).read()


def ad_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed ad log records with their rejection reasons."""
    return _run_until_caught_up(ad_feeds.DeadLetters, spark, data_dir).read()


def stream_ad_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per minute and ad in the state store, including clicks from blacklisted users."""
    return _run_until_caught_up(ad_feeds.RunningMinuteTrend, spark, data_dir).read()


def stream_ad_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks whose log line was sent more than once."""
    return _run_until_caught_up(ad_feeds.UniqueClicks, spark, data_dir).read()


def stream_ad_stat_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per day, location and ad, finalized one day after the day ends, and clicks that arrived too late."""
    job = ad_feeds.ClosingDayTotals(spark, new_work_folder(spark, "closing-days"))
    job.backfill(FolderTables(spark, data_dir), REPLAY_SLICES)
    return job.read()


def stream_ad_rolling_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ad's clicks over a 60-minute window that slides every minute."""
    return _run_until_caught_up(ad_feeds.RollingHour, spark, data_dir).read()


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session summaries, updated incrementally as actions arrive."""
    return _run_until_caught_up(
        action_feeds.LiveSessionSummaries, spark, data_dir
    ).read()


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily conversion along the checkout path, corrected for late-arriving actions."""
    return _run_until_caught_up(action_feeds.LivePageConversion, spark, data_dir).read(
        DEFAULT_REQUEST.page_path
    )


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories for each hour."""
    return _run_until_caught_up(action_feeds.LiveCategoryBoard, spark, data_dir).read()


def stream_ad_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both streams to find orders placed within 30 minutes of the same user's ad click."""
    return _run_until_caught_up(action_feeds.LiveOrderMatches, spark, data_dir).read()
