"""Command-line interface: ``python -m shoptrail <command>`` or ``spark-submit shoptrail/__main__.py <command>``."""

import argparse
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.operators.bans import BAN_THRESHOLD
from shoptrail.operators.sampling import SAMPLE_SEED, SAMPLE_SIZE
from shoptrail.plans import reports, stored_requests, warehouse
from shoptrail.plans.workspace import Workspace
from shoptrail.queries.definitions import discover_queries
from shoptrail.request import InvalidRequestError
from shoptrail.runtime import build_session
from shoptrail.schemas import SchemaMismatchError
from shoptrail.sinks.database import Database
from shoptrail.sinks.parquet_tables import AppendOnlySink
from shoptrail.sinks.results import DatabaseResultStore, ParquetResultStore
from shoptrail.sources.streams import read_kafka_stream
from shoptrail.sources.tables import (
    CatalogTables,
    FolderTables,
    PreparedTables,
    standard_cities,
)
from shoptrail.streaming import action_feeds, ad_feeds, ad_tables
from shoptrail.streaming.ad_job import LIVE_INTERVAL, STANDARD_REPORTS, AdJob

PASSWORD_ENV_VAR = "SHOPTRAIL_JDBC_PASSWORD"

FEEDS = {
    "click-archive": ad_feeds.ClickArchive,
    "dead-letters": ad_feeds.DeadLetters,
    "city-totals": ad_feeds.RunningCityTotalsJob,
    "minute-trend": ad_feeds.RunningMinuteTrend,
    "unique-clicks": ad_feeds.UniqueClicks,
    "rolling-hour": ad_feeds.RollingHour,
    "closing-days": ad_feeds.ClosingDayTotals,
    "session-summaries": action_feeds.LiveSessionSummaries,
    "category-board": action_feeds.LiveCategoryBoard,
    "page-conversion": action_feeds.LivePageConversion,
    "order-matches": action_feeds.LiveOrderMatches,
}

Options = argparse.Namespace


def _database(spark: SparkSession, options: Options) -> Database | None:
    if not options.jdbc_url:
        return None
    credentials = (
        {"password": os.environ[PASSWORD_ENV_VAR]}
        if PASSWORD_ENV_VAR in os.environ
        else {}
    )
    return Database(
        spark, options.jdbc_url, {**dict(options.jdbc_option), **credentials}
    )


def _build_workspace(spark: SparkSession, options: Options) -> Workspace:
    database = _database(spark, options)
    tables = (
        FolderTables(spark, options.input)
        if options.input
        else CatalogTables(spark, options.catalog)
    )
    return Workspace(
        (
            PreparedTables(tables, options.typed_actions)
            if options.typed_actions
            else tables
        ),
        (
            DatabaseResultStore(database)
            if database
            else ParquetResultStore(spark, options.output)
        ),
        ParquetResultStore(spark, f"{options.output}/quarantine"),
    )


def _run_load(spark: SparkSession, options: Options) -> None:
    """Load the batch jobs' inputs into catalog tables, overwriting existing ones."""
    source = FolderTables(spark, options.input)
    catalog = CatalogTables(spark, options.catalog)
    optional_tables = filter(source.exists, ("city_info", "analysis_task"))
    if options.location:
        if not options.catalog:
            raise InvalidRequestError(
                "--location is where a new database goes, so it needs --catalog"
            )
        catalog.create_database(options.location)
    warehouse.load_warehouse(
        source, catalog, [*warehouse.WAREHOUSE_TABLES, *optional_tables]
    )


def _run_normalize(spark: SparkSession, options: Options) -> None:
    """Validate and cast the action log once, writing <output>/actions for use with --typed-actions."""
    workspace = Workspace.in_folders(spark, options.input, options.output)
    warehouse.store_typed_actions(workspace, f"{options.output}/actions")


def _run_sessions(spark: SparkSession, options: Options) -> None:
    """Write a cohort's session distribution, session sample, top categories and top sessions."""
    sample_kwargs = {"sample_size": options.sample_size, "seed": options.seed}
    print(
        reports.run_session_report(
            _build_workspace(spark, options),
            options.params,
            options.task_id,
            **sample_kwargs,
        )
    )


def _run_session_shares(spark: SparkSession, options: Options) -> None:
    """Write only a cohort's session distribution, computed from daily partial aggregates."""
    print(
        reports.run_session_shares(
            _build_workspace(spark, options), options.params, options.task_id
        )
    )


def _run_pages(spark: SparkSession, options: Options) -> None:
    """Write the conversion rates along a page path."""
    print(
        reports.run_page_report(
            _build_workspace(spark, options), options.params, options.task_id
        )
    )


def _run_areas(spark: SparkSession, options: Options) -> None:
    """Write each area's most clicked products."""
    cities = standard_cities(spark) if options.standard_cities else None
    print(
        reports.run_area_report(
            _build_workspace(spark, options),
            options.params,
            options.task_id,
            cities=cities,
        )
    )


def _run_requests(spark: SparkSession, options: Options) -> None:
    """Process every request in the task table."""
    workspace = _build_workspace(spark, options)
    stored_requests.run_all_session_ratios(workspace)
    stored_requests.run_all_category_rankings(workspace)
    stored_requests.run_all_page_conversions(workspace)


def _run_ads(spark: SparkSession, options: Options) -> None:
    """Run the ad job on a Kafka topic, or on the ad log in the input folder."""
    if not options.topic and not options.input:
        raise InvalidRequestError("the ad job needs --topic or --input")
    ad_reports = [
        *STANDARD_REPORTS,
        ad_tables.AD_LAST_HOUR,
        *([ad_tables.ACCEPTED_CLICKS] if options.keep_clicks else []),
    ]
    job = AdJob(
        spark,
        options.output,
        _database(spark, options),
        reports=ad_reports,
        threshold=options.threshold,
    )
    if options.input:
        job.load_opening_state(FolderTables(spark, options.input))
    if options.topic:
        job.start(
            read_kafka_stream(spark, options.servers, options.topic),
            interval=options.interval,
        ).awaitTermination()
    elif options.backfill:
        job.backfill(FolderTables(spark, options.input), options.backfill)
    else:
        job.follow(options.input, options.interval).awaitTermination()


def _run_feed(spark: SparkSession, options: Options) -> None:
    """Run one of the additional streaming jobs, processing new logs as they arrive in the input folder."""
    FEEDS[options.name](spark, options.output).follow(
        options.input, options.interval
    ).awaitTermination()


def _run_changes(spark: SparkSession, options: Options) -> None:
    """Publish running totals and their change feed from the clicks accepted by 'ads --keep-clicks'."""
    accepted_df = AppendOnlySink(
        spark, options.ad_job, ad_tables.ACCEPTED_CLICKS
    ).stream()
    ad_feeds.AcceptedTotalsJob(spark, options.output).start(
        accepted_df, interval=options.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and show or write its result."""
    result_df = discover_queries()[options.name](spark, options.input)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _read_json_arg(text: str) -> str:
    return Path(text[1:]).read_text("utf-8") if text.startswith("@") else text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics for an online shop."
    )
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **setting_kwargs)
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--input", required=True, help="folder of <table>.parquet inputs"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        required=True,
        help="folder for results, quarantined rows and progress",
    )
    output_args.add_argument(
        "--jdbc-url",
        help=f"keep the results in this database; password in ${PASSWORD_ENV_VAR}",
    )
    output_args.add_argument(
        "--jdbc-option", help="a JDBC option, such as user=reports", **setting_kwargs
    )

    batch_args = argparse.ArgumentParser(add_help=False)
    source_group = batch_args.add_mutually_exclusive_group()
    source_group.add_argument("--input", help="folder of <table>.parquet inputs")
    source_group.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="catalog database of the inputs; default: the current",
    )
    batch_args.add_argument(
        "--typed-actions",
        metavar="PATH",
        help="read the actions that 'normalize' wrote",
    )

    report_args = argparse.ArgumentParser(add_help=False)
    report_args.add_argument(
        "--params",
        required=True,
        type=_read_json_arg,
        help="the request as JSON, or @FILE",
    )
    report_args.add_argument("--task-id", help="default: a new random id")

    load = add_command("load", _run_load, input_args)
    load.add_argument(
        "--catalog", metavar="DATABASE", help="default: the current database"
    )
    load.add_argument(
        "--location", help="create the database in this folder, unless it exists"
    )

    normalize = add_command("normalize", _run_normalize, input_args)
    normalize.add_argument(
        "--output",
        required=True,
        help="folder for the typed table and the quarantined rows",
    )

    sessions = add_command(
        "sessions", _run_sessions, batch_args, output_args, report_args
    )
    sessions.add_argument("--sample-size", type=int, default=SAMPLE_SIZE)
    sessions.add_argument("--seed", type=int, default=SAMPLE_SEED)
    add_command(
        "session-shares", _run_session_shares, batch_args, output_args, report_args
    )
    add_command("pages", _run_pages, batch_args, output_args, report_args)
    areas = add_command("areas", _run_areas, batch_args, output_args, report_args)
    areas.add_argument(
        "--standard-cities",
        action="store_true",
        help="use the ten built-in cities, not city_info",
    )
    add_command("requests", _run_requests, batch_args, output_args)

    ads = add_command("ads", _run_ads, output_args)
    ads.add_argument(
        "--input",
        help="folder with the opening state and, unless --topic is given, the ad log",
    )
    mode_group = ads.add_mutually_exclusive_group()
    mode_group.add_argument("--topic", help="Kafka topic")
    mode_group.add_argument(
        "--backfill",
        type=int,
        metavar="SLICES",
        help="replay the stored log in batches, then stop",
    )
    ads.add_argument(
        "--servers", default="localhost:9092", help="Kafka bootstrap servers"
    )
    ads.add_argument("--interval", default=LIVE_INTERVAL)
    ads.add_argument("--threshold", type=int, default=BAN_THRESHOLD)
    ads.add_argument(
        "--keep-clicks", action="store_true", help="also store every accepted click"
    )

    changes = add_command("changes", _run_changes)
    changes.add_argument("--ad-job", required=True, help="the --output of the ad job")
    changes.add_argument(
        "--output", required=True, help="folder for the totals, the feed and progress"
    )
    changes.add_argument(
        "--interval", help="such as '5 seconds'; default: catch up and stop"
    )

    feed = add_command("feed", _run_feed, input_args)
    feed.add_argument("name", choices=FEEDS)
    feed.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    feed.add_argument(
        "--interval", help="such as '5 seconds'; default: catch up and stop"
    )

    query = add_command("query", _run_query, input_args)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--output", help="new folder for the result as Parquet")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    try:
        options.run(
            build_session(f"shoptrail {options.command}", settings=dict(options.conf)),
            options,
        )
    except (InvalidRequestError, SchemaMismatchError) as error:
        parser.exit(2, f"shoptrail: {error}\n")
