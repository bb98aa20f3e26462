"""Ingestion, validation and cleaning of the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions import clock
from shoptrail.operators import actions
from shoptrail.operators.ad_log import with_time_keys
from shoptrail.plans import warehouse
from shoptrail.plans.result_tables import REJECTED_ACTIONS
from shoptrail.queries.defaults import (
    DEFAULT_REQUEST,
    TASK_ID,
    WAREHOUSE_DATABASE,
    create_workspace,
)
from shoptrail.request import describe_requests
from shoptrail.runtime import new_work_folder
from shoptrail.sinks.merging import Delivery
from shoptrail.sinks.parquet_tables import ParquetTable
from shoptrail.sources.tables import CatalogTables, FolderTables


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the action, user and product tables in the catalog, and profile the loaded columns."""
    catalog = CatalogTables(spark, WAREHOUSE_DATABASE)
    catalog.create_database(new_work_folder(spark, "warehouse"))
    warehouse.load_warehouse(FolderTables(spark, data_dir), catalog)
    loaded_tables = {
        name: spark.table(catalog.full_name(name))
        for name in warehouse.WAREHOUSE_TABLES
    }
    return reduce(
        DataFrame.union,
        (warehouse.profile_columns(name, df) for name, df in loaded_tables.items()),
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw action log after validating its stored schema against the declared schema."""
    tables = FolderTables(spark, data_dir)
    tables.verify("user_visit_action")
    return tables.read("user_visit_action")


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid actions to a typed table partitioned by date, quarantine invalid ones, and return the table."""
    prepared = warehouse.store_typed_actions(
        create_workspace(spark, data_dir), new_work_folder(spark, "typed-actions")
    )
    return actions.serialize_id_lists(prepared.actions())


def action_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid actions and return them with their rejection reasons."""
    workspace = create_workspace(spark, data_dir)
    workspace.quarantine_actions(TASK_ID)
    return workspace.quarantine.read(REJECTED_ACTIONS, TASK_ID).drop("taskid")


def action_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated raw actions with their occurrence counts."""
    return warehouse.store_deduplicated_actions(
        FolderTables(spark, data_dir), new_work_folder(spark, "distinct-actions")
    )


def action_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, late and unmatched actions per date, which would distort or be excluded from reports."""
    return warehouse.audit_actions(FolderTables(spark, data_dir))


def late_action_refile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition actions by logged date, move late ones to their event date, and reconcile row counts per day."""
    table = ParquetTable(
        spark, new_work_folder(spark, "actions"), warehouse.ACTIONS_BY_DAY
    )
    table.replace(FolderTables(spark, data_dir).actions(), Delivery("load"))
    return warehouse.reassign_late_actions(table, Delivery("refile"))


def task_params_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored report request, returning its status and the reason if it is invalid."""
    return describe_requests(FolderTables(spark, data_dir).read("analysis_task"))


def filter_dates_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions within the request's date range, excluding both bounds, as used by the session reports."""
    return actions.serialize_id_lists(
        FolderTables(spark, data_dir).actions(DEFAULT_REQUEST.session_days)
    )


def filter_dates_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions within the request's date range, including both bounds, as used by the page and area reports."""
    return actions.serialize_id_lists(
        FolderTables(spark, data_dir).actions(DEFAULT_REQUEST.days)
    )


def time_bucket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action with the day, hour and minute bucket keys that reports group by."""
    actions_df = (
        FolderTables(spark, data_dir)
        .actions()
        .select("session_id", "page_id", "action_time")
    )
    return with_time_keys(actions_df, "action_time").withColumn(
        "action_time", clock.format_timestamp("action_time")
    )
