"""Jobs that load and clean the stored action log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from shoptrail.functions import clock
from shoptrail.operators.actions import audit_quality, count_duplicates
from shoptrail.plans.workspace import Workspace
from shoptrail.runtime import checkpoint, run_concurrently, small_tasks, tasks_sized_for
from shoptrail.schemas import TYPED_ACTIONS_SCHEMA
from shoptrail.sinks.merging import Delivery, ReplaceGroups, TableSpec
from shoptrail.sinks.parquet_tables import ParquetTable
from shoptrail.sources.tables import CatalogTables, PreparedTables, Tables

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info")
ACTIONS_BY_DAY = TableSpec(
    "actions", TYPED_ACTIONS_SCHEMA, ReplaceGroups("date"), partition="date"
)


def load_warehouse(
    source: Tables,
    catalog: CatalogTables,
    table_names: Sequence[str] = WAREHOUSE_TABLES,
) -> None:
    """Load the source tables into the catalog unchanged, overwriting existing tables.

    All schemas are validated before any table is written. These are managed tables, so a reload
    leaves no stale files behind.
    """
    source.verify(*table_names)

    def overwrite_table(name: str) -> None:
        df = source.read(name)
        # Partitioning by date would turn an empty date into null. Sorting also enables data skipping by date.
        writer = (df.sortWithinPartitions("date") if "date" in df.columns else df).write
        writer.saveAsTable(catalog.full_name(name), format="parquet", mode="overwrite")

    with small_tasks(source.spark):
        run_concurrently(
            source.spark, *(partial(overwrite_table, name) for name in table_names)
        )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, row count and null count, computed in a single scan."""
    counts = df.selectExpr(
        "count(*) AS total",
        *(f"count_if({column} IS NULL) AS null_{column}" for column in df.columns),
    )
    stack_args = ", ".join(
        f"'{column}', {ordinal}, '{dtype}', total, null_{column}"
        for ordinal, (column, dtype) in enumerate(df.dtypes, 1)
    )
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, ordinal, data_type, row_count, null_count)",
    )


def store_typed_actions(
    workspace: Workspace, path: str, task_id: str = "typed-actions"
) -> PreparedTables:
    """Write valid actions as Parquet partitioned by date, quarantine invalid ones, and return the prepared tables.

    The write does not shuffle: the log is roughly ordered by date, so each task writes to only a few partitions.
    Dates from a previous load that are missing from this one are no longer part of the table.
    """
    observation = Observation()
    actions = workspace.tables.actions().observe(
        observation, expr("collect_set(string(date)) AS days")
    )
    with small_tasks(workspace.spark):
        run_concurrently(
            workspace.spark,
            lambda: actions.write.option("partitionOverwriteMode", "dynamic").parquet(
                path, "overwrite", "date"
            ),
            lambda: workspace.quarantine_actions(task_id),
        )
    prepared = PreparedTables(workspace.tables, path)
    prepared.record_days(observation.get["days"])
    return prepared


def store_deduplicated_actions(tables: Tables, path: str) -> DataFrame:
    """Write the deduplicated raw actions and their occurrence counts to a new table, and read it back."""
    raw_actions = tables.read("user_visit_action")
    deduplicated = count_duplicates(raw_actions)
    with tasks_sized_for(raw_actions):
        deduplicated.write.parquet(path)
    return tables.spark.read.schema(deduplicated.schema).parquet(path)


def audit_actions(tables: Tables) -> DataFrame:
    """Run `audit_quality` on the stored log and return the checkpointed result, one row per date."""
    raw_actions, *dimensions = map(
        tables.read, ("user_visit_action", "user_info", "product_info", "city_info")
    )
    with tasks_sized_for(raw_actions):
        return checkpoint(audit_quality(raw_actions, *dimensions))


def reassign_late_actions(table: ParquetTable, batch_id: Delivery) -> DataFrame:
    """Move late actions in an `ACTIONS_BY_DAY` table to their event date, and return a row reconciliation per day.

    Only partitions that gain or lose rows are rewritten, in a single commit. The operation is idempotent.
    """
    event_date = clock.day("action_time")
    date_counts = checkpoint(
        table.read()
        .groupBy("date", event_date.alias("happened"))
        .agg(expr("count(*) AS actions"))
    )
    affected_partitions = table.partitions_of(
        date_counts.where("date != happened").selectExpr(
            "explode(array(date, happened)) AS date"
        )
    )
    if affected_partitions:
        table.replace(
            table.read(affected_partitions).withColumn("date", event_date),
            batch_id,
            affected_partitions,
        )

    moved_expr = "if(date != happened, actions, 0L)"
    before = date_counts.selectExpr(
        f"stack(2, date, actions, {moved_expr}, 0L, happened, 0L, 0L, {moved_expr}) AS (day, rows_before, moved_out, moved_in)"
    )
    after = (
        table.read().groupBy(expr("date AS day")).agg(expr("count(*) AS rows_after"))
    )
    count_cols = ("rows_before", "moved_out", "moved_in", "rows_after")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("day")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )
