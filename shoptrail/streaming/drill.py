"""Crash recovery simulation for the ad job: inject a failure between two table writes, then restart."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shoptrail.sinks.merging import Delivery, KeyedTable, TableSpec, TableStore
from shoptrail.sinks.parquet_tables import MAX_STREAM_LAYERS, ParquetStore
from shoptrail.sources.tables import Tables
from shoptrail.streaming import ad_tables
from shoptrail.streaming.ad_job import AdJob


class PlannedOutage(OSError):
    """Raised to simulate a failed table write."""


class FaultInjectingStore:
    """A `TableStore` wrapper in which one table fails to merge the given micro-batch."""

    def __init__(self, store: TableStore, table_name: str, batch_number: int) -> None:
        self._store = store
        self._table_name = table_name
        self._batch = batch_number

    def table(self, spec: TableSpec) -> KeyedTable:
        table = self._store.table(spec)
        return (
            FaultInjectingTable(table, self._batch)
            if spec.name == self._table_name
            else table
        )


class FaultInjectingTable:
    """A `KeyedTable` wrapper that raises when merging the given micro-batch."""

    def __init__(self, table: KeyedTable, batch_number: int) -> None:
        self._table = table
        self._batch = batch_number

    def __getattr__(self, name: str):
        return getattr(self._table, name)

    def merge(self, df: DataFrame, batch_id: Delivery) -> None:
        if batch_id.number == self._batch:
            raise PlannedOutage(f"batch {self._batch} was refused on purpose")
        self._table.merge(df, batch_id)


def simulate_crash_recovery(
    tables: Tables,
    folder: str,
    failing_table: TableSpec = ad_tables.AD_PROVINCE_TOP3,
    num_slices: int = 3,
) -> AdJob:
    """Replay the ad log, fail the middle batch's write to ``failing_table``, and resume with a new job.

    The new job recovers solely from ``folder``, and its tables should match those of a clean run. Raises
    `RuntimeError` if the log is non-empty but the failure was never triggered, since recovery was not exercised.
    """
    store = FaultInjectingStore(
        ParquetStore(tables.spark, folder, MAX_STREAM_LAYERS),
        failing_table.name,
        num_slices // 2,
    )
    try:
        AdJob(tables.spark, folder, store).backfill(tables, num_slices)
    except StreamingQueryException as exc:
        if PlannedOutage.__name__ not in str(exc):
            raise
    else:
        if not tables.read("ad_click_log").isEmpty():
            raise RuntimeError(
                f"batch {num_slices // 2} never wrote to {failing_table.name}, so nothing was rehearsed"
            )
    restarted_job = AdJob(tables.spark, folder)
    restarted_job.backfill(tables, num_slices)
    return restarted_job
