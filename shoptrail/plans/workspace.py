"""Shared I/O for batch jobs: input tables, a result store and a quarantine for invalid rows."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shoptrail.plans.result_tables import REJECTED_ACTIONS
from shoptrail.request import DateRange
from shoptrail.sinks.results import ParquetResultStore, ResultStore
from shoptrail.sources.tables import FolderTables, Tables


@dataclass(frozen=True)
class Workspace:
    """The sources and sinks of a batch job."""

    tables: Tables
    results: ResultStore
    quarantine: ParquetResultStore

    @classmethod
    def in_folders(
        cls, spark: SparkSession, input_dir: str, output_dir: str
    ) -> "Workspace":
        """Create a workspace that reads Parquet from ``input_dir`` and writes results and rejects to ``output_dir``."""
        return cls(
            FolderTables(spark, input_dir),
            ParquetResultStore(spark, output_dir),
            ParquetResultStore(spark, f"{output_dir}/quarantine"),
        )

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def quarantine_actions(self, task_id: str, *date_ranges: DateRange) -> None:
        """Quarantine a task's invalid actions: those within its date ranges and those without a date."""
        self.quarantine.store(
            REJECTED_ACTIONS,
            self.tables.unusable_actions(*date_ranges).hint("rebalance"),
            task_id,
        )
