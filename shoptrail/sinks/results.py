"""Result tables for the batch jobs. Each table stores the output of many tasks, keyed by task id."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5

from shoptrail.files import StorageDirectory
from shoptrail.sinks.database import Database, digest, stored_columns
from shoptrail.sinks.layout import TableLayout


@dataclass(frozen=True)
class ResultSpec(TableLayout):
    """A result table definition. The first column is the task id, and ``keys`` uniquely identify rows within a task."""

    keys: tuple[str, ...] = ()

    @property
    def task_column(self) -> str:
        return self.columns[0]


class ResultStore(ABC):
    """Idempotent result storage. Rewriting a task overwrites only that task's rows, so jobs are safe to rerun."""

    @abstractmethod
    def store_tasks(
        self, spec: ResultSpec, df: DataFrame, task_ids: Sequence[str]
    ) -> None:
        """Overwrite all stored rows for ``task_ids`` with ``df``, which must include the task id column."""

    @abstractmethod
    def read(self, spec: ResultSpec, task_id: str | None = None) -> DataFrame:
        """Read the stored rows for one task, or for all tasks if ``task_id`` is None."""

    def store(self, spec: ResultSpec, df: DataFrame, task_id: str) -> None:
        """Add the task id column to ``df`` and store the result."""
        self.store_tasks(spec, df.withColumn(spec.task_column, lit(task_id)), [task_id])


class ParquetResultStore(ResultStore):
    """Stores results in Parquet tables partitioned by task, so different tasks can write concurrently.

    The partition value is the MD5 hash of the task id, since an id can be any string.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = StorageDirectory(spark, path)

    def store_tasks(
        self, spec: ResultSpec, df: DataFrame, task_ids: Sequence[str]
    ) -> None:
        partitions = (self._partition(spec, task_id) for task_id in task_ids)
        old_files = {
            partition: self._folder.entries(partition) for partition in partitions
        }
        output_df = df.select(*spec.columns, md5(spec.task_column).alias("task"))
        writer = output_df.write.partitionBy("task").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self._folder.path}/{spec.name}", mode="overwrite")
        # Dynamic overwrite only replaces partitions that receive rows, so clear stale data for tasks that now have none.
        for partition, files in old_files.items():
            if files and self._folder.entries(partition) == files:
                spec.no_rows(self.spark).write.parquet(
                    f"{self._folder.path}/{partition}", mode="overwrite"
                )

    def read(self, spec: ResultSpec, task_id: str | None = None) -> DataFrame:
        relative_path = spec.name if task_id is None else self._partition(spec, task_id)
        if not self._folder.exists(relative_path):
            return spec.no_rows(self.spark)
        return self.spark.read.schema(spec.schema).parquet(
            f"{self._folder.path}/{relative_path}", recursiveFileLookup=True
        )

    @staticmethod
    def _partition(spec: ResultSpec, task_id: str) -> str:
        return f"{spec.name}/task={hashlib.md5(task_id.encode(), usedforsecurity=False).hexdigest()}"


class DatabaseResultStore(ResultStore):
    """Stores results in database tables, replacing a task's rows in a single transaction."""

    def __init__(self, database: Database) -> None:
        self._database = database

    def store_tasks(
        self, spec: ResultSpec, df: DataFrame, task_ids: Sequence[str]
    ) -> None:
        database = self._database
        keys = [spec.task_column, *spec.keys]
        database.create(spec, keys)
        columns = database.quoted(*stored_columns(spec, keys))
        digest_column = database.quoted(f"{spec.task_column}_digest")
        with database.staged(
            spec, df, keys
        ) as staging_table, database.transaction() as transaction:
            for task_id in task_ids:
                transaction.execute(
                    f"DELETE FROM {spec.name} WHERE {digest_column} = ?",
                    digest(task_id),
                )
            transaction.execute(
                f"INSERT INTO {spec.name} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    def read(self, spec: ResultSpec, task_id: str | None = None) -> DataFrame:
        df = self._database.read(spec.name)
        if task_id is not None:
            df = df.where(col(f"{spec.task_column}_digest") == digest(task_id))
        return df.select(*spec.columns)
