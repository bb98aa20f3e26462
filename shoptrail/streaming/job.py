"""Base classes and helpers for streaming jobs: checkpointing, triggers and batch IDs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.runtime import cached, overridden, run_concurrently
from shoptrail.sinks.merging import Delivery
from shoptrail.sinks.parquet_tables import MAX_STREAM_LAYERS, ParquetStore
from shoptrail.sources.streams import LogReplayer, read_table_stream
from shoptrail.sources.tables import Tables

# RocksDB keeps state on executor disks. With changelog checkpointing, a batch's cost scales with the keys it updates.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
POLL_SECONDS = 0.1


def union_with_state_aggregates(
    df: DataFrame, tracked_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Union ``df`` with a running aggregation of ``tracked_df`` by ``keys``, for use in update output mode.

    Each batch holds the new rows of ``df`` plus one row per updated key. Those key rows have ``is_state`` set and
    carry ``aggregates`` over the entire stream so far, including the current batch.
    """
    state_df = (
        tracked_df.groupBy(*keys).agg(*aggregates).selectExpr("*", "true AS is_state")
    )
    return df.selectExpr("*", "false AS is_state").unionByName(
        state_df, allowMissingColumns=True
    )


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Stop ``query`` after ``seconds``, letting the in-flight batch finish. With 0, stop once all input is processed."""
    try:
        if not seconds:
            query.processAllAvailable()
        elif not query.awaitTermination(seconds):
            last_timestamp = _last_batch_timestamp(query)
            while (
                query.status["isTriggerActive"]
                and query.isActive
                and _last_batch_timestamp(query) == last_timestamp
            ):
                time.sleep(POLL_SECONDS)
    finally:
        query.stop()
    query.awaitTermination()


def _last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


class StreamJob(ABC):
    """Base class for restartable jobs that store their checkpoint and output in ``folder``."""

    inputs: tuple[str, ...] = ("ad_click_log",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, given one stream per entry in ``inputs``."""

    def load_opening_state(self, tables: Tables) -> None:
        """Bootstrap the job with state that predates the stream. Does nothing by default."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, such as "5 seconds". If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*streams).trigger(**trigger)
        # Each shuffle partition has its own state store, so one per core performs better than Spark's default of 200.
        defaults = {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }
        # A query copies the session config at startup. Values explicitly set on the session take precedence.
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        with overridden(self.spark, unset_defaults):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def follow(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the job on the log files in ``input_dir``, streaming them in place without staging or sorting."""
        return self.start(
            *(read_table_stream(self.spark, input_dir, name) for name in self.inputs),
            interval=interval,
        )

    def backfill(self, tables: Tables, num_slices: int) -> None:
        """Replay stored logs in arrival order, one slice per batch. Resumes where it left off after a restart."""
        staging_tasks = (
            partial(LogReplayer, tables, name, self.folder, num_slices)
            for name in self.inputs
        )
        _, *replayers = run_concurrently(
            self.spark, partial(self.load_opening_state, tables), *staging_tasks
        )
        query = self.start(
            *(replayer.stream for replayer in replayers), interval="0 seconds"
        )
        try:
            while replayers:
                replayers = [
                    replayer for replayer in replayers if replayer.release_next()
                ]
                query.processAllAvailable()
        finally:
            query.stop()


class MicroBatchJob(StreamJob):
    """Base class for jobs that merge each micro-batch into keyed tables.

    Spark replays a batch after a failure. Each table applies a given batch ID only once, so `process` is
    idempotent as long as it writes each table before modifying the tables that write was computed from.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = ParquetStore(spark, folder, MAX_STREAM_LAYERS)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Apply one micro-batch to the job's tables."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take)
        )

    def _take(self, batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark disables AQE for stateful streams. Restore it for the per-batch work, which is stateless and needs it.
        with overridden(
            batch_df.sparkSession,
            {AQE_ENABLED_SETTING: self.spark.conf.get(AQE_ENABLED_SETTING)},
        ), cached(batch_df):
            self.process(batch_df, Delivery(f"stream-{query_id}", batch_number))
