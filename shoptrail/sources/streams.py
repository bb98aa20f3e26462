"""Streaming sources: a Kafka topic, a growing Parquet table, or a replay of a stored log."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from shoptrail.files import StorageDirectory
from shoptrail.schemas import INPUT_SCHEMAS
from shoptrail.sources.tables import Tables

# Maximum micro-batch size, so that a backlog is processed incrementally.
BATCH_ROWS = 50_000_000
BATCH_BYTES = 4 << 30

# Numeric SQL expressions that give the arrival order of each log's records.
ARRIVAL_ORDER_EXPRS = {
    "ad_click_log": "unix_micros(arrived_at)",
    "user_visit_action": "unix_date(try_cast(date AS date))",
}


def parse_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to ad log records. The record id encodes the partition and offset."""
    return messages_df.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS record_id",
        "timestamp AS arrived_at",
        "string(value) AS log_line",
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the ad log from a Kafka topic. A new job starts at the latest offset unless ``options`` override it.

    Requires Spark's Kafka connector. The topic should use broker timestamps (``LogAppendTime``).
    """
    default_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": BATCH_ROWS,
    }
    return parse_kafka_messages(
        spark.readStream.format("kafka")
        .options(**{**default_options, **(options or {})})
        .load()
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read a `FolderTables` input as a stream: existing files first, oldest to newest, then new files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a path to a single file but accepts a glob pattern that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


class LogReplayer:
    """Replays a stored log as a stream, in arrival order and in slices of roughly equal size.

    Stored files may not be in arrival order, which the blacklist rule depends on. The log is split into at least
    ``min_slices`` slices, or more if each would exceed `BATCH_ROWS`. The slices are a copy of the log stored under
    ``folder``, so an interrupted replay resumes where it stopped.
    """

    def __init__(self, tables: Tables, name: str, folder: str, min_slices: int) -> None:
        self._folder = StorageDirectory(tables.spark, f"{folder}/replay/{name}")
        if not self._folder.exists("waiting"):
            log_df = tables.read(name)
            staging_dir = f"draft-{uuid.uuid4().hex}"
            sliced_df = log_df.withColumn(
                "slice", _slice_number(log_df, ARRIVAL_ORDER_EXPRS[name], min_slices)
            )
            sliced_df.write.partitionBy("slice").parquet(
                f"{self._folder.path}/{staging_dir}"
            )
            self._folder.publish(staging_dir, "waiting")
        self._folder.create("released")
        reader = tables.spark.readStream.schema(INPUT_SCHEMAS[name])
        self.stream = reader.parquet(
            f"{self._folder.path}/released", recursiveFileLookup=True
        )

    def release_next(self) -> bool:
        """Publish the earliest pending slice, if any, to the stream and return whether more slices remain."""
        slice_dirs = (
            name
            for name in self._folder.entries("waiting")
            if name.startswith("slice=")
        )
        pending_slices = sorted(int(name.removeprefix("slice=")) for name in slice_dirs)
        if pending_slices:
            self._folder.publish(
                f"waiting/slice={pending_slices[0]}", f"released/{pending_slices[0]}"
            )
        return len(pending_slices) > 1


def _slice_number(log_df: DataFrame, order_expr: str, num_slices: int) -> Column:
    num_slices = max(num_slices, -(-log_df.count() // BATCH_ROWS))
    quantiles = [i / num_slices for i in range(1, num_slices)]
    boundaries = (
        log_df.agg(
            percentile_approx(expr(order_expr), quantiles, 100 * num_slices)
        ).first()[0]
        if quantiles
        else None
    )
    return expr(
        " + ".join(
            f"if({order_expr} > {boundary}, 1, 0)" for boundary in boundaries or ()
        )
        or "0"
    )
