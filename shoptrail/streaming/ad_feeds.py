"""Additional streaming jobs for ad clicks. Only `AcceptedTotalsJob` runs downstream of the blacklist filter."""

from abc import abstractmethod
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, expr, window
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions import clock
from shoptrail.operators import ad_totals, bans
from shoptrail.operators.ad_log import (
    rejected_records,
    parse_valid_clicks,
    with_time_keys,
)
from shoptrail.operators.timelines import with_rolling_sums
from shoptrail.runtime import run_concurrently
from shoptrail.schemas import INPUT_SCHEMAS
from shoptrail.sinks.layout import TableLayout
from shoptrail.sinks.merging import AddCounts, Delivery, Upsert, TableSpec
from shoptrail.sinks.parquet_tables import AppendOnlySink
from shoptrail.streaming import ad_tables
from shoptrail.streaming.job import (
    MicroBatchJob,
    StreamJob,
    union_with_state_aggregates,
)

CLICK_ARCHIVE = TableLayout(
    "click_archive",
    f"record_id bigint, {ad_tables.CLICK_SCHEMA},"
    " date string, hour string, minute string, date_hour string, minute_key string",
)
UNIQUE_CLICKS = TableLayout(
    "unique_clicks", f"log_line string, {ad_tables.CLICK_SCHEMA}"
)
ROLLING_HOUR = TableSpec(
    "ad_rolling_hour",
    "adid bigint, minute_start timestamp, minute_clicks bigint, hour_clicks bigint, day date",
    Upsert("day", "adid", "minute_start"),
    partition="day",
)
OPEN_TOTALS = TableSpec(
    "open_totals",
    ad_tables.AD_STAT.schema,
    AddCounts(*ad_totals.CITY_KEY),
    partition="date",
)
LATE_CLICKS = TableLayout(
    "late_clicks",
    f"record_id bigint, arrived_at timestamp, {ad_tables.CLICK_SCHEMA}, date string",
)


class RawIngestJob(StreamJob):
    """Writes each raw record exactly once."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").option(
            "path", f"{self.folder}/records"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS["ad_click_log"]).parquet(
            f"{self.folder}/records"
        )


class ClickArchive(StreamJob):
    """Archives typed clicks with their time keys, partitioned by event date."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        clicks = with_time_keys(parse_valid_clicks(records)).select(
            *CLICK_ARCHIVE.columns
        )
        return (
            clicks.writeStream.format("parquet")
            .partitionBy("date")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(CLICK_ARCHIVE.schema)
            .parquet(self._path)
            .select(*CLICK_ARCHIVE.columns)
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/{CLICK_ARCHIVE.name}"


class DeadLetters(StreamJob):
    """Writes malformed records and their rejection reasons to a dead-letter table."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            rejected_records(records)
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(ad_tables.REJECTED_RECORDS.schema).parquet(
            self._path
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/{ad_tables.REJECTED_RECORDS.name}"


class _RunningTotalsJob(MicroBatchJob):
    """Aggregates counts in Spark's state store and upserts the totals changed by each batch.

    By default state never expires. Setting ``lateness``, such as "1 day", adds a watermark that evicts closed
    windows and may drop clicks later than that threshold.
    """

    output_mode = "update"
    spec: TableSpec

    def __init__(
        self, spark: SparkSession, folder: str, lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness
        self.totals = self.store.table(self.spec)

    @abstractmethod
    def count(self, clicks: DataFrame) -> DataFrame:
        """Build the streaming aggregation, which must include the columns of ``spec``."""

    def prepare(self, records: DataFrame) -> DataFrame:
        clicks = parse_valid_clicks(records)
        return self.count(
            clicks.withWatermark("ts", self.lateness) if self.lateness else clicks
        )

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        # The state store commits only if the whole batch is evaluated, even when the table has already merged it.
        if batch_df.count():
            self.totals.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class RunningCityTotalsJob(_RunningTotalsJob):
    """Maintains click counts per event date, province, city and ad."""

    spec = ad_tables.AD_STAT_TOTALS

    def count(self, clicks: DataFrame) -> DataFrame:
        daily_groups = clicks.groupBy(window("ts", "1 day"), "province", "city", "adid")
        return daily_groups.agg(expr("count(*) AS clickCount")).withColumn(
            "date", clock.day_key("window.start")
        )


class RunningMinuteTrend(_RunningTotalsJob):
    """Maintains click counts per event minute and ad."""

    spec = ad_tables.AD_CLICK_TREND_TOTALS

    def count(self, clicks: DataFrame) -> DataFrame:
        minute_counts = clicks.groupBy(window("ts", "1 minute"), "adid").agg(
            expr("count(*) AS clickCount")
        )
        return with_time_keys(minute_counts, "window.start")


class AcceptedTotalsJob(MicroBatchJob):
    """Counts the clicks accepted by an `AdJob` in the state store, and publishes totals and a change feed.

    Use that job's ``accepted.stream()`` as input. Totals are per event date, province, city and ad, and never
    expire. They are computed without reading back the totals table or the change feed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = self.store.table(ad_tables.AD_STAT_TOTALS)
        self.changes = AppendOnlySink(spark, folder, ad_tables.AD_STAT_CHANGES)

    def prepare(self, accepted_clicks: DataFrame) -> DataFrame:
        clicks = accepted_clicks.withColumn("date", clock.day_key("ts"))
        clicks = clicks.select(
            *ad_totals.CITY_KEY, bans.arrival_slot().alias("slot_start")
        )
        return union_with_state_aggregates(
            clicks, clicks, ad_totals.CITY_KEY, expr("count(*) AS clickCount")
        )

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        if not batch_df.count():
            return
        slot_counts = batch_df.groupBy(*ad_totals.CITY_KEY, "slot_start").agg(
            expr("count(slot_start) AS added"), expr("max(clickCount) AS total")
        )
        desc_window = Window.partitionBy(*ad_totals.CITY_KEY).orderBy(
            desc_nulls_first("slot_start")
        )
        running_total = (
            F.max("total").over(desc_window)
            - F.sum("added").over(desc_window)
            + col("added")
        )
        changes = slot_counts.withColumn("clickCount", running_total).where("added > 0")
        run_concurrently(
            self.spark,
            lambda: self.changes.append(changes, batch_id),
            lambda: self.totals.merge(
                batch_df.where("is_state").hint("rebalance", "date"), batch_id
            ),
        )

    def read_changes(self) -> DataFrame:
        """Return one row per key and arrival slot, combining entries for slots that span multiple batches."""
        return (
            self.changes.read()
            .groupBy(*ad_totals.CITY_KEY, "slot_start")
            .agg(expr("sum(added) AS added"), expr("max(clickCount) AS clickCount"))
        )


class UniqueClicks(MicroBatchJob):
    """Deduplicates clicks by log line, no matter how far apart the duplicates arrive.

    The state store counts each line's occurrences, and a line is new if all of them are in the current batch.
    Unlike ``dropDuplicates``, this pre-aggregates a hot key before the shuffle. No watermark can safely evict the state.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.clicks = AppendOnlySink(spark, folder, UNIQUE_CLICKS)

    def prepare(self, records: DataFrame) -> DataFrame:
        lines = parse_valid_clicks(records).select("log_line")
        return union_with_state_aggregates(
            lines, lines, ["log_line"], expr("count(*) AS copies")
        )

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        if batch_df.count():
            lines = batch_df.groupBy("log_line").agg(
                expr("max(copies) = count_if(NOT is_state) AS is_new")
            )
            self.clicks.append(parse_valid_clicks(lines.where("is_new")), batch_id)

    def read(self) -> DataFrame:
        return self.clicks.read()


class RollingHour(MicroBatchJob):
    """Maintains a trailing 60-minute click count for each ad and minute that has clicks.

    A sliding window would process every click sixty times. This job aggregates by minute once, then upserts
    only the rows whose trailing hour contains a new click.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.minutes = self.store.table(ROLLING_HOUR)

    def prepare(self, records: DataFrame) -> DataFrame:
        return parse_valid_clicks(records).select(
            "adid", "ts", clock.day("ts").alias("day")
        )

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        day_partitions = self.minutes.partitions_of(
            batch_df.selectExpr("explode(array(day - 1, day, day + 1)) AS day")
        )
        stored_counts = self.minutes.read(
            day_partitions, matching=batch_df.select("adid").distinct()
        )
        counts = (
            ad_totals.count_clicks_by_minute(batch_df)
            .selectExpr(
                "adid",
                "minute_start",
                "clickCount AS minute_clicks",
                "clickCount AS new_clicks",
            )
            .unionByName(stored_counts, allowMissingColumns=True)
            .groupBy("adid", "minute_start")
            .agg(
                expr("sum(minute_clicks) AS minute_clicks"),
                expr("sum(new_clicks) AS new_clicks"),
            )
            .withColumns(
                {
                    "minute": clock.tick("minute_start", clock.MINUTE),
                    "day": clock.day("minute_start"),
                }
            )
        )
        sum_columns = {"hour_clicks": "minute_clicks", "new_in_hour": "new_clicks"}
        self.minutes.merge(
            with_rolling_sums(counts, ["adid"], "minute", 60, sum_columns).where(
                "new_in_hour > 0"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.minutes.read().drop("day")


class ClosingDayTotals(MicroBatchJob):
    """Maintains totals per date, province, city and ad, finalized ``grace_days`` after the day ends.

    Later clicks go to a side output, and a closed day's running totals are evicted. Days close on broker arrival
    time rather than an event-time watermark, where a single future-dated click would close every day. A click
    that reached the broker on time but is processed after its day was evicted reopens that day.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 1) -> None:
        super().__init__(spark, folder)
        self.grace_days = grace_days
        self.open_totals = self.store.table(OPEN_TOTALS)
        self.published = self.store.table(ad_tables.AD_STAT_TOTALS)
        self.late = AppendOnlySink(spark, folder, LATE_CLICKS)

    def prepare(self, records: DataFrame) -> DataFrame:
        lag_days = clock.tick("arrived_at", clock.DAY) - clock.tick("ts", clock.DAY)
        return (
            parse_valid_clicks(records)
            .drop("log_line")
            .withColumn("late", lag_days > self.grace_days)
        )

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        on_time_dates, late_count, max_arrival_seconds = batch_df.selectExpr(
            "collect_set(if(late, NULL, date))",
            "count_if(late)",
            "unix_seconds(max(arrived_at))",
        ).first()
        if max_arrival_seconds is None:
            return
        on_time_totals = ad_totals.city_totals(batch_df.where("NOT late"))

        def publish_totals() -> None:
            reopened_totals = self.published.read(
                set(on_time_dates) - self.open_totals.partitions
            )
            self.open_totals.merge(
                on_time_totals.unionByName(reopened_totals), batch_id
            )
            self.published.merge(
                self.open_totals.read(
                    on_time_dates, matching=on_time_totals.drop("clickCount")
                ),
                batch_id,
            )

        def write_late_clicks() -> None:
            if late_count:
                self.late.append(batch_df.where("late").hint("rebalance"), batch_id)

        run_concurrently(self.spark, publish_totals, write_late_clicks)

        first_open_date = datetime.fromtimestamp(
            max_arrival_seconds - self.grace_days * clock.DAY, UTC
        ).strftime("%Y%m%d")
        closed_dates = {
            date for date in self.open_totals.partitions if date < first_open_date
        }
        if closed_dates:
            self.open_totals.replace(
                None,
                Delivery(f"{batch_id.source}-closing", batch_id.number),
                closed_dates,
            )

    def read(self) -> DataFrame:
        """Return the on-time ``clickCount`` and the ``late_clicks`` count for each key."""
        late_totals = ad_totals.city_totals(self.late.read()).withColumnRenamed(
            "clickCount", "late_clicks"
        )
        return (
            self.published.read()
            .join(late_totals, list(ad_totals.CITY_KEY), "full")
            .fillna(0)
        )
