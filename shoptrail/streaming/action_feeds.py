"""Streaming jobs for user actions. Out-of-order and arbitrarily late events are all counted.

Without a lateness bound, history cannot be evicted. It is kept on disk, and a batch never rewrites it in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions import clock
from shoptrail.operators import categories, pages, sessions
from shoptrail.operators.actions import ACTION_SALT_EXPR, IS_ORDER, normalize_actions
from shoptrail.operators.ad_log import parse_valid_clicks
from shoptrail.operators.attribution import ORDER_MATCH_SECONDS, join_clicks_to_orders
from shoptrail.runtime import cached, overridden, small_tasks, compute_task_count
from shoptrail.sinks.merging import Delivery
from shoptrail.streaming import action_tables
from shoptrail.streaming.job import (
    MicroBatchJob,
    StreamJob,
    union_with_state_aggregates,
)

VIEW_KEY = ("session_id", *pages.VIEW_ORDER)
VIEWS_PER_TASK = 500_000
# Let AQE coalesce cached plans. Otherwise a small batch would be written as one file per shuffle partition.
CACHE_COALESCING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class LiveSessionSummaries(MicroBatchJob):
    """Maintains a summary per session by aggregating each batch and merging it into the stored rows."""

    inputs = ("user_visit_action",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.summaries = self.store.table(action_tables.SESSION_SUMMARIES)

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        return normalize_actions(raw_actions).select(
            "session_id",
            "user_id",
            "action_time",
            "search_keyword",
            "click_category_id",
        )

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        self.summaries.merge(sessions.summarize_sessions(batch_df), batch_id)

    def read(self) -> DataFrame:
        return sessions.format_lists_as_text(self.summaries.read())


class LiveCategoryBoard(MicroBatchJob):
    """Maintains the top categories per hour, re-ranking only the hours affected by each batch."""

    inputs = ("user_visit_action",)

    def __init__(self, spark: SparkSession, folder: str, size: int = 3) -> None:
        super().__init__(spark, folder)
        self.size = size
        self.counts = self.store.table(action_tables.HOURLY_CATEGORIES)
        self.board = self.store.table(action_tables.CATEGORY_BOARD)

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        return normalize_actions(raw_actions).select(
            clock.week("action_time").alias("week"),
            clock.period_start("action_time", clock.HOUR).alias("hour_start"),
            "click_category_id",
            "order_category_ids",
            "pay_category_ids",
        )

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        hour_keys = action_tables.CATEGORY_BOARD.rule.keys
        self.counts.merge(categories.count_by_category(batch_df, hour_keys), batch_id)
        totals = self.counts.read(
            self.counts.partitions_of(batch_df),
            matching=batch_df.select(*hour_keys).distinct(),
        )
        self.board.merge(
            categories.top_categories_per_group(totals, hour_keys, self.size), batch_id
        )

    def read(self) -> DataFrame:
        return self.board.read().drop("week")


class LivePageConversion(MicroBatchJob):
    """Maintains daily page transition counts. A late action between two others retracts their transition.

    A batch's delta is the transition counts with the batch minus the counts without it. Both are computed from
    the stored views of the affected session hours, plus only the first and last view of those sessions' other
    hours, since the transitions in between cancel out. This avoids rereading long histories, such as a crawler's.
    The state store tracks each session's active days, so only the affected days and the nearest active day on
    either side are scanned.
    """

    inputs = ("user_visit_action",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.views = self.store.table(action_tables.PAGE_VIEWS)
        self.slice_ends = self.store.table(action_tables.SLICE_ENDS)
        self.moves = self.store.table(action_tables.DAILY_MOVES)

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        views = normalize_actions(raw_actions).select(*VIEW_KEY)
        active_days = collect_set(clock.day("action_time")).alias("active_days")
        return union_with_state_aggregates(views, views, ["session_id"], active_days)

    def process(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        row_count = batch_df.count()
        if not row_count:
            return
        new_views = batch_df.where("NOT is_state").selectExpr(
            *VIEW_KEY, "0L AS stored", "1L AS added"
        )
        session_state = batch_df.where("is_state").select("session_id", "active_days")

        # A backlog arrives in large input splits, and a stream has only as many shuffle partitions as its state.
        num_tasks = compute_task_count(self.spark, row_count, VIEWS_PER_TASK)
        # Configure both SparkSessions: the batch uses the stream's clone, while the stored tables use the job's.
        with (
            small_tasks(batch_df.sparkSession, num_tasks),
            small_tasks(self.spark, num_tasks),
            overridden(batch_df.sparkSession, CACHE_COALESCING_SETTINGS),
            cached(
                self._known_views(_with_day_and_slice(new_views), session_state)
            ) as stored_views,
        ):
            self._add_views(
                _repartition_views(
                    new_views.unionByName(stored_views),
                    row_count + stored_views.count(),
                ),
                batch_id,
            )

    def _known_views(self, new_views: DataFrame, session_state: DataFrame) -> DataFrame:
        """Return the stored views that may be adjacent to ``new_views`` within a session."""
        stored_views = action_tables.PAGE_VIEWS.no_rows(self.spark)
        if self.views.partitions:
            affected_slices = new_views.select("session_id", "slice").distinct()
            day_partitions = self.slice_ends.partitions_of(
                _with_adjacent_active_days(new_views, session_state)
            )
            boundaries = self.slice_ends.read(
                day_partitions, matching=session_state.select("session_id")
            )
            other_boundaries = boundaries.join(
                affected_slices, affected_slices.columns, "left_anti"
            ).withColumn("views", lit(1))
            stored_views = self.views.read(
                self.views.partitions_of(new_views), matching=affected_slices
            ).unionByName(other_boundaries)
        return stored_views.selectExpr(*VIEW_KEY, "views AS stored", "0L AS added")

    def _add_views(self, partitioned_views: DataFrame, batch_id: Delivery) -> None:
        aggregates = expr("sum(stored) AS stored"), expr("sum(added) AS added")
        with cached(
            _with_day_and_slice(partitioned_views)
            .groupBy(*action_tables.PAGE_VIEWS.rule.keys)
            .agg(*aggregates)
        ) as views:
            # Materialize the cache, since Spark only knows its partitioning once it is populated.
            views.count()
            # Write order matters: each write depends on the pre-batch state of the tables written after it.
            self.moves.merge(_compute_transition_deltas(views), batch_id)
            self.slice_ends.merge(_get_slice_boundaries(views), batch_id)
            self.views.merge(
                views.where("added > 0").withColumnRenamed("added", "views"), batch_id
            )

    def read(self, path: Sequence[int]) -> DataFrame:
        """Return the daily conversion rates along the given page ``path``."""
        return pages.path_conversion(self.moves.read(), path, by=["day"])


def _with_day_and_slice(views: DataFrame) -> DataFrame:
    return views.withColumns(
        {
            "day": clock.day("action_time"),
            "slice": clock.tick("action_time", clock.HOUR),
        }
    )


def _repartition_views(views: DataFrame, size: int) -> DataFrame:
    """Repartition by session and hour to avoid later shuffles, salting if any session hour is too large for a task."""
    # `pages.build_page_transitions` partitions by the same expression, so it can reuse this partitioning.
    partition_keys = ["session_id", clock.tick("action_time", clock.HOUR)]
    if size <= VIEWS_PER_TASK:
        return views.repartition(*partition_keys)
    num_tasks = compute_task_count(views.sparkSession, size, VIEWS_PER_TASK)
    if (
        views.groupBy(*partition_keys)
        .count()
        .where(f"count > {VIEWS_PER_TASK}")
        .isEmpty()
    ):
        return views.repartition(num_tasks, *partition_keys)
    return views.repartition(
        num_tasks, *partition_keys, expr(f"hash({ACTION_SALT_EXPR})")
    )


def _with_adjacent_active_days(
    new_views: DataFrame, session_state: DataFrame
) -> DataFrame:
    """Return each ``day`` in ``new_views``, along with the session's previous and next active days."""
    prev_day = "array_max(filter(active_days, d -> d < day))"
    next_day = "array_min(filter(active_days, d -> d > day))"
    session_days = (
        new_views.select("session_id", "day")
        .distinct()
        .join(session_state, "session_id")
    )
    return session_days.selectExpr(
        f"explode(array({prev_day}, day, {next_day})) AS day"
    )


def _compute_transition_deltas(views: DataFrame) -> DataFrame:
    signed_views = views.selectExpr(
        *VIEW_KEY, "stack(2, -1, stored, 1, stored + added) AS (sign, views)"
    )
    transitions = pages.build_page_transitions(
        signed_views.where("views > 0"), by=["sign"]
    )
    deltas = transitions.withColumns(
        {"day": clock.day("action_time"), "moves": expr("sign * moves")}
    )
    return pages.sum_transitions(deltas, by=["day"]).where("moves != 0")


def _get_slice_boundaries(views: DataFrame) -> DataFrame:
    """Return the first and last view of each session hour that received new views."""
    view_expr = "struct(action_time, page_id)"
    slice_keys = action_tables.SLICE_ENDS.rule.keys
    boundaries = views.groupBy(*slice_keys).agg(
        expr(f"array_distinct(array(min({view_expr}), max({view_expr}))) AS ends"),
        expr("sum(added) AS added"),
    )
    return boundaries.where("added > 0").selectExpr(*slice_keys, "inline(ends)")


class LiveOrderMatches(StreamJob):
    """Matches ad clicks to subsequent orders, regardless of which stream lags.

    Uses a stateful stream-stream join without a watermark, so late data never causes a missed match.
    """

    inputs = ("ad_click_log", "user_visit_action")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_seconds: int = ORDER_MATCH_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self.within = within_seconds
        self._path = f"{folder}/{action_tables.ORDER_MATCHES.name}"

    def writer(self, records: DataFrame, raw_actions: DataFrame) -> DataStreamWriter:
        orders = (
            normalize_actions(raw_actions)
            .where(f"{IS_ORDER} AND user_id IS NOT NULL")
            .selectExpr("user_id AS userid", "session_id", "action_time AS order_time")
        )
        matches = join_clicks_to_orders(
            parse_valid_clicks(records), orders.dropDuplicates(), self.within
        )
        return matches.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(action_tables.ORDER_MATCHES.schema).parquet(
            self._path
        )
