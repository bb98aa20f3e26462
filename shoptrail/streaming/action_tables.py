"""Definitions of the tables maintained by the user action streaming jobs."""

from pyspark.sql import DataFrame

from shoptrail.operators.sessions import merge_summaries
from shoptrail.sinks.layout import TableLayout
from shoptrail.sinks.merging import AddCounts, MergeRule, ReplaceGroups, TableSpec


class MergeSessions(MergeRule):
    """Inserts summaries for new sessions and merges partial summaries into existing ones."""

    def __init__(self) -> None:
        super().__init__("session_id")

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_summaries(df)


_CATEGORY_COUNTS_DDL = (
    "categoryid bigint, clickCount bigint, orderCount bigint, payCount bigint"
)

SESSION_SUMMARIES = TableSpec(
    "session_summaries",
    "session_id string, user_id bigint, start_time timestamp, end_time timestamp, visit_length bigint,"
    " step_length bigint, search_keywords array<string>, click_category_ids array<bigint>",
    MergeSessions(),
)
HOURLY_CATEGORIES = TableSpec(
    "hourly_categories",
    f"week date, hour_start timestamp, {_CATEGORY_COUNTS_DDL}",
    AddCounts("week", "hour_start", "categoryid"),
    partition="week",
)
CATEGORY_BOARD = TableSpec(
    "category_board",
    f"week date, hour_start timestamp, rn int, {_CATEGORY_COUNTS_DDL}",
    ReplaceGroups("week", "hour_start"),
    partition="week",
)
PAGE_VIEWS = TableSpec(
    "page_views",
    "day date, session_id string, slice bigint, action_time timestamp, page_id bigint, views bigint",
    AddCounts("day", "session_id", "slice", "action_time", "page_id"),
    partition="day",
    sorted_by="session_id",
)
SLICE_ENDS = TableSpec(
    "slice_ends",
    "day date, session_id string, slice bigint, action_time timestamp, page_id bigint",
    ReplaceGroups("day", "session_id", "slice"),
    partition="day",
    sorted_by="session_id",
)
DAILY_MOVES = TableSpec(
    "daily_moves",
    "day date, from_page bigint, to_page bigint, moves bigint",
    AddCounts("day", "from_page", "to_page"),
    partition="trunc(day, 'week')",
)
ORDER_MATCHES = TableLayout(
    "order_matches",
    "record_id bigint, session_id string, order_time timestamp, userid bigint, adid bigint, delay_ms bigint",
)
