"""Click, order and payment counts per product category, and rankings based on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc, expr, row_number, unix_date

from shoptrail.operators.skew import top_n_per_group

COUNT_COLUMNS = ("clickCount", "orderCount", "payCount")
TOP_CATEGORIES = 10
TOP_SESSIONS = 10


def _category_sort_order() -> list[Column]:
    return [*map(desc, COUNT_COLUMNS), asc("categoryid")]


def count_by_category(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `COUNT_COLUMNS` grouped by category and the ``by`` columns, in a single pass.

    Duplicate ids are counted each time, and one action may contribute to all three counts.
    """
    category_events = actions.selectExpr(
        *by,
        "size(order_category_ids) AS ordered",
        "posexplode(concat(array(click_category_id), order_category_ids, pay_category_ids)) AS (place, categoryid)",
    )
    return (
        category_events.where("categoryid IS NOT NULL")
        .groupBy(*by, "categoryid")
        .agg(
            expr("count_if(place = 0) AS clickCount"),
            expr("count_if(place > 0 AND place <= ordered) AS orderCount"),
            expr("count_if(place > ordered) AS payCount"),
        )
    )


def count_by_session_and_category(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute `COUNT_COLUMNS` per category for each session in ``sessions``.

    Aggregation precedes the join, so even a crawler session contributes only one row per category to it.
    """
    return count_by_category(actions, ["session_id"]).join(
        sessions, "session_id", "left_semi"
    )


def sum_category_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained counts by category and the ``by`` columns."""
    return counts.groupBy(*by, "categoryid").agg(
        *(expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS)
    )


def top_categories(totals: DataFrame, size: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by clicks, then orders, then payments, breaking ties by smallest id."""
    return totals.orderBy(*_category_sort_order()).limit(size)


def top_categories_per_group(
    totals: DataFrame, group_cols: Sequence[str], size: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories of each group, with their rank ``rn``."""
    return top_n_per_group(totals, group_cols, _category_sort_order(), size).select(
        *group_cols, "rn", "categoryid", *COUNT_COLUMNS
    )


def top_category_clicks(
    session_counts: DataFrame, totals: DataFrame, categories: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each session's ``clickCount`` for the top categories in ``totals``."""
    top_category_ids = broadcast(
        top_categories(totals, categories).select("categoryid")
    )
    clicks = session_counts.where("clickCount > 0").select(
        "categoryid", "session_id", "clickCount"
    )
    return clicks.join(top_category_ids, "categoryid", "left_semi")


def top_sessions(
    session_counts: DataFrame,
    totals: DataFrame,
    categories: int = TOP_CATEGORIES,
    size: int = TOP_SESSIONS,
) -> DataFrame:
    """Return the sessions with the most clicks for each top category in ``totals``, with their rank ``orderRn``."""
    session_clicks = top_category_clicks(session_counts, totals, categories)
    ranked = top_n_per_group(
        session_clicks, ["categoryid"], [desc("clickCount"), "session_id"], size
    )
    return ranked.selectExpr(
        "categoryid", "bigint(rn) AS orderRn", "session_id AS sessionid", "clickCount"
    )


def daily_top_categories(actions: DataFrame, size: int = TOP_CATEGORIES) -> DataFrame:
    """Return each date's top categories with their rank on the previous calendar day, even if outside the top N."""
    ranked = count_by_category(actions, ["date"]).withColumn(
        "rn",
        row_number().over(Window.partitionBy("date").orderBy(*_category_sort_order())),
    )
    previous_day_window = (
        Window.partitionBy("categoryid").orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    with_previous_rank = ranked.withColumn(
        "previous_rn", F.max("rn").over(previous_day_window)
    )
    return with_previous_rank.where(f"rn <= {size}").select(
        "date", "rn", "categoryid", *COUNT_COLUMNS, "previous_rn"
    )
