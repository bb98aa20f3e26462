"""Event attribution: match product clicks to searches, sales to ad clicks, and payments to orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sequence

from shoptrail.functions import clock
from shoptrail.operators.actions import IS_PAYMENT, IS_SEARCH
from shoptrail.operators.timelines import asof_join
from shoptrail.runtime import materialize_to_parquet

SEARCH_LOOKBACK_SECONDS = 1800
AD_LOOKBACK_SECONDS = 3600
ORDER_MATCH_SECONDS = 1800
ORDER_MATCH_SLICES = 8
ORDER_MATCH_SALTS = 4
PAYMENT_DEADLINE_SECONDS = 1800


def attribute_clicks_to_searches(
    actions: DataFrame, lookback_seconds: int = SEARCH_LOOKBACK_SECONDS
) -> DataFrame:
    """Count searches and product clicks per keyword, attributing each click to the session's latest prior search.

    Ties between searches in the same second are broken by the lexicographically smallest keyword.
    """
    searches_and_clicks = actions.where(f"{IS_SEARCH} OR click_product_id IS NOT NULL")
    columns = (
        "session_id",
        "search_keyword",
        "click_product_id",
        "unix_seconds(action_time) AS second",
    )
    events = materialize_to_parquet(
        searches_and_clicks.selectExpr(*columns), "searches-and-clicks"
    )
    searches = events.where(IS_SEARCH)
    touchpoints = searches.groupBy("session_id", "second").agg(
        expr("min(search_keyword) AS mark")
    )
    clicks = (
        events.where("click_product_id IS NOT NULL")
        .groupBy("session_id", "second", "click_product_id")
        .agg(expr("count(*) AS clicks"))
    )
    attributed = (
        asof_join(clicks, touchpoints, ["session_id"], lookback_seconds)
        .groupBy(expr("mark AS keyword"))
        .agg(
            expr("sum(clicks) AS clicks"),
            expr("count(DISTINCT click_product_id) AS products"),
        )
    )
    search_counts = searches.groupBy(expr("search_keyword AS keyword")).agg(
        expr("count(*) AS searches")
    )
    return search_counts.join(attributed, "keyword", "left").fillna(0)


def attribute_payments_to_ads(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = AD_LOOKBACK_SECONDS
) -> DataFrame:
    """Count clicks and payments per ad using last-click attribution, breaking ties by the smaller ad id."""
    # Payment times have second precision, so round click times up to match only payments at or after the click.
    touchpoints = clicks.groupBy(
        "userid", expr("(unix_millis(ts) + 999) div 1000 AS second")
    ).agg(expr("max(struct(unix_millis(ts) AS millis, -adid AS negated_ad)) AS mark"))
    payments = (
        actions.where(f"{IS_PAYMENT} AND user_id IS NOT NULL")
        .groupBy(expr("user_id AS userid"), expr("unix_seconds(action_time) AS second"))
        .agg(expr("count(*) AS payments"))
    )
    attributed = (
        asof_join(payments, touchpoints, ["userid"], lookback_seconds)
        .where(f"mark.millis >= (second - {lookback_seconds}) * 1000")
        .groupBy(expr("-mark.negated_ad AS adid"))
        .agg(
            expr("sum(payments) AS payments"), expr("count(DISTINCT userid) AS payers")
        )
    )
    click_counts = clicks.groupBy("adid").agg(expr("count(*) AS clicks"))
    return (
        click_counts.join(attributed, "adid", "left")
        .fillna(0)
        .selectExpr("*", "payments / clicks AS payments_per_click")
    )


def join_clicks_to_orders(
    clicks: DataFrame,
    orders: DataFrame,
    window_seconds: int = ORDER_MATCH_SECONDS,
    num_salts: int = ORDER_MATCH_SALTS,
) -> DataFrame:
    """Join each ad click to the user's (userid, session_id, order_time) orders up to ``window_seconds`` after it.

    Both inputs may be streams. Hot keys cannot be detected in advance on a stream, so every click is salted: the
    window is split into `ORDER_MATCH_SLICES` time slices, and each slice's clicks are spread over ``num_salts``
    consecutive slices starting with their own. Each order is replicated to every slice that may hold a matching click.
    This takes `ORDER_MATCH_SLICES` + ``num_salts`` copies, whose state dominates the cost of a stream-stream join.
    """
    slice_seconds = -(-window_seconds // ORDER_MATCH_SLICES)
    order_slice = clock.tick("order_time", slice_seconds)
    orders = orders.withColumn(
        "slice",
        explode(
            sequence(order_slice - ORDER_MATCH_SLICES, order_slice + num_salts - 1)
        ),
    )
    salted_slice = clock.tick("ts", slice_seconds) + expr(
        f"pmod(hash(record_id), {num_salts})"
    )
    return (
        clicks.select("record_id", "userid", "adid", "ts", salted_slice.alias("slice"))
        .join(orders, ["userid", "slice"])
        .selectExpr(
            "record_id",
            "session_id",
            "order_time",
            "userid",
            "adid",
            "unix_millis(order_time) - unix_millis(ts) AS delay_ms",
        )
        .where(f"delay_ms BETWEEN 0 AND {window_seconds * 1000}")
    )


def find_unpaid_orders(
    actions: DataFrame, deadline_seconds: int = PAYMENT_DEADLINE_SECONDS
) -> DataFrame:
    """Return ordered products not paid for in the same session within ``deadline_seconds``, flagging late payments.

    Events are bucketed into time slices as long as the deadline. An order is paid on time if the last payment in its
    slice is at or after the order, or if the first payment in a later slice is within the deadline.
    """
    slice_keys = ["session_id", "product_id", "slice"]
    sliced_actions = actions.withColumn(
        "slice", clock.tick("action_time", deadline_seconds)
    )
    orders = (
        sliced_actions.withColumn("product_id", explode("order_product_ids"))
        .groupBy(*slice_keys, expr("action_time AS order_time"))
        .agg(expr("count(*) AS units"))
    )
    payments = sliced_actions.withColumn(
        "product_id", explode("pay_product_ids")
    ).select(*slice_keys, "action_time")
    later_slices_window = "PARTITION BY session_id, product_id ORDER BY slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    payment_times = (
        payments.unionByName(orders.select(*slice_keys), allowMissingColumns=True)
        .groupBy(*slice_keys)
        .agg(
            expr("min(action_time) AS first_paid"),
            expr("max(action_time) AS last_paid"),
        )
        .selectExpr(
            *slice_keys,
            "last_paid",
            f"min(first_paid) OVER ({later_slices_window}) AS next_paid",
        )
    )
    is_paid_on_time = f"last_paid >= order_time OR unix_seconds(next_paid) - unix_seconds(order_time) <= {deadline_seconds}"
    unpaid = orders.join(payment_times, slice_keys).where(
        f"({is_paid_on_time}) IS NOT TRUE"
    )
    return unpaid.selectExpr(
        "session_id",
        "order_time",
        "product_id",
        "units",
        "next_paid IS NOT NULL AS paid_later",
    )
