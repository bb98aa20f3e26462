"""Test how the click-to-order join partitions rows, and that matches are independent of the partitioning."""

from itertools import product

import pytest

from shoptrail.operators.attribution import join_clicks_to_orders
from shoptrail.queries import streams
from tests.builders import action, make_df, record, collect_sorted_rows
from tests.task_counts import measured


def test_join_replicates_each_order_at_most_twelve_times(spark, answer):
    orders = [
        action(str(user), user_id=user, order_product_ids="1") for user in range(100)
    ]
    with measured(spark) as metrics:
        result = answer(
            streams.stream_ad_order_matches,
            "userid",
            ad_click_log=[record()],
            user_visit_action=orders,
        )
    assert result == [(1,)]
    assert max(map(sum, metrics.shuffled_rows)) <= 12 * len(orders) + 1


def test_duplicate_clicks_spread_across_partitions_and_each_matches_duplicate_order_once(
    spark, answer
):
    # The invalid values in these rows are synthetic.
    click_log = [*(record() for _ in range(1000)), {**record(), "log_line": None}]
    overrides = [{}, {}, {"user_id": None}, {"session_id": None}, {"action_time": None}]
    orders = [action(order_product_ids="1") | override for override in overrides]
    with measured(spark) as metrics:
        result = answer(
            streams.stream_ad_order_matches,
            "record_id",
            ad_click_log=click_log,
            user_visit_action=orders,
        )
    assert result == [(click["record_id"],) for click in click_log[:-1]]
    assert max(max(metrics.shuffled_rows, key=sum)) < 0.6 * len(click_log)


@pytest.mark.parametrize(("within", "salts"), [(1800, 4), (1800, 1), (61, 8), (3, 4)])
def test_pairs_within_window_match_exactly_once_across_time_bucket_boundaries(
    spark, within, salts
):
    order_seconds = range(-within, within, max(1, within // 24))
    delays_ms = (-1, 0, 1, 500 * within, 1000 * within, 1000 * within + 1)
    click_rows = list(
        enumerate(
            1000 * second - delay for second, delay in product(order_seconds, delays_ms)
        )
    )
    user_id_expr = "explode(array(1L, NULL)) AS userid"
    clicks_df = make_df(spark, "record_id bigint, millis bigint", click_rows)
    orders_df = make_df(spark, "second bigint", [(second,) for second in order_seconds])
    matches_df = join_clicks_to_orders(
        clicks_df.selectExpr(
            "record_id", user_id_expr, "1L AS adid", "timestamp_millis(millis) AS ts"
        ),
        orders_df.selectExpr(
            user_id_expr, "'s' AS session_id", "timestamp_seconds(second) AS order_time"
        ),
        within,
        salts,
    )
    pairs = (
        (record_id, 1000 * second - millis)
        for (record_id, millis), second in product(click_rows, order_seconds)
    )
    assert collect_sorted_rows(matches_df, "record_id", "delay_ms") == sorted(
        pair for pair in pairs if 0 <= pair[1] <= 1000 * within
    )
