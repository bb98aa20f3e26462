"""Compare the time-sliced operators with plain Python loops over each key's full event sequence."""

from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest

from shoptrail.operators import timelines
from tests.builders import BASE_TIME, make_df, collect_sorted_rows


def generate_event_sequences(
    seed: int, gaps: list[int]
) -> dict[int, list[tuple[int, int]]]:
    """Return sorted, distinct (second, value) events for each key, skewed so that key 0 has most of them."""
    rng = Random(seed)
    lengths = [400, 1, 2, 3, *rng.choices(range(1, 30), k=10)]
    return {
        key: sorted(
            {
                (second, rng.randint(1, 4))
                for second in accumulate(rng.choices(gaps, k=length))
            }
        )
        for key, length in enumerate(lengths)
    }


def create_events_df(spark, events_by_key):
    rows = [
        (key, BASE_TIME + timedelta(seconds=s), s, value)
        for key, events in events_by_key.items()
        for s, value in events
    ]
    return make_df(spark, "key int, time timestamp, second bigint, value bigint", rows)


@pytest.mark.parametrize("slice_seconds", [(3600,), (1, 60, 3600)])
def test_lead_lag_crosses_slice_boundaries(spark, slice_seconds):
    events_by_key = generate_event_sequences(1, [0, 0, 1, 30, 900, 3600, 20000])
    offsets = {"before": -2, "next": 1, "third": 3}
    lead_lag_specs = {name: ("value", offset) for name, offset in offsets.items()}
    result_df = timelines.with_lead_lag(
        create_events_df(spark, events_by_key),
        ["key"],
        ["time", "value"],
        lead_lag_specs,
        slice_seconds,
    )
    expected = [
        (
            key,
            *event,
            *(
                events[i + offset][1] if 0 <= i + offset < len(events) else None
                for offset in offsets.values()
            ),
        )
        for key, events in events_by_key.items()
        for i, event in enumerate(events)
    ]
    assert collect_sorted_rows(result_df.drop("time")) == expected


def test_rolling_sums_and_running_totals_cross_slice_boundaries(spark):
    events_by_key = generate_event_sequences(2, [1, 1, 2, 4, 5, 6])
    df = create_events_df(spark, events_by_key).selectExpr(
        "key", "second - 500 AS tick", "value"
    )
    df = timelines.with_rolling_sums(df, ["key"], "tick", 5, {"recent": "value"})
    df = timelines.with_running_total(
        df, ["key"], "tick", "value", "total", slice_ticks=7
    )
    expected = [
        (
            key,
            now - 500,
            sum(v for s, v in events if now - 5 < s <= now),
            sum(v for s, v in events if s <= now),
        )
        for key, events in events_by_key.items()
        for now, _ in events
    ]
    assert collect_sorted_rows(df, "key", "tick", "recent", "total") == expected


def test_asof_join_matches_latest_row_within_lookback(spark):
    left_events = generate_event_sequences(3, [0, 1, 2, 9])
    right_events = generate_event_sequences(4, [1, 9, 10, 11, 25])
    right_df = create_events_df(spark, right_events).withColumnRenamed("value", "mark")
    result_df = timelines.asof_join(
        create_events_df(spark, left_events), right_df, ["key"], lookback=10
    )
    expected = [
        (key, now, value, matches[-1])
        for key, events in left_events.items()
        for now, value in events
        if (
            matches := [
                right_value
                for second, right_value in right_events[key]
                if 0 <= now - second <= 10
            ]
        )
    ]
    assert collect_sorted_rows(result_df, "key", "second", "value", "mark") == expected


@pytest.mark.parametrize("path", [(1, 2, 3), (4, 2, 2, 4, 1, 9)])
def test_funnel_steps_are_counted_in_order_across_hours(spark, path):
    events_by_key = generate_event_sequences(5, [0, 1, 1700, 3600])
    expected_steps = defaultdict(int)
    for key, events in events_by_key.items():
        for _, value in events:
            expected_steps[key] += path[
                expected_steps[key] : expected_steps[key] + 1
            ] == (value,)
    result_df = timelines.count_funnel_steps(
        create_events_df(spark, events_by_key), "key", "time", "value", path
    )
    assert dict(collect_sorted_rows(result_df, "key", "reached")) == expected_steps
