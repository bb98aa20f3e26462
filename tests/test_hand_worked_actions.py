"""Test action log queries against hand-computed values, with rows on both sides of each boundary."""

from datetime import date, timedelta

import pytest

from shoptrail.queries import areas, categories, intake, pages, sessions, shoppers
from tests.builders import BASE_TIME, action

SECONDS_PER_DAY = 86400
TODAY = BASE_TIME.date()
CITIES = [
    {"city_id": 1, "city_name": "North", "area": "华北"},
    {"city_id": 2, "city_name": "East", "area": "华东"},
    {"city_id": 3, "city_name": "Far", "area": "东北"},
]


def at(offset_seconds):
    return BASE_TIME + timedelta(seconds=offset_seconds)


def on(offset_days):
    return TODAY + timedelta(days=offset_days)


def build_session_actions(session_id, *page_ids):
    return [action(session_id, second, page) for second, page in enumerate(page_ids)]


def test_dedup_requires_all_raw_columns_to_match(answer):
    rows = [action(None)] * 3 + [action(""), action(city_id=-1), action(), action()]
    rows += [
        action(action_time="2019-12-10 7:05:09"),
        action(action_time="2019-12-10 07:05:09"),
    ]
    assert sorted(
        row[-1] for row in answer(intake.action_dedup, user_visit_action=rows)
    ) == [1, 1, 1, 1, 2, 3]


def test_quality_audit_distinguishes_late_from_early_and_missing_from_unknown(answer):
    times = [
        "2019-12-09 23:59:59",
        "2019-12-10 0:00:00",
        "2019-12-10 00:00:00",
        "2019-12-11 00:00:00",
    ]
    rows = [action(action_time=time) for time in times] + [
        action(user_id=9, click_product_id=9, city_id=9)
    ] * 3
    rows += [
        action(user_id=-1, click_product_id=-1, city_id=-1),
        action(user_id=None, click_product_id=5, city_id=1),
    ]
    dim_tables = {
        "user_info": [{"user_id": 1}],
        "product_info": [{"product_id": 5}],
        "city_info": CITIES,
    }
    result = answer(
        intake.action_quality_audit,
        user_visit_action=[*rows, action(None)],
        **dim_tables,
    )
    assert result == [(TODAY, 9, 2, 1, 2, 3, 3, 3)]


def test_hourly_traffic_splits_at_hour_boundary(answer):
    rows = [
        action("a", 3599, search_keyword="tea", click_category_id=1),
        action("a", 3600, pay_product_ids="5"),
    ]
    rows += [
        action(
            "b",
            3600,
            user_id=-1,
            order_category_ids="2",
            search_keyword="",
            pay_product_ids="x",
        )
    ]
    assert answer(shoppers.hourly_traffic, user_visit_action=rows) == [
        ("2019-12-10_10", 1, 1, 1, 0, 0, 1, 1, 1),
        ("2019-12-10_11", 2, 0, 0, 1, 1, 2, 1, 1),
    ]


def test_flags_crawlers_above_300_actions_or_above_30_within_59_seconds(answer):
    rows = [action("within 59", 30)] * 30 + [action("within 59", 89, 2)]
    rows += [action("within 60", 30)] * 30 + [action("within 60", 90)]
    rows += [
        action(f"{size} long", 10 * step, user_id=None)
        for size in (300, 301)
        for step in range(size)
    ]
    assert answer(shoppers.crawler_sessions, user_visit_action=rows) == [
        ("301 long", None, 301, 6, 1, 301 / 663),
        ("within 59", 1, 31, 31, 2, 31 / 663),
    ]


def test_splits_session_when_idle_gap_exceeds_1800_seconds(answer):
    rows = [action("s", second) for second in (0, 1800, 1800, 3601)]
    assert answer(shoppers.split_sessions_by_idle_gap, user_visit_action=rows) == [
        ("s", 1, at(0), at(1800), 1800, 3),
        ("s", 2, at(3601), at(3601), 0, 1),
    ]


def test_segment_stats_handle_age_band_boundaries_and_blank_attributes(answer):
    ages = [None, -1, 0, 19, 20, 34, 35, 50, 51]
    users = [
        {"user_id": n, "age": age, "sex": [None, "", "Male"][n % 3]}
        for n, age in enumerate(ages)
    ]
    rows = [action(str(user), user_id=user) for user in range(10)] + [
        action("8", 30, user_id=-1, pay_category_ids="1")
    ]
    result = answer(
        shoppers.session_stats_by_segment, user_visit_action=rows, user_info=users
    )
    assert [row[1:] for row in result if row[0] in ("age_band", "all", "sex")] == [
        *((band, 2, 2, 0.0, 1.0, 0.0) for band in ("0-19", "20-34", "35-50")),
        ("51+", 1, 1, 30.0, 2.0, 1.0),
        ("unknown", 2, 2, 0.0, 1.0, 0.0),
        ("all", 9, 9, 30 / 9, 10 / 9, 1 / 9),
        ("Male", 3, 3, 10.0, 4 / 3, 1 / 3),
        ("unknown", 6, 6, 0.0, 1.0, 0.0),
    ]


def test_session_counter_buckets_split_after_59_seconds_and_three_steps(answer):
    session_offsets = {"a": (0, 1, 59), "b": (0, 1, 2, 60), "c": (0,)}
    rows = [
        action(session, second)
        for session, seconds in session_offsets.items()
        for second in seconds
    ]
    result = answer(
        sessions.session_counters,
        user_visit_action=rows,
        user_info=[{"user_id": 1, "age": 20}],
    )
    assert {name: count for name, count in result if count} == {
        "session_count": 3,
        "visit_length_30s_60s": 1,
        "visit_length_1m_3m": 1,
        "step_length_1_3": 2,
        "step_length_4_6": 1,
    }


def test_funnel_stage_must_occur_at_or_after_previous_stage(answer):
    search = {"search_keyword": "tea"}
    click = {"click_product_id": 5}
    order = {"order_product_ids": "5"}
    rows = [
        action("at once", **search, **click, **order, pay_product_ids="5"),
        action("idle"),
    ]
    rows += [action("click first", 0, **click), action("click first", 1, **search)]
    rows += [
        action("pay first", 3599, pay_product_ids="5"),
        action("pay first", 3600, **search, **click, **order),
    ]
    assert answer(shoppers.purchase_funnel, user_visit_action=rows) == [
        (TODAY, 4, 3, 2, 2, 1)
    ]


def test_search_attribution_uses_1800_second_window_and_breaks_ties_by_smallest_keyword(
    answer,
):
    rows = [action(search_keyword=keyword) for keyword in ("tea", "Tea", "Tea")] + [
        action("other", click_product_id=9)
    ]
    rows += [
        action("s", second, click_product_id=n)
        for second, n in [(-1, 1), (0, 2), (9, 2), (1800, 3), (1801, 4)]
    ]
    assert answer(shoppers.search_click_attribution, user_visit_action=rows) == [
        ("Tea", 2, 3, 2),
        ("tea", 1, 0, 0),
    ]


def test_order_is_unpaid_unless_payment_follows_within_1800_seconds(answer):
    rows = [
        action("s", 10, order_product_ids="1,2,3,4,4,x,5"),
        action("other", 11, pay_product_ids="5"),
    ]
    rows += [
        action("s", 10 + delay, pay_product_ids=str(n))
        for n, delay in enumerate((-1, 0, 1800, 1801), 1)
    ]
    assert answer(shoppers.unpaid_orders, user_visit_action=rows) == [
        ("s", at(10), 1, 1, False),
        ("s", at(10), 4, 2, True),
        ("s", at(10), 5, 1, False),
    ]


def test_transitions_count_reloads_and_break_timestamp_ties_by_page_id(answer):
    rows = [
        action("a", 0, 10),
        action("a", 0, 9),
        action("a", 0, 9),
        action("b", 0, 9),
        action("b", SECONDS_PER_DAY, 10),
    ]
    assert answer(pages.page_transition_counts, user_visit_action=rows) == [
        (9, 9, 1, 1, 1 / 3),
        (9, 10, 2, 2, 2 / 3),
    ]


def test_dwell_time_includes_gaps_from_0_to_1800_seconds(answer):
    rows = [
        action("a", 0, 1),
        action("a", 0, 1),
        action("a", 1800, 2),
        action("a", 3601, 3),
        action("b", 0, 3),
    ]
    rows += [action("twice", 0, 4)] * 2
    assert answer(pages.page_entry_exit_dwell, user_visit_action=rows) == [
        (1, 2, 1, 0, 0, 900.0),
        (2, 1, 0, 0, 0, None),
        (3, 2, 1, 2, 1, None),
        (4, 2, 1, 1, 0, 0.0),
    ]


def test_top_paths_skip_reloads_count_overlaps_and_break_ties_lexicographically(answer):
    rows = (
        build_session_actions("a", 1, 2, 2, 1, 2, 1, 2)
        + build_session_actions("b", 10, 3, 4, 5)
        + build_session_actions("c", 6, 7, 8, 9)
        + build_session_actions("d", 6, 7, 8, 9)
    )
    assert answer(
        pages.top_page_paths,
        user_visit_action=rows + build_session_actions("short", 1, 2, 3),
    ) == [
        (1, "6_7_8_9", 2, 2),
        (2, "1_2_1_2", 1, 2),
        (3, "10_3_4_5", 1, 1),
        (4, "2_1_2_1", 1, 1),
    ]


def test_entry_page_views_date_range_is_inclusive(answer):
    rows = [
        action(date=day)
        for day in (
            "2019-11-30",
            "2019-12-01",
            "2019-12-01",
            "2019-12-31",
            "2020-01-01",
        )
    ]
    assert [
        row[-1]
        for row in answer(
            pages.entry_page_views, user_visit_action=[*rows, action(page=2)]
        )
    ] == [3]


def test_flow_transitions_include_only_consecutive_pages_of_target_flow(answer):
    result = answer(
        pages.flow_transitions,
        "from_page",
        "to_page",
        user_visit_action=build_session_actions("s", 1, 2, 9, 3, 2, 6, 7, 8),
    )
    assert result == [(1, 2), (6, 7)]


def test_rollup_counts_distinct_products_per_level(answer):
    statuses = {
        1: '{"product_status": "0"}',
        2: '{"product_status": 2}',
        3: '{"product_status": null}',
    }
    catalog = [
        {"product_id": product, "extend_info": info}
        for product, info in statuses.items()
    ]
    clicks = [(1, 1), (1, 2), (2, 1), (3, 3), (9, 1), (1, 9)]
    rows = [action(city_id=city, click_product_id=product) for city, product in clicks]
    result = answer(
        areas.area_seller_rollup,
        user_visit_action=rows,
        product_info=catalog,
        city_info=CITIES,
    )
    assert [row for row in result if row[0] != "area"] == [
        ("all", "all", 4, 2, 1, 1, 3),
        ("city", "1", 2, 1, 1, 0, 2),
        ("city", "2", 1, 1, 0, 0, 1),
        ("city", "3", 1, 0, 0, 1, 1),
        ("tier", "A_level", 3, 2, 1, 0, 2),
        ("tier", "D_level", 1, 0, 0, 1, 1),
    ]


def test_top_keywords_normalize_ascii_case_and_spaces_and_limit_to_ten(answer):
    searches = [
        ("a", " Green  TEA "),
        ("b", "green tea"),
        ("a", "É"),
        ("a", "É"),
        ("a", "é"),
        ("a", "   "),
    ]
    searches += [("a", str(number)) for number in range(8)]
    rows = [
        action(session, search_keyword=keyword, city_id=1)
        for session, keyword in searches
    ]
    assert [
        row[1:]
        for row in answer(
            areas.top_keywords_by_area, user_visit_action=rows, city_info=CITIES
        )
    ] == [
        (1, "green tea", 2, 2),
        (2, "É", 1, 2),
        *((number + 3, str(number), 1, 1) for number in range(8)),
    ]


def test_conversion_includes_inactive_and_uncataloged_products(answer):
    rows = [
        action(click_product_id=1, order_product_ids="1,1,x", pay_product_ids="1,1,3")
    ]
    rows += [action(user_id=-1, pay_product_ids="1")]
    catalog = [{"product_id": 1, "product_name": "tea"}, {"product_id": 2}]
    assert answer(
        shoppers.product_conversion, user_visit_action=rows, product_info=catalog
    ) == [
        (1, "tea", True, 1, 2, 3, 1, 3.0),
        (2, None, True, 0, 0, 0, 0, None),
        (3, None, False, 0, 0, 1, 1, None),
    ]


def test_previous_rank_uses_prior_calendar_day_even_outside_top_ten(answer):
    rows = [
        action(
            order_category_ids=",".join(map(str, range(1, 12))), pay_category_ids="10"
        )
    ]
    rows += [
        action(second=day * SECONDS_PER_DAY, click_category_id=11) for day in (1, 3)
    ]
    result = answer(
        categories.daily_top_categories,
        "date",
        "rn",
        "categoryid",
        "previous_rn",
        user_visit_action=rows,
    )
    first_day_rows = [
        (TODAY, rank, category, None)
        for rank, category in enumerate([10, *range(1, 10)], 1)
    ]
    assert result == [*first_day_rows, (on(1), 1, 11, 11), (on(3), 1, 11, None)]


def test_profiles_include_inactive_users_and_break_ties_by_lowest_category_id(answer):
    rows = [
        action("a", 0, click_category_id=10, pay_product_ids="1"),
        action("b", SECONDS_PER_DAY, click_category_id=9),
    ]
    rows += [action("a", -5, user_id=-1), action("a", 5, user_id=7)]
    users = [{"user_id": 1}, {"user_id": 2}]
    assert answer(
        shoppers.user_activity_profile, user_visit_action=rows, user_info=users
    ) == [
        (1, 2, 2, 0, 2, 0, 1, at(0), at(SECONDS_PER_DAY), at(0), 9),
        (2, 0, 0, 0, 0, 0, 0, None, None, None, None),
    ]


def test_retention_weeks_end_on_sunday(answer):
    visits = [
        (1, "2019-12-15"),
        (1, "2019-12-16"),
        (2, "2019-12-09"),
        (2, "2019-12-30"),
        (3, "2019-12-08"),
    ]
    rows = [
        action(user_id=user, date=day) for user, day in [*visits, (-1, "2019-12-09")]
    ]
    assert answer(shoppers.weekly_retention, user_visit_action=rows) == [
        (date(2019, 12, 2), 0, 1, 1, 1.0),
        (date(2019, 12, 9), 0, 2, 2, 1.0),
        (date(2019, 12, 9), 1, 1, 2, 0.5),
        (date(2019, 12, 9), 3, 1, 2, 0.5),
    ]


@pytest.mark.parametrize("copies", [1, 2])
def test_rolling_active_users_use_7_and_28_day_windows(answer, copies):
    rows = [action(user_id=2)] + [
        action(second=day * SECONDS_PER_DAY) for day in (6, 7, 27, 28)
    ]
    assert answer(shoppers.rolling_active_users, user_visit_action=rows * copies) == [
        (TODAY, 1, 1, 1, 1),
        (on(6), 1, 2, 2, 1),
        (on(7), 1, 1, 2, 0),
        (on(27), 1, 1, 2, 0),
        (on(28), 1, 1, 1, 0),
    ]
