"""Tests for session summaries, cohorts, buckets, sampling and category rankings using hand-computed cases."""

from collections import Counter
from datetime import date

from shoptrail.operators import categories, sampling, sessions
from shoptrail.queries.definitions import load_sql_queries
from shoptrail.queries.sessions import session_random_extract
from shoptrail.request import Cohort, DateRange
from shoptrail.sources.tables import FolderTables
from tests.builders import action, make_df, collect_sorted_rows, table, typed_actions
from tests.plain_sql import fetch_rows, run_statement

LENGTHS_SCHEMA = "visit_length bigint, step_length bigint"


def test_date_range_inclusive_and_exclusive_bounds(spark):
    actions = typed_actions(
        spark, [action(page=day, date=f"2024-01-0{day}") for day in (1, 2, 3)]
    )
    bounds = date(2024, 1, 1), date(2024, 1, 3)
    assert actions.where(DateRange(*bounds).holds()).count() == 3
    assert collect_sorted_rows(
        actions.where(DateRange(*bounds, inclusive=False).holds()), "page_id"
    ) == [(2,)]


def test_bucket_boundaries(spark):
    seconds = [0, 1, 3, 4, 6, 7, 9, 10, 29, 30, 59, 60, 179, 180, 599, 600, 1799, 1800]
    steps = [1, 3, 4, 6, 7, 9, 10, 29, 30, 60, 61] + [1000] * 7
    counts = (
        make_df(spark, LENGTHS_SCHEMA, zip(seconds, steps, strict=True))
        .agg(*sessions.bucket_count_exprs())
        .first()
    )
    assert list(counts) == [18, *[2] * 8, 1, *[2] * 5, 8]


def test_length_ratios_round_half_up_and_are_zero_for_empty_cohort(spark):
    ratios = sessions.length_ratios(
        make_df(spark, LENGTHS_SCHEMA, [(1, 1)] * 29 + [(0, 4)] * 171)
    ).first()
    assert (ratios.visit_length_1s_3s_ratio, ratios.step_length_4_6_ratio) == (
        0.15,
        0.86,
    )
    assert collect_sorted_rows(
        sessions.length_ratios(make_df(spark, LENGTHS_SCHEMA, []))
    ) == [(0, *[0.0] * 15)]


def test_summary_arrays_are_deduplicated_and_sorted(spark):
    rows = [
        action(click_category_id=category, user_id=category)
        for category in (12, 1, 12, -1)
    ]
    rows += [
        action(second=9, search_keyword=keyword, user_id=None)
        for keyword in ("苹果手机", "苹果")
    ]
    summary = sessions.summarize_sessions(typed_actions(spark, rows)).drop(
        "start_time", "end_time"
    )
    assert collect_sorted_rows(summary) == [
        ("s", 1, 9, 6, ["苹果", "苹果手机"], [1, 12])
    ]


def test_merged_partial_summaries_match_full_summaries_for_any_grouping(spark, odd_dir):
    actions = FolderTables(spark, odd_dir).actions()
    expected = collect_sorted_rows(sessions.summarize_sessions(actions))
    for group_col in ("date", "page_id", "city_id"):
        assert (
            collect_sorted_rows(
                sessions.merge_summaries(
                    sessions.summarize_sessions(actions, by=[group_col])
                )
            )
            == expected
        )


def test_age_filter_requires_both_bounds_and_known_user(spark):
    ages = {1: 19, 2: 20, 3: 50, 4: 51, 5: None}
    users = table(
        spark,
        "user_info",
        [{"user_id": user, "age": age} for user, age in ages.items()],
    )
    actions = typed_actions(
        spark, [action(f"s{user}", user_id=user) for user in [*ages, 6, -1]]
    )
    assert collect_sorted_rows(
        sessions.select_cohort(actions, users, Cohort(20, 50)), "age"
    ) == [(20,), (50,)]
    assert sessions.select_cohort(actions, users, Cohort(start_age=20)).count() == 5


def test_keyword_filter_keeps_all_actions_of_matching_sessions(spark):
    rows = [
        action("a", search_keyword="x"),
        action("a", 5, click_category_id=7, user_id=None),
    ]
    rows += [action("b", click_category_id=7, search_keyword="xy")]
    users = table(spark, "user_info", [{"user_id": 1}])
    filtered_df = sessions.cohort_actions(
        typed_actions(spark, rows), users, Cohort(keywords=("x", "y"))
    )
    assert collect_sorted_rows(filtered_df, "session_id", "click_category_id") == [
        ("a", None),
        ("a", 7),
    ]


def test_single_action_contributes_to_click_order_and_pay_counts(spark):
    actions = typed_actions(
        spark,
        [
            action(
                click_category_id=1, order_category_ids="2,2,3", pay_category_ids="3,4"
            )
        ],
    )
    assert collect_sorted_rows(categories.count_by_category(actions)) == [
        (1, 1, 0, 0),
        (2, 0, 2, 0),
        (3, 0, 1, 1),
        (4, 0, 0, 1),
    ]


def test_tied_categories_each_keep_their_top_sessions(spark):
    rows = [
        action(session, click_category_id=category)
        for session in "ba"
        for category in (3, 2, 1)
    ]
    counts = categories.count_by_category(typed_actions(spark, rows), ["session_id"])
    top_sessions_df = categories.top_sessions(
        counts, categories.sum_category_counts(counts), categories=2, size=1
    )
    assert collect_sorted_rows(top_sessions_df) == [(1, 1, "a", 1), (2, 1, "a", 1)]


def test_sample_meets_quotas_and_is_deterministic_per_seed(spark):
    rows = [
        action(f"{hour}-{n}", hour * 3600)
        for hour, size in enumerate([60, 30, 10])
        for n in range(size)
    ]
    summaries = sessions.summarize_sessions(typed_actions(spark, rows))
    sample = collect_sorted_rows(sampling.sample_sessions(summaries, size=10))
    assert Counter(session[0] for session, _ in sample) == {"0": 7, "1": 4, "2": 2}
    assert (
        collect_sorted_rows(sampling.sample_sessions(summaries.repartition(5), size=10))
        == sample
    )
    assert (
        collect_sorted_rows(sampling.sample_sessions(summaries, size=10, seed=1))
        != sample
    )
    assert sampling.sample_sessions(summaries, size=5000).count() == 100


def test_sampling_is_uniform_within_each_hour(spark):
    start_time_expr = "timestamp_seconds(id div 4 * 3600 + id % 4) AS start_time"
    sample_df = sampling.sample_sessions(
        spark.range(16_000).selectExpr("string(id) AS session_id", start_time_expr),
        size=0,
    )
    position_counts = Counter(
        int(session) % 4 for session, _ in collect_sorted_rows(sample_df)
    )
    assert position_counts.total() == 4000
    assert all(900 < position_counts[position] < 1100 for position in range(4))


def test_random_extract_matches_quotas_and_cohort_session_details(spark, odd_dir):
    sample = collect_sorted_rows(session_random_extract(spark, odd_dir).drop("taskid"))
    quotas = run_statement(odd_dir, load_sql_queries()["sample_quotas"]).to_pylist()
    expected_keys = [
        (f"{row['day']}_{row['hour']:02d}", index + 1)
        for row in quotas
        if row["sample_size"] == 100
        for index in range(row["quota"])
    ]
    session_details = fetch_rows(
        odd_dir,
        """SELECT strftime(start_time, '%Y-%m-%d_%H'), session_id, strftime(start_time, '%Y-%m-%d %H:%M:%S'),
            string_agg(DISTINCT search_keyword, ',' ORDER BY search_keyword),
            nullif(array_to_string(list_sort(list_distinct(list(click_category_id))), ','), '')
        FROM cohort JOIN session_action USING (session_id) GROUP BY ALL""",
    )
    assert [row[:2] for row in sample] == sorted(expected_keys)
    assert len(
        {(hour, *rest) for hour, _, *rest in sample} & set(session_details)
    ) == len(sample)
