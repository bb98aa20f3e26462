"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from shoptrail.queries import areas, categories, cohorts, pages, sessions, shoppers
from shoptrail.sources.tables import FolderTables


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        sessions.session_stat_ratio,
        categories.top10_category,
        pages.page_split_ratio,
        areas.area_top3_product,
    ],
)
def test_reports_push_down_date_filters_prune_columns_and_avoid_python_udfs_and_cross_joins(
    plan_of, query
):
    plan = plan_of(query)
    assert re.search(r"PushedFilters: .*GreaterThan(OrEqual)?\(date,2019-12-01\)", plan)
    assert not re.search(r"ReadSchema: .*(search_keyword|order_product_ids)", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_cohort_without_list_filters_skips_collect_set(plan_of):
    assert "collect_set" not in plan_of(sessions.session_stat_ratio)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(categories.top10_category)
    assert re.search(r"row_number\(\), 3, Partial", plan_of(areas.area_top3_product))


@pytest.mark.parametrize("query", [pages.page_split_ratio, shoppers.crawler_sessions])
def test_window_is_partitioned_by_session_and_time_bucket(plan_of, query):
    first_window_spec = re.search(r"windowspecdefinition\((.*?) ASC", plan_of(query))[1]
    session_key, time_bucket, _ = first_window_spec.split(", ")
    assert session_key.startswith("session_id") and time_bucket


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (sessions.session_report_job, 2),
        (cohorts.cohort_actions, 2),
        (shoppers.search_click_attribution, 1),
        (shoppers.crawler_sessions, 1),
    ],
)
def test_raw_log_is_scanned_at_most_twice(spark, odd_dir, monkeypatch, query, scans):
    original_read = FolderTables.read
    scanned_rows = spark.sparkContext.accumulator(0)
    row_count = original_read(FolderTables(spark, odd_dir), "user_visit_action").count()

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    def read_with_row_counter(tables, name):
        df = original_read(tables, name)
        return (
            df.mapInArrow(count_rows, df.schema) if name == "user_visit_action" else df
        )

    monkeypatch.setattr(FolderTables, "read", read_with_row_counter)
    query(spark, odd_dir).write.format("noop").mode("append").save()
    assert scanned_rows.value == scans * row_count
