"""Tests that jobs which sort or group full rows scale to larger logs with more tasks, not larger tasks."""

import pyarrow.parquet as pq
import pytest

from shoptrail import runtime
from shoptrail.plans.warehouse import ACTIONS_BY_DAY
from shoptrail.queries.definitions import discover_queries, load_sql_queries
from shoptrail.sinks.merging import Delivery
from shoptrail.sinks.parquet_tables import ParquetTable
from shoptrail.sources.tables import FolderTables
from shoptrail.streaming import action_feeds
from tests.builders import (
    action,
    append_log_file,
    make_arrow_table,
    collect_sorted_rows,
    write_input_tables,
)
from tests.plain_sql import assert_tables_equal, run_statement
from tests.task_counts import measured

NUM_ACTIONS = 40_000


@pytest.fixture(scope="module")
def long_log(tmp_path_factory):
    params = '{"startDate": "2019-12-01", "endDate": "2019-12-31", "targetPageFlow": "1,2,3"}'
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("long"),
        analysis_task=[{"taskid": "t", "task_params": params}],
    )
    actions_table = make_arrow_table(
        "user_visit_action",
        (action(str(n // 20), n, n % 7) for n in range(NUM_ACTIONS)),
    )
    pq.write_table(
        actions_table, f"{data_dir}/user_visit_action.parquet", row_group_size=1000
    )
    return data_dir


@pytest.fixture
def coarse(spark, monkeypatch):
    """Return a session that defaults to a single partition, with the library's task size limits scaled to the test log."""
    for name in runtime.TASK_SIZE_SETTINGS:
        monkeypatch.setitem(runtime.TASK_SIZE_SETTINGS, name, 48 << 10)
    monkeypatch.setattr(action_feeds, "VIEWS_PER_TASK", 5000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "stream_page_conversion",
        "page_conversion_per_task",
        "action_dedup",
        "action_quality_audit",
    ],
)
def test_shuffle_read_per_task_is_bounded(coarse, long_log, name):
    with measured(coarse) as metrics:
        result = runtime.checkpoint(discover_queries()[name](coarse, long_log))
    assert (
        max(row_count for task_rows in metrics.shuffled_rows for row_count in task_rows)
        < NUM_ACTIONS / 2
    )
    assert_tables_equal(result, run_statement(long_log, load_sql_queries()[name]))


def test_backlog_with_skewed_hour_corrects_stored_transitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(action_feeds, "VIEWS_PER_TASK", 50)
    job = action_feeds.LivePageConversion(spark, str(tmp_path / "job"))
    initial_rows = [
        action(str(session), 2 * page, page) for session in range(40) for page in (1, 3)
    ]
    for rows in (initial_rows, [action("0", 4, 2)] * 100):
        append_log_file(tmp_path, "user_visit_action", rows)
        job.follow(str(tmp_path)).awaitTermination()
    actual = collect_sorted_rows(
        job.read((1, 2, 2, 3, 1, 3)), "pageSplit", "transitions"
    )
    assert actual == [("1_2", 1), ("1_3", 39), ("2_2", 99), ("2_3", 1), ("3_1", 0)]


@pytest.mark.parametrize(
    "name",
    [
        "action_dedup",
        "action_quality_audit",
        "warehouse_load_job",
        "normalize_actions",
    ],
)
def test_rows_buffered_per_scan_task_are_bounded(coarse, long_log, name):
    with measured(coarse) as metrics:
        result = runtime.checkpoint(discover_queries()[name](coarse, long_log))
    assert 0 < metrics.held_rows < NUM_ACTIONS / 2
    assert_tables_equal(result, run_statement(long_log, load_sql_queries()[name]))


def test_rows_sorted_per_task_are_bounded_when_writing_or_rewriting_daily_partitions(
    coarse, long_log, tmp_path
):
    table = ParquetTable(coarse, str(tmp_path), ACTIONS_BY_DAY)
    with measured(coarse) as metrics:
        table.replace(FolderTables(coarse, long_log).actions(), Delivery("load"))
        table.replace(table.read(), Delivery("rewrite"))
    assert 0 < metrics.held_rows < NUM_ACTIONS / 2
    assert table.read().count() == NUM_ACTIONS


def test_task_size_settings_are_only_lowered_and_are_restored_on_failure(spark):
    session, (split_size_key, shuffle_size_key) = (
        spark.newSession(),
        runtime.TASK_SIZE_SETTINGS,
    )
    session.conf.set(split_size_key, "1MB")
    original_conf = session.conf.getAll
    with pytest.raises(ZeroDivisionError), runtime.small_tasks(session, 50):
        active_values = [
            session.conf.get(name)
            for name in (
                split_size_key,
                shuffle_size_key,
                runtime.INITIAL_PARTITIONS_SETTING,
            )
        ]
        raise ZeroDivisionError
    assert active_values == [
        "1MB",
        str(runtime.TASK_SIZE_SETTINGS[shuffle_size_key]),
        "50",
    ]
    assert session.conf.getAll == original_conf
