"""Tests for the additional streaming jobs under out-of-order data, failures and restarts."""

import pyarrow.parquet as pq
import pytest
from shoptrail.queries.definitions import load_sql_queries
from shoptrail.sinks.merging import Delivery
from shoptrail.sources.streams import read_table_stream
from shoptrail.streaming import action_feeds, ad_feeds
from tests.builders import (
    action,
    append_log_file,
    make_arrow_table,
    record,
    collect_sorted_rows,
    table,
    typed_actions,
)
from tests.task_counts import measured

SECONDS_PER_HOUR = 3600


def test_day_is_finalized_by_arrival_time_and_its_state_evicted(spark, tmp_path):
    job = ad_feeds.ClosingDayTotals(spark, str(tmp_path))

    def process_batch(batch_number, *records):
        job.process(
            job.prepare(table(spark, "ad_click_log", records)),
            Delivery("test", batch_number),
        )

    process_batch(
        0,
        record(0),
        record(1, event=240 * SECONDS_PER_HOUR),
        record(38 * SECONDS_PER_HOUR - 0.001, event=0),
    )
    assert job.open_totals.partitions == {"20191210", "20191220"}
    for _ in range(2):
        process_batch(1, record(38 * SECONDS_PER_HOUR, event=0))
    assert job.open_totals.partitions == {"20191220"}
    assert collect_sorted_rows(job.read(), "date", "clickCount", "late_clicks") == [
        ("20191210", 2, 1),
        ("20191220", 1, 0),
    ]


def test_running_totals_resume_and_drop_only_events_behind_watermark(spark, tmp_path):
    log_dir = tmp_path / "ad_click_log.parquet"
    log_dir.mkdir()
    batches = [
        [record(0), record(5 * SECONDS_PER_HOUR)],
        [
            record(6 * SECONDS_PER_HOUR, event=0),
            record(6 * SECONDS_PER_HOUR, event=5 * SECONDS_PER_HOUR),
        ],
    ]
    for batch_number, records in enumerate(batches):
        pq.write_table(
            make_arrow_table("ad_click_log", records),
            log_dir / f"{batch_number}.parquet",
        )
        job = ad_feeds.RunningMinuteTrend(
            spark, str(tmp_path / "job"), lateness="60 minutes"
        )
        job.start(
            read_table_stream(spark, str(tmp_path), "ad_click_log")
        ).awaitTermination()
    assert collect_sorted_rows(job.read(), "hour", "clickCount") == [
        ("10", 1),
        ("15", 2),
    ]


def test_out_of_order_record_is_added_to_finalized_day(spark, tmp_path):
    job = ad_feeds.ClosingDayTotals(spark, str(tmp_path))
    batches = [
        [record(0) for _ in range(50)],
        [record(38 * SECONDS_PER_HOUR + 0.001)],
        [record(38 * SECONDS_PER_HOUR - 0.001, event=0)],
    ]
    for batch_number in (0, 1, 2, 2):
        job.process(
            job.prepare(table(spark, "ad_click_log", batches[batch_number])),
            Delivery("test", batch_number),
        )
    assert collect_sorted_rows(job.read(), "date", "clickCount") == [
        ("20191210", 51),
        ("20191212", 1),
    ]


def test_many_small_batches_do_not_rewrite_existing_session_files(
    spark, data_root, tmp_path
):
    job = action_feeds.LiveSessionSummaries(spark, str(tmp_path))
    job.follow(f"{data_root}/sf0.1").awaitTermination()
    initial_files = set(job.summaries.read().inputFiles())
    for batch_number in range(50):
        job.process(
            typed_actions(spark, [action(second=batch_number)]),
            Delivery("test", batch_number),
        )
    final_files = set(job.summaries.read().inputFiles())
    assert initial_files <= final_files and len(final_files - initial_files) < 30
    assert collect_sorted_rows(
        job.read().where("session_id = 's'"), "visit_length", "step_length"
    ) == [(49, 50)]


@pytest.mark.parametrize(
    "kind",
    [
        action_feeds.LivePageConversion,
        action_feeds.LiveOrderMatches,
        ad_feeds.UniqueClicks,
    ],
)
def test_small_batch_does_not_scan_or_rewrite_history(spark, data_root, tmp_path, kind):
    input_dir = tmp_path / "input"
    job = kind(spark, str(tmp_path / "job"))
    small_batch = {
        "user_visit_action": [action(order_product_ids="1")],
        "ad_click_log": [record()],
    }
    for table_name in kind.inputs:
        append_log_file(
            input_dir,
            table_name,
            pq.read_table(f"{data_root}/sf0.01/{table_name}.parquet").to_pylist(),
        )
    job.follow(str(input_dir)).awaitTermination()
    existing_files = set((tmp_path / "job").rglob("*.parquet"))

    for table_name in kind.inputs:
        append_log_file(input_dir, table_name, small_batch[table_name])
    with measured(spark) as row_counts:
        job.follow(str(input_dir)).awaitTermination()
    new_files = set((tmp_path / "job").rglob("*.parquet")) - existing_files
    assert (
        row_counts.input_rows < 4000
        and sum(pq.read_metadata(file).num_rows for file in new_files) < 10
    )


@pytest.mark.parametrize(
    "views_per_task",
    [2000, action_feeds.VIEWS_PER_TASK],
    ids=["backlog", "small batch"],
)
def test_page_views_are_shuffled_once_per_batch(
    spark, tmp_path, monkeypatch, views_per_task
):
    monkeypatch.setattr(action_feeds, "VIEWS_PER_TASK", views_per_task)
    job = action_feeds.LivePageConversion(spark, str(tmp_path / "job"))
    num_views = 5000
    for page in (1, 2):
        append_log_file(
            tmp_path,
            "user_visit_action",
            (action(str(n // 50), 2 * n + page, page) for n in range(num_views)),
        )
        with measured(spark) as row_counts:
            job.follow(str(tmp_path)).awaitTermination()
        assert (
            sum(
                sum(rows_per_task) >= num_views
                for rows_per_task in row_counts.shuffled_rows
            )
            == 1
        )
    assert collect_sorted_rows(job.read((1, 2, 1, 1)), "pageSplit", "transitions") == [
        ("1_1", 0),
        ("1_2", 5000),
        ("2_1", 4900),
    ]


def test_duplicate_invalid_and_out_of_order_actions_match_single_batch_counts(
    spark, tmp_path
):
    job = action_feeds.LivePageConversion(spark, str(tmp_path / "job"))
    # These synthetic rows are deliberately malformed.
    invalid_rows = [
        action(None),
        action(""),
        action(action_time=None),
        action(date="never"),
    ]
    initial_rows = [action(), action(), action(second=48 * SECONDS_PER_HOUR, page=3)]
    for rows in (
        invalid_rows,
        initial_rows,
        [action(), action(second=24 * SECONDS_PER_HOUR, page=2), *invalid_rows],
    ):
        append_log_file(tmp_path, "user_visit_action", rows)
        job.follow(str(tmp_path)).awaitTermination()
    transitions = collect_sorted_rows(
        job.moves.read().where("moves != 0"), "from_page", "to_page", "moves"
    )
    assert transitions == [(1, 1, 2), (1, 2, 1), (2, 3, 1), (3, None, 1)]
    assert collect_sorted_rows(job.views.read(), "page_id", "views") == [
        (1, 3),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(job.slice_ends.read(), "page_id") == [(1,), (2,), (3,)]
