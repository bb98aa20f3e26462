"""Test that live queries process each record exactly once, whether it arrives during or between runs."""

import pytest

from shoptrail.queries import defaults, streams
from shoptrail.streaming.job import StreamJob, run_for
from tests.builders import (
    append_log_file,
    record,
    collect_sorted_rows,
    write_input_tables,
)


@pytest.mark.parametrize(
    ("query", "count", "seconds"),
    [(streams.stream_source, "count(*)", 3)],
)
def test_records_are_processed_exactly_once_across_runs(
    spark, tmp_path, monkeypatch, query, count, seconds
):
    session = spark.newSession()
    data_dir = write_input_tables(tmp_path / "shop", ad_click_log=None)
    session.conf.set(defaults.LIVE_FOLDER_SETTING, str(tmp_path / "live"))
    session.conf.set(defaults.LIVE_SECONDS_SETTING, seconds)
    append_log_file(data_dir, "ad_click_log", [record(0)])
    original_start = StreamJob.start

    def start_and_append_records(job, *args, **kwargs):
        streaming_query = original_start(job, *args, **kwargs)
        streaming_query.processAllAvailable()
        append_log_file(data_dir, "ad_click_log", [record(10), record(11)])
        return streaming_query

    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "start", start_and_append_records)
        assert collect_sorted_rows(query(session, data_dir).selectExpr(count)) == [(3,)]

    session.conf.unset(defaults.LIVE_SECONDS_SETTING)
    append_log_file(
        data_dir, "ad_click_log", [record(20 + second) for second in range(4)]
    )
    assert collect_sorted_rows(query(session, data_dir).selectExpr(count)) == [(7,)]


def test_kafka_topic_uses_persistent_folder_and_default_run_duration(spark):
    session = spark.newSession()
    assert defaults.get_live_folder(session, "job") != defaults.get_live_folder(
        session, "job"
    )
    session.conf.set(defaults.KAFKA_TOPIC_SETTING, "clicks")
    assert defaults.get_live_folder(session, "job") == defaults.get_live_folder(
        session, "job"
    )
    assert defaults.get_live_seconds(session) == 60


def test_run_for_propagates_streaming_query_failure(spark, tmp_path):
    writer = (
        spark.readStream.format("rate")
        .load()
        .writeStream.foreachBatch(lambda *_: 1 / 0)
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_for(writer.start(checkpointLocation=str(tmp_path)), 60)
