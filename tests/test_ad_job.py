"""Tests for the ban rule across batches and for recovery from a failure at any table."""

import json

import pytest

from shoptrail.operators import bans
from shoptrail.queries.definitions import load_sql_queries
from shoptrail.sources.tables import FolderTables
from shoptrail.streaming.ad_feeds import AcceptedTotalsJob
from shoptrail.streaming.drill import simulate_crash_recovery
from tests.builders import (
    append_log_file,
    make_df,
    record,
    collect_sorted_rows,
    write_input_tables,
)


def feed(job, *batches):
    """Append each batch to the input log and run the job from its checkpoint until it has caught up."""
    for records in batches:
        append_log_file(f"{job.folder}/input", "ad_click_log", records)
        job.follow(f"{job.folder}/input").awaitTermination()


def test_crash_simulation_raises_if_no_failure_is_triggered(spark, tmp_path):
    tables = FolderTables(
        spark, write_input_tables(tmp_path / "shop", ad_click_log=[record()])
    )
    with pytest.raises(RuntimeError, match="nothing was rehearsed"):
        simulate_crash_recovery(tables, str(tmp_path / "job"))


@pytest.mark.parametrize("known", [{}, {"suspects": 4}], ids=["uncounted", "few"])
def test_bans_from_totals_handle_duplicates_null_keys_and_null_arrival_times(
    spark, known
):
    key_schema = "date string, userid bigint, adid bigint"
    seconds_by_key = {
        ("d", 1, 1): (0, 0, 5, 5, 10),
        (None, 2, None): (5,),
        ("d", 3, 1): (0, 5, None),
        ("d", 4, 1): (0, 5),
    }
    clicks_df = make_df(
        spark,
        f"{key_schema}, second bigint",
        [(*key, second) for key in seconds_by_key for second in seconds_by_key[key]],
    )
    counts = [
        ("d", 1, 1, 5),
        (None, 2, None, 9),
        ("d", 3, 1, 3),
        ("d", 4, 1, 2),
        ("d", 5, 1, 9),
    ]
    totals_df = make_df(spark, f"{key_schema}, total bigint", counts)
    timestamped_df = clicks_df.selectExpr(
        "*", "timestamp_seconds(second) AS arrived_at"
    )
    bans_df = bans.find_users_to_ban_from_totals(timestamped_df, totals_df, 2, **known)
    assert collect_sorted_rows(
        bans_df.selectExpr("userid", "unix_seconds(banned_at)")
    ) == [(1, 5), (2, 5), (3, None)]
