"""Tests for batch job outputs, input validation and idempotent reruns."""

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.plans import reports, result_tables, stored_requests, warehouse
from shoptrail.plans.workspace import Workspace
from shoptrail.queries.defaults import DEFAULT_REQUEST
from shoptrail.request import Cohort, InvalidRequestError
from shoptrail.schemas import SchemaMismatchError
from shoptrail.sinks.merging import Delivery
from shoptrail.sinks.parquet_tables import ParquetTable
from shoptrail.sources.tables import CatalogTables, FolderTables, PreparedTables
from tests.builders import (
    action,
    collect_sorted_rows,
    typed_actions,
    write_input_tables,
)

SEARCH_COHORT_REQUEST = replace(
    DEFAULT_REQUEST,
    cohort=Cohort(20, 50, ("clerk",), ("Velmora",), "male", ("tea",), (7,)),
)
ACTIONS = [
    action("a", 0, 1, search_keyword="tea"),
    action("a", 86400, 2, click_category_id=7, search_keyword="cups"),
    action("b", 0, 1, click_category_id=7),
    action("b", action_time="noon"),
    action("c", date=""),
    action("c", date="2018-01-01", action_time="noon"),
]


@pytest.fixture
def shop(tmp_path):
    users = [
        {
            "user_id": 1,
            "age": 30,
            "professional": "clerk",
            "city": "Velmora",
            "sex": "male",
        }
    ]
    params_by_task = {
        "all": DEFAULT_REQUEST.to_json(),
        "broken": "{",
        "searchers": SEARCH_COHORT_REQUEST.to_json(),
        "same": DEFAULT_REQUEST.to_json(),
    }
    tasks = [
        {"taskid": task_id, "task_params": params}
        for task_id, params in params_by_task.items()
    ]
    return write_input_tables(
        tmp_path / "in", user_visit_action=ACTIONS, user_info=users, analysis_task=tasks
    )


@pytest.fixture
def workspace(spark, shop, tmp_path):
    return Workspace.in_folders(spark, shop, str(tmp_path / "out"))


def test_rerun_does_not_duplicate_results_or_quarantined_rows(workspace):
    for task_id, request in [
        ("one", DEFAULT_REQUEST),
        ("two", SEARCH_COHORT_REQUEST),
        ("one", DEFAULT_REQUEST),
    ]:
        reports.run_session_shares(workspace, request.to_json(), task_id)
    results_df = workspace.results.read(result_tables.SESSION_STAT_RATIO)
    assert collect_sorted_rows(results_df, "taskid", "session_count") == [
        ("one", 2),
        ("two", 1),
    ]
    rejected_df = workspace.quarantine.read(result_tables.REJECTED_ACTIONS, "one")
    assert collect_sorted_rows(rejected_df, "session_id", "reason") == [
        ("b", "bad_time"),
        ("c", "bad_date"),
    ]


def test_inclusive_option_includes_start_and_end_dates(workspace):
    single_day_params = replace(
        DEFAULT_REQUEST, start=date(2019, 12, 10), end=date(2019, 12, 10)
    ).to_json()
    reports.run_session_shares(workspace, single_day_params, "default")
    reports.run_session_shares(
        workspace, single_day_params, "inclusive", inclusive=True
    )
    results_df = workspace.results.read(result_tables.SESSION_STAT_RATIO)
    assert collect_sorted_rows(results_df, "taskid", "session_count") == [
        ("default", 0),
        ("inclusive", 2),
    ]


def test_invalid_parameters_are_rejected_before_any_write(workspace, tmp_path):
    jobs = [
        reports.run_session_report,
        reports.run_session_shares,
        reports.run_page_report,
        reports.run_area_report,
    ]
    for job in jobs:
        with pytest.raises(InvalidRequestError):
            job(workspace, replace(DEFAULT_REQUEST, end=date(2001, 1, 1)).to_json())
    with pytest.raises(InvalidRequestError, match="two pages"):
        reports.run_page_report(
            workspace, replace(DEFAULT_REQUEST, page_path=(1,)).to_json()
        )
    assert not (tmp_path / "out").exists()


def test_processes_valid_stored_requests_and_quarantines_invalid_ones(
    workspace, monkeypatch
):
    monkeypatch.setattr(stored_requests, "REQUESTS_PER_PASS", 2)
    stored_requests.run_all_session_ratios(workspace)
    results_df = workspace.results.read(result_tables.SESSION_STAT_RATIO)
    assert collect_sorted_rows(results_df, "taskid", "session_count") == [
        ("all", 2),
        ("same", 2),
        ("searchers", 1),
    ]
    rejected_df = workspace.quarantine.read(result_tables.REJECTED_TASKS)
    assert collect_sorted_rows(rejected_df) == [
        ("session_stat_ratio", "broken", "bad_json")
    ]


def test_warehouse_load_fully_overwrites_tables_used_by_reports(spark, shop, workspace):
    spark.sql("CREATE DATABASE loaded")
    source = FolderTables(spark, shop)
    catalog = CatalogTables(spark, "loaded")
    for _ in range(2):
        warehouse.load_warehouse(source, catalog)
    assert collect_sorted_rows(
        catalog.read("user_visit_action")
    ) == collect_sorted_rows(source.read("user_visit_action"))

    pq.write_table(
        pa.table({"product_id": ["one"], "product_name": ["tea"]}),
        f"{shop}/product_info.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="product_id is string.*extend_info is missing"
    ):
        warehouse.load_warehouse(source, catalog)
    reports.run_page_report(
        replace(workspace, tables=catalog), DEFAULT_REQUEST.to_json(), "pages"
    )
    assert collect_sorted_rows(workspace.results.read(result_tables.PAGE_SPLIT_RATIO))[
        0
    ] == ("pages", 1, "1_2", 0.5)


def test_report_on_typed_table_prunes_date_partitions(workspace, tmp_path):
    prepared_tables = warehouse.store_typed_actions(workspace, str(tmp_path / "typed"))
    assert collect_sorted_rows(prepared_tables.actions()) == collect_sorted_rows(
        workspace.tables.actions()
    )
    assert workspace.quarantine.read(result_tables.REJECTED_ACTIONS).count() == 3

    # Write a deliberately corrupt file to a partition outside the date range. Any job that read it would fail.
    (tmp_path / "typed" / "date=2020-06-01").mkdir()
    (tmp_path / "typed" / "date=2020-06-01" / "part-0.parquet").write_text(
        "not Parquet"
    )
    reports.run_page_report(
        replace(workspace, tables=prepared_tables), DEFAULT_REQUEST.to_json(), "pages"
    )
    assert collect_sorted_rows(workspace.results.read(result_tables.PAGE_SPLIT_RATIO))[
        0
    ] == ("pages", 1, "1_2", 0.5)


def test_reassigning_late_actions_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        action("on time"),
        action("late", date="2019-12-12"),
        action("elsewhere", 5 * 86400),
    ]
    table = ParquetTable(spark, str(tmp_path), warehouse.ACTIONS_BY_DAY)
    table.replace(typed_actions(spark, rows * 2), Delivery("load"))
    unaffected_files = table.read(["2019-12-15"]).inputFiles()
    summary = collect_sorted_rows(
        warehouse.reassign_late_actions(table, Delivery("refile", 1))
    )
    assert [(day.day, *counts) for day, *counts in summary] == [
        (10, 2, 0, 2, 4),
        (12, 2, 2, 0, 0),
        (15, 2, 0, 0, 2),
    ]
    assert table.read(["2019-12-15"]).inputFiles() == unaffected_files

    files_before_rerun = set(tmp_path.rglob("*"))
    warehouse.reassign_late_actions(table, Delivery("refile", 2))
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_typed_table_reload_drops_stale_partitions(spark, workspace, tmp_path):
    assert warehouse.store_typed_actions(workspace, str(tmp_path / "typed")).days == [
        "2019-12-10",
        "2019-12-11",
    ]
    for name, rows in {"one row": [action("new")], "no rows": []}.items():
        smaller_workspace = replace(
            workspace,
            tables=FolderTables(
                spark, write_input_tables(tmp_path / name, user_visit_action=rows)
            ),
        )
        warehouse.store_typed_actions(smaller_workspace, str(tmp_path / "typed"))
        reopened_tables = PreparedTables(workspace.tables, str(tmp_path / "typed"))
        assert collect_sorted_rows(reopened_tables.actions(), "session_id") == [
            ("new",)
        ] * len(rows)


def test_warehouse_reload_leaves_no_orphan_files(spark, shop, tmp_path):
    catalog = CatalogTables(spark, "located")
    file_counts = []
    for _ in range(2):
        catalog.create_database(str(tmp_path / "it's here"))
        warehouse.load_warehouse(FolderTables(spark, shop), catalog)
        file_counts.append(len(list((tmp_path / "it's here").rglob("*.parquet"))))
    assert file_counts == [3, 3]
