import pytest

from shoptrail import cli
from shoptrail.plans import result_tables
from shoptrail.queries.defaults import DEFAULT_REQUEST
from shoptrail.queries.definitions import discover_queries
from shoptrail.sinks.parquet_tables import ParquetStore
from shoptrail.sinks.results import ParquetResultStore
from shoptrail.streaming.ad_tables import AD_STAT
from tests.builders import action, record, collect_sorted_rows, write_input_tables


@pytest.fixture
def folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    input_dir = write_input_tables(
        tmp_path / "in",
        user_visit_action=[action(city_id=9, click_product_id=5)],
        product_info=[{"product_id": 5}],
        ad_click_log=[record(second) for second in (0, 10, 20)],
    )
    return ["--input", input_dir, "--output", str(tmp_path / "out")]


def test_report_reads_request_from_file_and_prints_task_id(
    spark, folders, tmp_path, capsys
):
    (tmp_path / "request.json").write_text(
        '{startDate: "2019-12-10", endDate: "2019-12-10"}'
    )
    cli.main(
        [
            "areas",
            *folders,
            "--standard-cities",
            "--params",
            f"@{tmp_path}/request.json",
        ]
    )
    results_df = ParquetResultStore(spark, folders[-1]).read(
        result_tables.AREA_TOP3_PRODUCT, capsys.readouterr().out.strip()
    )
    assert collect_sorted_rows(results_df, "area_level", "city_info") == [
        ("D_level", "9:哈尔滨")
    ]


def test_report_reads_from_catalog_after_load(spark, folders, capsys):
    spark.sql("CREATE DATABASE shop")
    report_args = [
        "areas",
        "--catalog",
        "shop",
        *folders[2:],
        "--params",
        DEFAULT_REQUEST.to_json(),
    ]
    with pytest.raises(SystemExit):
        cli.main(report_args)
    assert "user_visit_action: there is no such input" in capsys.readouterr().err
    cli.main(["load", "--catalog", "shop", *folders[:2]])
    cli.main([*report_args, "--task-id", "loaded"])
    assert capsys.readouterr().out == "loaded\n"


def test_invalid_request_exits_with_error_reason(folders, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["sessions", *folders, "--params", "{}"])
    assert "bad_dates" in capsys.readouterr().err


def test_ad_backfill_is_idempotent(spark, folders):
    for _ in range(2):
        cli.main(["ads", *folders, "--backfill", "1", "--threshold", "1"])
    assert collect_sorted_rows(
        ParquetStore(spark, folders[-1]).table(AD_STAT).read()
    ) == [("20191210", "p", "c", 1, 2)]


def test_feed_rerun_does_not_reprocess_input(spark, folders):
    for _ in range(2):
        cli.main(["feed", "click-archive", *folders])
    assert (
        collect_sorted_rows(
            cli.FEEDS["click-archive"](spark, folders[-1]).read(), "minute_key"
        )
        == [("201912101000",)] * 3
    )


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(discover_queries())
