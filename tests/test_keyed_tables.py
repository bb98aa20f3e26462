"""Test that keyed tables behave consistently in Parquet, with or without layers, and in a database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shoptrail.files import StorageDirectory
from shoptrail.sinks.layout import TableLayout
from shoptrail.sinks.merging import AddCounts, Delivery, TableSpec
from shoptrail.sinks.parquet_tables import AppendOnlySink, ParquetTable
from shoptrail.streaming.ad_tables import AD_STAT
from tests.builders import make_df, collect_sorted_rows

SCHEMA = "day string, id bigint, clicks bigint"
COUNTS_SPEC = TableSpec("counts", SCHEMA, AddCounts("day", "id"), partition="day")
LARGE_ID = 2**62
FIRST_BATCH = [("a/1", 1, 10), ("a/1", LARGE_ID, 20), ("007", 1, 30)]
SECOND_BATCH = [("a/1", 1, 1), ("a/1", 3, 2), ("A/1", 1, 3)]
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_written_rows_are_not_visible_until_committed(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped before the commit")

    table = ParquetTable(spark, str(tmp_path), COUNTS_SPEC)
    sink = AppendOnlySink(spark, str(tmp_path), TableLayout("out", SCHEMA))
    batch_df = make_df(spark, SCHEMA, FIRST_BATCH)
    with monkeypatch.context() as patch:
        patch.setattr(StorageDirectory, "publish", fail_publish)
        for write in (table.merge, sink.append):
            with pytest.raises(OSError):
                write(batch_df, Delivery("load"))
    assert (
        collect_sorted_rows(ParquetTable(spark, str(tmp_path), COUNTS_SPEC).read())
        == collect_sorted_rows(sink.read())
        == []
    )
    for write in (table.merge, sink.append, sink.append):
        write(batch_df, Delivery("load"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(sink.read())
        == sorted(FIRST_BATCH)
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), COUNTS_SPEC)
    table.merge(make_df(spark, SCHEMA, FIRST_BATCH), Delivery("load", 1))
    unaffected_files = table.read(["007"]).inputFiles()
    affected_files = table.read(["a/1"]).inputFiles()
    table.merge(make_df(spark, SCHEMA, SECOND_BATCH), Delivery("load", 2))
    assert table.read(["007"]).inputFiles() == unaffected_files
    assert not set(table.read().inputFiles()) & set(affected_files)


def test_long_run_compacts_layers_and_deletes_only_its_own_files(spark, tmp_path):
    ParquetTable(spark, str(tmp_path), COUNTS_SPEC).merge(
        make_df(spark, SCHEMA, [("a", 1, 100)]), Delivery("earlier-run")
    )
    previous_run_files = set(tmp_path.rglob("*"))
    table = ParquetTable(
        spark, str(tmp_path), COUNTS_SPEC, max_layers=2, kept_versions=1
    )
    table.merge(make_df(spark, SCHEMA, [("b", 1, 5)]), Delivery("once"))
    for batch_number in range(6):
        table.merge(
            make_df(spark, SCHEMA, [("a", 1, 1)]), Delivery("stream", batch_number)
        )
    assert collect_sorted_rows(
        ParquetTable(spark, str(tmp_path), COUNTS_SPEC).read()
    ) == [("a", 1, 106), ("b", 1, 5)]
    assert len(list((tmp_path / "data").iterdir())) <= 4
    assert previous_run_files <= set(tmp_path.rglob("*"))


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        ParquetTable(spark, str(tmp_path), COUNTS_SPEC) for _ in range(2)
    )
    first_writer.merge(make_df(spark, SCHEMA, FIRST_BATCH), Delivery("one"))
    with pytest.raises(FileExistsError):
        second_writer.merge(make_df(spark, SCHEMA, SECOND_BATCH), Delivery("other"))


def test_superseded_folders_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    for batch_number in (1, 2):
        table = ParquetTable(spark, str(tmp_path), COUNTS_SPEC)
        table.replace(
            make_df(spark, SCHEMA, FIRST_BATCH), Delivery("load", batch_number)
        )
    assert table.unused_folders() == [str(min((tmp_path / "data").iterdir()))]
