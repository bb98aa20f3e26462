import os

import pytest

from shoptrail.runtime import build_session
from tests.builders import collect_sorted_rows, write_input_tables
from tests.odd_shop import build_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("shoptrail-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_root):
    """Directory containing the smallest dataset (sf0.001) with edge-case rows added."""
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **build_edge_case_tables(f"{data_root}/sf0.001")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a predefined query on the given test tables and collects its sorted rows."""

    def run_query(query, *columns, **tables):
        return collect_sorted_rows(
            query(spark, write_input_tables(tmp_path / "shop", **tables)), *columns
        )

    return run_query
