"""Test that each built-in query with a reference SQL definition returns exactly the same result as that SQL."""

import pytest

from shoptrail.queries.definitions import discover_queries, load_sql_queries
from tests.plain_sql import assert_tables_equal, run_statement

QUERIES = discover_queries()
STATEMENTS = load_sql_queries()
JOBS = [
    "session_report_job",
    "session_ratio_from_partials_job",
    "page_conversion_job",
    "area_top3_product_job",
]


@pytest.mark.parametrize("name", [*JOBS])
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, empty_dir), run_statement(empty_dir, STATEMENTS[name])
    )
