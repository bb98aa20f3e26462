"""Check that corpus queries with a reference SQL implementation match its DuckDB results exactly."""

import duckdb
import pytest

from shoptrail.llm import queries
from tests.plain_sql import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "table", "scale"),
    [
        (queries.exact_top_k, "embeddings", "sf0.1"),
        (queries.jaccard_join, "documents", "sf0.01"),
    ],
)
def test_query_matches_reference_sql(spark, data_root, query, table, scale):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/{scale}/{table}.parquet'"
        )
        expected = conn.sql(queries.read_reference_sql(query)).to_arrow_table()
    assert_tables_equal(query(spark, f"{data_root}/{scale}"), expected)
