"""Run the queries' plain SQL in DuckDB and compare results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.queries.definitions import with_shared_tables
from shoptrail.schemas import INPUT_SCHEMAS


def run_statement(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return database.sql(statement).to_arrow_table()


def fetch_rows(data_dir: str, select: str) -> list[tuple]:
    """The rows of a query that may use the shared definitions."""
    return [
        tuple(row.values())
        for row in run_statement(data_dir, with_shared_tables(select)).to_pylist()
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(kind) else kind
        for kind in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    exact_first = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in exact_first])


def assert_tables_equal(found: DataFrame, expected: pa.Table) -> None:
    """Same column names, types and rows, in any row order."""
    left = _sort_table(found.toArrow())
    right = _sort_table(expected)
    assert left.schema == right.schema
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), rtol=1e-12, err_msg=name
            )
        elif not left[name].equals(right[name]):
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            raise AssertionError(
                next(
                    f"{one} != {other}"
                    for one, other in pairs
                    if one[name] != other[name]
                )
            )
