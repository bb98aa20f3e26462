"""Helpers for building small test datasets."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.operators.actions import normalize_actions
from shoptrail.schemas import INPUT_SCHEMAS

BASE_TIME = datetime(2019, 12, 10, 10, tzinfo=UTC)
_record_ids = count(10**12)


def action(
    session: str | None = "s", second: int = 0, page: int = 1, **columns
) -> dict:
    """Build a raw action row timestamped ``second`` seconds after `BASE_TIME`."""
    action_time = BASE_TIME + timedelta(seconds=second)
    time_columns = {
        "date": f"{action_time:%Y-%m-%d}",
        "action_time": f"{action_time:%Y-%m-%d %H:%M:%S}",
    }
    return {
        **time_columns,
        "user_id": 1,
        "session_id": session,
        "page_id": page,
        **columns,
    }


def record(
    arrival: float = 0,
    user: int = 1,
    ad: int = 1,
    *,
    event: float | None = None,
    place: str = "p c",
) -> dict:
    """Build an ad log record that arrives ``arrival`` seconds after `BASE_TIME`. Event time defaults to arrival time."""
    event_millis = int(
        (BASE_TIME.timestamp() + (arrival if event is None else event)) * 1000 + 0.5
    )
    return {
        "record_id": next(_record_ids),
        "arrived_at": BASE_TIME + timedelta(seconds=arrival),
        "log_line": f"{event_millis} {place} {user} {ad}",
    }


def make_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark, name: str, rows) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def typed_actions(spark, rows) -> DataFrame:
    return normalize_actions(table(spark, "user_visit_action", rows))


def make_df(spark, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def write_input_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet. Unspecified tables are empty, and tables passed as None are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        if (rows := tables.get(name, ())) is not None:
            pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def append_log_file(folder: Path | str, name: str, rows) -> None:
    """Atomically add one Parquet file to a log directory."""
    log_dir = Path(folder, f"{name}.parquet")
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), log_dir / "_arriving")
    (log_dir / "_arriving").rename(log_dir / f"{next(_record_ids)}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )
