"""The ready-made queries by name, and their results restated in plain DuckDB SQL.

The SQL takes the direct route, with whole-session windows and pairwise joins. It documents the results and
lets the tests check the distributed versions against an independent one.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Every public function of the topic packages."""
    topics = [
        f"{__package__}.{found.name}"
        for found in pkgutil.iter_modules([str(_QUERIES_DIR)])
        if found.ispkg
    ]
    return {
        name: function
        for topic in topics
        for name, function in inspect.getmembers(
            import_module(topic), inspect.isfunction
        )
        if function.__module__ == topic and not name.startswith("_")
    }


def with_shared_tables(select: str) -> str:
    """Put the definitions of ``shared_tables.sql``, such as the valid actions, in front of a query."""
    return f"{(_QUERIES_DIR / 'shared_tables.sql').read_text('utf-8')}SELECT * FROM (\n{select}\n)"


def load_sql_queries() -> dict[str, str]:
    """A complete statement over views of the input tables for each query that has one."""
    return {
        file.stem: with_shared_tables(file.read_text("utf-8"))
        for file in sorted(_QUERIES_DIR.glob("*/*.sql"))
    }
