"""Readers for the input tables, backed by a Parquet directory or the catalog."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shoptrail.files import StorageDirectory
from shoptrail.functions.parsing import is_valid_date
from shoptrail.operators.actions import normalize_actions, rejected_actions
from shoptrail.operators.ad_log import parse_valid_clicks
from shoptrail.request import DateRange
from shoptrail.schemas import (
    INPUT_SCHEMAS,
    TYPED_ACTIONS_SCHEMA,
    SchemaMismatchError,
    validate_schema,
)

# Default (city id, name, sales area) rows for shops without their own city table.
STANDARD_CITIES = (
    (0, "北京", "华北"),
    (1, "上海", "华东"),
    (2, "南京", "华东"),
    (3, "广州", "华南"),
    (4, "三亚", "华南"),
    (5, "武汉", "华中"),
    (6, "长沙", "华中"),
    (7, "西安", "西北"),
    (8, "成都", "西南"),
    (9, "哈尔滨", "东北"),
)


def standard_cities(spark: SparkSession) -> DataFrame:
    """Return `STANDARD_CITIES` as a DataFrame with the city table's schema."""
    values_sql = ", ".join(
        f"({city_id}L, '{name}', '{area}')" for city_id, name, area in STANDARD_CITIES
    )
    return spark.sql(f"VALUES {values_sql} AS city_info(city_id, city_name, area)")


def _in_any_date_range(date_ranges: Sequence[DateRange]) -> Column:
    return (
        reduce(or_, (date_range.holds() for date_range in dict.fromkeys(date_ranges)))
        if date_ranges
        else lit(True)
    )


class Tables(ABC):
    """Base class for reading input tables by name with their declared schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the input table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the raw rows of an input table."""

    @abstractmethod
    def stored_schema(self, name: str) -> StructType:
        """Return the table's actual schema in storage."""

    def verify(self, *names: str) -> None:
        """Raise on missing tables and missing or mistyped columns. A missing column would otherwise read as null."""
        for name in names:
            if not self.exists(name):
                raise SchemaMismatchError(f"{name}: there is no such input")
            validate_schema(name, self.stored_schema(name))

    def actions(self, *date_ranges: DateRange) -> DataFrame:
        """Return valid, typed actions, limited to ``date_ranges`` if given. The filter is pushed down to the scan."""
        return normalize_actions(
            self.read("user_visit_action").where(_in_any_date_range(date_ranges))
        )

    def unusable_actions(self, *date_ranges: DateRange) -> DataFrame:
        """Return raw rows that `actions` rejects in ``date_ranges``, plus rows with an invalid date, with reasons."""
        return rejected_actions(
            self.read("user_visit_action").where(
                _in_any_date_range(date_ranges) | ~is_valid_date("date")
            )
        )

    def clicks(self) -> DataFrame:
        """Return valid, typed ad clicks."""
        return parse_valid_clicks(self.read("ad_click_log"))


class FolderTables(Tables):
    """Input tables stored as ``<folder>/<name>.parquet``, each a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def exists(self, name: str) -> bool:
        return StorageDirectory(self.spark, self.folder).exists(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        # Spark puts partition columns last, so restore the declared column order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def stored_schema(self, name: str) -> StructType:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet").schema


class CatalogTables(Tables):
    """Input tables stored in the catalog, by default in the current database."""

    def __init__(self, spark: SparkSession, database: str | None = None) -> None:
        super().__init__(spark)
        self.database = database or spark.catalog.currentDatabase()

    def create_database(self, location: str) -> None:
        """Create the database at ``location`` if it does not exist."""
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{escaped_location}'"
        )

    def full_name(self, name: str) -> str:
        """Return the qualified table name, which a temporary view cannot shadow."""
        return f"`{self.database}`.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name)).to(INPUT_SCHEMAS[name])

    def stored_schema(self, name: str) -> StructType:
        return self.spark.table(self.full_name(name)).schema


class PreparedTables(Tables):
    """Wraps ``source``, reading actions from a typed, date-partitioned table instead.

    Jobs benefit from partition pruning and skip repeated validation and parsing. Only the dates in the latest
    load manifest belong to the table; other partitions are ignored and may be deleted.
    """

    def __init__(self, source: Tables, actions_path: str) -> None:
        super().__init__(source.spark)
        self.source = source
        self.actions_path = actions_path
        self._loads = StorageDirectory(self.spark, f"{actions_path}/_loads")

    def record_days(self, dates: Sequence[str]) -> None:
        """Write a load manifest listing all of the table's current ``dates``, formatted as yyyy-MM-dd."""
        self._loads.publish_text(
            f"load-{len(self._loads.entries()):08d}", "\n".join(sorted(dates))
        )

    @property
    def days(self) -> list[str]:
        """The dates listed in the latest load manifest."""
        manifests = [name for name in self._loads.entries() if name.startswith("load-")]
        if not manifests:
            raise SchemaMismatchError(
                f"{self.actions_path}: no load of typed actions has finished here"
            )
        return self._loads.read_text(manifests[-1]).split()

    def exists(self, name: str) -> bool:
        return self.source.exists(name)

    def read(self, name: str) -> DataFrame:
        return self.source.read(name)

    def stored_schema(self, name: str) -> StructType:
        return self.source.stored_schema(name)

    def actions(self, *date_ranges: DateRange) -> DataFrame:
        actions_df = self.spark.read.schema(TYPED_ACTIONS_SCHEMA).parquet(
            self.actions_path
        )
        is_loaded = col("date").cast("string").isin(self.days)
        return actions_df.where(is_loaded & _in_any_date_range(date_ranges)).select(
            *INPUT_SCHEMAS["user_visit_action"].names
        )

    def unusable_actions(self, *date_ranges: DateRange) -> DataFrame:
        """Return an empty DataFrame, since invalid rows were quarantined when the table was written."""
        return self.source.unusable_actions().limit(0)
