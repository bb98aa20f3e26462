"""Storage-independent interfaces and merge rules for applying batches of new rows to keyed tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.sinks.layout import TableLayout

VERSION_COLUMN = "_version"


class Delivery(NamedTuple):
    """The idempotency key of a batch of rows. Batch numbers increase from 0 for each source."""

    source: str
    number: int = 0

    @property
    def label(self) -> str:
        """A zero-padded file name that sorts a source's batches in order."""
        return f"{self.source}-{self.number:012d}"


class MergeRule(ABC):
    """A strategy for merging rows from different batches that have the same ``keys``."""

    def __init__(self, *keys: str) -> None:
        self.keys = list(keys)

    def values(self, columns: Iterable[str]) -> list[str]:
        return [name for name in columns if name not in (*self.keys, VERSION_COLUMN)]

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Resolve duplicate keys within one batch. By default, keys must already be unique."""
        return batch_df

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches, ordered by `VERSION_COLUMN`, and drop that column."""


class AddCounts(MergeRule):
    """Insert new keys and increment the values of existing ones."""

    def settle(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(expr(f"sum({name}) AS {name}") for name in self.values(df.columns))
        )


class Upsert(MergeRule):
    """Insert new keys and overwrite the values of existing ones."""

    def combine(self, df: DataFrame) -> DataFrame:
        latest_values = (
            expr(f"max_by({name}, {VERSION_COLUMN}) AS {name}")
            for name in self.values(df.columns)
        )
        return df.groupBy(*self.keys).agg(*latest_values)


class ReplaceGroups(MergeRule):
    """Replace all existing rows for each key in the batch with the batch's rows. Other groups are unchanged."""

    def combine(self, df: DataFrame) -> DataFrame:
        latest_versions_df = df.groupBy(*self.keys).agg(
            expr(f"max({VERSION_COLUMN}) AS {VERSION_COLUMN}")
        )
        return df.join(
            latest_versions_df, [*self.keys, VERSION_COLUMN], "left_semi"
        ).drop(VERSION_COLUMN)


class InsertIfAbsent(MergeRule):
    """Insert only new keys. The table filters out existing keys at write time."""

    def combine(self, df: DataFrame) -> DataFrame:
        return df.drop(VERSION_COLUMN)

    def settle(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.dropDuplicates(self.keys)


@dataclass(frozen=True)
class TableSpec(TableLayout):
    """The definition of a keyed table.

    ``partition`` is a SQL expression over the rule's keys, such as their date, which enables partition pruning
    in reads and merges. ``sorted_by`` names a key column that readers use for selective lookups.
    """

    rule: MergeRule
    partition: str | None = None
    sorted_by: str | None = None


class KeyedTable(Protocol):
    """A single-writer table that applies each batch atomically and exactly once."""

    def holds(self, batch_id: Delivery) -> bool:
        """Return whether the batch has been committed."""

    def read(
        self,
        partitions: Iterable[object] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``partitions`` or to the key values in ``matching``."""

    def merge(self, df: DataFrame, batch_id: Delivery) -> None:
        """Merge ``df`` using the table's rule. ``df`` is not evaluated if the batch is already committed."""

    def replace(self, df: DataFrame, batch_id: Delivery) -> None:
        """Overwrite the entire table with ``df``."""


class TableStore(Protocol):
    """A storage backend for keyed tables."""

    def table(self, spec: TableSpec) -> KeyedTable:
        """Open a table. A new table starts empty."""
