"""Keyed tables in plain Parquet, for clusters without a database or a table format.

Each batch is written to a new folder and committed by renaming a small commit file into place. The commit file
lists the folders that make up each partition, so readers never see a failed write.
"""

import json
import uuid
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.files import StorageDirectory
from shoptrail.runtime import checkpoint, small_tasks
from shoptrail.sinks.layout import TableLayout
from shoptrail.sinks.merging import VERSION_COLUMN, Delivery, InsertIfAbsent, TableSpec

PARTITION = "part"
MAX_STREAM_LAYERS = 12
RETAINED_VERSIONS = 360
# Lookups of up to this many keys are pushed down to the Parquet reader, which then reads only the matching pages.
MAX_PUSHDOWN_KEYS = 256
LOOKUP_PAGE_ROWS = 1000
# Below this size, a full scan is faster than collecting the keys for pushdown.
MIN_LOOKUP_BYTES = 1 << 18


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    deliveries: dict[str, int] = field(default_factory=dict)
    layers: dict[str, list[str]] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"commits/{self.version:012d}.json"

    @property
    def folders(self) -> set[str]:
        return {
            layer.rpartition("/")[0]
            for layers in self.layers.values()
            for layer in layers
        }


class ParquetTable:
    """A `KeyedTable` that sees the snapshot taken when it was opened, plus batches committed through this instance.

    With ``max_layers`` set to 1, a merge rewrites the affected partitions (copy-on-write). With a higher value, each
    batch stores only its own rows as a layer, and reads combine the layers (merge-on-read). Once a partition has
    ``max_layers`` layers of similar size, they are compacted into one and larger layers are left unchanged, so a
    row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        max_layers: int = 1,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = StorageDirectory(spark, path)
        self._max_layers = max_layers
        self._kept_versions = kept_versions
        self._partition = f"string({spec.partition})" if spec.partition else "'all'"
        self._own_commits: deque[tuple[_Commit, str]] = deque()
        self._own_old_folders: set[str] = set()
        commits = self._folder.entries("commits")
        self._head = (
            _Commit(**json.loads(self._folder.read_text(f"commits/{commits[-1]}")))
            if commits
            else _Commit()
        )

    @property
    def partitions(self) -> set[str]:
        """The table's non-empty partitions."""
        return set(self._head.layers)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        if not self.spec.partition:
            return {"all"}
        return set(df.selectExpr(f"collect_set({self._partition})").first()[0])

    def holds(self, batch_id: Delivery) -> bool:
        return self._head.deliveries.get(batch_id.source, -1) >= batch_id.number

    def read(
        self,
        partitions: Iterable[object] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        selected_partitions = (
            self.partitions
            if partitions is None
            else self.partitions & set(map(str, partitions))
        )
        if not selected_partitions:
            return self.spec.no_rows(self.spark)
        layers = self._layers_of(selected_partitions)
        df = self._scan(layers)
        if matching is not None:
            df = df.where(self._pushed_keys(matching, layers)).join(
                matching, matching.columns, "left_semi"
            )
        if len(layers) > len(selected_partitions):
            df = self.spec.rule.combine(df)
        return df.select(*self.spec.columns)

    def merge(self, df: DataFrame, batch_id: Delivery) -> None:
        if self.holds(batch_id):
            return
        rule = self.spec.rule
        df = rule.settle(df.select(*self.spec.columns))
        if self._max_layers == 1 and self.partitions:
            df = checkpoint(df)
            layers_to_compact = self._layers_of(
                self.partitions & self.partitions_of(df)
            )
        else:
            layers_to_compact = [
                layer
                for layers in self._head.layers.values()
                for layer in self._due_for_folding(layers)
            ]

        if isinstance(rule, InsertIfAbsent) and self.partitions:
            df = df.join(
                self.read(self.partitions_of(df), df.select(*rule.keys)),
                rule.keys,
                "left_anti",
            )
        if layers_to_compact:
            batch_df = df.withColumn(VERSION_COLUMN, lit(self._head.version + 1))
            df = rule.combine(self._scan(layers_to_compact).unionByName(batch_df))
        self._commit(df, batch_id, layers_to_compact)

    def replace(
        self,
        df: DataFrame | None,
        batch_id: Delivery,
        partitions: Iterable[object] | None = None,
    ) -> None:
        """Atomically drop ``partitions`` (all by default) and write ``df``, if given."""
        if not self.holds(batch_id):
            dropped_partitions = (
                self.partitions
                if partitions is None
                else self.partitions & set(map(str, partitions))
            )
            self._commit(df, batch_id, self._layers_of(dropped_partitions))

    def unused_folders(self) -> list[str]:
        """Return paths the current version does not reference. The table owner must remove those from earlier runs."""
        folders = {f"data/{name}" for name in self._folder.entries("data")}
        return [
            f"{self._folder.path}/{folder}"
            for folder in sorted(folders - self._head.folders)
        ]

    def _commit(
        self, df: DataFrame | None, batch_id: Delivery, dropped_layers: Sequence[str]
    ) -> None:
        version = self._head.version + 1
        folder = f"data/{version:012d}-{uuid.uuid4().hex[:8]}"
        sizes = {
            layer: self._size(layer)
            for layer in self._layers_of(self.partitions)
            if layer not in dropped_layers
        }
        if df is not None:
            sizes |= {
                layer: self._folder.size(layer)
                for layer in self._write(df, folder, version)
            }
        layers: dict[str, list[str]] = {}
        for layer in sizes:
            layers.setdefault(
                unquote(layer.rpartition(f"/{PARTITION}=")[2]), []
            ).append(layer)

        commit = _Commit(
            version,
            {**self._head.deliveries, batch_id.source: batch_id.number},
            layers,
            sizes,
        )
        self._folder.write_text(f"{folder}/commit.json", json.dumps(asdict(commit)))
        self._folder.create("commits")
        self._folder.publish(f"{folder}/commit.json", commit.file_name)
        self._head = commit
        self._own_commits.append((commit, folder))
        self._discard_superseded()

    def _layers_of(self, partitions: set[str]) -> list[str]:
        return [
            layer for name in sorted(partitions) for layer in self._head.layers[name]
        ]

    def _size(self, *layers: str) -> int:
        return sum(
            self._head.sizes.get(layer) or self._folder.size(layer) for layer in layers
        )

    def _due_for_folding(self, layers: list[str]) -> list[str]:
        """Return the layers to compact, starting at the oldest that is no larger than all newer layers combined.

        Return an empty list if fewer than ``max_layers`` qualify.
        """
        while layers and self._size(layers[0]) > self._size(*layers[1:]):
            layers = layers[1:]
        return layers if len(layers) >= self._max_layers else []

    def _pushed_keys(self, matching: DataFrame, layers: Sequence[str]) -> Column:
        sort_key = self.spec.sorted_by
        if sort_key not in matching.columns or self._size(*layers) < MIN_LOOKUP_BYTES:
            return lit(True)
        values = [
            value
            for (value,) in matching.select(sort_key)
            .distinct()
            .take(MAX_PUSHDOWN_KEYS + 1)
        ]
        return (
            _equals_any(col(sort_key), values)
            if len(values) <= MAX_PUSHDOWN_KEYS
            else lit(True)
        )

    def _scan(self, layers: Sequence[str]) -> DataFrame:
        paths = (f"{self._folder.path}/{layer}" for layer in layers)
        return self.spark.read.schema(
            f"{self.spec.schema}, {VERSION_COLUMN} bigint"
        ).parquet(*paths)

    def _write(self, df: DataFrame, folder: str, version: int) -> list[str]:
        output_df = df.selectExpr(
            *self.spec.columns,
            f"{version}L AS {VERSION_COLUMN}",
            f"{self._partition} AS {PARTITION}",
        )
        writer = output_df.write
        if self.spec.sorted_by:
            writer = output_df.sortWithinPartitions(
                PARTITION, self.spec.sorted_by
            ).write
            writer = writer.option("parquet.page.row.count.limit", LOOKUP_PAGE_ROWS)
        # Rows are not shuffled by the partition column, so a skewed day is written by every task that holds its rows.
        # Each task sorts its entire input by the partition column.
        with small_tasks(self.spark):
            writer.partitionBy(PARTITION).parquet(f"{self._folder.path}/{folder}")
        return [
            f"{folder}/{name}"
            for name in self._folder.entries(folder)
            if name.startswith(f"{PARTITION}=")
        ]

    def _discard_superseded(self) -> None:
        """Delete files this instance wrote that no retained version uses. Files from earlier runs are left in place."""
        if len(self._own_commits) <= self._kept_versions:
            return
        expired_commit, folder = self._own_commits.popleft()
        self._folder.discard(expired_commit.file_name)
        self._own_old_folders.add(folder)
        oldest_retained_commit, _ = self._own_commits[0]
        for unused_folder in self._own_old_folders - oldest_retained_commit.folders:
            self._folder.discard(unused_folder)
            self._own_old_folders.remove(unused_folder)


def _equals_any(column: Column, values: Sequence[object]) -> Column:
    """Build a balanced OR tree of equality predicates. Parquet's page index would reduce an IN list to its min/max."""
    if len(values) <= 1:
        return column.isin(*values)
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])


@dataclass(frozen=True)
class ParquetStore:
    """A `TableStore` with one subfolder per table."""

    spark: SparkSession
    path: str
    max_layers: int = 1

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/{spec.name}", spec, self.max_layers
        )


class AppendOnlySink:
    """An append-only Parquet sink with one subfolder per batch, so retries never duplicate rows."""

    def __init__(
        self, spark: SparkSession, base_path: str, layout: TableLayout
    ) -> None:
        self.spark = spark
        self._folder = StorageDirectory(spark, f"{base_path}/{layout.name}")
        self._layout = layout

    def holds(self, batch_id: Delivery) -> bool:
        return self._folder.exists(batch_id.label)

    def append(self, df: DataFrame, batch_id: Delivery) -> None:
        if self.holds(batch_id):
            return
        # Readers skip names that start with an underscore.
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        df.select(*self._layout.columns).write.parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        self._folder.publish(staging_dir, batch_id.label)

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return self._layout.no_rows(self.spark)
        return self.spark.read.schema(self._layout.schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream existing and future batches. Each trigger reads all available batches, so none is ever split."""
        self._folder.create("")
        return self.spark.readStream.schema(self._layout.schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )
