"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.files import StorageDirectory
from shoptrail.runtime import get_shuffle_partitions, new_work_folder

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed per slice. The derived arrays use roughly 20x as much memory.
SLICE_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    staging_dir = StorageDirectory(spark, new_work_folder(spark, "library"))
    staging_dir.write_bytes("shoptrail-tasks.zip", zip_buffer.getvalue())
    sc.addPyFile(f"{staging_dir.uri}/shoptrail-tasks.zip")
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` after shipping this package to the executors, so that ``func`` can import it."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batch slices that hold about `SLICE_BYTES` in their ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def slice_text_batches(batches: Batches) -> Batches:
    """Split batches on row boundaries into slices of at most `SLICE_BYTES` of ``text`` plus one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(find_run_offsets(cumulative_bytes // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups; group i is rows offsets[i] to offsets[i + 1].

    Unlike ``applyInArrow``, this avoids one call per group, which matters when most groups have only a row or two.
    The caller must bound the group size. Keys must not be null.
    """

    def process_partition(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(
                *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
            )[:-1]
            if offsets[-1]:
                yield from func(batch.slice(0, offsets[-1]), offsets)
            pending = [batch.slice(offsets[-1])]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return map_batches(
        repartition_for_compute(df, *keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition compute-heavy rows with an explicit count, so Spark does not coalesce their small partitions."""
    spark = df.sparkSession
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)), *keys
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    num_rows = len(columns[0])
    is_boundary = np.ones(num_rows + 1, bool)
    is_boundary[1:num_rows] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets: zero, followed by the cumulative sums."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end) into one array."""
    sizes = np.maximum(ends - starts, 0)
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, which must have no nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a numeric list column, which must have no nulls."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    values, offsets = flatten_lists(lists)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
