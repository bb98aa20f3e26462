"""Read WARC records directly from ZIP packages such as WACZ files, without extracting them.

Each package's ZIP central directory is loaded into a table of members, and its CDXJ indexes into a table of record
locations. Spark joins and filters the two, then coalesces adjacent records into byte ranges. Any task can read any
range, so a single large package is read in parallel, and URL filters are pushed down to skip non-matching records.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, from_json, get, lag, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.storage import open_random_access
from shoptrail.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    repartition_for_compute,
)
from shoptrail.llm.warc_records import parse_records
from shoptrail.llm.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    read_members,
)
from shoptrail.runtime import materialize_to_parquet

RANGE_BYTES = 8 << 20
BUFFER_BYTES = 1 << 20
ROWS_PER_BATCH = 10_000

WARC_MEMBER_PATTERN = r"\.warc(\.gz)?$"
INDEX_MEMBER_PATTERN = r"\.cdxj?(\.gz)?$"
RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def list_members(packages_df: DataFrame) -> DataFrame:
    """Return (path, name, method, start, size) for every member of the ZIP files in ``packages_df.path``."""
    paths_df = packages_df.select("path").where("path IS NOT NULL").distinct()
    return _read_file_parts(
        repartition_for_compute(paths_df, "path"),
        lambda file, _: (member._asdict() for member in read_members(file)),
        "path string, name string, method int, start long, size long",
    )


def read_indexes(members_df: DataFrame) -> DataFrame:
    """Return (path, filename, url, offset, length) for each line of the CDXJ indexes in ``members_df``."""

    def read_lines(file: pa.NativeFile, member: dict) -> Iterator[dict]:
        return (
            {"line": line.decode(errors="replace")}
            for line in _open_range(file, member)
        )

    indexes_df = repartition_for_compute(
        members_df.where(col("name").rlike(INDEX_MEMBER_PATTERN)), "path", "name"
    )
    entry_schema = "filename string, url string, offset string, length string"
    return (
        _read_file_parts(indexes_df, read_lines, "path string, line string")
        .select(
            "path",
            from_json(get(split("line", " ", 3), 2), entry_schema).alias("entry"),
        )
        .selectExpr(
            "path",
            "entry.filename",
            "entry.url",
            "bigint(entry.offset) offset",
            "bigint(entry.length) length",
        )
        .dropna(subset=["filename", "offset", "length"])
    )


def read_archives(
    packages_df: DataFrame,
    url_filter: Callable[[Column], Column] | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the records of the packages in ``packages_df.path`` as `RECORD_SCHEMA`, optionally filtered by URL.

    For an indexed WARC member, only the indexed records are read. An unindexed member is scanned in full by a single
    task. Revisit records have a null ``payload`` but report the original payload's size and digest. Null paths are
    skipped, and repeated packages and index lines are deduplicated. Corrupt data raises `CorruptArchiveError`.
    """
    url_predicate = url_filter(col("url")) if url_filter else lit(True)
    members_df = materialize_to_parquet(list_members(packages_df), "members")
    entries_df = materialize_to_parquet(read_indexes(members_df), "index-entries")
    warcs_df = members_df.where(col("name").rlike(WARC_MEMBER_PATTERN))
    # Index offsets cannot be used to seek within a ZIP-compressed member, so treat it as unindexed.
    warcs_df = warcs_df.selectExpr(
        "*",
        f"if(method = {STORED}, regexp_replace(name, '^archive/', ''), NULL) AS filename",
    )

    indexed_df = entries_df.where(url_predicate).join(warcs_df, ["path", "filename"])
    indexed_df = indexed_df.selectExpr(
        "path", "name", "method", "start + offset AS start", "length AS size"
    )
    unindexed_df = warcs_df.join(
        entries_df.select("path", "filename").distinct(),
        ["path", "filename"],
        "left_anti",
    )
    ranges_df = _coalesce_adjacent_ranges(indexed_df, range_bytes).unionByName(
        unindexed_df.drop("filename")
    )
    ranges_df = repartition_for_compute(
        ranges_df, "path", expr(f"start div {range_bytes}")
    ).sortWithinPartitions("path", "start")
    records_df = _read_file_parts(
        ranges_df,
        lambda file, part: parse_records(_open_range(file, part)),
        RECORD_SCHEMA,
    )
    return records_df.where(url_predicate)


def _coalesce_adjacent_ranges(records_df: DataFrame, range_bytes: int) -> DataFrame:
    """Merge contiguous records that start in the same ``range_bytes``-sized block into a single byte range."""
    block_window = Window.partitionBy("path", "name", "stretch").orderBy("start")
    follows_gap = col("start") > lag(col("start") + col("size")).over(block_window)
    return (
        records_df.withColumn("stretch", expr(f"start div {range_bytes}"))
        .withColumn("follows_gap", follows_gap)
        .withColumn("run", count_if("follows_gap").over(block_window))
        .groupBy("path", "name", "stretch", "method", "run")
        .agg(F.min("start").alias("first"), expr("max(start + size) AS end"))
        .selectExpr("path", "name", "method", "first AS start", "end - first AS size")
    )


def _read_file_parts(
    parts_df: DataFrame,
    read_fn: Callable[[pa.NativeFile, dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Call ``read_fn`` with the open file for each (path, ...) row and emit its output in size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for path, file_parts in groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("path"),
        ):
            with _open_archive(path) as file:
                for row in (row for part in file_parts for row in read_fn(file, part)):
                    rows.append({"path": path, **row})
                    buffered_bytes += len(row.get("payload") or b"")
                    if buffered_bytes >= SLICE_BYTES or len(rows) >= ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(parts_df, read_partition, schema)


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    try:
        with open_random_access(path) as file:
            yield file
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(f"{path}: {error}") from error


def _open_range(file: pa.NativeFile, part: dict) -> BinaryIO:
    """Open the byte range (name, method, start, size) as a stream that decompresses on read."""
    stream = io.BufferedReader(
        file.get_stream(part["start"], part["size"]), BUFFER_BYTES
    )
    if part["method"] == DEFLATED:
        stream = io.BufferedReader(_DeflateReader(stream))
    elif part["method"] != STORED:
        raise CorruptArchiveError(
            f"{part['name']} is packed by the unsupported method {part['method']}"
        )
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if part["name"].endswith(".gz")
        else stream
    )


class _DeflateReader(io.RawIOBase):
    """Streaming decompressor for the raw deflate data in a ZIP member."""

    def __init__(self, compressed_stream: BinaryIO) -> None:
        self._packed = compressed_stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                io.DEFAULT_BUFFER_SIZE
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or decompressed or self._inflater.eof):
                raise CorruptArchiveError("a deflated member is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
