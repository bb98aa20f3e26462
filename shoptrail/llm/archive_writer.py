"""Write pages as web archives: ZIP packages in the WACZ layout, each containing a WARC file and its CDXJ index."""

import json
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from shoptrail.files import StorageDirectory
from shoptrail.llm.columns import sanitize_text
from shoptrail.llm.storage import create_unique_file
from shoptrail.llm.tasks import Batches, map_batches, slice_text_batches
from shoptrail.llm.warc_records import format_record, build_target_uri
from shoptrail.operators.skew import find_hot_keys, lookup_join, salted_join
from shoptrail.runtime import materialize_to_parquet

MAX_PACKAGE_BYTES = 1 << 30
# Capped because each package's index is sorted in memory.
MAX_PACKAGE_RECORDS = 200_000
GZIP_LEVEL = 3
WARC_NAME = "data.warc.gz"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write a WARC record for each (page_id, url, html) row and return a (path, size, records) package manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record and the others as revisit records. Null html becomes an empty payload, and a null or empty URL
    falls back to the page's URN. Rows with a null id are dropped, duplicate rows each produce an identical record,
    and other columns are ignored.

    Use the returned manifest to read the packages: a failed task may leave an orphaned file in ``output_dir``.
    """
    pages_df = pages_df.where("page_id IS NOT NULL").select(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("text"),
    )
    pages_df = pages_df.selectExpr(
        "*", "struct(page_id, unhex(sha2(text, 256)) AS content) AS capture"
    )
    revisits_df = _find_revisits(
        pages_df.where(octet_length("text") >= min_revisit_bytes)
    )
    records_df = lookup_join(pages_df, revisits_df, "capture", "url", "left").drop(
        "capture"
    )
    uri = StorageDirectory(pages_df.sparkSession, output_dir).uri
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches)
        )
        for first_row in rows:
            yield _write_package(
                chain([first_row], rows), uri, capture_time, package_bytes
            )

    return materialize_to_parquet(
        map_batches(
            records_df, write_partition, "path string, size long, records long"
        ),
        "packages",
    )


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Return (capture, original_id, original_url) for pages with a duplicate payload, without shuffling payloads."""
    captures_df = materialize_to_parquet(
        pages_df.select("capture.*", "url"), "captures"
    )
    originals_df = materialize_to_parquet(
        captures_df.groupBy("content")
        .agg(
            expr(
                "max(struct(page_id AS original_id, url AS original_url)) AS original"
            ),
            expr("count(*) AS n"),
        )
        .where("n > 1"),
        "originals",
    )
    revisits_df = (
        salted_join(
            captures_df.drop("url"),
            originals_df,
            "content",
            find_hot_keys(originals_df, "content", "n"),
            "page_id",
        )
        .where("page_id != original.original_id")
        .selectExpr("struct(page_id, content) AS capture", "original.*")
    )
    return materialize_to_parquet(revisits_df.distinct(), "revisits")


def _write_package(
    rows: Iterator[dict], output_dir: str, capture_time: datetime, package_bytes: int
) -> pa.RecordBatch:
    """Write rows to a new package until it is full. Each record is gzipped separately to allow random access."""
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines, offset = [], 0
    path, file = create_unique_file(output_dir, ".zip")
    with file:
        with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
            with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as warc:
                for row in rows:
                    record = format_record(
                        payload=row.pop("text").encode(), date=warc_date, **row
                    )
                    length = warc.write(zlib.compress(record, GZIP_LEVEL, wbits=31))
                    url = build_target_uri(row["page_id"], row["url"])
                    entry = {
                        "url": url,
                        "filename": WARC_NAME,
                        "offset": offset,
                        "length": length,
                    }
                    index_lines.append(f"{url} {cdx_timestamp} {json.dumps(entry)}\n")
                    offset += length
                    if (
                        offset >= package_bytes
                        or len(index_lines) >= MAX_PACKAGE_RECORDS
                    ):
                        break
            package.writestr("indexes/index.cdxj", "".join(sorted(index_lines)))
        return pa.record_batch(
            {"path": [path], "size": [file.tell()], "records": [len(index_lines)]}
        )
