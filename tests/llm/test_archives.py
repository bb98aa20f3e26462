# The pages and the deliberately corrupted packages in this file are synthetic test data.
import gzip
import hashlib
import io
import json
import zipfile
from base64 import b32encode
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shoptrail.llm import queries
from shoptrail.llm.archive_reader import read_archives
from shoptrail.llm.archive_writer import write_archives
from shoptrail.llm.storage import list_files
from shoptrail.llm.warc_records import format_record, parse_records
from shoptrail.llm.zip_directory import CorruptArchiveError, read_members
from tests.builders import make_df, collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

PAGES = [
    (-1, "http://example.test/a b\r\nWARC-Type: x", "<p>é😀</p>\r\n\r\nWARC/1.1\r\n"),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.test/long", "<p>long</p>" * 300_000),
    (4, "http://example.test/long", "<p>long</p>" * 300_000),
    *(
        (page_id, f"http://example.test/{page_id}", f"<p>{page_id % 7}</p>")
        for page_id in [*range(10, 90), 10]
    ),
]


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows).repartition(3)
    )


def record(page_id):
    url = f"http://example.test/{page_id}"
    return format_record(
        page_id, url, b"page %d" % page_id, None, None, "2020-01-01T00:00:00Z"
    )


@pytest.mark.parametrize("rows", [PAGES, []])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, salted_joins, rows
):
    pages(spark, [*rows, (None, "u", "")]).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(n for n, _, other in rows if (other or "") == (html or ""))
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == sorted(
        expected
    )


def test_payloads_round_trip_through_valid_zip_packages(spark, tmp_path):
    packages_df = write_archives(
        pages(spark, PAGES), str(tmp_path), min_revisit_bytes=100, package_bytes=3000
    )
    assert packages_df.count() > 3
    for path, _, record_count in collect_sorted_rows(packages_df):
        with zipfile.ZipFile(urlparse(path).path) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"\r\nWARC-Type: "
                )
                == record_count
            )

    duplicated_df = with_conflicting_columns(
        packages_df.unionByName(packages_df).union(
            make_df(spark, "p string, s long, r long", [()])
        )
    )
    actual = collect_sorted_rows(
        read_archives(duplicated_df, range_bytes=700), "record_id", "payload"
    )
    assert actual == sorted(
        (f"urn:page:{page_id}", (html or "").encode()) for page_id, _, html in PAGES
    )


def test_reads_third_party_layouts_in_place(spark, tmp_path):
    compressed = [gzip.compress(record(page_id)) for page_id in range(4)]
    offsets = [str(sum(map(len, compressed[:page_id]))) for page_id in range(4)]
    entries = [
        {
            "url": f"http://example.test/{n}",
            "filename": "a.warc.gz",
            "offset": offsets[n],
            "length": len(compressed[n]),
        }
        for n in (3, 0, 0, 2, 1)
    ]
    index = "!meta 0 {}\n" + "".join(
        f"test,example)/ 2020 {json.dumps(entry)}\n" for entry in entries
    )
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        package.writestr(
            "archive/a.warc.gz",
            compressed[0] + bytes(len(compressed[1])) + compressed[2] + compressed[3],
        )
        package.writestr("archive/unlisted ü.warc", record(4) + record(5))
        package.writestr(
            "archive/deflated.warc", record(6) + record(7), zipfile.ZIP_DEFLATED
        )
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress(index.encode()), zipfile.ZIP_DEFLATED
        )
        package.writestr("datapackage.json", "{}")
    packages_df = list_files(spark, str(tmp_path), "*.wacz")

    # The second record is zeroed out, so the read succeeds only if the URL filter skips its bytes.
    records_df = read_archives(
        packages_df, url_filter=lambda url: ~url.endswith("/1") & ~url.endswith("/5")
    )
    assert collect_sorted_rows(records_df, "payload") == [
        (b"page %d" % page_id,) for page_id in (0, 2, 3, 4, 6, 7)
    ]
    with pytest.raises(PythonException, match="crawl.wacz"):
        read_archives(packages_df, url_filter=lambda url: url.endswith("/1")).collect()


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 50])
def test_locates_all_members_in_zip_and_zip64_directories(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {"big": b"x" * 500, "small": b"y", "é/empty": b"", "last": b"z" * 99}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(40)
        for name, content in contents.items():
            package.writestr(name, content)
    zip_bytes = buffer.getvalue()
    assert (b"PK\x06\x06" in zip_bytes) == (zip64_limit == 50)
    members = read_members(pa.BufferReader(zip_bytes))
    assert {
        name: zip_bytes[start : start + size] for name, _, start, size in members
    } == contents


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a package" * 9000])
def test_rejects_file_without_central_directory(content):
    with pytest.raises(CorruptArchiveError):
        list(read_members(pa.BufferReader(content)))


@pytest.mark.parametrize(
    "content",
    [record(1)[:-6], record(1).replace(b"page 1", b"page 2"), b"junk\r\n\r\n"],
)
def test_rejects_corrupt_record(content):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(io.BytesIO(content)))
