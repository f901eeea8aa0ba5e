"""Test lossless web archive round trips and reading packages built with ``zipfile``. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starmart.llm.archives.reader import (
    discover_packages,
    read_index,
    read_records,
    list_committed_packages,
)
from starmart.llm.archives.warc import parse_record
from starmart.llm.archives.writer import write_packages
from starmart.llm.archives.zip_directory import (
    CorruptArchiveError,
    read_directory,
    stream_member,
)
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns
from tests.support import sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(
    record_type: str, url: str, block: bytes, content_type: str = "application/http"
) -> bytes:
    headers = f"WARC-Type: {record_type}\r\nwarc-target-uri:\r\n {url}\r\nContent-Type: {content_type}"
    return (
        f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_third_party_package(
    path, records: list[tuple[bytes, dict]], compression: int = zipfile.ZIP_STORED
) -> None:
    index_lines = ['!meta 0 {"format": "cdxj"}\n']
    offset = 0
    for data, entry in records:
        location = {"offset": str(offset), "length": len(data), "filename": "a.warc"}
        index_lines.append(f"key 2020 {json.dumps(entry | location)}\n")
        offset += len(data)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in index_lines),
        )
        package.writestr(
            "archive/a.warc", b"".join(data for data, _ in records), compression
        )


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_locates_all_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    contents = {
        "first": b"x" * 10,
        "näme/2": generate_text(1, 400_000).encode(),
        "empty": b"",
        "last": b"y" * 99,
    }
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and more than twenty-two bytes after it"
        )
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if i == 1 else zipfile.ZIP_STORED
            )
    assert (b"PK\x06\x06" in stream.getvalue()) == zip64
    source = pa.BufferReader(stream.getvalue())
    assert {
        member.name: b"".join(stream_member(source, member))
        for member in read_directory(source)
    } == contents


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as source:
        (member,) = read_directory(source)
        assert (
            member.start > 2**32 and b"".join(stream_member(source, member)) == b"away"
        )


@pytest.mark.parametrize(
    "data", [b"", b"PK\x05\x06", b"no archive at all, but long enough to be one"]
)
def test_rejects_non_zip_files(data):
    with pytest.raises(CorruptArchiveError):
        list(read_directory(pa.BufferReader(data)))


@pytest.mark.parametrize(
    "data",
    [
        b"junk",
        record("resource", "u", b"12345678")[:-8],
        gzip.compress(b"WARC/1.1")[:-5],
    ],
)
def test_rejects_corrupt_records(data):
    with pytest.raises(CorruptArchiveError):
        parse_record(data)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_round_trip_with_revisits_and_edge_case_rows(
    spark, configure, tmp_path, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m" if broadcasts else -1)
    at_limit = "é" * 500
    below_limit = "x" * 999
    hot_html = generate_text("hot", 300)
    tied_html = generate_text("tied", 300)
    responses = [
        (2, at_limit),
        (3, below_limit),
        (4, below_limit),
        (5, None),
        (6, ""),
        (7, generate_text("long", 700_000)),
        (999, hot_html),
    ]
    responses += [
        (8, "\r\n\r\nWARC/1.1\r\n\x00"),
        (9, tied_html),
        (9, tied_html),
        *[(None, generate_text("unnamed", 300))] * 2,
    ]
    revisits = [
        (-1, at_limit, 2),
        (None, tied_html, 9),
        *((n, hot_html, 999) for n in range(100, 400)),
    ]
    rows = [
        (row[0], row[0] and f"http://example.com/{row[0]} x\r\ny", row[1])
        for row in responses + revisits
    ]
    write_packages(
        with_conflicting_columns(
            create_literal_table(spark, rows, PAGES_SCHEMA).repartition(3)
        ),
        str(tmp_path),
        package_records=40,
    )

    records_df = read_records(
        read_index(list_committed_packages(spark, str(tmp_path)))
    ).drop("captured_at")
    expected = [(page_id, "response", None, html) for page_id, html in responses]
    expected += [
        (page_id, "revisit", refers_to, html) for page_id, html, refers_to in revisits
    ]
    assert sorted_rows(records_df) == sort_rows(
        (
            page_id,
            page_id and f"http://example.com/{page_id}%20x%0D%0Ay",
            record_type,
            refers_to,
            (html or "").encode(),
        )
        for page_id, record_type, refers_to, html in expected
    )

    warc_bytes = b""
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            assert package.read("indexes/index.cdxj").count(b"\n") <= 40
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert warc_bytes.count(hot_html.encode()) == 1


def test_reads_only_selected_records_from_third_party_packages(spark, tmp_path):
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n3;x\r\ncde\r\n0\r\n\r\n"
    original_records = [
        (
            gzip.compress(record("response", "a", chunked_response)),
            {"digest": "sha1:A", "url": "a"},
        ),
        (b"a damaged record", {"url": "unwanted"}),
        (record("resource", "b", b"plain\r\n\r\ntext", "text/plain"), {"url": "b"}),
    ]
    entries = [
        {"digest": f"sha1:{url}", "mime": "warc/revisit", "url": url} for url in "AZ"
    ]
    revisit_records = [
        (record("revisit", entry["url"], b""), entry) for entry in entries
    ]
    write_third_party_package(tmp_path / "one 1%.wacz", original_records)
    write_third_party_package(tmp_path / "two.wacz", revisit_records)

    index_df = read_index(discover_packages(spark, str(tmp_path)))
    records_df = read_records(index_df.filter(col("url") != "unwanted")).select(
        "url", "record_type", "payload"
    )
    assert sorted_rows(records_df) == [
        ("A", "revisit", b"abcde"),
        ("Z", "revisit", None),
        ("a", "response", b"abcde"),
        ("b", "resource", b"plain\r\n\r\ntext"),
    ]
    with pytest.raises(
        Exception, match="1%.wacz: The index does not point at a whole record"
    ):
        read_records(index_df).collect()


def test_rejects_compressed_archive_member(spark, tmp_path):
    write_third_party_package(
        tmp_path / "one.wacz",
        [(record("resource", "a", b"text"), {})],
        zipfile.ZIP_DEFLATED,
    )
    with pytest.raises(Exception, match="outside any stored member"):
        read_index(discover_packages(spark, str(tmp_path)))


def test_empty_table(spark, tmp_path):
    write_packages(create_literal_table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        read_records(
            read_index(list_committed_packages(spark, str(tmp_path)))
        ).collect()
        == []
    )
