"""Write pages as ZIP packages of WARC records, following the WACZ layout.

Each package contains ``archive/data.warc.gz`` (stored without ZIP compression to preserve record offsets),
the sorted index ``indexes/index.cdxj``, and ``datapackage.json`` with the hashes of both.
"""

import hashlib
import json
import re
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    sha2,
    struct,
    unhex,
    when,
)

from starmart.llm import files
from starmart.llm.archives.warc import REVISIT_MIME, serialize_record
from starmart.llm.rows import column, store
from starmart.llm.tasks import Columns, map_partitions, slice_batches
from starmart.operators.joins import lookup

MANIFEST_SCHEMA = "name string, n_records long"
PAGE_ID_FIELD = "WARC-Page-ID"
# Used in place of a null URL, since every record requires a target URI.
PLACEHOLDER_URL = "about:invalid"

# A task rolls over to a new package at either limit. The record limit bounds the index, which is sorted in memory.
MAX_PACKAGE_BYTES = 8 << 30
MAX_PACKAGE_RECORDS = 200_000

_WARC_FILE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    package_records: int = MAX_PACKAGE_RECORDS,
) -> None:
    """Write one WARC record per row, with the full HTML as its UTF-8 payload (empty if null).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a response
    record, and the others become revisit records that refer to it and have no payload. Rows tied for the
    largest id, such as duplicate rows, all become responses. Null ids sort lowest.

    Spaces and control characters in URLs are percent-encoded, and other columns are ignored. Empty input
    produces no packages. Fails if the folder has already been written.
    """
    payload = coalesce(column(html).cast("string"), lit("")).cast("binary")
    pages_df = pages.select(
        column(page_id).cast("long"),
        column(url).cast("string"),
        payload,
        sha2(payload, 256),
    )
    pages_df = pages_df.toDF("page_id", "url", "payload", "digest")

    digest_groups = pages_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        unhex("digest").alias("key")
    )
    digest_groups = digest_groups.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n_rows")
    )
    duplicates_df = store(
        digest_groups.filter(col("n_rows") > 1).select(
            lower(F.hex("key")).alias("digest"), "original"
        )
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    records_df = lookup(pages_df, duplicates_df, ["digest"]).withColumn(
        "original", when(is_revisit, col("original"))
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_partition,
        files.qualify_folder_path(pages.sparkSession, folder),
        date,
        package_records,
    )
    files.write_manifest(map_partitions(records_df, write_fn, MANIFEST_SCHEMA), folder)


def _write_partition(
    folder: str, date: str, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for first_page in pages:
        file_name = f"{files.new_file_name()}.wacz"
        with files.create(f"{folder}/{file_name}") as stream, zipfile.ZipFile(
            stream, "w"
        ) as package:
            n_records = _write_package(package, chain([first_page], pages), date, limit)
        yield [[file_name], [n_records]]


def _write_package(
    package: zipfile.ZipFile, pages: Iterator[dict], date: str, limit: int
) -> int:
    """Write pages until the iterator is exhausted or the package is full, and return the record count."""
    index_lines = []
    warc_size = 0
    checksum = hashlib.sha256()
    timestamp = re.sub(r"\D", "", date)
    with package.open(f"archive/{_WARC_FILE_NAME}", "w", force_zip64=True) as archive:
        for page in pages:
            record, url = _build_warc_record(page, date), _to_target_uri(page["url"])
            archive.write(record)
            checksum.update(record)
            entry = {
                "url": url,
                "mime": REVISIT_MIME if page["original"] else "text/html",
                "status": "200",
            }
            entry |= {
                "digest": f"sha256:{page['digest']}",
                "length": len(record),
                "offset": warc_size,
                "filename": _WARC_FILE_NAME,
            }
            index_lines.append(
                f"{_to_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            warc_size += len(record)
            if len(index_lines) >= limit or warc_size >= MAX_PACKAGE_BYTES:
                break

    index = b"".join(sorted(index_lines))
    package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, 1)
    members = [
        ("archive", _WARC_FILE_NAME, checksum, warc_size),
        ("indexes", "index.cdxj", hashlib.sha256(index), len(index)),
    ]
    resources = [
        {
            "name": name,
            "path": f"{parent}/{name}",
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": length,
        }
        for parent, name, digest, length in members
    ]
    package.writestr(
        "datapackage.json",
        json.dumps({"profile": "data-package", "resources": resources}),
    )
    return len(index_lines)


def _build_warc_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return serialize_record(
        warc_headers, http_headers if original else http_headers + payload
    )


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can refer to a response written by another task."""
    capture_key = json.dumps([page["page_id"], page["url"], digest, date])
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, capture_key)}>"


def _to_target_uri(url: str | None) -> str:
    return (
        PLACEHOLDER_URL
        if url is None
        else _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT key used to sort the index, e.g. ``org,example)/path?query``."""
    host, path_and_query = _URL_PARTS.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
