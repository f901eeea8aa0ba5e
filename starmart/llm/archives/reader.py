"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

Each step produces a DataFrame: the packages, their members (from the central directories), the record locations
(from the CDXJ index members), and finally the record contents. Archive members are stored uncompressed in
the ZIP file, so a record's position is its member's start plus its index offset. This lets many tasks read
one package in parallel, and filtering the index avoids reading unneeded records.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from starmart.llm import files
from starmart.llm.archives.warc import GZIP_WINDOW_BITS, REVISIT_MIME, parse_record
from starmart.llm.archives.writer import MANIFEST_SCHEMA, PLACEHOLDER_URL, PAGE_ID_FIELD
from starmart.llm.archives.zip_directory import (
    STORED,
    CorruptArchiveError,
    ZipMember,
    inflate,
    read_directory,
    read_range,
    stream_member,
)
from starmart.llm.rows import store
from starmart.llm.tasks import MAX_SLICE_SIZE, Columns, map_partitions
from starmart.operators.joins import lookup
from starmart.session import shuffle_partitions

BYTES_PER_TASK = 64 << 20
# Nearby records are coalesced into one range read, subject to these limits on read size and gap size.
BYTES_PER_READ = 4 << 20
MAX_GAP_BYTES = 64 << 10

_INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
_MEMBER_SCHEMA = "path string, name string, method int, start long, size long"
_INDEX_ENTRY_SCHEMA = "url string, mime string, digest string, offset string, length string, filename string"
_RECORD_SCHEMA = "page_id long, url string, captured_at string, record_type string, refers_to long, payload binary"


def list_committed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each package committed by :func:`~starmart.llm.archives.writer.write_packages`."""
    base_path = lit(f"{files.qualify_folder_path(spark, folder)}/")
    return files.read_manifest(spark, folder, MANIFEST_SCHEMA).select(
        concat(base_path, "name").alias("path")
    )


def discover_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Return the ``path`` of each matching file under ``folder``. Use this for externally produced packages."""
    matching_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return matching_files.select("path")


def list_members(packages: DataFrame) -> DataFrame:
    """Return each ZIP member's ``name``, compression ``method``, and byte ``start`` and ``size`` within ``path``."""
    repartitioned = packages.select("path").repartition(
        shuffle_partitions(packages.sparkSession), "path"
    )
    return map_partitions(repartitioned, _list_members, _MEMBER_SCHEMA)


def read_index(packages: DataFrame) -> DataFrame:
    """Return each record's ``url``, ``mime``, payload ``digest`` and location (``place``: path, start and length).

    For a revisit, ``original`` is the location of a non-revisit record with the same digest in any package, or null.
    Fails if a package has no index or an entry points outside the uncompressed archive members.
    """
    members = store(list_members(packages))
    indexes = members.filter(col("name").rlike(_INDEX_NAME_PATTERN))
    indexes = indexes.repartition(
        shuffle_partitions(packages.sparkSession), "path", "name"
    )
    parsed = from_json(
        regexp_extract("line", r" (\{.*)", 1), _INDEX_ENTRY_SCHEMA, {"mode": "FAILFAST"}
    )
    entries = map_partitions(
        indexes, _read_index_lines, "path string, line string"
    ).select("path", parsed.alias("entry"))
    entries = store(
        entries.select(
            "path", "entry.*", concat(lit("archive/"), "entry.filename").alias("name")
        )
    )

    offset = col("offset").cast("long")
    length = col("length").cast("long")
    error_message = format_string(
        "%s: the index points outside any stored member, into %s.", "path", "name"
    )
    is_in_bounds = (
        (col("method") == STORED) & (offset >= 0) & (offset + length <= col("size"))
    )
    start = when(is_in_bounds, col("start") + offset).otherwise(
        raise_error(error_message)
    )
    location = struct("path", start.alias("start"), length.alias("length")).alias(
        "place"
    )
    records = lookup(entries, members, ["path", "name"]).select(
        "url", "mime", "digest", location
    )

    is_revisit = col("mime").eqNullSafe(REVISIT_MIME)
    originals = (
        records.filter(~is_revisit)
        .groupBy("digest")
        .agg(F.min("place").alias("original"))
    )
    revisits = lookup(records.filter(is_revisit), originals, ["digest"])
    return store(
        records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read one record for each given row of :func:`read_index`, with no limit on payload size.

    The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to`` and ``payload``. A revisit
    gets its original's payload and page id (as ``refers_to``); both are null if the original is missing.
    Page ids are null for externally produced packages. A corrupt record raises an error with the package path.
    """
    total_bytes = index.agg(zeroifnull(F.sum("place.length"))).first()[0]
    num_partitions = max(
        shuffle_partitions(index.sparkSession), ceil(total_bytes / BYTES_PER_TASK)
    )
    locations = index.select("place.*", "original").repartitionByRange(
        num_partitions, "path", "start"
    )
    records = map_partitions(
        locations.sortWithinPartitions("path", "start"), _read_records, _RECORD_SCHEMA
    )
    return records.withColumns(
        {
            "url": nullif("url", lit(PLACEHOLDER_URL)),
            "captured_at": col("captured_at").try_cast("timestamp"),
        }
    )


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    with files.open_random_access(path) as source:
        try:
            yield source
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for package in _rows(batches):
        with _open_archive(package["path"]) as source:
            members = list(read_directory(source))
            if not any(
                re.match(_INDEX_NAME_PATTERN, member.name) for member in members
            ):
                raise CorruptArchiveError("The package has no index.")
        yield [[package["path"]] * len(members), *map(list, zip(*members))]


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for index in _rows(batches):
        path, partial_line = index.pop("path"), b""
        with _open_archive(path) as source:
            chunks = stream_member(source, ZipMember(**index))
            for chunk in chain(
                (
                    inflate(chunks, GZIP_WINDOW_BITS)
                    if index["name"].endswith(".gz")
                    else chunks
                ),
                [b"\n"],
            ):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                # Lines that start with "!" are index metadata.
                entries = [
                    line.decode(errors="replace")
                    for line in lines
                    if line.strip() and line[:1] != b"!"
                ]
                yield [[path] * len(entries), entries]


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    @lru_cache(maxsize=16)
    def read_original(path: str, start: int, length: int) -> tuple[int | None, bytes]:
        with _open_archive(path) as source:
            headers, payload = parse_record(read_range(source, start, length))
        return _parse_page_id(headers), payload

    rows, buffered_bytes = [], 0
    for location, headers, payload in _fetch_and_parse_records(_rows(batches)):
        record_type = headers.get("warc-type")
        refers_to = None
        if record_type == "revisit":
            refers_to, payload = (
                read_original(**location["original"])
                if location["original"]
                else (None, None)
            )
        url = headers.get("warc-target-uri")
        captured_at = headers.get("warc-date")
        rows.append(
            (_parse_page_id(headers), url, captured_at, record_type, refers_to, payload)
        )
        buffered_bytes += location["length"] + len(payload or b"")
        if buffered_bytes >= MAX_SLICE_SIZE:
            yield list(map(list, zip(*rows)))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(map(list, zip(*rows)))


def _parse_page_id(headers: dict[str, str]) -> int | None:
    raw_id = headers.get(PAGE_ID_FIELD.lower(), "")
    return int(raw_id) if raw_id.removeprefix("-").isdecimal() else None


def _fetch_and_parse_records(
    locations: Iterable[dict],
) -> Iterator[tuple[dict, dict[str, str], bytes]]:
    for path, package_locations in groupby(locations, itemgetter("path")):
        with _open_archive(path) as source:
            for group in _coalesce_byte_ranges(package_locations):
                read_start = group[0]["start"]
                data = read_range(
                    source,
                    read_start,
                    max(location["start"] + location["length"] for location in group)
                    - read_start,
                )
                for location in group:
                    yield location, *parse_record(
                        data[
                            location["start"]
                            - read_start : location["start"]
                            - read_start
                            + location["length"]
                        ]
                    )


def _coalesce_byte_ranges(locations: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby record locations so each group takes one range read. Input must be sorted by start offset."""
    group = []
    for location in locations:
        if group and (
            location["start"] - group[-1]["start"] - group[-1]["length"] > MAX_GAP_BYTES
            or location["start"] + location["length"] - group[0]["start"]
            > BYTES_PER_READ
        ):
            yield group
            group = []
        group.append(location)
    yield group
