"""Read directories of text files, tracking each line's source file and line number.

Files are read in splits like any other Spark input, so a large file is processed by multiple tasks.
A first pass counts the lines in each split, which lets later passes assign line numbers without a shuffle.
"""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substr,
    url_decode,
    when,
    xxhash64,
)

from starmart.session import default_settings
from starmart.sources.filesystem import Location, glob_literal

_SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?"
_HIDDEN_PATH = re.compile(r"(?:\A|/)(?:\.|_[^/=]*(?:/|\Z))")
_METADATA_SCHEMA = "struct<file_path: string, file_block_start: bigint, file_modification_time: timestamp>"

# Columns that uniquely identify a file split.
SPLIT_KEYS = ("source", "file_uri", "split_start")

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def name_matches(file_name: Column, pattern: str) -> Column:
    """Return whether the entire relative path matches a case-sensitive glob pattern.

    ``*`` matches any text without a slash and ``**`` matches any text, so ``name**`` is a prefix match.
    """
    # The prefix check is implied by the regex, but can be pushed down to the file scan.
    return file_name.startswith(pattern.partition("*")[0]) & file_name.rlike(
        rf"\A{_glob_to_regex(pattern)}\z"
    )


@dataclass(frozen=True)
class Scan:
    """The lines read from one source, with expressions that derive the file name and chunk position from ``file_uri``."""

    source: str
    lines: DataFrame
    file_name: Column
    piece: Column


@dataclass(frozen=True)
class TextFolder:
    """A directory of text files, each stored unchunked under its own name."""

    path: str

    def scan(
        self,
        spark: SparkSession,
        pattern: str,
        source: str,
        *,
        streaming: bool = False,
        only: Sequence[str] = (),
    ) -> Scan:
        """Read lines from the files matching ``pattern`` and tag them with ``source``.

        Only matching files are opened. Batch reads skip subdirectories outside the pattern's literal prefix;
        streaming reads must watch the entire directory. Raises if the directory does not exist. Pass paths from
        :meth:`listing` as ``only`` to read just those files without listing the directory again.
        """
        location = self._location(spark)
        if streaming:
            lines_df = spark.readStream.text(
                glob_literal(self.path), recursiveFileLookup=True
            )
        elif candidates := only or self.candidates(location, pattern.partition("*")[0]):
            lines_df = spark.read.text(
                list(map(glob_literal, candidates)), recursiveFileLookup=True
            )
        else:
            lines_df = (
                spark.range(0)
                .withColumns(
                    {"value": lit(""), "_metadata": lit(None).cast(_METADATA_SCHEMA)}
                )
                .limit(0)
            )

        uri = col("_metadata.file_path")
        root = location.uri_path().rstrip("/") + "/"
        matches_pattern = name_matches(
            self.file_name(_relative_path(uri, root)), pattern
        )
        lines_df = lines_df.filter(matches_pattern).select(
            lit(source).alias("source"),
            uri.alias("file_uri"),
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("value").alias("line_text"),
        )
        stored_path = _relative_path(col("file_uri"), root)
        return Scan(
            source, lines_df, self.file_name(stored_path), self.piece(stored_path)
        )

    def listing(self, spark: SparkSession, pattern: str) -> DataFrame:
        """List the non-empty matching files with their ``file_name``, physical ``paths`` and ``version``.

        The version is a hash of paths, sizes and modification times, so no file is opened.
        """
        location = self._location(spark)
        candidates = list(
            map(glob_literal, self.candidates(location, pattern.partition("*")[0]))
        )
        files_df = spark.read.load(
            candidates, "binaryFile", recursiveFileLookup=True
        ).filter(col("length") > 0)
        stored_path = _relative_path(
            col("_metadata.file_path"), location.uri_path().rstrip("/") + "/"
        )
        metadata_hash = xxhash64(stored_path, "length", "modificationTime")
        chunks_df = files_df.select(
            self.file_name(stored_path).alias("file_name"),
            "path",
            metadata_hash.alias("stamp"),
        )
        chunks_by_file = chunks_df.filter(
            name_matches(col("file_name"), pattern)
        ).groupBy("file_name")
        return chunks_by_file.agg(
            collect_list("path").alias("paths"), bit_xor("stamp").alias("version")
        )

    def hidden_files(self, spark: SparkSession, pattern: str) -> list[str]:
        """List the non-empty matching files that Spark ignores because a path component starts with . or _."""
        names = Location(spark.sparkContext, self.path).filled_files(
            pattern.partition("*")[0]
        )
        return sorted(
            name
            for name in names
            if _HIDDEN_PATH.search(name) and re.fullmatch(_glob_to_regex(pattern), name)
        )

    def candidates(self, location: Location, prefix: str) -> list[str]:
        """Return the file and directory paths to scan for file names starting with ``prefix``."""
        return location.starting_with(prefix)

    def file_name(self, stored_path: Column) -> Column:
        return stored_path

    def piece(self, stored_path: Column) -> Column:
        """Return the position of a stored chunk within its logical file."""
        return lit(0).cast("bigint")

    def _location(self, spark: SparkSession) -> Location:
        location = Location(spark.sparkContext, self.path)
        if not location.exists():
            raise FileNotFoundError(f"There is no folder {self.path}.")
        return location


def stable_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps split boundaries consistent across scans of the same files.

    By default, Spark sizes splits by the number of active executors, which can change between passes.
    It would also launch a separate listing task for each matching path.
    """
    config_keys = (
        "spark.sql.files.minPartitionNum",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    return default_settings(
        spark, dict.fromkeys(config_keys, str(spark.sparkContext.defaultParallelism))
    )


def with_line_counter(lines_df: DataFrame) -> DataFrame:
    """Add ``tick``, a counter that increments by one within each split, to the lines of a single scan."""
    return lines_df.withColumn(
        "tick", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    )


def index_splits(lines_df: DataFrame, scans: Sequence[Scan]) -> DataFrame:
    """Build an index with one row per split from the union of the scans' :func:`with_line_counter` outputs.

    ``tick + line_no_base`` is the line number within the file; ``tick + sequence_base`` is the line number
    within the entire source, ordered by file name and then by line. ``opens_file`` flags a file's first
    split. ``file_name``, ``received_at``, ``first_line`` and ``filled_lines`` are file-level values.
    """
    file_cols = {
        name: coalesce(
            *(when(col("source") == scan.source, getattr(scan, name)) for scan in scans)
        )
        for name in ("file_name", "piece")
    }
    splits_df = (
        lines_df.withColumn("opening", when(col("split_start") == 0, col("line_text")))
        .withColumn("filled", col("line_text") != "")
        .groupBy(*SPLIT_KEYS, "modified_at")
        .agg(
            count("*").alias("lines"),
            count_if("filled").alias("filled"),
            F.min("tick").alias("first_tick"),
            min_by("opening", "tick").alias("opening"),
        )
        .withColumns(file_cols)
    )

    # These windows have one row per split, so they are no larger than Spark's own task list.
    file_window = Window.partitionBy("source", "file_name")
    ordered_file_window = file_window.orderBy("piece", "split_start")
    ordered_source_window = Window.partitionBy("source").orderBy(
        "file_name", "piece", "split_start"
    )

    def compute_line_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - col("lines") - col("first_tick") + 1

    return splits_df.withColumn(
        "sequence_base", compute_line_offset(ordered_source_window)
    ).select(
        *SPLIT_KEYS,
        "sequence_base",
        compute_line_offset(ordered_file_window).alias("line_no_base"),
        (row_number().over(ordered_file_window) == 1).alias("opens_file"),
        "file_name",
        first("modified_at").over(ordered_file_window).alias("received_at"),
        first("opening").over(ordered_file_window).alias("first_line"),
        F.sum("filled").over(file_window).alias("filled_lines"),
    )


def _glob_to_regex(pattern: str) -> str:
    wildcards = {"**": "(?s:.*)", "*": "[^/]*"}
    return "".join(
        wildcards.get(part, re.escape(part)) for part in re.split(r"(\*\*?)", pattern)
    )


def _relative_path(uri: Column, root: str) -> Column:
    encoded_path = substr(regexp_replace(uri, _SCHEME_AND_HOST, ""), lit(len(root) + 1))
    # Escape plus signs: they are literal in paths, but url_decode would convert them to spaces.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
