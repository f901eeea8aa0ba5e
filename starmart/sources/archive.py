"""Line archives: directories of text files stored as a single table with one row per line."""

import re
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    try_url_decode,
    url_encode,
    zeroifnull,
)

from starmart.session import shuffle_partitions
from starmart.sources.filesystem import Location
from starmart.sources.text_files import TextFolder

LINES_PER_CHUNK = 500_000

# Long names are split across nested directories because file systems limit each path component to 255 bytes.
_CHARACTERS_PER_FOLDER = 200
# Names are percent-encoded, with "~" in place of "%" to avoid double encoding by Spark or in URIs.
_ESCAPES = {"+": "%20", "*": "%2A", ".": "%2E", "%": "~"}


@dataclass(frozen=True)
class UnpackedFolder(TextFolder):
    """Files extracted from a line archive by the executors and read in place.

    Only one task can write a file, so large files are split into chunks, each in the partition directory
    ``name_0=<escaped name>/piece=<number>``. The original name is stored as data and never used as a path, so it
    can start with an underscore, contain a colon or end in ``.gz`` without affecting Spark or the file system.
    """

    # Whether the directory also contains unrelated data and must therefore be listed by prefix.
    shared: bool = False

    def unpack(
        self, lines_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> int:
        """Append the archived lines to this directory as text files and return the non-empty line count."""
        name = url_encode("file_name")
        for character, escape in _ESCAPES.items():
            name = replace(name, lit(character), lit(escape))
        files_df = lines_df.groupBy("file_name").agg(
            count_if(col("line_text") != "").alias("filled")
        )
        max_name_length, non_empty_count = files_df.agg(
            F.max(length(name)), zeroifnull(F.sum("filled"))
        ).first()
        # The leading dash prevents empty partition values, which Spark would write as null.
        partition_cols = {
            f"name_{n}": concat(
                lit("-"),
                substring(name, 1 + n * _CHARACTERS_PER_FOLDER, _CHARACTERS_PER_FOLDER),
            )
            for n in range(ceil((max_name_length or 1) / _CHARACTERS_PER_FOLDER))
        } | {"piece": floor((col("line_no") - 1) / lines_per_piece)}

        sorted_df = (
            lines_df.withColumns(partition_cols)
            .repartition(shuffle_partitions(lines_df.sparkSession), *partition_cols)
            .sortWithinPartitions(*partition_cols, "line_no")
            .select(*partition_cols, "line_text")
        )
        writer = (
            sorted_df.write.mode("append")
            .partitionBy(*partition_cols)
            .option("maxRecordsPerFile", 0)
        )
        writer.text(self.path, compression="none")
        return non_empty_count

    def hidden_files(self, spark: SparkSession, pattern: str) -> list[str]:
        return []

    def candidates(self, location: Location, prefix: str) -> list[str]:
        if not self.shared:
            return [self.path]
        escaped_prefix = re.sub(
            rb"[^\w-]", lambda match: b"~%02X" % ord(match[0]), prefix.encode()
        ).decode()
        return location.starting_with(
            f"name_0=-{escaped_prefix[:_CHARACTERS_PER_FOLDER]}"
        )

    def file_name(self, stored_path: Column) -> Column:
        escaped_name = regexp_replace(stored_path, r"/?name_\d+=-|/piece=.*", "")
        return try_url_decode(replace(escaped_name, lit("~"), lit("%")))

    def piece(self, stored_path: Column) -> Column:
        return regexp_extract(stored_path, r"/piece=(-?\d+)/", 1).cast("bigint")
