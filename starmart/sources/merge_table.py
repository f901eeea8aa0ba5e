"""A Parquet table that supports in-place, partition-level updates.

Plain Parquet has no MERGE. An update reads only the affected partitions, writes the merged result
to a staging directory next to the table, and then overwrites those partitions from the staged data.
If the application fails during the overwrite, the staged data remains intact and the next update
applies it first. The table itself remains standard Parquet that any reader can open.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from starmart.operators.joins import lookup
from starmart.sources.filesystem import Location
from starmart.sources.stores import FolderStore, conform_to_schema, empty_dataframe

logger = logging.getLogger(__name__)

# Marker files indicating that an update is fully staged, or has been applied to the table.
_WRITTEN, _APPLIED = "_WRITTEN", "_APPLIED"


@dataclass(frozen=True)
class MergeTable:
    """The single-writer table ``name`` in ``zone``. Without a ``partition``, updates rewrite the entire table."""

    zone: FolderStore
    name: str
    schema: StructType
    partition: str | None = None
    # Whether updates rebalance rows by partition to reduce the file count. Can be disabled if the table
    # has few partitions and updates leave most rows in place.
    regroup: bool = True

    def __post_init__(self) -> None:
        if self.zone.format != "parquet":
            raise ValueError("Only Parquet tables can be merged into.")

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first write. Call again after every update."""
        return (
            self._read(self._table)
            if self._table.exists()
            else empty_dataframe(self._spark, self.schema)
        )

    def touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Read the partitions affected by ``changes_df``. All other partitions are pruned."""
        if self.partition is None or not self._table.exists():
            return self.read()
        partition_values = [
            row[0] for row in changes_df.select(self.partition).distinct().collect()
        ]
        partition = col(self.partition)
        return self.read().filter(
            partition.isin(partition_values)
            | (partition.isNull() & lit(None in partition_values))
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``, which must not be derived from the table itself."""
        self.recover()
        self._write(rows, self._table, "static")

    def rewrite(
        self, changes_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with the result of ``merge`` on their existing rows.

        ``changes_df`` is evaluated here and usually again by ``merge``, so materialize it first if it is expensive.
        Partitions for which ``merge`` returns no rows are left unchanged. The same update is retried
        after a failure, so ``merge`` must be idempotent.
        """
        self.recover()
        merged_df = merge(self.touched_by(changes_df))
        if self.partition is not None and self.regroup:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            merged_df = merged_df.hint("rebalance", self.partition)
        if not self._table.exists():
            self._write(merged_df, self._table, "static")
            return
        with self._pending.temporary_child(
            "update", keep_after_failure=True
        ) as staging_dir:
            self._write(merged_df, staging_dir, "static")
            (staging_dir / _WRITTEN).write_text("")
            self._apply(staging_dir)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, matching on ``keys`` with null-safe equality."""
        join_key = struct(*keys).alias("_key")

        def merge(existing_df: DataFrame) -> DataFrame:
            unmatched_df = lookup(
                existing_df.select("*", join_key),
                rows.select(join_key),
                ["_key"],
                "anti",
            )
            return unmatched_df.drop("_key").unionByName(
                conform_to_schema(rows, self.schema)
            )

        self.rewrite(rows, merge)

    def recover(self) -> None:
        """Complete any interrupted update that was fully staged but not fully applied."""
        for name in self._pending.names():
            if (self._pending / name / _WRITTEN).exists():
                self._apply(self._pending / name)
                logger.warning(
                    "Finished a stopped update. Its copy %s can be removed.",
                    (self._pending / name).path,
                )

    def _apply(self, staging_dir: Location) -> None:
        self._write(self._read(staging_dir), self._table, "dynamic")
        (staging_dir / _WRITTEN).move_to(staging_dir / _APPLIED)

    @property
    def _spark(self) -> SparkSession:
        return self.zone.spark

    @property
    def _table(self) -> Location:
        return Location(self._spark.sparkContext, self.zone.path(self.name))

    @property
    def _pending(self) -> Location:
        return Location(
            self._spark.sparkContext, self.zone.path(f"{self.name}.pending")
        )

    def _read(self, location: Location) -> DataFrame:
        return (
            self._spark.read.schema(self.schema)
            .parquet(location.path)
            .select(*self.schema.names)
        )

    def _write(self, rows: DataFrame, location: Location, overwrite_mode: str) -> None:
        partition_cols = [self.partition] if self.partition else []
        writer = conform_to_schema(rows, self.schema).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(location.path, mode="overwrite", partitionBy=partition_cols)
