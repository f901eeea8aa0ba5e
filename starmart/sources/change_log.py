"""A keyed merge-on-read table in which each load writes only its changed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from starmart.operators.joins import lookup
from starmart.operators.selection import highest_per_key
from starmart.scratch import materialize_and_count, short_lived_scratch
from starmart.sources.merge_table import MergeTable
from starmart.sources.stores import FolderStore, conform_to_schema, empty_dataframe

LOADS_PER_COMPACTION = 32


@dataclass(frozen=True)
class ChangeLog:
    """A base table ``name`` with change batches in ``<name>_changes``. Concurrent writers are not supported.

    Reads return the row with the highest ``load_no`` per ``key``. The batches form a ring buffer with
    ``loads_per_compaction`` slots, a size that must never change for a table. All changes are compacted into the
    base before the buffer wraps. A change present in both reads the same, so interruption at any point is safe.
    """

    zone: FolderStore
    name: str
    schema: StructType
    key: str
    loads_per_compaction: int = LOADS_PER_COMPACTION

    def read(self) -> DataFrame:
        """Return the latest row for each key. Call again after every update."""
        self._base.recover()
        return self._with_changes(self._base.read()).select(*self.schema.names)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``batch_df``."""
        return lookup(
            self.read(), batch_df.select(self.key).distinct(), [self.key], "semi"
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or update rows by key. Keys in ``updates_df`` must be unique and non-null."""
        self._base.recover()
        if not self.zone.exists(self.name):
            self._base.replace(updates_df.withColumn("load_no", lit(0)))
            return
        with short_lived_scratch(self.zone.spark):
            changes_df, row_count = materialize_and_count(
                conform_to_schema(updates_df, self.schema)
            )
            if row_count == 0:
                return
            last_load_no = self._changes().agg(zeroifnull(F.max("load_no"))).first()[0]
            slot = last_load_no % self.loads_per_compaction
            if last_load_no and slot == 0:
                self._base.rewrite(changes_df, self._with_changes)
            versioned_df = changes_df.withColumn(
                "load_no", lit(last_load_no + 1).cast("bigint")
            )
            self.zone.write_batch(self._changes_name, versioned_df, slot + 1)

    def _with_changes(self, base_df: DataFrame) -> DataFrame:
        latest_df = highest_per_key(self._changes(), [self.key], "load_no")
        return base_df.join(latest_df, self.key, "anti").unionByName(latest_df)

    def _changes(self) -> DataFrame:
        spark, schema = self.zone.spark, self._base.schema
        if not self.zone.exists(self._changes_name):
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .parquet(self.zone.path(self._changes_name))
            .select(*schema.names)
        )

    @property
    def _changes_name(self) -> str:
        return f"{self.name}_changes"

    @property
    def _base(self) -> MergeTable:
        return MergeTable(
            self.zone,
            self.name,
            StructType([*self.schema, StructField("load_no", LongType())]),
        )
