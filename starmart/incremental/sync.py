"""Keep a zone in sync with its source folders as files are added, replaced or removed.

Each run lists the files under each prefix and compares their sizes and modification times with the sync state.
Only new and changed files are parsed, into a new batch. The run commits by writing a new sync state, which maps
each current file to the batch that holds its rows. Reads are filtered by that state, so:

* removing a file rewrites no stored rows, regardless of table size;
* all tables are updated atomically, and an interrupted run has no visible effect;
* deletes are logical. Rows from a removed file stay on disk but are hidden from readers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, when, zeroifnull
from pyspark.sql.types import LongType, StringType, StructType

from starmart.concurrency import map_concurrently
from starmart.operators.compare import ReconciliationError, union_by_name
from starmart.operators.joins import lookup
from starmart.plans.ingest import (
    IDS_PER_BATCH,
    QUARANTINE_TABLE,
    QUARANTINE_SCHEMA,
    DatasetSource,
)
from starmart.schemas import schema_of
from starmart.scratch import materialize, short_lived_scratch
from starmart.sources.csv_lines import CsvFiles
from starmart.sources.stores import (
    BATCH_ID,
    FolderStore,
    MissingTableError,
    empty_dataframe,
    with_batch_id,
)
from starmart.sources.text_files import stable_splits

SYNC_STATE_TABLE = "synced_files"
SYNC_STATE_SCHEMA = schema_of(
    dataset=StringType(),
    file_name=StringType(),
    version=LongType(),
    loaded_in=LongType(),
)
FILE_KEY = ("dataset", "file_name")


@dataclass(frozen=True)
class SyncedZone:
    """A dedicated Parquet ``zone`` with one table per source plus a quarantine table. Single writer only."""

    deliveries: Sequence[DatasetSource]
    zone: FolderStore

    def __post_init__(self) -> None:
        if self.zone.format != "parquet":
            raise ValueError(
                f"A synced zone is stored as Parquet, not as {self.zone.format}."
            )

    @property
    def spark(self) -> SparkSession:
        return self.zone.spark

    def sync(self) -> DataFrame:
        """Sync the tables and return each file's ``dataset``, ``file_name`` and ``change_kind``.

        ``change_kind`` is ``added``, ``removed``, ``unchanged`` or ``replaced`` (size or modification time differs).
        Zero-byte files are treated as absent. A prefix may be empty, but a missing folder or a file hidden
        from Spark raises an error. Nothing is written to the zone if there are no changes.
        """
        with stable_splits(self.spark):
            file_diff = materialize(self._compare())
            if not file_diff.filter(col("change_kind") != "unchanged").isEmpty():
                # Interrupted runs leave orphaned batches that no sync state references. Skip their ids.
                tables = (
                    SYNC_STATE_TABLE,
                    QUARANTINE_TABLE,
                    *(source.dataset.table for source in self.deliveries),
                )
                batch_id = 1 + max(
                    (
                        used_id
                        for table in tables
                        for used_id in self.zone.batches(table)
                    ),
                    default=0,
                )
                needs_load = col("change_kind").isin("added", "replaced")
                self._load(file_diff.filter(needs_load), batch_id)
                loaded_in = when(needs_load, batch_id).otherwise(col("loaded_in"))
                current_files = file_diff.filter(
                    col("change_kind") != "removed"
                ).withColumn("loaded_in", loaded_in)
                other_dataset_files = self.files().filter(
                    ~col("dataset").isin(self._dataset_names)
                )
                self.zone.write_batch(
                    SYNC_STATE_TABLE,
                    current_files.select(*SYNC_STATE_SCHEMA.names).union(
                        other_dataset_files
                    ),
                    batch_id,
                )
        return file_diff.select(*FILE_KEY, "change_kind")

    def files(self) -> DataFrame:
        """Return the sync state of the last committed run."""
        committed_ids = filter(
            partial(self.zone.has_whole_batch, SYNC_STATE_TABLE),
            reversed(self.zone.batches(SYNC_STATE_TABLE)),
        )
        latest_id = next(committed_ids, None)
        return self._batches(
            SYNC_STATE_TABLE, SYNC_STATE_SCHEMA, [latest_id] if latest_id else []
        ).drop(BATCH_ID)

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of a dataset or quarantine table as of the last commit, unaffected by later runs."""
        datasets = {source.dataset.table: source.dataset for source in self.deliveries}
        files = self.files().select(*FILE_KEY, col("loaded_in").alias(BATCH_ID))
        if table == QUARANTINE_TABLE:
            schema = QUARANTINE_SCHEMA
        elif dataset := datasets.get(table):
            schema, files = dataset.schema, files.filter(
                col("dataset") == dataset.name
            ).drop("dataset")
        else:
            raise MissingTableError(f"There is no table {table} in {self.zone}.")
        active_batch_ids = [
            batch_id for (batch_id,) in files.select(BATCH_ID).distinct().collect()
        ]
        return lookup(
            self._batches(table, schema, active_batch_ids), files, files.columns, "semi"
        ).select(*schema.names)

    def _compare(self) -> DataFrame:
        def list_source_files(source: DatasetSource) -> DataFrame:
            source.require_visible(self.spark)
            listing = source.folder.listing(self.spark, source.pattern)
            return listing.withColumn("dataset", lit(source.dataset.name))

        previous_files = (
            self.files()
            .filter(col("dataset").isin(self._dataset_names))
            .withColumnRenamed("version", "before")
        )
        change_kind = (
            when(isnull("before"), "added")
            .when(isnull("version"), "removed")
            .when(col("version") != col("before"), "replaced")
            .otherwise("unchanged")
        )
        current_files = union_by_name(
            map_concurrently(self.spark, self.deliveries, list_source_files)
        )
        return current_files.join(previous_files, list(FILE_KEY), "full").withColumn(
            "change_kind", change_kind
        )

    def _load(self, changed_files: DataFrame, batch_id: int) -> None:
        """Write the valid and quarantined rows of the changed files as one batch, without opening other files."""
        # Collecting is safe: Spark holds the same paths on the driver to plan the scan.
        path_rows = changed_files.select("dataset", explode("paths")).collect()
        paths = {
            name: [path for dataset, path in path_rows if dataset == name]
            for name in self._dataset_names
        }
        if not (
            changed_sources := [
                source for source in self.deliveries if paths[source.dataset.name]
            ]
        ):
            return
        with short_lived_scratch(self.spark):
            scans = [
                s.folder.scan(
                    self.spark, s.pattern, s.dataset.name, only=paths[s.dataset.name]
                )
                for s in changed_sources
            ]
            csv_files = CsvFiles.from_scans(scans)

            def ingest_source(source: DatasetSource) -> tuple[int, DataFrame]:
                dataset = source.dataset
                parsed = materialize(dataset.parse(csv_files, batch_id * IDS_PER_BATCH))
                row_count = self.zone.write_batch(
                    dataset.table, dataset.records(parsed), batch_id
                )
                return row_count, dataset.quarantined(parsed)

            valid_counts, quarantined_dfs = zip(
                *map_concurrently(self.spark, changed_sources, ingest_source)
            )
            written_count = sum(valid_counts) + self.zone.write_batch(
                QUARANTINE_TABLE, union_by_name(quarantined_dfs), batch_id
            )
            if (
                input_count := csv_files.files.agg(
                    zeroifnull(F.sum("data_lines"))
                ).first()[0]
            ) != written_count:
                raise ReconciliationError(
                    f"The changed files had {input_count} lines, but {written_count} were stored."
                )

    def _batches(
        self, table: str, schema: StructType, batch_ids: Sequence[int]
    ) -> DataFrame:
        if not batch_ids:
            return empty_dataframe(self.spark, with_batch_id(schema))
        base_path = self.zone.path(table)
        reader = self.spark.read.schema(with_batch_id(schema)).option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/{BATCH_ID}={batch_id}" for batch_id in batch_ids)
        )

    @property
    def _dataset_names(self) -> list[str]:
        return [source.dataset.name for source in self.deliveries]
