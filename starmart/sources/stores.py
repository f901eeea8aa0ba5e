"""Table stores backed by a directory, a catalog database or an external database connector.

Zones and warehouse layers are all stores, so any job can read from or write to any of the three backends.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import LongType, NullType, StringType, StructField, StructType

from starmart.scratch import new_scratch_path
from starmart.sources import csv_tables
from starmart.sources.filesystem import Location
from starmart.sources.literals import create_literal_table
from starmart.sources.writes import write_and_count

# Identifies the load that appended each row. Batch IDs start at 1.
BATCH_ID = "batch_id"

_BATCH_LOG_SCHEMA = StructType(
    [StructField(BATCH_ID, LongType()), StructField("row_count", LongType())]
)


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the store."""


class MissingColumnError(LookupError):
    """Raised when a table is missing a column declared in its schema."""


def conform_to_schema(
    rows: DataFrame, schema: StructType, table: str = "The table"
) -> DataFrame:
    """Select, reorder, rename and cast columns to match ``schema`` exactly.

    Column matching is case-insensitive because some databases uppercase all identifiers.
    """
    fields_by_name = {column.name.lower(): column for column in rows.schema}
    if missing_cols := [
        name for name in schema.names if name.lower() not in fields_by_name
    ]:
        raise MissingColumnError(
            f"{table} lacks the columns {', '.join(missing_cols)}."
        )

    def conform_column(target: StructField) -> Column | str:
        source = fields_by_name[target.name.lower()]
        if (source.name, source.dataType) == (target.name, target.dataType):
            return target.name
        if isinstance(target.dataType, csv_tables.NESTED_TYPES) and isinstance(
            source.dataType, StringType
        ):
            return from_json(source.name, target.dataType).alias(target.name)
        return col(source.name).cast(target.dataType).alias(target.name)

    return rows.select(*map(conform_column, schema))


def with_batch_id(schema: StructType) -> StructType:
    """Return ``schema`` with the batch ID column appended."""
    return StructType([*schema, StructField(BATCH_ID, LongType())])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(c.dataType).alias(c.name) for c in schema))
        .limit(0)
    )


class TableSource(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class FilteredSource:
    """A source wrapper that applies per-table row filters, such as an arrival time cutoff."""

    source: TableSource
    conditions: Mapping[str, Column]

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def read(self, table: str) -> DataFrame:
        return self.source.read(table).filter(self.conditions.get(table, lit(True)))


class TableStore(ABC):
    """A collection of named tables, each either fully overwritten or loaded incrementally in batches."""

    spark: SparkSession

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, conforming it to ``schema`` if given. Raise if the table or a column is missing."""
        if not self.exists(table):
            raise MissingTableError(f"There is no table {table} in {self}.")
        df = self._load(table, schema)
        return df if schema is None else conform_to_schema(df, schema, table)

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(table, schema)
            if self.exists(table)
            else empty_dataframe(self.spark, schema)
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        return self._count(rows, lambda df: self._replace(table, df, partition_by))

    def write_batch(self, table: str, rows: DataFrame, batch_id: int) -> int:
        """Append ``rows`` as one batch, creating the table if needed, and return the row count.

        The write is idempotent: retrying a batch never creates duplicates.
        """
        return self._count(rows, lambda df: self._write_batch(table, df, batch_id))

    def append(self, table: str, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count. Columns must match the existing table's, in order.

        Unlike :meth:`write_batch`, this is not idempotent: appending the same rows again duplicates them.
        """
        return self._count(rows, lambda df: self._append(table, df))

    def create_batched(self, table: str, schema: StructType) -> None:
        """Create an empty table for batch loads if it does not exist."""
        if not self.exists(table):
            self._write_batch(table, empty_dataframe(self.spark, schema), 0)

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists in the store."""

    @abstractmethod
    def batches(self, table: str) -> list[int]:
        """Return the table's batch IDs in ascending order."""

    def has_whole_batch(self, table: str, batch_id: int) -> bool:
        """Return whether the batch exists and was fully written."""
        return batch_id in self.batches(table)

    def _count(self, rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
        return write_and_count(rows, write)

    @abstractmethod
    def _load(self, table: str, schema: StructType | None) -> DataFrame: ...

    @abstractmethod
    def _replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None: ...

    @abstractmethod
    def _write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None: ...

    @abstractmethod
    def _append(self, table: str, rows: DataFrame) -> None: ...


@dataclass(frozen=True)
class FolderStore(TableStore):
    """Tables stored at ``<root>/<table>.<format>`` on any file system or object store."""

    spark: SparkSession = field(repr=False)
    root: str
    format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.{self.format}"

    def exists(self, table: str) -> bool:
        return self._location(table).exists()

    def batches(self, table: str) -> list[int]:
        return _parse_batch_ids(self._location(table).names())

    def has_whole_batch(self, table: str, batch_id: int) -> bool:
        return (self._location(table) / f"{BATCH_ID}={batch_id}" / "_SUCCESS").exists()

    def _load(self, table: str, schema: StructType | None) -> DataFrame:
        try:
            if self.format == "csv":
                return csv_tables.read_csv(self.spark, self.path(table))
            df = self.spark.read.load(self.path(table), self.format)
        except AnalysisException as error:
            # An empty partitioned write leaves a _SUCCESS marker but no data files to infer the schema from.
            no_files = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if (
                no_files
                and schema is not None
                and (self._location(table) / "_SUCCESS").exists()
            ):
                return empty_dataframe(self.spark, schema)
            raise
        if schema is None or NullType() not in (
            column.dataType for column in df.schema
        ):
            return df
        # An all-null partition column is inferred as NullType, which some formats cannot read.
        typed_fields = [
            schema[c.name] if c.dataType == NullType() and c.name in schema.names else c
            for c in df.schema
        ]
        return self.spark.read.load(
            self.path(table), self.format, StructType(typed_fields)
        )

    def _replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        # Downstream CSV tools do not support partition discovery, so keep all columns in the files.
        partition_cols = () if self.format == "csv" else partition_by
        self._writer(rows).partitionBy(*partition_cols).save(self.path(table))

    def _write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        self._writer(rows).save(f"{self.path(table)}/{BATCH_ID}={batch_id}")

    def _append(self, table: str, rows: DataFrame) -> None:
        self._writer(rows).mode("append").save(self.path(table))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = csv_tables.csv_writer(rows) if self.format == "csv" else rows.write
        return (
            writer.format(self.format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )

    def _location(self, table: str) -> Location:
        return Location(self.spark.sparkContext, self.path(table))


@dataclass(frozen=True)
class CatalogStore(TableStore):
    """Managed tables in a database of the session's catalog."""

    spark: SparkSession = field(repr=False)
    database: str
    format: str = "parquet"

    def create_database(self, location: str) -> Self:
        """Create the database at ``location`` if it does not exist in the catalog."""
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{escaped_location}'"
        )
        return self

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def batches(self, table: str) -> list[int]:
        if not self.exists(table):
            return []
        return _parse_batch_ids(
            [
                row[0]
                for row in self.spark.sql(
                    f"SHOW PARTITIONS {self.name(table)}"
                ).collect()
            ]
        )

    def drop_batch(self, table: str, batch_id: int) -> None:
        """Drop a batch's partition. The table is managed, so the catalog also deletes the data files."""
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({BATCH_ID} = {batch_id:d})"
        )

    def _load(self, table: str, schema: StructType | None) -> DataFrame:
        return self.spark.table(self.name(table))

    def _replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        rows.write.saveAsTable(
            self.name(table), self.format, "overwrite", list(partition_by)
        )

    def _write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        name = self.name(table)
        partition_spec = f"PARTITION ({BATCH_ID} = {batch_id:d})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({rows.schema.toNullable().toDDL()}, {BATCH_ID} BIGINT) "
            f"USING {self.format} PARTITIONED BY ({BATCH_ID})"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {name} {partition_spec} BY NAME SELECT * FROM {{rows}}",
            rows=rows,
        )
        # Register the partition even if the batch is empty, so the next batch gets a higher ID.
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_spec}")

    def _append(self, table: str, rows: DataFrame) -> None:
        rows.write.insertInto(self.name(table))


@dataclass(frozen=True)
class ConnectorStore(TableStore):
    """Tables in an external database, accessed through ``jdbc`` or any other Spark data source.

    ``options`` holds connection and tuning settings, such as ``batchsize`` and
    ``numPartitions``. ``table_options`` adds per-table settings, such as ``partitionColumn``,
    without which JDBC reads a table in a single task. The table name is formatted with
    ``table_template`` and passed as the option named by ``table_option``.

    A connector cannot list a table's batches without a full scan, so batches are tracked in a small batch
    log, ``<table>_batches``. Each is logged with a null ``row_count`` before the write and the actual count after.
    """

    spark: SparkSession = field(repr=False)
    format: str
    options: Mapping[str, str] = field(repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    table_template: str = "{table}"
    table_option: str = "dbtable"
    # Connectors have no standard existence check, so a missing table is detected from the error message.
    absence_phrases: tuple[str, ...] = ("does not exist", "doesn't exist", "not found")

    def exists(self, table: str) -> bool:
        try:
            self._load(table, None)
        except Exception as error:
            if any(phrase in str(error).lower() for phrase in self.absence_phrases):
                return False
            raise
        return True

    def batches(self, table: str) -> list[int]:
        return sorted(self._ledger(table))

    def has_whole_batch(self, table: str, batch_id: int) -> bool:
        return self._ledger(table).get(batch_id) is not None

    def write_batch(self, table: str, rows: DataFrame, batch_id: int) -> int:
        """Append a batch. Raise if it was partially written earlier, since connectors cannot roll back."""
        batch_log = self._ledger(table)
        row_count = rows.count()
        existing_count = batch_log.get(batch_id, 0)
        if existing_count is None:
            # The table itself only needs to be queried after an interrupted write.
            existing_count = (
                self.read(table).filter(col(BATCH_ID) == batch_id).count()
                if self.exists(table)
                else 0
            )
        if existing_count not in (0, row_count):
            raise RuntimeError(
                f"{table} holds part of batch {batch_id}. Load again under a new batch id."
            )
        if batch_id not in batch_log:
            self._enter(table, {batch_id: None})
        if existing_count == 0:
            self._write_batch(table, rows, batch_id)
        self._enter(table, {batch_id: row_count})
        return row_count

    def _ledger(self, table: str) -> dict[int, int | None]:
        """Return row counts by batch ID (None if incomplete). A missing log is backfilled with one table scan."""
        if self.exists(f"{table}_batches"):
            return dict(
                self.read(f"{table}_batches", _BATCH_LOG_SCHEMA)
                .groupBy(BATCH_ID)
                .max("row_count")
                .collect()
            )
        if not self.exists(table):
            return {}
        row_counts = dict(
            self.read(table).groupBy(col(BATCH_ID).cast("bigint")).count().collect()
        )
        self._enter(table, row_counts)
        return row_counts

    def _enter(self, table: str, row_counts: Mapping[int, int | None]) -> None:
        self._append(
            f"{table}_batches",
            create_literal_table(
                self.spark, list(row_counts.items()), _BATCH_LOG_SCHEMA.toDDL()
            ),
        )

    def _count(self, rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
        # Connector writes may not report observed metrics, so count the rows in a separate action.
        write(rows)
        return rows.count()

    def _load(self, table: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(format=self.format, **self._options(table))

    def _replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        rows.write.save(format=self.format, mode="overwrite", **self._options(table))

    def _write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        self._append(table, rows.withColumn(BATCH_ID, lit(batch_id).cast("bigint")))

    def _append(self, table: str, rows: DataFrame) -> None:
        rows.write.save(format=self.format, mode="append", **self._options(table))

    def _options(self, table: str) -> dict[str, str]:
        name = self.table_template.format(table=table)
        return {
            **self.options,
            **self.table_options.get(table, {}),
            self.table_option: name,
        }


def open_zone(
    spark: SparkSession, root: str | None, format: str = "parquet"
) -> FolderStore:
    """Return the store at ``root``, or a new scratch store for a trial run if no root is given."""
    return FolderStore(spark, root or new_scratch_path(spark, "zone"), format)


def _parse_batch_ids(partition_names: Sequence[str]) -> list[int]:
    prefix = f"{BATCH_ID}="
    batch_ids = (
        int(name.removeprefix(prefix))
        for name in partition_names
        if name.startswith(prefix)
    )
    return sorted(batch_id for batch_id in batch_ids if batch_id > 0)
