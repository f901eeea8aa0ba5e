"""Build a star schema from a table of flat records and its master tables.

A :class:`Star` is a declarative definition of the tables. The same definition drives the build, the
warehouse loads and promotion, so adding a dataset requires only a new definition.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StringType, StructField, StructType

from starmart.concurrency import map_concurrently
from starmart.functions.aggregates import first_non_null, total
from starmart.functions.predicates import all_not_null
from starmart.operators.joins import lookup
from starmart.progress import NO_OP_PROGRESS, Progress
from starmart.schemas import TOTAL_TYPE
from starmart.sources.stores import BATCH_ID, TableSource, TableStore, conform_to_schema


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. The first column is the key.

    With a ``master``, the table has one row per master row, including duplicate keys. Otherwise it has
    one row per key in the source records, and each attribute is the first non-null value for that key.
    """

    name: str
    schema: StructType
    # The column in the source records and fact table that references this dimension.
    foreign_key: str
    master: str | None = None
    # Columns aggregated per key from the source records, even when there is a master table.
    rolled_up: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    # The master column whose highest value marks the latest row per key. Only needed for promotion.
    version: str | None = None
    # Maps each extra column's name to its header in the master's ``extra_columns`` map.
    extras: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.schema.names[1:] if name != self.version]

    def without_version(self) -> "Dimension":
        return replace(
            self,
            schema=StructType([c for c in self.schema if c.name != self.version]),
            version=None,
        )

    def with_extras(self, headers: Sequence[str]) -> "Dimension":
        """Return a copy with a string column per header, using underscores to sanitize names and avoid collisions."""
        used_names = {name.lower() for name in (*self.schema.names, BATCH_ID, "")}
        extras = {}
        for header in headers:
            name = re.sub(r"\W", "_", header, flags=re.ASCII)
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            extras[name] = header
        extra_fields = (StructField(name, StringType()) for name in extras)
        return replace(
            self,
            schema=StructType([*self.schema, *extra_fields]),
            extras={**self.extras, **extras},
        )


@dataclass(frozen=True)
class Fact:
    """A fact table definition: a projection of the source records that has no key and is never deduplicated."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Aggregate:
    """Grouped sums over the fact table. Rows with a null grouping key are excluded but stay in the fact table."""

    name: str
    keys: tuple[str, ...]
    # Maps each output column to the fact column that it sums.
    sums: Mapping[str, str]

    def of(self, fact_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate ``fact_df`` by the grouping keys, placing any ``extra_aggs`` before the sums."""
        sum_exprs = (total(measure).alias(name) for name, measure in self.sums.items())
        return (
            fact_df.filter(all_not_null(*self.keys))
            .groupBy(*self.keys)
            .agg(*extra_aggs, *sum_exprs)
        )


@dataclass(frozen=True)
class Star:
    """The definition of a star schema and its raw source tables."""

    records: str
    fact: Fact
    dimensions: tuple[Dimension, ...]
    aggregate: Aggregate
    # The integer column that orders the records; needed only for dimensions without a master.
    record_order: str | None = None
    # Applied by column name to every raw table, so join keys match between the fact and dimension tables.
    cleaners: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def schemas(self) -> dict[str, StructType]:
        """The declared schema of each table, keyed by table name."""
        key_fields = [self.fact.schema[key] for key in self.aggregate.keys]
        sum_fields = [StructField(name, TOTAL_TYPE) for name in self.aggregate.sums]
        table_schemas = {
            table.name: table.schema for table in (*self.dimensions, self.fact)
        }
        return table_schemas | {
            self.aggregate.name: StructType(key_fields + sum_fields)
        }

    def partitioning(self, table_name: str) -> tuple[str, ...]:
        return self.fact.partition_by if table_name == self.fact.name else ()

    def without_masters(self, *masters: str) -> "Star":
        """Return a copy in which dimensions that use ``masters`` are derived from the source records instead."""
        dimensions = (
            replace(d, master=None) if d.master in masters else d
            for d in self.dimensions
        )
        return replace(self, dimensions=tuple(dimensions))

    def without_versions(self) -> "Star":
        """Return a copy without version columns, for reporting builds that are not promoted."""
        return replace(
            self,
            dimensions=tuple(
                dimension.without_version() for dimension in self.dimensions
            ),
        )

    def with_extras(self, headers: Mapping[str, Sequence[str]]) -> "Star":
        """Return a copy with each master's undeclared ``headers`` added as columns of its dimension."""
        return replace(
            self,
            dimensions=tuple(
                d.with_extras(headers.get(d.master, ())) for d in self.dimensions
            ),
        )


def build_table(star: Star, raw: TableSource, table_name: str) -> DataFrame:
    """Build the DataFrame for one star schema table, reading only the raw tables it depends on."""
    if table_name == star.aggregate.name:
        return star.aggregate.of(build_table(star, raw, star.fact.name))
    if table_name == star.fact.name:
        return conform_to_schema(
            _read_cleaned(star, raw, star.records), star.fact.schema, star.records
        )
    (dimension,) = (
        dimension for dimension in star.dimensions if dimension.name == table_name
    )
    build_dimension = (
        _build_dimension_from_records
        if dimension.master is None
        else _build_dimension_from_master
    )
    return conform_to_schema(build_dimension(star, raw, dimension), dimension.schema)


def build_star(star: Star, raw: TableSource) -> dict[str, DataFrame]:
    """Build the DataFrames for all star schema tables. Raises if a raw table or column is missing."""
    return dict(
        zip(
            star.schemas,
            map_concurrently(
                raw.spark, star.schemas, lambda name: build_table(star, raw, name)
            ),
        )
    )


def publish_star(
    star: Star,
    tables: Mapping[str, DataFrame],
    zone: TableStore,
    progress: Progress = NO_OP_PROGRESS,
) -> dict[str, int]:
    """Overwrite the tables in ``zone`` and return row counts per table."""

    def publish_table(name: str) -> int:
        return progress.once(
            name, lambda: zone.replace(name, tables[name], star.partitioning(name))
        )

    return dict(zip(tables, map_concurrently(zone.spark, tables, publish_table)))


def read_star(star: Star, zone: TableStore) -> dict[str, DataFrame]:
    """Read the stored tables with their declared column order and types. Raises if a table is missing."""
    schemas = star.schemas
    return dict(
        zip(
            schemas,
            map_concurrently(
                zone.spark, schemas, lambda name: zone.read(name, schemas[name])
            ),
        )
    )


def with_dimension_attributes(
    df: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    """Join a dimension's attributes to ``df`` on the foreign key. ``dimension_df`` must have unique keys."""
    lookup_df = dimension_df.select(
        col(dimension.key).alias(dimension.foreign_key), *dimension.attributes
    )
    return lookup(df, lookup_df, [dimension.foreign_key])


def build_labelled_aggregate(star: Star, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join dimension attributes to the aggregate, placing them between the grouping keys and the sums."""
    report_df = tables[star.aggregate.name]
    label_columns = []
    for dimension in star.dimensions:
        if dimension.foreign_key in star.aggregate.keys:
            report_df = with_dimension_attributes(
                report_df, dimension, tables[dimension.name]
            )
            label_columns += dimension.attributes
    return report_df.select(*star.aggregate.keys, *label_columns, *star.aggregate.sums)


def _read_cleaned(star: Star, raw: TableSource, table_name: str) -> DataFrame:
    df = raw.read(table_name)
    return df.withColumns(
        {
            name: clean(name)
            for name, clean in star.cleaners.items()
            if name in df.columns
        }
    )


def _build_dimension_from_master(
    star: Star, raw: TableSource, dimension: Dimension
) -> DataFrame:
    master_schema = StructType(
        [
            column
            for column in dimension.schema
            if column.name not in dimension.rolled_up
        ]
    )
    master_df = _read_cleaned(star, raw, dimension.master)
    if dimension.extras:
        # CSV zones store the map as a JSON string.
        is_json = isinstance(master_df.schema["extra_columns"].dataType, StringType)
        extras_map = (
            from_json("extra_columns", "map<string, string>")
            if is_json
            else col("extra_columns")
        )
        master_df = master_df.withColumns(
            {name: extras_map[lit(header)] for name, header in dimension.extras.items()}
        )
    master_df = conform_to_schema(master_df, master_schema, dimension.master)
    if not dimension.rolled_up:
        return master_df
    return lookup(
        master_df,
        _roll_up(star, raw, dimension, list(dimension.rolled_up)),
        [dimension.key],
    )


def _build_dimension_from_records(
    star: Star, raw: TableSource, dimension: Dimension
) -> DataFrame:
    dimension_df = _roll_up(star, raw, dimension, dimension.attributes)
    return (
        dimension_df.withColumn(dimension.version, lit(None))
        if dimension.version
        else dimension_df
    )


def _roll_up(
    star: Star, raw: TableSource, dimension: Dimension, attributes: list[str]
) -> DataFrame:
    """Aggregate the given attributes from the source records into one row per non-null key."""

    def build_agg_expr(name: str) -> Column:
        if name in dimension.rolled_up:
            return dimension.rolled_up[name]()
        return first_non_null(name, col(star.record_order).cast("bigint"))

    key = (
        col(dimension.foreign_key)
        .cast(dimension.schema[0].dataType)
        .alias(dimension.key)
    )
    records_df = _read_cleaned(star, raw, star.records).filter(
        all_not_null(dimension.foreign_key)
    )
    return records_df.groupBy(key).agg(
        *(build_agg_expr(name).alias(name) for name in attributes)
    )
