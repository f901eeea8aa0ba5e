"""Incremental updates to the employee dimension."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from starmart.functions.dates import year_start_utc, parse_date
from starmart.functions.text import strip
from starmart.incremental.loads import split_into_loads
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.ordered import GroupOrdering
from starmart.schemas import NAME_COLUMNS, schema_of
from starmart.scratch import materialize, short_lived_scratch
from starmart.sources.change_log import LOADS_PER_COMPACTION, ChangeLog
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore, open_zone

MEMBER_ATTRIBUTES = (*NAME_COLUMNS, "agency_start_date", "work_location_borough")


@dataclass(frozen=True)
class CurrentNames:
    """One row per employee with the latest non-null value of each name column (SCD Type 1).

    Each value is stored with its ``received_at`` and ``row_id``. This reduces a merge to a max aggregation,
    so the result is the same however the loads are split, ordered or replayed.
    """

    zone: FolderStore
    loads_per_compaction: int = LOADS_PER_COMPACTION

    @property
    def table(self) -> ChangeLog:
        versioned_name_type = schema_of(
            received_at=TimestampType(), row_id=LongType(), value=StringType()
        )
        timestamp_fields = {"first_seen": TimestampType(), "last_seen": TimestampType()}
        schema = schema_of(
            "employee_id",
            **dict.fromkeys(NAME_COLUMNS, versioned_name_type),
            **timestamp_fields,
        )
        return ChangeLog(
            self.zone,
            "employee_names",
            schema,
            "employee_id",
            self.loads_per_compaction,
        )

    def merge(self, employee_master: DataFrame) -> None:
        """Upsert employee master rows. Ids missing from the load are retained, and nulls never overwrite a name."""
        updates = _clean_employee_ids(employee_master).select(
            "employee_id",
            *(
                _sortable_value_struct(name, "received_at", "row_id").alias(name)
                for name in NAME_COLUMNS
            ),
            col("received_at").alias("first_seen"),
            col("received_at").alias("last_seen"),
        )
        agg_funcs = dict.fromkeys((*NAME_COLUMNS, "last_seen"), F.max) | {
            "first_seen": F.min
        }
        self.table.upsert(
            _merge_changed_rows(self.table.rows_for(updates), updates, agg_funcs)
        )

    def read(self) -> DataFrame:
        name_cols = (col(name)["value"].alias(name) for name in NAME_COLUMNS)
        return self.table.read().select(
            "employee_id", *name_cols, "first_seen", "last_seen"
        )


@dataclass(frozen=True)
class EmployeeKeys:
    """A surrogate key for every employee, immutable once assigned.

    An employee who appears in payroll before the employee master gets a key immediately as a stub (inferred
    member), so their facts can be loaded. The stub is updated in place when the master record arrives.
    """

    zone: FolderStore
    loads_per_compaction: int = LOADS_PER_COMPACTION

    @property
    def table(self) -> ChangeLog:
        schema = schema_of("employee_id", employee_key=LongType(), listed=BooleanType())
        return ChangeLog(
            self.zone, "employee_keys", schema, "employee_id", self.loads_per_compaction
        )

    def merge(self, payroll: DataFrame, employee_master: DataFrame) -> None:
        """Upsert the employee ids from both tables, assigning the next available keys to new ids in id order."""
        source_ids = union_by_name(
            _clean_employee_ids(df).select(
                "employee_id", lit(is_listed).alias("listed")
            )
            for df, is_listed in ((payroll, False), (employee_master, True))
        )
        with short_lived_scratch(self.zone.spark):
            agg_funcs = {"employee_key": F.max, "listed": bool_or}
            members = materialize(
                _merge_changed_rows(
                    self.table.rows_for(source_ids), source_ids, agg_funcs
                )
            )
            max_key = (
                self.table.read().agg(zeroifnull(F.max("employee_key"))).first()[0]
            )
            new_members = members.filter(isnull("employee_key"))
            numbered = GroupOrdering.of(
                new_members, [], ["employee_id"]
            ).with_row_number(new_members, "number")
            inserts = numbered.withColumn("employee_key", max_key + col("number")).drop(
                "number"
            )
            self.table.upsert(
                union_by_name([members.filter(isnotnull("employee_key")), inserts])
            )

    def read(self) -> DataFrame:
        state = when(col("listed"), "listed").otherwise("stub")
        return self.table.read().select(
            "employee_id", "employee_key", state.alias("state")
        )


def union_employee_sources(employee_master: DataFrame, payroll: DataFrame) -> DataFrame:
    """Union the employee attributes from both sources, batch or streaming, for a single aggregation."""
    master_rows = _clean_employee_ids(employee_master).select(
        "employee_id", "received_at", struct("row_id", *NAME_COLUMNS).alias("entry")
    )
    payroll_rows = _clean_employee_ids(payroll).select(
        "employee_id",
        "received_at",
        parse_date("agency_start_date").alias("start_date"),
        _sortable_value_struct("work_location_borough", "record_id").alias("location"),
    )
    return union_by_name([master_rows, payroll_rows])


def member(condition: Column | None = None) -> Column:
    """Aggregate an employee's source rows, optionally filtered by ``condition``, into an attribute struct.

    The result is null if none of those rows comes from the employee master.
    """

    def filtered_col(name: str) -> Column:
        return col(name) if condition is None else when(condition, col(name))

    latest_entry = F.max(filtered_col("entry"))
    attributes = struct(
        *(latest_entry[name].alias(name) for name in NAME_COLUMNS),
        F.min(filtered_col("start_date")).alias("agency_start_date"),
        F.min(filtered_col("location"))["value"].alias("work_location_borough"),
    )
    return when(latest_entry.isNotNull(), attributes)


@job
def upsert_dim_employee(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = year_start_utc(2021),
    warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the employee master loads from before and after ``cut_off`` into one current row per employee."""
    dimension = CurrentNames(open_zone(spark, warehouse_dir))
    for load in split_into_loads(read_raw(spark, data_dir, "employee_master"), cut_off):
        dimension.merge(load)
    return dimension.read()


@job
def late_employee_members(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = year_start_utc(2021),
    warehouse_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys over two loads and return every member's key and state after each load."""
    employee_keys = EmployeeKeys(open_zone(spark, warehouse_dir))
    loads = (
        split_into_loads(read_raw(spark, data_dir, name), cut_off)
        for name in ("payroll", "employee_master")
    )
    first_load, second_load = zip(*loads)
    employee_keys.merge(*first_load)
    first_snapshot = materialize(
        employee_keys.read().toDF("employee_id", "first_key", "first_state")
    )
    employee_keys.merge(*second_load)
    final_snapshot = employee_keys.read().withColumnRenamed("state", "final_state")
    return first_snapshot.join(final_snapshot, "employee_id", "right")


@job
def dim_employee_changes(
    spark: SparkSession, data_dir: str, *, since: datetime = year_start_utc(2022)
) -> DataFrame:
    """Return the employees added or changed in the dimension since an earlier run, with their new values.

    The old and new versions are computed in one aggregation, so the tables are shuffled only once.
    """
    source_rows = union_employee_sources(
        read_raw(spark, data_dir, "employee_master"),
        read_raw(spark, data_dir, "payroll"),
    )
    versions = source_rows.groupBy("employee_id").agg(
        member(col("received_at") < since).alias("old"), member().alias("new")
    )
    old, new = col("old"), col("new")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in MEMBER_ATTRIBUTES
    )
    return versions.filter(~old.eqNullSafe(new)).select(
        "employee_id",
        when(old.isNull(), "added").otherwise("changed").alias("change_kind"),
        when(old.isNotNull(), concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        "new.*",
    )


def _merge_changed_rows(
    stored: DataFrame,
    updates: DataFrame,
    agg_funcs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Merge each employee's stored and incoming rows using ``agg_funcs``, returning only new or changed rows."""

    def aggregate_where(condition: Column) -> Column:
        return struct(
            *(
                agg_func(when(condition, col(name))).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )

    combined = union_by_name([stored.withColumn("is_stored", lit(True)), updates])
    old = aggregate_where(col("is_stored"))
    new = aggregate_where(lit(True))
    versions = combined.groupBy("employee_id").agg(old.alias("old"), new.alias("new"))
    return versions.filter(col("old") != col("new")).select("employee_id", "new.*")


def _clean_employee_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("employee_id", strip("employee_id")).filter(
        col("employee_id") != ""
    )


def _sortable_value_struct(value_col: str, *order_by: str) -> Column:
    """Build a struct of the sort keys and ``value``, so min and max select the first and last non-null value."""
    return when(isnotnull(value_col), struct(*order_by, col(value_col).alias("value")))
