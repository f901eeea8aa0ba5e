"""Promote batches from append-only staging tables to the enterprise data warehouse (EDW) used for reporting.

Each batch holds a full snapshot of the fact table, while dimension batches may be incremental.
The EDW is derived only from staging, never from its own contents, so promotion is idempotent
and promoting an earlier batch rolls the EDW back to that state.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, zeroifnull

from starmart.concurrency import map_concurrently
from starmart.functions.aggregates import total
from starmart.functions.dates import year_start_utc
from starmart.jobs import job
from starmart.operators.selection import lowest_per_key
from starmart.plans.payroll_star import DIM_EMPLOYEE, FACT_PAYROLL, PAYROLL_STAR
from starmart.plans.star import Dimension, Fact, Star, build_star
from starmart.progress import NO_OP_PROGRESS, Progress
from starmart.schemas import NAME_COLUMNS, TOTAL_TYPE
from starmart.scratch import materialize
from starmart.sources.stores import (
    BATCH_ID,
    FilteredSource,
    FolderStore,
    TableSource,
    TableStore,
    open_zone,
    with_batch_id,
)


def get_latest_members(dimension: Dimension, df: DataFrame) -> DataFrame:
    """Deduplicate a dimension to one row per non-null key, so that joins do not fan out fact rows.

    Prefers the latest batch, then the highest version, where those columns exist. Remaining ties
    are broken by the attributes in ascending order, nulls last.
    """
    recency_order = [
        -col(name) for name in (BATCH_ID, dimension.version) if name in df.columns
    ]
    tie_breakers = [
        expr for name in dimension.attributes for expr in (isnull(name), col(name))
    ]
    return lowest_per_key(df, [dimension.key], struct(*recency_order, *tie_breakers))


def stage(star: Star, raw: TableSource, staging: TableStore, batch_id: int) -> None:
    """Build a star schema and append all its tables to staging as one batch."""
    tables = build_star(star, raw)
    map_concurrently(
        staging.spark,
        tables,
        lambda name: staging.write_batch(name, tables[name], batch_id),
    )


def require_complete_batch(star: Star, staging: TableStore, batch_id: int) -> None:
    for table in (star.fact, *star.dimensions):
        if not staging.has_whole_batch(table.name, batch_id):
            raise LookupError(
                f"Batch {batch_id} of {table.name} is not whole in {staging}."
            )


def promote(
    star: Star,
    staging: TableStore,
    edw: TableStore,
    batch_id: int,
    progress: Progress = NO_OP_PROGRESS,
) -> dict[str, int]:
    """Rebuild the EDW as of a staged batch, and return the row count of each EDW table.

    Nothing is written unless the batch is complete in staging for the fact table and every dimension.
    """
    require_complete_batch(star, staging, batch_id)

    def overwrite_table(name: str, df: DataFrame) -> dict[str, int]:
        return {
            name: progress.once(
                name, lambda: edw.replace(name, df, star.partitioning(name))
            )
        }

    def promote_table(table: Fact | Dimension) -> dict[str, int]:
        staged_df = staging.read(table.name, with_batch_id(table.schema))
        if isinstance(table, Dimension):
            return overwrite_table(
                table.name,
                get_latest_members(table, staged_df.filter(col(BATCH_ID) <= batch_id)),
            )
        row_counts = overwrite_table(
            table.name, staged_df.filter(col(BATCH_ID) == batch_id).drop(BATCH_ID)
        )
        return row_counts | overwrite_table(
            star.aggregate.name, star.aggregate.of(edw.read(table.name, table.schema))
        )

    results = map_concurrently(edw.spark, [star.fact, *star.dimensions], promote_table)
    return {name: count for row_counts in results for name, count in row_counts.items()}


@job
def promote_to_edw(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = year_start_utc(2021),
    staging_dir: str | None = None,
    edw_dir: str | None = None,
) -> DataFrame:
    """Backfill an EDW in two batches, as of ``cut_off`` and as of now, and return its employees.

    Each row includes the employee's source batch id, fact row count and total regular pay.
    """
    staging = open_zone(spark, staging_dir)
    edw = open_zone(spark, edw_dir)
    for batch_id in _stage_history(FolderStore(spark, data_dir), staging, [cut_off]):
        promote(PAYROLL_STAR, staging, edw, batch_id)
    return _employees_with_pay(edw, "left")


@job
def restore_earlier_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_id: int = 2,
    cut_offs: Sequence[datetime] = (year_start_utc(2019), year_start_utc(2022)),
    staging_dir: str | None = None,
    edw_dir: str | None = None,
) -> DataFrame:
    """Backfill an EDW with one batch per cut-off plus a current batch, then roll it back to ``batch_id``.

    Returns the batch id, fact row count and regular pay before and after the rollback, for every
    employee in either version of the dimension.
    """
    staging = open_zone(spark, staging_dir)
    edw = open_zone(spark, edw_dir)
    latest_batch_id = max(
        _stage_history(FolderStore(spark, data_dir), staging, cut_offs)
    )
    require_complete_batch(PAYROLL_STAR, staging, batch_id)

    def promote_and_summarize(target_batch_id: int, suffix: str) -> DataFrame:
        promote(PAYROLL_STAR, staging, edw, target_batch_id)
        renames = {
            BATCH_ID: f"batch_{suffix}",
            "fact_rows": f"rows_{suffix}",
            "gross_paid": f"gross_{suffix}",
        }
        return _employees_with_pay(edw, "full").withColumnsRenamed(renames)

    before_df = materialize(
        promote_and_summarize(latest_batch_id, "before").drop(*NAME_COLUMNS)
    )
    comparison_df = before_df.join(
        promote_and_summarize(batch_id, "after"), "employee_id", "full"
    )
    return comparison_df.filter(
        isnotnull("batch_before") | isnotnull("batch_after")
    ).select(
        "employee_id",
        "batch_before",
        "batch_after",
        *NAME_COLUMNS,
        *(zeroifnull(name).alias(name) for name in ("rows_before", "rows_after")),
        *(
            zeroifnull(name).cast(TOTAL_TYPE).alias(name)
            for name in ("gross_before", "gross_after")
        ),
    )


def _stage_history(
    raw: TableStore, staging: TableStore, cut_offs: Sequence[datetime]
) -> list[int]:
    """Stage a fact snapshot as of each cut-off and as of now, each with only the new employee master rows."""
    as_of_filters = [
        *(col("received_at") < cut_off for cut_off in sorted(cut_offs)),
        lit(True),
    ]
    batch_sources = {
        batch_id: FilteredSource(
            raw,
            {
                "payroll": current_filter,
                "employee_master": current_filter & ~previous_filter,
            },
        )
        for batch_id, (previous_filter, current_filter) in enumerate(
            pairwise([lit(False), *as_of_filters]), 1
        )
    }
    map_concurrently(
        raw.spark,
        batch_sources,
        lambda batch_id: stage(
            PAYROLL_STAR, batch_sources[batch_id], staging, batch_id
        ),
    )
    return list(batch_sources)


def _employees_with_pay(edw: TableStore, how: str) -> DataFrame:
    totals_df = (
        edw.read(FACT_PAYROLL.name, FACT_PAYROLL.schema)
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("fact_rows"),
            total("regular_gross_paid").alias("gross_paid"),
        )
    )
    metrics = (
        zeroifnull("fact_rows").alias("fact_rows"),
        zeroifnull("gross_paid").cast(TOTAL_TYPE).alias("gross_paid"),
    )
    return (
        edw.read(DIM_EMPLOYEE.name)
        .join(totals_df, "employee_id", how)
        .select("employee_id", *NAME_COLUMNS, BATCH_ID, *metrics)
    )
