"""Streaming jobs over incoming pay records.

Aggregation state lives in Spark's state store and is restored from the checkpoint along with the
offsets. Each micro-batch emits the full current row for every changed key, so writes are
idempotent. These jobs use no watermarks, so late records are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from starmart.functions.aggregates import total, sum_columns
from starmart.functions.payroll import (
    AGENCY_YEAR_KEY,
    EMPLOYEE_YEAR_KEY,
    employee_id,
    has_person_id,
)
from starmart.functions.predicates import all_not_null
from starmart.incremental.employees import member, union_employee_sources
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.joins import lookup
from starmart.operators.ordered import GroupOrdering
from starmart.operators.selection import lowest_per_key
from starmart.plans.names import with_agency_name
from starmart.schemas import EMPLOYEE_COLUMNS, SUMMED_MEASURES, TOTAL_TYPE, schema_of
from starmart.scratch import materialize
from starmart.sources.change_log import ChangeLog
from starmart.sources.raw import read_raw
from starmart.sources.stores import BATCH_ID, FolderStore, conform_to_schema, open_zone
from starmart.streaming.feeds import replay
from starmart.streaming.job import StreamJob, with_materialized_batch

ARRIVAL_ORDER = ("received_at", "record_id")

AGENCY_SPEND_TABLE = "agency_spend"
ALERTS_TABLE = "overtime_alerts"
ALERT_COLUMNS = {
    "record_id": LongType(),
    "received_at": TimestampType(),
    "running_hours": TOTAL_TYPE,
}


def agency_spend_job(
    payroll: DataFrame, agency_master: DataFrame, zone: FolderStore
) -> StreamJob:
    """Build a job that maintains ``agency_spend``: spend per agency and fiscal year, with agency names.

    The summary has one row per agency and year regardless of input volume, so each micro-batch overwrites it.
    """
    totals_df = (
        payroll.filter(all_not_null(*AGENCY_YEAR_KEY))
        .groupBy(*AGENCY_YEAR_KEY)
        .agg(
            count("*").alias("records"),
            *sum_columns(SUMMED_MEASURES),
            F.max("received_at").alias("last_received")
        )
    )

    def write_summary(summary_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_agency_name(summary_df, agency_master)
        zone.replace(
            AGENCY_SPEND_TABLE,
            enriched_df.select(
                *AGENCY_YEAR_KEY,
                "agency_name",
                *summary_df.drop(*AGENCY_YEAR_KEY).columns
            ),
        )

    return StreamJob(AGENCY_SPEND_TABLE, zone, totals_df, "complete", write_summary)


@job
def stream_agency_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill :func:`agency_spend_job` from the stored pay records, and return its table."""
    zone = open_zone(spark, warehouse_dir)
    agencies = read_raw(spark, data_dir, "agency_master")
    inputs = {"payroll": (*AGENCY_YEAR_KEY, *SUMMED_MEASURES)}
    replay(
        spark,
        data_dir,
        inputs,
        lambda payroll: agency_spend_job(payroll, agencies, zone),
        batches=batches,
    )
    return zone.read(AGENCY_SPEND_TABLE)


def employee_table(zone: FolderStore) -> ChangeLog:
    schema = schema_of(
        *EMPLOYEE_COLUMNS,
        agency_start_date=DateType(),
        work_location_borough=StringType()
    )
    return ChangeLog(zone, "current_employees", schema, "employee_id")


def employee_job(
    employee_master: DataFrame, payroll: DataFrame, zone: FolderStore
) -> StreamJob:
    """Build a job that upserts into :func:`employee_table` from the employee master and payroll streams.

    The streams are unioned and aggregated instead of joined. State holds one small row per employee id,
    and payroll attributes are buffered there until the employee appears in the employee master.
    """
    members_df = (
        union_employee_sources(employee_master, payroll)
        .groupBy("employee_id")
        .agg(member().alias("member"))
    )
    employees_df = members_df.filter(isnotnull("member")).select(
        "employee_id", "member.*"
    )
    sink = with_materialized_batch(
        zone, lambda updates_df, batch_id: employee_table(zone).upsert(updates_df)
    )
    return StreamJob("current_employees", zone, employees_df, "update", sink)


@job
def stream_dim_employee(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill :func:`employee_job` from the stored employee master and pay records, and return its table."""
    zone = open_zone(spark, warehouse_dir)
    inputs = {
        "employee_master": ("row_id", *EMPLOYEE_COLUMNS),
        "payroll": (
            "record_id",
            "employee_id",
            "agency_start_date",
            "work_location_borough",
        ),
    }
    replay(
        spark,
        data_dir,
        inputs,
        lambda employees, payroll: employee_job(employees, payroll, zone),
        batches=batches,
    )
    return employee_table(zone).read()


def read_alerts(zone: FolderStore) -> DataFrame:
    """Read all overtime alerts, each with the ``batch_id`` that raised it."""
    return zone.read_or_empty(
        ALERTS_TABLE,
        schema_of(*EMPLOYEE_YEAR_KEY, **ALERT_COLUMNS, batch_id=LongType()),
    )


def overtime_alert_job(
    payroll: DataFrame, zone: FolderStore, limit: int = 1000
) -> StreamJob:
    """Build a job that alerts on the first record to take an employee's yearly overtime hours above ``limit``.

    State holds one total per employee and year. Each micro-batch contains its records and the updated
    totals, so running sums are computed only for the few employees who could have exceeded the limit.
    """
    if limit < 0:
        raise ValueError("The limit cannot be negative.")
    overtime_df = payroll.filter(
        (col("ot_hours") != 0) & isnotnull("fiscal_year") & has_person_id()
    )
    records_df = overtime_df.select(
        employee_id(), "fiscal_year", *ARRIVAL_ORDER, "ot_hours"
    )
    totals_df = records_df.groupBy(*EMPLOYEE_YEAR_KEY).agg(
        total("ot_hours").alias("hours_after")
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        hours = col("ot_hours")
        hours_before = col("hours_before")
        batch_totals = batch_df.groupBy(*EMPLOYEE_YEAR_KEY).agg(
            (F.max("hours_after") - total(hours)).alias("hours_before"),
            total(when(hours > 0, hours)).alias("gain"),
        )
        prior_alerts = read_alerts(zone).filter(col(BATCH_ID) < batch_id)
        candidates = materialize(
            batch_totals.filter(hours_before + col("gain") > limit).join(
                prior_alerts, list(EMPLOYEE_YEAR_KEY), "anti"
            )
        )
        candidate_records = lookup(
            batch_df.filter(hours.isNotNull()), candidates, EMPLOYEE_YEAR_KEY, "inner"
        )
        running_totals = GroupOrdering.of(
            batch_df, EMPLOYEE_YEAR_KEY, ARRIVAL_ORDER
        ).with_running_sum(candidate_records, hours, "in_batch")
        over_limit_df = running_totals.withColumn(
            "running_hours", hours_before + col("in_batch")
        ).filter(col("running_hours") > limit)
        alerts_df = conform_to_schema(
            over_limit_df, schema_of(*EMPLOYEE_YEAR_KEY, **ALERT_COLUMNS)
        )
        zone.write_batch(
            ALERTS_TABLE,
            lowest_per_key(alerts_df, EMPLOYEE_YEAR_KEY, struct(*ARRIVAL_ORDER)),
            batch_id,
        )

    sink = with_materialized_batch(zone, write_alerts)
    return StreamJob(
        ALERTS_TABLE, zone, union_by_name([records_df, totals_df]), "update", sink
    )


@job
def stream_overtime_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 1000,
    batches: int = 2,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill :func:`overtime_alert_job` from the stored pay records, and return all alerts."""
    zone = open_zone(spark, warehouse_dir)
    inputs = {"payroll": ("record_id", *EMPLOYEE_YEAR_KEY, "ot_hours")}
    replay(
        spark,
        data_dir,
        inputs,
        lambda payroll: overtime_alert_job(payroll, zone, limit),
        batches=batches,
    )
    return read_alerts(zone).drop(BATCH_ID)
