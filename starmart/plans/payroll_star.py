"""The payroll star schema: three dimensions, the payroll fact table and its aggregate."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType, StringType

from starmart.functions.aggregates import first_non_null
from starmart.functions.dates import parse_date
from starmart.functions.text import clean_key
from starmart.jobs import job
from starmart.operators.compare import compute_control_totals, union_by_name
from starmart.plans.star import (
    Aggregate,
    Dimension,
    Fact,
    Star,
    build_star,
    build_table,
    build_labelled_aggregate,
    publish_star,
    read_star,
)
from starmart.schemas import (
    AGENCY_COLUMNS,
    EMPLOYEE_COLUMNS,
    FACT_COLUMNS,
    PAY_RECORD_COLUMNS,
    SUMMED_MEASURES,
    TITLE_COLUMNS,
    schema_of,
)
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore, open_zone


def earliest_start_date() -> Column:
    """Return an aggregate expression for an employee's earliest start date, ignoring unparseable values."""
    return F.min(parse_date("agency_start_date"))


def first_work_location() -> Column:
    """Return an aggregate expression for the first non-null borough in source order, regardless of start date."""
    return first_non_null("work_location_borough", col("record_id").cast("bigint"))


DIM_EMPLOYEE = Dimension(
    name="dim_employee",
    schema=schema_of(
        *EMPLOYEE_COLUMNS,
        agency_start_date=DateType(),
        work_location_borough=StringType(),
        row_id=LongType(),
    ),
    foreign_key="employee_id",
    master="employee_master",
    rolled_up={
        "agency_start_date": earliest_start_date,
        "work_location_borough": first_work_location,
    },
    version="row_id",
)
DIM_AGENCY = Dimension(
    "dim_agency", schema_of(*AGENCY_COLUMNS), "agency_id", master="agency_master"
)
DIM_TITLE = Dimension(
    "dim_title", schema_of(*TITLE_COLUMNS), "title_code", master="title_master"
)
FACT_PAYROLL = Fact(
    "fact_payroll", schema_of(*FACT_COLUMNS), partition_by=("fiscal_year",)
)
PAYROLL_AGGREGATE = Aggregate(
    "payroll_aggregate",
    keys=("agency_id", "title_code"),
    sums={name: name for name in SUMMED_MEASURES},
)

PAYROLL_STAR = Star(
    records="payroll",
    fact=FACT_PAYROLL,
    dimensions=(DIM_EMPLOYEE, DIM_AGENCY, DIM_TITLE),
    aggregate=PAYROLL_AGGREGATE,
    record_order="record_id",
    cleaners={"employee_id": clean_key},
)

# Variant for senders that provide only pay records, with the aggregate reduced to four measures.
RECORDS_ONLY_STAR = replace(
    PAYROLL_STAR.without_masters(
        "employee_master", "agency_master", "title_master"
    ).without_versions(),
    aggregate=replace(
        PAYROLL_AGGREGATE,
        sums={
            "total_base_salary": "base_salary",
            "total_ot_hours": "ot_hours",
            "total_ot_paid": "total_ot_paid",
            "total_other_pay": "total_other_pay",
        },
    ),
)


@job
def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    transformed_dir: str | None = None,
    raw_format: str = "parquet",
    format: str = "parquet",
) -> DataFrame:
    """Publish the five star schema tables and return per-column control totals from the stored data."""
    star = PAYROLL_STAR.without_versions()
    zone = open_zone(spark, transformed_dir, format)
    publish_star(star, build_star(star, FolderStore(spark, data_dir, raw_format)), zone)
    tables = read_star(star, zone)
    return union_by_name(
        compute_control_totals(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


@job
def build_star_from_payroll(
    spark: SparkSession, data_dir: str, *, transformed_dir: str | None = None
) -> DataFrame:
    """Publish a star schema with all dimensions derived from pay records and return its labelled aggregate."""
    zone = open_zone(spark, transformed_dir)
    publish_star(
        RECORDS_ONLY_STAR,
        build_star(RECORDS_ONLY_STAR, FolderStore(spark, data_dir)),
        zone,
    )
    return build_labelled_aggregate(
        RECORDS_ONLY_STAR, read_star(RECORDS_ONLY_STAR, zone)
    )


@job
def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee master row with the earliest start date and first borough from its pay records."""
    dimension_df = build_table(
        PAYROLL_STAR, FolderStore(spark, data_dir), DIM_EMPLOYEE.name
    )
    return dimension_df.select(
        DIM_EMPLOYEE.version, DIM_EMPLOYEE.key, *DIM_EMPLOYEE.attributes
    )


@job
def derive_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the employee dimension from pay records alone, with exactly one row per employee ID."""
    return build_table(
        RECORDS_ONLY_STAR, FolderStore(spark, data_dir), DIM_EMPLOYEE.name
    )


@job
def fact_payroll(
    spark: SparkSession, data_dir: str, *, transformed_dir: str | None = None
) -> DataFrame:
    """Write and return the fact table, partitioned by fiscal year so each year can be read or overwritten alone."""
    zone = open_zone(spark, transformed_dir)
    fact_df = build_table(PAYROLL_STAR, FolderStore(spark, data_dir), FACT_PAYROLL.name)
    zone.replace(FACT_PAYROLL.name, fact_df, FACT_PAYROLL.partition_by)
    return zone.read(FACT_PAYROLL.name, FACT_PAYROLL.schema)


@job
def payroll_aggregate(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export totals per agency and title as CSV files sorted by key, and return the exported rows.

    ``base_salary`` sums annual, daily and hourly rates without normalizing them, so it is not actual spend.
    """
    table_name = PAYROLL_AGGREGATE.name
    export_zone = open_zone(spark, export_dir, "csv")
    aggregate_df = build_table(PAYROLL_STAR, FolderStore(spark, data_dir), table_name)
    export_zone.replace(table_name, aggregate_df.orderBy(*PAYROLL_AGGREGATE.keys))
    return export_zone.read(table_name, PAYROLL_STAR.schemas[table_name])


@job
def csv_round_trip(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export the pay records as CSV files and read them back as a downstream stage would.

    The round trip is lossless, except that empty strings and null tokens such as ``NA`` become nulls.
    """
    export_zone = open_zone(spark, export_dir, "csv")
    records_df = read_raw(spark, data_dir, "payroll").select(
        "record_id", *PAY_RECORD_COLUMNS
    )
    export_zone.replace("payroll", records_df)
    return export_zone.read("payroll", records_df.schema)
