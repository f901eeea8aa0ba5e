"""Diagnostics for the payroll-to-employee rollup: stage previews and string versus date ordering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.functions.dates import parse_date
from starmart.functions.predicates import all_not_null
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.selection import head
from starmart.plans.payroll_star import earliest_start_date, first_work_location
from starmart.sources.raw import read_keyed

EMPLOYEE_FIELDS = ("employee_id", "agency_start_date", "work_location_borough")


def smallest_start_text() -> Column:
    """Return an employee's lexicographically smallest start date string, whether or not it is a valid date."""
    return F.min("agency_start_date")


@job
def preview_stages(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first rows of each rollup stage. The result does not depend on input partitioning."""
    records = read_keyed(spark, data_dir, "payroll").select(
        "record_id", *EMPLOYEE_FIELDS
    )
    deduplicated = records.groupBy(*EMPLOYEE_FIELDS).agg(
        F.min("record_id").alias("record_id")
    )
    rollup = (
        records.filter(all_not_null("employee_id"))
        .groupBy("employee_id")
        .agg(
            smallest_start_text().alias("agency_start_date"),
            first_work_location().alias("work_location_borough"),
        )
    )
    previews = {
        "payroll": head(records, "record_id", rows),
        "distinct": head(deduplicated, "record_id", rows),
        "rollup": head(rollup, "employee_id", rows),
    }
    return union_by_name(
        preview.select(lit(stage).alias("stage"), "position", *EMPLOYEE_FIELDS)
        for stage, preview in previews.items()
    )


@job
def start_date_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's lexicographically smallest start date with the chronologically earliest one.

    Legacy loads compared dates as strings, so 10/1/2019 sorted before 9/12/2016. ``differs``
    flags the employees whose start date changes when such a warehouse is rebuilt.
    """
    records = read_keyed(spark, data_dir, "payroll").filter(all_not_null("employee_id"))
    variants = records.select(*EMPLOYEE_FIELDS).distinct()
    employees = variants.groupBy("employee_id").agg(
        count("*").alias("variants"),
        smallest_start_text().alias("start_text"),
        earliest_start_date().alias("start_date"),
    )
    start_date = col("start_date")
    return employees.withColumn(
        "differs",
        start_date.isNotNull() & ~start_date.eqNullSafe(parse_date("start_text")),
    )
