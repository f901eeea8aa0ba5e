"""Export the star schema in the layout expected by legacy warehouse loads."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import map_concurrently
from starmart.jobs import job
from starmart.plans.employee_rollup import smallest_start_text
from starmart.plans.payroll_star import (
    DIM_AGENCY,
    DIM_EMPLOYEE,
    DIM_TITLE,
    PAYROLL_AGGREGATE,
    PAYROLL_STAR,
)
from starmart.plans.star import build_star
from starmart.schemas import EMPLOYEE_COLUMNS, HEADERS, schema_of
from starmart.sources.stores import FolderStore, open_zone

# Maps star schema table names to the names that legacy loads expect.
LEGACY_TABLE_NAMES = {
    "dim_employee": "DimEmployee",
    "dim_agency": "DimAgency",
    "dim_title": "DimTitle",
    "fact_payroll": "FactPayroll_Table",
    "payroll_aggregate": "PayrollAggregate",
}

# Legacy loads store the start date as a string and take the lexicographic minimum, which may not be the earliest date.
TEXT_DATE_EMPLOYEE = replace(
    DIM_EMPLOYEE,
    schema=schema_of(*EMPLOYEE_COLUMNS, "agency_start_date", "work_location_borough"),
    rolled_up={**DIM_EMPLOYEE.rolled_up, "agency_start_date": smallest_start_text},
    version=None,
)
LEGACY_STAR = replace(
    PAYROLL_STAR, dimensions=(TEXT_DATE_EMPLOYEE, DIM_AGENCY, DIM_TITLE)
)


@job
def export_legacy_star(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export the star schema as CSV with legacy table names and headers, and return the employee dimension.

    Each table is a directory of part files, each with a header, so loads that expect one file per table must
    read the directory instead. See ``start_date_text_order`` for employees whose start date is not their earliest.
    """
    export_zone = open_zone(spark, export_dir, "csv")
    tables = build_star(LEGACY_STAR, FolderStore(spark, data_dir))
    tables[PAYROLL_AGGREGATE.name] = tables[PAYROLL_AGGREGATE.name].orderBy(
        *PAYROLL_AGGREGATE.keys
    )

    def export_table(name: str) -> int:
        return export_zone.replace(
            LEGACY_TABLE_NAMES[name], tables[name].withColumnsRenamed(HEADERS)
        )

    map_concurrently(spark, tables, export_table)
    return export_zone.read(LEGACY_TABLE_NAMES[DIM_EMPLOYEE.name])
