"""Expose the star schema as temporary views for ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import job
from starmart.plans.payroll_star import PAYROLL_STAR
from starmart.plans.star import Star, build_star, publish_star, read_star
from starmart.sources.stores import FolderStore, TableStore, open_zone
from starmart.warehouse.promotion import get_latest_members

# Example query that uses all five tables: employee counts and overtime by agency and title.
OVERTIME_BY_AGENCY_AND_TITLE = """
WITH jobs AS (
    SELECT agency_id, title_code, employee_id, bool_or(ot_hours > 0) AS worked_overtime
    FROM fact_payroll
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
), staff AS (
    SELECT agency_id, title_code,
           count(*) AS employees,
           count(dim_employee.employee_id) AS listed_employees,
           count_if(worked_overtime) AS employees_with_overtime,
           min(agency_start_date) AS earliest_start
    FROM jobs LEFT JOIN dim_employee ON jobs.employee_id = dim_employee.employee_id
    GROUP BY ALL
)
SELECT agency_id, agency_name, title_code, title_description,
       employees, listed_employees, employees_with_overtime, earliest_start, ot_hours, total_ot_paid
FROM payroll_aggregate
JOIN staff USING (agency_id, title_code)
LEFT JOIN dim_agency USING (agency_id)
LEFT JOIN dim_title USING (title_code)
"""


def register_views(star: Star, store: TableStore) -> None:
    """Register each star schema table as a temporary view of the same name, regardless of storage backend."""
    for name, df in read_star(star, store).items():
        df.createOrReplaceTempView(name)


@job
def query_star_with_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = OVERTIME_BY_AGENCY_AND_TITLE,
    parameters: Mapping[str, object] | None = None,
    mart: TableStore | None = None,
) -> DataFrame:
    """Publish the star schema as a data mart, register its five tables as views and run ``sql`` against them.

    Dimensions are deduplicated by key, so joins to them cannot fan out and inflate pay totals. The views
    remain available for later queries. If ``mart`` is a catalog database, other sessions can also read the tables.
    """
    mart = mart or open_zone(spark, None)
    tables = build_star(PAYROLL_STAR, FolderStore(spark, data_dir))
    tables |= {
        dim.name: get_latest_members(dim, tables[dim.name])
        for dim in PAYROLL_STAR.dimensions
    }
    publish_star(PAYROLL_STAR, tables, mart)
    register_views(PAYROLL_STAR, mart)
    return spark.sql(sql, dict(parameters or {}))
