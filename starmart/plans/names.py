"""Enrich rows with names from the master tables.

Master tables contain duplicate keys, so a direct join would fan out rows and inflate pay. Each master
is deduplicated first, keeping the latest row per employee and the minimum non-null label per code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.payroll import pay
from starmart.jobs import job
from starmart.operators.joins import lookup
from starmart.operators.selection import highest_per_key
from starmart.schemas import EMPLOYEE_COLUMNS
from starmart.sources.raw import read_keyed, read_raw


def with_agency_name(rows: DataFrame, agency_master: DataFrame) -> DataFrame:
    """Add ``agency_name``, which is null when ``agency_id`` is null or unmatched."""
    return _with_label(rows, agency_master, "agency_id", "agency_name")


def with_title_description(rows: DataFrame, title_master: DataFrame) -> DataFrame:
    """Add ``title_description``, which is null when ``title_code`` is null or unmatched."""
    return _with_label(rows, title_master, "title_code", "title_description")


def with_employee_name(rows: DataFrame, staff_list: DataFrame) -> DataFrame:
    """Add ``last_name`` and ``first_name``. Employee IDs must already be cleaned on both sides of the join."""
    latest_df = highest_per_key(
        staff_list.select(*EMPLOYEE_COLUMNS, "row_id"), ["employee_id"], "row_id"
    )
    return lookup(rows, latest_df.drop("row_id"), ["employee_id"])


@job
def enrich_pay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pay record with its pay, agency name, title description and employee name."""
    records_df = read_keyed(spark, data_dir, "payroll")
    enriched_df = (
        records_df.select(
            "record_id", "fiscal_year", "agency_id", "title_code", "employee_id", pay()
        )
        .transform(with_employee_name, read_keyed(spark, data_dir, "employee_master"))
        .transform(with_agency_name, read_raw(spark, data_dir, "agency_master"))
        .transform(with_title_description, read_raw(spark, data_dir, "title_master"))
    )
    return enriched_df.select(
        "record_id",
        "fiscal_year",
        "agency_id",
        "agency_name",
        "title_code",
        "title_description",
        *EMPLOYEE_COLUMNS,
        "pay",
    )


def _with_label(
    rows: DataFrame, master_df: DataFrame, join_key: str, label_column: str
) -> DataFrame:
    return lookup(
        rows,
        master_df.groupBy(join_key).agg(F.min(label_column).alias(label_column)),
        [join_key],
    )
