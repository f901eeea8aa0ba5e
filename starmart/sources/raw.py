"""Readers for the raw tables and for commonly used subsets of pay records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from starmart.functions.payroll import employee_id, has_record_key, has_person_id, pay
from starmart.functions.predicates import all_not_null
from starmart.functions.text import strip
from starmart.schemas import RAW_TABLE_SCHEMAS
from starmart.sources.stores import FolderStore

# Pay rates are comparable only between records that match on all of these columns.
PEER_GROUP_KEYS = ("fiscal_year", "title_code", "pay_basis")


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the raw table at ``<data_dir>/<table>.parquet`` with its declared schema and no cleaning."""
    return FolderStore(spark, data_dir).read(table, RAW_TABLE_SCHEMAS[table])


def read_keyed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table and normalize ``employee_id`` for use as a join key."""
    return read_raw(spark, data_dir, table).withColumn("employee_id", employee_id())


def read_employee_pay_records(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read pay records that have a person ID and non-null ``required_cols``, adding a ``pay`` column."""
    payroll_df = read_raw(spark, data_dir, "payroll").filter(
        all_not_null(*required_cols) & has_person_id()
    )
    return payroll_df.withColumns({"employee_id": strip("employee_id"), "pay": pay()})


def read_records_with_pay_rate(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read pay records with a positive rate, a non-empty normalized ``pay_basis`` and non-null ``required_cols``."""
    payroll_df = read_raw(spark, data_dir, "payroll").withColumn(
        "pay_basis", upper(strip("pay_basis"))
    )
    return payroll_df.filter(
        all_not_null(*required_cols)
        & (col("base_salary") > 0)
        & (col("pay_basis") != "")
    )


def with_record_keys(df: DataFrame) -> DataFrame:
    """Keep pay records or resends (batch or streaming) with a complete record key, and trim ``employee_id``."""
    return df.filter(has_record_key()).withColumn("employee_id", strip("employee_id"))
