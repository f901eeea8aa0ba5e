"""Split source rows into incremental loads and add them to the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit
from pyspark.sql.types import LongType

from starmart.functions.aggregates import total
from starmart.functions.dates import year_start_utc
from starmart.functions.payroll import employee_id
from starmart.jobs import job
from starmart.schemas import FACT_COLUMNS, schema_of
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore, open_zone

FACT_BY_LOAD_TABLE = "fact_payroll_by_load"
FACT_BY_LOAD_SCHEMA = schema_of(*FACT_COLUMNS, load_no=LongType())


def split_into_loads(df: DataFrame, *cut_offs: datetime) -> list[DataFrame]:
    """Split rows into consecutive loads by ``received_at``. Each cut-off is the inclusive start of a new load."""
    loads, remaining = [], df
    for cut_off in sorted(cut_offs):
        loads.append(remaining.filter(col("received_at") < cut_off))
        remaining = df.filter(col("received_at") >= cut_off)
    return [*loads, remaining]


def add_load_to_fact(zone: FolderStore, records: DataFrame, load_no: int) -> None:
    """Write payroll records to the fact table, partitioned by their own fiscal year regardless of source file.

    Each load has its own partition within a year. Existing rows are not read or rewritten, so the cost
    depends only on the new rows, and a retried load overwrites only its own partitions.
    """
    fact_rows = records.withColumn("employee_id", employee_id()).select(
        *FACT_COLUMNS, lit(load_no).alias("load_no")
    )
    writer = fact_rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("fiscal_year", "load_no").parquet(zone.path(FACT_BY_LOAD_TABLE))


@job
def reload_touched_years(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = year_start_utc(2023),
    warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table as of ``cut_off``, add later records, and summarize the changes per fiscal year.

    The second load is written twice to simulate a retry, which creates no duplicates.
    """
    zone = open_zone(spark, warehouse_dir)
    first_load, second_load = split_into_loads(
        read_raw(spark, data_dir, "payroll"), cut_off
    )
    for load_no, records in ((1, first_load), (2, second_load), (2, second_load)):
        add_load_to_fact(zone, records, load_no)

    fact = spark.read.schema(FACT_BY_LOAD_SCHEMA).parquet(zone.path(FACT_BY_LOAD_TABLE))
    return fact.groupBy("fiscal_year").agg(
        count_if(col("load_no") == 1).alias("rows_before"),
        count("*").alias("rows_after"),
        total("regular_gross_paid").alias("gross_paid"),
        bool_or(col("load_no") == 2).alias("touched"),
    )
