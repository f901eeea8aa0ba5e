"""Small-file compaction for partitioned tables.

A source file mostly covers one fiscal year but also has a few rows from many others. Partitioning the
fact table by year without a shuffle is cheap, but writes a tiny file for each of those years.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.plans.payroll_star import FACT_PAYROLL, fact_payroll
from starmart.scratch import materialize
from starmart.sources.merge_table import MergeTable
from starmart.sources.stores import open_zone

SMALL_FILE_BYTES = 16 * 2**20


def compact(table: MergeTable, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Rewrite only the multi-file partitions whose average file size is below ``small_file_bytes``.

    Returns each partition's ``rows_before``, ``rows_after``, ``files_before`` and ``files_after``.
    """
    table.recover()
    stats_before = materialize(_compute_file_stats(table))
    file_count = col("files")
    table.rewrite(
        stats_before.filter(
            (file_count > 1) & (col("bytes") < file_count * small_file_bytes)
        ),
        lambda df: df,
    )

    def add_suffix(stats_df: DataFrame, suffix: str) -> DataFrame:
        return stats_df.withColumnsRenamed(
            {"rows": f"rows_{suffix}", "files": f"files_{suffix}"}
        )

    combined_df = union_by_name(
        [
            add_suffix(stats_before, "before"),
            add_suffix(_compute_file_stats(table), "after"),
        ]
    )
    metric_columns = ("rows_before", "rows_after", "files_before", "files_after")
    return combined_df.groupBy(table.partition).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


@job
def compact_fact_files(
    spark: SparkSession, data_dir: str, *, transformed_dir: str | None = None
) -> DataFrame:
    """Compact the payroll fact table, building it first if missing, and return row and file counts per year."""
    zone = open_zone(spark, transformed_dir)
    if not zone.exists(FACT_PAYROLL.name):
        fact_payroll(spark, data_dir, transformed_dir=zone.root)
    return compact(
        MergeTable(
            zone, FACT_PAYROLL.name, FACT_PAYROLL.schema, partition="fiscal_year"
        )
    )


def _compute_file_stats(table: MergeTable) -> DataFrame:
    files_df = (
        table.read()
        .groupBy(table.partition, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return files_df.groupBy(table.partition).agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )
