"""Data quality checks for source files: invalid lines, header drift, column types and late deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.aggregates import safe_divide
from starmart.functions.dates import fiscal_year_end, utc_date
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.joins import lookup
from starmart.plans.ingest import (
    ARCHIVE_TABLES,
    PAYROLL,
    PAYROLL_PATTERNS,
    QUARANTINE_TABLE,
    read_archived_lines,
)
from starmart.schemas import PAY_RECORD_COLUMNS, SOURCE_COLUMNS
from starmart.scratch import materialize
from starmart.sources.csv_lines import CsvFiles, summarize_archived_files, bad_lines
from starmart.sources.inference import infer_column_types
from starmart.sources.raw import read_raw
from starmart.sources.stores import open_zone


@job
def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, *, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid lines from all archived files, each with its rejection reason."""
    lines_df = union_by_name(
        read_raw(spark, data_dir, name).withColumn("source", lit(name))
        for name in ARCHIVE_TABLES
    )
    invalid_df = bad_lines(CsvFiles.from_archive(lines_df).checked()).withColumnRenamed(
        "source", "source_table"
    )
    zone = open_zone(spark, quarantine_dir)
    zone.replace(QUARANTINE_TABLE, invalid_df)
    return zone.read(QUARANTINE_TABLE, invalid_df.schema)


@job
def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each archived file to reveal type conflicts before a schema is declared."""
    return infer_column_types(
        CsvFiles.from_archive(read_raw(spark, data_dir, "csv_lines"))
    ).drop("source")


@job
def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payroll file's missing, extra or reordered columns, which would break a positional read."""
    expected = lit([column.header for column in SOURCE_COLUMNS])
    actual = col("header_names")

    def format_headers(headers: Column) -> Column:
        return array_join(sort_array(headers), ",")

    return summarize_archived_files(
        read_archived_lines(spark, data_dir, PAYROLL_PATTERNS)
    ).select(
        "file_name",
        "data_lines",
        format_headers(array_except(expected, actual)).alias("missing_columns"),
        format_headers(array_except(actual, expected)).alias("extra_columns"),
        # array_intersect preserves the order of its first argument.
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
    )


@job
def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's delivery delay and how many of its rows belong to another fiscal year.

    A file's fiscal year is the most frequent one in its rows, or the latest on a tie. File names are not trusted.
    """
    year_counts_df = (
        read_raw(spark, data_dir, PAYROLL.table)
        .groupBy("file_name", "fiscal_year")
        .agg(count("*").alias("rows"), F.min("received_at").alias("received_at"))
    )
    has_year = isnotnull("fiscal_year")
    file_stats_df = year_counts_df.groupBy("file_name").agg(
        F.sum("rows").alias("records"),
        F.max(when(has_year, struct("rows", "fiscal_year"))).alias("main"),
        F.sum(when(has_year, 0).otherwise(col("rows"))).alias("no_year_records"),
        utc_date(F.min("received_at")).alias("received_on"),
    )
    main_year = col("main.fiscal_year")
    return file_stats_df.select(
        "file_name",
        "records",
        main_year.alias("main_year"),
        (col("records") - col("no_year_records") - zeroifnull("main.rows")).alias(
            "other_year_records"
        ),
        "no_year_records",
        "received_on",
        datediff("received_on", fiscal_year_end(main_year)).alias("days_after_close"),
    )


@job
def null_share_drift(
    spark: SparkSession, data_dir: str, *, max_z_score: float = 5
) -> DataFrame:
    """Compare each column's null rate per file with its rate across all files to detect dropped columns.

    ``z_score`` is the difference in standard errors for a file of that size, and ``drifted`` flags
    null rates more than ``max_z_score`` standard errors above the baseline.
    """
    null_count_exprs = (
        count_if(isnull(name)).alias(name) for name in PAY_RECORD_COLUMNS
    )
    file_stats_df = (
        read_raw(spark, data_dir, PAYROLL.table)
        .groupBy("file_name")
        .agg(count("*").alias("records"), *null_count_exprs)
    )
    counts_df = materialize(file_stats_df).unpivot(
        ["file_name", "records"], list(PAY_RECORD_COLUMNS), "column_name", "nulls"
    )
    baseline_df = counts_df.groupBy("column_name").agg(
        safe_divide(F.sum("nulls"), F.sum("records")).alias("usual_share")
    )

    null_rate = safe_divide(col("nulls"), col("records"))
    baseline_rate = col("usual_share")
    z_score = zeroifnull(
        safe_divide(
            null_rate - baseline_rate,
            sqrt(baseline_rate * (1 - baseline_rate) / col("records")),
        )
    )
    return (
        lookup(counts_df, baseline_df, ["column_name"], "inner")
        .select(
            "file_name",
            "column_name",
            "records",
            null_rate.alias("null_share"),
            baseline_rate,
            z_score.alias("z_score"),
        )
        .withColumn("drifted", col("z_score") > max_z_score)
    )
