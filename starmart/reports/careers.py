"""Reports on year-over-year changes in employee pay rates, agencies and titles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, struct

from starmart.functions.aggregates import safe_divide, total
from starmart.functions.payroll import EMPLOYEE_YEAR_KEY
from starmart.functions.text import clean_label
from starmart.jobs import job
from starmart.operators.graphs import page_rank, shortest_paths
from starmart.operators.selection import lowest_per_key
from starmart.operators.years import previous_year_value
from starmart.sources.raw import read_employee_pay_records, read_raw


def primary_record_rank() -> Column:
    """Build a sort key that puts an employee's primary record for a year first: highest regular pay, then source order."""
    return struct(isnull("regular_gross_paid"), -col("regular_gross_paid"), "record_id")


def read_career_transitions(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read ``columns`` from each employee's primary record per year, with the prior year's values in ``previous``.

    A year is excluded if the employee has no record in the immediately preceding year.
    """
    records = read_employee_pay_records(spark, data_dir, "fiscal_year")
    candidates = records.select(
        *EMPLOYEE_YEAR_KEY,
        struct(*columns).alias("main"),
        primary_record_rank().alias("rank"),
    )
    primary_records = lowest_per_key(candidates, EMPLOYEE_YEAR_KEY, "rank")
    transitions = primary_records.select(
        *EMPLOYEE_YEAR_KEY,
        "main.*",
        previous_year_value("main", ["employee_id"]).alias("previous"),
    )
    return transitions.filter(isnotnull("previous"))


@job
def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's pay rate with the prior year's, where both have the same pay basis."""
    pay_basis = clean_label("pay_basis").alias("pay_basis")
    transitions = read_career_transitions(
        spark, data_dir, "base_salary", pay_basis, "title_code", "agency_id"
    )
    rate = col("base_salary")
    previous = col("previous")
    is_comparable = (
        (rate > 0)
        & (previous["base_salary"] > 0)
        & (col("pay_basis") == previous["pay_basis"])
    )
    return transitions.filter(is_comparable).select(
        *EMPLOYEE_YEAR_KEY,
        previous["base_salary"].alias("previous_rate"),
        rate.alias("rate"),
        safe_divide(rate, previous["base_salary"]).alias("rate_ratio"),
        (~col("title_code").eqNullSafe(previous["title_code"])).alias("title_changed"),
        (~col("agency_id").eqNullSafe(previous["agency_id"])).alias("agency_changed"),
    )


@job
def agency_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers of employees' primary jobs per year and agency pair, with total pay before and after."""
    return (
        _read_transfers(spark, data_dir, "pay")
        .groupBy("fiscal_year", "from_agency", "to_agency")
        .agg(
            count("*").alias("people"),
            total("previous.pay").alias("pay_before"),
            total("pay").alias("pay_after"),
        )
    )


@job
def agency_attraction_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Score agencies by PageRank on the transfer graph. Both direct and indirect inflows raise the score."""
    edges = (
        _read_transfers(spark, data_dir)
        .groupBy(col("from_agency").alias("source"), col("to_agency").alias("target"))
        .agg(count("*").alias("weight"))
    )
    agencies = read_raw(spark, data_dir, "payroll").select(
        col("agency_id").alias("node")
    )
    ranked = page_rank(agencies.filter(isnotnull("node")).distinct(), edges, damping)
    return ranked.toDF("agency_id", "transfers_in", "transfers_out", "score")


@job
def title_career_paths(
    spark: SparkSession, data_dir: str, *, min_people: int = 2
) -> DataFrame:
    """Compute shortest path lengths between titles, using transitions made by at least ``min_people`` employees."""
    transitions = read_career_transitions(spark, data_dir, "title_code").select(
        "employee_id",
        col("previous.title_code").alias("source"),
        col("title_code").alias("target"),
    )
    edges = (
        transitions.filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count_distinct("employee_id").alias("people"))
    )
    return shortest_paths(edges.filter(col("people") >= min_people)).toDF(
        "from_title", "to_title", "moves"
    )


def _read_transfers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    transitions = read_career_transitions(
        spark, data_dir, "agency_id", *columns
    ).withColumnRenamed("agency_id", "to_agency")
    return transitions.withColumn("from_agency", col("previous.agency_id")).filter(
        "from_agency <> to_agency"
    )
