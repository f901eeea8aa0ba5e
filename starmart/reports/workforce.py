"""Workforce reports: headcount, turnover, retention, tenure and overtime."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    when,
    year,
)

from starmart.functions.aggregates import safe_divide, total
from starmart.functions.payroll import (
    AGENCY_YEAR_KEY,
    FULL_TIME_HOURS,
    pay_basis_hours,
    is_active,
    pay,
)
from starmart.functions.predicates import all_not_null
from starmart.functions.text import clean_label
from starmart.jobs import job
from starmart.operators.years import (
    aggregate_consecutive_years,
    next_year_value,
    previous_year_value,
)
from starmart.plans.payroll_star import earliest_start_date
from starmart.sources.raw import read_employee_pay_records, read_raw

# Composite key identifying an employee at one agency.
EMPLOYMENT_KEYS = ("employee_id", "agency_id")


@job
def headcount_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end headcount, joiners, next-year leavers and turnover per agency and fiscal year.

    A metric is null if the adjacent year it depends on is missing from the payroll entirely.
    """
    active_df = read_employee_pay_records(
        spark, data_dir, "agency_id", "fiscal_year"
    ).filter(is_active())
    staff_df = active_df.select(*EMPLOYMENT_KEYS, "fiscal_year").distinct()
    staff_df = staff_df.withColumns(
        {
            "before": previous_year_value("fiscal_year", EMPLOYMENT_KEYS),
            "after": next_year_value("fiscal_year", EMPLOYMENT_KEYS),
        }
    )
    counts_df = staff_df.groupBy("agency_id", "fiscal_year").agg(
        count("*").alias("headcount"),
        count_if(isnull("before")).alias("joiners"),
        count_if(isnull("after")).alias("leavers"),
    )

    years_df = read_raw(spark, data_dir, "payroll").select("fiscal_year").distinct()
    year_offset = col("step")
    adjacent_years_df = (
        years_df.withColumn("step", explode(lit([-1, 1])))
        .groupBy((col("fiscal_year").cast("bigint") + year_offset).alias("fiscal_year"))
        .agg(
            bool_or(year_offset == 1).alias("knows_before"),
            bool_or(year_offset == -1).alias("knows_after"),
        )
    )
    leavers = when(col("knows_after"), col("leavers"))
    return counts_df.join(adjacent_years_df, "fiscal_year", "left").select(
        "agency_id",
        "fiscal_year",
        "headcount",
        when(col("knows_before"), col("joiners")).alias("joiners"),
        leavers.alias("leavers"),
        safe_divide(leavers, col("headcount")).alias("turnover"),
    )


@job
def full_time_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-time equivalents (FTE), pay per FTE and the mean annual rate per agency and fiscal year.

    The aggregate table sums annual, daily and hourly rates without normalizing them. This report
    annualizes each rate and weights it by hours worked, so that agencies are comparable.
    """
    hours = col("regular_hours")
    rate = col("base_salary")
    annualized_rate = when(
        (hours > 0) & (rate > 0),
        rate.cast("double") * FULL_TIME_HOURS / pay_basis_hours(),
    )
    fte = total(hours).cast("double") / FULL_TIME_HOURS
    hours_with_rate = F.sum(when(isnotnull("yearly_rate"), hours))
    return (
        read_raw(spark, data_dir, "payroll")
        .filter(all_not_null(*AGENCY_YEAR_KEY))
        .withColumn("pay_basis", clean_label("pay_basis"))
        .withColumn("yearly_rate", annualized_rate)
        .groupBy(*AGENCY_YEAR_KEY)
        .agg(
            count("*").alias("records"),
            total(pay()).alias("pay"),
            fte.alias("full_time_years"),
            when(fte > 0, safe_divide(total(pay()), fte)).alias(
                "pay_per_full_time_year"
            ),
            safe_divide(F.sum(col("yearly_rate") * hours), hours_with_rate).alias(
                "mean_yearly_rate"
            ),
        )
    )


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each calendar year's hires that is active at each subsequent fiscal year end."""
    employees_df = (
        read_employee_pay_records(spark, data_dir)
        .groupBy("employee_id")
        .agg(
            year(earliest_start_date()).alias("start_year"),
            # The set of distinct years stays small regardless of how many records an employee has.
            collect_set(when(is_active(), col("fiscal_year"))).alias("active_years"),
        )
    )
    # Append a null year for every employee so the same aggregation also yields the cohort size.
    years = explode(array_append("active_years", lit(None).cast("int"))).alias(
        "fiscal_year"
    )
    counts_df = (
        employees_df.select("start_year", years)
        .groupBy("start_year", "fiscal_year")
        .count()
    )
    cohort_size = F.max(when(isnull("fiscal_year"), col("count"))).over(
        Window.partitionBy("start_year")
    )
    cohorts_df = counts_df.select(
        "start_year",
        "fiscal_year",
        cohort_size.alias("cohort_size"),
        col("count").alias("active_people"),
    )
    return cohorts_df.filter(col("fiscal_year") >= col("start_year")).withColumn(
        "retention", safe_divide(col("active_people"), col("cohort_size"))
    )


@job
def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's spells of consecutive years at an agency. ``gap_years`` is set for rehires."""
    records_df = read_employee_pay_records(spark, data_dir, "agency_id", "fiscal_year")
    annual_pay_df = records_df.groupBy(*EMPLOYMENT_KEYS, "fiscal_year").agg(
        total("pay").alias("pay")
    )
    spells_df = aggregate_consecutive_years(
        annual_pay_df, EMPLOYMENT_KEYS, total("pay").alias("pay")
    )
    previous_end = lag("last_year").over(
        Window.partitionBy(*EMPLOYMENT_KEYS).orderBy("first_year")
    )
    return spells_df.withColumn(
        "gap_years",
        (col("first_year").cast("bigint") - previous_end - 1).try_cast("int"),
    )


@job
def multi_agency_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees active at multiple agencies at the same year end, with their combined hours and pay."""
    active_df = read_employee_pay_records(
        spark, data_dir, "agency_id", "fiscal_year"
    ).filter(is_active())
    agency_ids = sort_array(collect_set("agency_id"))
    employee_years_df = active_df.groupBy("employee_id", "fiscal_year").agg(
        size(agency_ids).alias("agencies"),
        array_join(agency_ids.cast("array<string>"), ",").alias("agency_ids"),
        total("regular_hours").alias("regular_hours"),
        total("pay").alias("pay"),
    )
    return employee_years_df.filter(col("agencies") > 1)


@job
def overtime_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    heavy_share: Decimal = Decimal("0.25"),
    min_years: int = 3
) -> DataFrame:
    """Find streaks of consecutive years in which an employee's overtime pay exceeds ``heavy_share`` of regular pay."""

    def sum_pay(overtime_col: str, regular_col: str) -> list[Column]:
        return [
            total(overtime_col).alias("ot_paid"),
            total(regular_col).alias("regular_paid"),
        ]

    records_df = read_employee_pay_records(spark, data_dir, "fiscal_year")
    annual_df = records_df.groupBy("employee_id", "fiscal_year").agg(
        *sum_pay("total_ot_paid", "regular_gross_paid")
    )
    high_ot_df = annual_df.filter(
        (col("regular_paid") > 0) & (col("ot_paid") > col("regular_paid") * heavy_share)
    )
    streaks_df = aggregate_consecutive_years(
        high_ot_df, ["employee_id"], *sum_pay("ot_paid", "regular_paid")
    )
    return streaks_df.filter(col("last_year") - col("first_year") + 1 >= min_years)
