"""Reports on pay levels and pay distribution by title and employee."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnotnull, when

from starmart.concurrency import run_concurrently
from starmart.functions.aggregates import safe_divide, total
from starmart.functions.dates import fiscal_year_of, parse_date
from starmart.functions.payroll import EMPLOYEE_YEAR_KEY, pay
from starmart.jobs import job
from starmart.operators.joins import lookup
from starmart.operators.ordered import GroupOrdering
from starmart.operators.quantiles import compute_exact_quantiles
from starmart.operators.selection import top_n_per_group
from starmart.plans.names import with_employee_name
from starmart.schemas import AMOUNT_TYPE
from starmart.scratch import materialize
from starmart.sources.raw import (
    PEER_GROUP_KEYS,
    read_keyed,
    read_employee_pay_records,
    read_records_with_pay_rate,
    read_raw,
)

YEAR_AND_AGENCY = ("fiscal_year", "agency_id")


@job
def top_earners(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the highest-paid employees per agency and year, with names from the employee master where available."""
    totals = _aggregate_pay_per_person(spark, data_dir, *YEAR_AND_AGENCY)
    top_n = materialize(
        top_n_per_group(
            totals, YEAR_AND_AGENCY, [desc("pay"), asc("employee_id")], count
        )
    )
    # Only the top earners' rows are needed, so filter the employee master before it is grouped.
    employee_master = read_keyed(spark, data_dir, "employee_master")
    filtered_master = lookup(
        employee_master, top_n.select("employee_id"), ["employee_id"], "semi"
    )
    return with_employee_name(top_n, filtered_master).select(
        *YEAR_AND_AGENCY, "position", "employee_id", "pay", "last_name", "first_name"
    )


@job
def salary_bands_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and exact quartiles of pay rates per year, title and pay basis."""
    quartiles = {
        "lower_quartile": "0.25",
        "median_rate": "0.5",
        "upper_quartile": "0.75",
    }
    quantiles = {"min_rate": "0", **quartiles, "max_rate": "1"}
    bands = compute_exact_quantiles(
        read_records_with_pay_rate(spark, data_dir, *PEER_GROUP_KEYS),
        PEER_GROUP_KEYS,
        "base_salary",
        quantiles,
    )
    rate_cols = (
        col(name).cast("double" if name in quartiles else AMOUNT_TYPE)
        for name in quantiles
    )
    return bands.select(
        *PEER_GROUP_KEYS, col("group_size").alias("records"), *rate_cols
    )


@job
def title_pay_across_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's mean rate for a title with the mean over all other agencies' records."""
    agency_totals = (
        read_records_with_pay_rate(spark, data_dir, *PEER_GROUP_KEYS, "agency_id")
        .groupBy(*PEER_GROUP_KEYS, "agency_id")
        .agg(F.count("*").alias("records"), total("base_salary").alias("rates"))
    )
    # Subtract each agency from its peer group's total to get the other agencies' totals without a self-join.
    peer_window = Window.partitionBy(*PEER_GROUP_KEYS)
    comparison = agency_totals.withColumns(
        {
            f"other_{name}": F.sum(name).over(peer_window) - col(name)
            for name in ("records", "rates")
        }
    )
    agency_mean = safe_divide(col("rates"), col("records"))
    other_mean = safe_divide(col("other_rates"), col("other_records"))
    return comparison.filter(col("other_records") > 0).select(
        *PEER_GROUP_KEYS,
        "agency_id",
        "records",
        agency_mean.alias("mean_rate"),
        "other_records",
        other_mean.alias("other_mean_rate"),
        (agency_mean / other_mean).alias("rate_ratio"),
    )


@job
def pay_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pay inequality per agency and year: the Gini index and the top decile's share of pay."""
    amount = col("pay")
    row_number = col("place")
    headcount = col("people")
    totals = _aggregate_pay_per_person(spark, data_dir, *YEAR_AND_AGENCY).filter(
        amount > 0
    )
    totals, ordering = _prepare_pay_ranking(totals, YEAR_AND_AGENCY, "employee_id")
    # In the sum of pairwise differences, each amount is added once per lower amount and subtracted once per higher one.
    pairwise_diff_sum = F.sum(amount * (headcount + 1 - 2 * row_number))
    return (
        ordering.with_row_number(totals, "place")
        .groupBy(*YEAR_AND_AGENCY, "people")
        .agg(
            (safe_divide(pairwise_diff_sum, F.sum(amount)) / headcount).alias("gini"),
            safe_divide(
                F.sum(when(10 * (row_number - 1) < headcount, amount)), F.sum(amount)
            ).alias("top_tenth_share"),
        )
    )


@job
def pay_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's exact rank and percentile by yearly pay across all agencies. Ties share a rank."""
    totals, ordering = _prepare_pay_ranking(
        _aggregate_pay_per_person(spark, data_dir, "fiscal_year"), ["fiscal_year"]
    )
    percentile = safe_divide(col("people") - col("pay_rank") + 1, col("people")).alias(
        "percentile"
    )
    return ordering.with_rank(totals, "pay_rank").select(
        *EMPLOYEE_YEAR_KEY, "pay", "pay_rank", percentile
    )


@job
def pay_by_tenure(
    spark: SparkSession, data_dir: str, *, band_years: int = 5
) -> DataFrame:
    """Aggregate pay and overtime by agency and tenure band, based on full years of service at fiscal year end.

    The band is null if the start date is missing, invalid or after the end of the fiscal year.
    """
    tenure = col("fiscal_year").cast("bigint") - fiscal_year_of(
        parse_date("agency_start_date")
    )
    band = when(col("tenure") >= 0, col("tenure") - col("tenure") % band_years).cast(
        "int"
    )
    return (
        read_raw(spark, data_dir, "payroll")
        .filter(isnotnull("agency_id"))
        .withColumn("tenure", tenure)
        .groupBy("agency_id", band.alias("tenure_band"))
        .agg(
            F.count("*").alias("records"),
            total(pay()).alias("pay"),
            total("ot_hours").alias("ot_hours"),
        )
        .withColumn("mean_pay", safe_divide(col("pay"), col("records")))
    )


def _aggregate_pay_per_person(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    records = read_employee_pay_records(spark, data_dir, *keys)
    return records.groupBy(*keys, "employee_id").agg(total("pay").alias("pay"))


def _prepare_pay_ranking(
    totals: DataFrame, keys: Sequence[str], *tie_breakers: str
) -> tuple[DataFrame, GroupOrdering]:
    """Return the totals with their group size in ``people``, and an ordering by descending pay."""
    totals = materialize(totals).withColumn("minus_pay", -col("pay"))
    group_sizes, ordering = run_concurrently(
        totals.sparkSession,
        lambda: materialize(totals.groupBy(*keys).agg(F.count("*").alias("people"))),
        lambda: GroupOrdering.of(totals, keys, ["minus_pay", *tie_breakers]),
    )
    return lookup(totals, group_sizes, keys, "inner"), ordering
