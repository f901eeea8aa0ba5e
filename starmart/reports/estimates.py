"""Approximate metrics from sketches and samples, for queries where an exact result is not worth the cost.

Sketches are fixed-size and mergeable, so each task shuffles one per group regardless of group size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    zeroifnull,
)

from starmart.functions.payroll import AGENCY_YEAR_KEY, pay
from starmart.functions.predicates import all_not_null
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.ordered import GroupOrdering
from starmart.schemas import TOTAL_TYPE
from starmart.sources.raw import read_employee_pay_records, read_raw
from starmart.sources.stores import open_zone

HEADCOUNT_SKETCHES_TABLE = "headcount_sketches"

# Sketches of 2^14 entries have a standard error of 0.8%, so an error of 5% is six standard errors away.
SKETCH_BITS = 14

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is about 1 / accuracy.
PERCENTILE_ACCURACY = 2000


@job
def approx_headcount(
    spark: SparkSession, data_dir: str, *, summary_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of employee IDs per agency and year, and estimate headcounts from the sketches."""
    sketches = (
        read_employee_pay_records(spark, data_dir, *AGENCY_YEAR_KEY)
        .groupBy(*AGENCY_YEAR_KEY)
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("employee_id", SKETCH_BITS).alias("people"),
        )
    )
    zone = open_zone(spark, summary_dir)
    zone.replace(HEADCOUNT_SKETCHES_TABLE, sketches)
    return estimate_headcounts(zone.read(HEADCOUNT_SKETCHES_TABLE))


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate headcounts per agency and year, including all subtotals. A null key means "all"."""
    agg_exprs = (
        zeroifnull(F.sum("records")).alias("records"),
        zeroifnull(hll_sketch_estimate(hll_union_agg("people"))).alias("people"),
    )
    grouped = sketches.groupingSets(
        [AGENCY_YEAR_KEY, *zip(AGENCY_YEAR_KEY)], *AGENCY_YEAR_KEY
    )
    # Aggregate the grand total separately so that it is returned even for empty input.
    return union_by_name([grouped.agg(*agg_exprs), sketches.agg(*agg_exprs)])


@job
def approx_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of pay per record by year and agency. A null agency means all agencies."""
    records = read_raw(spark, data_dir, "payroll").filter(
        all_not_null(*AGENCY_YEAR_KEY)
    )
    estimates = percentile_approx(
        col("pay").cast("double"), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    group_stats = (
        records.select(*AGENCY_YEAR_KEY, pay())
        .groupingSets(
            [("fiscal_year", "agency_id"), ("fiscal_year",)], "fiscal_year", "agency_id"
        )
        .agg(count("*").alias("records"), estimates.alias("estimates"))
    )
    percentile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return group_stats.select("fiscal_year", "agency_id", "records", *percentile_cols)


@job
def approx_staff_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each agency and pair of years, estimate the number of employees paid in both.

    Each agency and year is aggregated to one theta sketch, so the self-join is on sketches, not employee rows.
    """
    sketches = (
        read_employee_pay_records(spark, data_dir, *AGENCY_YEAR_KEY)
        .groupBy(*AGENCY_YEAR_KEY)
        .agg(theta_sketch_agg("employee_id", SKETCH_BITS).alias("people"))
    )
    left = sketches.toDF("agency_id", "first_year", "first_people")
    right = sketches.toDF("agency_id", "second_year", "second_people")
    overlap = theta_sketch_estimate(theta_intersection("first_people", "second_people"))
    return (
        left.join(right, "agency_id")
        .filter(col("first_year") < col("second_year"))
        .select(
            "agency_id", "first_year", "second_year", overlap.alias("people_in_both")
        )
    )


@job
def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 500_000,
    interval: int = 1_000_000,
) -> DataFrame:
    """Draw an audit sample with selection probability proportional to each record's absolute pay.

    A record is selected if its range in the running total, in source order, contains a sampling point:
    ``start`` and every ``interval`` after it. The sample is deterministic, so auditors can reproduce it.
    """
    if not 0 < start <= interval:
        raise ValueError("The start must be above 0 and within the first interval.")
    records = read_raw(spark, data_dir, "payroll").select("record_id", pay())
    running_totals = GroupOrdering.of(records, [], ["record_id"]).with_running_sum(
        records, F.abs("pay"), "running_total"
    )
    upper_bound = col("running_total").cast(TOTAL_TYPE)
    lower_bound = upper_bound - F.abs("pay")
    hits = floor((upper_bound - start) / interval) - floor(
        (lower_bound - start) / interval
    )
    return running_totals.select(
        "record_id", "pay", upper_bound, hits.cast("bigint").alias("hits")
    ).filter(col("hits") > 0)
