"""Reports on payroll spend by agency, title, year and location.

Every report aggregates the records first, with partial aggregation before the shuffle. Window functions
then run over the aggregates, whose row count depends on dimension cardinality rather than record count.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    row_number,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.aggregates import safe_divide, total
from starmart.functions.payroll import pay, person_id
from starmart.functions.predicates import all_not_null
from starmart.functions.text import clean_label
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.years import next_year_value, previous_year_value, year_window
from starmart.plans.names import with_agency_name, with_title_description
from starmart.plans.payroll_star import PAYROLL_AGGREGATE
from starmart.schemas import SUMMED_MEASURES, TOTAL_TYPE
from starmart.sources.literals import create_literal_table
from starmart.sources.raw import read_raw

BUDGET_LINE_KEYS = ("fiscal_year", "agency_id", "title_code")


@job
def pay_by_agency_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pay and overtime by agency and title across all years, with each title's share of agency pay."""
    totals = PAYROLL_AGGREGATE.of(
        read_raw(spark, data_dir, "payroll"), count("*").alias("records")
    )
    return (
        totals.withColumn(
            "pay_share",
            safe_divide(pay(), F.sum(pay()).over(Window.partitionBy("agency_id"))),
        )
        .transform(with_agency_name, read_raw(spark, data_dir, "agency_master"))
        .transform(with_title_description, read_raw(spark, data_dir, "title_master"))
        .select(
            "agency_id",
            "title_code",
            "agency_name",
            "title_description",
            "records",
            *SUMMED_MEASURES,
            "pay_share",
        )
    )


@job
def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and exact headcount: grand total (level 0), year (1), year/agency (2) and year/agency/title (3).

    Null keys form their own groups, and ``level`` distinguishes them from subtotals. Records are first aggregated
    per employee and budget line. Each employee is then counted only on their first line in each group,
    which makes headcounts additive, so only the per-line totals need to be rolled up.
    """
    records = read_raw(spark, data_dir, "payroll").select(
        *BUDGET_LINE_KEYS, person_id(), pay()
    )
    employee_totals = records.groupBy("employee_id", *BUDGET_LINE_KEYS).agg(
        count("*").alias("records"), total("pay").alias("pay")
    )
    previous_keys = lag(struct(*BUDGET_LINE_KEYS)).over(
        Window.partitionBy("employee_id").orderBy(*BUDGET_LINE_KEYS)
    )
    changed_levels = (
        when(~col(f"previous.{key}").eqNullSafe(col(key)), n)
        for n, key in enumerate(BUDGET_LINE_KEYS, 1)
    )
    first_changed_level = when(
        isnotnull("employee_id"), coalesce(when(isnull("previous"), 0), *changed_levels)
    )
    levels = range(len(BUDGET_LINE_KEYS) + 1)
    line_totals = (
        employee_totals.withColumn("previous", previous_keys)
        .withColumn("new_from_level", first_changed_level)
        .groupBy(*BUDGET_LINE_KEYS)
        .agg(
            F.sum("records").alias("records"),
            total("pay").alias("pay"),
            array(
                *(count_if(col("new_from_level") <= level) for level in levels)
            ).alias("people"),
        )
    )
    # Spark's rollup returns no rows for empty input. A null placeholder row ensures a grand total without changing it.
    placeholder = create_literal_table(spark, [(None,)], "fiscal_year int")
    level = len(BUDGET_LINE_KEYS) - bit_count(grouping_id())
    rolled_up = (
        union_by_name([line_totals, placeholder])
        .rollup(*BUDGET_LINE_KEYS)
        .agg(
            level.alias("level"),
            zeroifnull(F.sum("records")).alias("records"),
            zeroifnull(
                get(array(*(F.sum(get("people", n)) for n in levels)), level)
            ).alias("people"),
            total("pay").alias("pay"),
        )
    )
    report = rolled_up.select("level", *BUDGET_LINE_KEYS, "records", "people", "pay")
    return report.filter((col("records") > 0) | (col("level") == 0))


@job
def agency_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's yearly spend, year-over-year growth, share of the year's total and running total."""
    yearly_spend = _aggregate_spend(
        spark, data_dir, "agency_id", "fiscal_year"
    ).withColumns(
        {
            "previous_pay": previous_year_value("pay", ["agency_id"]),
            "running_pay": F.sum("pay")
            .over(year_window(["agency_id"]))
            .cast(TOTAL_TYPE),
        }
    )
    spend = col("pay")
    previous_spend = col("previous_pay")
    return yearly_spend.select(
        "agency_id",
        "fiscal_year",
        "pay",
        "previous_pay",
        when(
            previous_spend > 0, safe_divide(spend - previous_spend, previous_spend)
        ).alias("growth"),
        safe_divide(spend, F.sum("pay").over(Window.partitionBy("fiscal_year"))).alias(
            "year_share"
        ),
        "running_pay",
    )


@job
def borough_spend_by_year(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = range(2015, 2025)
) -> DataFrame:
    """Pivot spend per agency and work location into a column for each of ``years`` and one for all other years."""
    records = read_raw(spark, data_dir, "payroll")
    # Pre-aggregate on the raw borough value so that only a few labels need cleaning and a few rows need pivoting.
    totals = records.groupBy("agency_id", "work_location_borough", "fiscal_year").agg(
        total(pay()).alias("pay")
    )
    fiscal_year = col("fiscal_year")
    spend = col("pay")
    return totals.groupBy(
        "agency_id", clean_label("work_location_borough").alias("borough")
    ).agg(
        *(
            total(when(fiscal_year == year, spend)).alias(f"pay_{year}")
            for year in years
        ),
        total(when(fiscal_year.isin(*years), None).otherwise(spend)).alias("pay_other"),
    )


@job
def overtime_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overtime hours, hourly cost and the ratio of overtime to regular pay per budget line.

    Hourly cost uses only records with positive hours and pay, since the source data may omit either.
    """
    ot_hours = col("ot_hours")
    ot_paid = col("total_ot_paid")
    has_hours_and_pay = (ot_hours > 0) & (ot_paid > 0)
    regular_paid = total("regular_gross_paid")
    return (
        read_raw(spark, data_dir, "payroll")
        .filter(all_not_null(*BUDGET_LINE_KEYS))
        .groupBy(*BUDGET_LINE_KEYS)
        .agg(
            count("*").alias("records"),
            count_if(ot_hours > 0).alias("ot_records"),
            total(ot_hours).alias("ot_hours"),
            total(ot_paid).alias("ot_paid"),
            regular_paid.alias("regular_paid"),
            when(regular_paid > 0, safe_divide(total(ot_paid), regular_paid)).alias(
                "ot_ratio"
            ),
            safe_divide(
                F.sum(when(has_hours_and_pay, ot_paid)),
                F.sum(when(has_hours_and_pay, ot_hours)),
            ).alias("hourly_cost"),
        )
    )


@job
def costliest_titles(
    spark: SparkSession, data_dir: str, *, share: Decimal = Decimal("0.8")
) -> DataFrame:
    """Return the smallest set of titles that covers ``share`` of an agency's yearly spend, ranked by descending spend."""
    title_spend = _aggregate_spend(spark, data_dir, *BUDGET_LINE_KEYS).filter(
        col("pay") > 0
    )
    agency_year_window = Window.partitionBy("fiscal_year", "agency_id")
    rank_window = agency_year_window.orderBy(desc("pay"), "title_code")
    ranked = title_spend.withColumns(
        {
            "position": row_number().over(rank_window),
            "so_far": F.sum("pay").over(rank_window).cast(TOTAL_TYPE),
            "whole": F.sum("pay").over(agency_year_window).cast(TOTAL_TYPE),
        }
    )
    cumulative_spend = col("so_far")
    total_spend = col("whole")
    is_within_cutoff = cumulative_spend - col("pay") < total_spend * share
    return ranked.filter(is_within_cutoff).select(
        *BUDGET_LINE_KEYS,
        "position",
        "pay",
        safe_divide(cumulative_spend, total_spend).alias("cumulative_share"),
    )


@job
def spend_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each agency's year-over-year spend change by joiners, leavers, stayers and unidentified employees.

    previous_pay + joiner_pay - leaver_pay + stayer_change + unidentified_change = pay.
    """
    employee_keys = ["agency_id", "employee_id"]
    records = read_raw(spark, data_dir, "payroll").filter(
        all_not_null("agency_id", "fiscal_year")
    )
    employee_totals = records.groupBy("agency_id", person_id(), "fiscal_year").agg(
        total(pay()).alias("pay")
    )
    employee_totals = employee_totals.withColumns(
        {
            "before": previous_year_value("pay", employee_keys),
            "after": next_year_value("pay", employee_keys),
        }
    )

    def sum_for_identified(condition: Column, amount: Column) -> Column:
        return total(when(isnotnull("employee_id") & condition, amount))

    spend = col("pay")
    yearly_spend = employee_totals.groupBy("agency_id", "fiscal_year").agg(
        total(spend).alias("pay"),
        sum_for_identified(isnull("before"), spend).alias("joiner_pay"),
        sum_for_identified(isnull("after"), spend).alias("about_to_leave"),
        sum_for_identified(isnotnull("before"), spend - col("before")).alias(
            "stayer_change"
        ),
        total(when(isnull("employee_id"), spend)).alias("unidentified"),
    )
    agency_keys = ["agency_id"]
    bridge = yearly_spend.select(
        "agency_id",
        "fiscal_year",
        previous_year_value("pay", agency_keys).alias("previous_pay"),
        "joiner_pay",
        previous_year_value("about_to_leave", agency_keys).alias("leaver_pay"),
        "stayer_change",
        (col("unidentified") - previous_year_value("unidentified", agency_keys))
        .cast(TOTAL_TYPE)
        .alias("unidentified_change"),
        "pay",
    )
    return bridge.filter(isnotnull("previous_pay"))


def _aggregate_spend(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    records = read_raw(spark, data_dir, "payroll").filter(all_not_null(*keys))
    return records.groupBy(*keys).agg(total(pay()).alias("pay"))
