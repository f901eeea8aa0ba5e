"""Reconciliation checks between tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from starmart.functions.aggregates import total
from starmart.jobs import job
from starmart.operators.compare import ReconciliationError, diff_tables, union_by_name
from starmart.plans.payroll_star import PAYROLL_AGGREGATE
from starmart.schemas import FACT_COLUMNS, SUMMED_MEASURES
from starmart.sources.literals import create_literal_table
from starmart.sources.raw import read_raw


def reconcile(fact: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Break each measure's fact total down into the aggregate total and the totals of rows with null keys.

    Raises :class:`ReconciliationError` if rows with null keys do not account for the entire difference.
    """
    in_fact = col("in_fact")
    agency_is_null = isnull("agency_id")
    conditions = {
        "fact_total": in_fact,
        "aggregate_total": ~in_fact,
        "no_agency_total": in_fact & agency_is_null,
        "no_title_total": in_fact & ~agency_is_null & isnull("title_code"),
    }

    def build_breakdown(measure: str) -> Column:
        sums = (
            total(when(condition, col(measure))).alias(name)
            for name, condition in conditions.items()
        )
        return struct(lit(measure).alias("measure"), *sums)

    combined = union_by_name(
        [
            fact.withColumn("in_fact", lit(True)),
            aggregate.withColumn("in_fact", lit(False)),
        ]
    )
    totals = combined.agg(
        array(*map(build_breakdown, SUMMED_MEASURES)).alias("measures")
    ).select(inline("measures"))
    rows = totals.collect()
    if diffs := {
        name: fact_total - sum(subtotals)
        for name, fact_total, *subtotals in rows
        if fact_total != sum(subtotals)
    }:
        raise ReconciliationError(f"The aggregate falls short of the fact by {diffs}.")
    return create_literal_table(
        fact.sparkSession, rows, totals.schema.toNullable().toDDL()
    )


@job
def reconcile_fact_to_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregate table and reconcile its totals against the fact table."""
    fact = read_raw(spark, data_dir, "payroll").select(*FACT_COLUMNS)
    return reconcile(fact, PAYROLL_AGGREGATE.of(fact))


def diff_fact_tables(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two warehouses' pay fact tables and return the years and agencies with missing or extra rows."""
    return diff_tables(
        source.select(*FACT_COLUMNS),
        target.select(*FACT_COLUMNS),
        ["fiscal_year", "agency_id"],
    )
