"""Deterministic record linkage of employee ids using auditable rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    when,
    zeroifnull,
)

from starmart.concurrency import run_concurrently
from starmart.functions.aggregates import first_non_null
from starmart.functions.dates import parse_date
from starmart.functions.payroll import person_id
from starmart.functions.predicates import all_not_null
from starmart.functions.text import clean_label
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.graphs import connected_components, build_edges_by_shared_key
from starmart.operators.joins import lookup
from starmart.operators.near_text import match_within_one_edit
from starmart.scratch import materialize
from starmart.sources.raw import read_keyed, read_employee_pay_records, read_raw

MATCH_KEY_COLUMNS = ("last_name", "first_name", "start_date")


def full_name() -> Column:
    """Return the cleaned last and first names separated by a space, or null if either is missing."""
    return concat(clean_label("last_name"), lit(" "), clean_label("first_name"))


@job
def match_unlisted_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact or fuzzy name matches for payroll employees whose id is missing from the employee master.

    ``distance`` is the edit distance between the names, 0 or 1. ``candidates`` counts the master employees
    at the smallest distance found, and ``master_id`` is the smallest of their ids.
    """
    master_df = read_raw(spark, data_dir, "employee_master").withColumn(
        "employee_id", person_id()
    )
    master_names_df = master_df.select(
        col("employee_id").alias("master_id"), full_name().alias("master_name")
    )
    payroll_df = read_employee_pay_records(spark, data_dir).select(
        "employee_id", "record_id", "last_name", "first_name"
    )

    def find_unmatched_employees() -> DataFrame:
        unmatched_records_df = lookup(
            payroll_df,
            master_df.select("employee_id").distinct(),
            ["employee_id"],
            "anti",
        )
        by_employee = unmatched_records_df.withColumn("full_name", full_name()).groupBy(
            "employee_id"
        )
        return materialize(
            by_employee.agg(first_non_null("full_name", "record_id").alias("full_name"))
        )

    unmatched_df, master_names_df = run_concurrently(
        spark,
        find_unmatched_employees,
        lambda: materialize(master_names_df.dropna().distinct()),
    )
    matches_df = _find_fuzzy_matches(
        unmatched_df.select("full_name").dropna().distinct(), master_names_df
    )
    return lookup(unmatched_df, matches_df, ["full_name"]).select(
        "employee_id",
        "full_name",
        "master_id",
        "distance",
        zeroifnull("candidates").alias("candidates"),
    )


@job
def restore_lost_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payroll ids missing from the employee master to master ids with more leading zeros.

    Spreadsheets often strip these zeros. ``candidates`` counts the matches, and ``master_id`` is set if unique.
    """
    payroll_df = read_employee_pay_records(spark, data_dir).select(
        "employee_id", "record_id"
    )
    master_df = read_keyed(spark, data_dir, "employee_master").select(
        "employee_id", "row_id"
    )
    ids = union_by_name([payroll_df, master_df]).groupBy("employee_id")
    ids = materialize(
        ids.agg(
            count("record_id").alias("records"), (count("row_id") > 0).alias("listed")
        )
    )

    unpadded_id = ltrim("employee_id", lit("0")).alias("digits")
    unmatched_df = ids.filter(~col("listed")).select(
        "employee_id", "records", unpadded_id
    )
    zero_padded_df = ids.filter(col("listed") & col("employee_id").startswith("0"))
    return (
        unmatched_df.join(
            zero_padded_df.select(col("employee_id").alias("master_id"), unpadded_id),
            "digits",
        )
        .filter(length("master_id") > length("employee_id"))
        .groupBy("employee_id", "records")
        .agg(
            count("*").alias("candidates"),
            when(count("*") == 1, F.min("master_id")).alias("master_id"),
        )
    )


@job
def link_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that likely belong to one person by transitively matching on name and start date."""
    match_keys_df = materialize(
        read_employee_pay_records(spark, data_dir)
        .select("employee_id", "last_name", "first_name", "agency_start_date")
        .distinct()
        .select(
            "employee_id",
            clean_label("last_name").alias("last_name"),
            clean_label("first_name").alias("first_name"),
            parse_date("agency_start_date").alias("start_date"),
        )
    )
    edges_df = build_edges_by_shared_key(
        match_keys_df.filter(all_not_null(*MATCH_KEY_COLUMNS)),
        "employee_id",
        MATCH_KEY_COLUMNS,
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "employee_id"
    )
    return (
        match_keys_df.select("employee_id")
        .distinct()
        .join(components_df, "employee_id", "left")
        .select(
            "employee_id",
            coalesce("component", "employee_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def _find_fuzzy_matches(names_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return ``distance``, ``candidates`` and ``master_id`` for each distinct ``full_name`` with a match."""
    master_names_df = master_df.select("master_name").distinct()
    joined_df = names_df.join(
        master_names_df, col("full_name") == col("master_name"), "left"
    )
    exact_df = joined_df.filter(isnotnull("master_name")).withColumn("distance", lit(0))
    fuzzy_df = match_within_one_edit(
        joined_df.filter(isnull("master_name")).select("full_name"), master_names_df
    )
    matches_df = materialize(union_by_name([exact_df, fuzzy_df]))

    # Pre-aggregate candidates by name so that common names do not fan out in the join. Employees with
    # several matched names could be double-counted, so each of them gets a separate group.
    candidates_df = lookup(
        master_df, matches_df.select("master_name"), ["master_name"], "semi"
    )
    name_counts_df = candidates_df.groupBy("master_id").agg(count("*").alias("names"))
    multi_name_df = name_counts_df.filter(col("names") > 1).select(
        "master_id", col("master_id").alias("apart")
    )
    groups_df = (
        lookup(candidates_df, multi_name_df, ["master_id"])
        .groupBy("master_name", "apart")
        .agg(count("*").alias("persons"), F.min("master_id").alias("master_id"))
    )
    matched_groups_df = (
        matches_df.join(groups_df, "master_name")
        .select("full_name", "distance", "master_id", "persons")
        .distinct()
    )
    return matched_groups_df.groupBy("full_name", "distance").agg(
        F.sum("persons").alias("candidates"), F.min("master_id").alias("master_id")
    )
