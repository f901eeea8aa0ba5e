"""Key integrity checks for the star schema, since the source data does not enforce key constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.aggregates import total
from starmart.functions.payroll import pay
from starmart.functions.predicates import all_not_null
from starmart.functions.text import normalize_text
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.joins import lookup
from starmart.operators.skew import repartition_and_aggregate
from starmart.schemas import AGENCY_COLUMNS, EMPLOYEE_COLUMNS, TITLE_COLUMNS
from starmart.sources.literals import create_literal_table
from starmart.sources.raw import read_keyed, read_raw

# Candidate keys for a pay record: the documented key and the natural keys.
DOCUMENTED_KEY = {"payroll_number": ("payroll_number",)}
NATURAL_KEYS = {
    "employee_year": ("employee_id", "fiscal_year"),
    "employee_year_agency": ("employee_id", "fiscal_year", "agency_id"),
    "employee_year_agency_title": (
        "employee_id",
        "fiscal_year",
        "agency_id",
        "title_code",
    ),
}
KEY_CANDIDATES = DOCUMENTED_KEY | NATURAL_KEYS

# Master table columns per dimension: the key first, then the attributes.
MASTER_COLUMNS = {
    "employee": EMPLOYEE_COLUMNS,
    "agency": AGENCY_COLUMNS,
    "title": TITLE_COLUMNS,
}
CODE_DIMENSIONS = ("agency", "title")


@job
def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched (``orphan``) and null (``no_key``) foreign keys, and unreferenced master keys (``unused``)."""
    key_cols = [
        col(columns[0]).cast("string").alias(dimension)
        for dimension, columns in MASTER_COLUMNS.items()
    ]
    records = read_keyed(spark, data_dir, "payroll").select(pay(), *key_cols)
    fact_keys = records.unpivot("pay", list(MASTER_COLUMNS), "dimension", "key_value")
    master_rows = _read_master_rows(spark, data_dir).filter(isnotnull("key_value"))
    # Union both sides and aggregate once to avoid three outer joins.
    key_stats = (
        union_by_name(
            [
                fact_keys,
                master_rows.select("dimension", "key_value", lit(True).alias("listed")),
            ]
        )
        .groupBy("dimension", "key_value")
        .agg(
            count("pay").alias("records"),
            total("pay").alias("pay"),
            count("listed").alias("listings"),
        )
    )
    problem = (
        when(isnull("key_value"), "no_key")
        .when(col("listings") == 0, "orphan")
        .when(col("records") == 0, "unused")
    )
    return key_stats.select(
        "dimension", "key_value", problem.alias("problem"), "records", "pay"
    ).filter(isnotnull("problem"))


@job
def master_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate master keys. One version means exact duplicates; more mean conflicting attributes."""
    versions = (
        _read_master_rows(spark, data_dir)
        .groupBy("dimension", "key_value", "attributes")
        .count()
    )
    key_stats = versions.groupBy("dimension", "key_value").agg(
        F.sum("count").alias("row_count"), count("*").alias("versions")
    )
    return key_stats.filter((col("row_count") > 1) | isnull("key_value"))


@job
def master_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agency and title names in the pay records that match none of the master rows for their code.

    ``kind`` is ``format`` if only case and whitespace differ, and ``different`` otherwise.
    """
    code_name_structs = [
        struct(
            lit(dimension).alias("dimension"),
            col(code_col).alias("code"),
            col(name_col).alias("payroll_text"),
        )
        for dimension in CODE_DIMENSIONS
        for code_col, name_col in [MASTER_COLUMNS[dimension]]
    ]
    payroll_names = (
        read_raw(spark, data_dir, "payroll")
        .select("fiscal_year", inline(array(*code_name_structs)))
        .filter(all_not_null("code", "payroll_text"))
        .groupBy("dimension", "code", "payroll_text")
        .agg(
            count("*").alias("records"),
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
        )
    )
    master_names = union_by_name(
        read_raw(spark, data_dir, f"{dimension}_master")
        .toDF("code", "payroll_text")
        .withColumn("dimension", lit(dimension))
        for dimension in CODE_DIMENSIONS
    ).filter(isnotnull("payroll_text"))

    join_keys = ["dimension", "code"]
    normalized_name = normalize_text("payroll_text").alias("form")
    normalized_master_names = master_names.select(
        *join_keys, normalized_name, lit("format").alias("kind")
    ).distinct()
    return (
        payroll_names.transform(lookup, master_names, join_keys, "semi")
        .transform(lookup, master_names, [*join_keys, "payroll_text"], "anti")
        .select("*", normalized_name)
        .transform(lookup, normalized_master_names, [*join_keys, "form"])
        .fillna({"kind": "different"})
        .select(
            *join_keys, "payroll_text", "kind", "records", "first_year", "last_year"
        )
    )


@job
def fact_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate key uniquely identifies a pay record, with null and duplicate counts."""
    records = read_keyed(spark, data_dir, "payroll")
    key_counts = union_by_name(
        _count_by_candidate_key(records, key_set)
        for key_set in (DOCUMENTED_KEY, NATURAL_KEYS)
    )
    is_complete = col("complete")
    row_count = col("count")
    key_stats = key_counts.groupBy("candidate").agg(
        F.sum(when(~is_complete, row_count)).alias("null_rows"),
        count_if(is_complete).alias("distinct_keys"),
        count_if(is_complete & (row_count > 1)).alias("repeated_keys"),
        F.max(when(is_complete, row_count)).alias("largest_group"),
    )
    candidates = create_literal_table(
        spark, [(candidate,) for candidate in KEY_CANDIDATES], "candidate string"
    )
    report = candidates.join(key_stats, "candidate", "left").fillna(0)
    return report.withColumn(
        "is_key", (col("null_rows") == 0) & (col("repeated_keys") == 0)
    )


def _count_by_candidate_key(
    records: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows per ``candidate`` and key value, flagging values without nulls as ``complete``.

    The candidates share some columns, so a single shuffle on those columns covers all of them.
    """
    columns = sorted({name for key_cols in candidates.values() for name in key_cols})
    shared_cols = [
        name
        for name in columns
        if all(name in key_cols for key_cols in candidates.values())
    ]
    other_cols = [name for name in columns if name not in shared_cols]

    def build_key_struct(candidate: str, key_cols: Sequence[str]) -> Column:
        is_complete = all_not_null(*key_cols)
        fields = (
            when(is_complete & lit(name in key_cols), col(name)).alias(name)
            for name in other_cols
        )
        return struct(
            lit(candidate).alias("candidate"), is_complete.alias("complete"), *fields
        )

    def count_key_values(df: DataFrame) -> DataFrame:
        key_structs = array(
            *(
                build_key_struct(candidate, key_cols)
                for candidate, key_cols in candidates.items()
            )
        )
        return (
            df.select(*shared_cols, inline(key_structs))
            .groupBy("candidate", "complete", *columns)
            .count()
        )

    return repartition_and_aggregate(
        records.select(*columns), shared_cols, count_key_values
    ).drop(*columns)


def _read_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union all three master tables as ``dimension``, ``key_value`` and an ``attributes`` array."""

    def read_master(dimension: str, key_col: str, *attribute_cols: str) -> DataFrame:
        reader = read_keyed if key_col == "employee_id" else read_raw
        return reader(spark, data_dir, f"{dimension}_master").select(
            lit(dimension).alias("dimension"),
            col(key_col).cast("string").alias("key_value"),
            array(*attribute_cols).alias("attributes"),
        )

    return union_by_name(
        read_master(dimension, *columns)
        for dimension, columns in MASTER_COLUMNS.items()
    )
