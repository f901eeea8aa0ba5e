"""Data quality checks for pay records: validation rules, column profiles, duplicates, outliers and corrections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from starmart.concurrency import run_concurrently
from starmart.functions.aggregates import safe_divide, total
from starmart.functions.dates import fiscal_year_of, parse_date
from starmart.functions.payroll import (
    AGENCY_YEAR_KEY,
    RECORD_KEY,
    employee_id,
    pay,
    correction_priority,
)
from starmart.functions.predicates import all_not_null
from starmart.functions.text import strip
from starmart.jobs import job
from starmart.operators.compare import ReconciliationError, union_by_name
from starmart.operators.evaluation import select_once
from starmart.operators.joins import lookup
from starmart.operators.quantiles import compute_exact_quantiles
from starmart.schemas import AMOUNT_TYPE, PAY_RECORD_COLUMNS, TOTAL_TYPE, schema_of
from starmart.scratch import materialize
from starmart.session import default_settings
from starmart.sources.literals import create_literal_table
from starmart.sources.raw import (
    PEER_GROUP_KEYS,
    read_records_with_pay_rate,
    read_raw,
    with_record_keys,
)
from starmart.sources.stores import TableStore, open_zone

CHECKED_RECORDS_TABLE = "checked_records"
ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Each task keeps one writer open per verdict partition. At this limit, Spark sorts the task's remaining rows in memory.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def pay_record_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation.

    Requires a parsed ``start_date`` column. Negative pay and hours represent refunds and are allowed.
    """
    start_date = col("start_date")
    return {
        "missing_key": ~all_not_null("fiscal_year", "agency_id", "title_code")
        | employee_id().isNull(),
        "bad_start_date": start_date.isNull() & isnotnull("agency_start_date"),
        "start_after_year": fiscal_year_of(start_date) > col("fiscal_year"),
        "rate_not_positive": col("base_salary") <= 0,
        "overtime_mismatch": (col("ot_hours") == 0) != (col("total_ot_paid") == 0),
    }


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Column], zone: TableStore, **derived_cols: Column
) -> None:
    """Write valid rows as accepted, and invalid rows as quarantined along with their ``broken_rules``.

    Both outputs are partitions of ``checked_records``, so they are written in a single pass. Rules
    may also reference ``derived_cols``, which are computed once and not stored.
    """
    prepared = select_once(df.withColumns(derived_cols), "*")
    rule_results = array(
        *(when(condition, name).otherwise("") for name, condition in rules.items())
    )
    checked = prepared.select(
        *df.columns, array_remove(rule_results, "").alias("broken_rules")
    )
    checked = checked.withColumn(
        "verdict", when(size("broken_rules") == 0, ACCEPTED).otherwise(QUARANTINED)
    )
    with default_settings(zone.spark, _UNSORTED_WRITE_CONF):
        _, input_count = run_concurrently(
            zone.spark,
            lambda: zone.replace(CHECKED_RECORDS_TABLE, checked, ["verdict"]),
            df.count,
        )
    if (
        written_count := zone.read(
            CHECKED_RECORDS_TABLE, checked.schema.toNullable()
        ).count()
    ) != input_count:
        raise ReconciliationError(
            f"Of {input_count} rows, {written_count} were accepted or quarantined."
        )


def read_checked_records(
    zone: TableStore, schema: StructType, verdict: str
) -> DataFrame:
    """Read the accepted or quarantined partition, given the input ``schema``. The other partition is pruned."""
    validation_schema = schema_of(
        broken_rules=ArrayType(StringType()), verdict=StringType()
    )
    df = zone.read(
        CHECKED_RECORDS_TABLE, StructType([*schema, *validation_schema])
    ).filter(col("verdict") == verdict)
    return (
        df.drop(*validation_schema.names) if verdict == ACCEPTED else df.drop("verdict")
    )


@job
def validate_pay_records(
    spark: SparkSession, data_dir: str, *, checked_dir: str | None = None
) -> DataFrame:
    """Accept valid pay records, quarantine the rest, and return one row per rule violation."""
    zone = open_zone(spark, checked_dir)
    records = read_raw(spark, data_dir, "payroll")
    split_by_rules(
        records, pay_record_rules(), zone, start_date=parse_date("agency_start_date")
    )
    return read_checked_records(zone, records.schema, QUARANTINED).select(
        "record_id", explode("broken_rules").alias("rule")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string, integer or amount column: nulls, exact distinct count, padding, length and range.

    Value frequencies for all columns are computed in one shuffle, and every statistic is derived
    from them, so the table is scanned once regardless of the number of columns.
    """
    value_types = {"text": StringType(), "whole": "bigint", "amount": AMOUNT_TYPE}

    def build_cell_struct(index: int, field: StructField) -> Column:
        dtype = field.dataType
        target = (
            "text"
            if isinstance(dtype, StringType)
            else "whole" if isinstance(dtype, IntegralType) else "amount"
        )
        values = (
            (col(field.name) if name == target else lit(None)).cast(t).alias(name)
            for name, t in value_types.items()
        )
        return struct(lit(index).alias("column_no"), *values)

    unpivoted = df.select(
        inline(
            array(
                *(
                    build_cell_struct(index, field)
                    for index, field in enumerate(df.schema)
                )
            )
        )
    )
    value_counts = unpivoted.groupBy("column_no", *value_types).agg(
        count("*").alias("cells")
    )
    text = col("text")
    number = coalesce(col("whole").cast(TOTAL_TYPE), col("amount").cast(TOTAL_TYPE))
    is_null = text.isNull() & number.isNull()
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum(when(is_null, col("cells"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(strip(text) != text, col("cells"))).alias("padded_count"),
        F.max(length(text)).alias("max_length"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )
    columns = [
        (index, field.name, isinstance(field.dataType, StringType))
        for index, field in enumerate(df.schema)
    ]
    metadata = create_literal_table(
        df.sparkSession, columns, "column_no int, column_name string, is_text boolean"
    )
    return metadata.join(column_stats, "column_no", "left").select(
        "column_name",
        zeroifnull("null_count").alias("null_count"),
        zeroifnull("distinct_count").alias("distinct_count"),
        when(col("is_text"), zeroifnull("padded_count")).alias("padded_count"),
        "max_length",
        "min_value",
        "max_value",
    )


@job
def profile_payroll_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of the payroll data."""
    return profile_columns(
        read_raw(spark, data_dir, "payroll").select(*PAY_RECORD_COLUMNS)
    )


def find_duplicates(
    df: DataFrame, compare_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return rows that match a row with a lower ``id_col`` on all ``compare_cols``, using null-safe equality.

    ``original`` holds the remaining columns of the first occurrence. Only row hashes are
    shuffled to find the few candidate duplicates, which are then compared in full.
    """
    hashed = df.withColumn("_hash", xxhash64(*compare_cols))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    candidates = materialize(
        lookup(hashed, duplicate_hashes, ["_hash"], "semi").drop("_hash")
    )
    candidates = candidates.withColumn("_content", struct(*compare_cols))
    other_cols = [name for name in df.columns if name not in (id_col, *compare_cols)]
    originals = candidates.groupBy("_content").agg(
        F.min(struct(id_col, *other_cols)).alias("original")
    )
    joined = lookup(candidates, originals, ["_content"], "inner")
    return joined.filter(col(id_col) != col("original")[id_col]).drop("_content")


@job
def duplicate_pay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate pay record, with the ID of its original and the pay it adds to the totals."""
    return find_duplicates(
        read_raw(spark, data_dir, "payroll"), PAY_RECORD_COLUMNS, "record_id"
    ).select(
        "record_id",
        col("original.record_id").alias("original_id"),
        (col("file_name") == col("original.file_name")).alias("same_file"),
        pay(),
    )


@job
def salary_outliers(
    spark: SparkSession, data_dir: str, *, spreads: int = 5, min_peers: int = 5
) -> DataFrame:
    """Find pay rates more than ``spreads`` MADs from the median for their title, pay basis and year.

    The median absolute deviation (MAD) is used because it is robust to outliers.
    """
    rates = read_records_with_pay_rate(spark, data_dir, *PEER_GROUP_KEYS).select(
        "record_id", *PEER_GROUP_KEYS, "base_salary"
    )
    medians = materialize(
        compute_exact_quantiles(
            rates, PEER_GROUP_KEYS, "base_salary", {"median_rate": "0.5"}
        )
    )
    eligible_groups = medians.filter(col("group_size") >= min_peers).drop("group_size")
    deviations = lookup(rates, eligible_groups, PEER_GROUP_KEYS, "inner").withColumn(
        "deviation", F.abs(col("base_salary") - col("median_rate"))
    )
    mad_by_group = materialize(
        compute_exact_quantiles(
            deviations, PEER_GROUP_KEYS, "deviation", {"spread": "0.5"}
        )
    )
    mad = col("spread")
    return (
        lookup(deviations, mad_by_group, PEER_GROUP_KEYS, "inner")
        .filter((mad > 0) & (col("deviation") > spreads * mad))
        .select(
            "record_id",
            "base_salary",
            col("group_size").alias("peers"),
            col("median_rate").cast("double"),
            mad.cast("double"),
        )
    )


@job
def correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrected and initially omitted records per agency and year, with the error rate and net pay change.

    All rows for an employee, year and agency count as one record here, since a resend replaces them together.
    """
    originals, resends = (
        with_record_keys(read_raw(spark, data_dir, name))
        for name in ("payroll", "payroll_resends")
    )
    pay_versions = [
        originals.select(*RECORD_KEY, pay().alias("old")),
        resends.groupBy(*RECORD_KEY).agg(
            max_by(pay(), correction_priority()).alias("new")
        ),
    ]
    records = (
        union_by_name(pay_versions)
        .groupBy(*RECORD_KEY)
        .agg(F.sum("old").alias("old"), F.max("new").alias("new"))
    )
    return records.groupBy(*AGENCY_YEAR_KEY).agg(
        count("old").alias("delivered"),
        count_if(all_not_null("old", "new")).alias("corrected"),
        count_if(isnull("old")).alias("forgotten"),
        safe_divide(count("new"), count("*")).alias("error_rate"),
        total(col("new") - zeroifnull("old")).alias("pay_change"),
    )
