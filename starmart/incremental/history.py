"""Point-in-time reporting and change history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
)

from starmart.functions.aggregates import total
from starmart.functions.dates import year_start_utc, utc_date
from starmart.functions.payroll import RECORD_KEY, pay, correction_priority
from starmart.functions.predicates import all_not_null
from starmart.functions.text import clean_label
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.joins import as_of_join, lookup
from starmart.operators.ordered import GroupOrdering
from starmart.operators.selection import highest_per_key
from starmart.schemas import MEASURES, NAME_COLUMNS
from starmart.scratch import materialize
from starmart.sources.raw import read_keyed, read_raw, with_record_keys
from starmart.sources.stores import open_zone

NAME_HISTORY_TABLE = "employee_name_history"
REPORTING_DATES = tuple(year_start_utc(year) for year in range(2016, 2027))


@job
def resend_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every measure changed by a correction (resend).

    Each correction is compared with the previously issued one, and a record's first correction with its
    last original row. If neither exists, the old values are null.
    """
    amounts = struct(*MEASURES).alias("amounts")
    order_by = ["issued_at", "resend_id"]
    corrections = with_record_keys(read_raw(spark, data_dir, "payroll_resends"))
    corrections = materialize(
        corrections.select(*RECORD_KEY, *order_by, *MEASURES).distinct()
    )

    records = with_record_keys(read_raw(spark, data_dir, "payroll")).select(
        *RECORD_KEY, "record_id", amounts
    )
    affected_records = lookup(
        records, corrections.select(*RECORD_KEY).distinct(), RECORD_KEY, "semi"
    )
    originals = affected_records.groupBy(*RECORD_KEY).agg(
        max_by("amounts", "record_id").alias("amounts")
    )

    # The original row has a null issued_at, so it sorts first among the record's versions.
    versions = union_by_name(
        [corrections.select(*RECORD_KEY, *order_by, amounts), materialize(originals)]
    )
    with_previous = GroupOrdering.of(
        corrections, RECORD_KEY, order_by
    ).with_last_before(versions, "amounts", "earlier")
    old, new = col("earlier"), col("amounts")
    changes = (
        struct(
            lit(name).alias("measure"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in MEASURES
    )
    return (
        with_previous.filter(isnotnull("resend_id"))
        .select("resend_id", *RECORD_KEY, inline(array(*changes)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("resend_id", "measure", *RECORD_KEY, "old_value", "new_value")
    )


@job
def spend_as_reported(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[datetime] = REPORTING_DATES
) -> DataFrame:
    """Return each agency's yearly spend as of each cut-off, excluding files and corrections received later.

    Each row has a validity interval, from the first cut-off after its arrival until a correction supersedes
    it. Rows are pre-aggregated by interval, so only the totals are exploded per cut-off.
    """
    cut_off_cols = [lit(cut_off) for cut_off in sorted(cut_offs)]
    known_from = sum(
        (col("received_at") >= cut_off_col).cast("int") for cut_off_col in cut_off_cols
    ).alias("known_from")

    corrections = with_record_keys(read_raw(spark, data_dir, "payroll_resends"))
    latest_per_cut_off = corrections.groupBy(*RECORD_KEY, known_from).agg(
        F.max(struct(correction_priority(), pay())).alias("best")
    )
    # After this aggregation, each record has at most one row per cut-off.
    cut_off_window = Window.partitionBy(*RECORD_KEY).orderBy("known_from")
    effective_corrections = latest_per_cut_off.withColumns(
        {
            "pay": F.max("best").over(cut_off_window)["pay"],
            "replaced_at": lead("known_from").over(cut_off_window),
        }
    )

    records = read_keyed(spark, data_dir, "payroll").filter(
        all_not_null("fiscal_year", "agency_id")
    )
    first_corrections = corrections.groupBy(*RECORD_KEY).agg(
        F.min(known_from).alias("replaced_at")
    )
    originals = lookup(
        records.select(*RECORD_KEY, known_from, pay()), first_corrections, RECORD_KEY
    )

    interval_keys = (
        "fiscal_year",
        "agency_id",
        "known_from",
        coalesce("replaced_at", lit(len(cut_off_cols))).alias("until"),
    )
    interval_totals = (
        union_by_name([originals, effective_corrections])
        .groupBy(*interval_keys)
        .agg(count("*").alias("records"), total("pay").alias("pay"))
    )
    covered_cut_offs = F.slice(
        array(*cut_off_cols), col("known_from") + 1, col("until") - col("known_from")
    )
    return (
        interval_totals.filter(col("known_from") < col("until"))
        .withColumn("cut_off", explode(covered_cut_offs))
        .groupBy(utc_date("cut_off").alias("as_of"), "fiscal_year", "agency_id")
        .agg(F.sum("records").alias("records"), total("pay").alias("pay"))
    )


def build_name_history(employee_master: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of employee names, each valid from its first arrival until the next version.

    Differences in case or padding do not create a new version, but reverting to an earlier name does.
    """
    normalized_name = struct(
        *(clean_label(column).alias(column) for column in NAME_COLUMNS)
    )
    master_rows = employee_master.filter(all_not_null("employee_id")).select(
        "employee_id",
        col("received_at").alias("valid_from"),
        "row_id",
        normalized_name.alias("name"),
    )
    arrival_order = GroupOrdering.of(master_rows, ["employee_id"], ["valid_from"])
    return (
        highest_per_key(master_rows, ["employee_id", "valid_from"], "row_id")
        .transform(arrival_order.with_last_before, "name", "earlier")
        .filter(~col("name").eqNullSafe(col("earlier")))
        .transform(arrival_order.with_row_number, "version")
        .transform(arrival_order.with_next, "valid_from", "valid_to")
        .select(
            "employee_id",
            col("version").cast("int"),
            "name.*",
            "valid_from",
            "valid_to",
        )
    )


@job
def employee_name_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each employee's name with its validity interval."""
    zone = open_zone(spark, warehouse_dir)
    zone.replace(
        NAME_HISTORY_TABLE,
        build_name_history(read_keyed(spark, data_dir, "employee_master")),
    )
    return zone.read(NAME_HISTORY_TABLE)


@job
def name_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payroll record to the employee master row that was current when it arrived, if any."""
    payroll_rows = read_keyed(spark, data_dir, "payroll").select(
        "record_id", "employee_id", "received_at"
    )
    master_rows = read_keyed(spark, data_dir, "employee_master").select(
        "employee_id",
        "received_at",
        col("row_id").alias("master_row_id"),
        *NAME_COLUMNS
    )
    joined = as_of_join(
        payroll_rows,
        master_rows,
        ["employee_id"],
        "received_at",
        "record_id",
        "master_row_id",
    )
    return joined.drop("received_at")
