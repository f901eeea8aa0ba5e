"""Streaming jobs over resent pay records, which may arrive duplicated and out of issue order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros, when, year
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampType

from starmart.functions.aggregates import total
from starmart.functions.dates import to_microseconds, utc_date
from starmart.functions.payroll import RECORD_KEY
from starmart.jobs import job
from starmart.schemas import AMOUNT_TYPE, MEASURES, TOTAL_TYPE, schema_of
from starmart.sources.merge_table import MergeTable
from starmart.sources.raw import with_record_keys
from starmart.sources.stores import FolderStore, open_zone
from starmart.streaming.feeds import DEFAULT_WATERMARK_DELAY, replay
from starmart.streaming.job import StreamJob, with_materialized_batch


def latest_resend_table(zone: FolderStore) -> MergeTable:
    version_fields = {
        "resend_id": LongType(),
        "issued_at": TimestampType(),
        "title_code": LongType(),
    }
    schema = schema_of(
        *RECORD_KEY,
        versions=LongType(),
        **version_fields,
        **dict.fromkeys(MEASURES, AMOUNT_TYPE)
    )
    return MergeTable(zone, "latest_resends", schema, partition="fiscal_year")


def latest_resend_job(resends: DataFrame, zone: FolderStore) -> StreamJob:
    """Build a job that upserts the latest issued version of each resent record into :func:`latest_resend_table`.

    Duplicates can arrive arbitrarily late, so the deduplication state is never evicted.
    """
    version = struct("issued_at", "resend_id", "title_code", *MEASURES)
    latest_df = (
        with_record_keys(resends)
        .select(*RECORD_KEY, "resend_id", version.alias("version"))
        .dropDuplicates(["resend_id"])
        .groupBy(*RECORD_KEY)
        .agg(count("*").alias("versions"), F.max("version").alias("version"))
        .select(*RECORD_KEY, "versions", "version.*")
    )
    sink = with_materialized_batch(
        zone,
        lambda updates_df, batch_id: latest_resend_table(zone).upsert(
            updates_df, RECORD_KEY
        ),
    )
    return StreamJob("latest_resends", zone, latest_df, "update", sink)


@job
def stream_latest_resends(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill :func:`latest_resend_job` from the stored resends, and return its table."""
    zone = open_zone(spark, warehouse_dir)
    inputs = {
        "payroll_resends": (
            "resend_id",
            "issued_at",
            *RECORD_KEY,
            "title_code",
            *MEASURES,
        )
    }
    replay(
        spark,
        data_dir,
        inputs,
        lambda resends: latest_resend_job(resends, zone),
        batches=batches,
    )
    return latest_resend_table(zone).read()


def daily_resend_table(zone: FolderStore) -> MergeTable:
    metric_fields = {
        "on_time_resends": LongType(),
        "late_resends": LongType(),
        "gross_paid": TOTAL_TYPE,
    }
    schema = schema_of(
        issue_day=DateType(),
        agency_id=LongType(),
        **metric_fields,
        issue_year=IntegerType()
    )
    return MergeTable(zone, "daily_resends", schema, partition="issue_year")


def daily_resend_job(
    resends: DataFrame,
    zone: FolderStore,
    late_after: timedelta = timedelta(hours=168),
    allowed_disorder: str = DEFAULT_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that upserts on-time and late resend counts per agency and issue day into :func:`daily_resend_table`.

    The watermark is on ``received_at``, which a duplicate shares with its original, and only evicts
    deduplication state. Daily aggregates never expire, so late resends are counted rather than dropped. Rows
    that arrive more than ``allowed_disorder`` out of order are written to ``daily_resends_late_resends``.
    """
    is_late = unix_micros("received_at") - unix_micros("issued_at") > to_microseconds(
        late_after
    )
    counts_df = (
        resends.select(
            "resend_id", "received_at", "issued_at", "agency_id", "regular_gross_paid"
        )
        .withWatermark("received_at", allowed_disorder)
        .dropDuplicates(["resend_id", "received_at"])
        .groupBy(utc_date("issued_at").alias("issue_day"), "agency_id")
        .agg(
            count_if(~is_late).alias("on_time_resends"),
            count_if(is_late).alias("late_resends"),
            total(when(~is_late, col("regular_gross_paid"))).alias("gross_paid"),
        )
        .withColumn("issue_year", year("issue_day"))
    )
    merge_keys = ["issue_day", "agency_id"]
    sink = with_materialized_batch(
        zone,
        lambda updates_df, batch_id: daily_resend_table(zone).upsert(
            updates_df, merge_keys
        ),
    )
    return StreamJob(
        "daily_resends", zone, counts_df, "update", sink
    ).keeping_late_rows(resends=resends)


@job
def stream_daily_resends(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill :func:`daily_resend_job` from the stored resends, and return its table."""
    zone = open_zone(spark, warehouse_dir)
    inputs = {
        "payroll_resends": ("resend_id", "issued_at", "agency_id", "regular_gross_paid")
    }
    replay(
        spark,
        data_dir,
        inputs,
        lambda resends: daily_resend_job(resends, zone),
        batches=batches,
    )
    return daily_resend_table(zone).read().drop("issue_year")
