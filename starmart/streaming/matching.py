"""Stream-stream join that matches resent records to the original payroll records they correct."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from starmart.concurrency import map_concurrently
from starmart.functions.dates import to_microseconds
from starmart.functions.payroll import (
    PAY_COMPONENT_COLUMNS,
    RECORD_KEY,
    employee_id,
    has_record_key,
    pay,
)
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.joins import salt_count
from starmart.operators.skew import sample_hot_groups
from starmart.progress import PersistentProgress
from starmart.schemas import TOTAL_TYPE, schema_of
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore, open_zone
from starmart.streaming.feeds import DEFAULT_WATERMARK_DELAY, is_end_marker, replay
from starmart.streaming.job import StreamJob, with_materialized_batch

MATCHES_TABLE = "resend_matches"
MATCH_SCHEMA = schema_of(
    resend_id=LongType(), record_id=LongType(), pay_change=TOTAL_TYPE
)


@dataclass(frozen=True)
class HotKeys:
    """The skewed record keys of each stream, formatted as "year agency id".

    Their rows are salted across ``salts`` buckets of join state, and the other side is replicated to every bucket.
    """

    resent: Sequence[str] = ()
    delivered: Sequence[str] = ()
    salts: int = 1

    @classmethod
    def sampled_from(cls, resends: DataFrame, payroll: DataFrame) -> Self:
        """Detect hot keys by sampling static tables that are representative of the streams."""
        spark = resends.sparkSession
        hot_keys = map_concurrently(
            spark,
            [resends, payroll],
            lambda df: sorted(sample_hot_groups(df, _record_key())),
        )
        return cls(*hot_keys, salts=salt_count(spark))


def resend_match_job(
    resends: DataFrame,
    payroll: DataFrame,
    zone: FolderStore,
    hot_keys: HotKeys = HotKeys(),
    lookback: timedelta = timedelta(days=365),
    max_wait: timedelta = timedelta(days=30),
    allowed_disorder: str = DEFAULT_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that matches each resend to records received from ``lookback`` before to ``max_wait`` after it.

    Matches on the record key are appended. An unmatched resend emits one row with null match columns once it
    times out or both feeds are closed. Spark evicts join state as the watermarks pass a row's last possible match.
    ``hot_keys`` determine state partitioning, so the first run's values are persisted and reused on restart.
    Rows more than ``allowed_disorder`` out of order are written to ``resend_matches_late_resends`` or ``_payroll``.
    """
    skew = HotKeys(
        **PersistentProgress(zone.spark, zone.root).once(
            f"{MATCHES_TABLE}.hot_keys", lambda: asdict(hot_keys)
        )
    )
    resend_side = _prepare_join_side(
        resends, "resend", allowed_disorder
    ).dropDuplicates(["resend_id", "resend_time"])
    record_side = _prepare_join_side(
        payroll.filter(has_record_key() | is_end_marker()), "record", allowed_disorder
    )

    # Spark adds intervals in local time, so the padded range only bounds the state. The microsecond check is exact.
    margin = timedelta(days=1)
    resend_time = col("resend_time")
    join_conditions = [
        col("resend_key") == col("record_key"),
        col("resend_salt") == col("record_copy"),
        col("resend_copy") == col("record_salt"),
        col("record_time").between(
            resend_time - (lookback + margin), resend_time + (max_wait + margin)
        ),
        (col("record_micros") - col("resend_micros")).between(
            -to_microseconds(lookback), to_microseconds(max_wait)
        ),
    ]
    pay_change = (col("resend_pay") - col("record_pay")).cast(TOTAL_TYPE)
    joined_df = (
        _salt_hot_keys(resend_side, "resend", skew.resent, skew.delivered, skew.salts)
        .join(
            _salt_hot_keys(
                record_side, "record", skew.delivered, skew.resent, skew.salts
            ),
            join_conditions,
            "left",
        )
        .select(
            "resend_id", "resend_copies", "record_id", pay_change.alias("pay_change")
        )
    )
    sink = with_materialized_batch(
        zone,
        lambda df, batch_id: zone.write_batch(
            MATCHES_TABLE, _resolve_matches(df), batch_id
        ),
    )
    return StreamJob(MATCHES_TABLE, zone, joined_df, "append", sink).keeping_late_rows(
        resends=resends, payroll=payroll
    )


@job
def stream_match_resends(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run :func:`resend_match_job` to completion over all stored resends and pay records, and return its table."""
    zone = open_zone(spark, warehouse_dir)
    inputs = {
        "payroll_resends": ("resend_id", *RECORD_KEY, *PAY_COMPONENT_COLUMNS),
        "payroll": ("record_id", *RECORD_KEY, *PAY_COMPONENT_COLUMNS),
    }
    hot_keys = HotKeys.sampled_from(
        *(read_raw(spark, data_dir, table) for table in inputs)
    )
    replay(
        spark,
        data_dir,
        inputs,
        lambda *streams: resend_match_job(*streams, zone, hot_keys),
        batches=batches,
        close=True,
    )
    return zone.read_or_empty(MATCHES_TABLE, MATCH_SCHEMA)


def _record_key() -> Column:
    return concat_ws(" ", "fiscal_year", "agency_id", employee_id())


def _prepare_join_side(df: DataFrame, side: str, watermark_delay: str) -> DataFrame:
    """Select and watermark the columns kept in join state. Rows without a valid record key get a unique join key."""
    join_key = when(has_record_key(), _record_key()).otherwise(
        concat_ws(" ", lit(side), f"{side}_id")
    )
    return df.select(
        f"{side}_id",
        join_key.alias(f"{side}_key"),
        pay().alias(f"{side}_pay"),
        col("received_at").alias(f"{side}_time"),
        unix_micros("received_at").alias(f"{side}_micros"),
    ).withWatermark(f"{side}_time", watermark_delay)


def _salt_hot_keys(
    df: DataFrame,
    side: str,
    hot_keys: Sequence[str],
    other_hot_keys: Sequence[str],
    num_salts: int,
) -> DataFrame:
    """Salt rows whose key is hot on this side, and replicate once per salt those whose key is hot on the other."""
    join_key = col(f"{side}_key")
    salt = (
        when(
            join_key.isin(list(hot_keys)), pmod(xxhash64(f"{side}_id"), lit(num_salts))
        )
        .otherwise(0)
        .cast("int")
    )
    num_copies = when(join_key.isin(list(other_hot_keys)), num_salts).otherwise(1)
    copy_index = explode(sequence(lit(0), num_copies - 1))
    return df.select(
        "*",
        salt.alias(f"{side}_salt"),
        num_copies.alias(f"{side}_copies"),
        copy_index.alias(f"{side}_copy"),
    )


def _resolve_matches(joined_df: DataFrame) -> DataFrame:
    """Return the matched rows plus one row per unmatched resend.

    All copies of a resend expire in the same micro-batch, so it is unmatched if and only if that batch
    contains an unmatched row for every copy.
    """
    joined_df = joined_df.filter(isnotnull("resend_id"))
    is_match = isnotnull("record_id")
    expired_counts = (
        joined_df.filter(~is_match).groupBy("resend_id", "resend_copies").count()
    )
    unmatched_df = expired_counts.filter(col("count") == col("resend_copies"))
    return union_by_name([joined_df.filter(is_match), unmatched_df]).select(
        *MATCH_SCHEMA.names
    )
