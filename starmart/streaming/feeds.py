"""Streaming feeds backed by Parquet directories, and utilities for replaying stored tables through them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import StructType

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.scratch import new_scratch_path, short_lived_scratch
from starmart.session import default_settings, estimated_bytes
from starmart.sources.filesystem import Location
from starmart.sources.raw import read_raw
from starmart.streaming.job import StreamJob

# Default allowed lateness for jobs that use a watermark to evict old state.
DEFAULT_WATERMARK_DELAY = "1 hour"

BYTES_PER_STATE_PARTITION = 2**30

# Sentinel timestamp in epoch seconds (year 20983), later than any real arrival time.
_END_MARKER_TIME = 600_000_000_000


@dataclass(frozen=True)
class Feed:
    """A landing directory for incoming files with the given schema, which includes ``received_at``."""

    spark: SparkSession
    folder: str
    schema: StructType

    def stream(self) -> DataFrame:
        Location(self.spark.sparkContext, self.folder).make_folder()
        return self.spark.readStream.schema(self.schema).parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the feed. Concurrent writes to one feed are unsafe because they share a temporary directory."""
        df.write.mode("append").parquet(self.folder)

    def close(self) -> None:
        """Write an end-of-stream marker so that jobs stop waiting for more data. See :func:`is_end_marker`."""
        self.deliver(
            self.spark.range(0, 1, 1, 1).select(
                timestamp_seconds(lit(_END_MARKER_TIME)).alias("received_at")
            )
        )


def is_end_marker() -> Column:
    """Return whether a row is the end-of-stream marker, which carries no data and only advances the watermark."""
    return unix_seconds("received_at") == _END_MARKER_TIME


def replay(
    spark: SparkSession,
    data_dir: str,
    inputs: Mapping[str, Sequence[str]],
    job_factory: Callable[..., StreamJob],
    *,
    batches: int,
    close: bool = False,
) -> None:
    """Backfill a new streaming job from raw tables. ``job_factory`` receives one stream per table in ``inputs``.

    Each stream has ``received_at`` plus the columns listed for its table in ``inputs``. Data is replayed in
    arrival order as ``batches`` batches of roughly equal size; rows with the same timestamp stay in the
    same batch. The job stops after each batch and resumes from its checkpoint.
    """
    source_dfs = [
        read_raw(spark, data_dir, table).select("received_at", *columns)
        for table, columns in inputs.items()
    ]
    batches_by_source = map_concurrently(
        spark, source_dfs, lambda df: _split_by_arrival_time(df, batches)
    )
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(_estimate_state_partitions(source_dfs))
    }
    with short_lived_scratch(spark), default_settings(spark, shuffle_config):
        feeds = [
            Feed(spark, new_scratch_path(spark, "feed"), df.schema) for df in source_dfs
        ]
        job = job_factory(*(feed.stream() for feed in feeds))
        job.require_new()
        for batch_number, batch_dfs in enumerate(zip(*batches_by_source), 1):
            run_concurrently(
                spark,
                *(partial(feed.deliver, df) for feed, df in zip(feeds, batch_dfs)),
            )
            if close and batch_number == batches:
                map_concurrently(spark, feeds, Feed.close)
            job.catch_up()


def _estimate_state_partitions(source_dfs: Sequence[DataFrame]) -> int:
    """Estimate the number of state partitions. Spark never coalesces them, and each writes files in every batch."""
    parallelism = source_dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism, sum(map(estimated_bytes, source_dfs)) // BYTES_PER_STATE_PARTITION
    )


def _split_by_arrival_time(df: DataFrame, num_batches: int) -> list[DataFrame]:
    received_at = col("received_at")
    fractions = [i / num_batches for i in range(num_batches + 1)]
    quantiles = df.agg(
        percentile_approx(unix_micros(received_at), fractions, accuracy=100)
    ).first()[0]
    *boundaries, max_micros = (quantiles or [0] * len(fractions))[1:]
    # Cap the boundaries below the latest timestamp so the last batch has rows even if arrival times are skewed.
    is_after = [
        received_at > timestamp_micros(lit(min(boundary, max_micros - 1)))
        for boundary in boundaries
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise([lit(True), *is_after, lit(False)])
    ]
