"""Run streaming queries that write their micro-batches to tables."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.compare import union_by_name
from starmart.scratch import materialize, new_scratch_path, short_lived_scratch
from starmart.sources.filesystem import Location
from starmart.sources.stores import FolderStore
from starmart.sources.writes import write_and_count

logger = logging.getLogger(__name__)

# Writes one micro-batch, given its DataFrame and 1-based batch ID. A batch may be retried after a
# restart, so the writer must be idempotent: overwrite, never append.
BatchWriter = Callable[[DataFrame, int], object]


class LateRowsError(RuntimeError):
    """Raised when late-arriving rows were dropped by a watermark."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its batch writer. Progress and state are checkpointed in ``zone``, next to its tables."""

    name: str
    zone: FolderStore
    rows: DataFrame
    output_mode: str
    write: BatchWriter

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job with the given trigger, e.g. ``processingTime="10 minutes"``."""

        def write_batch(batch_df: DataFrame, batch_index: int) -> None:
            with short_lived_scratch(self.zone.spark):
                self.write(batch_df, batch_index + 1)

        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        return writer.option("checkpointLocation", self._checkpoint.path).start()

    def keeping_late_rows(self, **inputs: DataFrame) -> Self:
        """Return a copy of the job that also saves rows of ``inputs`` with ``received_at`` at or before the watermark.

        Spark silently drops late rows, so the inputs are unioned with the results to reach the writer. Each
        input's late rows are written to its :meth:`late_table` in the same batch, however the job was started.
        """
        received_micros = unix_micros("received_at").alias("_at")
        tagged_inputs = (
            df.select(
                lit(name).alias("_input"), received_micros, struct("*").alias(name)
            )
            for name, df in inputs.items()
        )

        def write_with_late_rows(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(
                batch_df.filter(
                    isnull("_input") | (col("_at") <= self._passed_micros(batch_id))
                )
            )
            for name, count in (
                batch_df.filter(isnotnull("_input")).groupBy("_input").count().collect()
            ):
                late_df = batch_df.filter(col("_input") == name).select(f"{name}.*")
                self.zone.write_batch(self.late_table(name), late_df, batch_id)
                logger.warning(
                    "%d rows came too late for %s. See %s.",
                    count,
                    self.name,
                    self.late_table(name),
                )
            self.write(
                batch_df.filter(isnull("_input")).select(*self.rows.columns), batch_id
            )

        return replace(
            self,
            rows=union_by_name([self.rows, *tagged_inputs]),
            write=write_with_late_rows,
        )

    def late_table(self, input_name: str) -> str:
        """Return the name of an input's late-row table, which is created in the job's zone on the first late row."""
        return f"{self.name}_late_{input_name}"

    def require_new(self) -> None:
        """Raise if the job already has a checkpoint in this zone, since a backfill would double-count rows."""
        if self._checkpoint.exists():
            raise FileExistsError(f"{self.name} has already run in {self.zone.root}.")

    def catch_up(self) -> None:
        """Resume the job, process all available data and stop. Raise if a watermark dropped any rows."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        operators = (
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        if late_count := sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ):
            raise LateRowsError(
                f"{self.name} had to pass over {late_count} rows. They are in {self.late_table('*')}."
            )

    def _passed_micros(self, batch_id: int) -> int:
        """Return a batch's late-row cutoff in epoch microseconds: the watermark logged for the previous batch."""
        if batch_id == 1:
            return 0
        _, metadata_json, *_ = (
            (self._checkpoint / "offsets" / str(batch_id - 2)).read_text().splitlines()
        )
        return 1000 * json.loads(metadata_json)["batchWatermarkMs"]

    @property
    def _checkpoint(self) -> Location:
        return (
            Location(self.zone.spark.sparkContext, self.zone.root)
            / f"{self.name}.progress"
        )


def with_materialized_batch(zone: FolderStore, write: BatchWriter) -> BatchWriter:
    """Wrap ``write`` so that each micro-batch is materialized for reuse and empty batches are skipped.

    Otherwise, every action on a micro-batch would re-run its stateful operators. The materialized batch is
    read with the zone's session because adaptive query execution is disabled in the streaming session.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        path = new_scratch_path(zone.spark, "batch")
        if write_and_count(batch_df, lambda df: df.write.parquet(path)):
            write(zone.spark.read.schema(batch_df.schema).parquet(path), batch_id)

    return materialize_and_write
