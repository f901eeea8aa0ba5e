"""Validate a staged snapshot against the EDW so that an empty or partial load never overwrites existing pay data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit

from starmart.operators.compare import union_by_name
from starmart.plans.star import Star
from starmart.scratch import materialize, short_lived_scratch
from starmart.sources.stores import BATCH_ID, TableStore, with_batch_id
from starmart.warehouse.promotion import require_complete_batch

DECISIONS_TABLE = "promotion_decisions"


class LoadRejectedError(RuntimeError):
    """Raised when a load is rejected because it would remove rows from a warehouse."""


def admit(
    star: Star,
    staging: TableStore,
    edw: TableStore,
    batch_id: int,
    *,
    force: bool = False,
    keep_going: bool = False,
) -> bool:
    """Return whether a staged batch may be promoted, based on row counts per fact partition (e.g. fiscal year).

    The check fails if any partition has fewer rows in the batch than in the EDW; null counts as its own partition.
    The decision is recorded in staging, and the EDW is only read. A failing batch stays staged and raises
    :class:`LoadRejectedError`. Set ``keep_going`` to return False instead, or ``force`` to admit it anyway.
    """
    require_complete_batch(star, staging, batch_id)
    fact, is_staged = star.fact, isnotnull(BATCH_ID)
    staged_df = staging.read(fact.name, with_batch_id(fact.schema)).filter(
        col(BATCH_ID) == batch_id
    )
    counts_df = (
        union_by_name([staged_df, edw.read_or_empty(fact.name, fact.schema)])
        .groupBy(*fact.partition_by)
        .agg(
            count_if(is_staged).alias("staged_rows"),
            count_if(~is_staged).alias("edw_rows"),
        )
        .withColumn("is_short", col("staged_rows") < col("edw_rows"))
    )
    with short_lived_scratch(staging.spark):
        counts_df = materialize(counts_df)
        admitted = force or counts_df.filter("is_short").isEmpty()
        staging.write_batch(
            DECISIONS_TABLE, counts_df.withColumn("admitted", lit(admitted)), batch_id
        )
    if not (admitted or keep_going):
        raise LoadRejectedError(
            f"Batch {batch_id} has fewer rows than the EDW in places. See {DECISIONS_TABLE} in {staging}."
        )
    return admitted


def read_decisions(staging: TableStore) -> DataFrame:
    """Read ``staged_rows``, ``edw_rows``, ``is_short`` and ``admitted`` for each ``batch_id`` and partition."""
    return staging.read(DECISIONS_TABLE)
