"""Batch retention for append-only staging tables, which otherwise grow by a full snapshot on every run.

Requires staging to be in a catalog database. The catalog manages the files and deletes them when a partition
is dropped, so the library itself never deletes files written by an earlier run.
"""

from pyspark.sql.functions import col, lit

from starmart.plans.star import Dimension, Star
from starmart.scratch import materialize, short_lived_scratch
from starmart.sources.stores import BATCH_ID, CatalogStore
from starmart.warehouse.promotion import get_latest_members


def prune_staging(star: Star, staging: CatalogStore, keep: int) -> dict[str, list[int]]:
    """Drop all but the latest ``keep`` batches of each star table, and return the dropped batch ids per table.

    Promoting a retained batch still yields the same dimension members. Members that would otherwise be lost
    are first carried forward into the oldest retained batch, and take on its batch id.
    """
    for dimension in star.dimensions:
        if 0 < keep < len(batch_ids := staging.batches(dimension.name)):
            _carry_forward_members(staging, dimension, batch_ids[-keep])
    return {table: prune_batches(staging, table, keep) for table in star.schemas}


def prune_batches(staging: CatalogStore, table: str, keep: int) -> list[int]:
    """Drop all but the latest ``keep`` batches of a staging table, and return the dropped batch ids.

    Each batch is a partition, so retained rows are never read or rewritten. Call this directly only for tables
    whose batches are full snapshots; :func:`prune_staging` also handles dimensions.
    """
    if keep < 1:
        raise ValueError("At least the newest batch must be kept.")
    expired_ids = staging.batches(table)[:-keep]
    for batch_id in expired_ids:
        staging.drop_batch(table, batch_id)
    return expired_ids


def _carry_forward_members(
    staging: CatalogStore, dimension: Dimension, batch_id: int
) -> None:
    """Append to a batch the members it inherits from earlier ones. Nothing is overwritten, so a failure loses no data."""
    staged_df = staging.read(dimension.name)
    members_df = get_latest_members(
        dimension, staged_df.filter(col(BATCH_ID) <= batch_id)
    )
    inherited_df = members_df.filter(col(BATCH_ID) < batch_id).withColumn(
        BATCH_ID, lit(batch_id)
    )
    with short_lived_scratch(staging.spark):
        staging.append(
            dimension.name, materialize(inherited_df.select(*staged_df.columns))
        )
