"""Scratch storage that is shared by all executors and survives executor loss.

Each application creates its own directory under ``spark.checkpoint.dir``, which is deleted
when the application exits. Jobs with no configured output location also write their tables
here, so they act as trial runs.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.filesystem import Location
from starmart.sources.writes import write_and_count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to the system temp directory."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused scratch path."""
    return f"{_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data created in the block. Use for steps that persist their output elsewhere."""
    with Location(spark.sparkContext, _current_folder(spark)).temporary_child(
        "step"
    ) as step_dir:
        token = _step_folder.set(step_dir.path)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read the result back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. Unlike a checkpoint,
    the result is compressed, supports column pruning and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``step`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        result_df = step()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` ``rows`` and also return the row count, without a second scan."""
    path = new_scratch_path(rows.sparkSession, "rows")
    row_count = write_and_count(rows, lambda df: df.write.parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count


def _current_folder(spark: SparkSession) -> str:
    return _step_folder.get() or _application_folder(
        spark.sparkContext, get_shared_folder(spark)
    )


@cache
def _application_folder(context: SparkContext, parent: str) -> str:
    return Location(context, parent).child_until_exit("starmart").path
