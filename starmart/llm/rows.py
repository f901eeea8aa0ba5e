"""Shared input and output helpers for the operators.

Each row is a separate document, even if its id is null or duplicated. Operators read only the specified
columns. Passthrough columns, listed in ``carry``, are packed into one struct to avoid name collisions with
intermediate columns, and are restored ahead of the result columns. A result column replaces a passthrough
column of the same name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from starmart.scratch import materialize, materialize_step
from starmart.session import default_settings

PASSTHROUGH_COLUMN = "_carried"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it so dots are not parsed as nested fields."""
    return col("`{}`".format(name.replace("`", "``")))


def sanitize_text(name: str) -> Column:
    """Return the column as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit("")).alias("text")


def pack_passthrough(col_names: Sequence[str]) -> Column:
    return struct(*map(column, col_names)).alias(PASSTHROUGH_COLUMN)


def unpack_passthrough(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the passthrough columns, followed by ``result_cols``."""
    col_names = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(PASSTHROUGH_COLUMN)[name].alias(name) for name in col_names), *result_cols
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its shuffle files immediately."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def store_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` like :func:`store`, and also clean up its intermediate tables."""
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_step(spark, step)
