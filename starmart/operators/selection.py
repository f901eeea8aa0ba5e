"""Row selection: deduplication by key, top N per group and first N overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from starmart.functions.predicates import all_not_null


def highest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value per non-null key. Prune unused columns first.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(df, keys, max_by(_payload_struct(df, keys), order_by))


def lowest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` value per non-null key. See :func:`highest_per_key`."""
    return _select_row_per_key(df, keys, min_by(_payload_struct(df, keys), order_by))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark pushes the row number limit down to each task before the shuffle, so a large group
    is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def head(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by a unique column, with a 1-based ``position``."""
    other_cols = [name for name in df.columns if name != order_by]
    top_rows = (
        df.orderBy(order_by)
        .limit(n)
        .agg(sort_array(collect_list(struct(order_by, *other_cols))).alias("rows"))
    )
    return top_rows.select(posexplode("rows")).select(
        (col("pos") + 1).alias("position"), "col.*"
    )


def _payload_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(row_agg.alias("_row"))
        .select(*keys, "_row.*")
    )
