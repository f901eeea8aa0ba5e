"""Distributed prefix sums over groups of any size, for sort keys that can be bucketed evenly without sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def with_exclusive_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    band: Column,
    **value_cols: Column
) -> DataFrame:
    """Add a column per entry in ``value_cols``, holding its sum over the preceding rows with the same ``keys``.

    ``band`` assigns rows to range buckets and must be non-decreasing in ``order_by`` order. The band and keys
    must be non-null. Rows are sorted only within a band, and only the band totals are gathered in a single task.
    """
    banded = rows.withColumn("_band", band)
    band_window = (
        Window.partitionBy(*keys).orderBy("_band").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    row_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )

    totals = banded.groupBy(*keys, "_band").agg(
        *(F.sum(value).alias(name) for name, value in value_cols.items())
    )
    offsets = totals.withColumns(
        {name: zeroifnull(F.sum(name).over(band_window)) for name in value_cols}
    )
    sums = {
        name: col(name) + zeroifnull(F.sum(value).over(row_window))
        for name, value in value_cols.items()
    }
    # The window already requires a shuffle by band, so broadcasting the offsets would save nothing.
    return (
        banded.join(offsets.hint("merge"), [*keys, "_band"])
        .withColumns(sums)
        .select(*rows.columns, *value_cols)
    )
