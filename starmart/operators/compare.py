"""Comparing and summarising tables, to show that nothing was lost or changed on the way."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DecimalType, StructField

from starmart.functions.aggregates import total
from starmart.schemas import TOTAL


class ReconciliationError(RuntimeError):
    """Rows or amounts went missing between two tables."""


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of all tables, aligned by column name. A column that a table lacks is null in its rows."""
    return reduce(
        lambda above, below: above.unionByName(below, allowMissingColumns=True), tables
    )


def control_totals(rows: DataFrame) -> DataFrame:
    """One row per column, from a single pass: ``row_count``, ``filled`` and, for decimals, ``total``."""

    def figures(column: StructField) -> Column:
        amount = (
            total(column.name)
            if isinstance(column.dataType, DecimalType)
            else lit(None).cast(TOTAL)
        )
        return struct(
            lit(column.name).alias("column_name"),
            count("*").alias("row_count"),
            count(column.name).alias("filled"),
            amount.alias("total"),
        )

    return rows.agg(array(*map(figures, rows.schema)).alias("columns")).select(
        inline("columns")
    )


def compare_copies(
    source: DataFrame, copy: DataFrame, report_by: Sequence[str]
) -> DataFrame:
    """Where two keyless tables differ, comparing whole rows, with nulls equal and repeats counted.

    Gives ``source_rows``, ``copy_rows``, ``missing_rows`` and ``surplus_rows`` for each value of the
    ``report_by`` columns that has a difference. Counting both sides in one grouping needs no join.
    """
    tagged = stack(
        [
            source.withColumn("_in_source", lit(True)),
            copy.withColumn("_in_source", lit(False)),
        ]
    )
    counts = tagged.groupBy(*source.columns).agg(
        count_if("_in_source").alias("source_rows"),
        count_if(~col("_in_source")).alias("copy_rows"),
    )
    shortfall = col("source_rows") - col("copy_rows")
    report = counts.groupBy(*report_by).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("copy_rows").alias("copy_rows"),
        F.sum(greatest(shortfall, lit(0))).alias("missing_rows"),
        F.sum(greatest(-shortfall, lit(0))).alias("surplus_rows"),
    )
    return report.filter(col("missing_rows") + col("surplus_rows") > 0)
