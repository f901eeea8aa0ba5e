"""Window helpers for time series with at most one row per key and fiscal year.

Aggregate to that grain first. Each window partition then holds one row per year, regardless of how
many source records a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, row_number, when

YEAR_COLUMN = "fiscal_year"


def year_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by fiscal year."""
    return Window.partitionBy(*keys).orderBy(YEAR_COLUMN)


def previous_year_value(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the key's value for the immediately preceding year, or null if that year is missing."""
    return _value_at_year_offset(value, keys, -1)


def next_year_value(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the key's value for the immediately following year, or null if that year is missing."""
    return _value_at_year_offset(value, keys, 1)


def aggregate_consecutive_years(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key and maximal run of consecutive years, with ``first_year`` and ``last_year``."""
    # Gaps and islands: the year minus the row number is constant within a run.
    run_id = col(YEAR_COLUMN).cast("bigint") - row_number().over(year_window(keys))
    runs = df.withColumn("_run", run_id).groupBy(*keys, "_run")
    return runs.agg(
        F.min(YEAR_COLUMN).alias("first_year"),
        F.max(YEAR_COLUMN).alias("last_year"),
        *aggregates
    ).drop("_run")


def _value_at_year_offset(
    value: Column | str, keys: Sequence[str], offset: int
) -> Column:
    window = year_window(keys)
    is_adjacent = (
        lead(YEAR_COLUMN, offset).over(window)
        == col(YEAR_COLUMN).cast("bigint") + offset
    )
    return when(is_adjacent, lead(value, offset).over(window))
