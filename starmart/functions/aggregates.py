"""Aggregate expressions and arithmetic helpers. All aggregates use partial aggregation before the shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, try_divide, when

from starmart.schemas import TOTAL_TYPE


def total(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def sum_columns(col_names: Iterable[str]) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(col_name).alias(col_name) for col_name in col_names]


def first_non_null(col_name: str, order_by: Column | str) -> Column:
    """Return the first non-null value ordered by ``order_by``. Spark's ``first`` is non-deterministic."""
    sort_key = col(order_by) if isinstance(order_by, str) else order_by
    return min_by(col_name, when(col(col_name).isNotNull(), sort_key))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would lose precision."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
