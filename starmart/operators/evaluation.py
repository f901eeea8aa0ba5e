"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, evaluating each exactly once per row in a separate plan node.

    Spark inlines a projection's expressions into a downstream filter once per reference, and codegen fuses
    the two into one method that can grow too large for the JVM to compile. Neither happens across a generator,
    so each row is passed through one. This also blocks predicate pushdown and column pruning, so filter and
    prune first.
    """
    return rows.select(inline(array(struct(*columns))))
