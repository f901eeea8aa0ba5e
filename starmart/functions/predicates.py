"""Predicates for filtering rows."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def all_not_null(*col_names: str) -> Column:
    """Check whether all given columns are non-null. Unlike ``dropna``, this is pushed down to file scans."""
    return reduce(and_, map(isnotnull, col_names), lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one of the conditions is true."""
    return reduce(or_, conditions, lit(False))
