"""Exact quantiles of amounts, for groups of any size.

Spark's exact ``percentile`` collects all of a group's values in one task. Here a first pass builds
a fine-grained histogram to find the few buckets that contain the quantiles. A second pass counts rows
per distinct amount in only those buckets. Both passes use partial aggregation before the shuffle.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, signum, when, zeroifnull

from starmart.functions.predicates import any_of
from starmart.operators.joins import lookup
from starmart.scratch import materialize

# Log-scale buckets are about 2% wide, so fewer than 4,000 of them cover all amounts of up to 16 digits.
BUCKET_WIDTH = 0.02


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    probabilities: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with its ``group_size`` and one decimal quantile column per named probability.

    The quantile at p of n sorted values lies at position 1 + p(n - 1), interpolated linearly. Probabilities
    are passed as decimal strings, such as ``"0.25"``, to avoid rounding. Inputs must not be null.
    """
    bucketed = df.select(*keys, amount_col, _band(col(amount_col)).alias("_band"))
    buckets = materialize(
        _find_quantile_buckets(bucketed, keys, list(probabilities.values()))
    )
    value_counts = (
        lookup(bucketed, buckets, [*keys, "_band"], "inner")
        .groupBy(*buckets.columns, amount_col)
        .count()
    )

    bucket_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(amount_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_below = col("_below") + zeroifnull(F.sum("count").over(bucket_window))
    # Repartition by the group keys so that the window and the final aggregation share one shuffle.
    ranked = value_counts.repartition(*keys).withColumn("_below", count_below)
    quantiles = (
        _interpolate_quantile(amount_col, p).alias(name)
        for name, p in probabilities.items()
    )
    return ranked.groupBy(*keys, "group_size").agg(*quantiles)


def _band(amount: Column) -> Column:
    value = amount.cast("double")
    return (signum(value) * log1p(F.abs(value)) / BUCKET_WIDTH).cast("int")


def _find_quantile_buckets(
    bucketed: DataFrame, keys: Sequence[str], probabilities: Sequence[str]
) -> DataFrame:
    """Return the buckets needed for the quantiles, with ``group_size`` and the count of lower rows as ``_below``."""
    window = Window.partitionBy(*keys)
    bucket_size = col("count")
    count_below = col("_below")
    buckets = (
        bucketed.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "_below": F.sum(bucket_size).over(window.orderBy("_band"))
                - bucket_size,
                "group_size": F.sum(bucket_size).over(window),
            }
        )
    )
    contains_quantile = (
        (_index(p) > count_below - 1) & (_index(p) < count_below + bucket_size)
        for p in probabilities
    )
    return buckets.filter(any_of(contains_quantile)).drop("count")


def _index(probability: str) -> Column:
    """Return the 0-based fractional index of a quantile in its sorted group."""
    return lit(Decimal(probability)) * (col("group_size") - 1)


def _interpolate_quantile(amount_col: str, probability: str) -> Column:
    index = _index(probability)
    count_below = col("_below")
    lower = F.max(when(count_below <= index, col(amount_col)))
    upper = F.max(when(count_below - 1 < index, col(amount_col)))
    scale = max(1, -Decimal(probability).as_tuple().exponent)
    return lower + (index % 1).cast(f"decimal({scale},{scale})") * (upper - lower)
