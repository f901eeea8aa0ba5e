"""Skew-resistant window functions.

A window sorts each group in a single task, which fails when one group holds much or all of the
table. This module range-partitions such hot groups into slices, using boundaries sampled from their
rows. The window runs within each slice, and one summary row per slice carries state across slice
boundaries. If there are no hot groups, the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from starmart.operators.evaluation import select_once
from starmart.operators.skew import sample_hot_groups
from starmart.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

# Slice boundaries are serialized as JSON, which by default keeps only millisecond timestamp precision.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split hot groups into slices."""

    # Whether a row is in a hot group, and the row's sort key: a struct of its group hash and order columns.
    applies: Column
    place: Column
    # A sorted constant array of ``count`` boundary sort keys.
    points: Column
    count: int

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: 2n for rows after the nth boundary, 2n - 1 for rows equal to it, and 0 in unsliced groups."""
        sort_key = col("_place")
        index = col("_passed")
        initial_cols = (
            when(self.applies, self.place).alias("_place"),
            lit(0).alias("_passed"),
        )
        search_df = select_once(df, struct(*df.columns).alias("_row"), *initial_cols)
        # Binary search. Plain projections would be inlined, tripling the plan size at each step.
        for power in reversed(range(self.count.bit_length())):
            next_index = index + 2**power
            can_advance = get(self.points, next_index - 1) <= sort_key
            search_df = select_once(
                search_df,
                "_row",
                sort_key,
                when(can_advance, next_index).otherwise(index).alias("_passed"),
            )
        on_boundary = when(get(self.points, index - 1) == sort_key, 1).otherwise(0)
        return search_df.select("_row.*", (2 * index - on_boundary).alias("_slice"))


@dataclass(frozen=True)
class GroupOrdering:
    """A window partitioned by ``keys`` and sorted ascending by the ``order`` columns.

    Except for :meth:`with_rank`, the order columns must uniquely identify a row within its group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Build an ordering with boundaries sampled from ``df``. It is valid for any DataFrame with the same schema."""
        group_hash = xxhash64(*keys) if keys else lit(0)
        sort_key = struct(group_hash.alias("_group"), *order)
        hot_groups = sample_hot_groups(df, group_hash, to_json(sort_key, _JSON_OPTIONS))
        if not hot_groups:
            return cls(keys, order)
        sampled_keys = sorted(
            {sample for samples in hot_groups.values() for sample in samples}
        )
        boundary_schema = ArrayType(df.select(sort_key).schema[0].dataType)
        boundaries = sort_array(
            from_json(
                lit(f"[{','.join(sampled_keys)}]"), boundary_schema, _JSON_OPTIONS
            )
        )
        return cls(
            keys,
            order,
            SliceBoundaries(
                group_hash.isin(list(hot_groups)),
                sort_key,
                boundaries,
                len(sampled_keys),
            ),
        )

    def with_running_sum(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the running sum of ``value`` within each group, including the current row. Nulls count as 0."""
        amount = zeroifnull(value)
        sliced = self._with_carry(
            df,
            F.sum(amount),
            F.sum("_summary").over(_slice_window().rowsBetween(*_PRECEDING_FRAME)),
        )
        running_sum = F.sum(amount).over(
            self._window().rowsBetween(*_CUMULATIVE_FRAME)
        ) + zeroifnull("_carry")
        return sliced.select(*df.columns, running_sum.alias(output_col))

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a consecutive, 1-based row number within each group."""
        return self.with_running_sum(df, lit(1), output_col)

    def with_rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's rank within its group: one plus the number of rows that sort strictly before it."""
        sliced = self._with_carry(
            df,
            F.count("*"),
            F.sum("_summary").over(_slice_window().rowsBetween(*_PRECEDING_FRAME)),
        )
        # All rows in an odd-numbered slice are tied, so they get the same rank even in different partitions.
        salted = sliced.withColumn(
            "_part", when(col("_slice") % 2 == 1, spark_partition_id())
        )
        rank = F.rank().over(self._window("_part")).cast("bigint") + zeroifnull(
            "_carry"
        )
        return salted.select(*df.columns, rank.alias(output_col))

    def with_last_before(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value_col`` from the group's preceding rows, like ``lag`` ignoring nulls."""
        carry = last("_summary", ignorenulls=True).over(
            _slice_window().rowsBetween(*_PRECEDING_FRAME)
        )
        sliced = self._with_carry(
            df, max_by(value_col, self._place_if_filled(value_col)), carry
        )
        last_in_slice = last(value_col, ignorenulls=True).over(
            self._window().rowsBetween(*_PRECEDING_FRAME)
        )
        return sliced.select(
            *df.columns, coalesce(last_in_slice, "_carry").alias(output_col)
        )

    def with_next(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add ``value_col`` from the group's next row, like ``lead``. The column must not contain nulls."""
        carry = lead("_summary").over(_slice_window())
        sliced = self._with_carry(
            df, min_by(value_col, self._place_if_filled(value_col)), carry
        )
        return sliced.select(
            *df.columns,
            coalesce(lead(value_col).over(self._window()), "_carry").alias(output_col),
        )

    def _with_carry(self, df: DataFrame, slice_agg: Column, carry: Column) -> DataFrame:
        """Add ``_slice`` and ``_carry``, a window function over the group's per-slice ``_summary`` aggregates."""
        if self.cuts is None:
            return df.withColumns({"_slice": lit(0), "_carry": lit(None)})
        group_key = struct(*self.keys) if self.keys else lit(0)
        hot_rows = self.cuts.with_slice(df.filter(self.cuts.applies)).withColumn(
            "_group", group_key
        )
        summaries = hot_rows.groupBy("_group", "_slice").agg(
            slice_agg.alias("_summary")
        )
        # Safe to broadcast: there is one row per slice, and the sample size bounds the number of slices.
        carry_df = materialize(
            summaries.select("_group", "_slice", carry.alias("_carry"))
        )
        sliced = self.cuts.with_slice(df).withColumn("_group", group_key)
        return sliced.join(broadcast(carry_df), ["_group", "_slice"], "left")

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        slice_cols = () if self.cuts is None else ("_slice", *extra_partition_cols)
        return Window.partitionBy(*self.keys, *slice_cols).orderBy(*self.order)

    def _place_if_filled(self, value_col: str) -> Column:
        return when(isnotnull(value_col), struct(*self.order))


def _slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
