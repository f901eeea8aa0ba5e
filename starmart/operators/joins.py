"""Skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from starmart.functions.predicates import all_not_null
from starmart.operators.ordered import GroupOrdering
from starmart.operators.skew import sample_hot_groups
from starmart.scratch import materialize
from starmart.session import broadcast_threshold, estimated_bytes, shuffle_partitions

# Maximum number of salt buckets per hot key.
MAX_SALTS = 2000
# Maximum size of a join key bitmap in 64-bit words, regardless of table size.
KEY_BITMAP_WORDS = 2**19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_up_to: int | None = None,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    The table is broadcast only if its size is within ``broadcast_up_to`` bytes, by default the session's
    broadcast threshold. Otherwise this falls back to :func:`salted_join`. Spark estimates an aggregate to
    be about as large as its input, so materialize one that is known to be much smaller.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys never match. When chaining lookups, pass
    the original input as ``keys_as_in`` so that hot key sampling does not recompute the earlier joins.
    """
    threshold = (
        broadcast_threshold(rows.sparkSession)
        if broadcast_up_to is None
        else broadcast_up_to
    )
    if estimated_bytes(table) <= threshold:
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, keys_as_in)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup` where few ``rows`` are expected to match. Both sides should be cheap to rescan.

    If the table is too large to broadcast, a bitmap of its hashed keys is broadcast as a pre-filter. Rows
    whose bit is not set cannot match and skip the shuffle; the rest are joined on the actual keys.
    """
    threshold = broadcast_threshold(rows.sparkSession)
    if threshold < 0 or estimated_bytes(table) <= threshold:
        return lookup(rows, table, keys, how)

    bit_index = pmod(_key_hash(rows, table, keys), lit(64 * KEY_BITMAP_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmap = materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    with_bitmap = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = bit_get("_bits", bit_offset).eqNullSafe(1)
    joined = lookup(
        with_bitmap.filter(may_match).drop(*bitmap.columns), table, keys, how
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        with_bitmap.filter(~may_match).drop(*bitmap.columns), allowMissingColumns=True
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` and replicates their ``table`` rows for each salt."""
    key_hash = _key_hash(rows, table, keys)
    hot_keys = sample_hot_groups(rows if keys_as_in is None else keys_as_in, key_hash)
    if not hot_keys:
        return rows.join(table, list(keys), how)

    is_hot = key_hash.isin(list(hot_keys))
    num_salts = salt_count(rows.sparkSession)
    # The salt must not depend on row order, which can change when a task is retried.
    hashable_cols = [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]
    salt = pmod(xxhash64(*hashable_cols, spark_partition_id()), lit(num_salts)).cast(
        "int"
    )
    # Null keys never match, so they can go to any partition.
    salted = rows.withColumn(
        "_salt", when(is_hot | ~all_not_null(*keys), salt).otherwise(0)
    )
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts per hot key: several per partition, since hashing assigns them unevenly."""
    return min(4 * shuffle_partitions(spark), MAX_SALTS)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id: str,
    history_id: str,
) -> DataFrame:
    """Join each row to the latest ``history`` record for its key at or before the row's ``time_col``.

    ``row_id`` and ``history_id`` name unique integer columns on their respective sides. Ties on time are
    broken by the highest id. The record's other columns are appended, and are null if there is no match.
    Both sides are unioned into one timeline per key, which avoids a many-to-many join.
    """
    payload_cols = [name for name in history.columns if name not in (*keys, time_col)]
    history_rows = history.filter(all_not_null(*keys, time_col)).select(
        *keys,
        time_col,
        lit(0).alias("_side"),
        col(history_id).alias("_id"),
        struct(*payload_cols).alias("_entry"),
    )
    probe_rows = rows.withColumns({"_side": lit(1), "_id": col(row_id)})
    timeline = probe_rows.unionByName(history_rows, allowMissingColumns=True)
    matched = GroupOrdering.of(
        timeline, keys, [time_col, "_side", "_id"]
    ).with_last_before(timeline, "_entry", "_match")
    return matched.filter(col("_side") == 1).select(*rows.columns, "_match.*")


def _key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    # Equal numbers of different widths hash differently, so cast the join keys to their common type first.
    key_schema = rows.select(*keys).union(table.select(*keys)).schema
    return xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
