"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks. Runs entirely in the JVM.

1. Compute each source's target size: its weighted share of the budget, capped at a maximum number of epochs.
2. Concatenate each source's documents in a seeded order, once per epoch, and split them into fixed-size blocks.
   The last block may be partial: it ends with the last epoch, or at a target too small for the chosen block size.
3. Give a source's successive blocks a priority (``bid``) of its target divided by 1, 3, 5, ... The divisor is
   twice the block's midpoint, measured in blocks; a partial block uses its own midpoint. Output slots (``seat``)
   are allocated by descending priority, and consecutive slots form a shard. Every prefix of the shards is
   therefore itself a Sainte-Laguë apportionment, so the weights hold throughout the mixture.
4. Take one leading block of each source per allocated slot, and assign blocks to slots in a seeded random order.

No document is repeated until its source is exhausted, and at most one document per source is truncated.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil, floor
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullifzero,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.prefix_sums import with_exclusive_prefix_sums
from starmart.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    column,
    store,
    store_step,
    unpack_passthrough,
)
from starmart.llm.words import word_count
from starmart.operators.joins import lookup
from starmart.operators.ordered import GroupOrdering

MAX_BLOCK_SIZE = 2048
# The automatic block size is small enough for the smallest target to span this many blocks.
MIN_BLOCKS_PER_TARGET = 200
# It is increased if the block count would exceed both this total and the per-document limit below.
BLOCK_BUDGET = 2**18
BLOCKS_PER_DOCUMENT = 4

# Sorts by hash and by priority are split into 2**_BAND_BITS bands to avoid sorting a source in a single task.
_BAND_BITS = 12


def round_robin_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, ordering sources by code point with null last."""
    return get(
        array(*(lit(float(w)) for w in weights)),
        (col("source_no") % len(weights)).cast("int"),
    )


def weights_by_source(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to ``others`` for unlisted or null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, "source"), lit(float(others)))


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights, size budget and block layout of a mixture."""

    # Weight expression over the source name (``source``) and its sorted index (``source_no``). Null counts as 0.
    weight: Column
    # Mixture size as a fraction of the total size of all documents.
    budget_share: float = 1.0
    max_epochs: int = 3
    block_size: int | None = None
    blocks_per_shard: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget_share < 0
            or min(self.max_epochs, self.blocks_per_shard) < 1
            or (self.block_size or 0) < 0
        ):
            raise ValueError(
                "The budget must not be negative, and epochs, blocks and shards must be at least 1."
            )


@dataclass(frozen=True)
class Mixture:
    """An apportioned mixture of sources. Sizes are in words unless a custom size expression is given."""

    block_size: int
    _rows: DataFrame
    _sources: DataFrame
    _seats: DataFrame
    _spans: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        config: MixtureConfig,
        *,
        doc_id: str = "doc_id",
        source: str = "source",
        size: Column | None = None,
        carry: tuple[str, ...] = ("doc_id",),
    ) -> Self:
        """Build a mixture from all rows. ``size`` defaults to the word count of the full ``text``.

        Null is treated as a separate source. Zero-size rows (such as null or empty texts) and zero-weight sources
        are never sampled. Duplicate rows count separately. Priority ties are broken by source order, and the result
        is deterministic for the same rows and seed regardless of partitioning. Empty input gives an empty mixture.
        """
        size = (
            word_count(col("text").cast("string"))
            if size is None
            else greatest(size.cast("long"), lit(0))
        )
        df = docs.select(
            pack_passthrough(carry),
            monotonically_increasing_id().alias("row"),
            # Wrap the source in a struct to get a null-safe join key.
            struct(column(source).cast("string").alias("source")).alias("origin"),
            size.alias("size"),
            xxhash64(lit(config.seed), column(doc_id)).alias("lot"),
        )
        spark, df = docs.sparkSession, store(df)
        sources = store_step(
            spark, lambda: _with_targets(_summarize_sources(df, config), config)
        )
        block_size = config.block_size or _choose_block_size(sources)

        sources = sources.withColumn("supply", _source_capacity(config, block_size))
        n_sources, slot_total = sources.agg(
            count("*"), zeroifnull(F.sum(_source_slot_count(block_size)))
        ).first()
        df = lookup(df, sources.drop("source", "n_docs", "weight"), ["origin"], "inner")
        segments = store(
            _split_into_blocks(df, config.max_epochs, block_size, n_sources)
        )
        slots = store(
            _allocate_slots(
                segments,
                floor(2 * slot_total + 1) // 2,
                block_size,
                config.blocks_per_shard,
            )
        )
        sampled_blocks = _sample_blocks(slots, block_size, config.seed)
        spans = segments.join(sampled_blocks, ["source_no", "block"]).drop(
            "target", "filled"
        )
        return cls(block_size, df, sources, slots, spans)

    def documents(self) -> DataFrame:
        """Return each row's passthrough columns, ``size``, ``source_size``, source ``target`` and amount ``taken``."""
        return unpack_passthrough(
            self._with_taken(), "size", "source_size", "target", "taken"
        )

    def quotas(self) -> DataFrame:
        """Return the block count (``n_blocks``) per ``shard`` and ``source``."""
        quotas = self._seats.groupBy("shard", "source_no").agg(
            count("*").alias("n_blocks")
        )
        named_quotas = lookup(
            quotas, self._sources.select("source_no", "source"), ["source_no"]
        )
        return named_quotas.select("shard", "source", "n_blocks")

    def spans(self) -> DataFrame:
        """Return the mixture as spans: ``length`` words from document offset ``start``, at output ``position``.

        Each row also has the document's passthrough columns and its block's ``shard`` and slot (``seat``).
        """
        spans = self._spans.join(self._rows.select("row", PASSTHROUGH_COLUMN), "row")
        positioned_spans = spans.withColumn(
            "position", col("seat_position") + col("offset")
        )
        return unpack_passthrough(
            positioned_spans, "shard", "seat", "position", "start", "length"
        )

    def whole_documents(self) -> DataFrame:
        """Return each row's passthrough columns once per sampled copy, counting partial copies of at least half."""
        sampled_df = self._with_taken().filter(col("taken") > 0)
        n_copies = F.round(try_divide("taken", "size")).cast("int")
        return unpack_passthrough(
            sampled_df.select(
                PASSTHROUGH_COLUMN, explode(array_repeat(lit(0), n_copies))
            )
        )

    def _with_taken(self) -> DataFrame:
        sampled_sizes = self._spans.groupBy("row").agg(F.sum("length").alias("taken"))
        return self._rows.join(sampled_sizes, "row", "left").withColumn(
            "taken", zeroifnull("taken")
        )


def _summarize_sources(df: DataFrame, config: MixtureConfig) -> DataFrame:
    totals = df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = store(
        totals.withColumns(
            {"source": col("origin.source"), "is_null": isnull("origin.source")}
        )
    )
    numbered = GroupOrdering.of(sources, [], ["is_null", "source"]).with_row_number(
        sources, "source_no"
    )
    numbered = numbered.withColumn("source_no", col("source_no") - 1).drop("is_null")
    return numbered.withColumn(
        "weight", greatest(config.weight.cast("double"), lit(0.0))
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess.

    Uses closed-form water-filling. Sources saturate in order of capacity per unit weight. Assuming that all
    sources before a given one are saturated yields a candidate level: remaining budget over remaining weight.
    The true level is the maximum of these candidates.
    """
    weight = col("weight")
    capacity = when(weight > 0, config.max_epochs * col("source_size")).otherwise(0)
    sources = store(
        sources.withColumn("fills_at", zeroifnull(try_divide(capacity, weight)))
    )
    total_size, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()

    ordering = GroupOrdering.of(sources, [], ["fills_at", "source_no"])
    running_sums = ordering.with_running_sum(
        ordering.with_running_sum(sources, capacity, "rooms"), weight, "weights"
    )
    remaining_budget = float(config.budget_share) * total_size - (
        col("rooms") - capacity
    )
    levels = when(
        weight > 0,
        try_divide(remaining_budget, total_weight - (col("weights") - weight)),
    )
    level = running_sums.agg(zeroifnull(F.max(levels))).first()[0]
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * level)
    ).drop("fills_at")


def _choose_block_size(sources: DataFrame) -> int:
    target = col("target")
    min_target, budget, n_docs = sources.agg(
        F.min(nullifzero(target)), F.sum(F.ceil(target)), F.sum("n_docs")
    ).first()
    if min_target is None:
        return MAX_BLOCK_SIZE
    min_block_size = ceil(budget / max(BLOCK_BUDGET, BLOCKS_PER_DOCUMENT * n_docs))
    return min(
        max(floor(min_target / MIN_BLOCKS_PER_TARGET), min_block_size), MAX_BLOCK_SIZE
    )


def _source_capacity(config: MixtureConfig, block_size: int) -> Column:
    """Return a source's size over all epochs, or just its target if the automatic block size is too coarse for it."""
    capacity = config.max_epochs * col("source_size")
    target = col("target")
    if config.block_size:
        return capacity
    return when(
        target < MIN_BLOCKS_PER_TARGET * block_size, F.round(target).cast("long")
    ).otherwise(capacity)


def _source_slot_count(block_size: int) -> Column:
    """Return a source's fractional slot count. A partial block adds a full slot if the target reaches its midpoint."""
    target = col("target")
    capacity = col("supply")
    remainder = capacity % block_size
    use_partial_block = (remainder > 0) & (target >= capacity - remainder / 2)
    return (
        least(target, capacity - remainder) / block_size + use_partial_block.cast("int")
    ).cast("decimal(38,12)")


def _split_into_blocks(
    df: DataFrame, max_epochs: int, block_size: int, n_sources: int
) -> DataFrame:
    """Split each ``row`` into segments at its source's ``block`` boundaries.

    A segment has ``length`` words, beginning at ``start`` in the document and at ``offset`` in the block.
    ``filled`` is the block's total word count.
    """
    df = df.filter((col("size") > 0) & (col("target") > 0)).drop(
        PASSTHROUGH_COLUMN, "origin"
    )
    df = df.withColumn("lot", xxhash64("lot", "size"))
    offsets = with_exclusive_prefix_sums(
        df, ["source_no"], ["lot", "row"], _hash_to_band("lot"), before=col("size")
    )

    # Rounding error is under one slot per source, so blocks further past the target can never be allocated a slot.
    max_block = F.ceil(col("target") / block_size) + n_sources - 1
    doc_starts = explode(
        array(
            *(col("before") + epoch * col("source_size") for epoch in range(max_epochs))
        )
    )
    doc_start = col("begin")
    doc_end = least(col("begin") + col("size"), "supply")
    first_block = F.floor(doc_start / block_size)
    last_block = least(F.floor((doc_end - 1) / block_size), max_block)
    segments = offsets.withColumn("begin", doc_starts).filter(
        (doc_start < doc_end) & (first_block <= last_block)
    )
    segments = segments.withColumn("block", explode(sequence(first_block, last_block)))

    block_start = col("block") * block_size
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + block_size)
    segment_cols = {
        "start": start - doc_start,
        "offset": start - block_start,
        "length": end - start,
    }
    block_length = least(col("supply") - block_start, lit(block_size)).alias("filled")
    return segments.withColumns(segment_cols).select(
        "source_no", "target", "block", block_length, "row", *segment_cols
    )


def _allocate_slots(
    segments: DataFrame, n_slots: int, block_size: int, blocks_per_shard: int
) -> DataFrame:
    """Return each slot (``seat``) with its ``shard``, position, size, source and index in that source (``turn``)."""
    priority = (col("target") / (2 * col("block") + col("filled") / block_size)).alias(
        "bid"
    )
    blocks = segments.filter(col("offset") == 0).select(
        "source_no", col("block").alias("turn"), "filled", priority
    )
    # The last slot's priority is about half the block size, and slot number is roughly proportional to 1 / priority.
    band = F.floor(least(block_size / 2 / col("bid"), lit(2.0)) * 2**_BAND_BITS)
    value_cols = {"seat": lit(1), "seat_position": col("filled")}
    ranked = with_exclusive_prefix_sums(
        blocks, [], [desc("bid"), "source_no"], band, **value_cols
    )
    shard = F.floor(col("seat") / blocks_per_shard).alias("shard")
    return ranked.filter(col("seat") < n_slots).select(
        "seat", shard, "seat_position", "filled", "source_no", "turn"
    )


def _sample_blocks(slots: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Sample a ``block`` for each slot from its source, without replacement. A partial block keeps its own slot."""
    sort_key = when(
        col("filled") == block_size, xxhash64(lit(seed), "source_no", "turn")
    ).otherwise(2**63 - 1)
    blocks = slots.select(
        "source_no", col("turn").alias("block"), sort_key.alias("lot")
    )
    sampled = with_exclusive_prefix_sums(
        blocks, ["source_no"], ["lot", "block"], _hash_to_band("lot"), turn=lit(1)
    )
    return sampled.join(slots, ["source_no", "turn"]).select(
        "source_no", "block", "shard", "seat", "seat_position"
    )


def _hash_to_band(hash_col: str) -> Column:
    return shiftright(hash_col, 64 - _BAND_BITS)
