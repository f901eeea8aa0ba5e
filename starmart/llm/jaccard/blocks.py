"""Generate candidate block pairs from distinct shingle sets. Runs entirely in the JVM.

The shingles of each set are sorted by ascending frequency. Sets are grouped into families by prefix and
packed into blocks of bounded size, which are then joined on their prefix shingles.

When only connected components are needed, most pairs in a large near-duplicate cluster can be skipped.
Each member is compared with one representative, the hub. Members that match the hub are already connected,
so their blocks are only paired with blocks outside that hub. This makes the cost linear in the cluster size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmart.llm.rows import store
from starmart.operators.evaluation import select_once
from starmart.operators.joins import lookup

# Limits on the average block size within a family. Individual blocks may exceed them.
MAX_SETS_PER_BLOCK = 256
MAX_SHINGLES_PER_BLOCK = 2**17

# Safe as a sentinel because set numbers are never negative.
NO_HUB = -1


def sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's shared ``shingles`` by ascending frequency and assign the set a ``family``.

    Sets with no shared shingle in their prefix are dropped. The family key is the first prefix shingle that is
    at least half as frequent as the last. This skips rare shingles that two members of a large near-duplicate
    cluster share by chance, so most of the cluster gets the same key.
    """
    postings = sets.select("set_no", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    shared = lookup(
        postings, store(counts.filter(col("frequency") > 1)), ["shingle"], "inner"
    )
    entries = sort_array(collect_list(struct("frequency", "shingle"))).alias("entries")
    sorted_sets = sets.select("set_no", "copies", "size").join(
        shared.groupBy("set_no").agg(entries), "set_no"
    )
    # Evaluate these arrays once; otherwise the optimized plan rebuilds them for every prefix shingle.
    array_cols = (
        col("entries.shingle").alias("shingles"),
        col("entries.frequency").alias("frequencies"),
    )
    sorted_sets = select_once(sorted_sets, "set_no", "copies", "size", *array_cols)

    prefix_length = _prefix_length(threshold)
    rare_frequencies = F.filter(
        F.slice("frequencies", 1, prefix_length),
        lambda freq: 2 * freq < get("frequencies", prefix_length - 1),
    )
    return sorted_sets.filter(prefix_length > 0).withColumn(
        "family", get("shingles", size(rare_frequencies))
    )


def find_hub_links(
    sorted_sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return verified links from a ``set_no`` to its ``hub``, at most one per set.

    Each family that needs more than one block picks as its hub the member with the most high-frequency shingles
    and the fewest rare ones. Edits can split a near-duplicate cluster across families, so a hub also covers the
    families keyed by its other prefix shingles. The hub of the largest family takes precedence.
    """
    n_frequent = size("shingles") - array_position("shingles", col("family")) + 1
    representative = max_by("set_no", struct(2 * n_frequent - col("size"), "set_no"))
    families = sorted_sets.groupBy("family").agg(
        _required_block_count(block_sets),
        count("*").alias("n_sets"),
        representative.alias("set_no"),
    )
    hub_ids = store(families.filter(col("parts") > 1).select("set_no", "n_sets"))
    hubs = store(
        lookup(
            sorted_sets.select("set_no", "size", "shingles"),
            hub_ids,
            ["set_no"],
            "inner",
        )
    )

    hub_candidates = hubs.select(
        "set_no", "n_sets", explode(_prefix(threshold)).alias("family")
    )
    family_hubs = store(
        hub_candidates.groupBy("family").agg(
            max_by("set_no", struct("n_sets", "set_no")).alias("hub")
        )
    )
    hub_sets = hubs.select("set_no", "size", "shingles").toDF(
        "hub", "hub_size", "hub_shingles"
    )
    members = lookup(
        sorted_sets.select("set_no", "size", "shingles", "family"),
        family_hubs,
        ["family"],
        "inner",
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    matches_hub = col("hub_size") <= _max_match_size(overlap, threshold)
    return (
        lookup(members, hub_sets, ["hub"], "inner")
        .filter(matches_hub)
        .select("set_no", "hub")
    )


def pack_into_blocks(
    sorted_sets: DataFrame, block_sets: int, hub_links: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``block`` with its ``sets`` and their common ``hub``, if any.

    Sets are grouped by hub, or by family if they have none. Oversized groups are hashed across multiple blocks.
    """
    with_hubs = (
        sorted_sets.withColumn("hub", lit(None))
        if hub_links is None
        else lookup(sorted_sets, hub_links, ["set_no"])
    )
    hub = coalesce("hub", lit(NO_HUB)).cast("long")
    family = when(isnull("hub"), col("family")).otherwise(0)
    with_hubs = with_hubs.withColumns({"hub": hub, "family": family})
    group_keys = ["hub", "family"]
    oversized_groups = store(
        with_hubs.groupBy(*group_keys)
        .agg(_required_block_count(block_sets))
        .filter(col("parts") > 1)
    )
    block_id = xxhash64(*group_keys, pmod(xxhash64("set_no"), "parts")).alias("block")
    sets = collect_list(
        struct("set_no", "copies", "size", "shingles", "frequencies")
    ).alias("sets")
    return (
        lookup(with_hubs, oversized_groups, group_keys)
        .groupBy(block_id, "hub")
        .agg(sets)
    )


def find_candidate_block_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``left`` and ``right`` sets of each block pair that may contain a match.

    ``right`` is null for comparisons within one block. Sets with the same hub are never paired.
    """
    sets = blocks.select("block", "hub", inline("sets"))
    prefix = posexplode(_prefix(threshold)).alias("place", "shingle")
    postings = sets.select(
        "block", "hub", "size", size("shingles").cast("long").alias("n_shared"), prefix
    )
    # Positional filter: if this is the first common shingle, the overlap cannot exceed the rest of the set, which
    # bounds the size of any match. At the first position this reduces to the length filter.
    max_match_size = _max_match_size(col("n_shared") - col("place"), threshold)
    bounds = store(
        postings.groupBy("shingle", "block", "hub").agg(
            F.min("size"), F.max(max_match_size).alias("reach")
        )
    )
    left, right = (
        bounds.toDF("shingle", side, f"{side}_hub", f"{side}_size", f"{side}_reach")
        for side in ("one", "other")
    )

    # Look up the other hubs for each shingle first, so the join never generates pairs within the same hub.
    shingle_hubs = store(
        right.filter(col("other_hub") != NO_HUB)
        .select("shingle", "other_hub")
        .distinct()
    )
    hub_probes = lookup(left, shingle_hubs, ["shingle"], "inner").filter(
        "one_hub < other_hub"
    )
    no_hub_probes = left.filter(col("one_hub") == NO_HUB).withColumn(
        "other_hub", col("one_hub")
    )
    joined = lookup(
        hub_probes.unionByName(no_hub_probes), right, ["shingle", "other_hub"], "inner"
    )
    candidates = joined.filter(
        "(one_hub < other_hub OR one < other) AND one_size <= other_reach AND other_size <= one_reach"
    )

    cross_block = candidates.select("one", "other").distinct()
    block_contents = blocks.select("block", "sets")
    cross_block = cross_block.join(block_contents.toDF("one", "left"), "one").join(
        block_contents.toDF("other", "right"), "other"
    )
    within_block = blocks.filter((col("hub") == NO_HUB) & (size("sets") > 1)).select(
        col("sets").alias("left")
    )
    return cross_block.select("left", "right").unionByName(
        within_block, allowMissingColumns=True
    )


def _required_block_count(block_sets: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of sets needs."""
    return ceil(
        greatest(count("*") / block_sets, F.sum("size") / MAX_SHINGLES_PER_BLOCK)
    ).alias("parts")


def _max_match_size(overlap: Column, threshold: Fraction) -> Column:
    """Return the largest size another set can have and still match this one with the given overlap."""
    return _integer_divide(
        overlap * (threshold.numerator + threshold.denominator), threshold.numerator
    ) - col("size")


def _prefix(threshold: Fraction) -> Column:
    return F.slice("shingles", 1, _prefix_length(threshold))


def _prefix_length(threshold: Fraction) -> Column:
    """Return the number of shared ``shingles`` in a set's prefix."""
    min_overlap = _integer_divide(
        col("size") * threshold.numerator + threshold.denominator - 1,
        threshold.denominator,
    )
    return (size("shingles") - min_overlap + 1).cast("int")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
