"""Hot key detection and skew-aware aggregation."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, min_by, rand, struct, xxhash64

from starmart.session import shuffle_partitions

# Fraction of rows in the initial sample, which is subsampled before being collected.
SAMPLE_FRACTION = 0.01
SAMPLES_PER_PARTITION = 16
MAX_SAMPLE_ROWS = 2**14
# A key is hot if it has at least this fraction of the rows that an even shuffle would give each task.
HOT_KEY_TASK_FRACTION = 3 / 8
# Fewer samples than this may be noise, even if the table is so small that they are a large share of the sample.
MIN_HOT_KEY_SAMPLES = 3


def sample_hot_groups(
    df: DataFrame, group_key: Column, sample_value: Column | None = None
) -> dict[int | str, list]:
    """Map each hot ``group_key`` to the ``sample_value`` of each of its uniformly sampled rows.

    At most ``MAX_SAMPLE_ROWS`` rows are collected, regardless of table size. The output only guides
    partitioning, so an unrepresentative sample can affect performance but never correctness.
    """
    num_buckets = min(
        SAMPLES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SAMPLE_ROWS
    )
    payload = struct(group_key.alias("group"), lit(sample_value).alias("detail"))
    candidates = df.sample(SAMPLE_FRACTION, seed=1).select(
        payload.alias("drawn"), rand(seed=2**20).alias("lot")
    )
    sample_df = candidates.groupBy(floor(col("lot") * num_buckets)).agg(
        min_by("drawn", "lot").alias("drawn")
    )

    samples_by_key = defaultdict(list)
    for row in sample_df.select("drawn.*").collect():
        samples_by_key[row.group].append(row.detail)
    samples_per_task = (
        SAMPLES_PER_PARTITION * sum(map(len, samples_by_key.values())) / num_buckets
    )
    hot_threshold = max(MIN_HOT_KEY_SAMPLES, HOT_KEY_TASK_FRACTION * samples_per_task)
    return {
        key: samples
        for key, samples in samples_by_key.items()
        if len(samples) >= hot_threshold
    }


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``keys`` and apply ``aggregate``, in which every grouping must include those keys.

    Rows are shuffled once, before ``aggregate`` expands or regroups them, and each task aggregates only
    its own keys. Hot keys skip the repartition so that they are partially aggregated before being shuffled.
    """
    key_hash = xxhash64(*keys)
    num_partitions = shuffle_partitions(df.sparkSession)
    hot_keys = sample_hot_groups(df, key_hash)
    if not hot_keys:
        return aggregate(df.repartition(num_partitions, *keys))
    is_hot = key_hash.isin(list(hot_keys))
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *keys)).unionByName(
        aggregate(df.filter(is_hot))
    )
