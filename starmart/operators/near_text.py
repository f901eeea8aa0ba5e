"""Fuzzy string matching within an edit distance of 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)


def match_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of strings with a Levenshtein ``distance`` of at most 1.

    Each side must have distinct strings in its first column. Other columns are preserved, and column names
    must not overlap. Matching strings become equal after deleting at most one character from each, so an
    equi-join on deletion variants finds every match. Only strings within two edits share a variant, so the
    rows per join key are bounded by string length and alphabet size rather than by table size.
    """
    left_col = left.columns[0]
    right_col = right.columns[0]
    # Force a sort-merge join: Spark estimates the variants to be no larger than the input, and would
    # broadcast many times its threshold.
    joined = _hash_deletion_variants(left, "left_id").join(
        _hash_deletion_variants(right, "right_id").hint("merge"), "deletion"
    )
    # Identical strings match on every variant, so keep only their match on the unmodified string.
    is_candidate = (col("left_id") != col("right_id")) | (
        col("deletion") == col("left_id")
    )
    candidates = joined.filter(is_candidate).drop("deletion").distinct()
    distance = levenshtein(left_col, right_col, threshold=1)
    return (
        candidates.join(left.withColumn("left_id", xxhash64(left_col)), "left_id")
        .join(right.withColumn("right_id", xxhash64(right_col)), "right_id")
        .select(*left.columns, *right.columns, distance.alias("distance"))
        .filter(col("distance") >= 0)
    )


def _hash_deletion_variants(df: DataFrame, id_col: str) -> DataFrame:
    """Hash each string and its single-character deletions, so that only fixed-size hashes are shuffled."""
    text, position = col("_text"), col("place")

    def char_at(index: Column) -> Column:
        return substr(text, index, lit(1))

    # A common alias gives both sides of a self-join the same plan, so Spark can reuse the shuffle.
    texts = df.select(col(df.columns[0]).alias("_text")).withColumn(
        id_col, xxhash64(text)
    )
    # Deleting past the end yields the original string; a run of repeated characters needs only one deletion.
    positions = texts.withColumn("place", explode(sequence(lit(1), length(text) + 1)))
    run_starts = positions.filter(
        (position == 1) | (char_at(position) != char_at(position - 1))
    )
    return run_starts.select(
        id_col, xxhash64(overlay(text, lit(""), position, 1)).alias("deletion")
    )
