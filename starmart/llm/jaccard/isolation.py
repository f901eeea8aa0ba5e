"""Find isolated documents, whose frequency-sorted prefix contains only shingles that no other row has.

These documents cannot match any other and make up most of a corpus. Finding them requires counting every
shingle of every document, so the shuffle uses a compact encoding: each slice of texts emits each distinct
shingle once, as six bytes, to a bucket chosen by the shingle's hash. Even a shingle that occurs in a third
of all rows is therefore shuffled only once per slice. Buckets report only the shingles they receive more than once.

Within a bucket, shingles are identified by 32-bit fingerprints. A collision makes a unique shingle look
shared, which at worst sends a document through the join unnecessarily.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, octet_length, zeroifnull

from starmart.llm.arrays import from_binary, get_parent_indices, to_binary
from starmart.llm.rows import store
from starmart.llm.tasks import MAX_SLICE_ROWS, Columns, map_partitions, slice_batches
from starmart.llm.words import compute_shingle_hashes
from starmart.session import shuffle_partitions

ROW_KEY = ("id_hash", "text_hash")
TEXT_BYTES_PER_BUCKET = 16 << 20

_FINGERPRINT_DTYPE = np.dtype("<u4")
# Index within the slice of the only row containing a shingle, or an out-of-range sentinel if several rows do.
_ROW_INDEX_DTYPE = np.dtype("<u2")
_MULTIPLE_ROWS_SENTINEL = MAX_SLICE_ROWS
# Per-text statistics for a slice. ``n_lone`` counts the shingles unique to that text within the slice.
_TEXT_STATS_DTYPE = np.dtype(
    [(name, "<i8") for name in (*ROW_KEY, "n_shingles", "n_lone")]
)


def find_isolated_rows(df: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the ``ROW_KEY`` and ``n_shingles`` of rows whose ``text`` shares too few shingles to have a match."""
    text_bytes = df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    buckets = max(
        shuffle_partitions(df.sparkSession), ceil(text_bytes / TEXT_BYTES_PER_BUCKET)
    )
    schema = "slice binary, bucket int, marks binary, holders binary, texts binary"
    # Materialize so that both branches below see the same slice ids, even if tasks are retried.
    bucketed = store(
        map_partitions(
            df.select(*ROW_KEY, "text"),
            partial(_bucket_shingles, width, buckets),
            schema,
        )
    )

    fingerprints = (
        bucketed.filter(isnotnull("bucket"))
        .drop("texts")
        .repartitionById(buckets, "bucket")
    )
    shared_shingles = fingerprints.groupBy("bucket").applyInArrow(
        _find_shared_shingles, "slice binary, holders binary"
    )
    slice_stats = bucketed.filter(isnull("bucket")).select("slice", "texts")

    def select_isolated(stats_table: pa.Table, shared_table: pa.Table) -> pa.Table:
        text_stats = from_binary(stats_table["texts"], _TEXT_STATS_DTYPE)[0]
        n_cross_slice = np.bincount(
            from_binary(shared_table["holders"], _ROW_INDEX_DTYPE)[0],
            minlength=len(text_stats),
        )
        n_shared = text_stats["n_shingles"] - text_stats["n_lone"] + n_cross_slice
        isolated = text_stats[
            n_shared * threshold.denominator
            < text_stats["n_shingles"] * threshold.numerator
        ]
        return pa.table({name: isolated[name] for name in (*ROW_KEY, "n_shingles")})

    by_slice = slice_stats.groupBy("slice").cogroup(shared_shingles.groupBy("slice"))
    return by_slice.applyInArrow(
        select_isolated, "id_hash long, text_hash long, n_shingles long"
    )


def _bucket_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each slice, yield one row of text statistics and one row of packed shingles per non-empty bucket."""
    for batch_slice in slice_batches(batches, "text"):
        shingles, offsets = compute_shingle_hashes(batch_slice["text"], width)
        sort_order = np.argsort(shingles)
        distinct, run_offsets = _run_length_encode(shingles[sort_order])
        row_indices = np.where(
            np.diff(run_offsets) > 1,
            _MULTIPLE_ROWS_SENTINEL,
            get_parent_indices(np.diff(offsets))[sort_order[run_offsets[:-1]]],
        )

        slice_id = uuid4().bytes
        n_unique = np.bincount(row_indices, minlength=len(batch_slice))[
            : len(batch_slice)
        ]
        text_stats = np.rec.fromarrays(
            [*(batch_slice[key] for key in ROW_KEY), np.diff(offsets), n_unique],
            dtype=_TEXT_STATS_DTYPE,
        )
        yield [[slice_id], [None], [None], [None], [text_stats.tobytes()]]

        bucket_ids, bucket_offsets = _run_length_encode(
            (distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        )
        packed = (
            to_binary(distinct.astype(_FINGERPRINT_DTYPE), bucket_offsets),
            to_binary(row_indices.astype(_ROW_INDEX_DTYPE), bucket_offsets),
        )
        yield [
            [slice_id] * len(bucket_ids),
            bucket_ids,
            *packed,
            [None] * len(bucket_ids),
        ]


def _find_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return, per slice, the row index of each shingle that is unique in that slice but also occurs in another."""
    (fingerprints, offsets), (row_indices, _) = from_binary(
        bucket["marks"], _FINGERPRINT_DTYPE
    ), from_binary(bucket["holders"], _ROW_INDEX_DTYPE)
    # Packing each fingerprint with its position and sorting is several times faster than argsort.
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << np.uint64(32)
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    counts = np.diff(_run_length_encode(sorted_keys >> np.uint64(32))[1])
    shared_positions = np.sort(
        sorted_keys[np.repeat(counts > 1, counts)].astype(np.uint32)
    )
    shared_positions = shared_positions[
        row_indices[shared_positions] != _MULTIPLE_ROWS_SENTINEL
    ]
    slice_offsets = np.searchsorted(shared_positions, offsets)
    return pa.table(
        {
            "slice": bucket["slice"],
            "holders": to_binary(row_indices[shared_positions], slice_offsets),
        }
    ).filter(np.diff(slice_offsets) > 0)


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    run_offsets = np.flatnonzero(is_boundary)
    return sorted_values[run_offsets[:-1]], run_offsets
