"""Approximate nearest neighbour search by inner product, using one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and encoded as sign bits. With a scale factor,
the inner product of a query and those signs gives an unbiased estimate of the true inner product, and a
second scalar bounds the error. A vector is scored exactly only if its estimate plus the error bound reaches
the k-th best exact score so far.

The queries and the index are both split into blocks, and each pair of blocks (a tile) is searched independently.
Nothing that grows with either side is broadcast. Blocks are assigned by row id, so duplicate vectors cause no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starmart.llm.arrays import from_binary, get_lengths, to_binary
from starmart.llm.rows import column, store
from starmart.llm.tasks import Columns, map_column, map_partitions, slice_batches
from starmart.scratch import materialize_and_count
from starmart.session import shuffle_partitions

# Low-dimensional vectors are projected up to this many dimensions, since the error scales as 1 / sqrt(code length).
MIN_CODE_BITS = 256
# Error bound in standard deviations. A true neighbour is missed only if it is underestimated by more than this.
CONFIDENCE = 2.5

# Target rows per block, reduced if a block would exceed BLOCK_VALUES vector components.
INDEX_BLOCK_ROWS = 16384
QUERY_BLOCK_ROWS = 2048
BLOCK_VALUES = 2**22
_MAX_ESTIMATES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centroid and a seeded rotation. Its size depends only on the dimensionality."""

    centroid: np.ndarray
    bits: int
    seed: int

    @property
    def rotation(self) -> np.ndarray:
        return _build_rotation_matrix(len(self.centroid), self.bits, self.seed)

    def encode(self, vectors: pa.ListArray) -> Columns:
        """Return the vectors with their packed ``code``, ``scale`` and standard ``error`` for a unit query."""
        rotated = (
            _to_matrix(vectors, len(self.centroid)) - self.centroid
        ) @ self.rotation
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms,
            l1_norms,
            out=np.zeros_like(squared_norms),
            where=l1_norms > 0,
        )
        error = np.sqrt(
            np.maximum(self.bits * scale**2 - squared_norms, 0) / (self.bits - 1)
        )
        codes = to_binary(
            np.packbits(rotated > 0), np.arange(len(vectors) + 1) * (self.bits // 8)
        )
        return [vectors, codes, scale, error]

    def upper_bounds(
        self, queries: np.ndarray, block: pa.Table, confidence: float
    ) -> Iterator[np.ndarray]:
        """Yield upper confidence bounds on each query's inner products with a block's vectors, from their codes."""
        signs = np.unpackbits(from_binary(block["code"])[0]).reshape(
            -1, self.bits
        ) * np.float32(2) - np.float32(1)
        scale = block["scale"].to_numpy()
        error_margin = confidence * block["error"].to_numpy()
        for batch in np.array_split(
            queries, ceil(len(queries) * len(signs) / _MAX_ESTIMATES_PER_BATCH)
        ):
            norms = np.linalg.norm(batch, axis=1, keepdims=True)
            unit_queries = np.divide(
                batch, norms, out=np.zeros_like(batch), where=norms > 0
            )
            estimates = (
                (unit_queries @ self.rotation).astype(np.float32) @ signs.T * scale
            )
            yield from (estimates + error_margin) * norms + (batch @ self.centroid)[
                :, None
            ]


@dataclass(frozen=True)
class BitCodeIndex:
    """Quantized vector index holding the ``id``, ``vector``, ``code``, ``scale`` and ``error`` of each valid row."""

    entries: DataFrame
    count: int
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        seed: int = 0,
    ) -> Self:
        """Build an index, skipping rows with a null id or a vector that is null, zero, or not all finite numbers.

        Shorter vectors are zero-padded, duplicate rows are indexed separately, and no other columns are read.
        """
        valid_df, count = materialize_and_count(
            _filter_valid_vectors(df, vec_id, vector)
        )
        centroid = _sum_vectors(valid_df.select("vector")) / max(count, 1)
        quantizer = Quantizer(
            centroid, max(MIN_CODE_BITS, 64 * ceil(len(centroid) / 64)), seed
        )
        encoded_schema = "vector array<double>, code binary, scale double, error double"
        return cls(
            store(map_column(valid_df, "vector", quantizer.encode, encoded_schema)),
            count,
            quantizer,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        confidence: float = CONFIDENCE,
        block_rows: tuple[int, int] = (QUERY_BLOCK_ROWS, INDEX_BLOCK_ROWS),
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the double-precision inner product of the original vectors, with ties going to the smaller
        id. Rows with the query's own id are excluded. Invalid queries are filtered out as in :meth:`build`, and
        duplicate queries each get their own results. The result is empty if there are no queries or candidates.
        """
        if k < 1:
            raise ValueError("At least one neighbour must be asked for.")
        query_df, n_queries = materialize_and_count(
            _filter_valid_vectors(queries, vec_id, vector)
        )
        max_rows = ceil(BLOCK_VALUES / self.quantizer.bits)
        n_query_blocks, n_index_blocks = (
            max(1, ceil(count / min(n_rows, max_rows)))
            for count, n_rows in zip((n_queries, self.count), block_rows)
        )
        keys = ("query_block", "index_block")
        # Tiles are compute-heavy for their size, so fix the partition count to stop Spark from coalescing them.
        n_tasks = shuffle_partitions(queries.sparkSession)
        left = query_df.withColumns(
            dict(
                zip(
                    keys,
                    (
                        _assign_block_id(n_query_blocks),
                        _explode_block_ids(n_index_blocks),
                    ),
                )
            )
        )
        right = self.entries.withColumns(
            dict(
                zip(
                    keys,
                    (
                        _explode_block_ids(n_query_blocks),
                        _assign_block_id(n_index_blocks),
                    ),
                )
            )
        )
        tiles = (
            left.repartition(n_tasks, *keys)
            .groupBy(*keys)
            .cogroup(right.repartition(n_tasks, *keys).groupBy(*keys))
        )

        search_tile = partial(_search_tile, self.quantizer, k, confidence)
        schema = "row long, query_id long, vec_id long, score double"
        candidates = tiles.applyInArrow(
            lambda query_block, index_block: search_tile(query_block, index_block),
            schema,
        )
        rank_window = Window.partitionBy("row").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        column(vec_id).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("row", monotonically_increasing_id())


def _sum_vectors(vectors: DataFrame) -> np.ndarray:
    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "vector"):
            sums = _to_matrix(batch["vector"], get_lengths(batch["vector"]).max()).sum(
                axis=0
            )
            yield [np.arange(len(sums)), sums]

    sums = (
        map_partitions(vectors, compute_partial_sums, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value"))
    )
    return np.array([value for _, value in sorted(sums.collect())], float)


def _assign_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("row"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


@lru_cache(maxsize=1)
def _build_rotation_matrix(dimensions: int, bits: int, seed: int) -> np.ndarray:
    """Build a random matrix with orthonormal rows that maps vectors into the code space."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))
    return (q * np.sign(np.diag(r))).T


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded or truncated to ``dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _search_tile(
    quantizer: Quantizer, k: int, confidence: float, asked: pa.Table, block: pa.Table
) -> pa.Table:
    """Return the top ``k`` matches in an index block for each query in ``asked``."""
    queries, vectors = (
        _to_matrix(table["vector"], len(quantizer.centroid)) for table in (asked, block)
    )
    query_ids = asked["id"].to_numpy()
    ids = block["id"].to_numpy()
    indices = np.full((len(queries), min(k, len(ids))), -1)
    scores = np.zeros((len(queries), min(k, len(ids))))
    for query_idx, bounds in enumerate(
        quantizer.upper_bounds(queries, block, confidence) if indices.size else ()
    ):
        candidates = np.flatnonzero(ids != query_ids[query_idx])
        if len(candidates) > k:
            bounds = bounds[candidates]
            top_by_bound = np.argpartition(bounds, -k)[-k:]
            rerank_mask = (
                bounds
                >= _dot_products(
                    vectors[candidates[top_by_bound]], queries[query_idx]
                ).min()
            )
            rerank_mask[top_by_bound] = True
            candidates = candidates[rerank_mask]
        exact_scores = _dot_products(vectors[candidates], queries[query_idx])
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        indices[query_idx, : len(top_k)], scores[query_idx, : len(top_k)] = (
            candidates[top_k],
            exact_scores[top_k],
        )
    query_idx = np.nonzero(indices >= 0)[0]
    match_mask = indices >= 0
    columns = [
        asked["row"].take(query_idx),
        query_ids[query_idx],
        ids[indices[match_mask]],
        scores[match_mask],
    ]
    return pa.table(columns, names=["row", "query_id", "vec_id", "score"])


def _dot_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute dot products, summing left to right so identical vectors score the same at any row position."""
    return np.cumsum(vectors * query, axis=1)[:, -1]
