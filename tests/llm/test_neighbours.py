"""Test the one-bit quantized index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.neighbours import CONFIDENCE, BitCodeIndex, Quantizer
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def test_estimates_are_unbiased_and_upper_bounds_hold_and_prune_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 1, (3000, 48)) * rng.uniform(0.5, 2, (3000, 1))
    queries = rng.normal(size=(40, 48))
    quantizer = Quantizer(vectors.mean(axis=0), 256, seed=0)
    block = pa.table(
        quantizer.encode(pa.array(vectors.tolist())),
        names=["vector", "code", "scale", "error"],
    )
    estimates, bounds = (
        np.array(list(quantizer.upper_bounds(queries, block, confidence)))
        for confidence in (0, CONFIDENCE)
    )
    exact_scores = queries @ vectors.T
    assert len(block["code"][0].as_py()) == 32
    assert np.polyfit(exact_scores.ravel(), estimates.ravel(), 1)[0] == pytest.approx(
        1, abs=0.02
    )
    assert 0.985 < (bounds >= exact_scores).mean() < 1
    assert (bounds >= np.sort(exact_scores)[:, -20, None]).mean() < 0.1


def test_recall_across_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        (rng.normal(size=(3000, 32)) * rng.uniform(0.8, 1.2, (3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_literal_table(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    ).repartition(3)
    neighbours_df = BitCodeIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), 20, block_rows=(60, 700)
    )

    results = np.array(sorted_rows(neighbours_df)).reshape(150, 20, 4)
    hits = 0
    for query_id, result in zip(range(0, 3000, 20), results):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ids = result[:, 2].astype(int)
        scores[query_id] = -np.inf
        expected_ids = np.argsort(-scores, kind="stable")[:20]
        assert result[:, 1].tolist() == list(range(1, 21)) and result[
            :, 3
        ] == pytest.approx(scores[ids], rel=1e-12)
        assert query_id % 3 or ids.tolist() == expected_ids.tolist()
        hits += len(set(ids) & set(expected_ids))
    assert hits / 3000 > 0.99


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [-(2.0**100), 0.0, 5.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_literal_table(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
            EMBEDDING_SCHEMA,
        )
    )
    neighbours_df = BitCodeIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 1 OR vec_id > 9 OR vec_id IS NULL"), 20
    )
    assert sorted_rows(neighbours_df) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 3, 3.0),
        (1, 4, 4, -(2.0**100)),
    ]


def test_no_queries_or_no_candidates(spark):
    empty_df = create_literal_table(spark, [], EMBEDDING_SCHEMA)
    single_row_df = create_literal_table(spark, [(0, [1.0])], EMBEDDING_SCHEMA)
    assert BitCodeIndex.build(empty_df).search(single_row_df, 3).collect() == []
    index = BitCodeIndex.build(single_row_df)
    assert (
        index.search(empty_df, 3).collect()
        == index.search(single_row_df, 3).collect()
        == []
    )
