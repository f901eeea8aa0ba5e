"""End-to-end tests for the queries and the corpus pipeline."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, create_map, lit

import corpus_pipeline
from starmart.llm import queries
from starmart.scratch import materialize
from starmart.sources.literals import create_literal_table
from starmart.sql_checks import get_validation_sql
from tests.llm.corpus import (
    documents,
    get_token_ids,
    library,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, sorted_rows, sample_dir


def read_documents(data_dir: str) -> list[tuple]:
    return sorted_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.web_archive_round_trip,
        queries.near_duplicate_components,
        queries.host_quality_verdicts,
    ],
)
def test_query_matches_validation_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_tables}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(get_validation_sql(query)).to_arrow_table()
    assert_same_table(query(spark, sample_tables), expected)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_tables):
    tokenizer = library(queries.BYTE_TOKENIZER)
    expected = []
    for doc_id, text in read_documents(sample_tables):
        token_ids = get_token_ids(tokenizer, text)
        contents = (
            np.array(token_ids, "<u4"),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert sorted_rows(queries.bpe_round_trip(spark, sample_tables)) == expected


def test_token_file_checksums_match_reference_tokenizer(spark, sample_tables):
    tokenizer, (doc_ids, texts) = library(queries.WORD_TOKENIZER), zip(
        *read_documents(sample_tables)
    )
    token_ids = [
        np.array([*get_token_ids(tokenizer, text), 1], "<u4") for text in texts
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert sorted_rows(queries.token_file_round_trip(spark, sample_tables)) == list(
        expected
    )


def test_recall_on_sample_embeddings(spark):
    table = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    query_mask = ids % 20 == 0
    scores = np.where(
        ids[query_mask, None] == ids, -np.inf, vectors[query_mask] @ vectors.T
    )
    expected = {
        (query_id, vec_id)
        for query_id, top_ids in zip(ids[query_mask], ids[np.argsort(-scores)[:, :20]])
        for vec_id in top_ids
    }
    actual = sorted_rows(
        queries.find_nearest_embeddings(spark, sample_dir("sf0.1")).select(
            "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, tmp_path):
    # Made-up words stand in for toxic terms.
    clean = [(n, generate_text(n, 120), "abc"[n % 3]) for n in range(1000, 1240)]
    toxic = [
        (n, f"{generate_text(n, 100)} blorp zwack", "a") for n in range(2000, 2040)
    ]
    duplicates = [(3000, clean[0][1], "b"), (3001, f"{clean[1][1]} again", None)]
    edge_cases = [(*row, None) for row in make_edge_case_rows()]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean,
                *toxic,
                *duplicates,
                *edge_cases,
                (4000, "the same words " * 40, "a"),
            ],
        )
    )
    labels = [(row[0], int(row in toxic)) for row in (clean + toxic)[::2]]
    create_literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    columns = docs_df.columns
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns and docs_df.first()["row"] == "own row"
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert id_counts[0] - id_counts[1] == Counter([*range(14), None, 4000])
    assert id_counts[1] - id_counts[2] == Counter(range(2000, 2040))
    assert id_counts[2] - id_counts[3] == Counter([102, 3000, 3001])
    word_counts = Counter()
    for doc_id, _, source in clean:
        word_counts[source] += 120 * id_counts[4][doc_id]
    assert max(id_counts[4].values()) == 3 and word_counts["a"] / word_counts[
        "b"
    ] == pytest.approx(5 / 2, rel=0.02)
    assert id_counts[5] == id_counts[4]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 4, 4, 5]),
        ("toxicity", [None, None, 1, 2, 3, 4, 4, 5]),
        ("near_duplicates", [None, 1, 2, 3, 4, 5]),
        ("source_mixing", [None, 3, 4, 4, 5]),
        ("bpe_encoding", [None, None, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, "short"),
        *[(4, generate_text(4, 60))] * 2,
        (None, generate_text(4, 60)),
    ]
    # Pad the corpus to 200,000 words so that it fills the mixture's blocks exactly.
    docs_df = with_conflicting_columns(
        documents(
            spark, [(*row, None) for row in [*rows, (5, generate_text(5, 199_819))]]
        )
    )
    docs_df = docs_df.withColumns(
        {"lang": lit(None), "Size": create_map(lit("a"), array(lit(1.5)))}
    )
    create_literal_table(
        spark, [(None, 1), (4, None)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
