"""Tests for encoding, decoding, token files and token counts, using the tokenizers library as the reference."""

import json
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, lit, unhex
from tokenizers import Tokenizer

from starmart.llm import bpe, tokenizer
from starmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starmart.llm.token_counts import LengthHistogram
from starmart.llm.token_files import list_shards, read_token_files, write_token_files
from starmart.llm.tokenizer import Encoder, TokenizerFile
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_token_ids,
    sort_rows,
    library,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows

REFERENCE_TOKENIZERS = {
    name: library(name) for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
}
ENCODERS = {
    name: Encoder(reference.to_str())
    for name, reference in REFERENCE_TOKENIZERS.items()
}
REFERENCE_BYTE_TOKENIZER = REFERENCE_TOKENIZERS[BYTE_TOKENIZER]
CODEC = bpe.ByteLevelCodec(ENCODERS[BYTE_TOKENIZER])

TEXT_FRAGMENTS = [
    *"  \n\t'!a1éΣ漢😀\xa0\x85\N{EM SPACE}\N{COMBINING ACUTE ACCENT}",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 40])
).map(lambda pair: pair[0] * pair[1])
TRICKY_TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=120).map("".join) | st.text(
    max_size=40
)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXTS, max_size=4))
def test_cached_encoding_matches_reference(name, texts):
    assert encode_texts(ENCODERS[name], texts) == [
        get_token_ids(REFERENCE_TOKENIZERS[name], text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_PIECES", 20)
    encoder = Encoder(REFERENCE_BYTE_TOKENIZER.to_str())
    for seed, n_words in enumerate([5, 100, 5, 10, 100, 3]):
        text = generate_text(seed, n_words, vocabulary=40)
        assert encode_texts(encoder, [text]) == [
            get_token_ids(REFERENCE_BYTE_TOKENIZER, text)
        ]


def test_tokenizer_with_multiword_tokens_encodes_full_text_without_truncation():
    config = json.loads(REFERENCE_BYTE_TOKENIZER.to_str())
    config["added_tokens"].append(
        config["added_tokens"][0] | {"id": 50257, "content": "two words"}
    )
    custom_tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "just two words and more"
    expected = get_token_ids(custom_tokenizer, text)
    custom_tokenizer.enable_truncation(2)
    assert 50257 in expected and encode_texts(
        Encoder(custom_tokenizer.to_str()), [text]
    ) == [expected]


@settings(max_examples=300, deadline=None, database=None)
@given(text=TRICKY_TEXTS.filter(bool), seed=st.integers(0, 99))
def test_concatenating_arbitrary_splits_matches_full_text_encoding(text, seed):
    boundaries = sorted(
        {0, len(text), *random.Random(seed).choices(range(len(text)), k=1 + seed % 6)}
    )
    leaves = [
        np.array(get_token_ids(REFERENCE_BYTE_TOKENIZER, text[start:end]), np.uint32)
        for start, end in pairwise(boundaries)
    ]
    assert CODEC.concatenate(leaves).tolist() == get_token_ids(
        REFERENCE_BYTE_TOKENIZER, text
    )


@pytest.mark.parametrize("leaf_bytes", [700, bpe.LEAF_BYTES])
def test_edge_case_and_long_unsplittable_texts_round_trip(spark, leaf_bytes):
    unsplittable_texts = [
        "a" * 40_001,
        "ab" * 9_001,
        " " * 20_003,
        "漢字" * 9_000,
        generate_text(9, 6_000).replace(" ", ""),
        "7" * 33_333,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(unsplittable_texts, 200),
        (200, unsplittable_texts[0]),
        (None, "<|endoftext|>" * 3_001),
    ]
    tokenizer_file = TokenizerFile.load(spark, BYTE_TOKENIZER)
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file,
        carry=("doc_id", "tree", "ids"),
        leaf_bytes=leaf_bytes,
    )
    decoded_df = bpe.decode(encoded_df, tokenizer_file, carry=tuple(encoded_df.columns))
    assert decoded_df.columns == ["doc_id", "tree", "n_tokens", "ids", "text"]
    expected = (
        (doc_id, get_token_ids(REFERENCE_BYTE_TOKENIZER, text), text or "")
        for doc_id, text in rows
    )
    assert sorted_rows(decoded_df) == sort_rows(
        (doc_id, "own tree", len(ids), ids, text) for doc_id, ids, text in expected
    )


def test_decoding_edge_case_ids_matches_reference(spark):
    id_lists = [
        [],
        [50256, 13],
        [8582, 246],
        [8582],
        [60_000, 13],
        *([n, n + 1, 220] for n in range(90, 256, 7)),
    ]
    encoded_df = create_literal_table(
        spark,
        [*enumerate(id_lists), (-1, None), (-2, [13, None, -4])],
        "doc_id long, ids array<int>",
    )
    expected = [
        (-2, "."),
        (-1, ""),
        *enumerate(
            REFERENCE_BYTE_TOKENIZER.decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
    ]
    assert (
        sorted_rows(bpe.decode(encoded_df, TokenizerFile.load(spark, BYTE_TOKENIZER)))
        == expected
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61ff62")).cast("string").alias("text")
    )
    actual = bpe.encode(docs, TokenizerFile.load(spark, BYTE_TOKENIZER)).first()
    assert actual.ids == get_token_ids(
        REFERENCE_BYTE_TOKENIZER, "a\N{REPLACEMENT CHARACTER}b"
    )


def test_tree_concatenation_requires_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), TokenizerFile.load(spark, WORD_TOKENIZER))


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_ids_in_order_and_can_be_memory_mapped(
    spark, configure, tmp_path, end_id, id_type
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 20)) for n in range(300, 340)),
    ]
    output_dir = tmp_path / "to ken%s"
    tokenizer_file = TokenizerFile.load(spark, WORD_TOKENIZER)
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file,
        str(output_dir),
        end_id,
    )
    # Simulate an orphaned file from a task on a lost executor.
    (output_dir / "part-000000-lost.bin").write_bytes(b"junk")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*get_token_ids(REFERENCE_TOKENIZERS[WORD_TOKENIZER], text), end_id])
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (n for n, _ in rows), key=lambda n: (n is None, n)
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )

    shards = sorted(list_shards(spark, str(output_dir)).collect())
    assert len(shards) > 3
    for shard in shards:
        ids, offsets = np.memmap(output_dir / f"{shard.name}.bin", id_type), np.memmap(
            output_dir / f"{shard.name}.idx", "<u8"
        )
        shard_rows = actual[shard.doc_base : shard.doc_base + shard.n_docs]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            row.ids for row in shard_rows
        ]
        assert shard_rows[0].start == shard.token_base


def test_token_files_reject_overwrite_and_detect_corruption(spark, tmp_path):
    docs = documents(spark, [(1, "some text")])
    tokenizer_file = TokenizerFile.load(spark, WORD_TOKENIZER)
    write_token_files(docs, tokenizer_file, str(tmp_path), 1)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, tokenizer_file, str(tmp_path), 1)
    next(tmp_path.glob("*.bin")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="that the manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()


def test_histogram_computes_totals_quantiles_and_truncated_totals(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 50 * 3)) for n in range(200, 378)),
    ]
    lengths = sorted(
        len(get_token_ids(REFERENCE_BYTE_TOKENIZER, text)) for _, text in rows
    )
    histogram = LengthHistogram.of(
        with_conflicting_columns(documents(spark, rows)),
        TokenizerFile.load(spark, BYTE_TOKENIZER),
    )
    assert (histogram.total_docs, histogram.total_tokens) == (200, sum(lengths))

    report = histogram.report().collect()
    assert {row.n_tokens: row.n_docs for row in report} == Counter(lengths)
    for row in report:
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / 200
    assert histogram.quantiles([0, 0.07, 0.5, 0.501, 1]) == [
        lengths[index] for index in (0, 13, 99, 100, 199)
    ]
    limits = [0, 1, 63, 64, 65, 500, 2048, 10**9]
    assert histogram.truncated_totals(limits) == [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]


def test_limit_below_min_length_truncates_all_documents(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS[-3:]))
    assert LengthHistogram.of(
        docs, TokenizerFile.load(spark, BYTE_TOKENIZER)
    ).truncated_totals([2]) == [6]


def test_empty_tables(spark, tmp_path):
    docs = documents(spark, [])
    tokenizer_file = TokenizerFile.load(spark, BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file).collect() == []
    write_token_files(docs, tokenizer_file, str(tmp_path), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    histogram = LengthHistogram.of(docs, tokenizer_file)
    assert histogram.report().collect() == []
    assert (histogram.quantiles([0.5]), histogram.truncated_totals([8])) == (
        [None],
        [0],
    )
