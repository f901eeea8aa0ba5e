"""Test quality metrics against a pure Python reference and host filtering against hand-computed results."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.host_quality import BetaPrior, QualityResults, extract_host, measure
from starmart.llm.words import WORD
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    word,
)
from tests.support import sorted_rows


def compute_expected_metrics(text: str | None) -> tuple:
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaaA   \n\n\r\x0b\x1c\xa0#|é😀", max_size=80), min_size=1, max_size=5
    )
)
def test_metrics_match_reference_implementation(texts):
    assert list(zip(*measure(pa.array(["skipped", *texts])[1:]))) == [
        compute_expected_metrics(text) for text in texts
    ]


def test_edge_case_rows_and_threshold_boundaries(spark):
    def make_text(n_words: int, n_repeated: int) -> str:
        passage = range(n_repeated // 2)
        return " ".join(
            map(word, [*passage, *range(100, 100 + n_words - n_repeated), *passage])
        )

    rows = [
        *make_edge_case_rows(),
        (200, make_text(49, 0)),
        (201, make_text(50, 0)),
        (202, make_text(100, 50)),
        (203, make_text(99, 50)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = QualityResults.of(docs_df, carry=tuple(docs_df.columns))
    metrics_df = results.documents().select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sorted_rows(metrics_df) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert (
        results.kept().columns == docs_df.columns
        and results.kept().first()["kept"] == "own kept"
    )
    assert [row[0] for row in sorted_rows(results.kept())] == [
        None,
        -5,
        100,
        101,
        101,
        102,
        102,
        201,
        202,
    ]


def test_beta_prior_matches_moments_of_host_failure_rates(spark):
    # Rates 0.1 and 0.5 have a variance of 0.08, or 8/21 of the maximum. Sampling noise explains 1/10 of the maximum.
    prior = BetaPrior.fit(
        create_literal_table(spark, [(10, 1), (10, 5)], "n_docs long, n_failed long")
    )
    assert (prior.mean, prior.strength) == pytest.approx(
        (0.3, 0.9 / (8 / 21 - 0.1) - 1)
    )


def test_drops_low_quality_host_but_keeps_host_with_few_documents(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    host_stats = {f"good{n}": (20, n % 3) for n in range(30)}
    host_stats |= {"hot": (400, 20), "spam": (40, 36), "tiny": (1, 1), None: (9, 8)}
    texts = [generate_text(1, 60), generate_text(1, 60).replace(" ", "# ")]
    rows = [
        (n, texts[n < n_failed], host)
        for host, (n_docs, n_failed) in host_stats.items()
        for n in range(n_docs)
    ]
    results = QualityResults.of(documents(spark, rows))
    assert [row.host for row in results.hosts().filter("NOT host_kept").collect()] == [
        "spam"
    ]
    retained_counts = Counter(row.source for row in results.kept().collect())
    assert retained_counts == {
        host: n_docs for host, (n_docs, _) in host_stats.items() if host != "spam"
    }


def test_extracts_host_from_url(spark):
    urls_df = create_literal_table(
        spark,
        [("https://WWW.Example.com:80/a",), ("not a url",), (None,)],
        "url string",
    )
    assert sorted_rows(urls_df.select(extract_host("url"))) == [
        (None,),
        (None,),
        ("example.com",),
    ]


def test_empty_table(spark):
    results = QualityResults.of(documents(spark, []))
    assert results.documents().collect() == results.hosts().collect() == []
