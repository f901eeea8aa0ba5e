"""Test source mixing against reference implementations of apportionment and iterative budget redistribution."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm.mixing import (
    Mixture,
    MixtureConfig,
    weights_by_source,
    round_robin_weights,
)
from starmart.llm.queries import default_mixture_config
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if scale * uncapped[source] > 3 * sizes[source]
            }
        ):
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def make_skewed_rows() -> list[tuple]:
    sources = ["hot"] * 6 + ["B", "a", "é", "\N{REPLACEMENT CHARACTER}", "😀", None]
    rows = [(n, generate_text(n, n % 90), sources[n % 12]) for n in range(1000, 1300)]
    return [
        *rows,
        *((*row, "odd") for row in make_edge_case_rows()),
        (1, "only four small words", "A"),
        (2, None, "void"),
    ]


def test_redistributes_excess_budget_and_meets_targets(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = make_skewed_rows()
    mixture = Mixture.of(
        with_conflicting_columns(documents(spark, rows)),
        default_mixture_config(),
        carry=("doc_id", "source", "size"),
    )
    actual = mixture.documents().collect()
    assert list(actual[0].asDict()) == [
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "taken",
    ]
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(doc_sizes)

    source_names = sorted(
        {row[2] for row in rows}, key=lambda name: (name is None, name)
    )
    sizes = {
        name: sum(size for _, source, size in doc_sizes if source == name)
        for name in source_names
    }
    targets = compute_expected_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)}
    )
    assert targets["A"] == 12 and targets["void"] == 0
    for name in source_names:
        source_rows = [row for row in actual if row.source == name]
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(float(targets[name]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= mixture.block_size
            == 1
        )
        epochs = [Fraction(row.taken, row.size) for row in source_rows if row.size]
        assert not epochs or (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(e.denominator > 1 for e in epochs) <= 1
        )


def test_quotas_match_sainte_lague_apportionment_and_spans_fill_all_blocks(spark):
    weights = {"a": 5, "b": 2, "c": 2, "d": 1}
    rows = [(n, generate_text(n, 10 + n % 7), "abcde"[n % 5]) for n in range(100)]
    config = MixtureConfig(
        weights_by_source(weights), budget_share=0.8, block_size=9, blocks_per_shard=7
    )
    mixture = Mixture.of(documents(spark, rows), config, carry=("doc_id", "source"))

    allocated = Counter()
    expected = Counter()
    n_blocks = round(0.8 * sum(10 + n % 7 for n in range(100)) / 9)
    for block_index in range(n_blocks):
        selected_source = max(
            weights,
            key=lambda source: Fraction(weights[source], 2 * allocated[source] + 1),
        )
        allocated[selected_source] += 1
        expected[block_index // 7, selected_source] += 1
    assert {
        (shard, source): count for shard, source, count in mixture.quotas().collect()
    } == expected

    position, word_counts = 0, Counter()
    for span in sorted(mixture.spans().collect(), key=lambda span: span.position):
        assert (
            span.position == position
            and 0 <= span.start < span.start + span.length <= 10 + span.doc_id % 7
        )
        position += span.length
        word_counts[span.shard, span.source] += span.length
    assert word_counts == {key: 9 * count for key, count in expected.items()}


@pytest.mark.parametrize(("large", "block_size"), [(2_000, 1), (230_000, 88)])
def test_small_sources_meet_targets_regardless_of_corpus_size(spark, large, block_size):
    doc_sizes = [
        *[("large", large)] * 100,
        ("a", 25),
        ("b", 25),
        ("b", 25),
        ("c", 1),
        ("d", 30),
        *[("light", 10)] * 50,
    ]
    docs_df = create_literal_table(
        spark,
        [(n, *row) for n, row in enumerate(doc_sizes)],
        "doc_id long, source string, words long",
    )
    # The target for "light" is limited by its low weight; the other small sources are limited by the epoch cap.
    config = MixtureConfig(weights_by_source({"light": 30 / (100 * large)}, others=1))
    mixture = Mixture.of(docs_df, config, size=col("words"), carry=("source",))
    assert mixture.block_size == block_size

    sampled_words = dict(mixture.documents().groupBy("source").sum("taken").collect())
    assert (
        abs(sum(sampled_words.values()) - sum(n_words for _, n_words in doc_sizes))
        <= block_size / 2
    )
    assert sampled_words == {
        "a": 75,
        "b": 150,
        "c": 3,
        "d": 90,
        "light": 30,
        "large": sampled_words["large"],
    }
    doc_counts = Counter(row.source for row in mixture.whole_documents().collect())
    assert doc_counts == {"a": 3, "b": 6, "c": 3, "d": 3, "light": 3, "large": 100}

    position = 0
    for span in sorted(mixture.spans().select("position", "length").collect()):
        assert span.position == position and span.length > 0
        position += span.length
    assert position == sum(sampled_words.values())


def test_document_sampling_depends_on_seed_not_partitioning(spark):
    rows = [(n, "x", "ab"[n % 2]) for n in range(80)]

    def sample_documents(n_partitions: int, seed: int) -> list[tuple]:
        docs_df = with_conflicting_columns(documents(spark, rows, n_partitions))
        config = MixtureConfig(round_robin_weights(3, 1), seed=seed)
        mixture = Mixture.of(
            docs_df, config, size=lit(10), carry=tuple(docs_df.columns)
        )
        assert mixture.whole_documents().columns == docs_df.columns
        return sorted_rows(mixture.whole_documents())

    baseline = sample_documents(2, seed=0)
    assert baseline == sample_documents(7, seed=0) != sample_documents(2, seed=1)
    repeat_counts = Counter((row[2], count) for row, count in Counter(baseline).items())
    assert repeat_counts == {("a", 1): 20, ("a", 2): 20, ("b", 1): 20}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (None, " ", "a")]])
def test_corpus_without_words_yields_empty_sample(spark, rows):
    mixture = Mixture.of(documents(spark, rows), default_mixture_config())
    assert [row[1:] for row in sorted_rows(mixture.documents())] == [
        (0, 0, 0.0, 0)
    ] * len(rows)
    assert mixture.whole_documents().isEmpty()
