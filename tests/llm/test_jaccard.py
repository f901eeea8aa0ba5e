"""Test the Jaccard self-join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from starmart.llm.jaccard import blocks
from starmart.llm.jaccard.join import JaccardSelfJoin
from starmart.llm.jaccard.tiles import Tile
from starmart.llm.rows import store
from starmart.llm.words import WORD
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    word,
)
from tests.support import sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            n_links[i] += 1
            n_links[j] += 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            n_links,
        )
    )


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            word(rng.randrange(6))
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Return rows with a large near-duplicate cluster, an edit chain, exact duplicates and a widely shared passage."""
    rng = random.Random(1)
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base, rng, rng.randrange(5)) for _ in range(120)]
    chain = [generate_text("chain", 200)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts += (
        chain
        + [
            generate_text("copy", 40),
            generate_text("copy", 40).upper().replace(" ", "\n "),
        ]
        * 20
    )
    texts += [f"{passage} {generate_text(n, n % 25)}" for n in range(50)] + [
        generate_text(n, 12, vocabulary=2) for n in range(40)
    ]
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(),
        (103, apply_random_edits(generate_text("long", 30_000), rng, 200)),
        *enumerate(texts, 1000),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "broadcasts"),
    [(3, "0.9", True), (5, "0.8", False), (1, "0.5", True)],
)
def test_components_and_link_counts_match_brute_force(
    spark, configure, width, threshold, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m" if broadcasts else -1)
    rows = make_near_duplicate_corpus()
    join = JaccardSelfJoin.of(
        with_conflicting_columns(documents(spark, rows)),
        width=width,
        threshold=float(threshold),
        block_sets=16,
    )
    assert sorted_rows(join.components()) == brute_force_clusters(
        rows, width, threshold
    )


@pytest.mark.parametrize(
    ("width", "threshold", "broadcasts"), [(3, "0.9", True), (5, "0.8", False)]
)
def test_hub_deduplication_keeps_same_representatives_as_brute_force(
    spark, configure, width, threshold, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m" if broadcasts else -1)
    rows = list(enumerate(text for _, text in make_near_duplicate_corpus()))
    join = JaccardSelfJoin.of(
        documents(spark, rows), width=width, threshold=float(threshold), block_sets=3
    )
    representatives = sorted(
        {
            (component,)
            for _, _, component, _ in brute_force_clusters(rows, width, threshold)
        }
    )
    assert sorted_rows(join.deduplicated().select("doc_id")) == representatives


def test_candidate_pairs_exclude_sets_linked_to_same_hub(spark):
    """Set 0 is the original, and each near-duplicate replaces one shingle. Set 601 is similar only to set 600."""
    threshold = Fraction(4, 5)
    original = list(range(100))
    cluster = [
        original,
        *([-n, *original[: n % 100], *original[n % 100 + 1 :]] for n in range(1, 601)),
    ]
    rows = [
        (n, 1, 100, shingle_ids)
        for n, shingle_ids in enumerate(
            [*cluster, [*cluster[600][:89], *range(1000, 1011)]]
        )
    ]
    sets_df = create_literal_table(
        spark, rows, "set_no long, copies long, size long, shingles array<long>"
    )
    ordered_df = store(blocks.sort_shingles_by_frequency(sets_df, threshold))
    hub_links_df = store(blocks.find_hub_links(ordered_df, threshold, 20))
    assert sorted_rows(hub_links_df) == [(n, 0) for n in range(601)]

    block_pairs_df = blocks.find_candidate_block_pairs(
        store(blocks.pack_into_blocks(ordered_df, 20, hub_links_df)), threshold
    )
    pairs = sorted_rows(
        block_pairs_df.selectExpr("left.set_no AS one", "right.set_no AS other")
    )
    assert (
        len(pairs) <= 31
        and all(left == [601] for left, _ in pairs)
        and any(600 in right for _, right in pairs)
    )


def test_threshold_is_inclusive_and_deduplication_keeps_one_row_per_component(spark):
    ten_words = " ".join(map(word, range(10)))
    nine_words = ten_words.rsplit(" ", 1)[0]
    eight_words = ten_words.rsplit(" ", 2)[0]
    rows = [
        (7, ten_words),
        (3, nine_words),
        (9, ten_words.upper()),
        (None, nine_words),
        (5, eight_words),
        (5, eight_words),
    ]
    rows += [(1, None), (2, ""), (None, "x")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    join = JaccardSelfJoin.of(docs_df, width=1, threshold=0.9)
    assert sorted_rows(join.pairs()) == [(3, 7, 0.9)]
    assert sorted_rows(join.copies()) == [
        (None, 3),
        (3, 3),
        (5, 5),
        (5, 5),
        (7, 7),
        (9, 7),
    ]

    deduplicated_df = join.deduplicated()
    passthrough_values = tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df) == [
        (*row, "web", *passthrough_values)
        for row in [(None, "x"), (1, None), (2, ""), (3, nine_words), (5, eight_words)]
    ]


@pytest.mark.parametrize("seed", range(30))
def test_tile_emits_each_similar_pair_exactly_once(seed):
    rng = random.Random(seed)
    threshold = Fraction(rng.randint(4, 10), 10)
    frequency = {shingle: rng.randint(2, 5) for shingle in range(-9, 9)}
    sets = []
    for set_no in range(40):
        shingle_ids = sorted(
            rng.sample(sorted(frequency), rng.randint(1, 18)),
            key=lambda s: (frequency[s], s),
        )
        size = len(shingle_ids) + rng.choice([0, 0, 1])
        counts = [frequency[shingle] for shingle in shingle_ids]
        sets.append(
            {
                "set_no": set_no,
                "copies": 1,
                "size": size,
                "shingles": shingle_ids,
                "frequencies": counts,
            }
        )

    def find_pairs(left: list, right: list | None) -> list[tuple]:
        tile = Tile(pa.array(left), right and pa.array(right), threshold)
        set_nos = tile.set_nos
        return [
            (set_nos[i], set_nos[j], overlap)
            for i, *matches in tile.links()
            for j, overlap in zip(*matches)
        ]

    overlaps = (
        (a, b, len(set(a["shingles"]) & set(b["shingles"])))
        for a, b in combinations(sets, 2)
    )
    expected = [
        (a["set_no"], b["set_no"], n)
        for a, b, n in overlaps
        if n >= threshold * (a["size"] + b["size"] - n)
    ]
    assert (
        sorted(
            find_pairs(sets[:15], None)
            + find_pairs(sets[15:], None)
            + find_pairs(sets[:15], sets[15:])
        )
        == expected
    )


def test_long_near_duplicates_are_compared_without_truncation(spark):
    body = generate_text("body", 300_000)
    suffix = generate_text("ending", 100_000)
    rows = [
        (1, f"{body} {suffix}"),
        (2, f"one word more {body} {suffix}"),
        (3, f"{body} {suffix[::-1]}"),
    ]
    components_df = (
        JaccardSelfJoin.of(documents(spark, rows)).components().drop("n_shingles")
    )
    assert sorted_rows(components_df) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_empty_table(spark):
    join = JaccardSelfJoin.of(documents(spark, []))
    assert (
        join.components().collect()
        == join.pairs().collect()
        == join.deduplicated().collect()
        == []
    )
