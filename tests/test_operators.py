"""Test the generic operators against brute-force results, using skewed data where one key has a third of the rows."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from starmart.operators import joins
from starmart.operators.graphs import (
    connected_components,
    build_edges_by_shared_key,
    page_rank,
    shortest_paths,
)
from starmart.operators.joins import as_of_join, lookup, sparse_lookup
from starmart.operators.linear import MatrixVectorMultiplier, solve
from starmart.operators.near_text import match_within_one_edit
from starmart.operators.ordered import GroupOrdering
from starmart.operators.quantiles import compute_exact_quantiles
from starmart.operators.regression import fit_ridge, term
from starmart.operators.skew import repartition_and_aggregate
from starmart.scratch import materialize
from starmart.sources.literals import create_literal_table
from tests.support import sorted_rows

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a unique ``id``. A third of the keys are 0 and a sixth are null; most values are null."""
    rng = random.Random(1)
    keys = [0, 0, None, 1, 2, 3]
    rows = [
        (
            n,
            key if (key := rng.choice(keys)) != 3 else rng.randrange(500),
            rng.choice([None, None, rng.randint(-9, 9)]),
        )
        for n in rng.sample(range(10 * ROWS), ROWS)
    ]
    return create_literal_table(spark, rows, "id bigint, key int, value int")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_matches_builtin_join(spark, configure, skewed, how, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = create_literal_table(
        spark,
        [(0, "a"), (0, "b"), (None, "c"), (1, None), (77, "d")],
        "key int, label string",
    )
    assert sorted_rows(lookup(skewed, lookup_df, ["key"], how)) == sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_matches_builtin_join_despite_bitmap_collisions(
    spark, configure, monkeypatch, skewed, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    monkeypatch.setattr(joins, "KEY_BITMAP_WORDS", 2)
    lookup_df = create_literal_table(
        spark,
        [(0, "a"), (0, "b"), (None, "c"), (1, None), (77, "d")],
        "key bigint, label string",
    )
    assert sorted_rows(sparse_lookup(skewed, lookup_df, ["key"], how)) == sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_sparse_lookup_does_not_shuffle_unmatched_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(ROWS, numPartitions=1)
    lookup_df = spark.range(0, ROWS, 100).withColumn("label", lit("x"))
    assert largest_task_share(lookup(df, lookup_df, ["id"])) < 0.25
    assert largest_task_share(sparse_lookup(df, lookup_df, ["id"])) > 0.98


def test_repartition_and_aggregate_counts_hot_rare_and_null_keys_once(skewed):
    def aggregate(df):
        return (
            df.groupBy("key", "value")
            .count()
            .groupBy("key")
            .agg(F.max("count"), F.sum("count"))
        )

    assert sorted_rows(
        repartition_and_aggregate(skewed, ["key"], aggregate)
    ) == sorted_rows(aggregate(skewed))


def test_lookup_mitigates_skew_when_broadcast_is_disabled(spark, configure, skewed):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    lookup_df = spark.range(500).select(col("id").alias("key"), lit("x").alias("label"))
    joined_df = lookup(skewed, lookup_df, ["key"])
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.33
    assert largest_task_share(joined_df) < 0.25
    assert joined_df.filter("key IS NOT NULL AND label IS NULL").isEmpty()


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("partitions", [1, 8, 300])
def test_ordered_operators_match_window_functions(configure, skewed, keys, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    window = Window.partitionBy(*keys).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    ordering = GroupOrdering.of(skewed, keys, ["id"])
    assert ordering.cuts or partitions == 1
    for actual_df, expected_col in [
        (
            ordering.with_running_sum(skewed, col("value"), "x"),
            F.sum(zeroifnull("value")).over(window),
        ),
        (ordering.with_row_number(skewed, "x"), row_number().over(window)),
        (
            ordering.with_last_before(skewed, "value", "x"),
            last("value", ignorenulls=True).over(preceding),
        ),
        (ordering.with_next(skewed, "id", "x"), lead("id").over(window)),
    ]:
        assert sorted_rows(actual_df) == sorted_rows(
            skewed.withColumn("x", expected_col)
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_with_many_ties_matches_window_function(skewed, keys):
    actual_df = GroupOrdering.of(skewed, keys, ["value"]).with_rank(skewed, "x")
    assert sorted_rows(actual_df) == sorted_rows(
        skewed.withColumn(
            "x", F.rank().over(Window.partitionBy(*keys).orderBy("value"))
        )
    )


def test_rank_distributes_ties_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(0, 50_000, 1, 32).withColumn(
        "value", when(col("id") % 2 == 0, 7).otherwise(col("id"))
    )
    assert (
        largest_task_share(GroupOrdering.of(df, [], ["value"]).with_rank(df, "rank"))
        < 0.3
    )


def test_ordering_scales_to_thousands_of_range_boundaries(spark, configure):
    df = materialize(spark.range(1_000_000))
    configure("spark.sql.shuffle.partitions", 4000)
    ordering = GroupOrdering.of(df, [], ["id"])
    assert ordering.cuts.count > 5000
    configure("spark.sql.shuffle.partitions", 8)
    assert (
        ordering.with_row_number(df, "number").filter("number = id + 1").count()
        == 1_000_000
    )


def test_ordering_does_not_split_small_groups(spark):
    df = spark.range(50_000).withColumn("key", col("id") % 5000)
    assert GroupOrdering.of(df, ["key"], ["id"]).cuts is None


def test_with_last_before_forward_fills_across_all_null_ranges(spark):
    df = spark.range(ROWS).withColumn("value", when(col("id") == 3, "only"))
    filled_df = GroupOrdering.of(df, [], ["id"]).with_last_before(df, "value", "last")
    assert filled_df.filter("last = 'only'").count() == ROWS - 4


def test_row_number_distributes_large_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(50_000)
    assert (
        largest_task_share(
            GroupOrdering.of(df, [], ["id"]).with_row_number(df, "number")
        )
        < 0.3
    )


def test_as_of_join_selects_latest_entry_at_or_before_row_time(spark, skewed):
    rng = random.Random(2)
    entries = [(rng.choice([0, 0, 1, None]), rng.randint(-5, 9), n) for n in range(200)]
    df = skewed.filter("value IS NOT NULL")
    history_df = create_literal_table(
        spark, entries, "key int, value int, entry bigint"
    )

    def get_latest_entry(key, time):
        candidates = [
            (ts, entry)
            for entry_key, ts, entry in entries
            if key is not None and entry_key == key and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = [
        (n, key, time, get_latest_entry(key, time)) for n, key, time in sorted_rows(df)
    ]
    assert (
        sorted_rows(as_of_join(df, history_df, ["key"], "value", "id", "entry"))
        == expected
    )


def test_ranks_and_quantiles_are_exact_across_buckets(spark):
    rng = random.Random(3)
    groups = {
        1: [7],
        2: [-1, 1],
        3: [0] * 50 + [rng.randint(-3_000_000, 9_000_000) for _ in range(301)],
    }
    amounts = [
        (key, Decimal(value) / 100)
        for key, values in groups.items()
        for value in values
    ]
    df = create_literal_table(spark, amounts, "key int, amount decimal(18,2)")

    for key, amount, rank in (
        GroupOrdering.of(df, ["key"], ["amount"]).with_rank(df, "rank").collect()
    ):
        assert rank == 1 + sum(value < amount * 100 for value in groups[key])
    probabilities = {
        "lowest": "0",
        "low": "0.125",
        "middle": "0.5",
        "high": "0.99",
        "highest": "1",
    }
    quantiles = compute_exact_quantiles(df, ["key"], "amount", probabilities).collect()
    assert {row.key: row.group_size for row in quantiles} == {
        key: len(values) for key, values in groups.items()
    }
    for key, _, *actual in quantiles:
        expected = (
            np.quantile(groups[key], [float(p) for p in probabilities.values()]) / 100
        )
        assert [float(value) for value in actual] == pytest.approx(expected, abs=1e-9)


def test_connected_components_of_long_path_star_and_cycle(spark):
    edges = [(n, n + 1) for n in range(400)] + [(2000, n) for n in range(1000, 1600)]
    edges += [(3001, 3002), (3002, 3003), (3003, 3001), (3001, 3002), (4000, 4000)]
    actual_df = connected_components(
        create_literal_table(spark, edges, "source int, target int")
    )
    expected = [(n, 0, 401) for n in range(401)] + [
        (n, 1000, 601) for n in [*range(1000, 1600), 2000]
    ]
    assert sorted_rows(actual_df) == expected + [
        (n, 3001, 3) for n in (3001, 3002, 3003)
    ]


def test_key_shared_by_n_nodes_produces_n_minus_one_edges(skewed):
    single_key_df = skewed.filter("key = 0")
    assert (
        build_edges_by_shared_key(single_key_df, "id", ["key"]).count()
        == single_key_df.count() - 1
    )


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(70)] + [
        (rng.randrange(60, 110), rng.randrange(60, 110)) for _ in range(80)
    ]
    adjacency, expected = defaultdict(set), []
    for source, target in edges:
        adjacency[source].add(target)
    for source in list(adjacency):
        visited = frontier = {source}
        for hops in itertools.count(1):
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
            if not frontier:
                break
            visited = visited | frontier
            expected += [(source, target, hops) for target in frontier]
    assert sorted_rows(
        shortest_paths(create_literal_table(spark, edges, "source int, target int"))
    ) == sorted(expected)


def test_page_rank_converges_to_fixed_point(spark):
    weights = np.array([[0, 3, 1, 0], [2, 0, 5, 0], [0, 0, 0, 0], [0, 0, 0, 0]])
    damping = 0.3
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    edges_df = create_literal_table(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    _, weight_in, weight_out, scores = zip(
        *sorted_rows(page_rank(spark.range(4).toDF("node"), edges_df, damping))
    )

    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(4, 1 / 4) for row in weights]
    )
    assert scores == pytest.approx(
        (1 - damping) / 4 + damping * np.array(scores) @ transition_matrix, abs=1e-11
    )
    assert (weight_in, weight_out) == (tuple(weights.sum(0)), tuple(weights.sum(1)))


def test_ridge_matches_closed_form_solution(spark):
    rng = np.random.default_rng(5)
    categories = rng.integers(0, 4, 60)
    x = rng.normal(size=60)
    y = rng.normal(size=60)
    df = create_literal_table(
        spark,
        list(zip(map(str, categories), x, y)),
        "kind string, x double, label_sum double",
    )
    training_df = df.withColumns(
        {"terms": array(term(col("kind")), term("x", col("x"))), "records": lit(1)}
    )
    design = np.c_[np.eye(4)[categories], x]
    expected = np.linalg.solve(design.T @ design + 2 * np.eye(5), design.T @ y)
    assert [
        value for _, value in sorted_rows(fit_ridge(training_df, 2))
    ] == pytest.approx(expected, abs=1e-10)


def test_solver_reuses_two_scratch_dirs_across_iterations(spark, monkeypatch):
    original_with_image = MatrixVectorMultiplier.with_image
    scratch_dirs = []

    def with_image_spy(*args):
        state_df, sums = original_with_image(*args)
        scratch_dirs.append(Path(urlparse(state_df.inputFiles()[0]).path).parent)
        return state_df, sums

    monkeypatch.setattr(MatrixVectorMultiplier, "with_image", with_image_spy)
    entries = [
        (a, b, 2.0 if a == b else -1.0)
        for a in range(5)
        for b in range(5)
        if abs(a - b) <= 1
    ]
    rhs_df = create_literal_table(
        spark, [(n, 6.0 * (n == 4)) for n in range(5)], "row int, value double"
    )
    solution_df = solve(
        create_literal_table(spark, entries, "row int, column int, value double"),
        rhs_df,
    )
    assert [value for _, value in sorted_rows(solution_df)] == pytest.approx(
        [1, 2, 3, 4, 5]
    )
    assert (
        len(scratch_dirs) > 4
        and len(set(scratch_dirs)) == 2
        and not any(map(Path.exists, scratch_dirs))
    )


def test_fuzzy_match_agrees_with_all_pairs_comparison(spark):
    def edit_distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    words = [
        "".join(letters)
        for n in range(5)
        for letters in itertools.product("aé\N{GRINNING FACE}", repeat=n)
    ]
    left_df, right_df = (
        create_literal_table(spark, [(word,) for word in words], f"{side} string")
        for side in ("a", "b")
    )
    expected = [
        (a, b, distance)
        for a in words
        for b in words
        if (distance := edit_distance(a, b)) <= 1
    ]
    assert sorted_rows(match_within_one_edit(left_df, right_df)) == sorted(expected)


def test_fuzzy_self_join_reuses_exchange_for_deletion_variants(
    spark, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    texts_df = materialize(
        create_literal_table(spark, [("ASH", 2), ("ASP", 1)], "a string, a_uses int")
    )
    matches_df = match_within_one_edit(texts_df, texts_df.toDF("b", "b_uses"))
    matches_df.explain()
    assert any(
        "ReusedExchange" in line and "deletion" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert sorted_rows(matches_df.filter("a = 'ASH'")) == [
        ("ASH", 2, "ASH", 2, 0),
        ("ASH", 2, "ASP", 1, 1),
    ]
