"""Graph algorithms over edge DataFrames with the columns ``source`` and ``target``.

Each iteration is materialized to scratch storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from starmart.concurrency import map_concurrently
from starmart.operators.compare import union_by_name
from starmart.operators.joins import lookup, sparse_lookup
from starmart.operators.linear import TOLERANCE, MatrixVectorMultiplier
from starmart.scratch import materialize, materialize_and_count, materialize_step
from starmart.session import shuffle_partitions

# PageRank's slowest error components oscillate in closed subgraphs and decay only by the damping factor. After six
# iterations they are back in phase for all short cycles and can be removed by extrapolation (Haveliwala et al., 2003).
EXTRAPOLATION_STEP = 6


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes with equal ``keys``, preserving any other columns.

    Each node is linked to the minimum node for its key, so n nodes need n - 1 edges rather than all pairs.
    """
    node_bounds = df.groupBy(*keys).agg(
        F.min(node_col).alias("target"), F.max(node_col).alias("largest")
    )
    shared_keys = materialize(
        node_bounds.filter(col("target") != col("largest")).drop("largest")
    )
    edges = (
        sparse_lookup(df, shared_keys, keys, "inner")
        .drop(*keys)
        .withColumnRenamed(node_col, "source")
    )
    return edges.filter(col("source") != col("target"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the minimum node) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the
    lowest-hash node among itself and its neighbours, and self-loops are dropped. The graph shrinks by
    a constant factor per iteration, so even a long chain needs only a logarithmic number of iterations.
    Alternate iterations use the minimum node id instead, which contracts a star centred on it in one step.
    """
    label_mappings = []
    remaining_edges, edge_count = _normalize_edges(edges)
    while edge_count or not label_mappings:
        mapping = materialize(
            _find_min_neighbours(remaining_edges, seed=len(label_mappings))
        )
        label_mappings.append(mapping)
        relabelled = remaining_edges
        for endpoint in ("source", "target"):
            relabelled = lookup(
                relabelled,
                mapping.toDF(endpoint, "name"),
                [endpoint],
                "inner",
                keys_as_in=remaining_edges,
            )
            relabelled = relabelled.drop(endpoint).withColumnRenamed("name", endpoint)
        remaining_edges, edge_count = _normalize_edges(relabelled)

    # Compose the label mappings in reverse order, starting with the last and smallest.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = lookup(mapping, labels.toDF("name", "final"), ["name"])
        labels = joined.select("node", coalesce("final", "name").alias("name"))
    labels = materialize(labels) if label_mappings else labels
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, ["name"], "inner").drop("name")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable ``target`` other than itself.

    Uses path doubling: once all paths of up to h hops are known, each longer path of up to 2h hops is a
    path of exactly h hops followed by a known one. The depth doubles per iteration, and no path is built twice.
    """
    is_not_loop = col("source") != col("target")
    direct_paths = (
        edges.filter(is_not_loop)
        .select("source", "target")
        .distinct()
        .withColumn("hops", lit(1))
    )
    max_hops, previous_count = 1, 0
    paths, path_count = materialize_and_count(direct_paths)
    while path_count > previous_count:
        frontier = paths.filter(col("hops") == max_hops).select(
            "source", col("target").alias("via")
        )
        # The join can have a very high fan-out, so repartition the frontier even when it is small.
        frontier = frontier.repartition(
            shuffle_partitions(edges.sparkSession), "source"
        )
        suffixes = paths.select(
            col("source").alias("via"), "target", (col("hops") + max_hops).alias("hops")
        )
        extended = (
            lookup(frontier, suffixes, ["via"], "inner").filter(is_not_loop).drop("via")
        )
        shortest = (
            union_by_name([paths, extended])
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops = 2 * max_hops
        previous_count = path_count
        paths, path_count = materialize_and_count(shortest)
    return paths


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and PageRank ``score``. Edges need a ``weight``.

    Uses power iteration, whose error decays by at least the ``damping`` factor per iteration. Rank that is
    not propagated along an edge, such as that of dangling nodes, is redistributed uniformly.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    nodes, edges = map_concurrently(nodes.sparkSession, [nodes, edges], materialize)
    weight = col("weight")
    endpoint_weights = [
        edges.select(col("target").alias("node"), weight.alias("weight_in")),
        edges.select(col("source").alias("node"), weight.alias("weight_out")),
    ]
    weight_sums = (
        zeroifnull(F.sum(name)).alias(name) for name in ("weight_in", "weight_out")
    )
    degrees = (
        union_by_name([nodes, *endpoint_weights]).groupBy("node").agg(*weight_sums)
    )

    outgoing = lookup(
        edges,
        edges.groupBy("source").agg(F.sum(weight).alias("weight_out")),
        ["source"],
        "inner",
    )
    transitions = outgoing.select(
        "target", "source", damping * weight / col("weight_out")
    ).toDF("row", "column", "value")
    scores = materialize_step(
        nodes.sparkSession,
        lambda: _compute_stationary_scores(
            nodes, MatrixVectorMultiplier(transitions), damping
        ),
    )
    return degrees.join(scores, "node")


def _compute_stationary_scores(
    nodes: DataFrame, multiplier: MatrixVectorMultiplier, damping: float
) -> DataFrame:
    node_count = max(nodes.count(), 1)
    score = col("score")
    incoming_score = col("image")
    state = nodes.select("node", lit(1 / node_count), lit(0.0)).toDF(
        "row", "score", "before"
    )
    for iteration in itertools.count(1):
        state, (propagated_mass, delta) = multiplier.with_image(
            state, "score", incoming_score, F.abs(score - col("before"))
        )
        if not delta > TOLERANCE:
            break
        next_score = incoming_score + (1 - propagated_mass) / node_count
        if iteration == EXTRAPOLATION_STEP:
            next_score = (next_score - damping**iteration / node_count) / (
                1 - damping**iteration
            )
        state = state.withColumns({"before": score, "score": next_score})
    return state.select("row", "score").toDF("node", "score")


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = ("source", "target")
    undirected = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return materialize_and_count(
        undirected.filter(col("source") != col("target")).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the minimum of itself and its neighbours, as ``name``. Odd seeds compare by hash."""
    endpoints = ("source", "target")
    sort_keys = {
        endpoint: xxhash64(lit(seed), endpoint) if seed % 2 else lit(0)
        for endpoint in endpoints
    }
    candidate = least(
        *(
            struct(key.alias("draw"), col(endpoint).alias("name"))
            for endpoint, key in sort_keys.items()
        )
    )
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("name"))
