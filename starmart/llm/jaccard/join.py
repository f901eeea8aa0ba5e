"""Exact Jaccard similarity self-join of documents on their word shingle sets.

If all sets sort their shingles in the same order, two similar sets must share a shingle within a short
prefix of each. Putting the rarest shingles first keeps false candidates to a minimum. The steps are:

1. Filter out documents with no shared shingle in their prefix (``isolation``) and deduplicate identical sets.
2. Sort the shingles of each remaining set by the number of sets that contain them.
3. Pack sets with similar prefixes into blocks of bounded size. Most blocks hold one or two sets, while a
   large near-duplicate cluster spans many blocks.
4. Join blocks on their prefix shingles, applying the length and positional filters (``blocks``).
5. Process each candidate block pair as a tile: apply the same filters and the suffix filter per set, then
   verify the remaining candidates (``tiles``). A pair of sets falls in only one tile and is verified once.

Results are never capped. A cluster of m near-duplicates has up to m * m / 2 links (matching pairs), so counting
them is quadratic, but the tiles are distributed across executors. Deduplication needs only connected components,
so it first links such a cluster to a hub and skips pairs already connected. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.arrays import to_lists
from starmart.llm.jaccard import blocks, tiles
from starmart.llm.jaccard.isolation import ROW_KEY, find_isolated_rows
from starmart.llm.rows import (
    pack_passthrough,
    column,
    store,
    store_step,
    sanitize_text,
    unpack_passthrough,
)
from starmart.llm.tasks import Columns, map_column, map_partitions
from starmart.llm.words import compute_shingle_hashes
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup


@dataclass(frozen=True)
class JaccardSelfJoin:
    """Similarity self-join of a corpus, exposing matching pairs, connected components and deduplicated rows."""

    threshold: Fraction
    block_sets: int
    # The input rows, each row's set ``digest`` (null if the row cannot match any other), and the distinct sets.
    _rows: DataFrame
    _members: DataFrame
    _sets: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        width: int = 5,
        threshold: float = 0.8,
        doc_id: str = "doc_id",
        text: str = "text",
        block_sets: int = blocks.MAX_SETS_PER_BLOCK,
    ) -> Self:
        """Build a self-join that matches rows whose ``width``-word shingle sets meet the Jaccard ``threshold``.

        The threshold is inclusive. Texts are ASCII-lowercased and never truncated. A text shorter than
        ``width`` words forms a single shingle, and a null or wordless text matches nothing. Each row is a
        separate document, so duplicate rows match each other, but rows that share only an id do not.
        Empty input gives empty results.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )
        spark = docs.sparkSession
        min_similarity = Fraction(threshold).limit_denominator(10**6)
        rows = docs.select(
            pack_passthrough(docs.columns),
            column(doc_id).alias("doc_id"),
            sanitize_text(text),
        )
        rows = rows.withColumns(
            {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
        )

        isolated = store_step(
            spark, lambda: find_isolated_rows(rows, width, min_similarity)
        )
        members = store(
            _with_shingle_sets(rows.select("doc_id", *ROW_KEY, "text"), isolated, width)
        )
        return cls(
            min_similarity,
            block_sets,
            rows,
            members.drop("shingles"),
            store(_deduplicate_sets(members)),
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (count of other matching rows).

        The component id is the smallest id in the connected component, including the row's own. It is null
        only if every id in the component is null.
        """
        summaries = store(self._summaries(self._tiles))
        link_counts = summaries.groupBy("set_no").agg(
            F.sum("n_linked").alias("n_linked")
        )
        n_links = (col("copies") - 1 + zeroifnull("n_linked")).alias("n_links")
        set_components = (
            self._classes(summaries)
            .join(link_counts, "set_no", "left")
            .select("digest", "leader", n_links)
        )

        isolated = self._members.filter(isnull("digest"))
        with_components = lookup(
            self._members.filter(isnotnull("digest")),
            set_components,
            ["digest"],
            "inner",
        )
        component_id = coalesce("leader.doc_id", "doc_id").alias("component_id")
        rows = with_components.unionByName(isolated, allowMissingColumns=True)
        return rows.select(
            "doc_id", "n_shingles", component_id, zeroifnull("n_links").alias("n_links")
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` once for each matching pair of distinct sets.

        A set is identified by the smallest id among its rows. See :meth:`copies` for the other ids.
        """
        schema = "left long, right long, n_common long, n_either long"
        pairs = store(
            map_partitions(
                self._tiles, partial(tiles.list_pairs, self.threshold), schema
            )
        )
        for side in ("left", "right"):
            pairs = lookup(
                pairs,
                self._sets.select("set_no", "first.doc_id").toDF(side, f"{side}_doc"),
                [side],
            )
        id_cols = ("left_doc", "right_doc")
        jaccard = col("n_common") / col("n_either")
        return pairs.select(least(*id_cols), greatest(*id_cols), jaccard).toDF(
            "left_id", "right_id", "jaccard"
        )

    def copies(self) -> DataFrame:
        """Return the ``doc_id`` of each row with a duplicated shingle set, and the set's canonical id as ``copy_of``."""
        duplicate_sets = self._sets.filter(col("copies") > 1).select(
            "digest", col("first.doc_id").alias("copy_of")
        )
        members = self._members.filter(isnotnull("digest"))
        return lookup(members, duplicate_sets, ["digest"], "inner").select(
            "doc_id", "copy_of"
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id (nulls last) in each component, with all columns unchanged.

        Ties on id are broken by text hash. Among rows with the same id and text, including wordless ones,
        an arbitrary row is kept.
        """
        isolated_keys = self._members.filter(isnull("digest")).select(*ROW_KEY)
        set_components = self._classes(
            store_step(self._sets.sparkSession, self._connections)
        )
        canonical_keys = (
            set_components.filter(col("first") == col("leader"))
            .select("leader.*")
            .select(*ROW_KEY)
        )
        retained = lookup(
            self._rows.drop("doc_id", "text"),
            isolated_keys.union(canonical_keys).distinct(),
            ROW_KEY,
            "semi",
        )
        return unpack_passthrough(retained.dropDuplicates(list(ROW_KEY)))

    @cached_property
    def _tiles(self) -> DataFrame:
        """Candidate block pairs that together cover every match."""
        packed_blocks = store_step(
            self._sets.sparkSession,
            lambda: blocks.pack_into_blocks(self._ordered(), self.block_sets),
        )
        return blocks.find_candidate_block_pairs(packed_blocks, self.threshold)

    def _ordered(self) -> DataFrame:
        return store(blocks.sort_shingles_by_frequency(self._sets, self.threshold))

    def _summaries(self, block_pairs: DataFrame) -> DataFrame:
        return map_partitions(
            block_pairs,
            partial(tiles.summarize, self.threshold),
            "set_no long, root long, n_linked long",
        )

    def _connections(self) -> DataFrame:
        """Return ``set_no`` to ``root`` edges with the same connected components as the full similarity graph."""
        sorted_sets = self._ordered()
        hub_links = store(
            blocks.find_hub_links(sorted_sets, self.threshold, self.block_sets)
        )
        block_pairs = blocks.find_candidate_block_pairs(
            store(blocks.pack_into_blocks(sorted_sets, self.block_sets, hub_links)),
            self.threshold,
        )
        return self._summaries(block_pairs).select("set_no", "root").union(hub_links)

    def _classes(self, edges: DataFrame) -> DataFrame:
        """Return each set's ``digest``, ``copies`` and ``first`` row, with its component's canonical row as ``leader``."""
        components = connected_components(
            edges.select("set_no", "root").toDF("source", "target")
        )
        sets = self._sets.select("set_no", "digest", "copies", "first")
        sets = sets.join(
            components.withColumnRenamed("node", "set_no").drop("size"),
            "set_no",
            "left",
        )
        sets = store(sets.withColumn("component", coalesce("component", "set_no")))
        return lookup(
            sets,
            sets.groupBy("component").agg(F.min("first").alias("leader")),
            ["component"],
            "inner",
        )


def _with_shingle_sets(df: DataFrame, isolated: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and, for non-isolated rows, the set's ``digest`` and ``shingles``."""

    def compute_shingle_sets(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_hashes(texts, width)
        sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ]
        return [digests, to_lists(shingles.view(np.int64), offsets)]

    joined = lookup(df, isolated, ROW_KEY)
    shingle_input = joined.withColumn(
        "text", when(isnull("n_shingles"), col("text")).otherwise("")
    )
    with_sets = map_column(
        shingle_input,
        "text",
        compute_shingle_sets,
        "digest binary, shingles array<long>",
    )
    return with_sets.withColumn("n_shingles", coalesce("n_shingles", size("shingles")))


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    canonical_row = F.min(
        struct(isnull("doc_id").alias("is_unnamed"), "doc_id", *ROW_KEY)
    )
    sets = (
        members.filter(isnotnull("digest"))
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            count("*").alias("copies"),
            canonical_row.alias("first"),
            any_value("shingles").alias("shingles"),
        )
    )
    return sets.withColumn("set_no", monotonically_increasing_id())
