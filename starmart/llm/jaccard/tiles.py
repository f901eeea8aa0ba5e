"""Find similar pairs between two blocks of shingle sets, or within one, using PPJoin+ (Xiao et al., 2008).

Each set carries its full ``size`` but only the ``shingles`` it shares with another set, sorted by ascending
corpus ``frequencies``. The omitted shingles are unique, so they would sort first and could never match.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from starmart.llm.tasks import Columns

# Number of segments the suffix filter splits each suffix into.
SUFFIX_PARTS = 8


class Tile:
    """The sets of a block pair, or of a single block, with an inverted index on prefix shingles."""

    def __init__(
        self, left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
    ):
        sets = left if right is None else pa.concat_arrays([left, right])
        self._probing = len(left)
        self._threshold = threshold
        self.set_nos, self.copies, self.sizes = (
            sets.field(name).to_numpy() for name in ("set_no", "copies", "size")
        )

        # Flatten all shingles into one array, encoding each as its rank by ascending frequency.
        lengths = get_lengths(sets.field("shingles"))
        self._offsets = lengths_to_offsets(lengths)
        self._owner = get_parent_indices(lengths)
        _, first_indices, codes = np.unique(
            sets.field("shingles").flatten(), return_index=True, return_inverse=True
        )
        frequency_order = np.argsort(
            sets.field("frequencies").flatten().to_numpy()[first_indices], kind="stable"
        )
        self._rank = np.argsort(frequency_order)[codes]
        self._n_ranks = len(first_indices)
        self._sorted_keys = self._owner * self._n_ranks + self._rank

        # A shingle is in the prefix if it and the shingles after it can still reach the minimum overlap.
        self._rest = self._offsets[1:][self._owner] - np.arange(len(codes))
        self._in_prefix = self._reaches(self._rest, self.sizes[self._owner])
        indexed_pos = np.flatnonzero(
            self._in_prefix & (self._owner >= (0 if right is None else len(left)))
        )
        self._index = indexed_pos[np.argsort(self._rank[indexed_pos], kind="stable")]
        self._index_offsets = lengths_to_offsets(
            np.bincount(self._rank[indexed_pos], minlength=self._n_ranks)
        )

        self._bits = np.zeros((len(sets), self._n_ranks // 64 + 1), np.uint64)
        bit_masks = np.uint64(1) << (self._rank % 64).astype(np.uint64)
        np.bitwise_or.at(self._bits, (self._owner, self._rank // 64), bit_masks)

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each left set with matches, yield its index, the matching indices and the intersection sizes."""
        for probe in range(self._probing):
            probe_pos, candidate_pos = self._first_meetings(probe)
            probe_size = self.sizes[probe]
            candidate_sizes = self.sizes[self._owner[candidate_pos]]
            length_mask = self._reaches(
                np.minimum(probe_size, candidate_sizes),
                np.maximum(probe_size, candidate_sizes),
            )
            position_mask = self._suffices(
                np.minimum(self._rest[probe_pos], self._rest[candidate_pos]),
                probe,
                self._owner[candidate_pos],
            )
            probe_pos = probe_pos[length_mask & position_mask]
            candidate_pos = candidate_pos[length_mask & position_mask]
            if len(candidate_pos):
                candidates = self._owner[candidate_pos]
                candidates = candidates[
                    self._suffices(
                        1 + self._suffix_overlap_bound(probe, probe_pos, candidate_pos),
                        probe,
                        candidates,
                    )
                ]
                overlaps = np.bitwise_count(
                    self._bits[candidates] & self._bits[probe]
                ).sum(axis=1, dtype=np.int64)
                if (is_match := self._suffices(overlaps, probe, candidates)).any():
                    yield probe, candidates[is_match], overlaps[is_match]

    def _first_meetings(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """For each later set sharing a prefix shingle with ``probe``, locate the rarest common shingle in both sets."""
        start, end = self._offsets[probe : probe + 2]
        prefix = start + np.flatnonzero(self._in_prefix[start:end])
        posting_starts = self._index_offsets[self._rank[prefix]]
        posting_counts = self._index_offsets[self._rank[prefix] + 1] - posting_starts
        postings = self._index[concat_ranges(posting_starts, posting_counts)]
        first_hits = np.full(len(self.sizes), len(postings))
        np.minimum.at(first_hits, self._owner[postings], np.arange(len(postings)))
        first_hits = first_hits[probe + 1 :]
        first_hits = first_hits[first_hits < len(postings)]
        return np.repeat(prefix, posting_counts)[first_hits], postings[first_hits]

    def _suffix_overlap_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap after the first common shingle: split both sets at the same pivots and sum the shorter segments."""
        candidates, (start, end) = (
            self._owner[candidate_pos],
            self._offsets[probe : probe + 2],
        )
        suffix = np.arange(start + np.count_nonzero(self._in_prefix[start:end]), end)
        pivots = suffix[:: len(suffix) // SUFFIX_PARTS + 1]
        split_points = np.searchsorted(
            self._sorted_keys, candidates[:, None] * self._n_ranks + self._rank[pivots]
        )
        probe_bounds = np.column_stack(
            [
                probe_pos + 1,
                np.broadcast_to(
                    np.append(pivots, end), (len(probe_pos), len(pivots) + 1)
                ),
            ]
        )
        candidate_bounds = np.column_stack(
            [candidate_pos + 1, split_points, self._offsets[candidates + 1]]
        )
        return np.minimum(np.diff(probe_bounds), np.diff(candidate_bounds)).sum(axis=1)

    def _suffices(
        self, overlaps: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return self._reaches(
            overlaps, self.sizes[probe] + self.sizes[candidates] - overlaps
        )

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )


def list_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per matching pair: both set numbers, the intersection size and the union size."""
    for batch in batches:
        for tile in _tiles(batch, threshold):
            for probe, matches, overlaps in tile.links():
                union_sizes = tile.sizes[probe] + tile.sizes[matches] - overlaps
                yield [
                    np.full(len(matches), tile.set_nos[probe]),
                    tile.set_nos[matches],
                    overlaps,
                    union_sizes,
                ]


def summarize(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per tile and matched set: its number, its root and its count of matching rows.

    The root is the lowest set number in the set's component within the tile. Aggregating locally keeps pairs
    inside the task that verifies them, however dense a near-duplicate cluster is.
    """
    for batch in batches:
        if summaries := [_summary(tile) for tile in _tiles(batch, threshold)]:
            yield list(np.concatenate(summaries, axis=1))


def _summary(tile: Tile) -> np.ndarray:
    roots = tile.set_nos.copy()
    n_linked = np.zeros_like(tile.copies)
    for probe, matches, _ in tile.links():
        n_linked[probe] += tile.copies[matches].sum()
        n_linked[matches] += tile.copies[probe]
        if len(roots_to_merge := roots[matches][roots[matches] != roots[probe]]):
            roots[np.isin(roots, roots_to_merge) | (roots == roots[probe])] = min(
                roots[probe], roots_to_merge.min()
            )
    return np.stack([tile.set_nos, roots, n_linked])[:, n_linked > 0]


def _tiles(batch: pa.RecordBatch, threshold: Fraction) -> Iterator[Tile]:
    for left, right in zip(batch["left"], batch["right"]):
        yield Tile(left.values, right.values if right.is_valid else None, threshold)
