"""Vectorized word tokenization and shingling. A word is a maximal run of characters other than ASCII whitespace."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from starmart.llm.arrays import get_lengths, lengths_to_offsets

WORD = r"[^\x20\x09-\x0D]+"

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in ``text`` in the JVM, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("long")


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch of texts."""

    distinct: pa.Array
    # Per word: its index in ``distinct`` and the row index of its source text.
    codes: np.ndarray
    rows: np.ndarray
    # Word count per text.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (get_lengths(encoded.dictionary) > 0)[codes]
        rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            rows,
            np.bincount(rows, minlength=len(texts)),
        )


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, with per-text offsets.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single shingle of all
    its words, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    words_left = lengths_to_offsets(words.counts)[1:][words.rows] - np.arange(
        len(hashes)
    )

    shingles = hashes
    for step in range(1, width):
        mixed = shingles * _HASH_MULTIPLIER
        shingles = np.where(
            step < words_left,
            (mixed ^ (mixed >> np.uint64(32))) + np.roll(hashes, -step),
            shingles,
        )
    is_shingle_start = words_left >= np.minimum(words.counts, width)[words.rows]
    shingles = shingles[is_shingle_start]
    rows = words.rows[is_shingle_start]

    for start, end in pairwise(lengths_to_offsets(np.bincount(rows)).tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[is_first], lengths_to_offsets(
        np.bincount(rows[is_first], minlength=len(texts))
    )
