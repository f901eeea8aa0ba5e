"""Cached encoding for ``tokenizers`` definition files, producing the library's token ids several times faster.

Most words in a corpus are repeats. If the tokenizer never merges across word boundaries, texts are split
into pieces at those boundaries, and only pieces missing from the worker's LRU cache are sent to the library.
"""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    from_binary,
    get_lengths,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

MAX_FILE_BYTES = 64 << 20
# Per-worker cache limits: the maximum number of pieces and the maximum size of each.
REMEMBERED_PIECES = 750_000
MAX_CACHED_PIECE_BYTES = 64

# Token id representation, both in memory and in a ``binary`` column.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The split pattern of word-level BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pipeline steps, with their relevant settings, whose output for a safely split piece is independent of context.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SECONDARY_PRE_TOKENIZERS = (
    {"type": "ByteLevel"},
    {"type": "Split"},
    {"type": "Digits"},
    {"type": "Punctuation"},
)

# True for UTF-8 lead bytes that never start whitespace. The four excluded bytes can start Unicode spaces.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_PIECES_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, read on the driver and broadcast to the executors."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, name: str, folder: str | None = None) -> Self:
        """Read and broadcast the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is larger than {MAX_FILE_BYTES} bytes, which is too much to broadcast."
            )
        return cls(spark.sparkContext.broadcast(path.read_text(encoding="utf-8")))

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _get_encoder(self.definition.value)


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.post_processor = None
        self.settings = json.loads(self.library.to_str())
        self.settings["model"] |= {"vocab": None, "merges": None}
        self.id_limit = max(self.library.get_vocab().values()) + 1
        self._may_cut = _build_safe_split_table(self.settings)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets."""
        data, text_offsets = from_binary(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-2] = self._may_cut.ravel()[
            data[:-2].astype(np.uint16) << 8 | data[1:-1]
        ]
        is_split[1:-2] &= (data[1:-1] != 0x20) | _IS_WORD_START_BYTE[data[2:]]
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = to_binary(data, splits).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(get_lengths(ids))[np.searchsorted(splits, text_offsets)],
        )

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of the distinct ``pieces`` and update the LRU cache."""
        piece_indices = (
            pc.index_in(self._known, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(piece_indices >= 0)
        is_miss = np.ones(len(pieces), bool)
        is_miss[piece_indices[cache_hits]] = False
        unordered_ids = pa.concat_arrays(
            [
                self._known_ids.take(cache_hits),
                self._ask_library(pieces.filter(is_miss)),
            ]
        )
        ids = unordered_ids.take(
            np.argsort(
                np.concatenate([piece_indices[cache_hits], np.flatnonzero(is_miss)])
            )
        )

        cacheable = np.flatnonzero(get_lengths(pieces) <= MAX_CACHED_PIECE_BYTES)[
            :REMEMBERED_PIECES
        ]
        is_retained = (piece_indices < 0) & (
            np.cumsum(piece_indices < 0) <= REMEMBERED_PIECES - len(cacheable)
        )
        self._known, self._known_ids = (
            pa.concat_arrays([pieces.take(cacheable), self._known.filter(is_retained)]),
            pa.concat_arrays(
                [ids.take(cacheable), self._known_ids.filter(is_retained)]
            ),
        )
        return ids

    def _ask_library(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode ``pieces``, concatenating them where safe to reduce call overhead, then regroup tokens by offset."""
        data, offsets = from_binary(pieces)
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_append = (
            (first_bytes == 0x20)
            & _IS_WORD_START_BYTE[second_bytes]
            & self._may_cut[:, 0x20].all()
        )
        can_append[::_PIECES_PER_CALL] = False
        chunks = to_binary(
            data, offsets[np.flatnonzero(~np.append(can_append, False))]
        ).cast(pa.string())

        ids, token_starts, chunk_start = [], [], 0
        for chunk in chunks.to_numpy(zero_copy_only=False):
            encoding = self.library.encode(chunk, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [
                chunk_start + start if start < len(chunk) else chunk_start
                for start, _ in encoding.offsets
            ]
            chunk_start += len(chunk)
        piece_ends = np.cumsum(pc.utf8_length(pieces.cast(pa.string())))
        token_counts = np.bincount(
            np.searchsorted(piece_ends, token_starts, "right"), minlength=len(pieces)
        )
        return to_lists(np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(token_counts))


def token_ids_type(packed: bool) -> str:
    """Return the Spark type of a token id column. Packed ids are stored as little-endian uint32 bytes."""
    return "binary" if packed else "array<int>"


def to_token_ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    return (
        to_binary(ids.astype(TOKEN_ID_DTYPE), offsets)
        if packed
        else to_lists(ids.astype(np.int32), offsets)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _build_safe_split_table(settings: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be split without changing the token ids.

    Splitting before a space is only safe if a word follows it, which the caller must check.
    """
    can_split = np.zeros((256, 256), bool)
    if _preserves_word_boundaries(settings):
        can_split[:, ord(" ")] = True
        can_split[ord("!") : ord("~") + 1, ord("\n")] = True
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in settings["added_tokens"]:
            for variant in (token["content"], token["content"].upper()):
                for pair in pairwise(variant.encode()):
                    can_split[pair] = False
    return can_split


def _preserves_word_boundaries(settings: dict) -> bool:
    """Return whether the tokenizer is known not to merge across word, punctuation or line boundaries."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def all_supported(steps: list[dict], supported: tuple[dict, ...]) -> bool:
        return all(
            any(spec.items() <= step.items() for spec in supported) for step in steps
        )

    pre_tokenizers = get_steps(settings["pre_tokenizer"], "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _WORD_PRE_TOKENIZERS)
        and all_supported(pre_tokenizers[1:], _SECONDARY_PRE_TOKENIZERS)
        and all_supported(
            get_steps(settings["normalizer"], "normalizers"), _WORD_LEVEL_NORMALIZERS
        )
        and not settings["model"].get("dropout")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in settings["added_tokens"]
        )
    )
