"""Byte-level BPE encoding by tree concatenation, and decoding.

Long texts are split recursively at the midpoint, so splitting does not depend on whitespace. The leaves
are distributed across the cluster and encoded independently. Adjacent encodings are then merged bottom-up:
a window around the split point is re-encoded, doubling in size until its tokens match both sides.

The result is exact because a token sequence is the BPE encoding of its text if every adjacent pair is, and
pre-tokenizer splits depend only on a few nearby characters. Two encodings can therefore be spliced wherever
they have the same tokens at the same byte offsets, far enough from the ends of both.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, octet_length, size
from pyspark.sql.types import StructType

from starmart.llm.arrays import (
    from_binary,
    get_lengths,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_binary,
)
from starmart.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    column,
    store,
    sanitize_text,
    unpack_passthrough,
)
from starmart.llm.tasks import Columns, map_column, map_partitions, slice_batches
from starmart.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    Encoder,
    TokenizerFile,
    to_token_ids_column,
    token_ids_type,
)

LEAF_BYTES = 16 << 10
MIN_LEAF_BYTES = 8
# Context the byte-level pattern needs around a split: a contraction plus two characters, at four bytes per character.
_PATTERN_CONTEXT_SIZE = 20

# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)


def encode(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    *,
    text: str = "text",
    carry: tuple[str, ...] = ("doc_id",),
    leaf_bytes: int = LEAF_BYTES,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs``, including duplicates, and return the ``carry`` columns, ``n_tokens`` and ``ids``.

    The ids match the tokenizer library's encoding of the full text, at any length, with no special tokens added.
    Null and empty texts produce no tokens. Texts of up to ``leaf_bytes`` form a single leaf and are not shuffled.
    ``with_decoded`` adds the output of :func:`decode` as ``decoded``, without a second Python worker per task.
    """
    if leaf_bytes < MIN_LEAF_BYTES:
        raise ValueError(f"A leaf must be allowed at least {MIN_LEAF_BYTES} bytes.")
    _require_byte_level(tokenizer.encoder())
    input_df = docs.select(pack_passthrough(carry), sanitize_text(text))
    is_leaf = octet_length("text") <= leaf_bytes
    finish = partial(_build_result_columns, tokenizer, packed, with_decoded)
    result_ddl = f"ids {token_ids_type(packed)}" + (
        ", decoded string" if with_decoded else ""
    )
    short_encoded_df = map_column(
        input_df.filter(is_leaf),
        "text",
        lambda texts: finish(*tokenizer.encoder().encode(texts)),
        result_ddl,
    )

    # Materialize the leaves so that tree ids stay stable across task retries.
    long_docs_df = input_df.filter(~is_leaf).withColumn(
        "tree", monotonically_increasing_id()
    )
    leaves_df = store(
        map_partitions(
            long_docs_df,
            partial(_split_into_leaves, leaf_bytes),
            _build_output_schema(input_df, "tree long, leaf int, text binary"),
        )
    )
    repartitioned_df = leaves_df.repartition("tree", "leaf")
    encoded_leaves_df = map_column(
        repartitioned_df, "text", partial(_encode_leaves, tokenizer), "ids binary"
    )
    sorted_leaves_df = encoded_leaves_df.repartition("tree").sortWithinPartitions(
        "tree", "leaf"
    )
    long_encoded_df = map_partitions(
        sorted_leaves_df,
        partial(_merge_leaf_encodings, tokenizer, finish),
        _build_output_schema(input_df, result_ddl),
    )

    n_tokens = octet_length("ids") / TOKEN_ID_DTYPE.itemsize if packed else size("ids")
    result_df = short_encoded_df.union(long_encoded_df).withColumn(
        "n_tokens", n_tokens.cast("long")
    )
    return unpack_passthrough(
        result_df, "n_tokens", *short_encoded_df.drop(PASSTHROUGH_COLUMN).columns
    )


def decode(
    encoded: DataFrame,
    tokenizer: TokenizerFile,
    *,
    ids: str = "ids",
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Decode packed or unpacked token ids, including special tokens, and return the ``carry`` columns and ``text``.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD, as in the tokenizer library.
    """
    _require_byte_level(tokenizer.encoder())
    input_df = encoded.select(pack_passthrough(carry), column(ids).alias("ids"))
    decoded_df = map_column(
        input_df,
        "ids",
        lambda batch_ids: [_get_codec(tokenizer.encoder()).decode(batch_ids)],
        "text string",
    )
    return unpack_passthrough(decoded_df, "text")


@dataclass(frozen=True)
class Run:
    """The tokens of a contiguous text span. ``bounds`` holds each token's byte offset, then the span's end offset."""

    ids: np.ndarray
    bounds: np.ndarray

    def between(self, start: int, end: int) -> "Run":
        """Return the tokens fully contained in the given byte range."""
        start_idx = np.searchsorted(self.bounds, start)
        end_idx = max(start_idx, np.searchsorted(self.bounds, end, "right") - 1)
        return Run(self.ids[start_idx:end_idx], self.bounds[start_idx : end_idx + 1])

    def meets(self, other: "Run", start: int, end: int) -> int | None:
        """Return a byte offset at which to splice two runs, or None if their tokens in the range differ or are empty."""
        span = self.between(start, end)
        other_span = other.between(start, end)
        is_match = (
            len(span.ids)
            and np.array_equal(span.ids, other_span.ids)
            and span.bounds[0] == other_span.bounds[0]
        )
        return int(span.bounds[0]) if is_match else None


class ByteLevelCodec:
    """Decode token ids and merge adjacent encodings using a byte-level vocabulary's token-to-bytes mapping."""

    def __init__(self, encoder: Encoder):
        self._library = encoder.library
        # All unknown ids map to the last entry.
        token_bytes = [b""] * (encoder.id_limit + 1)
        for token, token_id in self._library.get_vocab(with_added_tokens=False).items():
            token_bytes[token_id] = token.translate(_CODE_POINT_TO_BYTE).encode(
                "latin-1", "replace"
            )
        added_tokens = {
            token["id"]: token["content"].encode()
            for token in encoder.settings["added_tokens"]
        }
        self._bytes = pa.array(
            [
                added_tokens.get(token_id, token)
                for token_id, token in enumerate(token_bytes)
            ],
            pa.binary(),
        )
        self._lengths = get_lengths(self._bytes)
        self._reach = _PATTERN_CONTEXT_SIZE + max(
            map(len, added_tokens.values()), default=0
        )

    def decode(self, rows: pa.Array) -> list[str]:
        unknown_id = len(self._bytes) - 1
        if pa.types.is_list(rows.type):
            ids, offsets = rows.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
                get_lengths(rows)
            )
        else:
            ids, offsets = from_binary(rows.fill_null(b""), TOKEN_ID_DTYPE)
        data, byte_offsets = from_binary(
            self._bytes.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        return [
            text.decode(errors="replace")
            for text in to_binary(data, byte_offsets[offsets]).to_pylist()
        ]

    def concatenate(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive leaves into the encoding of the full text."""
        text = from_binary(self._bytes.take(np.concatenate(leaves)))[0].tobytes()
        leaf_offsets = lengths_to_offsets([self._lengths[ids].sum() for ids in leaves])

        def merge_subtree(start: int, end: int) -> Run:
            if end - start == 1:
                return self._run(leaves[start], leaf_offsets[start])
            middle = (start + end) // 2
            return self._join(
                text, merge_subtree(start, middle), merge_subtree(middle, end)
            )

        return merge_subtree(0, len(leaves)).ids

    def _join(self, text: bytes, left: Run, right: Run) -> Run:
        span_start = int(left.bounds[0])
        split_offset = int(right.bounds[0])
        span_end = int(right.bounds[-1])
        margin = self._reach
        left_splice = None
        right_splice = None
        while left_splice is None or right_splice is None:
            start = max(
                span_start, _find_char_boundary(text, split_offset - 4 * margin)
            )
            end = min(span_end, _find_char_boundary(text, split_offset + 4 * margin))
            (encoding,) = self._library.encode_batch_fast(
                [text[start:end].decode()], add_special_tokens=False
            )
            window = self._run(np.array(encoding.ids, TOKEN_ID_DTYPE), start)
            left_splice = (
                span_start
                if start == span_start
                else window.meets(left, start + margin, split_offset - margin)
            )
            right_splice = (
                span_end
                if end == span_end
                else window.meets(right, split_offset + margin, end - margin)
            )
            margin *= 2
        parts = (
            left.between(span_start, left_splice),
            window.between(left_splice, right_splice),
            right.between(right_splice, span_end),
        )
        return self._run(np.concatenate([part.ids for part in parts]), span_start)

    def _run(self, ids: np.ndarray, start: int) -> Run:
        return Run(ids, start + lengths_to_offsets(self._lengths[ids]))


@lru_cache(maxsize=1)
def _get_codec(encoder: Encoder) -> ByteLevelCodec:
    return ByteLevelCodec(encoder)


def _require_byte_level(encoder: Encoder) -> None:
    settings = encoder.settings
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_merge_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or settings["normalizer"]
        or any(model[option] for option in unsupported_merge_options)
        or any(
            token[option]
            for token in settings["added_tokens"]
            for option in ("lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Tree concatenation needs plain byte-level BPE, whose tokens spell out the text exactly."
        )


def _build_output_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Build a nullable schema of the passthrough struct followed by the fields in ``columns_ddl``."""
    return StructType(
        [df.schema[PASSTHROUGH_COLUMN], *StructType.fromDDL(columns_ddl)]
    ).toNullable()


def _find_char_boundary(text: bytes, offset: int) -> int:
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def _split_recursively(text: bytes, leaf_bytes: int) -> list[bytes]:
    if len(text) <= leaf_bytes:
        return [text]
    middle = _find_char_boundary(text, len(text) // 2)
    return _split_recursively(text[:middle], leaf_bytes) + _split_recursively(
        text[middle:], leaf_bytes
    )


def _split_into_leaves(
    leaf_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split each text into one row per leaf. Only the first leaf of a tree keeps the passthrough columns."""
    for batch in slice_batches(batches, "text"):
        trees = [
            _split_recursively(text, leaf_bytes)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        leaf_counts = np.array([len(leaves) for leaves in trees])
        row_indices = get_parent_indices(leaf_counts)
        leaf_indices = concat_ranges(np.zeros_like(leaf_counts), leaf_counts)
        passthrough_indices = pa.array(row_indices, mask=leaf_indices > 0)
        yield [
            batch[PASSTHROUGH_COLUMN].take(passthrough_indices),
            batch["tree"].take(row_indices),
            leaf_indices,
            list(chain.from_iterable(trees)),
        ]


def _encode_leaves(tokenizer: TokenizerFile, texts: pa.Array) -> Columns:
    return [to_token_ids_column(*tokenizer.encoder().encode(texts), packed=True)]


def _build_result_columns(
    tokenizer: TokenizerFile,
    packed: bool,
    decoded: bool,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> Columns:
    ids_column = to_token_ids_column(ids, offsets, packed)
    return (
        [ids_column, _get_codec(tokenizer.encoder()).decode(ids_column)]
        if decoded
        else [ids_column]
    )


def _merge_leaf_encodings(
    tokenizer: TokenizerFile,
    finish: Callable[[np.ndarray, np.ndarray], Columns],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    leaf_locations = (
        (tree_id, batch, row_idx)
        for batch in batches
        for row_idx, tree_id in enumerate(batch["tree"].to_pylist())
    )
    for _, tree_group in groupby(leaf_locations, itemgetter(0)):
        leaves = [batch.slice(row_idx, 1) for _, batch, row_idx in tree_group]
        ids = _get_codec(tokenizer.encoder()).concatenate(
            [from_binary(leaf["ids"], TOKEN_ID_DTYPE)[0] for leaf in leaves]
        )
        yield [leaves[0][PASSTHROUGH_COLUMN], *finish(ids, np.array([0, len(ids)]))]
