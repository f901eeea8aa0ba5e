"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

The corpus is sorted by document id and split into one shard per task. Each shard consists of three
headerless, little-endian files:

* ``NAME.bin``: the concatenated token ids, as 2-byte unsigned integers, or 4-byte if needed.
* ``NAME.idx``: unsigned 64-bit offsets into the token ids, one per document plus a final end offset.
* ``NAME.docs``: per document, a signed 64-bit id and a flag byte that is 1 if the id is null.

Offsets are relative to the shard, so tasks can write independently. ``manifest.parquet`` lists the shards
and their sizes, whose prefix sums give each shard's global offset in the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    spark_partition_id,
    xxhash64,
)

from starmart.llm import files
from starmart.llm.prefix_sums import with_exclusive_prefix_sums
from starmart.llm.rows import column, sanitize_text
from starmart.llm.tasks import Columns, map_partitions, slice_batches
from starmart.llm.tokenizer import TokenizerFile, to_token_ids_column, token_ids_type
from starmart.session import shuffle_partitions

MANIFEST_SCHEMA = "shard int, name string, id_bytes int, n_docs long, n_tokens long"
OFFSET_DTYPE = np.dtype("<u8")
DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])

SHARDS_PER_BAND = 1024
IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the tokens in ascending order of integer document id.

    A null or empty text produces only ``end_id``. Null document ids sort last. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces no shards.
    Fails if the folder already contains a corpus.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(
            f"The end id must be a non-negative 32-bit integer, not {end_id}."
        )
    df = docs.select(column(doc_id).cast("long").alias("doc_id"), sanitize_text(text))
    # Salt the sort key with the input partition id so heavily duplicated rows can be split across shards.
    df = df.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_shard = partial(
        _write_shard,
        tokenizer,
        files.qualify_folder_path(docs.sparkSession, folder),
        end_id,
    )
    files.write_manifest(
        map_partitions(sorted_df, write_shard, MANIFEST_SCHEMA), folder
    )


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest with each shard's global document and token offsets, ``doc_base`` and ``token_base``."""
    shards = files.read_manifest(spark, folder, MANIFEST_SCHEMA)
    band = floor(col("shard") / SHARDS_PER_BAND)
    return with_exclusive_prefix_sums(
        shards, [], ["shard"], band, doc_base=col("n_docs"), token_base=col("n_tokens")
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and token ``ids``."""
    # Each manifest row expands to a whole shard, so fix the partition count to stop Spark from coalescing by size.
    shards = list_shards(spark, folder).repartition(shuffle_partitions(spark), "shard")
    read_shards = partial(
        _read_shards, files.qualify_folder_path(spark, folder), packed
    )
    return map_partitions(
        shards,
        read_shards,
        f"doc_id long, start long, n_tokens long, ids {token_ids_type(packed)}",
    )


def _write_shard(
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    sliced_batches = slice_batches(batches, "text")
    if (first_batch := next(sliced_batches, None)) is None:
        return
    encoder = tokenizer.encoder()
    name = files.new_file_name()
    n_docs = 0
    n_tokens = 0
    id_bytes = 2 if max(encoder.id_limit, end_id + 1) <= 2**16 else 4
    with (
        files.create(f"{folder}/{name}.bin") as token_file,
        files.create(f"{folder}/{name}.idx") as offset_file,
        files.create(f"{folder}/{name}.docs") as document_file,
    ):
        offset_file.write(bytes(OFFSET_DTYPE.itemsize))
        for batch in chain([first_batch], sliced_batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_file.write(
                np.insert(token_ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            )
            end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
            offset_file.write(end_offsets.astype(OFFSET_DTYPE))
            docs = np.rec.fromarrays(
                [batch["doc_id"].fill_null(0), batch["doc_id"].is_null()],
                dtype=DOCUMENT_DTYPE,
            )
            document_file.write(docs.tobytes())
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    yield [[TaskContext.get().partitionId()], [name], [id_bytes], [n_docs], [n_tokens]]


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{shard['name']}"
        token_ids = _memory_map_array(
            f"{stem}.bin", f"<u{shard['id_bytes']}", shard["n_tokens"]
        )
        offsets = _memory_map_array(f"{stem}.idx", OFFSET_DTYPE, shard["n_docs"] + 1)
        docs = _memory_map_array(f"{stem}.docs", DOCUMENT_DTYPE, shard["n_docs"])
        start = 0
        while start < len(docs):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + np.uint64(IDS_PER_READ))),
                len(docs),
            )
            bounds = offsets[start : end + 1].astype(np.int64)
            doc_batch = docs[start:end]
            yield [
                pa.array(doc_batch["id"].copy(), mask=doc_batch["is_null"].copy()),
                shard["token_base"] + bounds[:-1],
                np.diff(bounds),
                to_token_ids_column(
                    token_ids[bounds[0] : bounds[-1]], bounds - bounds[0], packed
                ),
            ]
            start = end


def _memory_map_array(path: str, dtype: DTypeLike, count: int) -> np.ndarray:
    """Return the file as an array. On a mounted filesystem it is memory-mapped, so pages are loaded on demand."""
    with files.open_random_access(path) as source:
        if source.size() != count * np.dtype(dtype).itemsize:
            raise ValueError(
                f"{path} does not hold the {count} values that the manifest lists."
            )
        return np.frombuffer(source.read_buffer(), dtype)
