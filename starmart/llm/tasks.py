"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmart
from starmart.llm.arrays import get_lengths, lengths_to_offsets
from starmart.scratch import get_shared_folder
from starmart.sources.filesystem import Location

# Intermediate arrays use about 20x the slice size in memory. A value over this limit gets its own slice.
MAX_SLICE_SIZE = 4 << 20
MAX_SLICE_ROWS = 2**15

# Spark keeps several off-heap copies of each batch, and allows batches of up to 64 MB by default.
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_SIZE = "3m"

Columns = Sequence[pa.Array | np.ndarray | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields lists of columns, which are converted to batches with ``schema``.

    If the session has no Arrow batch size configured, a small default is set. It stays set because the plan
    is evaluated lazily.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SIZE_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_SIZE_KEY, _DEFAULT_ARROW_BATCH_SIZE)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Release memory, since this worker may sit idle while others on the same executor run.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    col_name: str,
    func: Callable[[pa.Array], Columns],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to a column slice by slice, replacing it with the columns in ``result_schema`` (a DDL string)."""
    other_fields = [field for field in df.schema if field.name != col_name]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, col_name):
            yield [*batch.drop_columns([col_name]).columns, *func(batch[col_name])]

    return map_partitions(
        df,
        process_partition,
        StructType([*other_fields, *StructType.fromDDL(result_schema)]),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches in row order, limiting a text or list column's total length per slice to ``MAX_SLICE_SIZE``."""
    for batch in batches:
        offsets = lengths_to_offsets(get_lengths(batch[col_name]))
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_SIZE, "right"))
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), MAX_SLICE_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    _ship_package(spark.sparkContext, get_shared_folder(spark))


@cache
def _ship_package(context: SparkContext, folder: str) -> None:
    root = Path(starmart.__file__).parent
    buffer = io.BytesIO()
    if not root.is_dir():
        # The package was submitted as an archive, which Spark already distributes.
        return
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    staging_dir = Location(context, folder).child_until_exit("starmart-code")
    zip_path = staging_dir / f"{staging_dir.path.rpartition('/')[2]}.zip"
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.qualified())
