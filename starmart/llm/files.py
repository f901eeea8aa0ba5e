"""Direct file I/O from tasks, for formats that Spark does not support.

A folder is a path or ``file:`` URI on a mount shared by all executors, or any URI that Arrow can open,
such as ``hdfs:``, ``s3a:`` or ``gs:``. Each task attempt writes uniquely named files and returns the names
as rows, which Spark commits as the folder's manifest. Orphaned files from a lost executor therefore
never appear in the manifest and are never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.filesystem import Location

_ARROW_SCHEMES = {"s3a": "s3"}
_BUFFER_BYTES = 1 << 20


def qualify_folder_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that tasks resolve the same location as Spark."""
    return Location(spark.sparkContext, folder).qualified()


def new_file_name() -> str:
    return f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}"


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    filesystem, file_path = _resolve_filesystem(path)
    filesystem.create_dir(file_path.rpartition("/")[0])
    with filesystem.open_output_stream(
        file_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on a mount and range requests elsewhere."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def write_manifest(manifest_df: DataFrame, folder: str) -> None:
    """Run the file-writing tasks and commit the manifest. Fails before they run if a manifest already exists."""
    manifest_df.write.parquet(f"{folder}/manifest.parquet")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/manifest.parquet")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
