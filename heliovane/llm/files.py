"""Stream binary files between tasks and a shared folder on any file system supported by PyArrow.

Each task writes to a unique hidden temporary file and renames it on completion. A retried task writes the same rows
to the same final path, so a lost executor leaves no visible partial file. A folder is complete once it contains its
manifest, a Parquet table with one row per file.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from heliovane.session import task_count
from heliovane.sources.files import Folder

MANIFEST = "manifest"
_BYTES_PER_READER = 128 * 2**20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if `folder` is not empty, to avoid mixing output from different runs."""
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty.")


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, then rename it to `name` if the context exits without error."""
    filesystem, parent = _resolve_filesystem(folder)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{parent}/{name}")


def open_file(path: str) -> pa.NativeFile:
    """Open an input stream of the file's raw bytes, without decompression."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(resolved_path, compression=None)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed folder's manifest, repartitioned across the tasks that will read its files."""
    return repartition_by_file_size(spark.read.parquet(f"{folder}/{MANIFEST}"))


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing, deriving the partition count from the sum of `n_bytes`."""
    total_bytes = files.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
    return files.repartition(
        task_count(files.sparkSession, total_bytes, _BYTES_PER_READER)
    )
