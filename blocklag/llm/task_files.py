"""Stream binary files to and from shared storage within a task, for formats that Spark has no writer for.

Locations are URIs that Arrow can open: a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from blocklag.sources.files import SharedPath

_BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Create a task output directory and return its absolute URI. Raise `FileExistsError` if it is not empty."""
    path = SharedPath(spark, output_dir)
    if path.names():
        raise FileExistsError(f"{output_dir} is not empty")
    path.make_folder()
    return path.absolute()


def open_file(location: str) -> pa.NativeFile:
    """Open a file for sequential or random reads."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this task attempt, then rename it to `location` on success.

    A failed task leaves no partial output visible to readers, and concurrent attempts commit identical bytes.
    """
    fs, path = _resolve_filesystem(location)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
