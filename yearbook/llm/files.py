"""Binary file I/O from Spark tasks, on any filesystem supported by both Hadoop and Arrow."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from yearbook.sources import storage


def resolve_empty_output_dir(spark: SparkSession, path: str) -> str:
    """Return an output directory's fully qualified path. Raise if it is not empty, as files are never deleted here."""
    if storage.glob_paths(spark, f"{storage.literal(path)}/*"):
        raise FileExistsError(f"{path} is not empty, so it is not written to")
    return storage.qualify_path(spark, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically so that task retries and speculative execution are safe."""
    file_system, path = _resolve_filesystem(address)
    parent_dir, _, name = path.rpartition("/")
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, path)
