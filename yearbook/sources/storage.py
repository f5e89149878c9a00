"""File system helpers built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Matches the output of complete or interrupted Spark writes: part files, markers, checksums and staging directories.
_WRITTEN_BY_SPARK = "{part-*,_*,.*.crc,.spark-staging-*}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_input_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if the input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input path does not exist: {path}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise `ValueError` if the paths overlap: the target would overwrite the source or be read back on a rerun."""
    first, second = sorted(
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if second.startswith(first):
        raise ValueError(
            f"The paths {source} and {target} must not contain one another"
        )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything other than previous Spark output, to prevent data loss."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        _, spark_output_glob = _resolve_hadoop_path(
            spark, f"{literal(path)}/{_WRITTEN_BY_SPARK}"
        )
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(spark_output_glob)):
            raise FileExistsError(
                f"{path} holds other files than an earlier output, so it is not replaced"
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary subdirectory of `parent`. Only that subdirectory is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/yearbook-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary subdirectory of `parent`. Only that subdirectory is deleted when the block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
