"""Store intermediate results in the shared `spark.checkpoint.dir` directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from yearbook.sources import storage

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_checkpoint_dir_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can read and write"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    run_key = (spark.sparkContext.applicationId, scratch_root)
    if run_key not in _run_folders:
        _run_folders[run_key] = storage.make_temporary_folder(spark, scratch_root)
    return _run_folders[run_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, cleaned up when the application or `scratch_step` ends."""
    return f"{_step_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in a loop or stream."""
    with storage.temporary_folder(spark, _get_run_folder(spark)) as step_dir:
        token = _step_folder.set(step_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def write_table(
    df: DataFrame, path: str, max_rows_per_group: int | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return a DataFrame that reads it back.

    `max_rows_per_group` caps the size of a Parquet row group, the smallest unit that a task can read.
    """
    storage.require_safe_to_overwrite(df.sparkSession, path)
    options = (
        {"parquet.block.row.count.limit": max_rows_per_group}
        if max_rows_per_group
        else {}
    )
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(storage.literal(path))


def materialize(df: DataFrame, max_rows_per_group: int | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage. Downstream steps get column pruning and accurate size statistics."""
    return write_table(df, scratch_path(df.sparkSession, "table"), max_rows_per_group)


def checkpoint_in_order(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            # Set the directory only temporarily, so that the caller's later checkpoints are not deleted with this run.
            sc.setCheckpointDir(f"{_get_run_folder(df.sparkSession)}/checkpoints")
            try:
                return df.checkpoint()
            finally:
                sc.setCheckpointDir(None)
    return df.checkpoint()
