"""Size estimates for choosing between small-data and large-data execution strategies."""

import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from yearbook.settings import SMALL_INPUT_BYTES, SMALL_DECODED_BYTES, SORT_BYTES
from yearbook.sources.scratch import materialize

# Lower and upper bounds on the target on-disk bytes per task.
_MIN_TASK_BYTES, _MAX_TASK_BYTES = 2**18, 2**27

# Part file numbers have five digits. Beyond this limit, file names would no longer sort in partition order.
_MAX_SORT_TASKS = 100_000

# Spark's per-row and per-field overhead, excluding the contents of strings and collections.
_ROW_BYTES, _FIELD_BYTES = 24, 8
_VARYING_TYPES = StringType, BinaryType, ArrayType, MapType, StructType

# Assumed row size when rows cannot be measured before writing.
_LONG_ROW_BYTES = 1024

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

_decoded_size_cache: dict[tuple[str, int, int], int] = {}
_split_config_lock = threading.Lock()


def _get_plan_sources(df: DataFrame) -> dict:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return {
        source.semanticHash(): source
        for source in map(leaves.apply, range(leaves.size()))
    }


def _stored_bytes(source) -> int:
    return int(source.stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int:
    """Return the total stored size of the distinct sources of `df`, without triggering a job.

    Spark reports a very large size for sources it cannot measure, so they are never treated as small.
    """
    return sum(map(_stored_bytes, _get_plan_sources(df).values()))


def decoded_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`. Triggers a scan."""
    names = [f"c{index}" for index in range(len(df.columns))]
    variable_length_cols = [
        name
        for name, field in zip(names, df.schema)
        if isinstance(field.dataType, _VARYING_TYPES)
    ]
    size_exprs = (f"sum(octet_length(string({name})))" for name in variable_length_cols)
    row_count, *column_sizes = (
        df.toDF(*names).selectExpr("count(*)", *size_exprs).first()
    )
    return row_count * (_ROW_BYTES + _FIELD_BYTES * len(names)) + sum(
        filter(None, column_sizes)
    )


def _decoded_source_bytes(spark: SparkSession, identity: int, source) -> int:
    """Return a source's decoded size: from plan statistics if in-memory, otherwise measured once per application."""
    cache_key = (spark.sparkContext.applicationId, identity, _stored_bytes(source))
    if source.nodeName() not in ("LogicalRelation", "LogicalRDD"):
        return cache_key[-1]
    if cache_key not in _decoded_size_cache:
        jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, source
        )
        _decoded_size_cache[cache_key] = decoded_bytes(DataFrame(jdf, spark))
    return _decoded_size_cache[cache_key]


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of `df` fit within `settings.SMALL_INPUT_BYTES` and `settings.SMALL_DECODED_BYTES`.

    Stored size alone is unreliable, since millions of repetitive rows can compress to a few kilobytes.
    """
    spark = df.sparkSession
    sources = _get_plan_sources(df)
    if sum(map(_stored_bytes, sources.values())) > SMALL_INPUT_BYTES.get(spark):
        return False
    return sum(
        _decoded_source_bytes(spark, *source) for source in sources.items()
    ) <= SMALL_DECODED_BYTES.get(spark)


def task_count(df: DataFrame, fraction: float = 1.0) -> int:
    """Return the task count for expensive work on a `fraction` of `df`: one per core, subject to size limits."""
    input_bytes = source_bytes(df) * fraction
    bytes_per_core = input_bytes / df.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(
        input_bytes / min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    )
    return max(1, min(num_tasks, shuffle_partitions(df)))


def _estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many partitions of `settings.SORT_BYTES` are needed to hold `df`. Scans large inputs once."""
    return (
        1
        if is_small(df)
        else math.ceil(decoded_bytes(df) / SORT_BYTES.get(df.sparkSession))
    )


def _clamp_sort_tasks(df: DataFrame, num_partitions: int) -> int:
    return max(task_count(df), min(num_partitions, _MAX_SORT_TASKS))


def sort_task_count(df: DataFrame) -> int:
    """Like `task_count`, but with enough tasks to limit each to `settings.SORT_BYTES`. Scans large inputs once.

    Stored and shuffle sizes are both compressed, so neither reflects the memory a sort needs.
    """
    return _clamp_sort_tasks(df, _estimate_partition_count(df))


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the current input splits, which Spark would otherwise resize as the available cores and settings change."""
    jrdd = df._jdf.queryExecution().toRdd()
    jdf = df.sparkSession._jsparkSession.internalCreateDataFrame(
        jrdd, df._jdf.schema(), False
    )
    return DataFrame(jdf, df.sparkSession)


def _limit_split_size(df: DataFrame, num_partitions: int) -> DataFrame:
    """Limit each task's input to 1 / `num_partitions` of the source files, or to one row group if that is larger."""
    if num_partitions <= 1:
        return df
    # Halve the size to allow for uneven compression and for row groups that cross a split boundary.
    spark = df.sparkSession
    split_bytes = math.ceil(source_bytes(df) / num_partitions / 2)
    # Split size can only be set on the session, so lower it temporarily while this scan is planned.
    with _split_config_lock:
        if (
            split_bytes
            >= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        ):
            return df
        original_split_bytes = spark.conf.get(_SPLIT_BYTES, None)
        spark.conf.set(_SPLIT_BYTES, split_bytes)
        try:
            return with_fixed_splits(df.select("*"))
        finally:
            if original_split_bytes is None:
                spark.conf.unset(_SPLIT_BYTES)
            else:
                spark.conf.set(_SPLIT_BYTES, original_split_bytes)


def with_bounded_splits(df: DataFrame) -> DataFrame:
    """Read `df` in splits that decode to roughly `settings.SORT_BYTES` or less. Scans large inputs once."""
    return _limit_split_size(df, _estimate_partition_count(df))


def sort_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Sort globally on all cores in bounded partitions. With `orderBy`, Spark would coalesce them by compressed size.

    Input splits are bounded too, since a map task that writes to more than 200 partitions buffers all of its rows.
    """
    num_partitions = _estimate_partition_count(df)
    return (
        _limit_split_size(df, num_partitions)
        .repartitionByRange(_clamp_sort_tasks(df, num_partitions), *keys)
        .sortWithinPartitions(*keys)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small; otherwise use a shuffle join."""
    return F.broadcast(df) if is_small(df) else prevent_auto_broadcast(df)


def prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a large DataFrame whose source files are small on disk."""
    return (
        df.hint("merge")
        if source_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)
        else df
    )


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialise an expensive result for reuse. Small inputs stay lazy and are recomputed."""
    return df if is_small(df) else materialize(df)


def materialise_splittable(df: DataFrame) -> DataFrame:
    """Like `materialise_if_large`, with row groups small enough for `with_bounded_splits` to split a task's output."""
    return (
        df
        if is_small(df)
        else materialize(
            df, math.ceil(SORT_BYTES.get(df.sparkSession) / _LONG_ROW_BYTES)
        )
    )
