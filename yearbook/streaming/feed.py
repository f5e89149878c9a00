"""Base class and helpers for streaming jobs that read a directory of incoming Parquet files and write to tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.functions.measures import varies
from yearbook.operators.sizing import task_count
from yearbook.sources import storage
from yearbook.sources.batch_table import BatchTable, BucketSpec, Merge
from yearbook.sources.scratch import scratch_step, write_table
from yearbook.sources.tables import SCHEMAS, Tables

# Duplicates can arrive arbitrarily late, so deduplication state is never evicted. RocksDB keeps it off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Files are tracked by full path and never expire, so one checkpoint can cover the archive first and a live feed
# afterwards, regardless of file age.
_FEED_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_LAID_OUT = "_LAID_OUT"
BACKFILL_BATCHES = 3
MIN_BUCKETS = 8


@contextmanager
def _state_store_conf(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply state store settings to the session. A streaming query copies them when it starts."""
    overrides = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update output mode.

    `dropDuplicates` would send all duplicates of a row to one task, whereas partial aggregation combines them before
    the shuffle. In a stream, `current_timestamp` is the batch timestamp, even on replay, so it identifies the batch.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        varies("_batch_time").alias("_came_before")
    )
    return distinct_rows.filter(~F.col("_came_before")).drop("_came_before")


class FeedJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one `store` directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Each table skips batch IDs
    that it has already committed, which gives exactly-once writes.
    """

    # The source table that defines the feed's schema, and the column that gives its arrival order.
    source: str
    arrival: str

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.checkpoint = f"{store}/checkpoint"
        self.archive = f"{store}/archive"

    def table(
        self, name: str, merge: Merge | None = None, buckets: BucketSpec | None = None
    ) -> BatchTable:
        """Return the named table in this job's store."""
        return BatchTable(self.spark, f"{self.store}/{name}", merge, buckets=buckets)

    def bucketed_copy(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> BatchTable:
        """Write a bucketed lookup table once, so that each micro-batch reads only the buckets for its own keys.

        The contents are fixed on the first run, as is the bucket count, which is derived from their size.
        """
        marker_prefix = f"{self.store}/{name}/_BUCKETS-"
        if markers := storage.glob_paths(
            self.spark, f"{storage.literal(marker_prefix)}*"
        ):
            num_buckets = int(markers[0].rpartition("-")[2])
        else:
            num_buckets = max(MIN_BUCKETS, task_count(df))
            storage.touch(self.spark, f"{marker_prefix}{num_buckets}")
        lookup_table = self.table(name, buckets=BucketSpec(keys, num_buckets))
        lookup_table.replace(0, df)
        return lookup_table

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input feed."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all data received so far."""

    def _handle_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache a micro-batch and pass it to `handle`. Stateful operators need it evaluated once and in full."""
        batch_df.persist()
        try:
            batch_df.count()
            with scratch_step(self.spark):
                self.handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def _follow(
        self,
        feed_dir: str,
        files_per_batch: int | None,
        interval: str | None,
        partitions: int | None,
    ) -> StreamingQuery:
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).options(
            **_FEED_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = self.transform(reader.parquet(storage.literal(feed_dir)))

        writer = stream.writeStream.outputMode("update").foreachBatch(
            self._handle_cached
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _state_store_conf(self.spark, partitions):
            return writer.start(checkpointLocation=self.checkpoint)

    def _has_archive(self) -> bool:
        return storage.exists(self.spark, f"{self.archive}/{_LAID_OUT}")

    def _finish_backfill(
        self, batches: int = BACKFILL_BATCHES, partitions: int | None = None
    ) -> None:
        """Replay any archive files that are not yet recorded in the checkpoint."""
        if self._has_archive():
            files = storage.glob_paths(
                self.spark, f"{storage.literal(self.archive)}/part-*"
            )
            files_per_batch = math.ceil(len(files) / batches)
            self._follow(
                self.archive, files_per_batch, None, partitions or files_per_batch
            ).awaitTermination()

    def start(
        self,
        feed_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that polls the feed every `interval`. With no interval, process the available files and stop.

        Any interrupted backfill is completed first. The number of state store `partitions` is fixed on the first
        run and defaults to the number of shuffle partitions.
        """
        storage.require_input_exists(self.spark, feed_dir)
        storage.require_disjoint_paths(self.spark, feed_dir, self.store)
        self._finish_backfill(partitions=partitions)
        return self._follow(feed_dir, files_per_batch, interval, partitions)

    def catch_up(self, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(feed_dir, files_per_batch).awaitTermination()
        return self.result()

    def backfill(
        self,
        tables: Tables,
        batches: int = BACKFILL_BATCHES,
        partitions: int | None = None,
    ) -> DataFrame:
        """Initialize the store by replaying the feed's archive in several micro-batches, and return the result.

        The archive is staged once as files in the store. A rerun resumes from those files, and a live feed can
        reuse the store afterwards. The state store is sized for the archive, so increase `partitions` if the feed
        will grow much larger.
        """
        if not self._has_archive():
            if storage.exists(self.spark, self.checkpoint):
                raise FileExistsError(
                    f"{self.store} has been fed before, so a backfill could count rows twice"
                )
            archive_df = tables.stored(self.source)
            num_files = batches * task_count(archive_df, 1 / batches)
            # Duplicates share an arrival time, so add the row index to spread them across files and avoid skew.
            partitioned_df = archive_df.repartitionByRange(
                num_files, self.arrival, "_metadata.row_index"
            )
            write_table(partitioned_df.select(*archive_df.columns), self.archive)
            storage.touch(self.spark, f"{self.archive}/{_LAID_OUT}")
        self._finish_backfill(batches, partitions)
        return self.result()
