"""A crash-safe Parquet table written in numbered batches."""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.sources import storage

# Merges rows from multiple batches into one row per key.
Merge = Callable[[DataFrame], DataFrame]

_COMMIT_MARKER = "_COMMITTED"
_BUCKET_COLUMN = "bucket"


class BucketSpec(NamedTuple):
    """Hash partitioning of a table into `count` buckets by `keys`."""

    keys: Sequence[str]
    count: int

    def of_row(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.count))

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in `df`."""
        return df.agg(F.collect_set(self.of_row())).first()[0]


class _CommittedSegment(NamedTuple):
    """A committed directory and the range of batch IDs it covers."""

    first: int
    last: int
    kind: str
    folder: str


class BatchTable:
    """A table that stores each batch in a subdirectory and commits it with a marker file.

    Partially written batches are invisible to readers, and rewriting a committed batch ID is a no-op.
    With `merge`, the table is merge-on-read: writes store only changed rows, and `merge` reduces all batches
    to one row per key. It must accept its own output, because every `compact_after` batches that output is
    saved as the base snapshot for later reads. Without `merge`, compaction is tiered: `compact_after` batches
    are compacted into a run, and that many runs into a larger one, so write amplification is logarithmic.
    With `buckets`, reads can prune partitions. This class never deletes committed data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge | None = None,
        compact_after: int = 16,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.merge = merge
        self.compact_after = compact_after
        self.buckets = buckets
        self._schema = None

    def _folder(self, kind: str, *batch_ids: int) -> str:
        return "-".join(
            [f"{self.path}/{kind}", *(f"{batch_id:09d}" for batch_id in batch_ids)]
        )

    def _live(self) -> list[_CommittedSegment]:
        """Return the minimal set of committed segments that covers the table, oldest first."""
        segments = []
        for marker in storage.glob_paths(
            self.spark, f"{storage.literal(self.path)}/*/{_COMMIT_MARKER}"
        ):
            kind, *batch_ids = re.findall(r"\w+", dir_name := marker.split("/")[-2])
            first_id = -1 if kind == "snapshot" else int(batch_ids[0])
            segments.append(
                _CommittedSegment(
                    first_id, int(batch_ids[-1]), kind, f"{self.path}/{dir_name}"
                )
            )
        live_segments = []
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _write(self, segment_dir: str, df: DataFrame) -> None:
        if storage.exists(self.spark, f"{segment_dir}/{_COMMIT_MARKER}"):
            return
        if self.buckets:
            # Unlike a repartition, a rebalance splits a skewed bucket across multiple tasks.
            bucketed = df.withColumn(_BUCKET_COLUMN, self.buckets.of_row()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            bucketed.write.mode("overwrite").partitionBy(_BUCKET_COLUMN).parquet(
                segment_dir
            )
            if not self._partitions([segment_dir]):
                df.limit(0).write.parquet(f"{segment_dir}/{_BUCKET_COLUMN}=0")
        else:
            df.write.mode("overwrite").parquet(segment_dir)
        storage.touch(self.spark, f"{segment_dir}/{_COMMIT_MARKER}")
        self._schema = df.schema

    def _partitions(self, segment_dirs: list[str]) -> list[str]:
        patterns = (
            f"{storage.literal(segment_dir)}/{_BUCKET_COLUMN}=*"
            for segment_dir in segment_dirs
        )
        return [
            path
            for pattern in patterns
            for path in storage.glob_paths(self.spark, pattern)
        ]

    def _scan(
        self, segment_dirs: list[str], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        paths = self._partitions(segment_dirs) if self.buckets else segment_dirs
        selected_paths = [
            path
            for path in paths
            if bucket_ids is None or int(path.rpartition("=")[2]) in bucket_ids
        ]
        df = reader.parquet(
            *map(storage.literal, selected_paths or paths[:1]), recursiveFileLookup=True
        )
        return df if selected_paths else df.limit(0)

    def next_number(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there is none."""
        return max((segment.last for segment in self._live()), default=-1) + 1

    def exists(self) -> bool:
        """Return whether anything has been committed."""
        return self.next_number() > 0

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` as batch `batch_id`, unless that batch is already committed."""
        self._write(self._folder("batch", batch_id), df)
        while to_compact := self._full_level():
            if self.merge:
                self.compact()
            else:
                run_dir = self._folder("run", to_compact[0].first, to_compact[-1].last)
                self._write(
                    run_dir, self._scan([segment.folder for segment in to_compact])
                )

    def _full_level(self) -> list[_CommittedSegment]:
        """Return the latest `compact_after` segments if each covers the same number of batches, else an empty list."""
        candidates = [
            segment for segment in self._live() if segment.kind != "snapshot"
        ][-self.compact_after :]
        is_same_tier = (
            len({segment.last - segment.first for segment in candidates}) == 1
        )
        return (
            candidates
            if is_same_tier and len(candidates) == self.compact_after > 1
            else []
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table contents with `df`. Readers see the previous contents until the write commits."""
        self._write(self._folder("snapshot", batch_id), df)

    def compact(self) -> None:
        """Write the current contents as a snapshot so that reads can skip earlier segments."""
        self.replace(self.next_number() - 1, self.read())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended as batch `batch_id`."""
        return self._scan([self._folder("batch", batch_id)])

    def read_snapshot(self, batch_id: int) -> DataFrame:
        """Read the full snapshot written at `batch_id`."""
        return self._scan([self._folder("snapshot", batch_id)])

    def read(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        """Read the committed data, optionally limited to `bucket_ids`. Later writes do not affect the result."""
        segments = self._live()
        if not segments:
            raise FileNotFoundError(f"Nothing has been committed to {self.path} yet")
        df = self._scan(
            [segment.folder for segment in segments],
            bucket_ids if bucket_ids is None else set(bucket_ids),
        )
        return self.merge(df) if self.merge and segments[-1].kind != "snapshot" else df
