"""Read and write text files as numbered lines, in parallel even within a single large file.

A file is identified by its path relative to the input directory. It may also be stored as multiple part files in a
partition directory `file_name=<name>`, which are concatenated in name order.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.records import BYTE_ORDER_MARK
from yearbook.operators.sizing import sort_for_write, with_fixed_splits
from yearbook.sources import storage
from yearbook.sources.scratch import materialize

# Broadcast metadata for up to this many splits (256 TB at Spark's default split size). Above that, shuffle the lines.
MAX_BROADCAST_SPLITS = 2**21

_PIECES_PREFIX = "file_name="


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _relative_file_name(url: Column, depth: int) -> Column:
    """Strip the scheme, host and first `depth` directories from a URL. A file read on its own keeps its name."""
    relative = F.regexp_replace(
        _percent_decode(url), rf"\A[^/]*+(?://[^/]*+)?/(?:[^/]++/){{0,{depth}}}", ""
    )
    pattern = rf"(?s)\A(.*/)?{_PIECES_PREFIX}([^/]*)/[^/]*\z"
    name = F.concat(
        F.regexp_extract(relative, pattern, 1),
        _percent_decode(F.regexp_extract(relative, pattern, 2)),
    )
    return F.when(relative.rlike(pattern), name).otherwise(relative)


def _natural_sort_keys(name: str) -> list[Column]:
    """Return natural sort keys for a column, so that part 20000 sorts before part 100000."""
    return [
        F.regexp_replace(
            F.regexp_replace(name, r"\d+", "0" * 20 + "$0"), r"0*(\d{20,})", "$1"
        ),
        F.col(name),
    ]


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name`, `path` and `length` of each file or part file without reading its contents.

    Like all Spark readers, this skips empty files and names that start with `.` or `_`.
    """
    storage.require_input_exists(spark, folder)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(storage.literal(folder))
    )
    file_name = _relative_file_name(
        F.col("_metadata.file_path"), storage.depth(spark, folder)
    )
    return files.select(file_name.alias("file_name"), "path", "length")


class TextFiles:
    """Line reader for the file or directory at `root`, or only the given `paths` in it. The text is not materialized.

    The first pass aggregates each input split into one row of `splits`: its `file_name`, line count (`lines`),
    `first_line`, line offset within its file (`before`) and line offset across all files (`position`). Later passes
    rescan the text and join this metadata to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Sequence[str] | None = None,
        line_end: str = "\n",
    ):
        storage.require_input_exists(spark, root)
        reader = spark.read.options(recursiveFileLookup=True, lineSep=line_end)
        text = reader.text([storage.literal(path) for path in paths or [root]])
        split_key = ["_metadata.file_path", "_metadata.file_block_start"]
        row_id = F.monotonically_increasing_id().alias("serial")
        # Split boundaries must be the same in every pass, since the passes are joined by split.
        self._lines = with_fixed_splits(
            text.select(
                *split_key, F.xxhash64(*split_key).alias("split"), row_id, "value"
            )
        )

        file_name = _relative_file_name(F.col("path"), storage.depth(spark, root))
        splits = self._summarise(self._lines).withColumn("file_name", file_name)
        window = Window.orderBy(
            *_natural_sort_keys("file_name"),
            *_natural_sort_keys("path"),
            "file_block_start",
        )
        splits_with_offsets = splits.withColumn(
            "position", F.sum("lines").over(window) - F.col("lines")
        )
        offset_in_file = F.col("position") - F.min("position").over(
            self.so_far_in_file()
        )
        self.splits = materialize(
            self._relate(splits_with_offsets.withColumn("before", offset_in_file)).drop(
                "path"
            )
        )

    @staticmethod
    def so_far_in_file() -> Window:
        """Return a window over a file's splits, up to and including the current one."""
        return Window.partitionBy("file_name").orderBy("position")

    def _summarise(self, lines: DataFrame, *extra_aggs: Column) -> DataFrame:
        # Each split has one path. `collect_set` keeps this a hash aggregation; `min` on strings would force a sort.
        return lines.groupBy("split", "file_block_start").agg(
            F.collect_set("file_path")[0].alias("path"),
            F.count("*").alias("lines"),
            F.min("serial").alias("first_serial"),
            F.min_by("value", "serial").alias("first_line"),
            *extra_aggs,
        )

    def _relate(self, splits: DataFrame) -> DataFrame:
        """Hook for subclasses to add columns derived from preceding splits."""
        return splits

    @cached_property
    def split_count(self) -> int:
        return self.splits.count()

    def lines_of(self, splits: DataFrame, *metadata: str) -> DataFrame:
        """Return the lines of `splits` as `value`, with their `index` in the split and its `metadata` columns.

        The lines of each split stay contiguous and in order.
        """
        metadata = splits.select("split", "first_serial", *metadata)
        if self.split_count <= MAX_BROADCAST_SPLITS:
            lines = self._lines.join(F.broadcast(metadata), "split")
        else:
            lines = (
                self._lines.repartition("split")
                .join(metadata, "split")
                .sortWithinPartitions("split", "serial")
            )
        return lines.withColumn("index", F.col("serial") - F.col("first_serial"))

    def numbered(self) -> DataFrame:
        """Return the `file_name`, 1-based `line_no` and `line_text` of every line. Handles LF and CRLF endings."""
        line_no = F.col("before") + F.col("index") + 1
        text = strip_carriage_return(F.col("value"))
        lines = self.lines_of(self.splits, "file_name", "before")
        return lines.select(
            "file_name", line_no.alias("line_no"), text.alias("line_text")
        )

    def first_lines(self) -> DataFrame:
        """Return the first line of each file, in the same schema as `numbered`, without rescanning the files."""
        line_no = F.lit(1).cast("bigint")
        text = strip_carriage_return(F.col("first_line"))
        return self.splits.filter("before = 0").select(
            "file_name", line_no.alias("line_no"), text.alias("line_text")
        )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append numbered lines to `folder` as text part files, partitioned by `file_name`."""
    # Readers strip a byte-order mark (BOM) at the start of a part file, so double it there to preserve the original.
    is_partition_start = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    extra_bom = F.when(
        is_partition_start & F.col("line_text").startswith(BYTE_ORDER_MARK),
        BYTE_ORDER_MARK,
    )
    sorted_lines = sort_for_write(lines, "file_name", "line_no")
    output_lines = sorted_lines.select(
        "file_name", F.concat_ws("", extra_bom, "line_text")
    )
    output_lines.write.mode("append").partitionBy("file_name").text(
        folder, lineSep="\r\n"
    )
